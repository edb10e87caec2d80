"""Merge what streamed loads leave behind into few, well-arranged files.

Every micro-batch of the ingest writes a partition of its own, so that a
replay can overwrite it. Here the partitions of earlier micro-batches become
one per stream. The newest stays, as a restart may write it again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.operators.ids import parts_for
from opinio.plans import marks
from opinio.sources.tables import TableStore
from opinio.streaming.ingest import LOAD_ID, STREAM_QUARANTINE

_MICRO_BATCH = re.compile(r"(stream-.+-)([0-9]{12})")


def _merged_load(loads: list[str]) -> Column:
    """The load that a row belongs to after a compaction."""
    newest: dict[str, str] = {}
    for stream, number in (m.groups() for m in map(_MICRO_BATCH.fullmatch, loads) if m):
        newest[stream] = max(number, newest.get(stream, number))
    keep = [stream + number for stream, number in newest.items()]
    merged = F.regexp_replace(LOAD_ID, f"^{_MICRO_BATCH.pattern}$", "$1compacted")
    return F.when(F.col(LOAD_ID).isin(keep), F.col(LOAD_ID)).otherwise(merged)


def compact_reviews(store: TableStore, table: str = "reviews") -> DataFrame:
    """Rewrite the numbered reviews as fewer files, each product's reviews together.

    Rows, IDs and lineage stay as they are. Files hold ranges of product
    codes, so a reader of one product skips the others by their statistics; a
    product with very many reviews fills several files. The ingest finds
    earlier events in the merged loads as before. Stop the stream meanwhile;
    it goes on from its checkpoint afterwards.
    """
    load = _merged_load(marks.stored_loads(store, table))
    order = [LOAD_ID, "asin", "ID"]
    merged = marks.merged(marks.current(store, table), load)
    parts = parts_for(store.spark, merged.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])
    store.rewrite(table, lambda rows: rows.withColumn(LOAD_ID, load).repartitionByRange(parts, *order).sortWithinPartitions(*order))
    # The rows are the same as before, so the table needn't be read for the marks of its merged loads.
    store.replace(merged, marks.MARKS, partition_by=[LOAD_ID])
    if store.exists(STREAM_QUARANTINE):
        load = _merged_load(marks.stored_loads(store, STREAM_QUARANTINE))
        store.rewrite(STREAM_QUARANTINE, lambda rows: rows.withColumn(LOAD_ID, load).hint("rebalance", LOAD_ID))
    return store.read(table)
