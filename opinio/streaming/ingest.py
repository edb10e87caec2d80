"""Continuous ingest of review events into the reviews table.

Rows equal in all 11 review columns count once over the whole stream.
Identical rows share their review time (the reception second is one of the
compared columns), so each micro-batch first merges its own copies (a
partial aggregate, so a large group of copies collapses before the
shuffle) and then drops rows already appended by earlier micro-batches,
looking only at stored stream rows inside the batch's time range. No
streaming state is needed. Each micro-batch is numbered after the highest
ID stored outside its own partition and overwrites that partition, so
replaying a micro-batch reproduces the same rows and IDs instead of
appending twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opinio.functions.columns import epoch_seconds, time_from_filename
from opinio.operators.events import FIELD_ORDER, after_mark, collapse_repeats, decode_events, typed_fields
from opinio.operators.ids import REVIEW_ORDER, assign_ids, review_range_key
from opinio.operators.joins import product_categories
from opinio.operators.summary import merge_parts, monthly_product_parts, summary_measures
from opinio.plans import marks
from opinio.schemas import PRODUCT_KEY, REVIEW_COLUMNS, SUMMARY_COLUMNS
from opinio.sources.tables import TableStore

LOAD_ID = "load_id"
STREAM_QUARANTINE = "review_events_quarantine_stream"


def stream_review_rows(events: DataFrame) -> DataFrame:
    """Decoded rows of the event stream; review time is the reception second.

    Non-object bodies stay in the stream, marked by ``_is_object = false``.
    """
    d = decode_events(events)
    fields = typed_fields()
    return d.select(
        *[fields[n] for n in FIELD_ORDER],
        epoch_seconds("received_at").alias("unixReviewTime"),
        "_is_object", "file_name", "body")


def landed_review_rows(events: DataFrame) -> DataFrame:
    """Decoded rows of landed events; review time is the time of landing.

    That is the ``reception_time`` column when there is one, else the time in
    the landing file's name.
    """
    d = decode_events(events)
    fields = typed_fields()
    time = F.col("reception_time").cast("long") if "reception_time" in events.columns else time_from_filename("file_name")
    return d.select(*[fields[n] for n in FIELD_ORDER], time.alias("unixReviewTime"), "_is_object", "file_name", "body")


def time_bounds(rows: DataFrame) -> tuple[int | None, int | None]:
    b = rows.agg(F.min("unixReviewTime").alias("lo"), F.max("unixReviewTime").alias("hi")).first()
    return b["lo"], b["hi"]


def new_rows_only(unique: DataFrame, earlier: DataFrame, lo: int | None = None,
                  hi: int | None = None) -> DataFrame:
    """Rows of ``unique`` with no equal row (NULL equal to NULL) in ``earlier``.

    ``earlier`` is first cut to the time range of ``unique``; only rows in
    the same seconds can be equal.
    """
    if lo is None:
        lo, hi = time_bounds(unique)
    if lo is None:
        return unique
    t = F.col("unixReviewTime")
    recent = earlier.where(t.between(lo, hi)).select(*REVIEW_COLUMNS)
    cond = [unique[c].eqNullSafe(recent[c]) for c in REVIEW_COLUMNS]
    return unique.join(recent, cond, "left_anti")


def _order():
    return ([F.col("partition_number").asc_nulls_first()]
            + [F.col(c).asc_nulls_first() for c in REVIEW_ORDER])


def _range():
    return [F.col("partition_number").asc_nulls_first()] + review_range_key()


def ingest_stream(store: TableStore, events: DataFrame, checkpoint: str, stream_name: str = "events",
                  table: str = "reviews",
                  on_appended: Callable[[DataFrame, int], None] | None = None,
                  available_now: bool = True, decode: Callable[[DataFrame], DataFrame] = stream_review_rows,
                  only_later: bool = False) -> StreamingQuery:
    """Start appending streamed reviews to ``table`` with fresh IDs.

    With ``only_later``, rows must be later than all reviews that this stream
    didn't append itself, so the mark stays put from one micro-batch to the
    next and events of one second may arrive in several.
    """
    rows = decode(events)
    own = f"stream-{stream_name}-"

    def write(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{own}{batch_id:012d}"
        batch = batch.persist()
        try:
            bad = batch.where(~F.col("_is_object")).select("file_name", "body")
            store.write_partition(bad, STREAM_QUARANTINE, LOAD_ID, load_id)
            good = batch.where(F.col("_is_object")).select(*REVIEW_COLUMNS, "partition_number", "file_name")
            if only_later:
                good = after_mark(good, mark=marks.latest_time_outside(store, own, table))
            unique = collapse_repeats(good, [F.min("file_name").alias("source_file")]).drop("copies")
            base, _ = marks.base_and_mark(store, table, exclude=load_id)
            lo, hi = time_bounds(good)
            fresh = unique
            if lo is not None:
                # Only earlier stream loads whose seconds overlap this batch can hold equal rows.
                overlap = marks.loads_overlapping(store, lo, hi, own, load_id, table)
                if overlap:
                    earlier = store.read(table).where(F.col(LOAD_ID).isin(overlap))
                    fresh = new_rows_only(unique, earlier, lo, hi)
            # Stored once compared, as numbering reads them several times.
            fresh = fresh.checkpoint(eager=True)
            numbered = assign_ids(fresh, _order(), start=base + 2, range_by=_range(), rows=fresh.count())
            store.overwrite_partition(numbered, table, LOAD_ID, load_id)
            marks.record(store, numbered, load_id)
            if on_appended is not None:
                on_appended(numbered.select(*REVIEW_COLUMNS, "ID"), batch_id)
        finally:
            batch.unpersist()

    writer = (rows.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streamed_rows(store: TableStore, stream_name: str = "events", table: str = "reviews") -> DataFrame:
    """Rows appended to ``table`` by the named stream."""
    return (store.read(table).where(F.col(LOAD_ID).startswith(f"stream-{stream_name}-"))
            .select(*REVIEW_COLUMNS, "ID"))


class SummaryKeeper:
    """Keeps ``summary_score_reviews`` current as streamed reviews arrive.

    The summary is rebuilt from mergeable rating parts per (month,
    category, verified), kept in partitions: ``base`` for the stored
    reviews, ``batch-<id>`` per micro-batch (overwritten on replay) and
    ``upto-<id>``, a compaction of the base and every batch up to ``id``.
    Readers use the newest compaction plus later batches only, so an
    interrupted compaction never counts a batch twice, and the current
    micro-batch is never compacted, so its replay still replaces it. The
    summary is bounded by months x categories x 3, so rewriting it after
    each micro-batch is cheap; compaction keeps the number of parts merged
    per micro-batch bounded as the stream ages.
    """

    def __init__(self, store: TableStore, catalog: str = "products_metadata",
                 parts: str = "summary_parts", summary: str = "summary_score_reviews",
                 compact_after: int = 50):
        self.store = store
        self.catalog = catalog
        self.parts = parts
        self.summary = summary
        self.compact_after = compact_after

    def _parts_of(self, reviews: DataFrame) -> DataFrame:
        cats = product_categories(self.store.read(self.catalog), PRODUCT_KEY, "maincat_10")
        joined = monthly_product_parts(reviews).join(cats, "asin")
        return merge_parts(joined, ["date", "maincat_10", "verified"])

    def start_from(self, reviews: DataFrame) -> None:
        """Seed the parts with the stored reviews (replacing earlier seeds)."""
        self.store.write_partition(self._parts_of(reviews), self.parts, "part_id", "base")
        self._publish()

    def __call__(self, appended: DataFrame, batch_id: int) -> None:
        self.store.write_partition(self._parts_of(appended), self.parts, "part_id",
                                   f"batch-{batch_id:012d}")
        live = self._live_parts()
        older = [p for p in live if p.startswith("batch-") and int(p[6:]) < batch_id]
        if len(older) >= self.compact_after:
            self._compact(live, batch_id - 1)
        self._publish()

    def _part_ids(self) -> list[str]:
        return [r[0] for r in self.store.read(self.parts).select("part_id").distinct().collect()]

    def _live_parts(self) -> list[str]:
        ids = self._part_ids()
        uptos = [int(p[5:]) for p in ids if p.startswith("upto-")]
        if not uptos:
            return ids
        last = max(uptos)
        return [f"upto-{last:012d}"] + [p for p in ids if p.startswith("batch-") and int(p[6:]) > last]

    def _compact(self, live: list[str], upto: int) -> None:
        keep = [p for p in live if not (p.startswith("batch-") and int(p[6:]) > upto)]
        rows = self.store.read(self.parts).where(F.col("part_id").isin(keep))
        # The compaction is small (bounded by the summary's groups); it is
        # materialized first because a table cannot be overwritten by a
        # query that reads it.
        merged = merge_parts(rows, ["date", "maincat_10", "verified"]).checkpoint(eager=True)
        self.store.write_partition(merged, self.parts, "part_id", f"upto-{upto:012d}")
        for p in keep:
            self.store.spark.sql(f"ALTER TABLE {self.store.qualified(self.parts)} "
                                 f"DROP IF EXISTS PARTITION (part_id = '{p}')")

    def _publish(self) -> None:
        rows = self.store.read(self.parts).where(F.col("part_id").isin(self._live_parts()))
        merged = merge_parts(rows, ["date", "maincat_10", "verified"])
        out = merged.select("date", "maincat_10", "verified", *summary_measures())
        self.store.replace(out.select(*SUMMARY_COLUMNS), self.summary)
