"""One row per event from an at-least-once delivery stream.

Deliveries of one event share ``(partition_id, event_seq)``. Each micro-batch
is reduced to one row per event, with its earliest delivery and the number of
deliveries, and written to a partition of its own; a replay overwrites that
partition, so no delivery counts twice. The partitions are merged when the
events are read. Nothing is kept in memory between micro-batches, so an event
counts however late it is delivered.

A compaction merges the partitions of all micro-batches up to number ``n`` into
partition ``-1 - n``. Readers take the newest compaction and the micro-batches
after it, so counts are the same before, during and after a compaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opinio.sources.tables import TableStore

LOG = "event_first_delivery_log"


def _reduced(rows: DataFrame, deliveries: Column) -> DataFrame:
    """Earliest delivery and number of deliveries of every event."""
    # Equal times go to the smaller body, so that the answer doesn't depend on the order of rows.
    first = F.min(F.struct("first_received_at", "body", "enqueued_at"))
    return (rows.groupBy("partition_id", "event_seq").agg(first.alias("first"), deliveries.cast("long").alias("deliveries"))
            .select("partition_id", "event_seq", "first.enqueued_at", "first.first_received_at", "first.body", "deliveries"))


def dedupe_stream(store: TableStore, events: DataFrame, checkpoint: str, changelog: str = LOG,
                  available_now: bool = True) -> StreamingQuery:
    """Start the dedupe stream; every micro-batch lands in its own changelog partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumnRenamed("received_at", "first_received_at")
        store.write_partition(_reduced(rows, F.count(F.lit(1))), changelog, "batch_id", int(batch_id))

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def distinct_events(store: TableStore, changelog: str = LOG) -> DataFrame:
    """One row per (partition_id, event_seq) over all micro-batches so far."""
    live = _live(_batches(store, changelog))
    return _reduced(store.read(changelog).where(F.col("batch_id").isin(live)), F.sum("deliveries"))


def compact_log(store: TableStore, changelog: str = LOG) -> None:
    """Merge the log of all micro-batches but the newest, which a restart may write again.

    Partitions that the compaction replaces go with the next one, so that
    readers who began before it can finish.
    """
    batches = _batches(store, changelog)
    live = _live(batches)
    for old in set(batches) - set(live):
        store.spark.sql(f"ALTER TABLE {store.qualified(changelog)} DROP IF EXISTS PARTITION (batch_id = {old})")
    merged = sorted(live)[:-1]
    if len(merged) > 1:
        rows = _reduced(store.read(changelog).where(F.col("batch_id").isin(merged)), F.sum("deliveries"))
        store.write_partition(rows.checkpoint(), changelog, "batch_id", -1 - merged[-1])


def _batches(store: TableStore, changelog: str) -> list[int]:
    listed = store.spark.sql(f"SHOW PARTITIONS {store.qualified(changelog)}").collect()
    return [int(r[0].removeprefix("batch_id=")) for r in listed if r[0].removeprefix("batch_id=").lstrip("-").isdigit()]


def _live(batches: list[int]) -> list[int]:
    """The newest compaction and the micro-batches that it doesn't hold."""
    newest = min([0, *batches])
    return [b for b in batches if b == newest or b > -1 - newest]


def minute_volume(events: DataFrame, late_after_s: int = 60) -> DataFrame:
    """Distinct and late events per (enqueue minute, partition) from distinct events."""
    lag_us = F.unix_micros("first_received_at") - F.unix_micros("enqueued_at")
    return (events.groupBy(F.date_trunc("minute", "enqueued_at").alias("window_start"),
                           "partition_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(lag_us > F.lit(late_after_s * 1_000_000)).alias("late_events")))
