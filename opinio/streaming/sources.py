"""Stream sources for review events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from opinio.schemas import REVIEW_EVENT_SCHEMA


def event_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                 fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured deliveries as a stream, read from files arriving in ``path``.

    Files are picked up in arrival order; ``file_glob`` narrows the folder
    to matching file names. Where a broker connector is installed the same
    jobs accept ``spark.readStream.format("kafka")`` input projected to the
    event columns.
    """
    reader = spark.readStream.schema(REVIEW_EVENT_SCHEMA).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``review_events`` table of a folder as a stream, whether it is one file or a folder of files."""
    # The file source takes a single file only by a pattern.
    return event_stream(spark, f"{data_dir.rstrip('/')}/review_events.parque[t]")


def broker_event_stream(spark: SparkSession, options: dict[str, str],
                        fmt: str = "kafka") -> DataFrame:
    """Deliveries from a message broker, projected to the event columns.

    ``options`` are passed to the broker source (for Kafka: servers, topic
    subscription, security settings). The broker's partition, offset and
    timestamp stand in for ``partition_id``, ``event_seq`` and
    ``enqueued_at``; the time of reading is ``received_at``, and the
    per-event file name is derived from it. Needs the broker's connector on
    the classpath.
    """
    from pyspark.sql import functions as F

    from opinio.functions.columns import epoch_seconds

    try:
        raw = spark.readStream.format(fmt).options(**options).load()
    except Exception as exc:
        raise RuntimeError(f"the {fmt} stream source is not available in this session") from exc
    received = F.current_timestamp()
    return raw.select(
        F.col("offset").cast("long").alias("event_seq"),
        F.col("partition").cast("int").alias("partition_id"),
        F.col("timestamp").alias("enqueued_at"),
        received.alias("received_at"),
        F.format_string("new_event_%d.json", epoch_seconds(received)).alias("file_name"),
        F.col("value").cast("string").alias("body"))


def run_until_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
