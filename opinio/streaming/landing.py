"""Land every delivery with its reception second, and archive raw bodies.

Both use Spark's file sink: files are committed through the sink's log
together with the checkpoint, so a stop and restart neither loses nor
repeats a delivery, and readers of the folder only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from opinio.functions.columns import epoch_seconds
from opinio.operators.events import decode_events, typed_fields

LANDED_SCHEMA = T.StructType([
    T.StructField("body", T.StringType()),
    T.StructField("reception_time", T.LongType()),
    T.StructField("partition_number", T.LongType()),
])


def landed_rows(events: DataFrame) -> DataFrame:
    """``body`` unchanged, reception second and the body's partition number."""
    return decode_events(events).select(
        "body", epoch_seconds("received_at").alias("reception_time"), typed_fields()["partition_number"])


def capture_events(events: DataFrame, landing: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start landing deliveries as JSON lines, one delivery per line."""
    writer = (landed_rows(events).writeStream.format("json")
              .option("path", landing).option("checkpointLocation", checkpoint)
              .option("ignoreNullFields", "false").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    return writer.start()


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """Committed landed deliveries, with the landing file's name."""
    return (spark.read.schema(LANDED_SCHEMA).json(landing)
            .withColumn("file_name", F.col("_metadata.file_name")))


def archive_events(events: DataFrame, archive: str, checkpoint: str, per_file: int = 1000,
                   available_now: bool = True) -> StreamingQuery:
    """Start archiving raw bodies in files of at most ``per_file`` events.

    The archive folder is separate from the landing folder. Bodies are
    stored one per line as JSON strings, so bodies holding line breaks
    stay one event each.
    """
    writer = (events.select("body").writeStream.format("json")
              .option("path", archive).option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", str(per_file)).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Archived bodies with the archive file holding each."""
    return (spark.read.schema("body STRING").json(archive)
            .select(F.col("_metadata.file_name").alias("archive_file"), "body"))
