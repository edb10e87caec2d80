"""File scans and sinks: raw JSON trees, landing folders, the summary CSV."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.schemas import SUMMARY_SCHEMA


def read_table_file(spark: SparkSession, data_dir: str, name: str,
                    schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``, optionally with a declared schema."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_json_tree(spark: SparkSession, root: str, schema: T.StructType | None = None,
                   lineage: bool = True, spread_to: int | None = None) -> DataFrame:
    """Read gzipped JSON-lines files one folder below ``root`` as one table.

    Only files whose name contains ``json.gz`` are read. With a declared
    schema nothing is inferred; without one the schema is inferred and
    merged across files. ``source_file`` carries each row's path.

    A gzipped file cannot be split, so each file is read by one task; with
    ``spread_to`` the rows are dealt round-robin over that many partitions
    right after the scan, so one very large file does not leave all later
    work (conforming, writing) in a single task.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(f"{root.rstrip('/')}/*/*json.gz*")
    if lineage:
        df = with_source_file(df)
    if spread_to:
        df = df.repartition(spread_to)
    return df


def with_source_file(df: DataFrame, column: str = "source_file") -> DataFrame:
    """Add the path each row was read from, taken from the scan's metadata.

    Rows that do not come from a file scan get NULL.
    """
    try:
        return df.withColumn(column, F.col("_metadata.file_path"))
    except AnalysisException:
        return df.withColumn(column, F.lit(None).cast("string"))


def scan_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read every file of a flat landing folder as raw event lines.

    Each line of each file is one event body; ``file_name`` is the file's
    name, which for per-event files carries the reception second.
    """
    return (spark.read.text(path)
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.col("value").alias("body")))


# Headed RFC 4180 CSV: quotes doubled inside quoted fields, NULL as an empty
# field, an empty string as "".
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
               "dateFormat": "yyyy-MM-dd",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> str:
    """Publish ``df`` as one headed CSV file in ``path``, replacing the last one.

    Fields holding a comma, quote or line break are quoted with inner quotes
    doubled; NULL is an empty field. The rows are ordered (NULLs first) and
    gathered into one file, so this is meant for bounded result tables such
    as the monthly summary, not for raw fact tables.
    """
    out = df
    if order_by:
        out = out.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    (out.coalesce(1).write.mode("overwrite")
     .options(**CSV_OPTIONS)
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .csv(path))
    return path


# Marks a quoted empty field while reading, so it can be told from NULL.
_EMPTY_MARK = "\u0000"


def read_summary_csv(spark: SparkSession, path: str,
                     schema: T.StructType = SUMMARY_SCHEMA) -> DataFrame:
    """Read the exported summary CSV back with declared types.

    An empty field is NULL and a quoted empty field an empty string.
    """
    df = (spark.read.schema(schema).options(**CSV_OPTIONS)
          .option("emptyValue", _EMPTY_MARK)
          .option("multiLine", "true").option("mode", "FAILFAST")
          .csv(path))
    cols = [F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in schema.fields]
    return df.select(*cols)
