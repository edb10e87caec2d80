"""Per-load marks of the reviews table: highest ID, time range and rows.

The incremental jobs need the highest stored ID, the latest stored time,
and which earlier loads cover a span of seconds. Scanning the whole reviews
table for these on every micro-batch would grow with the table, so each
load partition (``load_id``) gets one row in a small marks table, written
together with the load and overwritten on replay. Loads that have no mark
yet (for example a table written before marks existed) are measured once,
reading only their own partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.sources.tables import TableStore

MARKS = "reviews_marks"
LOAD_ID = "load_id"


def marks_of(rows: DataFrame) -> DataFrame:
    """One row of marks for the rows of one load."""
    has_id = "ID" in rows.columns
    return rows.agg(
        (F.max("ID") if has_id else F.lit(None)).cast("long").alias("max_id"),
        F.min("unixReviewTime").cast("long").alias("min_time"),
        F.max("unixReviewTime").cast("long").alias("max_time"),
        F.count(F.lit(1)).alias("rows"))


def record(store: TableStore, rows: DataFrame, load_id: str, marks_table: str = MARKS) -> None:
    """Write (or replace) the marks of one load."""
    store.write_partition(marks_of(rows), marks_table, LOAD_ID, load_id)


def forget(store: TableStore, marks_table: str = MARKS) -> None:
    """Drop all marks, e.g. after the table was renumbered."""
    store.drop(marks_table)


def _loads(store: TableStore, table: str) -> DataFrame:
    listed = store.spark.sql(f"SHOW PARTITIONS {store.qualified(table)}")
    return listed.select(F.regexp_extract(listed.columns[0], f"^{LOAD_ID}=(.*)", 1).alias(LOAD_ID)).where(F.col(LOAD_ID) != "")


def stored_loads(store: TableStore, table: str = "reviews") -> list[str]:
    """Names of the loads that ``table`` has partitions of, from the catalog alone."""
    return sorted(r[0] for r in _loads(store, table).collect())


def current(store: TableStore, table: str = "reviews", marks_table: str = MARKS) -> DataFrame:
    """Marks of every load now in ``table``, measuring loads that lack one.

    Only the names of such loads reach the driver, normally none.
    """
    loads = _loads(store, table)
    if not store.exists(marks_table):
        record(store, store.read(table).limit(0), "empty", marks_table)
    unmarked = loads.join(store.read(marks_table).select(LOAD_ID), LOAD_ID, "left_anti")
    for row in unmarked.orderBy(LOAD_ID).collect():
        record(store, store.read(table).where(F.col(LOAD_ID) == F.lit(row[0])), row[0], marks_table)
    return store.read(marks_table).join(loads, LOAD_ID, "left_semi")


def merged(marks: DataFrame, load: Column) -> DataFrame:
    """Marks of the loads that ``load`` puts together, from the marks of each."""
    return marks.groupBy(load.alias(LOAD_ID)).agg(
        F.max("max_id").alias("max_id"), F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"), F.sum("rows").alias("rows"))


def latest_time_outside(store: TableStore, prefix: str, table: str = "reviews") -> int | None:
    """Latest stored time, leaving out loads named ``prefix...``."""
    return current(store, table).where(~F.col(LOAD_ID).startswith(prefix)).agg(F.max("max_time")).first()[0]


def base_and_mark(store: TableStore, table: str = "reviews",
                  exclude: str | None = None) -> tuple[int, int | None]:
    """Highest stored ID (0 if none) and latest stored time, leaving out one load."""
    marks = current(store, table)
    if exclude is not None:
        marks = marks.where(F.col(LOAD_ID) != F.lit(exclude))
    row = marks.agg(F.max("max_id").alias("i"), F.max("max_time").alias("t")).first()
    return int(row["i"] or 0), row["t"]


def loads_overlapping(store: TableStore, lo: int, hi: int, prefix: str, exclude: str,
                      table: str = "reviews") -> list[str]:
    """Loads named ``prefix...`` (other than ``exclude``) with times inside [lo, hi]."""
    marks = current(store, table)
    hits = marks.where(F.col(LOAD_ID).startswith(prefix) & (F.col(LOAD_ID) != F.lit(exclude))
                       & (F.col("max_time") >= F.lit(lo)) & (F.col("min_time") <= F.lit(hi)))
    return [r[0] for r in hits.select(LOAD_ID).collect()]
