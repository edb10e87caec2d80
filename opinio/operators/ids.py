"""Dense, ordered row numbering that runs on every partition.

A global ``row_number()`` over an unpartitioned window moves every row into
one task. Instead the rows are range-partitioned (on the order key, or on a
compact key that is monotone in it) and sorted within partitions on the
full order key; each row records its partition and its position inside it,
the result is stored so every later pass sees the same boundaries, and a
small table of per-partition counts (one row per partition) gives each
partition its starting offset. Very large groups of identical rows are
numbered as one weighted row and expanded afterwards (:func:`number_reviews`).
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.schemas import REVIEW_COLUMNS
from opinio.session import MOST_UNSORTED_PARTS

#: Rows that a sorted partition holds as a rule, and at most in very large tables.
ROWS_IN_PART = 100_000
MOST_ROWS_IN_PART = 400_000

# Order of stored reviews for numbering: rating first, then every content
# column, so that only identical rows tie.
REVIEW_ORDER = ["overall", "asin", "unixReviewTime", "reviewerID", "reviewerName",
                "summary", "reviewText", "verified", "vote", "style", "image"]


def review_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in REVIEW_ORDER]


def review_range_key(prefix_chars: int = 64) -> list[Column]:
    """A compact key, monotone in :data:`REVIEW_ORDER`, to range-partition on.

    Range partitioning samples its key on the driver to pick boundaries;
    sampling the full order key would ship whole review texts there. This
    key keeps the short leading columns and a prefix of the reviewer code,
    and stops after the first truncated column, so rows in key order are
    also in full order across partitions.
    """
    return [F.col("overall").asc_nulls_first(), F.col("asin").asc_nulls_first(),
            F.col("unixReviewTime").asc_nulls_first(),
            F.substring("reviewerID", 1, prefix_chars).asc_nulls_first()]


def parts_for(spark: SparkSession, rows: int) -> int:
    """How many range partitions to sort ``rows`` rows in.

    A sort holds its partition in memory. Left alone, adaptive execution sizes
    partitions by their compressed bytes, which says little about that: alike
    reviews take hardly any. Up to ``MOST_UNSORTED_PARTS`` a shuffle needn't
    sort while writing, so more are only made once they would grow too large.
    """
    few = min(math.ceil(rows / ROWS_IN_PART), MOST_UNSORTED_PARTS)
    return max(few, math.ceil(rows / MOST_ROWS_IN_PART), min(spark.sparkContext.defaultParallelism, math.ceil(rows / 1000)), 1)


def assign_ids(df: DataFrame, order_by: list[Column], id_col: str = "ID",
               start: int = 1, start_from: DataFrame | None = None,
               range_by: list[Column] | None = None, weight: str | None = None,
               rows: int | None = None) -> DataFrame:
    """Number all rows start, start+1, ... in ``order_by`` order.

    ``start_from`` may be a one-row DataFrame with a column ``start`` (such
    as a table's highest ID plus one) that replaces ``start``; its single
    value is read once. ``range_by`` is an optional compact key, monotone in
    ``order_by``, used to pick the range partitions (see
    :func:`review_range_key`). The result does not depend on how the input
    is partitioned or ordered, apart from the order among rows that tie on
    every key.

    With ``weight``, a row takes that many consecutive IDs and gets the
    first of them; running totals inside each partition then come from a
    window over the partition's rows.

    ``rows``, the number of rows or a little more, keeps the partitions of
    ``range_by`` to a size that fits in memory (see :func:`parts_for`).
    """
    return assign_ids_with_stats(df, order_by, id_col, start, start_from, range_by, weight, rows=rows)[0]


def assign_ids_with_stats(df: DataFrame, order_by: list[Column], id_col: str = "ID",
                          start: int = 1, start_from: DataFrame | None = None,
                          range_by: list[Column] | None = None,
                          weight: str | None = None,
                          stored: Callable[[DataFrame], DataFrame] | None = None,
                          rows: int | None = None) -> tuple[DataFrame, dict]:
    """:func:`assign_ids`, also returning ``{"rows", "ids", "max_weight"}``.

    The per-partition counts (one row per partition) are read once on the
    driver; offsets are their running totals and go back to the executors
    as a broadcast of that small table. ``stored`` writes the ordered rows
    and returns them read back, such as that of
    :func:`opinio.session.scratch_tables`; without it they are checkpointed,
    which takes more disk.
    """
    spark = df.sparkSession
    cols = df.columns
    if range_by:
        parts = [] if rows is None else [parts_for(spark, rows)]
        ordered = df.repartitionByRange(*parts, *range_by).sortWithinPartitions(*order_by)
    else:
        ordered = df.orderBy(*order_by)
    tagged = (ordered
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    tagged = stored(tagged) if stored else tagged.checkpoint(eager=True)
    size = F.col(weight) if weight else F.lit(1)
    counts = (tagged.groupBy("_pid")
              .agg(F.sum(size).alias("_n"), F.min("_pos").alias("_first"),
                   F.count(F.lit(1)).alias("_rows"), F.max(size).alias("_maxw"))
              .collect())
    if start_from is not None:
        start = int(start_from.select(F.col("start").cast("long")).first()[0])
    offsets, running = [], start
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], row["_first"], running))
        running += row["_n"]
    stats = {"rows": sum(r["_rows"] for r in counts), "ids": running - start,
             "max_weight": max((r["_maxw"] for r in counts), default=0)}
    # An Arrow table needs no Python workers to become rows.
    columns = [pa.array([o[i] for o in offsets], kind) for i, kind in enumerate([pa.int32(), pa.int64(), pa.int64()])]
    table = spark.createDataFrame(pa.table(columns, names=["_pid", "_first", "_base"]))
    # One row per partition: bounded by the partition count, safe to broadcast.
    numbered = tagged.join(F.broadcast(table), "_pid")
    if weight:
        inside = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
        within = F.coalesce(F.sum(weight).over(inside), F.lit(0))
        return numbered.select(*cols, (F.col("_base") + within).alias(id_col)), stats
    return numbered.select(*cols, (F.col("_base") + F.col("_pos") - F.col("_first")).alias(id_col)), stats


def expand_runs(df: DataFrame, first_col: str, count_col: str, id_col: str = "ID",
                chunk: int = 100_000, longest: int | None = None) -> DataFrame:
    """Turn one row per run of identical rows back into the rows, with their IDs.

    A row with ``count`` copies and first ID ``f`` becomes ``count`` rows
    with IDs ``f .. f+count-1``. Runs longer than ``chunk`` are cut into
    chunks that are spread over tasks before they are expanded, so a group
    of copies holding a large share of all rows does not land in one task.
    """
    cols = [c for c in df.columns if c not in (first_col, count_col)]
    first, count = F.col(first_col), F.col(count_col)
    # An explicit partition count: adaptive execution would otherwise merge
    # this small shuffle of chunk descriptors by its input size, putting the
    # expansion of every chunk back into one task.
    spread = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 df.sparkSession.sparkContext.defaultParallelism)
    short = (df.where(count <= chunk)
             .select(*cols, F.explode(F.sequence(first, first + count - 1)).alias(id_col)))
    if longest is not None and longest <= chunk:
        return short
    pieces = (df.where(count > chunk)
              .withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"),
                                                     F.ceil(count / F.lit(chunk)).cast("long") - 1)))
              .repartition(spread, "_k", *cols[:1]))
    lo = first + F.col("_k") * chunk
    hi = F.least(first + count - 1, lo + chunk - 1)
    long = pieces.select(*cols, F.explode(F.sequence(lo, hi)).alias(id_col))
    return short.unionByName(long)


def max_id(reviews: DataFrame, id_col: str = "ID") -> DataFrame:
    """One row: the highest ID, or 0 for an empty table."""
    return reviews.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("max_id"))


def continue_ids(new_rows: DataFrame, existing: DataFrame, order_by: list[Column],
                 gap: int = 1, id_col: str = "ID",
                 range_by: list[Column] | None = None) -> DataFrame:
    """Number new rows after the highest stored ID, skipping ``gap`` IDs.

    With ``gap=1`` the first new ID is the stored maximum plus 2 (an empty
    table counts as maximum 0).
    """
    base = max_id(existing, id_col).select((F.col("max_id") + F.lit(1 + gap)).alias("start"))
    return assign_ids(new_rows, order_by, id_col=id_col, start_from=base, range_by=range_by)


def number_reviews(reviews: DataFrame, chunk: int = 100_000,
                   stored: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Dense IDs 1..N over stored reviews ordered by rating (NULL first).

    Equal rows lie next to each other in that order. Only where more than
    ``chunk`` rows are equal, which would fill one task, are they collapsed
    to one row that is numbered with its copy count as weight and expanded
    to consecutive IDs afterwards. Such groups are found by row hash, so the
    rows themselves are shuffled once. Whole rows are only hashed when rows
    dealt out by product, time and reviewer pile up in one place, as equal
    rows must. ``stored`` is that of
    :func:`assign_ids_with_stats`.
    """
    copies = F.count(F.lit(1)).alias("_copies")
    place = F.pmod(F.xxhash64("asin", "unixReviewTime", "reviewerID"), F.lit(65_536))
    total = reviews.groupBy(place).agg(copies).agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"), F.coalesce(F.max("_copies"), F.lit(0)).alias("most")).first()
    row_hash = F.xxhash64(*reviews.columns)
    large = []
    if total["most"] > chunk:
        # At most one hash for every ``chunk`` rows.
        counted = reviews.groupBy(row_hash.alias("_hash")).agg(copies)
        large = [r["_hash"] for r in counted.where(F.col("_copies") > chunk).select("_hash").collect()]
    if not large:
        return assign_ids_with_stats(reviews, review_order(), range_by=review_range_key(), stored=stored, rows=total["rows"])[0]
    hashes = F.broadcast(reviews.sparkSession.createDataFrame([(h,) for h in large], "_hash BIGINT"))
    is_large = row_hash == hashes["_hash"]
    single = reviews.join(hashes, is_large, "left_anti").withColumn("_copies", F.lit(1).cast("long"))
    runs = reviews.join(hashes, is_large, "left_semi").groupBy(*reviews.columns).agg(F.count(F.lit(1)).alias("_copies"))
    first, stats = assign_ids_with_stats(single.unionByName(runs), review_order(), id_col="_first_id",
                                         range_by=review_range_key(), weight="_copies", stored=stored, rows=total["rows"])
    return expand_runs(first, "_first_id", "_copies", chunk=chunk, longest=stats["max_weight"])


__all__ = ["REVIEW_COLUMNS", "REVIEW_ORDER", "assign_ids", "assign_ids_with_stats", "continue_ids",
           "expand_runs",
           "max_id", "number_reviews", "parts_for", "review_order", "review_range_key"]
