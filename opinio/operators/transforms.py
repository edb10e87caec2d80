"""Small relational building blocks the jobs compose: projections, filters,
renames, ordering, previews and unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.functions.names import clean_name


def project(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the named columns, in that order."""
    return df.select(*columns)


def flatten_struct(df: DataFrame, column: str = "details") -> DataFrame:
    """Put a struct's fields after the other columns and drop the struct (one level)."""
    dtype = df.schema[column].dataType
    if not isinstance(dtype, T.StructType):
        raise ValueError(f"{column} is not a struct")
    others = [df[c] for c in df.columns if c != column]
    fields = [F.col(column).getField(f.name).alias(f.name) for f in dtype.fields]
    return df.select(*others, *fields)


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its ASCII letters and digits plus ``_<position>``."""
    return df.toDF(*[clean_name(c, i) for i, c in enumerate(df.columns)])


def filter_verified(df: DataFrame, verified: bool) -> DataFrame:
    """Verified (or unverified) reviews; NULL matches neither."""
    return df.where(F.col("verified") == F.lit(verified))


def filter_id_range(df: DataFrame, lo: int, hi: int, id_col: str = "ID") -> DataFrame:
    """Rows with ``lo <= ID <= hi``; the bounds reach the Parquet scan as filters."""
    return df.where(F.col(id_col).between(lo, hi))


def sort_by_month(df: DataFrame, column: str = "date") -> DataFrame:
    """Order by month ascending with NULL first."""
    return df.orderBy(F.col(column).asc_nulls_first())


def preview(df: DataFrame, n: int, order_by: list[str | Column] | None = None) -> DataFrame:
    """``n`` rows; with an order, the first ``n`` in it (a top-n, not a full sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def union_results(frames: list[DataFrame]) -> DataFrame:
    """Concatenate results by column name, keeping duplicates (UNION ALL)."""
    if not frames:
        raise ValueError("no frames to union")
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))
