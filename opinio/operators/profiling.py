"""Profiling checks on reviews and catalog records: counts, repeats, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.functions.columns import review_month
from opinio.operators.conform import catalog_columns
from opinio.operators.transforms import filter_verified, sort_by_month


def row_counts(df: DataFrame) -> DataFrame:
    """Total rows, distinct rows among rows without NULLs, and distinct rows.

    One shuffle: rows are grouped on every column (NULL equal to NULL, with
    map-side combining so repeated rows collapse early), then the groups are
    counted.
    """
    cols = df.columns
    no_null = F.lit(True)
    for c in cols:
        no_null = no_null & F.col(c).isNotNull()
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"),
        F.count_if(no_null).cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows_with_nulls"))


def repeated_rows(df: DataFrame, min_copies: int = 2) -> DataFrame:
    """Rows occurring at least ``min_copies`` times, with ``copies``."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= min_copies))


def monthly_average_rating(reviews: DataFrame, verified: bool = True) -> DataFrame:
    """Unrounded mean rating per UTC month over reviews with that verified flag."""
    return sort_by_month(filter_verified(reviews, verified)
                         .groupBy(review_month("unixReviewTime").alias("date"))
                         .agg(F.avg("overall").alias("avg_overall")))


def monthly_review_count(reviews: DataFrame, verified: bool = False) -> DataFrame:
    """Non-NULL ``reviewerID`` values per UTC month (not a distinct count)."""
    return sort_by_month(filter_verified(reviews, verified)
                         .groupBy(review_month("unixReviewTime").alias("date"))
                         .agg(F.count("reviewerID").alias("review_count")))


def max_review_time(reviews: DataFrame) -> DataFrame:
    """One row: the greatest non-NULL ``unixReviewTime`` (the ingest mark)."""
    return reviews.agg(F.max("unixReviewTime").cast("long").alias("max_time"))


def catalog_column_inventory(spark, products: DataFrame) -> DataFrame:
    """How each raw product field maps to its cleaned column (from the schema)."""
    plan = catalog_columns(products)
    rows = [(c.position, c.raw_name, c.from_details, c.clean_name) for c in plan]
    return spark.createDataFrame(
        rows, "position INT, raw_name STRING, from_details BOOLEAN, clean_name STRING")


def detail_fill_rates(products: DataFrame, details: str = "details") -> DataFrame:
    """Per details field: raw name, cleaned name, filled rows and total rows.

    One pass over the catalog computes every field's count; the result is
    unpivoted into one row per field.
    """
    plan = [c for c in catalog_columns(products, details=details) if c.from_details]
    if not plan:
        return products.sparkSession.createDataFrame(
            [], "raw_name STRING, clean_name STRING, filled BIGINT, rows BIGINT")
    aggs = [F.count(F.col(details).getField(c.raw_name)).alias(f"_f{c.position}") for c in plan]
    counts = products.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    entries = F.array(*[
        F.struct(F.lit(c.raw_name).alias("raw_name"), F.lit(c.clean_name).alias("clean_name"),
                 F.col(f"_f{c.position}").cast("long").alias("filled"))
        for c in plan])
    return (counts.select(F.inline(entries), F.col("_rows").cast("long").alias("rows")))


def codes_missing_from_catalog(reviews: DataFrame, products: DataFrame,
                               product_key: str = "asin") -> DataFrame:
    """Review product codes that no catalog row has, with their review counts.

    Reviews are counted per code first (a hot code collapses to one row
    before the shuffle), then anti-joined with the catalog's codes.
    """
    per_code = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"))
    codes = products.select(F.col(product_key).alias("asin")).distinct()
    return per_code.join(codes, "asin", "left_anti").where(F.col("asin").isNotNull())


def repeated_codes(products: DataFrame, key: str = "asin") -> DataFrame:
    """Catalog codes listed more than once: copies and distinct versions."""
    versions = products.groupBy(*products.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy(key)
            .agg(F.sum("_copies").cast("long").alias("copies"),
                 F.count(F.lit(1)).cast("long").alias("versions"))
            .where(F.col("copies") > 1))
