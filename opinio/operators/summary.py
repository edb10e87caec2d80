"""Monthly rating statistics per product category.

The summary is defined over reviews joined to catalog rows. Reviews are the
large, skewed side (one product code can hold a large share of all rows), so
they are first reduced to one row per (product, month, verified) with
count, sum, sum of squares, minimum and maximum; that small table is joined
to the catalog and rolled up. Every measure is recomputed exactly from those
parts, so the result equals aggregating the full join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.functions.columns import rating_efficiency, review_month
from opinio.operators.joins import product_categories
from opinio.schemas import PRODUCT_KEY

_PARTS = ["_n", "_s", "_ss", "_min", "_max", "_rows"]


def rating_parts(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Mergeable rating parts per group: count, sum, sum of squares, min, max, rows."""
    r = F.col("overall")
    return df.groupBy(*keys).agg(
        F.count(r).alias("_n"), F.sum(r).alias("_s"), F.sum(r * r).alias("_ss"),
        F.min(r).alias("_min"), F.max(r).alias("_max"), F.count(F.lit(1)).alias("_rows"))


def merge_parts(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Roll mergeable parts up to coarser keys."""
    return df.groupBy(*keys).agg(
        F.sum("_n").alias("_n"), F.sum("_s").alias("_s"), F.sum("_ss").alias("_ss"),
        F.min("_min").alias("_min"), F.max("_max").alias("_max"), F.sum("_rows").alias("_rows"))


def sample_stddev(n: Column, s: Column, ss: Column) -> Column:
    """Sample standard deviation from count, sum and sum of squares.

    ``(n*ss - s*s) / (n*(n-1))`` has a single rounding step, so whole-number
    ratings give the exact variance whenever it is representable.
    """
    nd = n.cast("double")
    var = (nd * ss - s * s) / (nd * (nd - F.lit(1.0)))
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def summary_measures(n: str = "_n", s: str = "_s", ss: str = "_ss",
                     mn: str = "_min", mx: str = "_max") -> list[Column]:
    """Average, Min_rate, Max_rate, efficiency_rate, Qty and sDeviation."""
    qty = F.coalesce(F.col(n), F.lit(0)).cast("long")
    has = qty > 0
    return [
        F.when(has, F.round(F.col(s) / qty.cast("double"), 2)).alias("Average"),
        F.when(has, F.col(mn)).alias("Min_rate"),
        F.when(has, F.col(mx)).alias("Max_rate"),
        F.when(has, rating_efficiency(F.col(s), qty)).alias("efficiency_rate"),
        qty.alias("Qty"),
        F.round(sample_stddev(qty, F.col(s), F.col(ss)), 2).alias("sDeviation"),
    ]


def monthly_product_parts(reviews: DataFrame) -> DataFrame:
    """Reviews reduced to rating parts per (asin, month, verified)."""
    rv = reviews.select("asin", review_month("unixReviewTime").alias("date"),
                        "verified", "overall")
    return rating_parts(rv, ["asin", "date", "verified"])


def category_month_summary(reviews: DataFrame, catalog: DataFrame,
                           product_key: str = PRODUCT_KEY,
                           category: str = "maincat_10") -> DataFrame:
    """Rating statistics per (month, main category, verified flag).

    Equals grouping the inner join of reviews and catalog rows by
    ``date, maincat_10, verified``: NULL keys form their own groups, months
    without rows are absent, and a product listed twice counts its reviews
    twice. Rows are ordered by date with NULL first.
    """
    parts = monthly_product_parts(reviews)
    cats = product_categories(catalog, product_key, category)
    joined = parts.join(cats, "asin", "inner")
    rolled = merge_parts(joined, ["date", "maincat_10", "verified"])
    return (rolled.select("date", "maincat_10", "verified", *summary_measures())
            .orderBy(F.col("date").asc_nulls_first()))


def summary_from_joined(joined: DataFrame) -> DataFrame:
    """The same summary computed directly from already-joined rows."""
    rv = joined.select(review_month("unixReviewTime").alias("date"), "maincat_10",
                       "verified", "overall")
    parts = rating_parts(rv, ["date", "maincat_10", "verified"])
    return (parts.select("date", "maincat_10", "verified", *summary_measures())
            .orderBy(F.col("date").asc_nulls_first()))
