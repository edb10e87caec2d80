"""Series the dashboard charts read from the monthly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_volume_series(summary: DataFrame, category: str) -> DataFrame:
    """``(date, Qty)`` of one category, one point per verified value."""
    return (summary.where(F.col("maincat_10") == F.lit(category))
            .select("date", "Qty").orderBy(F.col("date").asc_nulls_first()))


def category_volume_combined(summary: DataFrame, category: str) -> DataFrame:
    """``(date, Qty)`` of one category with all verified values summed per month."""
    return (summary.where(F.col("maincat_10") == F.lit(category))
            .groupBy("date").agg(F.sum("Qty").cast("long").alias("Qty"))
            .orderBy(F.col("date").asc_nulls_first()))


def category_rating_series(summary: DataFrame, category: str, verified: bool = True) -> DataFrame:
    """``(date, Average)`` of one category and verified value."""
    return (summary.where((F.col("maincat_10") == F.lit(category))
                          & (F.col("verified") == F.lit(verified)))
            .select("date", "Average").orderBy(F.col("date").asc_nulls_first()))


def dashboard_series(summary: DataFrame, categories: DataFrame) -> DataFrame:
    """Volume and rating points of every category the dashboard offers.

    The category list is a small dimension (one row per offered category)
    and the summary is bounded by months x categories x 3, so this join is
    cheap whichever strategy Spark picks.
    """
    offered = categories.select(F.col("category"), F.col("position").cast("long"))
    joined = summary.join(offered, summary["maincat_10"] == offered["category"], "inner")
    return joined.select("category", "position", "date", "verified", "Qty", "Average")
