"""Dashboard plans: the chart series derived from the monthly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinio.operators import dashboard as dash
from opinio.operators.summary import category_month_summary
from opinio.plans.common import source, source_catalog, source_reviews
from opinio.plans.sqlparts import month_of, half_up

# The dashboard's default selection.
DEFAULT_CATEGORY = "Home & Kitchen"
DEFAULT_VERIFIED = True


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly summary rows computed from the source tables (not stored)."""
    return category_month_summary(source_reviews(spark, data_dir), source_catalog(spark, data_dir))


def category_volume_series(spark: SparkSession, data_dir: str,
                           category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Monthly review volume of one category, one point per verified value."""
    return dash.category_volume_series(_summary(spark, data_dir), category)


def category_volume_combined(spark: SparkSession, data_dir: str,
                             category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Monthly review volume of one category, verified values summed."""
    return dash.category_volume_combined(_summary(spark, data_dir), category)


def category_rating_series(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY,
                           verified: bool = DEFAULT_VERIFIED) -> DataFrame:
    """Monthly average rating of one category and verified value."""
    return dash.category_rating_series(_summary(spark, data_dir), category, verified)


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and rating series of every category the dashboard offers."""
    return dash.dashboard_series(_summary(spark, data_dir),
                                 source(spark, data_dir, "dashboard_categories"))


# Monthly summary over the raw tables, rounding half-up exactly.
CATEGORY_MONTH_SUMMARY_SQL = f"""
WITH j AS (SELECT r.overall, r.unixReviewTime, r.verified, p.main_cat AS maincat_10
           FROM reviews r JOIN products p ON r.asin = p.asin)
SELECT {month_of('unixReviewTime')} AS date, maincat_10, verified,
       {half_up('sum(overall)', 'count(overall)')} AS Average,
       min(overall) AS Min_rate, max(overall) AS Max_rate,
       floor((40 * sum(overall) + count(overall)) / nullif(2 * count(overall), 0)) / 100 AS efficiency_rate,
       count(overall) AS Qty, round(stddev_samp(overall), 2) AS sDeviation
FROM j GROUP BY 1, 2, 3 ORDER BY 1 NULLS FIRST
"""

CATEGORY_VOLUME_SERIES_SQL = f"""
SELECT date, Qty FROM ({CATEGORY_MONTH_SUMMARY_SQL}) WHERE maincat_10 = 'Home & Kitchen'
"""

CATEGORY_VOLUME_COMBINED_SQL = f"""
SELECT date, sum(Qty)::BIGINT AS Qty FROM ({CATEGORY_MONTH_SUMMARY_SQL})
WHERE maincat_10 = 'Home & Kitchen' GROUP BY date
"""

CATEGORY_RATING_SERIES_SQL = f"""
SELECT date, Average FROM ({CATEGORY_MONTH_SUMMARY_SQL})
WHERE maincat_10 = 'Home & Kitchen' AND verified = true
"""

DASHBOARD_SERIES_SQL = f"""
SELECT c.category, c.position, s.date, s.verified, s.Qty, s.Average
FROM ({CATEGORY_MONTH_SUMMARY_SQL}) s JOIN dashboard_categories c ON s.maincat_10 = c.category
"""
