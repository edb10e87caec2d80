"""Analytics plans over reviews and the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinio.operators import insights as ins
from opinio.operators.graph import co_purchase_components
from opinio.plans.common import source, source_catalog, source_reviews
from opinio.plans.sqlparts import JOINED_ROWS, half_up, month_of


def verified_gap_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified versus unverified mean rating per category and month."""
    return ins.verified_gap(source_reviews(spark, data_dir), source_catalog(spark, data_dir))


VERIFIED_GAP_BY_CATEGORY_MONTH_SQL = f"""
WITH j AS ({JOINED_ROWS}),
g AS (SELECT {month_of('unixReviewTime')} AS date, maincat_10,
             avg(overall) FILTER (WHERE verified) AS verified_avg,
             avg(overall) FILTER (WHERE NOT verified) AS unverified_avg
      FROM j GROUP BY 1, 2)
SELECT date, maincat_10, verified_avg, unverified_avg, verified_avg - unverified_avg AS gap
FROM g WHERE verified_avg IS NOT NULL AND unverified_avg IS NOT NULL
"""


def category_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month rolling mean rating per category and verified flag."""
    return ins.rolling_category_average(source_reviews(spark, data_dir),
                                        source_catalog(spark, data_dir))


CATEGORY_ROLLING_AVERAGE_SQL = f"""
WITH j AS ({JOINED_ROWS}),
m AS (SELECT maincat_10, verified, {month_of('unixReviewTime')} AS date,
             count(overall) AS n, sum(overall) AS s
      FROM j WHERE unixReviewTime IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.maincat_10, a.verified, a.date, sum(b.n)::BIGINT AS rolling_qty,
       CASE WHEN sum(b.n) > 0 THEN sum(b.s) / sum(b.n) END AS rolling_avg
FROM m a JOIN m b
  ON a.maincat_10 IS NOT DISTINCT FROM b.maincat_10 AND a.verified IS NOT DISTINCT FROM b.verified
 AND b.date BETWEEN a.date - INTERVAL 2 MONTH AND a.date
GROUP BY 1, 2, 3
"""


def rating_distribution_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-rating histogram per main category."""
    return ins.rating_histogram(source_reviews(spark, data_dir), source_catalog(spark, data_dir))


RATING_DISTRIBUTION_BY_CATEGORY_SQL = f"""
WITH j AS ({JOINED_ROWS})
SELECT maincat_10,
  count(*) FILTER (WHERE overall = 1) AS star_1, count(*) FILTER (WHERE overall = 2) AS star_2,
  count(*) FILTER (WHERE overall = 3) AS star_3, count(*) FILTER (WHERE overall = 4) AS star_4,
  count(*) FILTER (WHERE overall = 5) AS star_5, count(*) FILTER (WHERE overall IS NULL) AS unrated,
  count(*) FILTER (WHERE overall NOT IN (1, 2, 3, 4, 5)) AS other_rating
FROM j GROUP BY maincat_10
"""


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most reviewed products in each main category."""
    return ins.top_products(source_reviews(spark, data_dir), source_catalog(spark, data_dir))


TOP_PRODUCTS_BY_CATEGORY_SQL = """
WITH c AS (SELECT DISTINCT asin, main_cat AS maincat_10 FROM products WHERE main_cat IS NOT NULL),
n AS (SELECT asin, count(*) AS review_count FROM reviews GROUP BY asin),
r AS (SELECT c.maincat_10, n.asin, n.review_count,
             row_number() OVER (PARTITION BY c.maincat_10 ORDER BY n.review_count DESC, n.asin) AS rank
      FROM n JOIN c ON n.asin = c.asin)
SELECT maincat_10, CAST(rank AS INTEGER) AS rank, asin, review_count FROM r WHERE rank <= 10
"""


def product_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product review count, rating statistics and first and last review time."""
    return ins.product_stats(source_reviews(spark, data_dir))


PRODUCT_RATING_STATS_SQL = """
SELECT asin, count(*) AS reviews, count(overall) AS Qty, avg(overall) AS avg_rating,
       min(overall) AS min_rating, max(overall) AS max_rating,
       min(unixReviewTime) AS first_time, max(unixReviewTime) AS last_time
FROM reviews GROUP BY asin
"""


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per catalog product with its title, brand, category and review stats."""
    return ins.scorecard(source_reviews(spark, data_dir), source_catalog(spark, data_dir))


PRODUCT_SCORECARD_SQL = """
WITH p AS (SELECT asin AS asin_2, min(title) AS title_16, min(brand) AS brand_3,
                  min(main_cat) AS maincat_10 FROM products GROUP BY asin),
s AS (SELECT asin, count(*) AS n, count(overall) AS q, sum(overall) AS t,
             count(*) FILTER (WHERE verified) AS v FROM reviews GROUP BY asin)
SELECT p.asin_2, p.title_16, p.brand_3, p.maincat_10, coalesce(s.n, 0) AS reviews,
       coalesce(s.q, 0) AS Qty, CASE WHEN s.q > 0 THEN s.t / s.q END AS avg_rating,
       CASE WHEN s.n > 0 THEN s.v / s.n END AS verified_share
FROM p LEFT JOIN s ON p.asin_2 = s.asin
"""


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-reviewer activity: count, verified count, products, mean rating, period."""
    return ins.reviewer_stats(source_reviews(spark, data_dir))


REVIEWER_ACTIVITY_SQL = """
SELECT reviewerID, count(*) AS reviews, count(*) FILTER (WHERE verified) AS verified_reviews,
       count(DISTINCT asin) AS products, avg(overall) AS avg_rating,
       min(unixReviewTime) AS first_time, max(unixReviewTime) AS last_time
FROM reviews WHERE reviewerID IS NOT NULL GROUP BY reviewerID
"""


def approx_reviewers_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reviewers per category and month, exact review rows."""
    return ins.approx_reviewers(source_reviews(spark, data_dir), source_catalog(spark, data_dir))


def approx_median_rating_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower quartile, median and upper quartile rating per main category."""
    return ins.rating_quartiles(source_reviews(spark, data_dir), source_catalog(spark, data_dir))


def event_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery-lag percentiles per broker partition, with exact counts and maxima."""
    return ins.delivery_lag(source(spark, data_dir, "review_events"))


def co_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected clusters of catalog products through their also-bought links."""
    return co_purchase_components(source(spark, data_dir, "products"))


def verified_share_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified and unverified review counts and the verified share per category and month."""
    return ins.verified_share(source_reviews(spark, data_dir), source_catalog(spark, data_dir))


VERIFIED_SHARE_BY_CATEGORY_MONTH_SQL = f"""
WITH j AS ({JOINED_ROWS})
SELECT {month_of('unixReviewTime')} AS date, maincat_10, count(*) AS reviews,
       count(*) FILTER (WHERE verified) AS verified_reviews,
       count(*) FILTER (WHERE NOT verified) AS unverified_reviews,
       CASE WHEN count(verified) > 0
            THEN count(*) FILTER (WHERE verified) / count(verified) END AS verified_share
FROM j GROUP BY 1, 2
"""


def monthly_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating statistics per month and verified flag across all categories."""
    return ins.monthly_rating_summary(source_reviews(spark, data_dir), source_catalog(spark, data_dir))


MONTHLY_RATING_SUMMARY_SQL = f"""
WITH j AS ({JOINED_ROWS})
SELECT {month_of('unixReviewTime')} AS date, verified,
       {half_up('sum(overall)', 'count(overall)')} AS Average,
       min(overall) AS Min_rate, max(overall) AS Max_rate,
       floor((40 * sum(overall) + count(overall)) / nullif(2 * count(overall), 0)) / 100 AS efficiency_rate,
       count(overall) AS Qty, round(stddev_samp(overall), 2) AS sDeviation
FROM j GROUP BY 1, 2
"""


def review_text_length_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text lengths per main category and rating, to spot cut-off or padded texts."""
    return ins.text_lengths(source_reviews(spark, data_dir), source_catalog(spark, data_dir))


REVIEW_TEXT_LENGTH_BY_CATEGORY_SQL = """
WITH t AS (SELECT p.main_cat AS maincat_10, r.overall, length(r.reviewText) AS raw,
                  length(trim(r.reviewText, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160))) AS len
           FROM reviews r JOIN products p ON r.asin = p.asin),
m AS (SELECT *, max(len) OVER (PARTITION BY maincat_10, overall) AS longest FROM t)
SELECT maincat_10, overall, count(*) AS reviews, count(len) AS texts,
       count(*) FILTER (WHERE len = 0) AS empty_texts, count(*) FILTER (WHERE raw > len) AS padded_texts,
       min(len) AS min_length, quantile_disc(len, 0.25) AS p25_length, quantile_disc(len, 0.5) AS p50_length,
       quantile_disc(len, 0.75) AS p75_length, max(len) AS max_length,
       count(*) FILTER (WHERE len = longest) AS at_max_length, avg(len) AS avg_length
FROM m GROUP BY 1, 2
"""
