"""Profiling plans: counts, time marks, repeats and catalog inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.operators import profiling as prof
from opinio.operators.conform import catalog_columns
from opinio.operators.ids import max_id
from opinio.operators.transforms import filter_id_range, preview
from opinio.plans.common import numbered_reviews, prepared_store, source, source_catalog, source_reviews
from opinio.plans.sqlparts import CONFORMED_REVIEWS, month_of
from opinio.schemas import REVIEW_COLUMNS


def review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, distinct (rows without NULLs) and distinct-with-NULLs review rows."""
    return prof.row_counts(source_reviews(spark, data_dir).select(*REVIEW_COLUMNS))


REVIEW_COUNTS_SQL = f"""
WITH r AS ({CONFORMED_REVIEWS})
SELECT (SELECT count(*) FROM r) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM r WHERE asin IS NOT NULL AND image IS NOT NULL
          AND overall IS NOT NULL AND reviewText IS NOT NULL AND reviewerID IS NOT NULL
          AND reviewerName IS NOT NULL AND style IS NOT NULL AND summary IS NOT NULL
          AND unixReviewTime IS NOT NULL AND verified IS NOT NULL AND vote IS NOT NULL)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM r)) AS distinct_rows_with_nulls
"""


def monthly_verified_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean rating of verified reviews per UTC month."""
    return prof.monthly_average_rating(source_reviews(spark, data_dir), verified=True)


MONTHLY_VERIFIED_AVERAGE_SQL = f"""
SELECT {month_of('unixReviewTime')} AS date, avg(overall) AS avg_overall
FROM reviews WHERE verified = true GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def monthly_unverified_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unverified reviews with a reviewer code per UTC month."""
    return prof.monthly_review_count(source_reviews(spark, data_dir), verified=False)


MONTHLY_UNVERIFIED_COUNT_SQL = f"""
SELECT {month_of('unixReviewTime')} AS date, count(reviewerID) AS review_count
FROM reviews WHERE verified = false GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def review_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored review time, the ingest's high-water mark."""
    return prof.max_review_time(source_reviews(spark, data_dir))


REVIEW_HIGH_WATER_MARK_SQL = "SELECT max(unixReviewTime) AS max_time FROM reviews"


def review_id_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest stored review ID (0 for an empty table)."""
    store = prepared_store(spark, data_dir, "id_base", catalog=False)
    return max_id(numbered_reviews(store))


REVIEW_ID_BASE_SQL = "SELECT count(*) AS max_id FROM reviews"


def review_id_slice(spark: SparkSession, data_dir: str, lo: int = 401, hi: int = 800) -> DataFrame:
    """Numbered reviews with ``lo <= ID <= hi``: one scoring batch's input."""
    store = prepared_store(spark, data_dir, "id_slice", catalog=False)
    return filter_id_range(numbered_reviews(store), lo, hi).select("ID", "reviewText")


def review_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` numbered reviews with the smallest IDs, ordered by ID."""
    store = prepared_store(spark, data_dir, "preview", catalog=False)
    return preview(numbered_reviews(store), n, order_by=["ID"])


# Numbering order of stored reviews, as SQL.
REVIEW_ORDER_SQL = ("overall NULLS FIRST, asin NULLS FIRST, unixReviewTime NULLS FIRST, "
                    "reviewerID NULLS FIRST, reviewerName NULLS FIRST, summary NULLS FIRST, "
                    "reviewText NULLS FIRST, verified NULLS FIRST, vote NULLS FIRST, "
                    "style NULLS FIRST, image NULLS FIRST")

NUMBERED_REVIEWS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY {REVIEW_ORDER_SQL}) AS ID FROM ({CONFORMED_REVIEWS})
"""

REVIEW_ID_SLICE_SQL = f"""
SELECT ID, reviewText FROM ({NUMBERED_REVIEWS_SQL}) WHERE ID BETWEEN 401 AND 800
"""

REVIEW_PREVIEW_SQL = f"""
SELECT * FROM ({NUMBERED_REVIEWS_SQL}) WHERE ID <= 10 ORDER BY ID
"""


def product_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw product field maps to its cleaned, position-suffixed name."""
    return prof.catalog_column_inventory(spark, source(spark, data_dir, "products"))


def detail_key_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product detail key: raw spelling, cleaned name, filled and total rows."""
    return prof.detail_fill_rates(source(spark, data_dir, "products"))


def product_code_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product code beside the two detail columns whose names clean alike."""
    products = source(spark, data_dir, "products")
    names = {c.raw_name: c.clean_name for c in catalog_columns(products) if c.from_details}
    cleaned = source_catalog(spark, data_dir)
    pick = [F.col(names[k]) if k in names else F.lit(None).cast("string").alias(k)
            for k in ("ASIN:", "ASIN: ")]
    return cleaned.select("asin_2", *pick)


PRODUCT_CODE_COLUMNS_SQL = """
SELECT asin AS asin_2, details."ASIN:" AS ASIN_22, details."ASIN: " AS ASIN_23 FROM products
"""


def repeated_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog codes listed more than once, with copies and distinct versions."""
    return prof.repeated_codes(source(spark, data_dir, "products"))


REPEATED_PRODUCT_CODES_SQL = """
WITH v AS (SELECT *, count(*) AS c FROM products GROUP BY ALL)
SELECT asin, sum(c)::BIGINT AS copies, count(*) AS versions FROM v GROUP BY asin HAVING sum(c) > 1
"""


def repeated_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review records occurring more than once, with how often."""
    raw = source(spark, data_dir, "reviews")
    cols = ["asin", "image", "overall", "reviewText", "reviewTime", "reviewerID",
            "reviewerName", "style", "summary", "unixReviewTime", "verified", "vote"]
    return prof.repeated_rows(raw.select(*cols))


REPEATED_REVIEW_ROWS_SQL = """
SELECT asin, image, overall, reviewText, reviewTime, reviewerID, reviewerName, style, summary,
       unixReviewTime, verified, vote, count(*) AS copies
FROM reviews GROUP BY ALL HAVING count(*) > 1
"""


def reviews_without_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review product codes missing from the catalog, with their review counts."""
    return prof.codes_missing_from_catalog(source_reviews(spark, data_dir),
                                           source(spark, data_dir, "products"))


REVIEWS_WITHOUT_PRODUCT_SQL = """
SELECT asin, count(*) AS reviews FROM reviews
WHERE asin NOT IN (SELECT asin FROM products) GROUP BY asin
"""


def review_export_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined reviews projected to product, rating, headline, reviewer and flag."""
    reviews = source_reviews(spark, data_dir).select("asin", "overall", "summary",
                                                     "reviewerID", "verified")
    codes = source_catalog(spark, data_dir).select("asin_2")
    joined = reviews.join(codes, reviews["asin"] == codes["asin_2"], "inner")
    return joined.select("asin", "overall", "summary", "reviewerID", "verified")


REVIEW_EXPORT_EXTRACT_SQL = """
SELECT r.asin, r.overall, r.summary, r.reviewerID, r.verified
FROM reviews r JOIN products p ON r.asin = p.asin
"""
