"""Joins of reviews to the product catalog and to model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.schemas import JOINED_PRODUCT_COLUMNS, PRODUCT_KEY


def join_products(reviews: DataFrame, catalog: DataFrame,
                  product_columns: list[str] | None = None,
                  review_key: str = "asin", product_key: str = PRODUCT_KEY) -> DataFrame:
    """Inner equi-join of reviews to catalog rows on the exact product code.

    Output: every review column, then the chosen product columns. Reviews
    without a product (or with a NULL code) drop out; a product listed k
    times gives k rows per review. Spark picks the join strategy from the
    sizes it sees at run time, and adaptive execution splits a hot product
    code's partition.
    """
    product_columns = list(product_columns or JOINED_PRODUCT_COLUMNS)
    if product_key not in product_columns:
        raise ValueError(f"product columns must include the key {product_key}")
    right = catalog.select(*product_columns)
    joined = reviews.join(right, reviews[review_key] == right[product_key], "inner")
    return joined.select(*[reviews[c] for c in reviews.columns], *[right[c] for c in product_columns])


def attach_scores(reviews: DataFrame, scores: DataFrame, key: str = "ID") -> DataFrame:
    """Inner join of reviews to per-review scores on ID, keeping review column order."""
    extra = [c for c in scores.columns if c != key]
    return reviews.join(scores, key, "inner").select(*reviews.columns, *extra)


def product_categories(catalog: DataFrame, product_key: str = PRODUCT_KEY,
                       category: str = "maincat_10") -> DataFrame:
    """``(asin, maincat_10)`` per catalog row, repeats kept (they multiply joins)."""
    return catalog.select(F.col(product_key).alias("asin"), F.col(category).alias("maincat_10"))
