"""Batch pipeline: load, number, join, summarize and publish.

Store-level jobs mirror the steps a data team runs on a schedule; the plan
functions at the bottom run them on a folder of source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.operators.conform import clean_catalog, conform_reviews, distinct_detail_keys
from opinio.operators.ids import number_reviews as numbered
from opinio.operators.joins import join_products
from opinio.operators.summary import category_month_summary as summarize
from opinio.plans import marks
from opinio.plans.common import (NUMBERED_COLUMNS, numbered_reviews, prepared_store, source,
                                 source_catalog, source_reviews)
from opinio.plans.profiling import NUMBERED_REVIEWS_SQL
from opinio.plans.sqlparts import CONFORMED_REVIEWS
from opinio.schemas import DETAIL_KEYS, RAW_PRODUCT_JSON_SCHEMA, RAW_REVIEW_JSON_SCHEMA, REVIEW_COLUMNS, SUMMARY_COLUMNS
from opinio.session import scratch_tables
from opinio.sources.files import export_csv, read_summary_csv, scan_json_tree, with_source_file
from opinio.sources.tables import TableStore

LOAD_ID = "load_id"
JOINED_COMMENT = "Reviews joined to their product rows, with the 22 product columns the analysis uses"


def load_reviews_table(store: TableStore, raw: DataFrame, table: str = "reviews",
                       load_id: str = "batch-load") -> DataFrame:
    """Store raw review records as ``reviews``; fails if the table exists.

    Each row keeps its source file as lineage after the review columns and
    the load it came from as the table's partition column.
    """
    if "source_file" not in raw.columns:
        raw = with_source_file(raw)
    rows = conform_reviews(raw, keep=("source_file",)).withColumn(LOAD_ID, F.lit(load_id))
    return store.create(rows, table, partition_by=[LOAD_ID])


def load_numbered_reviews_table(store: TableStore, raw: DataFrame, table: str = "reviews",
                                load_id: str = "batch-load") -> DataFrame:
    """Load raw review records and number them in a single write."""
    if "source_file" not in raw.columns:
        raw = with_source_file(raw)
    marks.forget(store)
    with scratch_tables(store.spark, "numbering") as stored:
        rows = numbered(conform_reviews(raw, keep=("source_file",)), stored=stored)
        rows = rows.select(*NUMBERED_COLUMNS, "source_file").withColumn(LOAD_ID, F.lit(load_id))
        return store.create(rows, table, partition_by=[LOAD_ID])


def load_catalog_table(store: TableStore, raw: DataFrame, table: str = "products_metadata",
                       detail_keys: list[str] | None = None) -> DataFrame:
    """Store raw product records with expanded details and cleaned names.

    ``details`` may be a struct or an open-ended ``map<string,string>`` (as
    read from JSON files); for a map the distinct keys are found first.
    """
    if "source_file" not in raw.columns:
        raw = with_source_file(raw)
    if detail_keys is None and isinstance(raw.schema["details"].dataType, T.MapType):
        detail_keys = distinct_detail_keys(raw)
    return store.create(clean_catalog(raw, detail_keys, keep_lineage=True), table)


def number_reviews_table(store: TableStore, table: str = "reviews") -> DataFrame:
    """Rewrite ``reviews`` with dense IDs 1..N ordered by rating, NULL first."""
    current = store.read(table)
    extra = [c for c in current.columns if c not in REVIEW_COLUMNS and c != "ID"]
    with scratch_tables(store.spark, "numbering") as stored:
        rows = numbered(current.select(*REVIEW_COLUMNS, *extra), stored=stored)
        out = store.replace(rows.select(*NUMBERED_COLUMNS, *extra), table, partition_by=[LOAD_ID])
    marks.forget(store)
    return out


def join_reviews_table(store: TableStore, reviews: str = "reviews",
                       catalog: str = "products_metadata",
                       table: str = "reviews_x_product") -> DataFrame:
    """Create or replace ``reviews_x_product`` from the stored tables."""
    joined = join_products(numbered_reviews(store, reviews), store.read(catalog))
    return store.replace(joined, table, comment=JOINED_COMMENT)


def summarize_table(store: TableStore, reviews: str = "reviews",
                    catalog: str = "products_metadata",
                    table: str = "summary_score_reviews",
                    joined: str | None = "reviews_x_product") -> DataFrame:
    """Create or replace the monthly summary, then drop the joined relation.

    The summary is computed from the stored reviews and catalog with the
    reviews pre-aggregated before the join (see :mod:`opinio.operators.summary`),
    which gives the same rows as aggregating the saved join.
    """
    return save_summary(store, summarize(store.read(reviews), store.read(catalog)), table, joined)


def save_summary(store: TableStore, rows: DataFrame, table: str = "summary_score_reviews",
                 joined: str | None = "reviews_x_product") -> DataFrame:
    """Create or replace the summary table from ``rows``; drop the joined relation."""
    store.replace(rows, table)
    if joined:
        store.drop(joined)
    return summary_rows(store, table)


def summary_rows(store: TableStore, table: str = "summary_score_reviews") -> DataFrame:
    return store.read(table).select(*SUMMARY_COLUMNS).orderBy(F.col("date").asc_nulls_first())


def publish_summary(store: TableStore, path: str, table: str = "summary_score_reviews") -> DataFrame:
    """Export the summary as one headed CSV file and return it read back."""
    export_csv(store.read(table).select(*SUMMARY_COLUMNS), path, order_by=["date", "maincat_10", "verified"])
    return read_summary_csv(store.spark, path)


def remove_repeats_from_table(store: TableStore, table: str = "reviews") -> DataFrame:
    """Rewrite numbered reviews without exact repeats.

    Each review keeps its smallest ID, with the lineage and load of that row,
    so later loads and ingests go on as before.
    """
    def without_repeats(rows: DataFrame) -> DataFrame:
        extra = [c for c in rows.columns if c not in NUMBERED_COLUMNS]
        first = F.min(F.struct("ID", *extra)).alias("first")
        return rows.groupBy(*REVIEW_COLUMNS).agg(first).select(*REVIEW_COLUMNS, "first.*")

    store.rewrite(table, without_repeats)
    marks.forget(store)
    return numbered_reviews(store, table)


def build_dashboard(store: TableStore, review_root: str, product_root: str, export_path: str,
                    spread_to: int | None = None) -> DataFrame:
    """First build of all tables and the dashboard's CSV from raw gzipped JSON files.

    Files lie one folder below each root. Fields and detail keys that some or
    all of them lack still get their columns, so column positions don't depend
    on the delivery; further detail keys are added. ``spread_to`` deals the
    reviews over that many tasks after reading, as gzipped files can't be split.
    """
    reviews = scan_json_tree(store.spark, review_root, RAW_REVIEW_JSON_SCHEMA, spread_to=spread_to)
    products = scan_json_tree(store.spark, product_root, RAW_PRODUCT_JSON_SCHEMA)
    load_reviews_table(store, reviews)
    load_catalog_table(store, products, detail_keys=sorted({*DETAIL_KEYS, *distinct_detail_keys(products)}))
    number_reviews_table(store)
    join_reviews_table(store)
    summarize_table(store, joined=None)
    return publish_summary(store, export_path)


# -- plans over a folder of source tables -------------------------------------

def remove_repeated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the reviews, then clean the stored table of exact repeats."""
    return remove_repeats_from_table(prepared_store(spark, data_dir, "remove_repeats", catalog=False))


def load_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every raw review record into a new ``reviews`` table."""
    store = TableStore.fresh(spark, "load_reviews")
    load_reviews_table(store, source(spark, data_dir, "reviews"))
    return store.read("reviews").select(*REVIEW_COLUMNS)


def load_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw catalog into a new ``products_metadata`` table."""
    store = TableStore.fresh(spark, "load_catalog")
    stored = load_catalog_table(store, source(spark, data_dir, "products"))
    return stored.drop("source_file")


def number_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews and rewrite them with dense IDs ordered by rating."""
    store = TableStore.fresh(spark, "number_reviews")
    load_reviews_table(store, source(spark, data_dir, "reviews"))
    number_reviews_table(store)
    return numbered_reviews(store)


def join_reviews_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save numbered reviews joined to their product rows as ``reviews_x_product``."""
    store = prepared_store(spark, data_dir, "join_reviews")
    return join_reviews_table(store)


def _summary_store(spark: SparkSession, data_dir: str, label: str) -> TableStore:
    """A fresh store holding the summary built straight from the source tables.

    Review IDs play no part in the summary, so the source reviews are read
    as they are (4 of their columns) instead of being stored and numbered
    first.
    """
    store = TableStore.fresh(spark, label)
    save_summary(store, summarize(source_reviews(spark, data_dir), source_catalog(spark, data_dir)))
    return store


def category_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``summary_score_reviews``: monthly rating statistics per category.

    The wide joined table is not needed for the summary and is dropped if
    an earlier run left one behind.
    """
    return summary_rows(_summary_store(spark, data_dir, "category_summary"))


def export_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly summary as one CSV file; return the file read back."""
    store = _summary_store(spark, data_dir, "export_summary")
    return publish_summary(store, store.path_for("exports/summary_score_reviews"))


def reload_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported summary CSV back with declared types."""
    store = _summary_store(spark, data_dir, "reload_summary")
    path = store.path_for("exports/summary_score_reviews")
    export_csv(store.read("summary_score_reviews").select(*SUMMARY_COLUMNS), path, order_by=["date", "maincat_10", "verified"])
    return read_summary_csv(spark, path)


# -- reference SQL of the plans (DuckDB over the raw source tables) -----------


LOAD_RAW_REVIEWS_SQL = CONFORMED_REVIEWS

NUMBER_REVIEWS_SQL = NUMBERED_REVIEWS_SQL

# Raw detail keys of the catalog in column order, with their cleaned names.
_DETAIL_COLUMNS_SQL = """
details[E'\\n Item Weight:'] AS ItemWeight_17,
details[E'\\n Package Dimensions:'] AS PackageDimensions_18,
details[E'\\n Product Dimensions:'] AS ProductDimensions_19,
details[' Date first listed:'] AS Datefirstlisted_20,
details[' UNSPSC Code:'] AS UNSPSCCode_21"""

_TOP_COLUMNS_SQL = """
also_buy AS alsobuy_0, also_view AS alsoview_1, asin AS asin_2, brand AS brand_3,
category AS category_4, date AS date_5, description AS description_6, feature AS feature_7,
fit AS fit_8, image AS image_9, main_cat AS maincat_10, price AS price_11, rank AS rank_12,
similar_item AS similaritem_13, tech1 AS tech1_14, tech2 AS tech2_15, title AS title_16"""

LOAD_PRODUCT_CATALOG_SQL = f"""
SELECT {_TOP_COLUMNS_SQL}, {_DETAIL_COLUMNS_SQL},
details['ASIN:'] AS ASIN_22, details['ASIN: '] AS ASIN_23, details['ISBN-10:'] AS ISBN10_24,
details['Language:'] AS Language_25, details['Shipping Weight:'] AS ShippingWeight_26
FROM products
"""

JOIN_REVIEWS_PRODUCTS_SQL = f"""
SELECT r.*, p.* FROM ({NUMBERED_REVIEWS_SQL}) r
JOIN (SELECT {_TOP_COLUMNS_SQL}, {_DETAIL_COLUMNS_SQL} FROM products) p ON r.asin = p.asin_2
"""
