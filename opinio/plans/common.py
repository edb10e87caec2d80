"""Shared steps of the plans: source reads and a prepared table store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinio.operators.conform import clean_catalog, conform_reviews
from opinio.schemas import RAW_REVIEW_SCHEMA, REVIEW_COLUMNS, REVIEW_EVENT_SCHEMA
from opinio.session import prepare_session
from opinio.sources.files import read_table_file
from opinio.sources.tables import TableStore

NUMBERED_COLUMNS = REVIEW_COLUMNS + ["ID"]


# Source tables read with a declared schema; others take the file's schema
# (the catalog keeps its open-ended details struct as stored).
DECLARED = {"reviews": RAW_REVIEW_SCHEMA, "review_events": REVIEW_EVENT_SCHEMA}


def source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table_file(spark, data_dir, name, schema=DECLARED.get(name))


def source_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review records conformed to the 11 review columns (not stored)."""
    return conform_reviews(source(spark, data_dir, "reviews"))


def source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product records with cleaned, position-suffixed names (not stored)."""
    return clean_catalog(source(spark, data_dir, "products"))


def prepared_store(spark: SparkSession, data_dir: str, label: str,
                   catalog: bool = True) -> TableStore:
    """A fresh store holding numbered ``reviews`` and, optionally, ``products_metadata``.

    The reviews are loaded and numbered in one write; the stored table is
    the same as loading first and numbering in place.
    """
    from opinio.plans.batch import load_catalog_table, load_numbered_reviews_table
    store = TableStore.fresh(spark, label)
    load_numbered_reviews_table(store, source(spark, data_dir, "reviews"))
    if catalog:
        load_catalog_table(store, source(spark, data_dir, "products"))
    return store


def numbered_reviews(store: TableStore, table: str = "reviews") -> DataFrame:
    """The stored reviews with their IDs, without lineage columns."""
    return store.read(table).select(*NUMBERED_COLUMNS)
