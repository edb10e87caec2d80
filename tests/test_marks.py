"""Per-load marks of the reviews table."""

from __future__ import annotations

from pyspark.sql import functions as F

from opinio.plans import marks
from opinio.plans.batch import load_numbered_reviews_table, number_reviews_table
from opinio.sources.tables import TableStore


def _store(spark):
    store = TableStore.fresh(spark, "marks_test")
    raw = spark.createDataFrame([("A", 5.0, 100), ("B", 4.0, 90), ("C", None, None)],
                                "asin STRING, overall DOUBLE, unixReviewTime BIGINT")
    load_numbered_reviews_table(store, raw)
    return store


def test_marks_are_measured_once_and_exclude_a_load(spark):
    store = _store(spark)
    assert not store.exists(marks.MARKS)
    assert marks.base_and_mark(store) == (3, 100)
    assert store.exists(marks.MARKS)
    extra = (store.read("reviews").limit(1).drop("load_id")
             .withColumn("ID", F.lit(11).cast("long")).withColumn("unixReviewTime", F.lit(500).cast("long"))
             .checkpoint(eager=True))
    store.write_partition(extra, "reviews", "load_id", "stream-x-000000000001")
    # The new load has no mark yet; it is measured from its own partition.
    assert marks.base_and_mark(store) == (11, 500)
    assert marks.base_and_mark(store, exclude="stream-x-000000000001") == (3, 100)
    assert marks.loads_overlapping(store, 400, 600, "stream-x-", "none") == ["stream-x-000000000001"]
    assert marks.loads_overlapping(store, 1, 99, "stream-x-", "none") == []


def test_renumbering_forgets_marks(spark):
    store = _store(spark)
    marks.base_and_mark(store)
    number_reviews_table(store)
    assert not store.exists(marks.MARKS)
    assert marks.base_and_mark(store) == (3, 100)


def test_empty_table_has_base_zero(spark):
    store = TableStore.fresh(spark, "marks_empty")
    raw = spark.createDataFrame([], "asin STRING, overall DOUBLE, unixReviewTime BIGINT")
    load_numbered_reviews_table(store, raw)
    assert marks.base_and_mark(store) == (0, None)
