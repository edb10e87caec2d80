"""The joined table after new loads and catalog deliveries, against a full join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from opinio.operators.joins import join_products
from opinio.plans import marks
from opinio.plans.batch import LOAD_ID
from opinio.plans.common import NUMBERED_COLUMNS, numbered_reviews
from opinio.plans.joined import CODE_PART, JoinedReviews
from opinio.schemas import JOINED_PRODUCT_COLUMNS, REVIEW_SCHEMA
from opinio.sources.tables import TableStore


def _reviews(spark, codes, first_id, load):
    rows = spark.createDataFrame([(c, first_id + i) for i, c in enumerate(codes)], "asin string, ID long")
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA.fields if f.name != "asin"]
    return rows.select("*", *empty).select(*NUMBERED_COLUMNS, F.lit(load).alias(LOAD_ID))


def _catalog(spark, records):
    rows = spark.createDataFrame(records, "asin_2 string, maincat_10 string")
    missing = [F.lit(None).cast("string").alias(c) for c in JOINED_PRODUCT_COLUMNS if c not in rows.columns]
    return rows.select("*", *missing)


@pytest.fixture
def joined(spark):
    store = TableStore.fresh(spark, "joined_reviews")
    store.create(_reviews(spark, ["A", "A", "B", "C", "X"], 1, "base"), "reviews", partition_by=[LOAD_ID])
    store.create(_catalog(spark, [("A", "Books"), ("A", "Books"), ("B", None), ("C", "Toys"), (None, "Lost")]), "products_metadata")
    table = JoinedReviews(store, code_parts=3)
    table.build()
    return table


def _state(joined):
    """The table's rows, which must be those of a full join."""
    store = joined.store
    want = join_products(numbered_reviews(store), store.read("products_metadata"))
    rows = sorted(map(repr, joined.read().collect()))
    assert joined.read().columns == want.columns
    assert rows == sorted(map(repr, want.collect()))
    return rows


@pytest.mark.parametrize("products_first", [True, False])
def test_changes_in_any_order_and_again(spark, joined, products_first):
    assert len(_state(joined)) == 6
    # B is moved, A has one record instead of two, and X is new.
    delivery = _catalog(spark, [("A", "Books"), ("B", "Music"), ("X", "Unlisted"), (None, "Lost")])

    def new_reviews():
        if "new" not in marks.stored_loads(joined.store):
            joined.store.append(_reviews(spark, ["A", "X", "Y"], 10, "new"), "reviews")
        joined.take_in_reviews()
        return _state(joined)

    def new_products():
        joined.take_in_products(delivery)
        return _state(joined)

    steps = [new_products, new_reviews] if products_first else [new_reviews, new_products]
    after = [step() for step in steps][-1]
    assert len(after) == 7 and sum("Unlisted" in r for r in after) == 2
    for step in steps:
        assert step() == after
    assert joined.store.read("products_metadata").where("asin_2 IS NULL").count() == 1


def test_an_interrupted_update_is_done_again_and_merged_loads_count_once(spark, joined):
    store = joined.store
    before = joined._known()
    store.append(_reviews(spark, ["A", "B"], 10, "one").unionByName(_reviews(spark, ["C"], 20, "two")), "reviews")
    joined.take_in_reviews()
    after = _state(joined)
    # As if the run had ended before it noted the new loads.
    joined._remember(sorted(before[0]), before[1])
    joined.take_in_reviews()
    assert _state(joined) == after
    store.rewrite("reviews", lambda rows: rows.withColumn(LOAD_ID, F.when(F.col(LOAD_ID) == "base", "base").otherwise("merged")))
    joined.take_in_reviews()
    assert _state(joined) == after


def test_empty_tables(spark):
    store = TableStore.fresh(spark, "joined_nothing")
    store.create(_reviews(spark, ["A"], 1, "base").limit(0), "reviews", partition_by=[LOAD_ID])
    store.create(_catalog(spark, [("A", "Books")]).limit(0), "products_metadata")
    joined = JoinedReviews(store)
    joined.take_in_reviews()
    joined.take_in_products(_catalog(spark, [("A", "Books")]))
    assert _state(joined) == []
    store.append(_reviews(spark, ["A"], 1, "first"), "reviews")
    joined.take_in_reviews()
    assert len(_state(joined)) == 1


def test_wide_joined_rows_are_written_where_they_were_joined(spark, joined, monkeypatch):
    plans = []
    replace = joined.store.replace

    def seen(rows, table, **options):
        plans.append((table, rows._jdf.queryExecution().optimizedPlan().toString()))
        return replace(rows, table, **options)

    monkeypatch.setattr(joined.store, "replace", seen)
    joined.build()
    plan = dict(plans)[joined.table]
    assert "Join" in plan and "Rebalance" not in plan


def test_a_delivery_joins_only_its_partitions_and_reads_no_joined_rows(spark, joined, monkeypatch):
    written = []
    overwrite = joined.store.overwrite_partitions

    def seen(rows, table):
        written.append((rows._jdf.queryExecution().optimizedPlan().toString(), {r[CODE_PART] for r in rows.select(CODE_PART).collect()}))
        overwrite(rows, table)

    monkeypatch.setattr(joined.store, "overwrite_partitions", seen)
    joined.take_in_products(_catalog(spark, [("B", "Music"), ("no reviews", "Toys")]))
    ((plan, parts),) = written
    assert f"{joined.store.database}.reviews[" in plan
    assert f"{joined.store.database}.{joined.table}[" not in plan
    assert parts == {r[0] for r in joined.store.read(joined.table).where("asin = 'B'").select(CODE_PART).collect()}
    assert len(_state(joined)) == 6
