"""Physical plans: no single-task steps over review rows, no Python outside
scoring, pruned scans and pushed-down filters."""

from __future__ import annotations

import pytest

from opinio.operators.events import split_landed
from opinio.operators.ids import number_reviews
from opinio.plans import insights, profiling
from opinio.plans.batch import load_reviews_table
from opinio.plans.common import source, source_catalog, source_reviews
from opinio.operators.summary import category_month_summary
from opinio.sources.tables import TableStore
from tests.conftest import data_dir

PYTHON_STAGES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(text: str) -> list[str]:
    """The operator right below each single-partition exchange."""
    lines = text.splitlines()
    return [lines[i + 1].strip() for i, ln in enumerate(lines) if "SinglePartition" in ln]


@pytest.mark.parametrize("plan", [
    insights.monthly_rating_summary, insights.verified_gap_by_category_month, insights.top_products_by_category,
    insights.rating_distribution_by_category, insights.reviewer_activity, insights.product_scorecard,
    insights.approx_reviewers_by_category_month, profiling.review_counts,
    profiling.reviews_without_product,
])
def test_analytics_plans_stay_parallel_and_in_the_jvm(spark, plan):
    text = _plan(plan(spark, data_dir("sf0.01")))
    for stage in PYTHON_STAGES:
        assert stage not in text
    # Only global aggregates gather into one partition, one partial row per task.
    for below in _single_partition_inputs(text):
        assert below.startswith("+- HashAggregate(keys=[], functions=[partial_")


def test_summary_reads_only_the_columns_it_needs(spark):
    df = category_month_summary(source_reviews(spark, data_dir("sf0.01")),
                                source_catalog(spark, data_dir("sf0.01")))
    text = _plan(df)
    assert "ReadSchema: struct<asin:string,overall:double,unixReviewTime:bigint,verified:boolean>" in text
    assert "ReadSchema: struct<asin:string,main_cat:string>" in text
    assert "reviewText" not in text


def test_numbering_has_no_single_task_step_over_rows(spark):
    df = source_reviews(spark, data_dir("sf0.01"))
    text = _plan(number_reviews(df))
    assert "SinglePartition" not in text
    assert "BroadcastHashJoin" in text


def test_an_event_body_is_parsed_once(spark):
    rows, _ = split_landed(source(spark, data_dir("sf0.001"), "review_events"))
    optimized = rows._jdf.queryExecution().optimizedPlan().toString()
    # The other use reads one field of the few bodies that may hold a quoted number.
    assert optimized.count("from_json(ArrayType") == 1


def test_id_range_filter_reaches_the_scan(spark):
    store = TableStore.fresh(spark, "pushdown")
    load_reviews_table(store, source(spark, data_dir("sf0.001"), "reviews"))
    from opinio.operators.transforms import filter_id_range
    reviews = store.read("reviews")
    numbered = reviews.withColumn("ID", reviews["unixReviewTime"])
    store.create(numbered, "numbered")
    text = _plan(filter_id_range(store.read("numbered"), 401, 800))
    assert "GreaterThanOrEqual(ID,401)" in text and "LessThanOrEqual(ID,800)" in text


def test_hot_product_code_is_split_in_the_full_join(spark):
    from opinio.operators.joins import join_products
    from opinio.schemas import REVIEW_SCHEMA
    # Made-up reviews: one product code holds a third of the rows.
    rows = [("HOT" if i % 3 == 0 else f"P{i % 500:04d}", None, 5.0, "t" * 200, f"R{i}", "n", None, "s",
             1600000000 + i, True, None) for i in range(30000)]
    reviews = spark.createDataFrame(rows, REVIEW_SCHEMA).repartition(8)
    catalog = spark.createDataFrame([("HOT", "A")] + [(f"P{i:04d}", "B") for i in range(500)],
                                    "asin_2 STRING, maincat_10 STRING")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = join_products(reviews, catalog, product_columns=["asin_2", "maincat_10"]).select(
            "asin", "reviewerID", "maincat_10")
        assert len(joined.collect()) == 30000
        assert "skew=true" in _plan(joined)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_numbering_leaves_no_shuffle_of_rows_behind_the_ordered_ones(spark):
    text = _plan(number_reviews(source_reviews(spark, data_dir("sf0.01"))))
    assert "Window" not in text and "hashpartitioning" not in text
