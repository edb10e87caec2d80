"""Where job tables and checkpoints go."""

from __future__ import annotations

from opinio.session import FIRST_PARTS, MOST_UNSORTED_PARTS, READ_BY_TASK, SKEW_THRESHOLD, ensure_checkpoint_dir, prepare_session, shared_root
from opinio.sources.tables import TableStore


def test_shared_root_follows_the_checkpoint_setting(spark, work_dir):
    root = shared_root(spark)
    assert root.endswith("checkpoints")
    assert ensure_checkpoint_dir(spark).startswith(root.replace("file:", "").rstrip("/")) or \
        root in ensure_checkpoint_dir(spark)


def test_writing_few_partitions_takes_no_sort(spark):
    store = TableStore.fresh(spark, "unsorted_write")
    store.create(spark.range(6).selectExpr("id", "id % 2 AS part"), "numbers", partition_by=["part"])
    insert = f"INSERT INTO {store.qualified('numbers')} SELECT id, id % 2 FROM range(6)"
    plan = spark.sql(f"EXPLAIN {insert}").first()[0]
    assert "WriteFiles" in plan and "Sort" not in plan
    spark.sql(insert)
    assert sorted((r["id"], r["part"]) for r in store.read("numbers").collect()) == sorted([(i, i % 2) for i in range(6)] * 2)


def test_a_chosen_skew_threshold_is_kept(spark):
    before = spark.conf.get(SKEW_THRESHOLD)
    try:
        spark.conf.unset(SKEW_THRESHOLD)
        prepare_session(spark)
        assert spark.conf.get(SKEW_THRESHOLD) == "64MB"
        spark.conf.set(SKEW_THRESHOLD, "32MB")
        prepare_session(spark)
        assert spark.conf.get(SKEW_THRESHOLD) == "32MB"
    finally:
        spark.conf.set(SKEW_THRESHOLD, before)


def test_shuffles_begin_with_many_parts_in_a_session_of_few(spark):
    chosen = spark.conf.get(FIRST_PARTS, None)
    try:
        spark.conf.unset(FIRST_PARTS)
        prepare_session(spark)
        assert spark.range(9).repartitionByRange("id")._jdf.queryExecution().executedPlan().toString().count(f", {MOST_UNSORTED_PARTS})") == 1
        spark.conf.set(FIRST_PARTS, "16")
        prepare_session(spark)
        assert spark.conf.get(FIRST_PARTS) == "16"
    finally:
        spark.conf.unset(FIRST_PARTS)
        if chosen is not None:
            spark.conf.set(FIRST_PARTS, chosen)


def test_tasks_read_small_shares_of_tables_unless_chosen_otherwise(spark):
    chosen = spark.conf.get(READ_BY_TASK, None)
    try:
        spark.conf.unset(READ_BY_TASK)
        prepare_session(spark)
        assert spark.conf.get(READ_BY_TASK) == "16MB"
        spark.conf.set(READ_BY_TASK, "64MB")
        prepare_session(spark)
        assert spark.conf.get(READ_BY_TASK) == "64MB"
    finally:
        spark.conf.unset(READ_BY_TASK)
        if chosen is not None:
            spark.conf.set(READ_BY_TASK, chosen)
