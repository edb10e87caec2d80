"""Table store operations and the single-file CSV export with its typed reload."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from opinio.schemas import SUMMARY_SCHEMA
from opinio.session import local_path
from opinio.sources.files import export_csv, read_summary_csv
from opinio.sources.tables import TableStore


@pytest.fixture()
def store(spark):
    return TableStore.fresh(spark, "tables_test")


def test_create_fails_when_table_exists(spark, store):
    df = spark.createDataFrame([(1, "a")], "id INT, v STRING")
    store.create(df, "t")
    with pytest.raises(Exception):
        store.create(df, "t")


def test_replace_while_reading_and_comment(spark, store):
    store.create(spark.createDataFrame([(1,), (2,)], "id INT"), "t")
    store.rewrite("t", lambda d: d.withColumn("twice", F.col("id") * 2))
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, 2), (2, 4)]
    store.replace(store.read("t").where("id = 1"), "t", comment="one row")
    assert store.read("t").count() == 1
    assert store.comment("t") == "one row"


def test_append_binds_by_name(spark, store):
    store.create(spark.createDataFrame([(1, "a")], "id INT, v STRING"), "t")
    store.append(spark.createDataFrame([("b", 2)], "v STRING, id INT"), "t")
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "b")]


def test_partition_write_is_idempotent(spark, store):
    rows = spark.createDataFrame([(1,), (2,)], "x INT")
    store.write_partition(rows, "p", "batch", 7)
    store.write_partition(rows, "p", "batch", 7)
    store.write_partition(rows.limit(1), "p", "batch", 8)
    store.write_partition(rows.limit(0), "p", "batch", 9)
    got = sorted(tuple(r) for r in store.read("p").collect())
    assert got == [(1, 7), (1, 8), (2, 7)]


def test_drop_handles_tables_and_views(spark, store):
    store.create(spark.createDataFrame([(1,)], "x INT"), "gone")
    store.drop("gone")
    assert not store.exists("gone")
    spark.range(1).createOrReplaceTempView("some_view")
    store.drop("some_view")
    assert spark.catalog.tableExists("some_view")
    store.drop("some_view", view=True)
    assert not spark.catalog.tableExists("some_view")


def test_csv_round_trip_keeps_rows_and_types(spark, store):
    rows = [
        (dt.date(2020, 1, 1), 'Arts, Crafts & Sewing', True, 3.67, 2.0, 5.0, 0.73, 3, 1.53),
        (None, 'He said "hi"', None, None, None, None, None, 0, None),
        (dt.date(2021, 5, 1), "line\nbreak", False, 1.0, 1.0, 1.0, 0.2, 1, None),
        (dt.date(2021, 6, 1), "", False, 1.0, 1.0, 1.0, 0.2, 1, None),
        (dt.date(2021, 6, 1), None, True, 4.5, 4.0, 5.0, 0.9, 2, 0.71),
    ]
    df = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    path = store.path_for("exports/summary")
    export_csv(df, path, order_by=["date"])
    export_csv(df, path, order_by=["date"])
    files = [f for f in os.listdir(local_path(path)) if not f.startswith(".")]
    assert len(files) == 1 and files[0].endswith(".csv")
    back = read_summary_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    with open(os.path.join(local_path(path), files[0]), encoding="utf-8") as fh:
        text = fh.read()
    assert text.startswith("date,maincat_10,verified,Average")
    assert '"Arts, Crafts & Sewing"' in text and '"He said ""hi"""' in text
    first_data = text.split("\n")[1]
    assert first_data.startswith(",")
