"""Dense ordered numbering: 1..N, independent of partitioning, continued after a base."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pyspark.sql import Window

from opinio.operators import ids as numbering
from opinio.operators.ids import assign_ids, continue_ids, max_id, number_reviews, review_order
from opinio.schemas import REVIEW_COLUMNS, REVIEW_SCHEMA


def _rows(n, seed=0):
    out = []
    for i in range(n):
        k = (i * 7919 + seed) % 97
        out.append((f"B{k % 13:03d}", None if k % 5 else '["u"]', None if k % 17 == 0 else float(k % 5 + 1),
                    None if k % 23 == 0 else f"text {k % 11}", f"R{k % 7}", "name", None,
                    f"s{k % 3}", 1600000000 + (k % 19) * 86400, [True, False, None][k % 3], None))
    return out


def _ids_by_row(df):
    got = {}
    for r in df.collect():
        got.setdefault(tuple(r[c] for c in REVIEW_COLUMNS), []).append(r["ID"])
    return {k: sorted(v) for k, v in got.items()}


def test_dense_and_partition_independent(spark):
    base = spark.createDataFrame(_rows(700), REVIEW_SCHEMA)
    a = number_reviews(base.repartition(1))
    b = number_reviews(base.repartition(13, "summary"))
    ids = sorted(r.ID for r in a.collect())
    assert ids == list(range(1, 701))
    assert _ids_by_row(a) == _ids_by_row(b)


def test_matches_global_row_number(spark):
    df = spark.createDataFrame(_rows(300, seed=5), REVIEW_SCHEMA)
    expected = df.withColumn("ID", F.row_number().over(Window.orderBy(*review_order())))
    assert _ids_by_row(number_reviews(df.repartition(7))) == _ids_by_row(expected)


def test_empty_input(spark):
    df = spark.createDataFrame([], REVIEW_SCHEMA)
    assert number_reviews(df).count() == 0


def test_continue_after_base_with_gap(spark):
    existing = spark.createDataFrame([(i,) for i in range(1, 11)], "ID BIGINT")
    new = spark.createDataFrame([("c", 2), ("a", 1), ("b", None)], "k STRING, partition_number BIGINT")
    order = [F.col("partition_number").asc_nulls_first(), F.col("k")]
    got = {r.k: r.ID for r in continue_ids(new, existing, order, gap=1).collect()}
    assert got == {"b": 12, "a": 13, "c": 14}
    got0 = {r.k: r.ID for r in continue_ids(new, existing, order, gap=0).collect()}
    assert got0 == {"b": 11, "a": 12, "c": 13}
    empty = existing.limit(0)
    assert max_id(empty).first()[0] == 0
    assert sorted(r.ID for r in continue_ids(new, empty, order).collect()) == [2, 3, 4]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.sampled_from(["x", "y", None])), max_size=40),
       st.integers(1, 9))
def test_property_ids_are_a_permutation(spark, rows, parts):
    df = spark.createDataFrame(rows, "a INT, b STRING").repartition(parts)
    out = assign_ids(df, [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]).collect()
    assert sorted(r.ID for r in out) == list(range(1, len(rows) + 1))
    ordered = sorted(out, key=lambda r: r.ID)
    keys = [((r.a is not None, r.a), (r.b is not None, r.b or "")) for r in ordered]
    assert keys == sorted(keys)


def test_hot_group_of_copies_is_split_into_chunks(spark):
    rows = _rows(50) + [_rows(1, seed=3)[0]] * 2500
    df = spark.createDataFrame(rows, REVIEW_SCHEMA).repartition(4)
    out = number_reviews(df, chunk=300)
    assert sorted(r.ID for r in out.collect()) == list(range(1, 2551))
    expected = df.withColumn("ID", F.row_number().over(Window.orderBy(*review_order())))
    assert _ids_by_row(out) == _ids_by_row(expected)


def test_hot_copy_group_spreads_over_tasks(spark):
    hot = _rows(1, seed=11)[0]
    rows = _rows(600) + [hot] * 3000
    df = spark.createDataFrame(rows, REVIEW_SCHEMA).repartition(6)
    out = number_reviews(df, chunk=250)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert sum(sizes) == 3600
    assert max(sizes) <= 1500, sizes


def _sorted_parts(spark, number):
    """Rows in each sorted partition while ``number`` runs, given a function that stores rows."""
    sizes = []

    def stored(rows):
        rows = rows.checkpoint()
        sizes.extend(r["count"] for r in rows.groupBy("_pid").count().collect())
        return rows

    number(stored).count()
    return sizes


def test_alike_reviews_are_sorted_in_parts_of_few_rows(spark, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_IN_PART", 1000)
    # Such rows hardly take any room in a shuffle.
    alike = spark.createDataFrame(_rows(1), REVIEW_SCHEMA).drop("unixReviewTime").crossJoin(
        spark.range(40_000).withColumnRenamed("id", "unixReviewTime")).select(*REVIEW_COLUMNS)
    sizes = _sorted_parts(spark, lambda stored: number_reviews(alike, stored=stored))
    assert sum(sizes) == 40_000 and max(sizes) < 3000


def test_whole_rows_are_compared_where_many_share_product_time_and_reviewer(spark):
    one = spark.createDataFrame(_rows(1), REVIEW_SCHEMA)
    copies = one.crossJoin(spark.range(60)).drop("id")
    other = one.drop("summary").crossJoin(spark.range(60).selectExpr("cast(id as string) as summary")).select(*REVIEW_COLUMNS)
    rows = copies.unionByName(other)
    sizes = _sorted_parts(spark, lambda stored: number_reviews(rows, chunk=50, stored=stored))
    assert sum(sizes) == 61
    assert sorted(r.ID for r in number_reviews(rows, chunk=50).collect()) == list(range(1, 121))
