"""Relational building blocks and the model-reply decoder."""

from __future__ import annotations

from pyspark.sql import functions as F

from opinio.functions.columns import decode_model_response
from opinio.operators import transforms as tr
from opinio.sources.tables import TableStore, scan_table


def test_flatten_and_sanitize(spark):
    df = spark.createDataFrame([(1, ("x", None))], "also_buy INT, details STRUCT<`\n Item Weight:`: STRING, `ASIN: `: STRING>")
    flat = tr.flatten_struct(df)
    assert flat.columns == ["also_buy", "\n Item Weight:", "ASIN: "]
    assert tr.sanitize_columns(flat).columns == ["alsobuy_0", "ItemWeight_1", "ASIN_2"]


def test_filters_preview_union(spark):
    df = spark.createDataFrame([(i, [True, False, None][i % 3]) for i in range(1, 11)], "ID BIGINT, verified BOOLEAN")
    assert tr.filter_verified(df, True).count() == 3 and tr.filter_verified(df, False).count() == 4
    assert [r.ID for r in tr.filter_id_range(df, 3, 5).collect()] == [3, 4, 5]
    assert [r.ID for r in tr.preview(df, 2, order_by=[F.col("ID").desc()]).collect()] == [10, 9]
    assert tr.union_results([df, df]).count() == 20
    assert tr.row_count(df).first()[0] == 10


def test_decode_model_response_pairs_by_position(spark):
    df = spark.createDataFrame([([7, 8], '[{"0":"POS"},{"0":"NEG"}]'), ([9], '[{"0":"POS"},{"0":"NEG"}]'),
                                ([10], "not json")], "ids ARRAY<BIGINT>, reply STRING")
    pairs = df.select(F.inline(decode_model_response("ids", "reply"))).collect()
    assert [(r.ID, r.label) for r in pairs] == [(7, "POS"), (8, "NEG")]
    assert df.select(decode_model_response("ids", "reply").alias("d")).where("d IS NULL").count() == 2


def test_scan_table_by_name_and_path(spark):
    store = TableStore.fresh(spark, "scan_test")
    store.create(spark.createDataFrame([(1,)], "x INT"), "t")
    assert scan_table(spark, f"{store.database}.t").count() == 1
    path = store.path_for("loose")
    spark.range(3).write.parquet(path)
    assert scan_table(spark, path).count() == 3


def test_row_counts_skip_rows_with_nulls_unless_asked(spark):
    from opinio.operators.profiling import row_counts
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "a INT, b STRING")
    assert tuple(row_counts(df).first()) == (3, 1, 2)
    assert tuple(row_counts(df.limit(0)).first()) == (0, 0, 0)
