"""Loading raw JSON trees and open-ended product details.

The review and product records written here are made up for the tests.
"""

from __future__ import annotations

import gzip
import json
import os
import tempfile

import pandas as pd
from pyspark.sql import types as T

from opinio.operators.conform import clean_catalog, conform_reviews, distinct_detail_keys
from opinio.plans import profiling
from opinio.schemas import RAW_REVIEW_JSON_SCHEMA
from opinio.sources.files import scan_json_tree
from tests.conftest import data_dir


def _write_gz(path, records):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        for r in records:
            fh.write(json.dumps(r) + "\n")


def test_json_tree_reads_only_gz_files_one_level_down(spark):
    root = tempfile.mkdtemp(prefix="opinio-json-", dir="/tmp")
    _write_gz(os.path.join(root, "p1", "a.json.gz"), [{"asin": "A", "overall": 5.0, "verified": True}])
    _write_gz(os.path.join(root, "p2", "b.json.gz"), [{"asin": "B", "overall": "4.0", "verified": "false",
                                                       "image": ["u1", "u2"], "unixReviewTime": 7}])
    with open(os.path.join(root, "p1", "notes.txt"), "w") as fh:
        fh.write("not data\n")
    raw = scan_json_tree(spark, root, schema=RAW_REVIEW_JSON_SCHEMA, spread_to=3)
    assert raw.rdd.getNumPartitions() == 3
    rows = {r.asin: r for r in conform_reviews(raw, keep=("source_file",)).collect()}
    assert sorted(rows) == ["A", "B"]
    assert (rows["B"].overall, rows["B"].verified, rows["B"].image, rows["B"].unixReviewTime) == \
        (4.0, False, '["u1","u2"]', 7)
    assert rows["A"].source_file.endswith("p1/a.json.gz")


def test_open_ended_details_as_a_map_keep_every_key(spark):
    details = T.MapType(T.StringType(), T.StringType())
    schema = T.StructType([T.StructField("asin", T.StringType()), T.StructField("details", details),
                           T.StructField("main_cat", T.StringType())])
    rows = [("A", {"Size:": "L", "size:": "s", "ASIN:": "x"}, "Books"), ("B", None, None),
            ("C", {"ASIN: ": "y"}, "Toys")]
    df = spark.createDataFrame(rows, schema)
    keys = distinct_detail_keys(df)
    assert keys == ["ASIN:", "ASIN: ", "Size:", "size:"]
    out = clean_catalog(df, keys)
    assert out.columns == ["asin_0", "maincat_1", "ASIN_2", "ASIN_3", "Size_4", "size_5"]
    got = {r.asin_0: tuple(r) for r in out.collect()}
    assert got["A"] == ("A", "Books", "x", None, "L", "s")
    assert got["B"] == ("B", None, None, None, None, None)


def test_column_inventory_and_fill_rates(spark):
    path = data_dir("odd")
    names = {r.position: r for r in profiling.product_column_names(spark, path).collect()}
    assert names[10].clean_name == "maincat_10" and names[17].raw_name == "\n Item Weight:"
    assert names[22].clean_name == "ASIN_22" and names[23].clean_name == "ASIN_23"
    assert len({r.clean_name for r in names.values()}) == len(names)
    products = pd.read_parquet(path + "/products.parquet", columns=["details"])
    by_raw = {r.raw_name: r.clean_name for r in names.values() if r.from_details}
    fills = {r.raw_name: r for r in profiling.detail_key_fill_rates(spark, path).collect()}
    assert sorted(fills) == sorted(by_raw)
    for key, r in fills.items():
        want = sum(1 for d in products["details"] if d is not None and d.get(key) is not None)
        assert (r.filled, r.rows, r.clean_name) == (want, len(products), by_raw[key])


def test_catalog_json_with_open_details_loads_every_key(spark):
    from opinio.plans.batch import load_catalog_table
    from opinio.schemas import RAW_PRODUCT_JSON_SCHEMA
    from opinio.sources.tables import TableStore
    root = tempfile.mkdtemp(prefix="opinio-products-", dir="/tmp")
    _write_gz(os.path.join(root, "meta", "p.json.gz"), [
        {"asin": "A", "main_cat": "Books", "details": {"Size:": "L", "size:": "s"}},
        {"asin": "B", "main_cat": None, "details": None},
    ])
    raw = scan_json_tree(spark, root, schema=RAW_PRODUCT_JSON_SCHEMA)
    stored = load_catalog_table(TableStore.fresh(spark, "catalog_json"), raw)
    assert [c for c in stored.columns if c != "source_file"][-2:] == ["Size_17", "size_18"]
    got = {r.asin_2: (r.Size_17, r.size_18) for r in stored.collect()}
    assert got == {"A": ("L", "s"), "B": (None, None)}
