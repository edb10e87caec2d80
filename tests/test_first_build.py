"""The first build from raw files, however records are spread over them."""

from __future__ import annotations

import gzip
import json
import os

import pytest

from opinio.plans.batch import build_dashboard
from opinio.plans.dashboard import CATEGORY_MONTH_SUMMARY_SQL
from opinio.sources.tables import TableStore
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck


def _write(spark, folder, name, root, files):
    """Rows dealt over gzipped JSON-lines files, without their NULL fields."""
    lines = spark.read.parquet(f"{folder}/{name}.parquet").toJSON().collect()
    for i, path in enumerate(files):
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with gzip.open(f"{root}/{path}", "wt", encoding="utf-8") as out:
            out.writelines(line + "\n" for line in lines[i::len(files)])


@pytest.mark.parametrize("files", [["all/part.json.gz"], ["a/x.json.gz", "a/y.json.gz", "b/x.json.gz", "c c/é.json.gz"]])
def test_summary_does_not_depend_on_the_files(spark, tmp_path, files):
    folder = data_dir("sf0.001")
    for name in ("reviews", "products"):
        _write(spark, folder, name, str(tmp_path / name), files)
        # Neither of these is a delivery.
        (tmp_path / name / "notes").mkdir()
        (tmp_path / name / "notes/readme.txt").write_text('{"asin": "X"}')
        (tmp_path / name / "top.json.gz").write_bytes(gzip.compress(b'{"asin": "X"}'))
    store = TableStore.fresh(spark, "first_build")
    got = build_dashboard(store, str(tmp_path / "reviews"), str(tmp_path / "products"), store.path_for("export"), spread_to=4)
    assert_same_rows(got, duck(folder, CATEGORY_MONTH_SUMMARY_SQL))
    assert store.read("reviews").select("source_file").distinct().count() == len(files)


def test_columns_keep_their_places_when_files_lack_fields(spark, tmp_path):
    products = [{"asin": "A", "details": {"ASIN: ": "x", "Zoom:": "3x"}}, {"asin": "B", "main_cat": "Books"}]
    reviews = [{"asin": "B", "overall": "4.0", "unixReviewTime": 86400}, {"asin": "B"}]
    for name, rows in (("reviews", reviews), ("products", products)):
        (tmp_path / name / "one").mkdir(parents=True)
        (tmp_path / name / "one/p.json.gz").write_bytes(gzip.compress("\n".join(map(json.dumps, rows)).encode()))
    store = TableStore.fresh(spark, "sparse_build")
    got = build_dashboard(store, str(tmp_path / "reviews"), str(tmp_path / "products"), store.path_for("export"))
    assert [(r.maincat_10, r.Qty) for r in got.orderBy("Qty").collect()] == [("Books", 0), ("Books", 1)]
    columns = store.read("products_metadata").columns
    assert columns[16:24] == ["title_16", "ItemWeight_17", "PackageDimensions_18", "ProductDimensions_19", "Datefirstlisted_20",
                              "UNSPSCCode_21", "ASIN_22", "ASIN_23"] and columns[27] == "Zoom_27"
    with pytest.raises(Exception, match="already exists"):
        build_dashboard(store, str(tmp_path / "reviews"), str(tmp_path / "products"), store.path_for("export"))
