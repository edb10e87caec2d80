"""Co-purchase components against a union-find over the same links."""

from __future__ import annotations

import pandas as pd
import pytest

from opinio.operators.graph import co_purchase_components
from tests.conftest import data_dir


def brute_force(products: pd.DataFrame) -> dict[str, tuple[str, int]]:
    parent = {a: a for a in products["asin"]}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, links in zip(products["asin"], products["also_buy"]):
        for b in (links if links is not None else []):
            if b is not None and b != a and b in parent:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups: dict[str, list[str]] = {}
    for a in parent:
        groups.setdefault(find(a), []).append(a)
    return {a: (min(m), len(m)) for m in groups.values() for a in m}


def test_small_graph_with_odd_links(spark):
    rows = [("b", ["a", "zz", None]), ("a", ["b", "a"]), ("c", None), ("d", ["c"]),
            ("e", []), ("b", ["f"]), ("f", ["g"]), ("g", None), ("h", ["i"]), ("i", ["h"])]
    df = spark.createDataFrame(rows, "asin STRING, also_buy ARRAY<STRING>")
    got = {r.asin: (r.group_id, r.group_size) for r in co_purchase_components(df).collect()}
    assert got == brute_force(pd.DataFrame(rows, columns=["asin", "also_buy"]))
    assert got["a"] == ("a", 4) and got["e"] == ("e", 1) and got["c"] == ("c", 2)


def test_long_chain_converges(spark):
    n = 300
    rows = [(f"n{i:04d}", [f"n{i + 1:04d}"] if i + 1 < n else None) for i in range(n)]
    df = spark.createDataFrame(rows, "asin STRING, also_buy ARRAY<STRING>").repartition(5)
    got = {r.group_id for r in co_purchase_components(df).collect()}
    assert got == {"n0000"}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_catalog_components(spark, folder):
    path = data_dir(folder) + "/products.parquet"
    df = spark.read.parquet(path)
    got = {r.asin: (r.group_id, r.group_size) for r in co_purchase_components(df).collect()}
    assert got == brute_force(pd.read_parquet(path, columns=["asin", "also_buy"]))
