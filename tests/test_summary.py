"""The monthly category summary on hand-made rows, against a direct computation."""

from __future__ import annotations

import datetime as dt


from opinio.operators.summary import category_month_summary, summary_from_joined
from opinio.schemas import REVIEW_SCHEMA

JAN = 1675209600 - 86400  # a time in January 2023 (UTC)


def _reviews(spark, rows):
    full = []
    for asin, overall, t, verified in rows:
        full.append((asin, None, overall, "text", "R", "name", None, "s", t, verified, None))
    return spark.createDataFrame(full, REVIEW_SCHEMA)


def _catalog(spark, rows):
    return spark.createDataFrame(rows, "asin_2 STRING, maincat_10 STRING")


def test_golden_groups(spark):
    reviews = _reviews(spark, [
        ("a", 5.0, JAN, True), ("a", 4.0, JAN, True), ("a", 2.0, JAN, True),
        ("b", 1.0, JAN, True),
        ("c", 3.0, JAN, True), ("c", None, JAN, True),
        ("d", None, JAN, True),
    ])
    catalog = _catalog(spark, [("a", "A"), ("b", "B"), ("c", "C"), ("d", "D")])
    got = {r.maincat_10: tuple(r)[3:] for r in category_month_summary(reviews, catalog).collect()}
    assert got["A"] == (3.67, 2.0, 5.0, 0.73, 3, 1.53)
    assert got["B"] == (1.0, 1.0, 1.0, 0.2, 1, None)
    assert got["C"] == (3.0, 3.0, 3.0, 0.6, 1, None)
    assert got["D"] == (None, None, None, None, 0, None)


def test_null_keys_repeats_and_missing_products(spark):
    reviews = _reviews(spark, [
        ("a", 5.0, JAN, None), ("a", 3.0, None, True), ("x", 1.0, JAN, True),
        ("n", 2.0, JAN, False), (None, 4.0, JAN, True),
    ])
    # "a" is listed twice, "n" has no category, "x" is not in the catalog.
    catalog = _catalog(spark, [("a", "A"), ("a", "A"), ("n", None)])
    rows = category_month_summary(reviews, catalog).collect()
    keyed = {(r.date, r.maincat_10, r.verified): r for r in rows}
    assert keyed[(dt.date(2023, 1, 1), "A", None)].Qty == 2
    assert keyed[(None, "A", True)].Qty == 2
    assert keyed[(dt.date(2023, 1, 1), None, False)].Average == 2.0
    assert len(rows) == 3
    assert rows[0].date is None


def test_preaggregated_plan_equals_direct_join(spark):
    rows = [(f"p{i % 7}", float(i % 5 + 1) if i % 11 else None, JAN + (i % 3) * 40 * 86400,
             [True, False, None][i % 3]) for i in range(500)]
    reviews = _reviews(spark, rows)
    catalog = _catalog(spark, [(f"p{i}", ["X", "Y", None][i % 3]) for i in range(7)] + [("p1", "X")])
    direct = summary_from_joined(reviews.join(catalog, reviews.asin == catalog.asin_2))
    fast = category_month_summary(reviews, catalog)
    key = ["date", "maincat_10", "verified"]
    a = sorted(map(tuple, direct.collect()), key=repr)
    b = sorted(map(tuple, fast.collect()), key=repr)
    assert a == b and len(a) > 5
