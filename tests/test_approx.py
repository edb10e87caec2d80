"""Approximate answers stay within their stated error of brute-force answers."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from opinio.plans import insights
from tests.conftest import data_dir


def _joined(folder):
    r = pd.read_parquet(data_dir(folder) + "/reviews.parquet",
                        columns=["asin", "overall", "reviewerID", "unixReviewTime"])
    p = pd.read_parquet(data_dir(folder) + "/products.parquet", columns=["asin", "main_cat"])
    j = r.merge(p, on="asin")
    t = pd.to_datetime(j["unixReviewTime"], unit="s")
    j["date"] = t.dt.to_period("M").dt.to_timestamp().dt.date.where(j["unixReviewTime"].notna(), None)
    return j


def _key(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_reviewers_within_five_percent(spark, folder):
    j = _joined(folder)
    exact = {}
    for (d, c), g in j.groupby(["date", "main_cat"], dropna=False):
        exact[(_key(d), _key(c))] = (len(g), g["reviewerID"].dropna().nunique())
    got = insights.approx_reviewers_by_category_month(spark, data_dir(folder)).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, distinct = exact[(r.date, r.maincat_10)]
        assert r.reviews == rows
        lo, hi = math.floor(distinct * 0.95), math.ceil(distinct * 1.05)
        assert lo <= r.approx_reviewers <= hi and (r.approx_reviewers == 0) == (distinct == 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_are_ranks_within_one_percent(spark, folder):
    j = _joined(folder)
    j = j[j["overall"].notna()]
    got = {r.maincat_10: r for r in insights.approx_median_rating_by_category(spark, data_dir(folder)).collect()}
    cats = j["main_cat"].astype(object).where(j["main_cat"].notna(), None)
    groups = {}
    for c, v in zip(cats, j["overall"]):
        groups.setdefault(c, []).append(v)
    assert len(got) == len(groups)
    for c, vals in groups.items():
        vals = sorted(vals)
        r = got[c]
        assert r.ratings == len(vals)
        tol = max(1, int(0.01 * len(vals)))
        for q, v in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            want = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - want) for k in ranks) <= tol


def test_delivery_lag_percentiles(spark):
    e = pd.read_parquet(data_dir("sf0.01") + "/review_events.parquet")
    e["lag"] = (e["received_at"] - e["enqueued_at"]).dt.total_seconds()
    got = {r.partition_id: r for r in insights.event_delivery_lag(spark, data_dir("sf0.01")).collect()}
    for p, g in e.groupby("partition_id"):
        vals = sorted(g["lag"])
        r = got[p]
        assert r.deliveries == len(vals) and abs(r.max_lag_s - vals[-1]) < 1e-6
        tol = max(1, int(0.01 * len(vals)))
        for q, v in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s), (0.99, r.p99_lag_s)):
            want = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - want) for k in ranks) <= tol
