"""The job catalogue covers the plans and the command line runs one."""

from __future__ import annotations

from opinio.__main__ import main
from opinio.jobs import catalogue


def test_catalogue_lists_plans():
    jobs = catalogue()
    for name in ["category_month_summary", "ingest_new_events", "enrich_reviews_sentiment",
                 "stream_ingest_reviews", "co_purchase_groups", "monthly_rating_summary"]:
        assert name in jobs
    assert len(jobs) >= 60


def test_list_runs(capsys):
    assert main(["--list"]) == 0
    assert "category_month_summary" in capsys.readouterr().out
