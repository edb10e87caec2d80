"""Complaint reports over restarts and replays. Events and products are made up for the tests."""

from __future__ import annotations

import uuid

from opinio.models.prompts import CLASSIFY_INSTRUCTION
from opinio.models.standins import KeywordProblemModel
from opinio.plans.batch import load_numbered_reviews_table
from opinio.schemas import NO_RESPONSE, RAW_REVIEW_SCHEMA
from opinio.sources.tables import TableStore
from opinio.streaming.complaints import ComplaintReports
from opinio.streaming.ingest import ingest_stream
from opinio.streaming.sources import event_stream, run_until_caught_up
from opinio.schemas import REVIEW_EVENT_SCHEMA
from tests.test_streaming import _body, _event

CATALOG = [("A", "Kettle", "Home"), ("A", "Kettle, red", None), ("B", None, None)]
BATCHES = [
    [_event(1, 0, 0, 1, _body("A", 0, 1.0, "It broke.")), _event(2, 0, 0, 2, _body("A", 0, 5.0, "Fine.")), _event(3, 0, 0, 3, "ping")],
    [_event(4, 0, 0, 50, _body("B", 0, 2.0, "")), _event(1, 0, 0, 1, _body("A", 0, 1.0, "It broke.")),
     _event(5, 0, 0, 51, _body("Z", 0, 2.0, "fail")), _event(6, 0, 0, 52, _body(None, 0, 2.0, "Too expensive."))],
]


class NeverTheSame:
    """A made-up text model that gives another summary each time, and fails on one text."""

    def __call__(self):
        def answer(prompts):
            if prompts[0] == CLASSIFY_INSTRUCTION + "fail":
                raise TimeoutError("no answer")
            return [KeywordProblemModel().answer(prompts)[0], uuid.uuid4().hex]
        return answer


def _store(spark) -> TableStore:
    store = TableStore.fresh(spark, "complaints_test")
    load_numbered_reviews_table(store, spark.createDataFrame([], RAW_REVIEW_SCHEMA))
    return store


def test_reports_stay_the_same_over_restarts_and_replays(spark, tmp_path):
    store = _store(spark)
    catalog = spark.createDataFrame(CATALOG, "asin_2 string, title_16 string, maincat_10 string")
    appended = []

    def run(times: int = 1) -> list[tuple]:
        """One start of the job; each micro-batch is delivered ``times`` times."""
        reports = ComplaintReports(store, catalog, NeverTheSame())

        def deliver(rows, batch_id):
            appended.append(batch_id)
            for _ in range(times):
                reports(rows, batch_id)
        stream = event_stream(spark, str(tmp_path / "events"), file_glob="*.parquet", max_files_per_trigger=1)
        run_until_caught_up(ingest_stream(store, stream, store.path_for("ckpt"), on_appended=deliver))
        return sorted(map(tuple, reports.read().collect()), key=str)

    land = lambda i: spark.createDataFrame(BATCHES[i], REVIEW_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "events"))
    land(0)
    first = run()
    assert [r[:4] for r in first] == [("A", "Kettle", "Home", 1.0)] and first[0][7] == "Product Quality Problem"
    land(1)
    both = run(times=2)
    assert len(both) == 4 and first[0] in both and len(appended) == 2
    named = {r[0]: r[1:3] + r[7:] for r in both}
    assert named["Z"] == (None, None, NO_RESPONSE, NO_RESPONSE)
    assert named[None][:3] == (None, None, "High Price") and named["B"][:3] == (None, None, None)
    assert run() == both
