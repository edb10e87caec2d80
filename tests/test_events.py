"""Mark rule, within-batch dedupe, incremental ingest and backfill on made-up events."""

from __future__ import annotations

import json

import pytest

from opinio.operators.events import after_mark, collapse_repeats, dropped_by_mark, split_landed
from opinio.plans.batch import load_numbered_reviews_table
from opinio.plans.common import numbered_reviews
from opinio.plans.events import QUARANTINE_TABLE, backfill_landed, ingest_landed
from opinio.sources.tables import TableStore
from opinio.streaming.sources import run_until_caught_up


def _body(asin, overall=5.0, pn=0, **extra):
    return json.dumps({"asin": asin, "overall": overall, "reviewText": "ok", "verified": True,
                       "partition_number": pn, **extra})


@pytest.fixture()
def store(spark):
    s = TableStore.fresh(spark, "events_test")
    raw = spark.createDataFrame(
        [("A", 5.0, 100), ("B", 4.0, 90), ("C", None, None)],
        "asin STRING, overall DOUBLE, unixReviewTime BIGINT")
    load_numbered_reviews_table(s, raw)
    return s


def test_mark_keeps_only_later_times(spark, store):
    rows = spark.createDataFrame([(99,), (100,), (101,), (None,)], "unixReviewTime BIGINT")
    stored = numbered_reviews(store)
    assert [r[0] for r in after_mark(rows, stored).collect()] == [101]
    reasons = {r.unixReviewTime: r.reason for r in dropped_by_mark(rows, stored).collect()}
    assert reasons == {99: "not_after_mark", 100: "not_after_mark", None: "no_time"}
    empty = stored.limit(0)
    assert sorted(r[0] for r in after_mark(rows, empty).collect()) == [99, 100, 101]


def test_ingest_numbers_after_base_and_is_idempotent(spark, store):
    # Made-up landed events: a redelivery, an archive file, a stale one and junk bodies.
    landed = spark.createDataFrame([
        ("new_event_200.json", _body("X", pn=2)),
        ("new_event_200.json", _body("X", pn=2)),
        ("new_event_201.json", _body("Y", pn=None)),
        ("new_event_202.json", _body("Z", pn=1, unixReviewTime=5)),
        ("new_event_100.json", _body("OLD")),
        ("batch_events_300.json", _body("ARCH")),
        ("new_event_203.json", "ping"),
        ("new_event_204.json", ""),
    ], "file_name STRING, body STRING")
    out = {r.asin: (r.ID, r.unixReviewTime) for r in ingest_landed(store, landed).collect()}
    # Stored IDs are 1..3, so new IDs start at 5, ordered by partition_number (NULL first).
    assert out == {"Y": (5, 201), "Z": (6, 202), "X": (7, 200)}
    assert store.read(QUARANTINE_TABLE).count() == 2
    assert ingest_landed(store, landed).count() == 0
    assert numbered_reviews(store).count() == 6


def test_backfill_stamps_clock_and_repeats_on_rerun(spark, store):
    landed = spark.createDataFrame([
        ("batch_events_1.json", _body("P", pn=1)),
        ("new_event_2.json", _body("P", pn=1)),
        ("new_event_3.json", _body("Q", pn=0)),
    ], "file_name STRING, body STRING")
    first = {r.asin: (r.ID, r.unixReviewTime) for r in backfill_landed(store, landed, now=1693526400).collect()}
    assert first == {"Q": (5, 1693526400), "P": (6, 1693526400)}
    second = sorted(r.ID for r in backfill_landed(store, landed, now=1693526400).collect())
    assert second == [8, 9]


def test_collapse_counts_copies_and_keeps_least_partition(spark):
    landed = spark.createDataFrame([
        ("new_event_1.json", _body("X", pn=3)), ("new_event_1.json", _body("X", pn=1)),
        ("new_event_2.json", _body("X", pn=None)), ("new_event_1.json", _body("X", pn=None)),
    ], "file_name STRING, body STRING")
    rows, _ = split_landed(landed)
    got = sorted((r.unixReviewTime, r.partition_number, r.copies) for r in collapse_repeats(rows).collect())
    assert got == [(1, 1, 3), (2, None, 1)]


def test_landing_folder_ingest_restarts_from_checkpoint(spark, store):
    import os
    import tempfile

    from opinio.plans.events import ingest_landing_stream
    from opinio.streaming.sources import run_until_caught_up
    landing = tempfile.mkdtemp(prefix="opinio-landing-", dir="/tmp")

    def land(second, body):
        with open(os.path.join(landing, f"new_event_{second}.json"), "w", encoding="utf-8") as fh:
            fh.write(body + "\n")

    ckpt = store.path_for("ckpt/landing")
    land(300, _body("L1", pn=1))
    land(301, "ping")
    run_until_caught_up(ingest_landing_stream(store, landing, ckpt))
    land(302, _body("L2", pn=0))
    land(50, _body("LATE", pn=0))
    run_until_caught_up(ingest_landing_stream(store, landing, ckpt))
    run_until_caught_up(ingest_landing_stream(store, landing, ckpt))
    got = sorted((r.asin, r.ID, r.unixReviewTime) for r in numbered_reviews(store).where("ID > 3").collect())
    assert got == [("L1", 5, 300), ("L2", 7, 302)]


def test_captured_layout_uses_the_reception_column(spark, store):
    landed = spark.createDataFrame([("part-0.json", _body("C1"), 500), ("part-0.json", _body("C2"), 5)],
                                   "file_name STRING, body STRING, reception_time BIGINT")
    out = {r.asin: r.unixReviewTime for r in ingest_landed(store, landed).collect()}
    assert out == {"C1": 500}


def test_events_of_one_second_may_come_in_two_micro_batches(spark):
    # Made-up events; the second file holds one more of the same second.
    from opinio.plans.events import ingest_landing_stream
    from opinio.streaming.ingest import STREAM_QUARANTINE, streamed_rows
    store = TableStore.fresh(spark, "same_second_test")
    load_numbered_reviews_table(store, spark.createDataFrame([("S1", 5.0, 10)], "asin STRING, overall DOUBLE, unixReviewTime BIGINT"))
    landing, ckpt = store.path_for("landing"), store.path_for("ckpt")
    for bodies in (['{"asin": "A"}', "ping"], ['{"asin": "B"}', '{"asin": "A"}']):
        rows = [(b, 1690000000) for b in bodies]
        spark.createDataFrame(rows, "body STRING, reception_time BIGINT").coalesce(1).write.mode("append").json(landing)
        run_until_caught_up(ingest_landing_stream(store, landing, ckpt, captured=True))
    assert sorted(r.asin for r in streamed_rows(store, "landed").collect()) == ["A", "B"]
    assert [r.body for r in store.read(STREAM_QUARANTINE).collect()] == ["ping"]


def test_a_store_cleaned_of_repeats_goes_on_ingesting(spark):
    from opinio.plans import batch, events
    from opinio.plans.common import prepared_store, source
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    store = prepared_store(spark, folder, "cleaned", catalog=False)
    reviews = store.read("reviews")
    before, columns = reviews.count(), reviews.columns
    kept = batch.remove_repeats_from_table(store)
    distinct = kept.drop("ID").distinct().count()
    assert kept.count() == distinct < before and store.read("reviews").columns == columns
    assert batch.remove_repeats_from_table(store).exceptAll(kept).isEmpty()
    added = events.ingest_landed(store, source(spark, folder, "review_events")).count()
    assert added > 0 and store.read("reviews").count() == distinct + added
    assert batch.number_reviews_table(store).agg({"ID": "max"}).first()[0] == distinct + added
