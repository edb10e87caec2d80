"""Streaming jobs across several micro-batches, stops, restarts and replays.

The event files here are made up for the tests: a few reviews, redeliveries
in the same second and minutes later, and bodies that are not JSON.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from opinio.plans.batch import load_numbered_reviews_table
from opinio.session import local_path
from opinio.sources.tables import TableStore
from opinio.streaming import dedupe, landing
from opinio.streaming.ingest import SummaryKeeper, ingest_stream, streamed_rows
from opinio.streaming.sources import event_stream, run_until_caught_up
from opinio.schemas import REVIEW_EVENT_SCHEMA

T0 = dt.datetime(2023, 8, 1, 0, 0, 0)


def _event(seq, part, enq_s, recv_s, body, micro=0):
    recv = T0 + dt.timedelta(seconds=recv_s, microseconds=micro)
    name = f"new_event_{int((recv - dt.datetime(1970, 1, 1)).total_seconds())}.json"
    return (seq, part, T0 + dt.timedelta(seconds=enq_s), recv, name, body)


def _body(asin, pn, overall=4.0, text="fine"):
    return json.dumps({"asin": asin, "overall": overall, "reviewText": text, "verified": True,
                       "partition_number": pn})


BATCHES = [
    [_event(1, 0, 0, 1, _body("A", 0)), _event(1, 0, 0, 1, _body("A", 0), micro=500),
     _event(2, 1, 5, 6, "ping"), _event(3, 1, 7, 9, _body("B", 1))],
    [_event(4, 2, 10, 200, _body("C", 2)), _event(1, 0, 0, 300, _body("A", 0)),
     _event(5, 3, 20, 21, "")],
    [_event(6, 0, 30, 400, _body("D", None)), _event(7, 1, -259000, 500, _body("E", 1))],
]


@pytest.fixture()
def stream_dir(spark):
    folder = tempfile.mkdtemp(prefix="opinio-stream-src-", dir="/tmp")

    def add(i):
        df = spark.createDataFrame(BATCHES[i], REVIEW_EVENT_SCHEMA)
        df.coalesce(1).write.parquet(os.path.join(folder, f"batch{i}"))
        for f in os.listdir(os.path.join(folder, f"batch{i}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(folder, f"batch{i}", f), os.path.join(folder, f"b{i}-{f}"))
    return folder, add


def _stream(spark, folder):
    return event_stream(spark, folder, file_glob="b*.parquet", max_files_per_trigger=1)


def test_capture_resumes_without_loss_or_repeats(spark, stream_dir):
    folder, add = stream_dir
    store = TableStore.fresh(spark, "capture_test")
    out, ckpt = store.path_for("landing"), store.path_for("ckpt")
    add(0)
    run_until_caught_up(landing.capture_events(_stream(spark, folder), out, ckpt))
    add(1)
    add(2)
    run_until_caught_up(landing.capture_events(_stream(spark, folder), out, ckpt))
    run_until_caught_up(landing.capture_events(_stream(spark, folder), out, ckpt))
    got = sorted((r.body, r.reception_time) for r in landing.read_landed(spark, out).collect())
    want = sorted((e[5], int((e[3] - dt.datetime(1970, 1, 1)).total_seconds()))
                  for b in BATCHES for e in b)
    assert got == want


def test_archive_files_hold_at_most_the_limit(spark):
    folder = tempfile.mkdtemp(prefix="opinio-archive-src-", dir="/tmp")
    rows = [_event(i, i % 4, i, i + 1, _body(f"P{i}", i % 4)) for i in range(2500)]
    spark.createDataFrame(rows, REVIEW_EVENT_SCHEMA).repartition(2).write.parquet(os.path.join(folder, "e"))
    store = TableStore.fresh(spark, "archive_test")
    out = store.path_for("archive")
    stream = event_stream(spark, os.path.join(folder, "e"))
    run_until_caught_up(landing.archive_events(stream, out, store.path_for("ckpt"), per_file=1000))
    back = landing.read_archive(spark, out)
    sizes = [r["count"] for r in back.groupBy("archive_file").count().collect()]
    assert sum(sizes) == 2500 and max(sizes) <= 1000
    assert sorted(r.body for r in back.collect()) == sorted(r[5] for r in rows)


def test_dedupe_stream_counts_each_event_once(spark, stream_dir):
    folder, add = stream_dir
    store = TableStore.fresh(spark, "dedupe_test")
    ckpt = store.path_for("ckpt")
    add(0)
    run_until_caught_up(dedupe.dedupe_stream(store, _stream(spark, folder), ckpt))
    add(1)
    add(2)
    run_until_caught_up(dedupe.dedupe_stream(store, _stream(spark, folder), ckpt))
    got = {(r.partition_id, r.event_seq): (r.deliveries, r.first_received_at)
           for r in dedupe.distinct_events(store).collect()}
    assert len(got) == 7
    assert got[(0, 1)] == (3, T0 + dt.timedelta(seconds=1))
    vol = dedupe.minute_volume(dedupe.distinct_events(store))
    assert vol.agg(F.sum("events")).first()[0] == 7
    # Events 4, 6 and 7 are first received more than a minute after enqueue.
    assert vol.agg(F.sum("late_events")).first()[0] == 3


def test_events_count_however_late_they_come(spark, tmp_path):
    # Made-up deliveries: the second file holds an event from five days before the first one's.
    folder = str(tmp_path / "late")
    store = TableStore.fresh(spark, "late_events_test")
    ckpt = store.path_for("ckpt")
    now = dt.datetime(2023, 8, 20)
    for seq, enqueued in ((1, now), (2, now - dt.timedelta(days=5)), (3, now)):
        row = (seq, 0, enqueued, now + dt.timedelta(minutes=seq), "new_event_1.json", "{}")
        values = dict(zip(("event_seq", "partition_id", "enqueued_at", "received_at", "file_name", "body"), row))
        spark.createDataFrame([tuple(values[f.name] for f in REVIEW_EVENT_SCHEMA)], REVIEW_EVENT_SCHEMA).write.mode("append").parquet(folder)
        run_until_caught_up(dedupe.dedupe_stream(store, event_stream(spark, folder), ckpt))
    assert sorted(r.event_seq for r in dedupe.distinct_events(store).collect()) == [1, 2, 3]


STREAM_PLANS = ["capture_review_events", "archive_review_events", "dedupe_event_stream",
                "event_volume_per_minute", "stream_ingest_reviews", "stream_category_summary"]


@pytest.mark.parametrize("plan", STREAM_PLANS)
def test_stream_plans_read_tables_of_many_files(spark, tmp_path, plan):
    from tests.conftest import data_dir
    from opinio.plans import streams
    one, many = data_dir("sf0.001"), tmp_path / "many"
    many.mkdir()
    for table in ("reviews", "products"):
        (many / f"{table}.parquet").symlink_to(f"{one}/{table}.parquet")
    spark.read.parquet(f"{one}/review_events.parquet").repartition(3).write.parquet(str(many / "review_events.parquet"))
    columns = {"archive_review_events": ["body"], "stream_ingest_reviews": ["asin", "unixReviewTime", "reviewerID"]}.get(plan)

    def rows(folder: str) -> list:
        df = getattr(streams, plan)(spark, str(folder))
        return sorted(map(str, df.select(columns or df.columns).collect()))
    got = rows(many)
    assert got and got == rows(one)


def _ingest_store(spark):
    store = TableStore.fresh(spark, "stream_ingest_test")
    raw = spark.createDataFrame([("S1", 5.0, 10), ("S2", 1.0, 20)],
                                "asin STRING, overall DOUBLE, unixReviewTime BIGINT")
    load_numbered_reviews_table(store, raw)
    return store


def _appended(store):
    return sorted((r.ID, r.asin, r.unixReviewTime) for r in streamed_rows(store).collect())


def test_stream_ingest_restart_and_replay(spark, stream_dir):
    folder, add = stream_dir
    store = _ingest_store(spark)
    ckpt = store.path_for("ckpt")
    add(0)
    run_until_caught_up(ingest_stream(store, _stream(spark, folder), ckpt))
    add(1)
    add(2)
    run_until_caught_up(ingest_stream(store, _stream(spark, folder), ckpt))
    once = _appended(store)
    # Same-second redelivery counts once; the later redelivery has a new time.
    assert [a for _, a, _ in once].count("A") == 2
    assert len(once) == 6 and min(i for i, _, _ in once) > 2
    assert len({i for i, _, _ in once}) == 6
    # Forget the last commit so the last micro-batch runs again.
    commits = os.path.join(local_path(ckpt), "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run_until_caught_up(ingest_stream(store, _stream(spark, folder), ckpt))
    assert _appended(store) == once
    assert store.read("review_events_quarantine_stream").count() == 2


@pytest.mark.parametrize("compact_after", [50, 1])
def test_live_summary_matches_batch_summary(spark, stream_dir, compact_after):
    folder, add = stream_dir
    store = _ingest_store(spark)
    catalog = spark.createDataFrame([(c, f"cat{c}") for c in "ABCDES"], "asin_2 STRING, maincat_10 STRING")
    store.create(catalog, "products_metadata")
    keeper = SummaryKeeper(store, compact_after=compact_after)
    keeper.start_from(store.read("reviews"))
    add(0)
    add(1)
    add(2)
    run_until_caught_up(ingest_stream(store, _stream(spark, folder), store.path_for("ckpt"),
                                      on_appended=keeper))
    from opinio.operators.summary import category_month_summary
    want = sorted(map(tuple, category_month_summary(store.read("reviews"), catalog).collect()), key=repr)
    got = sorted(map(tuple, store.read("summary_score_reviews").collect()), key=repr)
    assert got == want


def test_broker_source_needs_its_connector(spark):
    from opinio.streaming.sources import broker_event_stream
    with pytest.raises(RuntimeError):
        broker_event_stream(spark, {"subscribe": "reviews"}, fmt="no-such-broker-source")
