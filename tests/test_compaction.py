"""Compaction of streamed loads and of the deduplication log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from opinio.plans import marks
from opinio.plans.common import NUMBERED_COLUMNS, prepared_store
from opinio.schemas import REVIEW_SCHEMA
from opinio.sources.tables import TableStore
from opinio.streaming import dedupe
from opinio.streaming.compaction import compact_reviews
from opinio.streaming.ingest import ingest_stream
from opinio.streaming.sources import event_stream, run_until_caught_up
from tests.conftest import data_dir


def _land(spark, rows, folder, files=1):
    rows.repartition(files).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(map(repr, df.select(*NUMBERED_COLUMNS).collect()))


def test_compacted_reviews_keep_their_rows_and_the_stream_goes_on(spark):
    folder = data_dir("sf0.001")
    events = spark.read.parquet(f"{folder}/review_events.parquet")
    store = prepared_store(spark, folder, "compaction", catalog=False)
    landing = store.path_for("events")

    def ingest():
        stream = event_stream(spark, landing, max_files_per_trigger=1)
        run_until_caught_up(ingest_stream(store, stream, store.path_for("_checkpoints/ingest")))

    _land(spark, events, landing, files=4)
    ingest()
    before, loads = _rows(store.read("reviews")), marks.stored_loads(store)
    files = len(store.read("reviews").inputFiles())
    assert len(loads) == 5
    for _ in range(2):
        compact_reviews(store)
        assert _rows(store.read("reviews")) == before
        assert marks.stored_loads(store) == ["batch-load", "stream-events-000000000003", "stream-events-compacted"]
    assert len(store.read("reviews").inputFiles()) < files
    # All events come again; then one that is new (made up for the test).
    _land(spark, events, landing)
    ingest()
    assert _rows(store.read("reviews")) == before
    new = events.limit(1).withColumn("body", F.lit('{"asin": "B000000000", "overall": 5, "summary": "made up for the test"}'))
    _land(spark, new, landing)
    ingest()
    after = store.read("reviews")
    assert after.count() == len(before) + 1 == after.select("ID").distinct().count()


def test_marks_of_merged_loads_come_from_earlier_marks(spark, monkeypatch):
    store = TableStore.fresh(spark, "compacted_marks")
    # Review times, NULL among them, of a first load and of four micro-batches.
    loads = {"batch-load": [7, None], "stream-events-000000000000": [20, 21, 21], "stream-events-000000000001": [None],
             "stream-events-000000000002": [5], "stream-events-000000000003": [30]}
    times = [(load, time) for load, of_load in loads.items() for time in of_load]
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(times, 1)], "ID long, load_id string, unixReviewTime long")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA.fields if f.name != "unixReviewTime"]
    store.create(rows.select("*", *missing), "reviews", partition_by=[marks.LOAD_ID])
    marks.current(store)
    monkeypatch.setattr(marks, "record", lambda *_: pytest.fail("the compacted table was read for its marks"))
    for _ in range(2):
        compact_reviews(store)
        kept = {r[marks.LOAD_ID]: tuple(r[c] for c in ("max_id", "min_time", "max_time", "rows")) for r in marks.current(store).collect()}
        assert kept == {"batch-load": (2, 7, 7, 2), "stream-events-compacted": (7, 5, 21, 5), "stream-events-000000000003": (8, 30, 30, 1)}


def test_the_log_of_events_counts_the_same_through_compactions(spark):
    store = prepared_store(spark, data_dir("sf0.001"), "log_compaction", catalog=False)
    events = spark.read.parquet(f"{data_dir('sf0.001')}/review_events.parquet")
    landing = store.path_for("events")

    def take_in(files):
        _land(spark, events, landing, files)
        stream = event_stream(spark, landing, max_files_per_trigger=1)
        run_until_caught_up(dedupe.dedupe_stream(store, stream, store.path_for("_checkpoints/dedupe")))

    def state():
        return sorted(map(repr, dedupe.distinct_events(store).collect()))

    take_in(4)
    once = state()
    reader = dedupe.distinct_events(store)
    dedupe.compact_log(store)
    assert state() == once == sorted(map(repr, reader.collect()))
    dedupe.compact_log(store)
    assert state() == once
    assert len(dedupe._batches(store, dedupe.LOG)) == 2
    take_in(2)
    twice = state()
    assert dedupe.distinct_events(store).agg(F.sum("deliveries")).first()[0] == 2 * events.count()
    for _ in range(2):
        dedupe.compact_log(store)
        assert state() == twice
