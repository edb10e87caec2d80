"""Accounting for deliveries, and rating parts kept by load."""

from __future__ import annotations

from opinio.operators import events as ev
from opinio.plans import events
from opinio.sources.tables import TableStore
from opinio.streaming.ratings import RatingParts
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck


def test_every_delivery_has_one_outcome(spark):
    folder = data_dir("sf0.001")
    got = events.reconcile_event_ingest(spark, folder)
    assert_same_rows(got, duck(folder, events.RECONCILE_EVENT_INGEST_SQL))
    rows = got.collect()
    assert sum(r.deliveries for r in rows) == spark.read.parquet(f"{folder}/review_events.parquet").count()
    appended = events.ingest_new_events(spark, folder).count()
    assert sum(r.deliveries for r in rows if r.outcome == "appended") == appended


def test_copies_count_as_appended_on_their_first_day(spark):
    body = '{"asin": "A", "overall": 5}'
    rows = [(1, "2023-08-02 23:59:59", "new_event_100.json", body), (1, "2023-08-03 00:00:01", "new_event_100.json", body),
            (1, "2023-08-03 00:00:01", "new_event_100.json", body), (2, "2023-08-03 10:00:00", "new_event_101.json", body),
            (3, "2023-08-03 10:00:00", "batch_events_7.json", body), (4, "2023-08-03 10:00:00", "new_event_102.json", "ping")]
    frame = spark.createDataFrame(rows, "event_seq bigint, received_at string, file_name string, body string")
    frame = frame.withColumn("received_at", frame.received_at.cast("timestamp"))
    count = lambda mark: {(str(r.received_date)[-1], r.outcome): r.deliveries for r in ev.delivery_outcomes(frame, mark).collect()}
    assert count(None) == {("2", "appended"): 1, ("3", "repeated"): 2, ("3", "appended"): 1, ("3", "no_time"): 1, ("3", "quarantined"): 1}
    assert count(100) == {("2", "not_after_mark"): 1, ("3", "not_after_mark"): 2, ("3", "appended"): 1, ("3", "no_time"): 1, ("3", "quarantined"): 1}


def test_rating_shift_counts_a_replayed_load_once(spark):
    ratings = RatingParts(TableStore.fresh(spark, "shift_test"))
    frame = lambda rows: spark.createDataFrame(rows, "asin string, overall double")
    ratings.start_from(frame([("A", 5.0), ("A", 4.0), ("A", None), ("B", 1.0), (None, 2.0)]))
    load = frame([("A", 3.0), ("A", 2.0), ("C", 4.0), ("B", None), (None, 1.0)])
    for batch, rows in ((0, load), (0, load), (1, load.limit(0))):
        ratings(rows, batch)
    shift = lambda: sorted(map(tuple, ratings.shift().collect()))
    assert shift() == [("A", 2, 4.5, 2, 2.5, -2.0), ("C", 0, None, 1, 4.0, None)]
    ratings(frame([("C", 2.0)]), 2)
    ratings.merge_up_to(1)
    assert shift() == [("C", 1, 4.0, 1, 2.0, -2.0)]


def test_new_ratings_add_up_to_the_appended_rows(spark):
    folder = data_dir("sf0.001")
    rated = events.ingest_new_events(spark, folder).where("asin is not null and overall is not null").count()
    assert events.product_rating_shift(spark, folder).agg({"new_ratings": "sum"}).first()[0] == rated
