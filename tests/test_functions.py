"""Column expressions and catalog naming on small hand-made rows."""

from __future__ import annotations

import datetime as dt


from opinio.functions.columns import (
    batch_number, epoch_seconds, rating_efficiency, review_month, time_from_filename,
)
from opinio.functions.names import clean_name, plan_catalog_columns
from opinio.operators.events import parse_bodies


def test_review_month_boundaries_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1675209599,), (1675209600,), (None,), (0,), (-1,)], "t BIGINT")
        got = [r[0] for r in df.select(review_month("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2023, 1, 1), dt.date(2023, 2, 1), None, dt.date(1970, 1, 1),
                   dt.date(1969, 12, 1)]



def test_time_from_filename_cases(spark):
    names = ["new_event_1690000000.json", "batch_events_1690000000.json",
             "new_event_4102444800.json", "new_event_12a.json", "xnew_event_1.json",
             "new_event_99999999999999999999999.json", "landing/new_event_5.json", None]
    df = spark.createDataFrame([(n,) for n in names], "n STRING")
    got = [r[0] for r in df.select(time_from_filename("n")).collect()]
    assert got == [1690000000, None, 4102444800, None, None, None, None, None]


def test_file_name_must_match_to_its_end(spark):
    df = spark.createDataFrame([("new_event_5.json\n",), ("new_event_5.json",)], "n STRING")
    assert [r[0] for r in df.select(time_from_filename("n")).collect()] == [None, 5]


def test_epoch_seconds_floors(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 8, 1, 0, 4, 12, 999999),)], "ts TIMESTAMP")
    assert df.select(epoch_seconds("ts")).first()[0] == 1690848252


def test_rating_efficiency_and_batches(spark):
    df = spark.createDataFrame([(11.0, 3, 1), (57.0, 40, 400), (None, 0, 401), (5.0, 1, 800)],
                               "s DOUBLE, n BIGINT, id BIGINT")
    rows = df.select(rating_efficiency("s", "n"), batch_number("id")).collect()
    assert [tuple(r) for r in rows] == [(0.73, 1), (0.29, 1), (None, 2), (1.0, 2)]


def test_clean_names_are_unique_and_positional():
    assert clean_name("\n Item Weight:", 17) == "ItemWeight_17"
    assert clean_name("also_buy", 0) == "alsobuy_0"
    plan = plan_catalog_columns(["title", "also_buy", "main_cat"], ["ASIN: ", "ASIN:", "\n X:"])
    names = [c.clean_name for c in plan]
    assert names == ["alsobuy_0", "maincat_1", "title_2", "X_3", "ASIN_4", "ASIN_5"]
    assert [c.raw_name for c in plan][4:] == ["ASIN:", "ASIN: "]
    assert len(set(names)) == len(names)


def test_event_bodies_keep_going_past_bad_json(spark):
    # Made-up event bodies covering malformed and oddly typed fields.
    bodies = [
        '{"asin": "A1", "overall": "4.0", "verified": "true", "partition_number": 3}',
        '{"asin": "A2", "overall": 5, "verified": false, "reviewText": "caf\\u00e9 \\ud83d\\ude00"}',
        'ping', '', '   ', '{"asin": "A3"', '[1, 2]', '"text"', 'null', '{}',
        '{"overall": true, "verified": 1, "partition_number": 2.5}',
    ]
    rows = [(i, 0, dt.datetime(2023, 8, 1), b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "event_seq BIGINT, partition_id INT, received_at TIMESTAMP, body STRING")
    got = {r.event_seq: r for r in parse_bodies(df).collect()}
    assert (got[0].asin, got[0].overall, got[0].verified, got[0].partition_number) == ("A1", 4.0, True, 3)
    assert (got[1].overall, got[1].verified, got[1].reviewText) == (5.0, False, "café 😀")
    for i in range(2, 9):
        assert got[i].corrupt_record == bodies[i] and got[i].asin is None
    assert got[9].corrupt_record is None and got[9].asin is None
    assert (got[10].overall, got[10].verified, got[10].partition_number) == (None, None, None)


def test_only_whole_json_objects_are_decoded(spark):
    # Made-up bodies that a lenient parser would take for objects.
    bad = ["\n", "\t", '{"asin":"A"} trailing', '{"asin":"A"}{"asin":"B"}', '{"asin":"A"},{"asin":"B"}',
           "{'asin':'A'}", '{"asin":"A"}],[{"asin":"B"}', '{"asin":"A"}, "w":1', '{"overall": NaN}']
    good = [('{"partition_number": "3", "overall": "4.0d"}', None, None), ('{"partition_number": 3, "overall": " 4.5 "}', 3, 4.5),
            ('{"overall": "NaN"}', None, None), ('  {"overall": 1e0}\n', None, 1.0), ('{"partition_number": [3]}', None, None)]
    bodies = bad + [b for b, _, _ in good]
    rows = [(i, 0, dt.datetime(2023, 8, 1), b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "event_seq BIGINT, partition_id INT, received_at TIMESTAMP, body STRING")
    got = [(r.corrupt_record, r.partition_number, r.overall) for r in parse_bodies(df).orderBy("event_seq").collect()]
    assert got == [(b, None, None) for b in bad] + [(None, n, x) for _, n, x in good]
