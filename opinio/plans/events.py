"""Event plans: decode landed events, apply the mark rule, ingest and refresh."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.columns import time_from_filename
from opinio.operators import events as ev
from opinio.operators.ids import REVIEW_ORDER, assign_ids, review_range_key
from opinio.plans import marks
from opinio.plans.batch import LOAD_ID, join_reviews_table, publish_summary, summarize_table
from opinio.plans.common import NUMBERED_COLUMNS, prepared_store, source, source_reviews
from opinio.sources.tables import TableStore
from opinio.streaming.ingest import ingest_stream, landed_review_rows, streamed_rows
from opinio.streaming.ratings import RatingParts
from opinio.streaming.sources import run_until_caught_up, stored_events

QUARANTINE_TABLE = "review_events_quarantine"


def _new_row_order():
    return ([F.col("partition_number").asc_nulls_first()]
            + [F.col(c).asc_nulls_first() for c in REVIEW_ORDER])


def _new_row_range():
    return [F.col("partition_number").asc_nulls_first()] + review_range_key()


def _quarantine(store: TableStore, rows: DataFrame) -> None:
    """Keep bodies aside; those that an earlier run of the same batch kept aren't added again."""
    rows = rows.select("file_name", "body")
    if store.exists(QUARANTINE_TABLE):
        kept = store.read(QUARANTINE_TABLE).select("file_name", "body").distinct()
        same = [rows[c].eqNullSafe(kept[c]) for c in ("file_name", "body")]
        store.append(rows.join(kept, same, "left_anti").checkpoint(), QUARANTINE_TABLE)
    else:
        store.create(rows, QUARANTINE_TABLE)


def append_new_reviews(store: TableStore, rows: DataFrame, table: str = "reviews",
                       load_id: str | None = None) -> DataFrame:
    """Deduplicate, number after the stored maximum ID (+2) and append by name.

    ``rows`` holds the 11 review columns, ``partition_number`` and
    ``file_name``. Returns the appended rows with their IDs.
    """
    base, _ = marks.base_and_mark(store, table)
    unique = ev.collapse_repeats(rows, [F.min("file_name").alias("source_file")]).checkpoint(eager=True)
    # The numbered rows are stored before they are appended to the table they were numbered against.
    numbered = assign_ids(unique, _new_row_order(), start=base + 2, range_by=_new_row_range(), rows=unique.count())
    load_id = load_id or f"events-{uuid.uuid4().hex[:12]}"
    store.append(numbered.withColumn(LOAD_ID, F.lit(load_id)), table)
    marks.record(store, numbered, load_id)
    return numbered.select(*NUMBERED_COLUMNS)


def ingest_landed(store: TableStore, landed: DataFrame, table: str = "reviews") -> DataFrame:
    """Append landed events later than the stored mark to ``reviews``.

    Bodies that are not JSON objects are kept in a quarantine table. Rows
    not strictly later than the stored maximum time are dropped, so running
    the same landed batch again appends nothing.
    """
    rows, bad = ev.split_landed(landed)
    _quarantine(store, bad)
    _, mark = marks.base_and_mark(store, table)
    fresh = ev.after_mark(rows, mark=mark)
    return append_new_reviews(store, fresh, table)


def ingest_landing_stream(store: TableStore, landing: str, checkpoint: str,
                          captured: bool = False, table: str = "reviews",
                          available_now: bool = True):
    """Start ingesting files as they land in ``landing``, from a checkpoint.

    Two layouts are accepted: per-event files named ``new_event_<second>.json``
    with one body per line, or the JSON lines written by the capture job,
    which carry ``reception_time`` in a column. A replayed micro-batch
    replaces its own rows, and the checkpoint makes a restart read only new
    files.
    """
    from opinio.streaming.landing import LANDED_SCHEMA

    reader = store.spark.readStream
    if captured:
        stream = (reader.schema(LANDED_SCHEMA).json(landing)
                  .select(F.col("_metadata.file_name").alias("file_name"), "body", "reception_time"))
    else:
        stream = reader.text(landing).select(F.col("_metadata.file_name").alias("file_name"),
                                             F.col("value").alias("body"))

    return ingest_stream(store, stream, checkpoint, "landed", table, available_now=available_now,
                         decode=landed_review_rows, only_later=True)


def backfill_landed(store: TableStore, landed: DataFrame, now: int, table: str = "reviews") -> DataFrame:
    """Append every landed event stamped with the job clock ``now``; no time filter."""
    rows, bad = ev.review_rows_at(landed, F.lit(now))
    _quarantine(store, bad)
    return append_new_reviews(store, rows, table)


def refresh_extract(store: TableStore, landed: DataFrame, export_path: str) -> DataFrame:
    """Ingest new events, rebuild the join and summary, republish the CSV."""
    ingest_landed(store, landed)
    join_reviews_table(store)
    summarize_table(store, joined=None)
    return publish_summary(store, export_path)


# -- plans over a folder of source tables -------------------------------------

def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return source(spark, data_dir, "review_events")


def parse_event_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every event body; bodies that are not JSON objects become corrupt records."""
    return ev.parse_bodies(_landed(spark, data_dir))


def quarantined_event_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose body the ingest keeps aside, for data-quality follow-up."""
    return (ev.decode_events(_landed(spark, data_dir)).where(~F.col("_is_object"))
            .select("event_seq", "partition_id", "file_name", "received_at", "body"))


def landed_file_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reception time encoded in each landed file name."""
    return ev.file_times(_landed(spark, data_dir))


def event_reception_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reception seconds shared by two or more deliveries."""
    return ev.reception_collisions(_landed(spark, data_dir))


def _marked(spark: SparkSession, data_dir: str):
    """JSON-object events with their file-name time, and the stored reviews.

    The mark only needs the reviews' times, so the source reviews are read
    directly.
    """
    d = ev.decode_events(_landed(spark, data_dir)).where(F.col("_is_object"))
    rows = d.select("event_seq", "partition_id", "file_name",
                    time_from_filename("file_name").alias("unixReviewTime"))
    return rows, source_reviews(spark, data_dir)


def events_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events strictly later than the stored reviews' latest time."""
    rows, stored = _marked(spark, data_dir)
    return ev.after_mark(rows, stored)


def events_dropped_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events the incremental ingest drops, with the reason."""
    rows, stored = _marked(spark, data_dir)
    return ev.dropped_by_mark(rows, stored)


def reconcile_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries that the ingest appends, drops, merges or keeps aside, per reception day."""
    return ev.delivery_outcomes(_landed(spark, data_dir), ev.review_mark(source_reviews(spark, data_dir)))


def product_rating_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's ratings in newly ingested events beside its stored history."""
    store = prepared_store(spark, data_dir, "rating_shift", catalog=False)
    ratings = RatingParts(store)
    ratings.start_from(store.read("reviews"))
    run_until_caught_up(ingest_stream(store, stored_events(spark, data_dir), store.path_for("_checkpoints/ingest"), "landed",
                                      decode=landed_review_rows, only_later=True, on_appended=ratings))
    return ratings.shift()


def dedupe_event_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical review rows of one landed batch collapsed, with copies."""
    rows, _ = ev.split_landed(_landed(spark, data_dir))
    return ev.collapse_repeats(rows)


def ingest_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly landed events to the numbered reviews; return the appended rows.

    The events are read as a stream with a checkpoint, so a restart goes on
    where the last run stopped.
    """
    store = prepared_store(spark, data_dir, "ingest_events", catalog=False)
    run_until_caught_up(ingest_stream(store, stored_events(spark, data_dir), store.path_for("_checkpoints/ingest"), "landed",
                                      decode=landed_review_rows, only_later=True))
    return streamed_rows(store, "landed")


# Clock value used when the backfill plan runs over a source folder.
BACKFILL_NOW = 1693526400


def backfill_landed_events(spark: SparkSession, data_dir: str, now: int = BACKFILL_NOW) -> DataFrame:
    """Append all landed events stamped with ``now``; return the appended rows."""
    store = prepared_store(spark, data_dir, "backfill_events", catalog=False)
    return backfill_landed(store, _landed(spark, data_dir), now)


def refresh_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled refresh over the source folder; returns the republished extract."""
    store = prepared_store(spark, data_dir, "refresh_extract")
    return refresh_extract(store, _landed(spark, data_dir),
                           store.path_for("exports/summary_score_reviews"))


# -- reference SQL -------------------------------------------------------------

# Event bodies decoded with DuckDB's JSON functions.
PARSED_EVENTS_SQL = """
WITH e AS (SELECT *, try_cast(body AS JSON) AS j FROM review_events),
o AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok FROM e)
SELECT event_seq, partition_id, timezone('UTC', received_at) AS received_at,
  CASE WHEN ok THEN j->>'asin' END AS asin,
  CASE WHEN ok THEN try_cast(j->>'overall' AS DOUBLE) END AS overall,
  CASE WHEN ok THEN j->>'reviewText' END AS reviewText,
  CASE WHEN ok THEN j->>'reviewerID' END AS reviewerID,
  CASE WHEN ok THEN j->>'reviewerName' END AS reviewerName,
  CASE WHEN ok THEN j->>'summary' END AS summary,
  CASE WHEN ok THEN (CASE j->>'verified' WHEN 'true' THEN true WHEN 'false' THEN false END) END AS verified,
  CASE WHEN ok THEN j->>'vote' END AS vote,
  CASE WHEN ok AND json_type(j->'partition_number') IN ('UBIGINT', 'BIGINT')
       THEN CAST(j->>'partition_number' AS BIGINT) END AS partition_number,
  CASE WHEN NOT ok THEN body END AS corrupt_record
FROM o
"""

PARSE_EVENT_BODIES_SQL = PARSED_EVENTS_SQL

_FILE_TIME = ("CASE WHEN regexp_matches(file_name, '^new_event_[0-9]+\\.json$') "
              "THEN try_cast(regexp_extract(file_name, '^new_event_([0-9]+)\\.json$', 1) AS BIGINT) END")

LANDED_FILE_TIMES_SQL = f"""
SELECT file_name, {_FILE_TIME} AS reception_time, count(*) AS events FROM review_events GROUP BY file_name
"""

EVENT_RECEPTION_PER_SECOND_SQL = """
SELECT CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) AS reception_second,
       count(*) AS deliveries, count(DISTINCT (partition_id, event_seq)) AS distinct_events
FROM review_events GROUP BY 1 HAVING count(*) >= 2
"""

_OBJECT_EVENTS = f"""
SELECT event_seq, partition_id, file_name, {_FILE_TIME} AS unixReviewTime
FROM review_events WHERE coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false)
"""

EVENTS_AFTER_MARK_SQL = f"""
WITH m AS (SELECT max(unixReviewTime) AS t FROM reviews)
SELECT e.* FROM ({_OBJECT_EVENTS}) e, m
WHERE e.unixReviewTime IS NOT NULL AND (m.t IS NULL OR e.unixReviewTime > m.t)
"""

EVENTS_DROPPED_BY_MARK_SQL = f"""
WITH m AS (SELECT max(unixReviewTime) AS t FROM reviews)
SELECT e.*, CASE WHEN e.unixReviewTime IS NULL THEN 'no_time' ELSE 'not_after_mark' END AS reason
FROM ({_OBJECT_EVENTS}) e, m
WHERE e.unixReviewTime IS NULL OR e.unixReviewTime <= m.t
"""

_EVENT_REVIEW_ROWS = f"""
WITH e AS (SELECT *, try_cast(body AS JSON) AS j FROM review_events)
SELECT j->>'asin' AS asin,
  CASE WHEN json_type(j->'image') = 'NULL' THEN NULL ELSE CAST(json(j->'image') AS VARCHAR) END AS image,
  try_cast(j->>'overall' AS DOUBLE) AS overall, j->>'reviewText' AS reviewText,
  j->>'reviewerID' AS reviewerID, j->>'reviewerName' AS reviewerName, j->>'style' AS style,
  j->>'summary' AS summary, {_FILE_TIME} AS unixReviewTime,
  CASE j->>'verified' WHEN 'true' THEN true WHEN 'false' THEN false END AS verified,
  j->>'vote' AS vote,
  CASE WHEN json_type(j->'partition_number') IN ('UBIGINT', 'BIGINT')
       THEN CAST(j->>'partition_number' AS BIGINT) END AS partition_number
FROM e WHERE coalesce(json_type(j) = 'OBJECT', false)
"""

DEDUPE_EVENT_BATCH_SQL = f"""
SELECT asin, image, overall, reviewText, reviewerID, reviewerName, style, summary, unixReviewTime,
       verified, vote, min(partition_number) AS partition_number, count(*) AS copies
FROM ({_EVENT_REVIEW_ROWS}) GROUP BY ALL
"""

RECONCILE_EVENT_INGEST_SQL = f"""
WITH m AS (SELECT max(unixReviewTime) AS t FROM reviews),
d AS (SELECT *, coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false) AS ok, {_FILE_TIME} AS s,
        CAST(timezone('UTC', received_at) AS DATE) AS received_date FROM review_events),
o AS (SELECT *, CASE WHEN NOT ok THEN 'quarantined' WHEN s IS NULL THEN 'no_time' WHEN s <= m.t THEN 'not_after_mark' END AS dropped FROM d, m),
r AS (SELECT received_date, row_number() OVER (PARTITION BY s, j->>'asin',
          CASE WHEN json_type(j->'image') <> 'NULL' THEN CAST(json(j->'image') AS VARCHAR) END, try_cast(j->>'overall' AS DOUBLE),
          j->>'reviewText', j->>'reviewerID', j->>'reviewerName', j->>'style', j->>'summary',
          CASE j->>'verified' WHEN 'true' THEN true WHEN 'false' THEN false END, j->>'vote' ORDER BY received_at) AS n
      FROM (SELECT *, try_cast(body AS JSON) AS j FROM o WHERE dropped IS NULL))
SELECT received_date, dropped AS outcome, count(*) AS deliveries FROM o WHERE dropped IS NOT NULL GROUP BY ALL
UNION ALL SELECT received_date, CASE WHEN n = 1 THEN 'appended' ELSE 'repeated' END, count(*) FROM r GROUP BY ALL
"""
