"""Streaming plans: each consumes the captured review events as a stream.

The event table file in the source folder is read with the file stream
source and processed until caught up (``availableNow``); every job keeps
its checkpoint in a fresh store, so running a plan again starts a new
deployment rather than resuming an old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.models.standins import KeywordProblemModel
from opinio.plans.common import numbered_reviews, prepared_store, source_catalog
from opinio.session import prepare_session
from opinio.sources.tables import TableStore
from opinio.streaming import dedupe, landing
from opinio.streaming.complaints import ComplaintReports
from opinio.streaming.ingest import SummaryKeeper, ingest_stream, streamed_rows
from opinio.streaming.sources import run_until_caught_up, stored_events

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return stored_events(spark, data_dir)


def capture_review_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every delivery with its reception second; return the landed rows."""
    store = TableStore.fresh(spark, "capture_events")
    folder, ckpt = store.path_for("landing"), store.path_for("_checkpoints/landing")
    run_until_caught_up(landing.capture_events(_events(spark, data_dir), folder, ckpt))
    return landing.read_landed(spark, folder).select("body", "reception_time", "partition_number")


def archive_review_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw bodies in files of at most 1,000 events; return them by file."""
    store = TableStore.fresh(spark, "archive_events")
    folder, ckpt = store.path_for("archive"), store.path_for("_checkpoints/archive")
    run_until_caught_up(landing.archive_events(_events(spark, data_dir), folder, ckpt))
    return landing.read_archive(spark, folder)


def dedupe_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event with its first delivery and delivery count."""
    store = TableStore.fresh(spark, "dedupe_stream")
    ckpt = store.path_for("_checkpoints/dedupe")
    run_until_caught_up(dedupe.dedupe_stream(store, _events(spark, data_dir), ckpt))
    return dedupe.distinct_events(store)


def event_volume_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and late events per enqueue minute and broker partition."""
    store = TableStore.fresh(spark, "event_volume")
    ckpt = store.path_for("_checkpoints/volume")
    run_until_caught_up(dedupe.dedupe_stream(store, _events(spark, data_dir), ckpt))
    return dedupe.minute_volume(dedupe.distinct_events(store))


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed review events to the numbered reviews; return the appended rows."""
    store = prepared_store(spark, data_dir, "stream_ingest", catalog=False)
    ckpt = store.path_for("_checkpoints/ingest")
    run_until_caught_up(ingest_stream(store, _events(spark, data_dir), ckpt))
    return streamed_rows(store)


def stream_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the monthly category summary current while streamed reviews arrive."""
    store = prepared_store(spark, data_dir, "stream_summary")
    keeper = SummaryKeeper(store)
    keeper.start_from(numbered_reviews(store))
    ckpt = store.path_for("_checkpoints/ingest")
    run_until_caught_up(ingest_stream(store, _events(spark, data_dir), ckpt, on_appended=keeper))
    return store.read("summary_score_reviews").orderBy(F.col("date").asc_nulls_first())


def stream_complaint_reports(spark: SparkSession, data_dir: str, model_factory=None) -> DataFrame:
    """Report each complaint of the event stream with its product, problem and a summary."""
    store = prepared_store(spark, data_dir, "complaint_reports", catalog=False)
    reports = ComplaintReports(store, source_catalog(spark, data_dir), model_factory or KeywordProblemModel())
    ckpt = store.path_for("_checkpoints/ingest")
    run_until_caught_up(ingest_stream(store, _events(spark, data_dir), ckpt, on_appended=reports))
    return reports.read()


# -- reference SQL -------------------------------------------------------------

CAPTURE_REVIEW_EVENTS_SQL = """
WITH e AS (SELECT body, received_at, try_cast(body AS JSON) AS j FROM review_events)
SELECT body, CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) AS reception_time,
       CASE WHEN coalesce(json_type(j) = 'OBJECT', false)
             AND json_type(j->'partition_number') IN ('UBIGINT', 'BIGINT')
            THEN CAST(j->>'partition_number' AS BIGINT) END AS partition_number
FROM e
"""

DEDUPE_EVENT_STREAM_SQL = """
SELECT partition_id, event_seq, timezone('UTC', arg_min(enqueued_at, received_at)) AS enqueued_at,
       timezone('UTC', min(received_at)) AS first_received_at, arg_min(body, received_at) AS body,
       count(*) AS deliveries
FROM review_events GROUP BY partition_id, event_seq
"""

EVENT_VOLUME_PER_MINUTE_SQL = """
WITH d AS (SELECT partition_id, event_seq, arg_min(enqueued_at, received_at) AS enqueued_at,
                  min(received_at) AS first_received_at
           FROM review_events GROUP BY partition_id, event_seq)
SELECT date_trunc('minute', timezone('UTC', enqueued_at)) AS window_start, partition_id, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(first_received_at) - epoch_us(enqueued_at) > 60000000) AS late_events
FROM d GROUP BY 1, 2
"""

# Summary over the stored reviews plus every distinct streamed review row.
STREAM_CATEGORY_SUMMARY_SQL = """
WITH e AS (SELECT *, try_cast(body AS JSON) AS j FROM review_events),
s AS (SELECT DISTINCT j->>'asin' AS asin,
        CASE WHEN json_type(j->'image') = 'NULL' THEN NULL ELSE CAST(json(j->'image') AS VARCHAR) END AS image,
        try_cast(j->>'overall' AS DOUBLE) AS overall, j->>'reviewText' AS reviewText,
        j->>'reviewerID' AS reviewerID, j->>'reviewerName' AS reviewerName, j->>'style' AS style,
        j->>'summary' AS summary, CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) AS unixReviewTime,
        CASE j->>'verified' WHEN 'true' THEN true WHEN 'false' THEN false END AS verified,
        j->>'vote' AS vote
      FROM e WHERE coalesce(json_type(j) = 'OBJECT', false)),
r AS (SELECT asin, overall, unixReviewTime, verified FROM reviews
      UNION ALL SELECT asin, overall, unixReviewTime, verified FROM s),
j AS (SELECT r.*, p.main_cat AS maincat_10 FROM r JOIN products p ON r.asin = p.asin)
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS DATE) AS date,
       maincat_10, verified,
       floor((200 * sum(overall) + count(overall)) / nullif(2 * count(overall), 0)) / 100 AS Average,
       min(overall) AS Min_rate, max(overall) AS Max_rate,
       floor((40 * sum(overall) + count(overall)) / nullif(2 * count(overall), 0)) / 100 AS efficiency_rate,
       count(overall) AS Qty, round(stddev_samp(overall), 2) AS sDeviation
FROM j GROUP BY 1, 2, 3
"""
