"""Review events: decoding bodies, reading landed-file times, the mark rule
and within-batch duplicate removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.functions.columns import (
    epoch_seconds, is_json_object, json_boolean, json_double, json_integer,
    parse_event_body, time_from_filename,
)
from opinio.operators.profiling import max_review_time
from opinio.schemas import REVIEW_COLUMNS

_TEXT_FIELDS = ["asin", "image", "reviewText", "reviewerID", "reviewerName", "style",
                "summary", "vote"]


def decode_events(events: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_p`` (parsed body) and ``_is_object`` to every event row.

    The body comes out of a generator of one row: filters on it stay above
    that, where a plain column would be parsed again for each of them.
    """
    parsed = F.inline_outer(F.array(F.struct(parse_event_body(body).alias("_p"))))
    return events.select("*", parsed).withColumn("_is_object", is_json_object("_p"))


FIELD_ORDER = ["asin", "image", "overall", "reviewText", "reviewerID", "reviewerName", "style",
               "summary", "verified", "vote", "partition_number"]


def typed_fields(p: Column | str = "_p", ok: Column | str = "_is_object") -> dict[str, Column]:
    """Review fields of a decoded body, typed; all NULL unless the body is an object."""
    p = F.col(p) if isinstance(p, str) else p
    ok = F.col(ok) if isinstance(ok, str) else ok

    def only(c: Column) -> Column:
        return F.when(ok, c)
    out = {n: only(p.getField(n)).alias(n) for n in _TEXT_FIELDS}
    out["overall"] = only(json_double(p.getField("overall"))).alias("overall")
    out["verified"] = only(json_boolean(p.getField("verified"))).alias("verified")
    out["partition_number"] = only(json_integer(p.getField("partition_number"))).alias("partition_number")
    return out


def parse_bodies(events: DataFrame) -> DataFrame:
    """Every event with its decoded review fields; non-objects go to ``corrupt_record``."""
    d = decode_events(events)
    f = typed_fields()
    return d.select(
        "event_seq", "partition_id", "received_at",
        f["asin"], f["overall"], f["reviewText"], f["reviewerID"], f["reviewerName"],
        f["summary"], f["verified"], f["vote"], f["partition_number"],
        F.when(~F.col("_is_object"), F.col("body")).alias("corrupt_record"))


def split_landed(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed ``(file_name, body, ...)`` rows as (review rows, quarantined rows).

    Review rows hold the 11 review columns plus ``partition_number`` and
    ``file_name``; ``unixReviewTime`` is the landed ``reception_time``
    column when there is one, else the time in the landing file's name (any
    time inside the body is ignored). Quarantined rows are the bodies that
    are not JSON objects, kept whole for inspection.
    """
    d = decode_events(landed)
    fields = typed_fields()
    if "reception_time" in landed.columns:
        when = F.col("reception_time").cast("long")
    else:
        when = time_from_filename("file_name")
    reviews = d.where(F.col("_is_object")).select(
        *[fields[n] for n in FIELD_ORDER], when.alias("unixReviewTime"), "file_name")
    quarantine = d.where(~F.col("_is_object")).drop("_p", "_is_object")
    return reviews.select(*REVIEW_COLUMNS, "partition_number", "file_name"), quarantine


def review_rows_at(landed: DataFrame, time: Column) -> tuple[DataFrame, DataFrame]:
    """Like :func:`split_landed` but with ``unixReviewTime`` set to ``time``."""
    rows, quarantine = split_landed(landed)
    return rows.withColumn("unixReviewTime", time.cast("long")), quarantine


def review_mark(stored_reviews: DataFrame) -> int | None:
    """The stored maximum review time (one aggregate value), or None."""
    return max_review_time(stored_reviews).first()["max_time"]


def after_mark(rows: DataFrame, stored_reviews: DataFrame | None = None,
               mark: int | None = None) -> DataFrame:
    """Rows strictly later than the stored maximum review time.

    NULL, equal and earlier times drop out; with no stored time every timed
    row passes. The mark comes from ``stored_reviews`` or is given as
    ``mark``, and is applied as a literal, so it can reach the scan.
    """
    if stored_reviews is not None:
        mark = review_mark(stored_reviews)
    t = F.col("unixReviewTime")
    keep = t.isNotNull() if mark is None else t > F.lit(mark)
    return rows.where(keep)


def dropped_by_mark(rows: DataFrame, stored_reviews: DataFrame | None = None,
                    mark: int | None = None) -> DataFrame:
    """Rows the mark rule drops, with reason ``no_time`` or ``not_after_mark``."""
    if stored_reviews is not None:
        mark = review_mark(stored_reviews)
    t = F.col("unixReviewTime")
    reason = F.when(t.isNull(), F.lit("no_time"))
    if mark is not None:
        reason = reason.when(t <= F.lit(mark), F.lit("not_after_mark"))
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull())


def collapse_repeats(rows: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """One row per distinct 11-column review, NULL equal to NULL.

    ``partition_number`` becomes the smallest in the group and ``copies``
    the group size. Repeats collapse in the map-side partial aggregate.
    """
    return rows.groupBy(*REVIEW_COLUMNS).agg(
        F.min("partition_number").alias("partition_number"),
        F.count(F.lit(1)).alias("copies"),
        *(extra or []))


def delivery_outcomes(events: DataFrame, mark: int | None) -> DataFrame:
    """What the ingest does with every delivery: ``received_date, outcome, deliveries``.

    ``mark`` is the latest stored review time, or None. Equal rows count as
    appended on the day that the first of them was received and as repeated
    otherwise. So it is enough to know each row's first reception, which
    partial aggregation finds without gathering a row's copies.
    """
    d = decode_events(events)
    time = time_from_filename("file_name")
    dropped = (F.when(~F.col("_is_object"), "quarantined").when(time.isNull(), "no_time"))
    if mark is not None:
        dropped = dropped.when(time <= F.lit(mark), "not_after_mark")
    fields = typed_fields()
    rows = d.select(*[fields[c] for c in FIELD_ORDER if c != "partition_number"], time.alias("unixReviewTime"),
                    F.date_from_unix_date(F.floor(epoch_seconds("received_at") / 86400).cast("int")).alias("received_date"),
                    F.coalesce(dropped, F.lit("repeated")).alias("outcome"))
    by_day = rows.groupBy("received_date", "outcome").agg(F.count(F.lit(1)).alias("deliveries"))
    first = (rows.where("outcome = 'repeated'").groupBy(*REVIEW_COLUMNS).agg(F.min("received_date").alias("received_date"))
             .groupBy("received_date").agg(F.count(F.lit(1)).alias("appended")))
    joined = by_day.join(first.withColumn("outcome", F.lit("repeated")), ["received_date", "outcome"], "left")
    split = F.when(F.col("appended").isNotNull(), F.array(
        F.struct(F.lit("appended").alias("outcome"), F.col("appended").alias("deliveries")),
        F.struct(F.lit("repeated").alias("outcome"), (F.col("deliveries") - F.col("appended")).alias("deliveries"))))
    return (joined.select("received_date", F.explode(F.coalesce(split, F.array(F.struct("outcome", "deliveries")))).alias("part"))
            .select("received_date", "part.*").where("deliveries > 0"))


def file_times(events: DataFrame) -> DataFrame:
    """Per distinct file name: the reception second it encodes and its events."""
    return (events.groupBy("file_name").agg(F.count(F.lit(1)).alias("events"))
            .select("file_name", time_from_filename("file_name").alias("reception_time"), "events"))


def reception_collisions(events: DataFrame) -> DataFrame:
    """Reception seconds holding two or more deliveries."""
    return (events.groupBy(epoch_seconds("received_at").alias("reception_second"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("partition_id", "event_seq").alias("distinct_events"))
            .where(F.col("deliveries") >= 2))
