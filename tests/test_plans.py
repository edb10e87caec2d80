"""Plan-level laws on the source tables where no SQL states the answer."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from opinio.plans import batch, events, scoring, streams
from opinio.plans.common import numbered_reviews, prepared_store, source
from opinio.schemas import NO_RESPONSE, REVIEW_COLUMNS
from tests.conftest import data_dir

FOLDER = "odd"


def test_load_keeps_every_row(spark):
    loaded = batch.load_raw_reviews(spark, data_dir(FOLDER))
    raw = pd.read_parquet(data_dir(FOLDER) + "/reviews.parquet")
    assert loaded.count() == len(raw)
    key = ["asin", "overall", "unixReviewTime", "verified"]
    got = loaded.groupBy(*key).count().toPandas()
    want = raw.groupby(key, dropna=False).size().reset_index(name="count")
    assert len(got) == len(want) and got["count"].sum() == want["count"].sum()


def test_ingest_plan_numbers_after_base_by_partition(spark):
    appended = events.ingest_new_events(spark, data_dir(FOLDER)).collect()
    n = pd.read_parquet(data_dir(FOLDER) + "/reviews.parquet").shape[0]
    ids = sorted(r.ID for r in appended)
    assert ids == list(range(n + 2, n + 2 + len(ids))) and len(ids) > 0
    assert len({tuple(r[c] for c in REVIEW_COLUMNS) for r in appended}) == len(appended)


def test_enrich_keeps_reviews_and_scores_new_ones(spark):
    enriched = scoring.enrich_reviews_sentiment(spark, data_dir(FOLDER))
    labels = {r.Sentiment for r in enriched.select("Sentiment").distinct().collect()}
    assert labels <= {"POS", "NEG", "NEU", NO_RESPONSE, None}
    nulls = enriched.where(F.col("reviewText").isNull() != F.col("Sentiment").isNull()).count()
    assert nulls == 0
    n = pd.read_parquet(data_dir(FOLDER) + "/reviews.parquet").shape[0]
    assert enriched.count() == n and enriched.select("ID").distinct().count() == n
    new = scoring.score_new_reviews_sentiment(spark, data_dir(FOLDER))
    assert new.where(F.col("ID") <= n).count() == 0 and new.count() > 0


def test_refresh_twice_changes_nothing(spark):
    store = prepared_store(spark, data_dir(FOLDER), "refresh_twice")
    landed = source(spark, data_dir(FOLDER), "review_events")
    path = store.path_for("exports/summary")
    first = sorted(map(tuple, events.refresh_extract(store, landed, path).collect()), key=repr)
    count = numbered_reviews(store).count()
    second = sorted(map(tuple, events.refresh_extract(store, landed, path).collect()), key=repr)
    assert first == second and numbered_reviews(store).count() == count
    assert store.exists("reviews_x_product")


def test_join_multiplies_by_product_copies(spark):
    joined = batch.join_reviews_products(spark, data_dir(FOLDER))
    r = pd.read_parquet(data_dir(FOLDER) + "/reviews.parquet", columns=["asin"])
    p = pd.read_parquet(data_dir(FOLDER) + "/products.parquet", columns=["asin"])
    copies = p["asin"].value_counts()
    assert joined.count() == int(r["asin"].map(copies).fillna(0).sum())


def test_archive_plan_keeps_every_body(spark):
    arch = streams.archive_review_events(spark, data_dir(FOLDER))
    raw = pd.read_parquet(data_dir(FOLDER) + "/review_events.parquet", columns=["body"])
    assert sorted(r.body for r in arch.collect()) == sorted(raw["body"])
    assert max(r["count"] for r in arch.groupBy("archive_file").count().collect()) <= 1000


def test_repeats_go_and_reviews_keep_their_smallest_id(spark):
    from opinio.plans import batch
    before = batch.number_reviews(spark, data_dir(FOLDER)).collect()
    least: dict[tuple, int] = {}
    for row in before:
        *review, number = [row[c] for c in [*REVIEW_COLUMNS, "ID"]]
        least[tuple(review)] = min(number, least.get(tuple(review), number))
    after = batch.remove_repeated_reviews(spark, data_dir(FOLDER)).collect()
    assert len(least) < len(before)
    assert {tuple(row[c] for c in REVIEW_COLUMNS): row["ID"] for row in after} == least and len(after) == len(least)


def test_quarantined_and_decoded_bodies_make_up_all_events(spark):
    kept_aside = events.quarantined_event_bodies(spark, data_dir(FOLDER)).count()
    decoded = events.parse_event_bodies(spark, data_dir(FOLDER)).where("corrupt_record is null").count()
    assert kept_aside > 0
    assert kept_aside + decoded == spark.read.parquet(f"{data_dir(FOLDER)}/review_events.parquet").count()
