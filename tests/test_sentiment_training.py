"""A trained sentiment model, and the retry of failed calls."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from opinio.models.standins import LexiconSentiment
from opinio.models.trained import WordSentiment
from opinio.operators.training import rating_label, train_word_weights
from opinio.plans import scoring
from opinio.schemas import NO_RESPONSE, RAW_REVIEW_SCHEMA, REVIEW_SCHEMA
from opinio.plans.batch import load_numbered_reviews_table
from opinio.sources.tables import TableStore
from tests.conftest import data_dir


def made_up_reviews(spark, n: int = 1500):
    """Invented reviews whose words lean to their rating, with odd ratings and texts."""
    rng = random.Random(9)
    words = {1: "bad broken refund".split(), 3: "okay average so".split(), 5: "great love solid".split()}
    rows = []
    for i in range(n):
        stars = rng.choice([1, 3, 5, 5, 5, 5])
        text = " ".join(rng.choice(words[stars]) if rng.random() < 0.4 else f"w{rng.choice('abcdefgh')}" for _ in range(12))
        rows.append((f"P{i % 40}", float(stars), text))
    rows += [("P1", None, "great"), ("P1", 4.5, "bad"), ("P1", 5.0, None), ("P1", 1.0, ""), (None, 1.0, rows[0][2])]
    frame = spark.createDataFrame(rows, "asin string, overall double, reviewText string")
    return frame.select(*[F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_REVIEW_SCHEMA])


@pytest.fixture(scope="module")
def store(spark):
    store = TableStore.fresh(spark, "training_test")
    load_numbered_reviews_table(store, made_up_reviews(spark))
    return store


def test_model_learns_from_ratings_and_is_saved(spark, store):
    got = scoring.train_sentiment_table(store)
    rows = got.join(store.read("reviews").select("ID", "reviewText", "overall"), "ID").collect()
    assert len(rows) == 1505 == len({r.ID for r in rows})
    assert all((r.Sentiment is None) == (r.reviewText is None) for r in rows)
    by_text = {}
    for r in rows:
        assert by_text.setdefault(r.reviewText, (r.Sentiment, r.held_out)) == (r.Sentiment, r.held_out)
    held = [r for r in rows if r.held_out]
    assert 0.1 < len(held) / 1504 < 0.3 and all(r.reviewText is not None for r in held)
    quality = {r.label: (r.reviews, r.right) for r in store.read(scoring.QUALITY_TABLE).collect()}
    assert set(quality) == {"POS", "NEG", "NEU"} and min(right for _, right in quality.values()) > 0.8
    # A sentiment job can use the saved model.
    loaded = WordSentiment.load(store.read(scoring.MODEL_TABLE))
    enriched = scoring.enrich_reviews_table(store, loaded)
    same = enriched.join(got.withColumnRenamed("Sentiment", "other"), "ID").where(~F.col("Sentiment").eqNullSafe(F.col("other")))
    assert same.isEmpty()


def test_quality_on_reviews_of_real_shape(spark):
    reviews = spark.read.parquet(f"{data_dir('sf0.01')}/reviews.parquet").select("reviewText", rating_label("overall").alias("label")).dropna()
    reviews = reviews.withColumn("fold", F.pmod(F.xxhash64("reviewText"), F.lit(4)))
    model = WordSentiment.load(train_word_weights(reviews.where("fold > 0")))
    held = reviews.where("fold = 0").toPandas()
    right = held["label"] == model.predict(held["reviewText"].tolist())
    assert right.groupby(held["label"]).mean().mean() > 0.5


def test_a_model_without_taught_reviews_still_answers(spark):
    nothing = spark.createDataFrame([], "reviewText string, label string")
    assert WordSentiment.load(train_word_weights(nothing)).predict(["any text", ""]) == ["POS", "POS"]


class FailsOn:
    """A made-up model whose calls fail for any batch with a given text."""

    def __init__(self, text: str):
        self.text = text

    def __call__(self):
        def predict(texts):
            if self.text in texts:
                raise TimeoutError("no answer")
            return LexiconSentiment.predict(texts)
        return predict


def test_retries_change_failed_labels_only(spark, store, monkeypatch):
    # Small ranges, so that some hold no failed call.
    monkeypatch.setattr(scoring.with_id_range, "__defaults__", (100,))
    scoring.enrich_reviews_table(store, LexiconSentiment())
    labels = lambda: {r.ID: r.Sentiment for r in store.read(scoring.ENRICHED_TABLE).collect()}
    whole = labels()
    failed = {i for i, label in whole.items() if label is not None and 300 < i <= 520}
    store.rewrite(scoring.ENRICHED_TABLE, lambda rows: rows.withColumn(
        "Sentiment", F.when(F.col("ID").isin(sorted(failed)), NO_RESPONSE).otherwise(F.col("Sentiment"))))
    files = lambda: {r[0] for r in store.read(scoring.ENRICHED_TABLE).where("id_range not in (3, 4, 5)").select("_metadata.file_path").distinct().collect()}
    untouched = files()

    text = store.read("reviews").where("ID = 350").first().reviewText
    first = {r.ID: r.Sentiment for r in scoring.retry_failed_reviews(store, FailsOn(text), batch_size=10).collect()}
    still = {i for i, label in first.items() if label == NO_RESPONSE}
    assert set(first) == failed and 0 < len(still) < len(failed)
    assert labels() == {i: NO_RESPONSE if i in still else label for i, label in whole.items()}
    assert files() == untouched and store.read(scoring.ENRICHED_TABLE).count() == len(whole)

    second = {r.ID: r.Sentiment for r in scoring.retry_failed_reviews(store, LexiconSentiment()).collect()}
    assert set(second) == still and labels() == whole
    assert scoring.retry_failed_reviews(store, LexiconSentiment()).isEmpty() and labels() == whole


def test_only_reviews_taken_up_are_joined_to_new_scores(spark):
    store = TableStore.fresh(spark, "retried_rows")
    rows = [("A", i, f"good {i}", NO_RESPONSE if i % 2 else None) for i in range(1, 9)]
    given = spark.createDataFrame(rows, "asin string, ID long, reviewText string, Sentiment string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA.fields if f.name not in given.columns]
    whole = scoring.with_id_range(given.select("*", *missing).select(*scoring.ENRICHED_COLUMNS))
    store.create(whole, scoring.ENRICHED_TABLE, partition_by=[scoring.ID_RANGE])
    got = scoring.retry_failed_reviews(store, LexiconSentiment())
    assert sorted(r.ID for r in got.collect()) == sorted(r.ID for r in store.read(scoring.RETRIED_TABLE).collect()) == [1, 3, 5, 7]
    labels = {r.ID: r.Sentiment for r in scoring.enriched_reviews(store).collect()}
    assert len(labels) == 8 and all((labels[i] is None) == (i % 2 == 0) for i in labels)
