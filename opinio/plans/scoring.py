"""Scoring plans: sentiment labels and complaint problem classes.

Scores are written to tables before anything reuses them, so a retried
task cannot change a label that a later step already read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.functions.columns import review_month
from opinio.models.standins import KeywordProblemModel, LexiconSentiment
from opinio.models.trained import WordSentiment
from opinio.operators import scoring as sc
from opinio.operators.joins import product_categories
from opinio.operators.training import is_held_out, quality_by_label, rating_label, train_word_weights
from opinio.plans.common import NUMBERED_COLUMNS, numbered_reviews, prepared_store, source
from opinio.plans.events import ingest_landed
from opinio.plans.profiling import NUMBERED_REVIEWS_SQL
from opinio.schemas import NO_RESPONSE, PRODUCT_KEY, SENTIMENTS
from opinio.session import scratch_tables
from opinio.sources.tables import TableStore

SCORES_TABLE = "review_sentiment"
ENRICHED_TABLE = "reviews_with_sentiment"
RETRIES_TABLE = "review_sentiment_retries"
RETRIED_TABLE = "reviews_with_retried_sentiment"
MODEL_TABLE = "sentiment_model"
QUALITY_TABLE = "sentiment_model_quality"
PROBLEMS_TABLE = "review_problems"
#: Partition column of the enriched table, and how many IDs a partition spans.
ID_RANGE = "id_range"
IDS_IN_RANGE = 4_000_000
ENRICHED_COLUMNS = NUMBERED_COLUMNS + ["Sentiment"]


def score_reviews_table(store: TableStore, model_factory, batch_size: int = 400,
                        table: str = "reviews", out: str = SCORES_TABLE) -> DataFrame:
    """Save ``(ID, Sentiment)`` for every stored review."""
    reviews = numbered_reviews(store, table).select("ID", "reviewText")
    scored = sc.score_sentiment(reviews, model_factory, batch_size, allowed=SENTIMENTS).select("ID", "Sentiment")
    return store.replace(scored, out)


def enrich_reviews_table(store: TableStore, model_factory, batch_size: int = 400,
                         table: str = "reviews", out: str = ENRICHED_TABLE) -> DataFrame:
    """Overwrite ``reviews_with_sentiment`` with every review plus its label.

    All review columns pass through the scoring stage, so no join back to
    the review table is needed. The table is laid out by ranges of IDs, so a
    later change of some labels rewrites only their ranges.
    """
    scored = sc.score_sentiment(numbered_reviews(store, table), model_factory, batch_size, allowed=SENTIMENTS)
    store.replace(with_id_range(scored.select(*ENRICHED_COLUMNS)), out, partition_by=[ID_RANGE])
    return enriched_reviews(store, out)


def with_id_range(rows: DataFrame, size: int = IDS_IN_RANGE) -> DataFrame:
    """Add the number of the ID range that each row is stored in."""
    return rows.withColumn(ID_RANGE, F.floor((F.col("ID") - 1) / size).cast("long"))


def enriched_reviews(store: TableStore, table: str = ENRICHED_TABLE) -> DataFrame:
    """The stored reviews with their sentiment."""
    return store.read(table).select(*ENRICHED_COLUMNS)


def retry_failed_reviews(store: TableStore, model_factory, batch_size: int = 400,
                         table: str = ENRICHED_TABLE, scores: str = RETRIES_TABLE,
                         taken_up: str = RETRIED_TABLE) -> DataFrame:
    """Score the reviews again whose sentiment call failed, and update their labels.

    New scores are saved by ID first, so that no retried task asks the model
    again, and then joined back. Only ID ranges with new labels are rewritten,
    and only the reviews taken up are shuffled for that. Calls that fail once
    more leave ``NO RESPONSE`` for the next run. Returns the reviews taken up,
    with their labels afterwards, as saved in the table ``taken_up``.
    """
    is_failed = F.col("Sentiment").eqNullSafe(F.lit(NO_RESPONSE))
    failed = store.read(table).where(is_failed)
    again = sc.score_sentiment(failed.select("ID", "reviewText", ID_RANGE), model_factory, batch_size, allowed=SENTIMENTS)
    saved = store.replace(again.select("ID", ID_RANGE, "Sentiment"), scores)
    again_labelled = failed.drop("Sentiment").join(saved.select("ID", "Sentiment"), "ID")
    again_labelled = store.replace(again_labelled.select(*ENRICHED_COLUMNS, ID_RANGE), taken_up)

    ranges = saved.where(F.col("Sentiment") != NO_RESPONSE).select(ID_RANGE).distinct()
    rows = store.read(table).where(~is_failed).unionByName(again_labelled).join(ranges, ID_RANGE, "left_semi")
    with scratch_tables(store.spark, "retried_sentiment") as stored:
        store.overwrite_partitions(stored(rows), table)
    return again_labelled.select(*ENRICHED_COLUMNS)


def train_sentiment_table(store: TableStore, table: str = "reviews", model: str = MODEL_TABLE,
                          quality: str = QUALITY_TABLE, out: str = SCORES_TABLE) -> DataFrame:
    """Train a sentiment model on the star ratings and label every review with it.

    The model is saved as a table that ``WordSentiment.load`` reads, for use
    by any sentiment job; the quality on held-out texts is saved by label.
    """
    reviews = numbered_reviews(store, table).select("ID", "reviewText", rating_label("overall").alias("label"),
                                                    is_held_out("reviewText").alias("held_out"))
    taught = reviews.where("label is not null and reviewText is not null and not held_out")
    trained = WordSentiment.load(store.replace(train_word_weights(taught), model))
    scored = store.replace(sc.score_sentiment(reviews, trained, allowed=SENTIMENTS).drop("reviewText"), out)
    store.replace(quality_by_label(scored.where("held_out")), quality)
    return scored.select("ID", "Sentiment", "held_out")


def score_new_reviews_table(store: TableStore, model_factory, batch_size: int = 400,
                            table: str = "reviews", out: str = ENRICHED_TABLE) -> DataFrame:
    """Score reviews whose ID is not yet labelled and append them to ``out``.

    Earlier labels are never touched; with nothing new, nothing is added.
    Returns the appended rows. The unscored IDs are found on the ID column
    alone; full rows are then fetched with a semi-join, which adaptive
    execution broadcasts when few reviews are new, so an incremental run
    does not shuffle the whole review table.
    """
    done = store.read(out).select("ID")
    reviews = numbered_reviews(store, table)
    new_ids = reviews.select("ID").join(done, "ID", "left_anti")
    new = reviews.join(new_ids, "ID", "left_semi")
    scored = sc.score_sentiment(new, model_factory, batch_size, allowed=SENTIMENTS).select(*ENRICHED_COLUMNS)
    staged = scored.checkpoint(eager=True)
    store.append(with_id_range(staged), out)
    return staged


def identify_problems_table(store: TableStore, model_factory, table: str = "reviews",
                            out: str = PROBLEMS_TABLE) -> DataFrame:
    """Save ``(ID, problem_category, issue_summary)`` for every complaint."""
    prompts = sc.problem_prompts(sc.complaints(numbered_reviews(store, table)))
    return store.replace(sc.identify_problems(prompts, model_factory), out)


# -- plans over a folder of source tables -------------------------------------

def _numbered_store(spark, data_dir, label, catalog=False) -> TableStore:
    return prepared_store(spark, data_dir, label, catalog=catalog)


def sentiment_batches(spark: SparkSession, data_dir: str, size: int = 400) -> DataFrame:
    """Scoring batches of 400 consecutive IDs with their extent and text counts."""
    store = _numbered_store(spark, data_dir, "sentiment_batches")
    return sc.sentiment_batches(numbered_reviews(store), size)


def sentiment_requests(spark: SparkSession, data_dir: str, size: int = 400) -> DataFrame:
    """One sentiment-model request per scoring batch, with its review IDs."""
    store = _numbered_store(spark, data_dir, "sentiment_requests")
    return sc.sentiment_requests(numbered_reviews(store), size)


def score_review_sentiment(spark: SparkSession, data_dir: str, model_factory=None) -> DataFrame:
    """Label every numbered review's text; failed calls give NO RESPONSE."""
    store = _numbered_store(spark, data_dir, "score_sentiment")
    return score_reviews_table(store, model_factory or LexiconSentiment())


def enrich_reviews_sentiment(spark: SparkSession, data_dir: str, model_factory=None) -> DataFrame:
    """Save every review with a Sentiment column as ``reviews_with_sentiment``."""
    store = _numbered_store(spark, data_dir, "enrich_sentiment")
    return enrich_reviews_table(store, model_factory or LexiconSentiment())


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn sentiment from the reviews' own ratings and label every review."""
    return train_sentiment_table(_numbered_store(spark, data_dir, "train_sentiment"))


def score_new_reviews_sentiment(spark: SparkSession, data_dir: str, model_factory=None) -> DataFrame:
    """After an event ingest, label only reviews not yet in ``reviews_with_sentiment``."""
    model_factory = model_factory or LexiconSentiment()
    store = _numbered_store(spark, data_dir, "score_new_sentiment")
    enrich_reviews_table(store, model_factory)
    ingest_landed(store, source(spark, data_dir, "review_events"))
    return score_new_reviews_table(store, model_factory)


def build_problem_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification and summary prompts for each numbered review with text."""
    store = _numbered_store(spark, data_dir, "problem_prompts")
    return sc.problem_prompts(numbered_reviews(store))


def problem_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text-model request per complaint holding both prompts."""
    store = _numbered_store(spark, data_dir, "problem_requests")
    return sc.problem_requests(sc.problem_prompts(sc.complaints(numbered_reviews(store))))


def identify_review_problems(spark: SparkSession, data_dir: str, model_factory=None) -> DataFrame:
    """Problem class and issue summary for every complaint."""
    store = _numbered_store(spark, data_dir, "identify_problems")
    return identify_problems_table(store, model_factory or KeywordProblemModel())


def _enriched(spark, data_dir, label, catalog=False, model_factory=None):
    store = _numbered_store(spark, data_dir, label, catalog=catalog)
    return store, enrich_reviews_table(store, model_factory or LexiconSentiment())


def majority_sentiment_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent sentiment among each product's reviews."""
    _, enriched = _enriched(spark, data_dir, "majority_sentiment")
    return majority_sentiment(enriched)


def majority_sentiment(enriched: DataFrame) -> DataFrame:
    s = F.col("Sentiment")
    counts = enriched.groupBy("asin").agg(
        F.count_if(s == "POS").alias("pos"), F.count_if(s == "NEG").alias("neg"),
        F.count_if(s == "NEU").alias("neu"))
    scored = F.col("pos") + F.col("neg") + F.col("neu")
    top = F.greatest("pos", "neg", "neu")
    majority = (F.when(F.col("pos") == top, F.lit("POS"))
                .when(F.col("neg") == top, F.lit("NEG")).otherwise(F.lit("NEU")))
    return (counts.withColumn("scored", scored).where(F.col("scored") > 0)
            .withColumn("majority", majority))


def sentiment_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sentiment mix per main category."""
    store, enriched = _enriched(spark, data_dir, "sentiment_mix", catalog=True)
    return sentiment_mix(enriched, store.read("products_metadata"))


def sentiment_mix(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    per_code = (enriched.groupBy("asin", review_month("unixReviewTime").alias("date"), "Sentiment")
                .agg(F.count(F.lit(1)).alias("_c")))
    cats = product_categories(catalog, PRODUCT_KEY, "maincat_10")
    return (per_code.join(cats, "asin").groupBy("date", "maincat_10", "Sentiment")
            .agg(F.sum("_c").cast("long").alias("reviews")))


def problem_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complaints split over the problem classes in each main category."""
    store = _numbered_store(spark, data_dir, "problem_share", catalog=True)
    problems = identify_problems_table(store, KeywordProblemModel())
    return problem_share(problems, numbered_reviews(store), store.read("products_metadata"))


def problem_share(problems: DataFrame, reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    with_code = problems.join(reviews.select("ID", "asin"), "ID")
    per_code = with_code.groupBy("asin", "problem_category").agg(F.count(F.lit(1)).alias("_c"))
    cats = product_categories(catalog, PRODUCT_KEY, "maincat_10")
    counts = (per_code.join(cats, "asin").groupBy("maincat_10", "problem_category")
              .agg(F.sum("_c").cast("long").alias("complaints")))
    total = F.sum("complaints").over(Window.partitionBy("maincat_10"))
    return counts.withColumn("share", F.col("complaints") / total)


def sentiment_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model sentiment cross-tabulated against the star rating."""
    _, enriched = _enriched(spark, data_dir, "sentiment_agreement")
    return rating_agreement(enriched)


def rating_agreement(enriched: DataFrame) -> DataFrame:
    counts = enriched.groupBy("overall", "Sentiment").agg(F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy("overall"))
    return counts.withColumn("share_of_rating", F.col("reviews") / total)


# -- reference SQL -------------------------------------------------------------

SENTIMENT_BATCHES_SQL = f"""
SELECT CAST(floor((ID - 1) / 400) + 1 AS BIGINT) AS batch, min(ID) AS first_id, max(ID) AS last_id,
       count(*) AS reviews, count(reviewText) AS texts
FROM ({NUMBERED_REVIEWS_SQL}) GROUP BY 1
"""


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


BUILD_PROBLEM_PROMPTS_SQL = f"""
SELECT ID, {_sql_text(sc.CLASSIFY_INSTRUCTION)} || reviewText AS classification_prompt,
       {_sql_text(sc.SUMMARY_INSTRUCTION)} || reviewText AS summary_prompt
FROM ({NUMBERED_REVIEWS_SQL}) WHERE reviewText IS NOT NULL
"""
