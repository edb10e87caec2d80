"""Learn sentiment from reviews' own star ratings.

The model is naive Bayes over the words that a review has, with all labels
taken as equally likely, so that the many good ratings don't drown out the
others. Training is one aggregation over all taught reviews: words are counted
per label before anything is shuffled, and the result is small whatever the
number of reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.schemas import SENTIMENTS

#: Words that a model keeps: those that most taught reviews have.
MODEL_WORDS = 50_000
#: One text in so many is held out.
HELD_OUT = 5


def rating_label(rating: Column | str) -> Column:
    """The sentiment that a star rating teaches; others than 1 to 5 teach none."""
    rating = F.col(rating) if isinstance(rating, str) else rating
    return (F.when(rating.isin(1.0, 2.0), "NEG").when(rating == 3.0, "NEU").when(rating.isin(4.0, 5.0), "POS"))


def is_held_out(text: Column | str) -> Column:
    """Whether a text is kept out of training; equal texts always go together."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & (F.pmod(F.xxhash64(text), F.lit(HELD_OUT)) == 0)


def train_word_weights(taught: DataFrame, most_words: int = MODEL_WORDS) -> DataFrame:
    """Weights of words from ``reviewText`` and ``label``: ``word, POS, NEG, NEU``.

    A weight is the logarithm of the share of a label's reviews that have the
    word, with one review with and one without it added.
    """
    totals = taught.agg(*[F.count_if(F.col("label") == s).alias(s) for s in SENTIMENTS]).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower("reviewText"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = (taught.select("label", F.explode(words).alias("word")).groupBy("word")
              .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("label") == s).alias(s) for s in SENTIMENTS])
              .orderBy(F.desc("n"), "word").limit(most_words))
    return counts.select("word", *[F.log((F.col(s) + 1) / F.lit(totals[s] + 2)).alias(s) for s in SENTIMENTS])


def quality_by_label(scored: DataFrame) -> DataFrame:
    """Per taught label: reviews, and the share of them labelled right."""
    return (scored.where(F.col("label").isNotNull()).groupBy("label")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg((F.col("label") == F.col("Sentiment")).cast("double")).alias("right")))
