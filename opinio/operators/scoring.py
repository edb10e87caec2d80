"""Model scoring on the executors.

Rows travel from the executor JVM to a Python worker in Arrow batches
(``mapInPandas``); each task builds its model once and calls it on slices
of at most ``batch_size`` texts, so nothing is collected to the driver and
calls run in parallel across tasks. A failed call labels its slice
``NO RESPONSE`` and the job continues; NULL text gets a NULL label without
a call.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.functions.columns import batch_number
from opinio.models.prompts import CLASSIFY_INSTRUCTION, SUMMARY_INSTRUCTION, problem_class_of
from opinio.schemas import NO_RESPONSE
from opinio.session import ship_package


def _slices(ids: np.ndarray, batch_size: int) -> list[np.ndarray]:
    """Positions of rows in order of ID, in slices of at most ``batch_size``.

    Slices end where ID batches do. Batches of which only a few rows are here
    share a slice with their neighbours, so rows in any order need few calls.
    """
    order = np.argsort(ids, kind="stable")
    batches = (ids[order] - 1) // batch_size
    edges = [*(np.flatnonzero(np.diff(batches)) + 1).tolist(), len(order)]
    slices, start, end = [], 0, 0
    for edge in edges:
        if edge - start > batch_size and end > start:
            slices.append(order[start:end])
            start = end
        while edge - start > batch_size:
            slices.append(order[start:start + batch_size])
            start += batch_size
        end = edge
    return [*slices, order[start:]] if start < len(order) else slices


def label_texts(predict: Callable[[list[str]], list[str]], texts: pd.Series,
                ids: pd.Series, batch_size: int, allowed: tuple[str, ...] | None = None) -> pd.Series:
    """Labels for one pandas batch of texts, one model call per ID slice."""
    labels = pd.Series([None] * len(texts), index=texts.index, dtype=object)
    present = texts.notna().to_numpy()
    for pos in _slices(ids.to_numpy(), batch_size):
        pos = pos[present[pos]]
        if len(pos) == 0:
            continue
        chunk = texts.iloc[pos].tolist()
        try:
            got = list(predict(chunk))
            if len(got) != len(chunk):
                raise ValueError("model returned a different number of labels")
        except Exception:  # a failed call marks its slice and the job goes on
            got = [NO_RESPONSE] * len(chunk)
        # An answer outside the allowed labels is no answer.
        got = [label if label is not None and (allowed is None or label in allowed) else NO_RESPONSE for label in got]
        labels.iloc[pos] = got
    return labels


def score_sentiment(df: DataFrame, model_factory, batch_size: int = 400,
                    text_col: str = "reviewText", id_col: str = "ID",
                    label_col: str = "Sentiment", allowed: tuple[str, ...] | None = None) -> DataFrame:
    """Add a sentiment label to every row, keeping all other columns.

    Labels outside ``allowed``, when given, count as failed calls.

    Rows are put in order of ID within each Arrow batch only, so a task's
    memory doesn't grow with its partition. Numbered tables are stored in
    order of ID, so their calls hold consecutive IDs all the same.
    """
    ship_package(df.sparkSession)
    schema = T.StructType(df.schema.fields + [T.StructField(label_col, T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predict = model_factory()
        for pdf in batches:
            pdf[label_col] = label_texts(predict, pdf[text_col], pdf[id_col], batch_size, allowed)
            yield pdf

    return df.mapInPandas(run, schema)


def problem_prompts(df: DataFrame, text_col: str = "reviewText") -> DataFrame:
    """``ID, classification_prompt, summary_prompt`` for rows with text."""
    text = F.col(text_col)
    return df.where(text.isNotNull()).select(
        "ID",
        F.concat(F.lit(CLASSIFY_INSTRUCTION), text).alias("classification_prompt"),
        F.concat(F.lit(SUMMARY_INSTRUCTION), text).alias("summary_prompt"))


def complaints(reviews: DataFrame) -> DataFrame:
    """Reviews rated 1 or 2 that have text."""
    return reviews.where(F.col("overall").isin(1.0, 2.0) & F.col("reviewText").isNotNull())


def identify_problems(prompts: DataFrame, model_factory) -> DataFrame:
    """Ask the text model both prompts per review, one request per review.

    ``problem_category`` is the class the reply names (NULL if none);
    ``issue_summary`` the summary reply. A failed request gives
    ``NO RESPONSE`` in both columns.
    """
    ship_package(prompts.sparkSession)
    schema = "ID BIGINT, problem_category STRING, issue_summary STRING"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        answer = model_factory()
        for pdf in batches:
            cats, sums = [], []
            for cp, sp in zip(pdf["classification_prompt"], pdf["summary_prompt"]):
                try:
                    replies = list(answer([cp, sp]))
                    if len(replies) != 2:
                        raise ValueError("expected two replies")
                    cats.append(problem_class_of(replies[0]))
                    sums.append(replies[1])
                except Exception:  # a failed request is marked, not fatal
                    cats.append(NO_RESPONSE)
                    sums.append(NO_RESPONSE)
            yield pd.DataFrame({"ID": pdf["ID"], "problem_category": cats, "issue_summary": sums})

    return prompts.select("ID", "classification_prompt", "summary_prompt").mapInPandas(run, schema)


def sentiment_batches(reviews: DataFrame, size: int = 400) -> DataFrame:
    """Per scoring batch: first and last ID, rows and rows with text."""
    return (reviews.groupBy(batch_number("ID", size).alias("batch"))
            .agg(F.min("ID").alias("first_id"), F.max("ID").alias("last_id"),
                 F.count(F.lit(1)).alias("reviews"), F.count("reviewText").alias("texts")))


def sentiment_requests(reviews: DataFrame, size: int = 400) -> DataFrame:
    """One model request per batch with text: its IDs and the JSON request.

    A batch holds at most ``size`` rows because IDs are unique, so the
    per-batch list is bounded.
    """
    rows = reviews.where(F.col("reviewText").isNotNull()).select(
        batch_number("ID", size).alias("batch"), F.struct("ID", "reviewText").alias("r"))
    grouped = rows.groupBy("batch").agg(F.sort_array(F.collect_list("r")).alias("rs"))
    request = F.to_json(F.struct(F.struct(
        F.transform("rs", lambda x: x["reviewText"]).alias("input_signature")).alias("inputs")))
    return grouped.select("batch", F.transform("rs", lambda x: x["ID"]).alias("ids"),
                          request.alias("request"))


def problem_requests(prompts: DataFrame) -> DataFrame:
    """One text-model request per complaint: both prompts under ``inputs``."""
    req = F.to_json(F.struct(F.array("classification_prompt", "summary_prompt").alias("inputs")))
    return prompts.select("ID", req.alias("request"), F.lit(2).cast("int").alias("prompts"))
