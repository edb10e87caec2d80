"""Language identification with error-correcting output codes.

Every language gets a binary codeword. For each bit a binary classifier
decides, from byte trigrams, whether a text belongs to the languages with a 1
there; the language whose codeword is nearest to all these decisions, weighted
by their losses, is the answer. Codewords differ in many bits, so single wrong
classifiers are outvoted, and a text about as near to two codewords is flagged
as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.text import number_rows, prepare, read_table, slices

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Longest codewords; up to seven languages get every way to part them in two.
CODE_BITS = 63
#: Loss difference, relative to that between the two nearest codewords, under which a text is ambiguous.
AMBIGUOUS = 0.1

_LETTER = regex.compile(rb"[A-Za-z]")
_WIDE_LETTER = regex.compile(r"\p{L}")
# Letters fold to lower case, bytes of other scripts stay, everything else separates words.
_SYMBOL = np.zeros(256, dtype=np.uint32)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of +1 and -1 as rows, far apart from each other.

    Up to seven languages use the exhaustive code (all splits into two
    non-empty sets); more use the best of many seeded random codes.
    """
    if n <= 7:
        splits = np.arange(1, max(2, 1 << (n - 1)))
        # The last language stays at 0, so that no split comes twice.
        bits = np.array([[(s >> i) & 1 for s in splits] for i in range(n)])
        return np.where(bits, 1.0, -1.0)
    rng, best, distance = np.random.default_rng(7), None, -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (n, CODE_BITS))
        agree = np.abs(code @ code.T - CODE_BITS * np.eye(n)).max()
        if CODE_BITS - agree > distance and (np.abs(code.sum(0)) < n).all():
            best, distance = code, CODE_BITS - agree
    return best


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter trigrams of all texts, and where each text's begin."""
    data = pc.fill_null(texts.cast(pa.large_binary()), b"")
    joined = b"".join(x for text in data.to_pylist() for x in (b"  ", text, b" "))
    ends = np.cumsum(np.asarray(pc.binary_length(data)).astype(np.int64) + 3)
    symbols = _SYMBOL[np.frombuffer(joined, np.uint8)]
    # Runs of separators count once.
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    first = np.concatenate([[0], np.cumsum(keep)[ends - 1]]) if len(ends) else np.zeros(1, np.int64)
    symbols = symbols[keep]
    grams = np.zeros(len(symbols), np.uint32)
    grams[2:] = (symbols[:-2] * np.uint32(155) + symbols[1:-1]) * np.uint32(155) + symbols[2:]
    return (grams * np.uint32(2654435761)) >> np.uint32(16), first


def gram_counts(rows: DataFrame, text: str, lang: str) -> DataFrame:
    """Trigram counts of each language over all given rows: ``lang, bucket, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                grams, first = trigrams(part.column("text"))
                names, which = np.unique(part.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)
                cells = np.repeat(which, np.diff(first)) * BUCKETS + grams
                seen = np.bincount(cells, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
                for name, row in zip(names, seen):
                    totals[name] = totals.get(name, 0) + row
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch([pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)),
                                   pa.array(total[seen])], ["lang", "bucket", "n"])

    labelled = rows.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    return (labelled.mapInArrow(count, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def train(rows: DataFrame, text: str = "text", lang: str = "lang") -> dict:
    """Fit one binary trigram classifier for each bit of the codewords.

    Counts cover all labelled rows; what reaches the driver is bounded by the
    number of languages times ``BUCKETS``. Rows without text or language are
    left out; with no rows at all, every text is later ``und``.
    """
    prepare(rows.sparkSession)
    counted = gram_counts(rows, text, lang).toPandas()
    langs = sorted(counted["lang"].unique())
    if not langs:
        return {"langs": [], "code": np.zeros((0, 0)), "weights": np.zeros((BUCKETS, 0), np.float32)}
    counts = np.zeros((len(langs), BUCKETS))
    counts[counted["lang"].map(langs.index).to_numpy(), counted["bucket"].to_numpy()] = counted["n"]
    shares = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    code = codewords(len(langs))
    ones, zeros = (code > 0).astype(float), (code < 0).astype(float)
    weights = (np.log(ones.T @ shares / np.maximum(ones.sum(0), 1)[:, None] + 1e-12)
               - np.log(zeros.T @ shares / np.maximum(zeros.sum(0), 1)[:, None] + 1e-12))
    return {"langs": langs, "code": code, "weights": weights.T.astype(np.float32)}


def decode(margins: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword of each row, its share of belief, and whether another is about as near.

    The loss of a bit is logistic in its margin, so confident classifiers weigh more.
    """
    loss = np.stack([np.logaddexp(0, -margins * word).sum(axis=1) for word in code], axis=1)
    best = loss.argmin(axis=1)
    belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
    score = 1 / belief.sum(axis=1)
    if len(code) == 1:
        return best, score, np.zeros(len(best), dtype=bool)
    two = np.partition(loss, 1, axis=1)[:, :2]
    return best, score, (two[:, 1] - two[:, 0]) < AMBIGUOUS


def predict(texts: pa.Array, model: dict) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and ambiguity of each text."""
    langs, code, weights = (model[k] for k in ("langs", "code", "weights"))
    has = [t is not None and bool(_LETTER.search(t) or _WIDE_LETTER.search(t.decode("utf-8", "replace")))
           for t in texts.cast(pa.binary()).to_pylist()]
    known = np.array(has, dtype=bool) & bool(langs)
    if not known.any():
        return [UNKNOWN] * len(known), np.zeros(len(known)), np.zeros(len(known), dtype=bool)
    grams, first = trigrams(texts)
    sums = np.add.reduceat(weights[grams], first[:-1], axis=0, dtype=np.float64)
    # The square root tempers sums over trigrams, which are not independent.
    margins = sums / np.sqrt(np.maximum(np.diff(first), 1))[:, None]
    best, scores, unsure = decode(margins, code)
    return [langs[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, scores, 0.0), unsure & known


def identify(rows: DataFrame, model: dict, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every whole text: ``key, lang_pred, score, ambiguous``.

    ``score`` is from 0 to 1. Null texts and texts without any letter are
    ``und`` with score 0; so are all texts when the model knows no language.
    Only the text decides, so equal texts get equal answers.
    """
    spark = rows.sparkSession
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)
    kind = rows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                names, scores, unsure = predict(part.column("text"), shared.value)
                yield pa.record_batch([part.column("key"), pa.array(names, pa.string()), pa.array(scores), pa.array(unsure)],
                                      ["key", "lang_pred", "score", "ambiguous"])

    return (rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, lang_pred string, score double, ambiguous boolean")
            .withColumnRenamed("key", key))


def held_out(key: str = "doc_id"):
    """Every fourth document or so is kept from training, by the checksum of its id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = train(documents.where(~held_out()))
    return identify(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def keep_identified(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents whose language cannot be told.

    Those are texts without letters, and texts about as near to two languages.
    The others keep all their columns and get a row number, which later stages
    tell them apart by.
    """
    model = spark.sparkContext.broadcast(train(documents.where(~held_out())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                names, _, unsure = predict(part.column("text"), model.value)
                yield part.filter(pa.array([name != UNKNOWN and not u for name, u in zip(names, unsure)], pa.bool_()))

    numbered = number_rows(documents)
    return numbered.mapInArrow(run, numbered.schema)
