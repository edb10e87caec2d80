"""Find and remove passages that occur earlier in the corpus.

A passage counts from ``LENGTH`` words on. Every window of that many words has
an anchor: its six-word run with the smallest hash (winnowing). Equal windows
have equal anchors, so texts are joined on anchors only. Around a shared
anchor the match is extended both ways, as far as windows keep that anchor:
occurrences with the same surroundings are settled at once by the earliest of
them, and only where surroundings differ are single windows compared. Adjacent
repeated windows join up to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.text import Runs, as_long, hash_words, pack_texts, passes, prepare, presence_filter, read_table, slices, unpack_text, with_row_numbers
from opinio.session import scratch_tables

LENGTH = 20
ANCHOR = 6


def earliest_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest of every ``width`` consecutive values."""
    at, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        covered += step
    return at


def anchors(texts: pa.Array) -> dict[str, np.ndarray] | None:
    """Anchors of all texts with the windows that have them.

    ``row`` is the text's number, ``start`` the first of ``count`` windows in
    it, ``anchor`` the anchor's hash and ``around`` that of all words in these
    windows and the anchor's place among them; ``windows`` has the hash of
    every window, the anchors' in a row.
    """
    words = hash_words(texts)
    if len(words.hashes) < LENGTH:
        return None
    runs = Runs(words.hashes)
    grams = runs.of_length(ANCHOR)
    chosen = earliest_smallest(grams, LENGTH - ANCHOR + 1)
    row = np.repeat(np.arange(len(texts)), words.counts())
    begin = np.arange(len(chosen))
    begin = begin[row[begin] == row[begin + LENGTH - 1]]
    if not len(begin):
        return None
    chosen = chosen[begin]
    new = np.ones(len(begin), dtype=bool)
    new[1:] = chosen[1:] != chosen[:-1]
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(begin)))
    start = begin[first]
    around = runs.between(start, start + count - 1 + LENGTH) + ((chosen[first] - start) * 64 + count).astype(np.uint64)
    return {"row": row[start], "start": start - words.first[row[start]], "count": count, "anchor": grams[chosen[first]],
            "around": around, "windows": runs.between(begin, begin + LENGTH)}


def _all_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            if found := anchors(part.column("text")):
                yield pa.record_batch([as_long(found["anchor"])], ["anchor"])


def _shared_anchors(present):
    """Occurrences of the anchors that a filter lets through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                if found := anchors(part.column("text")):
                    keep = np.flatnonzero(passes(present.value, found["anchor"]))
                    yield pa.record_batch([
                        as_long(found["anchor"][keep]), as_long(found["around"][keep]),
                        part.column("key").take(pa.array(found["row"][keep])), pa.array(found["start"][keep].astype(np.int32)),
                        pa.array(found["count"][keep].astype(np.int32))], ["anchor", "around", "key", "start", "count"])
    return run


def _open_windows(present):
    """Single windows of the anchors whose surroundings, in that text, a filter lets through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                if not (found := anchors(part.column("text"))):
                    continue
                marks = part.column("mark").to_numpy().view(np.uint64)[found["row"]]
                keep = passes(present.value, found["around"] ^ marks)
                if not keep.any():
                    continue
                count = found["count"][keep]
                owner = np.repeat(np.flatnonzero(keep), count)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                yield pa.record_batch([
                    as_long(found["anchor"][owner]), as_long(found["windows"][np.repeat(keep, found["count"])]),
                    part.column("key").take(pa.array(found["row"][owner])), pa.array((found["start"][owner] + place).astype(np.int32))],
                    ["anchor", "window", "key", "start"])
    return run


def repeated_spans(rows: DataFrame, stored: Callable[[DataFrame], DataFrame], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Words that a window covers whose word sequence also starts earlier.

    Earlier means in a text with a smaller key, or further ahead in the same
    text. Returns ``key, begin, end``: spans of word numbers, which may
    overlap. Null and short texts have none. Keys are unique integers.
    ``stored`` keeps a step's rows and returns them read back.
    """
    spark = rows.sparkSession
    prepare(spark)
    docs = rows.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    share = spark.sparkContext.broadcast
    shared = (docs.select("text").mapInArrow(_all_anchors, "anchor bigint")
              .groupBy("anchor").count().where("count > 1").select("anchor").transform(stored))
    found = (docs.mapInArrow(_shared_anchors(share(presence_filter(shared))), "anchor bigint, around bigint, key bigint, start int, count int")
             .join(shared, "anchor", "left_semi").transform(stored))

    # Of equal surroundings, all but the earliest are repeats as a whole.
    earliest = found.groupBy("anchor", "around").agg(F.min(F.struct("key", "start")).alias("first"), F.count("*").alias("n")).transform(stored)
    spans = (found.join(earliest.where("n > 1").drop("n"), ["anchor", "around"])
             .where(F.struct("key", "start") != F.col("first"))
             .select("key", F.col("start").alias("begin"), (F.col("start") + F.col("count") - 1 + LENGTH).alias("end")))

    # Different surroundings can still share some of their windows, the earliest occurrences of each stand for all.
    several = earliest.groupBy("anchor").count().where("count > 1").select("anchor")
    opened = earliest.join(several, "anchor", "left_semi").select("around", "first.key").transform(stored)
    present = share(presence_filter(opened.select(F.col("around").bitwiseXOR(F.xxhash64("key")))))
    windows = (docs.withColumn("mark", F.xxhash64("key"))
               .mapInArrow(_open_windows(present), "anchor bigint, window bigint, key bigint, start int").transform(stored))
    source = (windows.groupBy("anchor", "window").agg(F.min(F.struct("key", "start")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    single = (windows.join(source, ["anchor", "window"]).where(F.struct("key", "start") != F.col("first"))
              .select("key", F.col("start").alias("begin"), (F.col("start") + LENGTH).alias("end")))
    return spans.unionByName(single).withColumnRenamed("key", key)


def _kept_words(words: list[bytes], begins: np.ndarray, ends: np.ndarray) -> list[bytes]:
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, ends, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _answer(keys: pa.Array, texts: Iterator[tuple[int, list[bytes]]]) -> pa.RecordBatch:
    totals, kept = zip(*texts)
    return pa.record_batch([keys, pa.array(totals, pa.int64()), pa.array([n - len(k) for n, k in zip(totals, kept)], pa.int64()),
                            pa.array([b" ".join(k) for k in kept], pa.binary()).cast(pa.string())],
                           ["key", "n_words", "n_removed", "kept"])


def _untouched(present):
    """Texts that no span can be of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(~passes(present.value, batch.column("mark").to_numpy())))
            for part in slices(batch, "text"):
                texts = (((t.as_py() or b"").split()) for t in part.column("text").cast(pa.binary()))
                yield _answer(part.column("key"), ((len(words), words) for words in texts))
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)

            def texts() -> Iterator[tuple[int, list[bytes]]]:
                for packed, size, begins, ends in zip(*(part.column(c) for c in ("packed", "size", "begins", "ends"))):
                    words = unpack_text(packed, size.as_py()).split()
                    yield len(words), _kept_words(words, begins.values.to_numpy(), ends.values.to_numpy()) if begins.is_valid else words
            yield _answer(part.column("key"), texts())


_CUT_SCHEMA = "key bigint, n_words bigint, n_removed bigint, kept string"


def _marked(rows: DataFrame, key: str, text: str) -> DataFrame:
    return rows.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).withColumn("mark", F.xxhash64("key"))


def _cut_texts(rows: DataFrame, key: str, text: str):
    """The texts with repeated passages after cutting, and a filter that lets their keys through."""
    with scratch_tables(rows.sparkSession, "passages") as stored:
        spans = (repeated_spans(rows, stored, key, text).groupBy(F.col(key).alias("key"))
                 .agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends")).checkpoint())
    present = rows.sparkSession.sparkContext.broadcast(presence_filter(spans.select(F.xxhash64("key"))))
    packed = _marked(rows, key, text).mapInArrow(pack_texts(present), "key bigint, size bigint, packed binary")
    return packed.join(spans, "key", "left").mapInArrow(_cut, _CUT_SCHEMA), present


def remove_repeats(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text without the words that repeat an earlier passage.

    Returns ``key, n_words, n_removed, kept``; the kept words are joined by
    one space. A null text counts as empty. Only texts that may have a
    repeated passage are shuffled.
    """
    cut, present = _cut_texts(rows, key, text)
    return _marked(rows, key, text).mapInArrow(_untouched(present), _CUT_SCHEMA).unionByName(cut).withColumnRenamed("key", key)


def remove_document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words kept of every document, as counts and a digest."""
    return (remove_repeats(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Take repeated passages out of the documents' texts.

    Documents without any stay as they are; those with nothing else go. Ids
    may be null or repeated.
    """
    documents, row = with_row_numbers(documents)
    cut = _cut_texts(documents, row, "text")[0].where("n_removed > 0")
    old, new = documents.alias("old"), cut.alias("new")
    text = F.coalesce("new.kept", "old.text")
    changed = {"text": text, "n_chars": F.when(F.col("new.kept").isNotNull(), F.length("new.kept"))}
    columns = [F.coalesce(changed[f.name].cast(f.dataType), F.col(f"old.`{f.name}`")).alias(f.name, metadata=f.metadata)
               if f.name in changed else F.col(f"old.`{f.name}`") for f in documents.schema]
    return (old.join(new, F.col(f"old.{row}") == F.col("new.key"), "left")
            .where("new.key is null or new.n_removed < new.n_words").select(columns))
