"""Find passages that repeat themselves, such as looping generated text.

A run is a stretch of words with a period: words that far apart are the same,
over at least four periods and six words. Every word of a run occurs four
times in it or more. So words that occur less often within a segment of text
split it, which makes other words rarer within their new segments, and so on
until nothing splits any more. Ordinary prose is gone by then. The segments
left are scanned for lags: where one window of words after the other recurs at
the same distance, that distance is a period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.llm.text import Runs, hash_words, mix, prepare, slices

LEAST_PERIODS = 4
LEAST_WORDS = 6


def _split_by_rare_words(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that may be part of runs, and the segment of each.

    ``first`` holds where each text's words begin. Segments are stretches of
    consecutive positions of one text.
    """
    place = np.arange(len(words))
    segment = np.repeat(np.arange(len(first) - 1), np.diff(first))
    while len(place):
        value = mix(words[place] + mix(segment.astype(np.uint64)))
        order = np.argsort(value)
        begins = np.flatnonzero(np.append(True, np.diff(value[order]) != 0))
        count = np.diff(np.append(begins, len(order)))
        often = np.empty(len(order), bool)
        often[order] = np.repeat(count >= LEAST_PERIODS, count)
        place, before = place[often], segment[often]
        segment = np.cumsum(np.append(False, (np.diff(place) != 1) | (np.diff(before) != 0))[:len(place)])
        long = np.bincount(segment)[segment] >= LEAST_WORDS if len(place) else np.zeros(0, bool)
        stable = often.all() and long.all()
        place, segment = place[long], segment[long]
        if stable:
            break
    return place, segment


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all longest runs, by start and then period.

    ``words`` are hashes of the words of several texts, and ``first`` where
    each text's words begin. A run can't be made longer on either side, and its
    period is the smallest it has.
    """
    place, segment = _split_by_rare_words(words, first)
    found, window = [], 1
    while len(place):
        # Windows of this many words find periods up to as many and over half of it. Within a
        # run such a window recurs one period later and no sooner, as no shorter period exists.
        size = np.bincount(segment, minlength=segment[-1] + 1)
        keep = size[segment] > max(LEAST_WORDS - 1, LEAST_PERIODS * (window // 2))
        place, segment = place[keep], segment[keep]
        n = len(place) - window + 1
        if n < 2:
            break
        recurring = mix(Runs(words[place]).of_length(window) + mix(segment[:n].astype(np.uint64)))
        inside = np.flatnonzero(segment[:n] == segment[window - 1:])
        order = inside[np.argsort(recurring[inside], kind="stable")]
        same = recurring[order[1:]] == recurring[order[:-1]]
        lag = np.zeros(n, np.int64)
        lag[order[:-1][same]] = (order[1:] - order[:-1])[same]
        lag[(lag <= window // 2) | (lag > window)] = 0
        # Stretches of equal lags in one segment.
        edge = np.flatnonzero(np.append(True, (np.diff(lag) != 0) | (np.diff(segment[:n]) != 0)))
        period = lag[edge]
        length = np.diff(np.append(edge, n)) - 1 + period + window
        run = (period > 0) & (length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
        found.append((place[edge[run]], length[run], period[run]))
        window *= 2
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, length, period = map(np.concatenate, zip(*found))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _one_period_kept(texts: pa.Array) -> pa.RecordBatch:
    """Runs of each text of a slice, and its words without their repetitions."""
    words = hash_words(texts)
    start, length, period = find_runs(words.hashes, words.first)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    owner = np.searchsorted(words.first, start, side="right") - 1
    runs = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - words.first[owner], length, period)], ["start", "length", "period"]))
    # Kept words with one space after each, but for a text's last one.
    raw = np.frombuffer(words.raw, np.uint8)
    text = np.searchsorted(words.first, kept, side="right") - 1
    followed = kept[:-1][np.diff(text) == 0]
    change = np.zeros(len(raw) + 1, np.int32)
    change[words.begin[kept]] += 1
    change[words.end[kept]] -= 1
    taken = np.cumsum(change[:-1]) > 0
    taken[words.end[followed]] = True
    out = raw.copy()
    out[words.end[followed]] = 32
    bytes_of = np.bincount(text, words.end[kept] - words.begin[kept], len(texts)) + np.bincount(text[:-1][np.diff(text) == 0], minlength=len(texts))
    ends = np.concatenate([[0], np.cumsum(bytes_of)]).astype(np.int64)
    collapsed = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(out[taken])])
    return pa.record_batch([pa.array(words.counts(), pa.int64()), runs, collapsed.cast(pa.string())], ["n_words", "runs", "collapsed"])


def collapse_runs(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Periodic runs of each text, and the text with one period of each left.

    Returns ``key, n_words, runs, collapsed``. ``runs`` has the ``start`` (a
    word's number from 0), ``length`` and ``period`` of every run, by start and
    then period. ``collapsed`` joins the words that stay by one space: those
    outside of runs and in the first period of each. Words are told apart by
    64-bit hashes; their case counts. A null text has no words. Keys may be of
    any type, null or repeated; every row gives one.
    """
    prepare(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _one_period_kept(part.column("text"))
                yield pa.record_batch([part.column("key"), *found.columns], ["key", *found.schema.names])

    return (rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {rows.schema[key].dataType.simpleString()}, n_words bigint, "
                             "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
            .withColumnRenamed("key", key))


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """What ``collapse_runs`` found, as one row of numbers and digests for each text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (length by period,
    in thousandths) are those of the run that repeats most often; of equals,
    the first. They are null without a run.
    """
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    kind = "struct<start: bigint, length: bigint, period: bigint>"
    most = F.aggregate("runs", F.lit(None).cast(kind), lambda best, r: F.when(more(best, r), r).otherwise(best))
    return found.withColumn("most", most).select(
        key, F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
