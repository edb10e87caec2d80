"""Shared text helpers: table access, Arrow slices and vectorised word hashes.

A word is a maximal run of bytes other than the space and the control
characters tab to carriage return. Words are hashed with numpy over whole
slices of an Arrow batch, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.session import ensure_checkpoint_dir, ship_package

SLICE_BYTES = 1 << 20
#: Column with the number that tells documents apart, whatever their ids, and the mark in its metadata.
ROW = "corpus_row"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b".,;:!?|")] = True
_KEEP_CASE = np.arange(256, dtype=np.uint64) + np.uint64(1)
_FOLD_CASE = _KEEP_CASE.copy()
_FOLD_CASE[65:91] += np.uint64(32)

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``, with the session ready for these operators."""
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def prepare(spark: SparkSession) -> None:
    """Make the package importable on executors and name a checkpoint folder."""
    ensure_checkpoint_dir(spark)
    ship_package(spark)


def row_column(documents: DataFrame) -> str | None:
    """The column with the numbers that ``number_rows`` gave, if there is one."""
    return next((f.name for f in documents.schema if f.metadata.get(ROW)), None)


def number_rows(documents: DataFrame) -> DataFrame:
    """Add a column of unique numbers in the order of ``doc_id``, null ids last.

    Ids may be null or repeated. The numbers are fixed once the result is
    stored. The column is called ``corpus_row``, with underscores after it if
    that name is taken; its metadata tells later stages which one it is.
    """
    name = ROW
    while name in map(str.lower, documents.columns):
        name += "_"
    # Rows of one id are ordered by their place, so that many of them don't land in one task.
    return (documents.withColumn(name, F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), name)
            .withColumn(name, F.monotonically_increasing_id()).withMetadata(name, {ROW: True}))


def with_row_numbers(documents: DataFrame) -> tuple[DataFrame, str]:
    """Stored documents and their column of row numbers; those without one are numbered and stored first."""
    if not row_column(documents):
        prepare(documents.sparkSession)
        documents = number_rows(documents).checkpoint()
    return documents, row_column(documents)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove each query's shuffle files when it ends.

    For operators of many steps whose results are checkpointed; otherwise the
    files of all steps stay until the driver happens to collect garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def small_batches(spark: SparkSession, most: int) -> Iterator[None]:
    """Hand rows to Python in batches of at most ``most`` bytes, for the queries that run meanwhile.

    A batch is otherwise bounded by its number of rows, and with long texts or
    lists takes much memory on both sides.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(most))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text, or elements of lists, each.

    A longer text or list is a slice of its own.
    """
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = np.asarray(pc.fill_null(length(values), 0))
    total = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + most, side="right")))
        yield batch.slice(at, to - at)
        at = to


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd hash base and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, 2 * SLICE_BYTES)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers, _inverses = tables
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts: one hash each, and where each text's words begin."""

    hashes: np.ndarray
    first: np.ndarray  # of text i: first[i] to first[i + 1]
    begin: np.ndarray
    end: np.ndarray
    raw: memoryview

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def bytes_of(self, which: np.ndarray) -> list[bytes]:
        return [bytes(self.raw[a:b]) for a, b in zip(self.begin[which].tolist(), self.end[which].tolist())]


def together(parts: list[Words]) -> Words:
    """Words of consecutive slices as those of one; hashing slice by slice takes less memory."""
    words, raw = (np.cumsum([0, *sizes[:-1]]) for sizes in ([len(p.hashes) for p in parts], [len(p.raw) for p in parts]))
    return Words(np.concatenate([p.hashes for p in parts]), np.concatenate([[0], *[p.first[1:] + n for p, n in zip(parts, words)]]),
                 np.concatenate([p.begin + n for p, n in zip(parts, raw)]), np.concatenate([p.end + n for p, n in zip(parts, raw)]),
                 memoryview(b"".join(p.raw for p in parts)))


def _layout(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes in a row, where texts begin and end, which bytes are in words, and which end a run."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0]
    solid = ~_SPACE[raw]
    last = np.zeros(len(raw) + 1, dtype=bool)
    last[bounds] = True
    return raw, bounds, solid, last[1:]


def _hashed(raw: np.ndarray, bounds: np.ndarray, begin: np.ndarray, end: np.ndarray, values: np.ndarray) -> Words:
    powers, inverses = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(values[raw] * powers[:len(raw)], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * inverses[begin] + (end - begin).astype(np.uint64))
    return Words(hashes, np.searchsorted(begin, bounds), begin, end, raw.data)


def hash_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """64-bit hashes of the words of each text; null counts as empty.

    ``fold_case`` hashes A-Z as a-z.
    """
    raw, bounds, solid, last = _layout(texts)
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | last[:-1]
    ends = solid & last
    ends[:-1] |= solid[:-1] & ~solid[1:]
    return _hashed(raw, bounds, np.flatnonzero(begins), np.flatnonzero(ends) + 1, _FOLD_CASE if fold_case else _KEEP_CASE)


def hash_parts(texts: pa.Array, keep_space: bool) -> Words:
    """Like ``hash_words``, with words also cut between a letter and a mark like a full stop.

    With ``keep_space``, each part has the white space before it, and white
    space at the end of a text is a part of its own, so that the parts put
    together are the text. Otherwise white space is left out and A-Z count as
    a-z.
    """
    raw, bounds, solid, last = _layout(texts)
    ends = last.copy() if keep_space else solid & last
    ends[:-1] |= solid[:-1] & (~solid[1:] | (_LETTER[raw[:-1]] & _MARK[raw[1:]]))
    end = np.flatnonzero(ends) + 1
    if keep_space:
        return _hashed(raw, bounds, np.concatenate([[0], end[:-1]])[:len(end)], end, _KEEP_CASE)
    solid[1:] &= ~solid[:-1] | ends[:-1]
    return _hashed(raw, bounds, np.flatnonzero(solid), end, _FOLD_CASE)


def hash_spaced_words(texts: pa.Array) -> Words:
    """Hashes of each text's words with what stands before them, which put together are the text.

    A text is cut before a space with no other white space beside it. Next to
    some characters of several bytes, which may be white space, it isn't.
    """
    raw, bounds, solid, last = _layout(texts)
    padded = np.concatenate([np.zeros(3, np.uint8), raw, np.zeros(1, np.uint8)])
    before, after = padded[2:-2], padded[4:]
    wide = np.isin(padded, (0xC2, 0xE1, 0xE2, 0xE3))
    cut = (raw == 32) & ~_SPACE[before] & (before > 31) & ~_SPACE[after] & (after > 31) & ~last
    cut &= ~(wide[1:-3] | wide[:-4] | wide[4:])
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    begin = np.flatnonzero(cut)
    return _hashed(raw, bounds, begin, np.append(begin[1:], len(raw))[:len(begin)], _KEEP_CASE)


def hash_lines(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Hashes of the lines of each text, and how many code points each has.

    Lines end at ``\\n``; an empty or null text has one empty line. White space
    at both ends doesn't count, and A-Z count as a-z.
    """
    raw, bounds, solid, _ = _layout(texts)
    breaks = np.flatnonzero(raw == 10)
    begin = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, bounds[1:]]))
    filled = np.flatnonzero(solid)
    i, j = np.searchsorted(filled, begin), np.searchsorted(filled, end)
    some = np.flatnonzero(j > i)
    end = begin.copy()
    begin[some], end[some] = filled[i[some]], filled[j[some] - 1] + 1
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    lines = _hashed(raw, bounds, begin, end, _FOLD_CASE)
    lines.first = np.arange(len(bounds)) + np.searchsorted(breaks, bounds)
    return lines, points[end] - points[begin]


class Runs:
    """Hashes of runs of consecutive values, each found in constant time."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = _power_tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers[:len(values)], out=self._sums[1:])

    def between(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[begin]) * self._inverses[begin])

    def of_length(self, length: int) -> np.ndarray:
        """By the position of their first value."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[len(self._sums) - n:] - self._sums[:n]) * self._inverses[:n])


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs (much faster than ``numpy.unique``)."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.diff(np.append(first, len(values)))


def as_long(x: np.ndarray) -> pa.Array:
    """Unsigned 64-bit values as Spark's signed long, bit for bit."""
    return pa.array(np.ascontiguousarray(x).view(np.int64))


#: Bits of a presence filter, whatever the table's size; a fuller one lets more through, never less.
FILTER_BITS = 1 << 26


def presence_filter(hashes: DataFrame) -> np.ndarray:
    """A bit array with the bits that a column of well-mixed 64-bit hashes sets.

    Its size is fixed (8 MB), so it can go to every executor. Rows whose hash
    isn't among the given ones can mostly be left out of a join early.
    """
    bit = F.col(hashes.columns[0]).bitwiseAND(F.lit(FILTER_BITS - 1))
    found = (hashes.select(bit.alias("bit")).where("bit is not null")
             .groupBy(F.shiftright("bit", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")).collect())
    filled = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for row in found:
        filled[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return filled.reshape(-1)


def passes(present: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be among those that the filter was made from."""
    bit = hashes.view(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (present[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


def pack_texts(wanted):
    """A function for ``mapInArrow``: compressed texts of the rows whose ``mark`` a filter lets through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(wanted.value, batch.column("mark").to_numpy())))
            for part in slices(batch, "text"):
                texts = [t.as_buffer() for t in pc.fill_null(part.column("text").cast(pa.large_binary()), b"")]
                yield pa.record_batch([part.column("key"), pa.array([t.size for t in texts], pa.int64()),
                                       pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())],
                                      ["key", "size", "packed"])
    return run


def unpack_text(packed: pa.Scalar, size: int) -> bytes:
    return pa.decompress(packed.as_buffer(), size, "zstd", asbytes=True) if size else b""
