"""Drop lines that many texts share, such as menus, footers and notices.

Most lines occur once, and those never leave their task. Two Bloom filters tell
which ones do: a line that the first has seen before enters the second. Hashes
are dealt into segments, each with filters of its own, so their number follows
the size of the table. Only lines that the second filter lets through are
shuffled, with a digest, to count their texts exactly and to choose the one
that keeps them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from opinio.llm.text import counted, hash_lines, mix, prepare, read_table, slices

#: Shorter lines stay wherever they occur.
LEAST_POINTS = 40
#: Texts that have to share a line.
LEAST_TEXTS = 5
#: Lines that a segment holds at most, on average, and the bits of its first filter.
SEGMENT_LINES = 1 << 20
ONCE_BITS = 8 * SEGMENT_LINES
#: Bits of all second filters together, which go to every executor. A fuller filter lets more through, never less.
TWICE_BITS = 1 << 29
COUNTED_TOGETHER = 4_000_000


class Segments:
    """Where the bits of a hash lie in the filters."""

    def __init__(self, lines: int):
        self.log = max(0, int(lines - 1).bit_length() - SEGMENT_LINES.bit_length() + 1)
        self.bits = max(64, min(SEGMENT_LINES, TWICE_BITS >> self.log))

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(1)) >> np.uint64(63 - self.log)).astype(np.int64)

    @staticmethod
    def places(hashes: np.ndarray, bits: int, probes: int) -> list[np.ndarray]:
        step = mix(hashes)
        return [(hashes + np.uint64(k) * step & np.uint64(bits - 1)).astype(np.int64) for k in range(probes)]


def _long_lines(texts: pa.Array):
    """The lines of a slice, which of them are long enough, and these ones' hashes."""
    lines, points = hash_lines(texts)
    which = np.flatnonzero(points >= LEAST_POINTS)
    return lines, which, lines.hashes[which]


def _dealt_hashes(segments: Segments):
    """Distinct hashes of long lines by segment, apart for those that a block of texts repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def dealt() -> pa.RecordBatch:
            hashes, counts = counted(np.concatenate(held))
            out = []
            for again in (False, True):
                part = hashes[(counts > 1) == again]
                segment, first = np.unique(segments.of(part), return_index=True)
                out += [(int(s), again, h.tobytes()) for s, h in zip(segment, np.split(part, first[1:]))]
            columns = list(zip(*out)) or [(), (), ()]
            return pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.bool_()), pa.array(columns[2], pa.binary())],
                                   ["segment", "again", "hashes"])

        for batch in batches:
            for part in slices(batch, "text"):
                held.append(_long_lines(part.column("text"))[2])
                size += len(held[-1])
                if size >= COUNTED_TOGETHER:
                    yield dealt()
                    held, size = [], 0
        if size:
            yield dealt()
    return run


def _fill_filters(segments: Segments):
    """A segment's second filter: what its first one has seen before."""

    def run(table: pa.Table) -> pa.Table:
        once, twice = np.zeros(ONCE_BITS, bool), np.zeros(segments.bits, bool)
        for again, packed in zip(table.column("again"), table.column("hashes")):
            hashes = np.frombuffer(packed.as_buffer(), np.uint64)
            places = segments.places(hashes, ONCE_BITS, 3)
            seen = hashes if again.as_py() else hashes[once[places[0]] & once[places[1]] & once[places[2]]]
            for place in places:
                once[place] = True
            for place in segments.places(mix(seen), segments.bits, 2):
                twice[place] = True
        return pa.table({"segment": table.column("segment").slice(0, 1), "twice": pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())})
    return run


def suspected_lines(docs: DataFrame) -> DataFrame:
    """Lines that other texts may share: ``digest, doc, mark, lines``.

    ``docs`` has columns ``doc``, ``text`` and ``mark``, a hash of the text.
    ``lines`` are the numbers of the text's lines with this digest.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = Segments(size // LEAST_POINTS)
    filters = (docs.select("text").mapInArrow(_dealt_hashes(segments), "segment bigint, again boolean, hashes binary")
               .groupBy("segment").applyInArrow(_fill_filters(segments), "segment bigint, twice binary").collect())
    twice = np.zeros((1 << segments.log, segments.bits // 8), np.uint8)
    for row in filters:
        twice[row["segment"]] = np.frombuffer(row["twice"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(twice.reshape(-1))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                lines, which, hashes = _long_lines(part.column("text"))
                found = np.ones(len(hashes), bool)
                for place in segments.places(mix(hashes), segments.bits, 2):
                    place += segments.of(hashes) * segments.bits
                    found &= (filled[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
                which = which[found]
                row = np.searchsorted(lines.first, which, side="right") - 1
                places: dict[tuple[int, bytes], list[int]] = {}
                for i, line, key in zip(row.tolist(), (which - lines.first[row]).tolist(), lines.bytes_of(which)):
                    places.setdefault((i, hashlib.blake2b(key.lower(), digest_size=16).digest()), []).append(line)
                rows = pa.array([i for i, _ in places], pa.int64())
                yield pa.record_batch([pa.array([d for _, d in places], pa.binary()), part.column("doc").take(rows), part.column("mark").take(rows),
                                       pa.array(places.values(), pa.list_(pa.int32()))], ["digest", "doc", "mark", "lines"])

    return docs.mapInArrow(suspects, "digest binary, doc bigint, mark bigint, lines array<int>")


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, dropped: pd.Series) -> pd.Series:
    def kept(t: str, lines: np.ndarray) -> str:
        gone = set(lines.tolist())
        return "\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone)
    return pd.Series([None if t is None else kept(t, d) for t, d in zip(text, dropped)], dtype=object)


def drop_shared_lines(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without the lines that five or more of them share.

    Lines are compared without white space at both ends and with A-Z as a-z;
    those of fewer than 40 code points always stay. The text with the largest
    key keeps its shared lines. Returns ``key, n_lines, n_dropped, kept``. A
    null text counts as one empty line. Keys are integers; rows with the same
    key count as one text, and so do all rows without a key, which is the
    smallest one.
    """
    prepare(rows.sparkSession)
    docs = rows.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    docs = docs.select("key", F.coalesce("key", F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("mark"), "text")
    found = suspected_lines(docs.drop("key")).dropDuplicates(["digest", "doc", "mark"]).checkpoint()
    shared = (found.groupBy("digest").agg(F.count_distinct("doc").alias("texts"), F.max("doc").alias("keeper"))
              .where(F.col("texts") >= LEAST_TEXTS).drop("texts").checkpoint())  # stored, so that a hot line's rows can be split in the join
    dropped = (found.join(shared, "digest").where("doc != keeper").groupBy("doc", "mark")
               .agg(F.flatten(F.collect_list("lines")).alias("dropped")))
    changed = F.col("dropped").isNotNull()
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    return (docs.join(dropped, ["doc", "mark"], "left")
            .select(F.col("key").alias(key), (breaks + 1).cast("long").alias("n_lines"),
                    F.when(changed, F.size("dropped")).otherwise(0).cast("long").alias("n_dropped"),
                    F.when(changed, _without_lines(F.when(changed, F.col("text")), F.col("dropped"))).otherwise(F.col("text")).alias("kept")))


def drop_lines_documents_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document, as counts and a digest of what stays."""
    return (drop_shared_lines(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")))
