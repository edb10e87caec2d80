"""Pack tokenised documents into sequences of a fixed length.

A grouping genetic algorithm decides which pieces share a sequence. A solution
is a set of bins; crossover takes whole well-filled bins from one parent,
removes the bins of the other parent that hold any of their pieces, and puts
the displaced pieces back by best fit. Pieces are dealt into blocks of bounded
size; for each block several islands evolve their own solutions in separate
tasks, and between epochs each also gets a copy of its neighbour's best one to
cross with its own. A block is
done as soon as no solution can use fewer bins.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.llm.bpe import BLOCK_BYTES, encode_block, vocabulary
from opinio.llm.text import ROW, prepare, read_table, slices, with_row_numbers
from opinio.session import new_run_folder

CAPACITY = 2048
END_OF_TEXT = 0
#: Pieces that are packed together, on average.
BLOCK_PIECES = 2000
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
POPULATION = 6


def tokenized_pieces(rows: DataFrame, path: str, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text",
                     with_tokens: bool = False) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity`` into pieces.

    Each text is followed by one end token, so a null or empty text has length
    1. Returns ``key, piece, start, length, ids_crc32`` and, if asked for, the
    ids themselves as ``tokens``.
    """
    prepare(rows.sparkSession)
    kind = rows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, end = vocabulary(path), np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            for block in slices(batch, "text", BLOCK_BYTES):
                row, out = 0, []
                for ids, first in encode_block(block.column("text"), vocab):
                    raw = ids.astype("<u4").tobytes()
                    for k, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist())):
                        document, n = raw[4 * a:4 * b] + end, b - a + 1
                        for start in range(0, n, capacity):
                            length = min(capacity, n - start)
                            part = document[4 * start:4 * (start + length)]
                            out.append((row + k, start // capacity, start, length, zlib.crc32(part), part))
                    row += len(first) - 1
                which, piece, *columns, parts = zip(*out)
                columns = [block.column("key").take(pa.array(which)), pa.array(piece, pa.int32()), *[pa.array(c, pa.int64()) for c in columns]]
                if with_tokens:
                    ids = np.frombuffer(b"".join(parts), "<i4")
                    columns.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(p) // 4 for p in parts)]), pa.int32()), pa.array(ids)))
                yield pa.record_batch(columns, names)

    names = ["key", "piece", "start", "length", "ids_crc32"] + ["tokens"] * with_tokens
    return (rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", tokens array<int>" * with_tokens)
            .withColumnRenamed("key", key))


def best_fit(items: list[int], sizes: list[int], capacity: int, bins: list[list[int]]) -> list[list[int]]:
    """Add items, largest first, each to the fullest bin with room for it."""
    free = sorted((capacity - sum(sizes[i] for i in b), k) for k, b in enumerate(bins))
    for i in sorted(items, key=lambda i: (-sizes[i], i)):
        at = bisect_left(free, (sizes[i], -1))
        if at < len(free):
            room, k = free.pop(at)
        else:
            room, k = capacity, len(bins)
            bins.append([])
        bins[k].append(i)
        insort(free, (room - sizes[i], k))
    return bins


def crossover(rng: np.random.Generator, giver: list[list[int]], taker: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Inject well-filled bins of one parent into the other."""
    filled = sorted(giver, key=lambda b: -sum(sizes[i] for i in b))
    taken = [filled[k] for k in np.unique((len(filled) * rng.random(max(1, len(filled) // 3)) ** 2).astype(int))]
    moved = {i for b in taken for i in b}
    kept = [b for b in taker if moved.isdisjoint(b)]
    displaced = [i for b in taker if not moved.isdisjoint(b) for i in b if i not in moved]
    # A few emptier bins are opened too, so that their pieces can fill gaps.
    kept.sort(key=lambda b: sum(sizes[i] for i in b))
    opened = kept[:int(rng.integers(1, 5))]
    displaced += [i for b in opened for i in b]
    return best_fit(displaced, sizes, capacity, [list(b) for b in [*taken, *kept[len(opened):]]])


def fitness(bins: list[list[int]], sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better; of equally many, unevenly filled ones, which leave usable room."""
    return len(bins), -sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def evolve(sizes: list[int], capacity: int, seed: list[int], start: list[list[list[int]]] | None = None) -> list[list[int]]:
    """Best solution of one island after some generations.

    The solutions in ``start``, if given, are parents from the beginning: the
    island's own best one and that of its neighbour.
    """
    least = -(-sum(sizes) // capacity)
    score = lambda b: fitness(b, sizes, capacity)
    people = sorted(start or [best_fit(list(range(len(sizes))), sizes, capacity, [])], key=score)
    if len(people[0]) <= least:
        return people[0]
    rng = np.random.default_rng(seed)
    while len(people) < POPULATION:
        first = rng.permutation(len(sizes))[:len(sizes) // 4].tolist()
        rest = set(range(len(sizes))).difference(first)
        people.append(best_fit(list(rest), sizes, capacity, best_fit(first, sizes, capacity, [])))
    for _ in range(GENERATIONS):
        a, b = rng.choice(len(people), 2, replace=False)
        people.append(crossover(rng, people[a], people[b], sizes, capacity))
        people.append(crossover(rng, people[b], people[a], sizes, capacity))
        people = sorted(people, key=score)[:POPULATION]
        if len(people[0]) <= least:
            break
    return people[0]


def _as_groups(bins: np.ndarray) -> list[list[int]]:
    """Members of each bin, given every piece's bin."""
    order = np.argsort(bins, kind="stable")
    return [g.tolist() for g in np.split(order, np.flatnonzero(np.diff(bins[order])) + 1)]


def _evolve_blocks(capacity: int, epoch: int):
    """A function for ``mapInPandas`` that moves each island on by one epoch."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            solutions = []
            for block, island, lengths, parents in zip(frame["block"], frame["island"], frame["lengths"], frame["parents"]):
                start = [_as_groups(np.asarray(p)) for p in parents] if parents is not None else None
                bins = np.zeros(len(lengths), np.int32)
                for k, members in enumerate(evolve(np.asarray(lengths).tolist(), capacity, [int(block), int(island), epoch], start)):
                    bins[members] = k
                solutions.append(bins)
            yield frame.drop(columns="parents").assign(bins=solutions)

    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """Give every row a place in a sequence: adds ``sequence_id`` and ``offset``.

    ``length`` is from 1 to ``capacity``. Rows of full length are sequences by
    themselves. The others are dealt at random into blocks of about
    ``BLOCK_PIECES`` rows, so memory doesn't grow with the table, and each
    block leaves less than one sequence unfilled beyond what its pieces force.
    Equal rows are packed separately, an empty table gives an empty result,
    and input columns with the names of the new ones are replaced.
    """
    prepare(pieces.sparkSession)
    # Rows are numbered by their place in the stored copy, which stays the same for every reader.
    stored = pieces.drop("sequence_id", "offset").checkpoint()
    rows = stored.select(F.struct(*[F.col(f"`{c}`") for c in stored.columns]).alias("row"),
                         F.col(length).cast("long").alias("n"), F.monotonically_increasing_id().alias("id"))
    open_rows = rows.where(F.col("n") < capacity)
    blocks = max(1, round(open_rows.count() / BLOCK_PIECES))
    items = F.sort_array(F.collect_list(F.struct("id", "n")))
    packed = (open_rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(items.alias("items"))
              .select("block", F.col("items.id").alias("ids"), F.col("items.n").alias("lengths"), F.lit(None).cast("array<array<int>>").alias("found")))
    for epoch in range(EPOCHS):
        # Each island goes on with its own best solution and a copy of its neighbour's.
        neighbour = F.pmod(F.col("island") - 1, F.lit(ISLANDS))
        islands = (packed.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
                   .withColumn("parents", F.when(F.col("found").isNotNull(), F.array(F.get("found", "island"), F.get("found", neighbour)))).drop("found"))
        evolved = islands.repartition("block", "island").mapInPandas(
            _evolve_blocks(capacity, epoch), "block bigint, ids array<bigint>, lengths array<bigint>, island int, bins array<int>")
        packed = (evolved.groupBy("block").agg(F.min_by(F.struct("ids", "lengths"), "island").alias("items"),
                                               F.array_sort(F.collect_list(F.struct("island", "bins"))).alias("found"))
                  .select("block", "items.*", F.col("found.bins").alias("found")))
    fewest = F.array_min(F.transform("found", lambda bins, i: F.struct(F.array_max(bins).alias("last"), i.alias("island"))))
    best = packed.select("block", F.struct("ids", F.get("found", fewest["island"]).alias("bins")).alias("best"))
    placed = (best.select("block", F.inline(F.arrays_zip(F.col("best.ids").alias("id"), F.col("best.bins").alias("bin"))))
              .select("id", F.shiftleft("block", 24).bitwiseOR(F.col("bin").cast("long")).alias("place")))
    before = Window.partitionBy("sequence_id").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(placed, "id", "left")
            .withColumn("sequence_id", F.coalesce("place", -1 - F.col("id")))
            .withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .select("row.*", "sequence_id", "offset"))


def tokenizer_file(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place every document's tokens in sequences of at most 2,048 tokens."""
    return pack(tokenized_pieces(read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir)))


def pack_corpus(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Last step of the corpus pipeline: the kept documents as packed sequences.

    One row for each piece of a document: the document's id and row number, the
    piece's ``tokens``, and the sequence and offset where they go. A sequence
    is its pieces' tokens by offset. Pieces are stored in the session's shared
    folder, so that packing shuffles their lengths only.
    """
    documents, row = with_row_numbers(documents)
    rows = documents.select(F.struct("doc_id", F.col(row).alias(ROW)).alias("document"), "text")
    path = new_run_folder(spark, "pieces")
    tokenized_pieces(rows, tokenizer_file(None), key="document", with_tokens=True).select("document.*", "*").drop("document").write.parquet(path)
    pieces = spark.read.parquet(path)
    return pieces.join(pack(pieces.select(ROW, "piece", "length")).drop("length"), [ROW, "piece"])
