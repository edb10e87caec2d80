"""Score texts with context-tree weighting over bytes.

A byte is eight binary decisions. For every decision and every context of zero
to five bytes before it, a Krichevsky-Trofimov estimate follows from how often
either outcome was seen. Context-tree weighting mixes the estimates of all
depths by how well each would have coded the training texts, so no depth has
to be chosen. The model is a distributed table with one row for each sequence
of six bytes in the corpus; texts are scored in blocks, each of which looks
up its distinct sequences and words once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.text import counted, hash_words, pack_texts, prepare, read_table, slices, unpack_text

DEPTH = 5
#: Bytes of text that are scored together.
BLOCK_BYTES = 16 << 20
COUNTED_TOGETHER = 2_000_000
WORD, BYTES = 0, 1
_ITEM = "kind tinyint, item bigint"


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for values from 0.5 on (Stirling's series)."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return series - sum(np.log(x + i) for i in range(8))


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that a KT estimator gives to a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1.0)


def weigh(own: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of an even mix of a node and its subtrees, and the node's share of it."""
    mixed = np.logaddexp(own, deeper) - np.log(2)
    return mixed, np.exp(own - np.log(2) - mixed)


class Subtree:
    """Contexts that end in the same two bytes, over the byte sequences seen in them."""

    def __init__(self, sequences: np.ndarray, counts: np.ndarray):
        byte = sequences & 255
        place = np.arange(8)
        # Decisions are numbered as in a heap: the bits so far after a leading one.
        self.decision = ((1 << place) | (byte[:, None] >> (8 - place))).reshape(-1)
        self.bit = (byte[:, None] >> (7 - place) & 1).reshape(-1)
        weight = np.repeat(counts, 8).astype(float)
        self.levels = []
        context = np.zeros_like(sequences)
        for depth in range(2, DEPTH + 1):
            if depth > 2:  # the older byte comes last
                context = context << 8 | sequences >> (8 * depth) & 255
            nodes, which = np.unique(np.repeat(context, 8) << 8 | self.decision, return_inverse=True)
            ones = np.bincount(which, weight * self.bit, len(nodes))
            self.levels.append((nodes, which, np.bincount(which, weight, len(nodes)) - ones, ones))
        # From the deepest contexts up: each level's share against what lies below.
        below, self.shares = None, []
        for nodes, _, zeros, ones in reversed(self.levels):
            own = estimate(zeros, ones)
            if below is None:
                mixed, share = own, np.ones(len(own))
            else:
                under, log_mixed = below
                parents = under >> 16 << 8 | under & 255
                mixed, share = weigh(own, np.bincount(np.searchsorted(nodes, parents), log_mixed, len(nodes)))
            self.shares.insert(0, share)
            below = nodes, mixed
        self.top = below

    def probability(self) -> np.ndarray:
        """Of each sequence's eight decisions, given contexts of two bytes and more."""
        out = 0.5
        for (_, which, zeros, ones), share in zip(reversed(self.levels), reversed(self.shares)):
            own = (np.where(self.bit, ones[which], zeros[which]) + 0.5) / (zeros + ones + 1)[which]
            out = share[which] * own + (1 - share[which]) * out
        return out


def _top_nodes(table: pa.Table) -> pa.Table:
    sequences = table.column("item").to_numpy()
    tree = Subtree(sequences, table.column("n").to_numpy())
    nodes, mixed = tree.top
    _, _, zeros, ones = tree.levels[0]
    last = np.full(len(nodes), sequences[0] >> 8 & 255)
    return pa.table({"last": last, "decision": nodes, "zeros": zeros, "ones": ones, "mixed": mixed})


def _sequence_scores(top):
    """Log10 probability of the last byte of each sequence after the others."""

    def run(table: pa.Table) -> pa.Table:
        sequences = table.column("item").to_numpy()
        tree = Subtree(sequences, table.column("n").to_numpy())
        out, last = tree.probability(), int(sequences[0] >> 8 & 255)
        for share, one in ((top["share"][last], top["one"][last]), (top["share"][256], top["one"][256])):
            own = np.where(tree.bit, one[tree.decision], 1 - one[tree.decision])
            out = share[tree.decision] * own + (1 - share[tree.decision]) * out
        return pa.table({"item": sequences, "value": np.log10(out).reshape(-1, 8).sum(axis=1)})

    return run


def byte_model(counts: DataFrame) -> DataFrame:
    """Turn counts of six-byte sequences (``item, n``) into their scores (``item, value``).

    Contexts are handled in groups that end in the same two bytes. Only sums
    for single last bytes reach the driver, 65,280 rows at most.
    """
    grouped = counts.groupBy(F.shiftright("item", 8).bitwiseAND(F.lit(0xFFFF)))
    nodes = (grouped.applyInArrow(_top_nodes, "last bigint, decision bigint, zeros double, ones double, mixed double")
             .groupBy("last", "decision").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("mixed").alias("mixed"))
             .toPandas())
    zeros, ones, below = (np.zeros((257, 256)) for _ in range(3))  # the last row is for no context at all
    for values, name in ((zeros, "zeros"), (ones, "ones"), (below, "mixed")):
        values[nodes["last"], nodes["decision"]] = nodes[name]
        values[256] = values[:256].sum(axis=0)
    mixed, share = weigh(estimate(zeros, ones), below)
    share[256] = weigh(estimate(zeros[256], ones[256]), mixed[:256].sum(axis=0))[1]
    top = {"share": share, "one": (ones + 0.5) / (zeros + ones + 1)}
    return grouped.applyInArrow(_sequence_scores(top), "item bigint, value double")


def sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the five before it, as one number, and where each text's begin.

    Texts are taken as lower-case words with one space between them; a zero
    byte ends each, and zeros stand before its beginning.
    """
    plain = [b" ".join(t.lower().split()) + b"\0" for t in texts]
    raw = np.frombuffer(b"".join(b"\0" * DEPTH + t for t in plain), np.uint8).astype(np.int64)
    codes = np.zeros(len(raw), np.int64)
    for back in range(DEPTH + 1):
        codes[back:] |= raw[:len(raw) - back] << (8 * back)
    sizes = np.array([len(t) for t in plain], np.int64)
    ends = np.cumsum(sizes + DEPTH)
    inside = np.ones(len(raw), dtype=bool)
    inside[(ends - sizes - DEPTH)[:, None] + np.arange(DEPTH)] = False
    return codes[inside], np.concatenate([[0], np.cumsum(sizes)])


def _count_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and byte sequences of all texts, with their counts in training texts."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {WORD: [], BYTES: []}

    def add(kind: int, items: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        held[kind].append((items, counts))
        if sum(len(i) for i, _ in held[kind]) >= COUNTED_TOGETHER:
            merge(kind)
            if len(held[kind][0][0]) >= COUNTED_TOGETHER // 2:
                yield emit(kind)

    def merge(kind: int) -> None:
        items, counts = map(np.concatenate, zip(*held[kind]))
        order = np.argsort(items)
        items = items[order]
        first = np.flatnonzero(np.append(True, items[1:] != items[:-1])) if len(items) else order
        held[kind] = [(items[first], np.add.reduceat(counts[order], first) if len(first) else counts)]

    def emit(kind: int) -> pa.RecordBatch:
        items, counts = held[kind].pop()
        return pa.record_batch([pa.array(np.full(len(items), kind, np.int8)), pa.array(items), pa.array(counts)], ["kind", "item", "n"])

    for batch in batches:
        for part in slices(batch, "text"):
            train = part.column("train").to_numpy(zero_copy_only=False).astype(bool)
            words = hash_words(part.column("text"), fold_case=True)
            codes, first = sequences([t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()])
            for kind, items, sizes in ((WORD, words.hashes.view(np.int64), words.counts()), (BYTES, codes, np.diff(first))):
                learnt = np.repeat(train, sizes)
                yield from add(kind, *counted(items[learnt]))
                others = counted(items[~learnt])[0]
                yield from add(kind, others, np.zeros(len(others), np.int64))
    for kind in held:
        if held[kind]:
            merge(kind)
            yield emit(kind)


def _texts(table: pa.Table) -> Iterator[tuple[int, list[bytes]]]:
    """A block's texts in runs of about a megabyte."""
    run, size, at = [], 0, 0
    for packed, n in zip(table.column("packed"), table.column("size").to_pylist()):
        run.append(unpack_text(packed, n))
        size += n
        if size >= 1 << 20:
            yield at, run
            at, run, size = at + len(run), [], 0
    if run:
        yield at, run


def _block_items(table: pa.Table) -> pa.Table:
    """Distinct words and byte sequences of a block of texts."""
    found = {WORD: [], BYTES: []}
    for _, texts in _texts(table):
        found[WORD].append(counted(hash_words(pa.array(texts, pa.large_binary()), fold_case=True).hashes.view(np.int64))[0])
        found[BYTES].append(counted(sequences(texts)[0])[0])
    items = {kind: counted(np.concatenate(parts))[0] for kind, parts in found.items()}
    kinds = np.repeat(np.array([WORD, BYTES], np.int8), [len(items[WORD]), len(items[BYTES])])
    block = table.column("block")[0].as_py()
    return pa.table({"block": np.full(len(kinds), block), "kind": kinds, "item": np.concatenate([items[WORD], items[BYTES]])})


def _look_up(keys: np.ndarray, values: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Values of items that are all among the sorted keys."""
    order = np.argsort(items)  # searching in order is kinder to the processor's cache
    out = np.empty(len(items))
    out[order] = values[np.searchsorted(keys, items[order])] if len(items) else 0
    return out


def _score_block(end_count: int, total: int, distinct: int):
    """Scores of a block's texts from the values of their words and byte sequences."""

    def run(docs: pa.Table, known: pa.Table) -> pa.Table:
        kind, order = known.column("kind").to_numpy(), np.argsort(known.column("item").to_numpy(), kind="stable")
        keys, values = known.column("item").to_numpy()[order], known.column("value").to_numpy()[order]
        of = {k: (keys[kind[order] == k], values[kind[order] == k]) for k in (WORD, BYTES)}
        out = []
        for at, texts in _texts(docs):
            words = hash_words(pa.array(texts, pa.large_binary()), fold_case=True)
            codes, first = sequences(texts)
            counts = _look_up(*of[WORD], words.hashes.view(np.int64))
            scores = _look_up(*of[BYTES], codes)
            sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[words.first])
            n = words.counts() + 1
            base = sums(np.log10(counts + 1)) + np.log10(end_count + 1) - n * np.log10(total + distinct + 1)
            out.append((docs.column("key").slice(at, len(texts)).to_numpy(), n, (sums(counts > 0) + (end_count > 0)).astype(np.int64),
                        base, np.add.reduceat(scores, first[:-1])))
        keys, n, known_n, base, scores = map(np.concatenate, zip(*out))
        return pa.table({"key": keys, "n_tokens": n, "n_known": known_n, "base_score": base, "score": scores})

    return run


def score_texts(rows: DataFrame, train: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all whole texts, learnt from the rows where ``train`` holds.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (those in
    training texts), ``train_tokens``, ``base_score`` (single words with
    add-one smoothing) and ``score`` (context-tree weighting). Null texts
    count as empty. Without training texts all decisions are even. Keys are
    unique integers.
    """
    spark = rows.sparkSession
    prepare(spark)
    docs = rows.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.col(train).alias("train"))
    counts = (docs.mapInArrow(_count_items, f"{_ITEM}, n bigint").groupBy("kind", "item").agg(F.sum("n").alias("n")).checkpoint())
    size, ends = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count(F.when(F.col("train"), 1))).first()
    words, distinct = counts.where(F.col("kind") == WORD).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    total, distinct = words + ends, distinct + (ends > 0)

    scores = byte_model(counts.where(F.col("kind") == BYTES).select("item", "n"))
    values = (scores.select(F.lit(BYTES).cast("tinyint").alias("kind"), "item", "value")
              .unionByName(counts.where(F.col("kind") == WORD).select("kind", "item", F.col("n").cast("double").alias("value"))))
    everything = spark.sparkContext.broadcast(np.full(1, 255, np.uint8))
    blocks = (docs.select("key", "text", F.lit(0).cast("long").alias("mark"))
              .mapInArrow(pack_texts(everything), "key bigint, size bigint, packed binary")
              .withColumn("block", F.pmod(F.xxhash64("key"), F.lit(max(1, -(-size // BLOCK_BYTES))))))
    known = (blocks.groupBy("block").applyInArrow(_block_items, f"block bigint, {_ITEM}")
             .join(values, ["kind", "item"]).select("block", "kind", "item", "value"))
    return (blocks.groupBy("block").cogroup(known.groupBy("block"))
            .applyInArrow(_score_block(ends, total, distinct),
                          "key bigint, n_tokens bigint, n_known bigint, base_score double, score double")
            .withColumnRenamed("key", key).withColumn("train_tokens", F.lit(total).cast("long")))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; about one in seven is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    documents = read_table(spark, data_dir, "documents").withColumn("learn", ~held_out)
    return (score_texts(documents, "learn")
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
