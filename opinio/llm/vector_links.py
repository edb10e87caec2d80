"""Link near-duplicate embeddings with spherical-cap filters.

A filter is a direction; it holds the vectors whose inner product with it
reaches a threshold. Directions are the codewords of a random product code:
the rotated space is cut into blocks with a few random codewords each, and
every choice of one codeword a block is a direction. All directions that a
vector exceeds are found by list decoding, block by block, without looking at
the others. Close vectors share filters, so vectors are joined on those and
each pair found is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.text import prepare, read_table
from opinio.operators.graph import connected_components

COSINE = 0.93
BLOCKS = 2
#: Codewords a block. More of them make finer filters, for larger tables.
CODEWORDS = 128
#: Threshold in standard deviations of a random direction's inner product. With these
#: values a vector exceeds about 30 of 16,384 directions, and a pair at the cosine limit
#: shares most of them.
DEVIATIONS = 2.9
#: Vectors with fewer directions above the threshold take their best ones up to this number.
LEAST_FILTERS = 12
#: Larger filters are compared in pairs of parts of about this size.
PART = 1024


class ProductCode:
    """Random codewords for vectors of one dimension."""

    def __init__(self, dimension: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.rotation = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
        self.words = []
        for part in np.array_split(np.arange(dimension), BLOCKS):
            words = rng.standard_normal((len(part), CODEWORDS))
            self.words.append((part, words / np.linalg.norm(words, axis=0) * np.sqrt(len(part) / dimension)))
        self.threshold = DEVIATIONS / np.sqrt(dimension)

    def decode(self, units: np.ndarray) -> list[np.ndarray]:
        """Sorted numbers of the directions that each unit vector exceeds."""
        turned = units @ self.rotation
        scores = [turned[:, part] @ words for part, words in self.words]
        best = np.array([s.max(axis=1) for s in scores])
        ahead = np.concatenate([np.cumsum(best[::-1], axis=0)[::-1][1:], np.zeros((1, len(units)))])
        out = []
        for i in range(len(units)):
            threshold = self.threshold
            while True:
                codes, sums = np.zeros(1, np.int64), np.zeros(1)
                for k, score in enumerate(scores):
                    sums = (sums[:, None] + score[i][None, :]).reshape(-1)
                    codes = (codes[:, None] * CODEWORDS + np.arange(CODEWORDS)).reshape(-1)
                    keep = sums + ahead[k, i] >= threshold  # the rest can't reach it any more
                    codes, sums = codes[keep], sums[keep]
                if len(codes) >= min(LEAST_FILTERS, CODEWORDS ** BLOCKS):
                    break
                threshold -= 0.2 * abs(self.threshold)
            if threshold < self.threshold:
                codes = codes[np.argsort(-sums)[:LEAST_FILTERS]]
            out.append(np.sort(codes))
        return out


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes: dict[int, ProductCode] = {}
    for batch in batches:
        vectors = batch.column("vector")
        sizes = np.asarray(vectors.value_lengths())
        found = [None] * len(vectors)
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            if size not in codes:
                codes[size] = ProductCode(size)
            units = np.array(vectors.take(pa.array(rows)).flatten()).reshape(len(rows), size)
            units = units / np.linalg.norm(units, axis=1, keepdims=True)
            for row, filters in zip(rows.tolist(), codes[size].decode(units)):
                found[row] = filters
        yield pa.record_batch([*batch.columns, pa.array(found, pa.list_(pa.int64()))], [*batch.schema.names, "filters"])


def _groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Runs of rows with equal values in a sorted column, wherever batches are cut."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
        values = table.column(column).to_numpy()
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
        for a, b in zip([0, *cuts.tolist()], cuts.tolist()):
            if b - a > 1:
                yield table.slice(a, b - a)
        held = table.slice(int(cuts[-1]) if len(cuts) else 0)
    if held is not None and held.num_rows > 1:
        yield held


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verify the pairs of each filter; a pair counts in the first filter that it shares."""
    for group in _groups(batches, "bucket"):
        vectors = group.column("vector").combine_chunks()
        units = np.array(vectors.flatten()).reshape(len(vectors), -1)
        units = units / np.linalg.norm(units, axis=1, keepdims=True)
        linked = units @ units.T >= COSINE
        np.fill_diagonal(linked, False)
        part = group.column("part").to_numpy()
        if part.min() != part.max():
            linked &= part[:, None] != part[None, :]
        if not linked.any():
            continue
        some = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(some, some)]
        group = group.take(pa.array(some))
        filters = group.column("filters").combine_chunks()
        flat, owner = np.asarray(filters.flatten()), np.repeat(np.arange(len(some)), np.asarray(filters.value_lengths()))
        earlier = flat < group.column("filter")[0].as_py()
        names, which = np.unique(flat[earlier], return_inverse=True)
        has = np.zeros((len(some), len(names)), np.float32)
        has[owner[earlier], which] = 1
        links = (linked & (has @ has.T == 0)) @ group.column("copies").to_numpy()
        # Everything connected within the filter is named by its smallest vector.
        ids = group.column("id").to_numpy()
        root = ids.copy()
        while True:
            lower = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        yield pa.record_batch([pa.array(ids), pa.array(links.astype(np.int64)), pa.array(root)], ["id", "links", "root"])


def link_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links between vectors of equal labels with a cosine of at least 0.93.

    Returns ``key, n_links, component_id, kept``: how many other vectors a
    vector is linked with, the smallest key that links lead to, and whether it
    is the vector's own. Null labels, and vectors that are null, empty, zero
    or hold null or non-finite components, link with nothing. Equal vectors
    are one candidate with a count, and large filters are compared in parts,
    so no task gets a group of unbounded size. Keys are unique integers.
    """
    spark = rows.sparkSession
    prepare(spark)
    whole = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    sound = (F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0))
    usable = whole.where(sound)
    classes = (usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
               .mapInArrow(_filters, "label %s, vector array<double>, id bigint, copies bigint, filters array<bigint>"
                           % rows.schema[label].dataType.simpleString()).checkpoint())
    # Filters of different lengths have nothing in common but their numbers.
    entries = classes.withColumns({"size": F.size("vector"), "filter": F.explode("filters")})
    large = (entries.groupBy("label", "size", "filter").count().where(F.col("count") > PART)
             .select("label", "size", "filter", F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    found = (entries.join(large, ["label", "size", "filter"], "left").withColumn("parts", parts)
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).withColumn("other", other)
             .withColumn("bucket", F.xxhash64("label", "size", "filter", F.least("part", "other"), F.greatest("part", "other")))
             .select("bucket", "filter", "part", "id", "copies", "vector", "filters")
             .repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_link, "id bigint, links bigint, root bigint").checkpoint())
    edges = found.where("id != root").select(F.col("id").alias("x"), F.col("root").alias("y")).distinct()
    nodes = edges.select(F.col("x").alias("node")).union(edges.select("y")).distinct()
    components = connected_components(nodes, edges).select(F.col("node").alias("id"), F.col("group_id").alias("component"))
    answers = (classes.select("label", "vector", "id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(components, "id", "left")
               .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                       F.coalesce("component", "id").alias("component")))
    return (whole.join(answers, ["label", "vector"], "left")
            .select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
