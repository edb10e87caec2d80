"""Exact search for the vectors with the highest inner products.

Queries and candidates are both indexed with cover trees: a node's centre and
radius cover all vectors below it. Two nodes are visited together only if some
pair below them could still beat the worst kth score in the group of queries,

    <q, c>  <=  <q0, c0> + rq * |c0| + rc * |q0| + rq * rc,

so whole groups of queries skip whole groups of candidates. The top level of
the trees is shared by all tasks: its centres part the table into cells, and
cells into packs of bounded size. Every query pack first searches its own
cell, which gives scores to beat, and then those cells that could hold more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.llm.text import prepare, read_table

#: Vectors that the top level's centres are chosen from, and how many there are at most.
SAMPLE = 2048
CELLS = 32
#: Vectors of a pack, on average.
PACK = 2048
#: Smaller groups of vectors aren't parted further.
LEAF = 32
#: Absolute slack for rounding in bounds of integer scores.
SLACK = 1.0


@dataclass
class Node:
    """A group of vectors within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray) -> Node:
    """Halve the covering radius level by level, while that groups vectors.

    At each level centres are further apart than the radius. Vectors that no
    group of some size covers stay together in a leaf.
    """

    def node(rows: np.ndarray, centre: np.ndarray) -> Node:
        distance = np.linalg.norm(vectors[rows] - centre, axis=1)
        out = Node(centre, float(distance.max()), rows)
        if len(rows) <= LEAF or out.radius == 0:
            return out
        left, loose, groups = rows, [], []
        while len(left) > LEAF and len(loose) < LEAF:
            at = vectors[left[0]]
            near = np.linalg.norm(vectors[left] - at, axis=1) <= out.radius / 2
            if near.sum() >= LEAF // 2:
                groups.append((left[near], at))
            else:
                loose.append(left[near])
            left = left[~near]
        if groups:
            rest = np.concatenate([left, *loose])
            out.children = [node(r, c) for r, c in groups]
            if len(rest):
                out.children.append(Node(centre, float(np.linalg.norm(vectors[rest] - centre, axis=1).max()), rest))
        return out

    return node(np.arange(len(vectors)), vectors.mean(axis=0))


class Search:
    """The ``k`` best candidates of each query of a pack, from one pack of candidates."""

    def __init__(self, queries, query_ids, candidates, candidate_ids, floors, k: int):
        self.queries, self.candidates = queries, candidates
        self.query_ids, self.candidate_ids = query_ids, candidate_ids
        self.floors = floors
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def worst(self, rows: np.ndarray) -> float:
        """The least score that can still change an answer of these queries."""
        return float(np.maximum(self.scores[rows, -1], self.floors[rows]).min())

    def visit(self, q: Node, c: Node) -> None:
        qs, cs = q.children or [q], c.children or [c]
        if not q.children and not c.children:
            self.compare(q.rows, c.rows)
            return
        a, b = np.array([n.centre for n in qs]), np.array([n.centre for n in cs])
        ra, rb = np.array([n.radius for n in qs])[:, None], np.array([n.radius for n in cs])[None, :]
        bound = a @ b.T + ra * np.linalg.norm(b, axis=1)[None, :] + rb * np.linalg.norm(a, axis=1)[:, None] + ra * rb + SLACK
        for at in np.argsort(-bound, axis=None):
            i, j = divmod(int(at), len(cs))
            if bound[i, j] >= self.worst(qs[i].rows):
                self.visit(qs[i], cs[j])

    def compare(self, rows: np.ndarray, others: np.ndarray) -> None:
        scores = self.queries[rows] @ self.candidates[others].T
        ids = np.broadcast_to(self.candidate_ids[others], scores.shape)
        scores = np.where(ids == self.query_ids[rows][:, None], -np.inf, scores)
        scores, ids = np.hstack([self.scores[rows], scores]), np.hstack([self.found[rows], ids])
        best = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, best, axis=1)
        self.found[rows] = np.take_along_axis(ids, best, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows. Sums of products below 2**53 are exact in this type; beyond, exact integers are used."""
    values = np.asarray(column.flatten()).reshape(len(column), -1)
    largest = float(np.abs(values.astype(np.float64)).max(initial=0))
    return values.astype(np.float64) if largest ** 2 * values.shape[1] < 2 ** 52 else values.astype(object)


def _search_packs(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                q, c = batch.column("queries")[i].values, batch.column("candidates")[i].values
                search = Search(_matrix(q.field("vector")), np.asarray(q.field("id")), _matrix(c.field("vector")),
                                np.asarray(c.field("id")), np.asarray(q.field("floor")), k)
                search.visit(cover_tree(search.queries.astype(float)), cover_tree(search.candidates.astype(float)))
                row, rank = np.nonzero(search.scores > -np.inf)
                yield pa.record_batch([pa.array(search.query_ids[row]), pa.array(search.found[row, rank]),
                                       pa.array([int(s) for s in search.scores[row, rank]], pa.int64())], ["query_id", "vec_id", "score"])
    return run


def _nearest(centres: np.ndarray):
    """The cell of each vector: its nearest centre, with the distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.asarray(batch.column("vector").flatten()).reshape(batch.num_rows, -1).astype(float)
            apart = np.sqrt(np.maximum((vectors ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * vectors @ centres.T, 0))
            cell = apart.argmin(axis=1)
            yield pa.record_batch([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(apart[np.arange(len(cell)), cell])],
                                  [*batch.schema.names, "cell", "distance"])
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query, exactly.

    Both have columns ``id`` (unique integers) and ``vector`` (integers, of one
    length). Equal scores go to the smaller id, and a query's own id is left
    out. Returns ``query_id, rank, vec_id, score``; queries with fewer
    candidates get all of them, and an empty side gives an empty result. Only
    a sample of bounded size reaches the driver, to choose the cells' centres;
    every candidate is indexed and the answer doesn't depend on the sample.
    """
    spark = candidates.sparkSession
    prepare(spark)
    sample = candidates.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()["vector"].tolist()
    if not sample:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    sample = np.array(sample, dtype=float)
    chosen, apart = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < CELLS and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    centres = sample[chosen]

    def packs(rows: DataFrame, *also: str) -> DataFrame:
        """Rows of each cell in packs, with the cell's radius."""
        cells = rows.groupBy("cell").agg(F.max("distance").alias("radius"), F.ceil(F.count("*") / PACK).cast("int").alias("packs"))
        return (rows.join(F.broadcast(cells), "cell").withColumn("pack", F.pmod(F.xxhash64("id"), F.col("packs")).cast("int"))
                .groupBy("cell", "pack").agg(F.first("radius").alias("radius"), F.first("packs").alias("packs"),
                                             F.collect_list(F.struct("id", "vector", *also)).alias("rows")))

    schema = "id bigint, vector array<bigint>, cell int, distance double"
    asked = queries.mapInArrow(_nearest(centres), schema).withColumn("floor", F.lit(float("-inf"))).checkpoint()
    index = packs(candidates.mapInArrow(_nearest(centres), schema)).withColumnRenamed("rows", "candidates").checkpoint()
    cells = index.groupBy("cell").agg(F.first("radius").alias("cell_radius"), F.first("packs").alias("cell_packs"))

    def search(pairs: DataFrame) -> DataFrame:
        """Search pairs of a query pack and a cell, one task for each pack of the cell."""
        return (pairs.withColumn("pack", F.explode(F.sequence(F.lit(0), F.col("cell_packs") - 1)))
                .select("cell", "pack", F.col("rows").alias("queries")).join(index.select("cell", "pack", "candidates"), ["cell", "pack"])
                .select("queries", "candidates").mapInArrow(_search_packs(k), "query_id bigint, vec_id bigint, score bigint"))

    own = search(packs(asked, "floor").drop("pack").join(F.broadcast(cells), "cell")).checkpoint()

    floors = _best(own, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("known"))
    asked = asked.join(floors, "id", "left").withColumn("floor", F.coalesce("known", "floor")).drop("known")
    dots, norms = centres @ centres.T, np.linalg.norm(centres, axis=1)
    near = spark.createDataFrame([(i, j, float(dots[i, j]), float(norms[i]), float(norms[j])) for i in range(len(centres))
                                  for j in range(len(centres)) if i != j] or [(-1, -1, 0.0, 0.0, 0.0)],
                                 "own int, cell int, dot double, own_norm double, cell_norm double")
    bound: Column = (F.col("dot") + F.col("radius") * F.col("cell_norm") + F.col("cell_radius") * F.col("own_norm")
                     + F.col("radius") * F.col("cell_radius") + SLACK)
    others = (packs(asked, "floor").drop("pack").withColumnRenamed("cell", "own").join(F.broadcast(near), "own")
              .join(F.broadcast(cells), "cell").where(bound >= F.array_min("rows.floor")))
    return _best(own.unionByName(search(others)), k).select("query_id", "rank", "vec_id", "score")


def integer_vectors(rows: DataFrame, scale: int = 1024) -> DataFrame:
    """Sound vectors as ``id`` and ``vector``, with components scaled and rounded down.

    Vectors that are null or empty, or hold null or non-finite components, are left out.
    """
    sound = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where(sound).select(F.col("vec_id").cast("long").alias("id"),
                                    F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best matches of every hundredth embedding among all others."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.where(F.col("id") % 100 == 0), vectors)
