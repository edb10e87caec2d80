"""Exact similarity join of texts on their sets of word shingles.

Two texts are linked when their sets' Jaccard similarity reaches a threshold.
Each set is ordered by a fixed order with frequent shingles last; similar sets
then share a shingle among their first ones, so only those enter the inverted
index. Relations between sets keep long index lists cheap:

* Equal sets are one class with a single entry.
* In every list, sets are compared with the list's leader first, and those not
  connected with it with a second one. Sets that turn out connected need no
  comparison among each other.
* What is left are pairs across groups. A pair counts in the list of its first
  shared shingle only. There a set's position bounds how many shingles follow,
  and with them the sizes that a similar set can have. Lists are cut into blocks
  by size, and each set meets only the blocks that its position leaves.
* A set's answers follow from those of its list's leader where they can: as
  Jaccard distance is a metric, sets whose distances to the leader differ by
  more than the limit can't be similar, and are not compared. Neither are sets
  whose parity sketches differ in more bits than similar sets differ in shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.text import (Runs, as_long, counted, hash_words, mix, pack_texts, passes, prepare, presence_filter, read_table, shuffles_removed,
                             slices, unpack_text, with_row_numbers)
from opinio.operators.graph import connected_components
from opinio.session import scratch_tables

SHINGLE = 5
PERCENT = 80
#: Shingles of as many texts come last in the order of sets, up to a fixed number of the
#: most frequent ones, so that they can go to every executor.
FREQUENT = 8
MOST_FREQUENT = 2_000_000
COUNTED_TOGETHER = 4_000_000
#: Sets in one block of an index list differ in size by this factor at most.
BLOCK_RATIO = 1.05
#: Columns of a set's sketch, 64 bits each.
SKETCH = [f"sketch_{i}" for i in range(4)]


def shingle_sets(texts: pa.Array, width: int = SHINGLE) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``width`` words (A-Z as a-z).

    A text with fewer words has its whole sequence as one shingle; without
    words the set is empty.
    """
    words = hash_words(texts, fold_case=True)
    shingles = Runs(words.hashes)
    runs = shingles.of_length(width)
    out = []
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if b - a >= width:
            out.append(counted(runs[a:b - width + 1])[0])
        else:
            whole = shingles.between(np.array([a]), np.array([b])) + np.uint64(b - a)
            out.append(mix(whole) if b > a else whole[:0])
    return out


def _class_id(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set."""
    return int(mix(shingles).sum(dtype=np.uint64).view(np.int64))


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """256 bits for each set, each telling whether an odd number of shingles falls on it.

    Every shingle that only one of two sets has changes one bit, so sketches
    differ in at most as many bits as the sets do in shingles.
    """
    out = np.zeros((len(SKETCH), len(sets)), np.uint64)
    for i, shingles in enumerate(sets):
        odd = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=256) & 1
        out[:, i] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
    return out


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the shingles that many texts have.

    Shingles are counted within large blocks of texts and the counts added up.
    The answer only orders sets: results don't depend on it, run time does.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def repeated() -> pa.RecordBatch:
            values, counts = counted(np.concatenate(held))
            return pa.record_batch([as_long(values[counts > 1]), pa.array(counts[counts > 1])], ["shingle", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                for shingles in shingle_sets(part.column("text")):
                    held.append(shingles)
                    size += len(shingles)
                if size >= COUNTED_TOGETHER:
                    yield repeated()
                    held, size = [], 0
        if held:
            yield repeated()

    found = (docs.select("text").mapInArrow(count, "shingle bigint, n bigint")
             .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT)
             .orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).select("shingle"))
    return np.sort(found.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(part.column("text"))
            yield pa.record_batch([part.column("key"), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([_class_id(s) for s in sets], pa.int64()), *map(as_long, _sketches(sets))],
                                  ["key", "n", "class", *SKETCH])


def _postings(frequent, present=None):
    """Entries of the inverted index: the first shingles of each set, with their positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, wanted = frequent.value, present.value if present else None
        for batch in batches:
            for part in slices(batch, "text"):
                entries = []
                for shingles in shingle_sets(part.column("text")):
                    n = len(shingles)
                    if not n:
                        continue
                    keep = n - -(-PERCENT * n // 100) + 1
                    late = np.zeros(n, dtype=bool)
                    if len(common):
                        late = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
                    first = np.concatenate([shingles[~late], shingles[late]])[:keep] if late.any() else shingles[:keep]
                    place = np.arange(len(first), dtype=np.int32)
                    if wanted is not None:
                        place = np.flatnonzero(passes(wanted, first)).astype(np.int32)
                        first = first[place]
                    entries.append((first, np.full(len(first), _class_id(shingles)), np.full(len(first), n, np.int32), place))
                if entries:
                    first, ids, sizes, places = map(np.concatenate, zip(*entries))
                    yield pa.record_batch([as_long(first), pa.array(ids), pa.array(sizes), pa.array(places)],
                                          ["shingle", "class", "n", "place"])
    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared and total shingles of each pair of texts."""
    last: dict[str, tuple] = {}

    def shingles(batch: pa.RecordBatch, side: str, i: int) -> np.ndarray:
        name = batch.column(side)[i].as_py()
        if last.get(side, (None,))[0] != name:  # pairs of one text mostly follow each other
            text = unpack_text(batch.column(f"packed_{side}")[i], batch.column(f"size_{side}")[i].as_py())
            last[side] = name, shingle_sets(pa.array([text], pa.large_binary()))[0]
        return last[side][1]

    for batch in batches:
        both, either = [], []
        for i in range(batch.num_rows):
            x, y = shingles(batch, "x", i), shingles(batch, "y", i)
            shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            both.append(shared)
            either.append(len(x) + len(y) - shared)
        yield pa.record_batch([batch.column("x"), batch.column("y"), pa.array(both, pa.int64()), pa.array(either, pa.int64())],
                              ["x", "y", "both", "either"])


def _may_be_similar(n: str, place: str, other_n: str, other_place: str) -> Column:
    """Whether two sets' sizes, and their places in a shared list, allow a link."""
    # The shared shingle bounds how many can be shared before and from it on.
    at_most = F.least(place, other_place) + F.least(F.col(n) - F.col(place), F.col(other_n) - F.col(other_place))
    return ((100 * F.least(n, other_n) >= PERCENT * F.greatest(n, other_n))
            & ((100 + PERCENT) * at_most >= PERCENT * (F.col(n) + F.col(other_n))))


def _size_block(n: Column) -> Column:
    return F.floor(F.log(n.cast("double")) / float(np.log(BLOCK_RATIO))).cast("int")


def _with_blocks_to_meet(entries: DataFrame) -> DataFrame:
    """One row for each ``block`` of the list that may hold smaller or equal sets similar to an entry's.

    No shingle before the entry's may be shared, so both sets' rest from
    there on has to hold all that they share.
    """
    least = F.expr(f"({PERCENT} * n + 99) div 100")
    most = F.least("n", F.expr(f"({100 + PERCENT} * (n - place) - {PERCENT} * n) div {PERCENT}"))
    return (entries.where(most >= least)
            .withColumn("block", F.explode(F.sequence(_size_block(least), _size_block(most)))))


def _first_shared(n: str, place: str, other_n: str, other_place: str) -> Column:
    """Whether two sets can be similar if a list's shingle is the first one that they share."""
    at_most = F.least(F.col(n) - F.col(place), F.col(other_n) - F.col(other_place))
    return ((100 * F.least(n, other_n) >= PERCENT * F.greatest(n, other_n))
            & ((100 + PERCENT) * at_most >= PERCENT * (F.col(n) + F.col(other_n))))


def _alike_sketches(a: str, b: str) -> Column:
    """Whether sketches differ in no more bits than the shingles that one of two similar sets may have alone."""
    bits = sum(F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in SKETCH)
    return (100 + PERCENT) * bits <= (100 - PERCENT) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def link_similar(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of texts connected by links: ``key, n_shingles, component_id``.

    Texts are linked when they share at least 80 % of the shingles that either
    has. ``component_id`` is the smallest key that links lead to, the text's
    own included. Null texts and texts without words have no shingles and no
    links. All links between different sets count; none is capped. Sets and
    shingles are told apart by 64-bit hashes. Keys are unique integers.
    """
    spark = rows.sparkSession
    prepare(spark)
    docs = rows.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    with shuffles_removed(spark), scratch_tables(spark, "shingles") as stored:
        return _components(docs, stored).toDF(key, "n_shingles", "component_id").checkpoint()


def _components(docs: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The answer of ``link_similar`` for columns ``key`` and ``text``; ``stored`` keeps a step's rows."""
    share = docs.sparkSession.sparkContext.broadcast
    described = docs.mapInArrow(_describe, "key bigint, n bigint, class bigint, " + ", ".join(f"{c} bigint" for c in SKETCH)).transform(stored)
    classes = described.where("n > 0").groupBy("class").agg(F.min("key").alias("first"))
    sketches = described.where("n > 0").groupBy("class").agg(*[F.first(c).alias(c) for c in SKETCH])

    # Index lists of more than one class. A list's leader is the set with the fewest rare
    # shingles, which come first in every set: the one nearest to the middle of a cluster.
    frequent = share(frequent_shingles(docs))
    schema = "shingle bigint, class bigint, n int, place int"
    rank = F.shiftleft(F.col("place").cast("long"), 40).bitwiseOR(F.col("class").bitwiseAND(F.lit((1 << 40) - 1)))
    lists = (docs.select("text").mapInArrow(_postings(frequent), schema).groupBy("shingle")
             .agg(F.min("class").alias("least"), F.max("class").alias("most"), F.min(rank).alias("first_rank"))
             .where("least != most").select("shingle", "first_rank").transform(stored))
    present = share(presence_filter(lists.select("shingle")))
    members = (docs.select("text").mapInArrow(_postings(frequent, present), schema)
               .join(lists, "shingle").distinct().transform(stored))
    leaders = (members.where(rank == F.col("first_rank")).groupBy("shingle")
               .agg(F.min(F.struct("class", "n", "place")).alias("leader")))
    members, leaders = members.drop("first_rank"), leaders.transform(stored)

    def compare(pairs: DataFrame) -> DataFrame:
        """Compare pairs of classes by one text of each."""
        pairs = pairs.transform(stored)
        asked = (pairs.select(F.explode(F.array("x", "y")).alias("class")).distinct()
                 .join(classes.withColumnRenamed("first", "key"), "class").transform(stored))
        wanted = share(presence_filter(asked.select(F.xxhash64("key"))))
        texts = (docs.withColumn("mark", F.xxhash64("key"))
                 .mapInArrow(pack_texts(wanted), "key bigint, size bigint, packed binary")
                 .join(asked, "key").select("class", "size", "packed").transform(stored))
        for side in ("x", "y"):
            pairs = pairs.join(texts.toDF(side, f"size_{side}", f"packed_{side}"), side)
        return pairs.mapInArrow(_compare, "x bigint, y bigint, both bigint, either bigint").transform(stored)

    def groups(compared: DataFrame) -> DataFrame:
        """Component of every linked class, named by its smallest key."""
        links = compared.where(f"100 * both >= {PERCENT} * either")
        first = classes.select(F.col("class"), "first")
        edges = (links.join(first.withColumnsRenamed({"class": "x", "first": "a"}), "x")
                 .join(first.withColumnsRenamed({"class": "y", "first": "b"}), "y").select(F.col("a").alias("x"), F.col("b").alias("y")))
        edges = edges.transform(stored)
        nodes = edges.select(F.col("x").alias("node")).union(edges.select("y")).distinct()
        return connected_components(nodes, edges).select(F.col("node").alias("first"), F.col("group_id").alias("component"))

    def component_of_classes(compared: DataFrame) -> DataFrame:
        return (classes.join(groups(compared), "first", "left")
                .select("class", F.coalesce("component", "first").alias("component")))

    def with_head(entries: DataFrame, head: str) -> DataFrame:
        """Pairs of a list's sets with its ``head`` that may be similar."""
        other = F.col(f"{head}.class")
        return (entries.where((F.col("class") != other) & _may_be_similar("n", "place", f"{head}.n", f"{head}.place"))
                .select(F.least("class", other).alias("x"), F.greatest("class", other).alias("y")).distinct())

    def in_groups(compared: DataFrame) -> DataFrame:
        """Entries of the lists that hold several groups so far, with each list's largest group."""
        known = members.join(component_of_classes(compared), "class")
        main = (known.groupBy("shingle", "component").count().groupBy("shingle")
                .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups"))
                .where("groups > 1").select("shingle", "main"))
        return known.join(main, "shingle")

    compared = compare(with_head(members.join(leaders, "shingle"), "leader"))
    # Of the sets beside a list's largest group, the one nearest to the middle meets all others.
    known = in_groups(compared).transform(stored)
    heads = known.where("component != main").groupBy("shingle").agg(F.min(F.struct("place", "class", "n", "component")).alias("head"))
    met = with_head(known.join(heads, "shingle").where("component != head.component"), "head")
    compared = compared.unionByName(compare(met.join(compared, ["x", "y"], "left_anti"))).transform(stored)

    # Pairs that these leave open: in one list, but in different groups so far.
    distance = compared.select(F.col("x"), F.col("y"), (1 - F.col("both") / F.col("either")).alias("distance"))
    leader = F.col("leader.class")
    known = (in_groups(compared).join(leaders, "shingle").withColumns({"x": F.least("class", leader), "y": F.greatest("class", leader)})
             .join(distance, ["x", "y"], "left").drop("x", "y")
             .withColumn("distance", F.when(F.col("class") == leader, 0.0).otherwise(F.col("distance")))
             .join(sketches, "class").transform(stored))
    larger, smaller = _with_blocks_to_meet(known), known.withColumn("block", _size_block(F.col("n")))

    def meet(larger: DataFrame, smaller: DataFrame) -> DataFrame:
        a, b = larger.alias("a"), smaller.alias("b")
        unlike = F.abs(F.col("a.distance") - F.col("b.distance")) > 1 - PERCENT / 100 + 1e-9
        return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.block") == F.col("b.block"))
                       & (F.col("a.component") != F.col("b.component")) & (F.col("a.n") >= F.col("b.n"))
                       & _first_shared("a.n", "a.place", "b.n", "b.place") & _alike_sketches("a", "b")
                       & ~F.coalesce(unlike, F.lit(False)))
                .select(F.least("a.class", "b.class").alias("x"), F.greatest("a.class", "b.class").alias("y")))

    # Sets of a list's largest group needn't meet each other.
    beside = F.col("component") != F.col("main")
    open_pairs = (meet(larger.where(beside), smaller).unionByName(meet(larger.where(~beside), smaller.where(beside)))
                  .distinct().join(compared, ["x", "y"], "left_anti"))
    final = groups(compared.unionByName(compare(open_pairs))).transform(stored)
    return (described.join(classes, "class", "left").join(final, "first", "left")
            .select("key", "n", F.when(F.col("n") > 0, F.coalesce("component", "first")).otherwise(F.col("key"))))


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return link_similar(read_table(spark, data_dir, "documents"))


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Of several rows with that id one stays. Rows without an id count as the last ones.
    """
    documents, row = with_row_numbers(documents)
    kept = link_similar(documents, row).where(F.col(row) == F.col("component_id")).select(row)
    return documents.join(kept, row, "left_semi").select(*[F.col(f"`{c}`") for c in documents.columns])
