"""Uniform shuffle of a table into shards of exact size.

How many rows of each input partition go to each shard is drawn first, from
the distribution that a uniform shuffle of all rows would give (a matrix of
hypergeometric counts whose row sums are the partitions' sizes and whose
column sums are the shards'). Each partition then orders its rows at random
and deals them out by those counts, the rows are exchanged, and every shard
orders what it received at random again. The outcome is a uniform
permutation with shard sizes that differ by one row at most, found with one
shuffle and no global sort.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.llm.text import read_table

SHARDS = 8
SEED = 20240229


def hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many good items a draw without replacement holds.

    Inverts the distribution from its mode outwards, so the work grows with
    the standard deviation, for counts of any size.
    """
    low, high = max(0, drawn - bad), min(drawn, good)
    if low == high:
        return low
    log_choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    p = math.exp(log_choose(good, mode) + log_choose(bad, drawn - mode) - log_choose(good + bad, drawn))
    left = rng.random() - p
    down, up, p_down, p_up = mode, mode, p, p
    while left > 0 and (down > low or up < high):
        if up < high:
            p_up *= (good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
        if p_up + p_down == 0:
            break
    return mode


def communication_matrix(sizes: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows each partition sends to each shard, as a uniform shuffle would.

    Shard sizes are the total divided by ``shards``, the first ones a row more
    where that leaves a rest.
    """
    rng, total = random.Random(seed), sum(sizes)
    room = [total // shards + (j < total % shards) for j in range(shards)]
    matrix = []
    for size in sizes:
        row, others = [], sum(room)
        for j in range(shards):
            others -= room[j]
            row.append(hypergeometric(rng, room[j], others, size))
            size -= row[-1]
        room = [a - b for a, b in zip(room, row)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in it, from 0).

    ``rows`` is a table scan with filters and projections at most, whose
    partitions hold the same rows each time; should they differ between the
    two passes, the job fails rather than lose rows. Every row gets a place,
    repeated rows and rows of nulls included; an empty table stays empty.
    Input columns named ``shard`` or ``slot`` are replaced. Only the sizes of
    partitions, and of a few cells for each shuffle partition, reach the driver.
    """
    spark = rows.sparkSession
    rows = rows.drop(*[c for c in rows.columns if c.lower() in ("shard", "slot")])
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    # Each shard is cut into cells at random, so that no task has to order a whole shard.
    cells = max(1, -(-4 * int(spark.conf.get("spark.sql.shuffle.partitions")) // shards))

    counted = packed.groupBy(F.spark_partition_id().alias("part")).count().orderBy("part").collect()
    matrix = communication_matrix([r["count"] for r in counted], shards, seed)
    cuts = []
    for r, counts in zip(counted, matrix):
        ends = [sum(counts[:j + 1]) for j in range(shards)]
        cuts.append((r["part"], ends))
    cuts = spark.createDataFrame(cuts or [(0, [0] * shards)], "part int, ends array<bigint>")

    def dealt(source: DataFrame) -> DataFrame:
        """Order each partition at random and deal its rows out by the drawn counts."""
        # The id counts a partition's rows in its low 33 bits.
        place = source.withColumn("id", F.monotonically_increasing_id())
        place = (place.withColumn("part", F.shiftright("id", 33).cast("int"))
                 .withColumn("place", F.col("id").bitwiseAND(F.lit((1 << 33) - 1))))
        shard = F.size(F.filter("ends", lambda end: end <= F.col("place")))
        lost = F.raise_error(F.lit("the input's partitions changed between two passes")).cast("int")
        return (place.join(F.broadcast(cuts), "part", "left")
                .withColumn("shard", F.when(F.col("ends").isNull() | (shard >= shards), lost).otherwise(shard))
                .withColumn("cell", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(cells)).cast("int")))

    # Only places count here, not which row holds them, so no column is read.
    sizes = dealt(packed.select(F.lit(1))).groupBy("shard", "cell").count()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "cell").orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id")
    shuffled = packed.withColumn("key", F.rand(seed)).sortWithinPartitions("key")
    return (dealt(shuffled).select("row", "id", "shard", "cell")
            .withColumn("local", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), ["shard", "cell"])
            .select("row.*", "shard", (F.col("start") + F.col("local")).alias("slot")))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into eight shards whose row counts differ by one at most."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(documents).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
