"""Connected components of the also-bought product graph.

Uses the alternating large-star / small-star edge rewriting of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014): every
round is a group-by and a join over the edge list, the number of rounds
grows with the logarithm of the component size rather than its diameter,
and no component is ever gathered into one task. Each round's edges are
checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.session import ensure_checkpoint_dir


def _symmetric(edges: DataFrame) -> DataFrame:
    flipped = edges.select(F.col("y").alias("x"), F.col("x").alias("y"))
    return edges.unionByName(flipped).where(F.col("x") != F.col("y")).distinct()


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return (edges.groupBy("x").agg(F.min("y").alias("_mn"))
            .select("x", F.least(F.col("x"), F.col("_mn")).alias("m")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the least node of u's neighbourhood."""
    m = _least_neighbour(edges)
    out = (edges.join(m, "x").where(F.col("y") > F.col("x"))
           .select(F.col("y").alias("x"), F.col("m").alias("y")))
    return _symmetric(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the least of them."""
    smaller = edges.where(F.col("y") < F.col("x"))
    m = _least_neighbour(smaller)
    out = (smaller.join(m, "x").select(F.col("y").alias("x"), F.col("m").alias("y"))
           .unionByName(m.select("x", F.col("m").alias("y"))))
    return _symmetric(out)


def _is_min_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star centred on its least node.

    That is the fixed point of both rewriting steps: each edge links a node
    to its least neighbour, and that neighbour has no smaller neighbour.
    """
    m = _least_neighbour(edges)
    down = edges.where(F.col("y") < F.col("x")).join(m, "x")
    centre = m.select(F.col("x").alias("y"), F.col("m").alias("my"))
    bad = down.join(centre, "y").where((F.col("y") != F.col("m")) | (F.col("my") != F.col("y")))
    return bad.isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the least node of its component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``x`` and ``y``
    (undirected). Returns ``node, group_id, group_size``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    current = _symmetric(edges.select("x", "y")).checkpoint(eager=True)
    for _ in range(max_rounds):
        if _is_min_star_forest(current):
            break
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    else:
        raise RuntimeError("connected components did not converge")
    labels = _least_neighbour(current).select(F.col("x").alias("node"), F.col("m").alias("group_id"))
    labelled = (nodes.join(labels, "node", "left")
                .withColumn("group_id", F.coalesce(F.col("group_id"), F.col("node"))))
    sizes = labelled.groupBy("group_id").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return labelled.join(sizes, "group_id").select("node", "group_id", "group_size")


def co_purchase_components(products: DataFrame) -> DataFrame:
    """Cluster catalog products connected through also-bought links.

    Nodes are the distinct codes; a listed code that is in the catalog and
    differs from the row's own code adds an undirected edge.
    """
    nodes = products.select(F.col("asin").alias("node")).distinct()
    links = (products.select(F.col("asin").alias("x"), F.explode("also_buy").alias("y"))
             .where(F.col("y").isNotNull() & (F.col("x") != F.col("y"))))
    known = nodes.select(F.col("node").alias("y"))
    edges = links.join(known, "y", "left_semi").select("x", "y").distinct()
    return (connected_components(nodes, edges)
            .select(F.col("node").alias("asin"), "group_id", "group_size"))
