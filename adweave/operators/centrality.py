"""PageRank on a weighted, undirected graph."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from adweave.operators.joins import fits_broadcast
from adweave.runtime import checkpoint

STEPS_PER_CHECKPOINT = 5
MAX_STEPS = 800


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` from ``(source, target, weight)`` edges.

    Edges must be given in both directions. The L1 error of the ranks is at most ``tolerance``.
    The transition matrix of an undirected graph has real eigenvalues, which allows second-order
    Richardson iteration (Golub and Varga, 1961). At the default damping it needs a third as many
    steps as power iteration. Each step is one join and one aggregation.
    """
    edges = edges.toDF("node", "target", "weight")
    nodes = checkpoint(edges.groupBy("node").agg(F.sum("weight").alias("strength")))
    uniform_rank = 1 / max(nodes.count(), 1)
    join_hint = "broadcast" if fits_broadcast(nodes) else "shuffle_hash"

    probability = (col("weight") / col("strength")).alias("share")
    normalized_edges = edges.join(nodes.hint(join_hint), "node").select(
        "node", "target", probability, lit(0.0)
    )
    # A self-loop row carries each node's last two ranks forward, which avoids a second join.
    self_loops = nodes.select("node", "node", lit(0.0), lit(1.0))
    transitions = checkpoint(
        normalized_edges.union(self_loops).toDF("node", "target", "share", "own")
    )

    relaxation_factor = 2 / (1 + math.sqrt(1 - damping**2))

    def update_ranks(ranks: DataFrame) -> DataFrame:
        power_update = (
            damping * F.sum(col("share") * col("rank")) + (1 - damping) * uniform_rank
        )
        current, previous = (
            F.sum(col("own") * col(name)) for name in ("rank", "previous")
        )
        return (
            transitions.join(ranks.hint(join_hint), "node")
            .groupBy(col("target").alias("node"))
            .agg(
                (previous + relaxation_factor * (power_update - previous)).alias(
                    "rank"
                ),
                current.alias("previous"),
                power_update.alias("plain"),
            )
        )

    ranks = nodes.select(
        "node", lit(uniform_rank).alias("rank"), lit(uniform_rank).alias("previous")
    )
    for _ in range(MAX_STEPS // STEPS_PER_CHECKPOINT):
        for _ in range(STEPS_PER_CHECKPOINT):
            ranks = update_ranks(ranks)
        ranks = checkpoint(ranks)
        residual = ranks.agg(F.sum(F.abs(col("plain") - col("previous")))).collect()[0][
            0
        ]
        if (residual or 0) * damping / (1 - damping) <= tolerance:
            return ranks.select("node", col("plain").alias("rank"))
    raise ArithmeticError(
        f"PageRank has not settled in {MAX_STEPS} steps; is the graph directed?"
    )
