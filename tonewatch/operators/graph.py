"""Algorithms on undirected graphs, given as edges (a, b) between nodes of any orderable type.

Intermediate results are materialized in the shared scratch directory to truncate lineage, so
executor loss only recomputes the current step. They are deleted once the result is written.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.operators.skew import HotKeys, join_skewed
from tonewatch.sources.scratch import Materializer, materialize, temporary_tables

_STEPS_BETWEEN_CHECKS = 4
_MAX_CONVERGENCE_CHECKS = 100


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank over distinct edges with a ``weight``, returning (node, neighbours, rank).

    Ranks sum to 1, and each has a relative error of at most ``tolerance``. Nodes are assigned
    numeric IDs first, so the iterations join and shuffle only numeric columns.
    """
    with temporary_tables(edges.sparkSession, "rank-steps") as checkpoint:
        return materialize(
            _iterate_page_rank(edges, damping, tolerance, checkpoint), "ranks"
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, size) per node in ``edges``, labelling components by minimum node.

    Each iteration contracts every node into the member of its neighbourhood with the minimum
    hash, shrinking the graph by a constant factor regardless of topology. The iteration count is
    therefore logarithmic in component size and independent of diameter (Boegeholz, Brand
    and Todor, "In-database connected component analysis", 2020).
    """
    with temporary_tables(edges.sparkSession, "component-steps") as checkpoint:
        roots = materialize(_find_component_roots(edges, checkpoint), "roots")
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_skewed(roots, components, ["root"]).drop("root")


def _iterate_page_rank(
    edges: DataFrame, damping: float, tolerance: float, checkpoint: Materializer
) -> DataFrame:
    directed_edges = _to_bidirectional_edges(edges, "weight")
    nodes = directed_edges.groupBy("node").agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    nodes = checkpoint(
        nodes.withColumn("id", F.monotonically_increasing_id()), "rank-nodes"
    )
    num_nodes, mean_strength = nodes.agg(F.count("*"), F.avg("strength")).first()
    transitions = checkpoint(
        _build_transitions(directed_edges, nodes, checkpoint), "rank-moves"
    )
    hot_keys = HotKeys.from_sizes(nodes, ["id"], "neighbours", checkpoint)

    # Ranks are scaled to a mean of 1. On an undirected graph, weighted degree approximates rank.
    initial_rank = 1 - damping + damping * F.col("strength") / F.lit(mean_strength)
    ranks = nodes.select(
        "id", initial_rank.alias("rank"), initial_rank.alias("previous")
    )
    for _ in range(_MAX_CONVERGENCE_CHECKS):
        for _ in range(_STEPS_BETWEEN_CHECKS):
            ranks = _rank_step(hot_keys.join(transitions, ranks, ["id"]), damping)
        ranks = checkpoint(ranks, "ranks")
        if ranks.filter(_is_unconverged(num_nodes, damping, tolerance)).isEmpty():
            rank = (F.col("plain") / num_nodes).alias("rank")
            return nodes.join(ranks, "id").select("node", "neighbours", rank)
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def _find_component_roots(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return (node, root), where the root is the node that the component was contracted into."""
    mappings = []
    edges = checkpoint(edges, "links")
    while not mappings or not edges.isEmpty():
        mapping = checkpoint(
            _merge_targets(edges, seed=f"pass {len(mappings)}"), "merges"
        )
        hot_keys = HotKeys.from_sizes(mapping, ["node"], "neighbours", checkpoint)
        mappings.append(mapping.drop("neighbours"))
        edges = checkpoint(_contract_edges(edges, mappings[-1], hot_keys), "links")

    # Both sides of these joins come directly from a shuffle, so AQE splits skewed partitions.
    roots = mappings.pop().toDF("node", "root")
    for mapping in reversed(mappings):
        joined = mapping.join(roots.toDF("target", "root"), "target", "left")
        roots = joined.select("node", F.coalesce("root", "target").alias("root"))
    return roots


def _to_bidirectional_edges(edges: DataFrame, *columns: str) -> DataFrame:
    directions = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    )
    return edges.select(F.inline(F.array(*directions)), *columns)


def _build_transitions(
    directed_edges: DataFrame, nodes: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Return (id, target, share), the transition probability from each node to each neighbour.

    A zero-weight self-loop on each node preserves its state through each iteration's aggregation.
    """
    hot_keys = HotKeys.from_sizes(nodes, ["node"], "neighbours", checkpoint)
    targets = nodes.select(F.col("node").alias("other"), F.col("id").alias("target"))
    indexed = hot_keys.join(
        hot_keys.join(directed_edges, nodes, ["node"]), targets, ["other"]
    )
    transitions = indexed.select(
        "id", "target", (F.col("weight") / F.col("strength")).alias("share")
    )
    return transitions.union(nodes.select("id", "id", F.lit(0.0)))


def _rank_step(transitions_with_ranks: DataFrame, damping: float) -> DataFrame:
    """Run one power iteration (``plain``) and extrapolate ``rank`` from it and ``previous``.

    On an undirected graph the iteration matrix has real eigenvalues, so at a damping of 0.85
    extrapolation scales the error by 0.56 per iteration instead of 0.85 (Golub and Varga, 1961).
    """
    relaxation_factor = 2 / (1 + math.sqrt(1 - damping**2))
    base_rank = 1 - damping + damping * F.sum(F.col("rank") * F.col("share"))

    def get_self_loop_value(name: str) -> Column:
        return F.max(F.when(F.col("id") == F.col("target"), F.col(name)))

    updated_ranks = transitions_with_ranks.groupBy("target").agg(
        (
            relaxation_factor * base_rank
            + (1 - relaxation_factor) * get_self_loop_value("previous")
        ).alias("rank"),
        get_self_loop_value("rank").alias("previous"),
        base_rank.alias("plain"),
    )
    return updated_ranks.withColumnRenamed("target", "id")


def _is_unconverged(num_nodes: int, damping: float, tolerance: float) -> Column:
    """Check whether a node's residual (last rank change) is too large to guarantee the tolerance.

    Residuals within a fraction of the teleport term bound the relative error by that fraction.
    Residuals within a fraction of the ranks accumulate over at most ``horizon`` iterations, after
    which the remaining rank mass is negligible. Each bound is allocated half of the tolerance.
    """
    horizon = 2 + math.log((1 - damping) ** 2 / max(num_nodes, 1), damping)
    threshold = tolerance / 2 * (1 - damping + F.col("plain") / horizon)
    return F.abs(F.col("plain") - F.col("previous")) > threshold


def _merge_targets(edges: DataFrame, seed: str) -> DataFrame:
    node_key, neighbour_key = (
        F.struct(
            F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("target")
        )
        for name in ("node", "other")
    )
    return (
        _to_bidirectional_edges(edges)
        .groupBy("node")
        .agg(
            F.min(F.least(node_key, neighbour_key))["target"].alias("target"),
            F.count("*").alias("neighbours"),
        )
    )


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    for side in ("a", "b"):
        edges = hot_keys.join(edges, mapping.toDF(side, f"to_{side}"), [side])
    without_self_loops = edges.filter(F.col("to_a") != F.col("to_b"))
    return without_self_loops.select(
        F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")
    ).distinct()
