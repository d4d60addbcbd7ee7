"""Community detection by greedy modularity optimization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.numbers import safe_divide
from tidegauge.graph.links import Graph, own
from tidegauge.scratch import materialize_with_cleanup, stored


def detect_communities(graph: Graph, min_relative_gain: float = 0.03) -> DataFrame:
    """Return each user's ``degree`` and ``community_id``, the smallest user id in the community.

    Every user starts as a singleton community. At each level, communities merge into their most
    densely connected neighbour, and the graph is contracted to one node per community. Merging
    stops at the first level whose relative modularity gain is at most ``min_relative_gain``.
    Communities are always connected, and the result is deterministic for a given set of edges.
    """
    users = graph.nodes.select("user_id", "degree")
    members = materialize_with_cleanup(
        lambda: graph.final_labels(
            users, _compute_merge_levels(graph, min_relative_gain)
        )
    )
    community_ids = members.groupBy("label").agg(F.min("user_id").alias("community_id"))
    return graph.attach_by_label(members, community_ids).drop("label")


def _compute_merge_levels(graph: Graph, min_relative_gain: float) -> list[DataFrame]:
    """Return the ``_choose_merges`` labels for each level that increased modularity."""
    levels: list[DataFrame] = []
    current_graph = graph
    modularity = _compute_modularity(graph, graph.n_arcs)
    while current_graph.n_arcs:
        labels = stored(_choose_merges(current_graph, graph.n_arcs))
        prev_graph = current_graph
        current_graph = current_graph.merged(labels, keep_loops=True)
        if prev_graph is not graph:
            prev_graph.discard()
        prev_modularity = modularity
        modularity = _compute_modularity(current_graph, graph.n_arcs)
        if modularity > prev_modularity:
            levels.append(labels)
        if modularity - prev_modularity <= min_relative_gain * abs(modularity):
            break
    if current_graph is not graph:
        current_graph.discard()
    return levels


def _choose_merges(graph: Graph, total_volume: int) -> DataFrame:
    """Assign each node a ``label``: the neighbour it merges into, or its own id."""
    density = safe_divide("weight", "volume")
    candidate = F.struct(density, _node_order_key("src"), "src", "weight", "volume")
    best_candidates = (
        graph.send(graph.nodes.select("user_id", "volume"), to_self=True)
        .groupBy(F.col("dst").alias("user_id"))
        .agg(
            own("volume").alias("volume"),
            F.max(F.when(F.col("src") != F.col("dst"), candidate)).alias("best"),
        )
    )
    improves_modularity = (
        F.expr("best.weight / best.volume") > F.col("volume") / total_volume
    )
    has_lower_rank = _node_order_key("user_id") < F.col("best.rank")
    proposed_label = F.when(
        improves_modularity & has_lower_rank, F.col("best.src")
    ).otherwise(F.col("user_id"))
    proposals = stored(best_candidates.select("user_id", proposed_label.alias("label")))
    # The merge target must keep its own label, or the two nodes would get different labels.
    root_labels = proposals.where("label = user_id").selectExpr(
        "label", "true AS stays"
    )
    return graph.attach_by_label(proposals, root_labels).selectExpr(
        "user_id", "if(stays, label, user_id) AS label"
    )


def _node_order_key(node_col: str) -> Column:
    """Build a sort key that totally orders nodes by volume, hash and id.

    The hash prevents nodes with consecutive ids from blocking each other's merges.
    """
    return F.struct(
        "volume", F.xxhash64(node_col).alias("hash"), F.col(node_col).alias("id")
    ).alias("rank")


def _compute_modularity(graph: Graph, total_volume: int) -> float:
    """Compute modularity, treating each node of a contracted graph as one community."""
    internal_terms = graph.arcs.where("src = dst").select(
        safe_divide("weight", F.lit(total_volume))
    )
    null_model_terms = graph.nodes.select(
        -F.pow(safe_divide("volume", F.lit(total_volume)), 2)
    )
    # Sum as decimals so the result does not depend on summation order.
    terms = internal_terms.union(null_model_terms).toDF("term")
    return float(
        terms.agg(F.sum(F.col("term").cast("decimal(28, 24)"))).first()[0] or 0
    )
