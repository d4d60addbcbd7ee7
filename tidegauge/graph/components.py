"""Connected components, by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.graph.links import Graph
from tidegauge.scratch import materialize_with_cleanup, stored

_HOPS_PER_LEVEL = 5


def connected_components(graph: Graph, users: DataFrame) -> DataFrame:
    """Return each user's ``component_id`` (its smallest user id) and ``component_size``.

    Each level merges every node into the node with the minimum hash within a few hops. This
    shrinks even a path graph severalfold, so the number of levels is logarithmic and the first
    does most of the work. ``users`` must include every node in the graph; any additional users
    become singleton components.
    """
    members = materialize_with_cleanup(
        lambda: graph.final_labels(users, _compute_contractions(graph))
    )
    components = members.groupBy("label").agg(
        F.min("user_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return graph.attach_by_label(members, components).drop("label")


def find_reachable_users(graph: Graph, edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return every ``user_id`` reachable from ``seeds``, including the seeds themselves.

    Only ``edges``, a subset of the graph's edges, are traversed. They are treated as undirected.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "1L AS weight"
    )
    subgraph, seeds = graph.derive(
        bidirectional_edges.where("src <> dst").distinct()
    ), seeds.select("user_id")

    def compute_reachable() -> DataFrame:
        all_users = subgraph.nodes.select("user_id").union(seeds).distinct()
        members = stored(
            subgraph.final_labels(all_users, _compute_contractions(subgraph))
        )
        seed_labels = members.join(seeds, "user_id").selectExpr(
            "label", "true AS is_touched"
        )
        return subgraph.attach_by_label(members, seed_labels.distinct()).where(
            "is_touched"
        )

    reachable_users = materialize_with_cleanup(compute_reachable).select("user_id")
    subgraph.discard()
    return reachable_users


def _compute_contractions(graph: Graph) -> list[DataFrame]:
    """Return each level's mapping from ``user_id`` to the ``label`` of the node it merges into."""
    levels: list[DataFrame] = []
    current_graph = graph
    while current_graph.n_arcs:
        labels = current_graph.nodes.selectExpr("user_id", "user_id AS label")
        min_hash_label = F.min_by(
            "label", F.xxhash64(F.lit(len(levels)), "label")
        ).alias("label")
        for _ in range(_HOPS_PER_LEVEL):
            received_labels = current_graph.send(labels, to_self=True)
            labels = received_labels.groupBy(F.col("dst").alias("user_id")).agg(
                min_hash_label
            )
        levels.append(stored(labels))
        prev_graph = current_graph
        current_graph = current_graph.merged(levels[-1], keep_loops=False)
        if prev_graph is not graph:
            prev_graph.discard()
    if current_graph is not graph:
        current_graph.discard()
    return levels
