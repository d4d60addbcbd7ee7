"""Multi-source shortest paths from each user to the nearest target user."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.graph.chains import find_chain_ends
from tidegauge.graph.components import find_reachable_users
from tidegauge.graph.links import Graph, repeated
from tidegauge.scratch import Snapshot, scratch_scope, stored

_STEPS_PER_ROUND = 2

# Prune edges into finalized users once this fraction of users has been reached since the last
# pruning, and also at this fixed interval of rounds.
_PRUNING_FRACTION = 0.25
_ROUNDS_BEFORE_PRUNING = 8

_RESULT_COLUMNS = ["user_id", "hops", "nearest_user_id"]


def distance_to_nearest(graph: Graph, targets: DataFrame) -> DataFrame:
    """Return each user's ``hops`` to the nearest ``user_id`` of ``targets`` in an undirected graph.

    ``nearest_user_id`` is the smallest target id at that distance. Both are null if no target is
    reachable. The search starts from all targets at once, expands only from users whose result just
    improved, and traverses a chain of any length in one step. Each round shuffles and writes only
    the frontier. Finalized users are appended to the result once and pruned from the graph. Long
    searches also prune users that are unreachable from the frontier.
    """
    with scratch_scope():
        target_ids = targets.select("user_id").distinct()
        sources = stored(graph.nodes.join(target_ids, "user_id", "left_semi"))
        shortcuts = find_chain_ends(graph, stops=sources).where("end <> user_id")
        distances = _search_shortest_paths(
            graph.derive(
                shortcuts.selectExpr("end AS src", "user_id AS dst", "length AS weight")
            ),
            sources.selectExpr("user_id", "0L AS hops", "user_id AS nearest_user_id"),
            graph.nodes.count(),
        )
    return graph.nodes.join(distances, "user_id", "left").select(
        "user_id", F.col("hops").cast("int"), "nearest_user_id"
    )


def _search_shortest_paths(graph: Graph, sources: DataFrame, n_users: int) -> DataFrame:
    """Return the shortest distances of all reachable users. Discards ``graph``."""
    distances = Snapshot(sources.limit(0))
    frontier = sources.withColumn("improved", F.lit(True))
    snapshots: list[Snapshot] = []
    finalized: list[DataFrame] = []
    for round_number in count(1):
        latest = Snapshot(
            repeated(_make_relaxation_step(graph, finalized), _STEPS_PER_ROUND)(
                frontier
            ),
            count=F.count("*"),
            nearest_change=F.min(F.when(F.col("improved"), F.col("hops"))),
        )
        # Every future candidate path is longer than the shortest distance that just improved.
        min_hops = latest.stats["nearest_change"]
        is_final = F.expr(
            "true" if min_hops is None else f"NOT improved AND hops <= {min_hops}"
        )
        snapshots.append(latest)
        finalized.append(latest.rows.where(is_final).select(*_RESULT_COLUMNS))
        frontier = latest.rows.where(~is_final)

        n_reached = sum(
            snapshot.stats["count"] for snapshot in snapshots[-len(finalized) :]
        )
        should_prune = n_reached >= _PRUNING_FRACTION * n_users
        if (
            min_hops is None
            or should_prune
            or round_number % _ROUNDS_BEFORE_PRUNING == 0
        ):
            distances.append(_union(finalized))
            if min_hops is None:
                break
            obsolete = [graph, *snapshots[:-1]]
            graph = _exclude_users(graph, _union(finalized))
            if round_number == _ROUNDS_BEFORE_PRUNING:
                obsolete = [graph, *obsolete]
                graph = _get_reachable_subgraph(graph, frontier)
            snapshots, finalized = [latest], []
            for table in obsolete:
                table.discard()
    for table in (graph, *snapshots):
        table.discard()
    return distances.rows


def _make_relaxation_step(
    graph: Graph, finalized: Sequence[DataFrame]
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that runs one edge relaxation step.

    ``finalized`` holds the finalized users whose incoming edges have not been pruned yet.
    """
    # Ties keep the current result, because false sorts before true.
    best = F.min(F.struct("hops", "nearest_user_id", "improved")).alias("best")

    def relax_edges(frontier: DataFrame) -> DataFrame:
        candidates = graph.send(frontier.where("improved")).selectExpr(
            "dst AS user_id", "hops + weight AS hops", "nearest_user_id", "improved"
        )
        current = frontier.withColumn("improved", F.lit(False))
        reached = current.unionByName(candidates).groupBy("user_id").agg(best)
        if finalized:
            reached = reached.join(_union(finalized), "user_id", "left_anti")
        return reached.select("user_id", "best.*")

    return relax_edges


def _exclude_users(graph: Graph, users: DataFrame) -> Graph:
    flagged_edges = graph.attach(
        graph.arcs, users.selectExpr("user_id", "true AS is_done"), "dst", "left"
    )
    return graph.derive(flagged_edges.where("is_done IS NULL").drop("is_done"))


def _get_reachable_subgraph(graph: Graph, frontier: DataFrame) -> Graph:
    with scratch_scope():
        reachable = find_reachable_users(graph, graph.arcs, frontier)
        return graph.derive(graph.attach(graph.arcs, reachable, "dst"))


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.union(b), dfs)
