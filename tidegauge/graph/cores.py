"""K-core decomposition that peels multiple levels per iteration."""

from __future__ import annotations

from collections.abc import Callable, Collection
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.graph.chains import find_chain_ends
from tidegauge.graph.components import find_reachable_users
from tidegauge.graph.links import Graph, own, repeated
from tidegauge.scratch import Snapshot, scratch_scope

_STEPS_PER_SNAPSHOT = 8

# Number of levels peeled per iteration. Starts small and grows as the graph shrinks.
_INITIAL_LEVELS = 8
_MAX_LEVELS = 64

# Pruning unreachable users is worth the cost at this iteration and at each doubling of it.
_LONG_RUN = 4


def compute_core_numbers(graph: Graph) -> DataFrame:
    """Return each user's ``degree`` and exact ``core_number``.

    The core number is the largest ``k`` for which the user belongs to a subgraph of minimum degree
    ``k``. Each user has an upper bound, initially their degree, which drops below level ``k`` when
    fewer than ``k`` neighbours have a bound of at least ``k``. This needs one count per level and
    no adjacency lists, so hubs need no special handling.

    Levels are processed in ascending order. A level has converged once a step lowers no bound below
    it, and a user has converged once their bound is such a level. Converged users are appended to
    the result once, and their incoming edges are pruned. A long chain can delay a level for many
    steps, so in long runs users also count as converged when no path of unconverged users connects
    them to a user whose bound just decreased.
    """
    bounds = graph.nodes.selectExpr("user_id", "degree AS bound")
    self_loops = graph.nodes.selectExpr("user_id AS src", "user_id AS dst")
    edges = (
        graph.arcs.select("src", "dst")
        .union(self_loops)
        .selectExpr("*", "bigint(NULL) AS final")
    )
    cores = Snapshot(bounds.limit(0))
    converged_levels, batch_size = {1}, _INITIAL_LEVELS
    levels = list(range(2, 2 + batch_size))
    active_snapshots: dict[str, Snapshot] = {}

    def replace_snapshot(name: str, snapshot: Snapshot) -> DataFrame:
        if name in active_snapshots:
            active_snapshots[name].discard()
        active_snapshots[name] = snapshot
        return snapshot.rows

    for iteration in count(1):
        step = repeated(
            _make_peeling_step(graph, edges, levels, converged_levels),
            _STEPS_PER_SNAPSHOT,
        )
        drop_counts = {
            f"fell_{k}": F.expr(f"count_if(bound < {k} AND previous >= {k})")
            for k in levels
        }
        peeled = Snapshot(
            step(bounds), highest=F.zeroifnull(F.max("bound")), **drop_counts
        )
        bounds = replace_snapshot("bounds", peeled).drop("previous")

        newly_converged = {k for k in levels if peeled.stats[f"fell_{k}"] == 0}
        converged_levels, batch_size = converged_levels | newly_converged, min(
            2 * batch_size, _MAX_LEVELS
        )
        remaining = (
            k
            for k in range(2, peeled.stats["highest"] + 1)
            if k not in converged_levels
        )
        previous_levels, levels = set(levels), list(islice(remaining, batch_size))
        if not levels:
            break
        is_stalled = iteration >= _LONG_RUN and iteration.bit_count() == 1
        is_stalled &= (
            previous_levels.issuperset(levels) and next(remaining, None) is None
        )
        if newly_converged or is_stalled:
            unconverged = _get_unconverged_bounds(
                graph, edges, peeled.rows, converged_levels, is_stalled
            )
            converged_users = bounds.join(unconverged.rows, "user_id", "left_anti")
            cores.append(converged_users)
            edges = replace_snapshot(
                "arcs", Snapshot(_prune_converged_users(graph, edges, converged_users))
            )
            bounds = replace_snapshot("bounds", unconverged)
        if levels == [2]:
            bounds = replace_snapshot(
                "bounds", _peel_dangling_chains(graph, edges, bounds)
            )

    cores.append(bounds)
    for snapshot in active_snapshots.values():
        snapshot.discard()
    core_numbers = cores.rows.selectExpr("user_id", "int(bound) AS core_number")
    return graph.nodes.select("user_id", "degree").join(core_numbers, "user_id")


def _get_unconverged_bounds(
    graph: Graph,
    edges: DataFrame,
    peeled: DataFrame,
    converged_levels: Collection[int],
    is_stalled: bool,
) -> Snapshot:
    """Return the bounds that may still decrease.

    ``is_stalled`` implies that the last step covered every unconverged level.
    """
    users = peeled.where(~F.col("bound").isin(*converged_levels))
    with scratch_scope():
        if is_stalled:
            changed = peeled.where("bound < previous")
            users = users.join(
                find_reachable_users(graph, edges.where("final IS NULL"), changed),
                "user_id",
            )
        return Snapshot(users.drop("previous"))


def _prune_converged_users(
    graph: Graph, edges: DataFrame, converged_users: DataFrame
) -> DataFrame:
    """Drop edges into converged users and record their ``final`` bound on their outgoing edges."""
    remaining_edges = (
        graph.attach(edges, converged_users, "dst", "left")
        .where("bound IS NULL")
        .drop("bound")
    )
    return _attach_source_bounds(
        graph, remaining_edges, converged_users
    ).withColumnRenamed("bound", "final")


def _attach_source_bounds(
    graph: Graph, edges: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Join each edge to the ``bound`` of its source user."""
    joined = graph.attach(edges, bounds, "src", "left")
    return joined.selectExpr("src", "dst", "coalesce(final, bound) AS bound")


def _make_peeling_step(
    graph: Graph,
    edges: DataFrame,
    levels: Collection[int],
    converged_levels: Collection[int],
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that runs one peeling step.

    If ``n`` neighbours have a bound of at least ``k``, the core number is at most ``max(n, k-1)``.
    """
    limits = (
        F.expr(f"greatest(count_if(bound >= {k} AND src <> dst), {k - 1})")
        for k in levels
    )
    previous = own("bound")
    new_bound = F.when(previous.isin(*converged_levels), previous).otherwise(
        F.least(previous, *limits)
    )
    receiver = F.col("dst").alias("user_id")
    updates = [new_bound.alias("bound"), previous.alias("previous")]
    return (
        lambda bounds: _attach_source_bounds(graph, edges, bounds)
        .groupBy(receiver)
        .agg(*updates)
    )


def _peel_dangling_chains(
    graph: Graph, edges: DataFrame, bounds: DataFrame
) -> Snapshot:
    """Set the bounds on dangling chains to 1 in one pass instead of one peeling step per user."""
    supporting_edges = _attach_source_bounds(graph, edges, bounds).where(
        "bound >= 2 AND src <> dst"
    )
    chains = graph.derive(
        supporting_edges.selectExpr("dst AS src", "src AS dst", "1L AS weight")
    )
    with scratch_scope():
        chain_ends = find_chain_ends(chains).selectExpr("user_id AS src", "end AS dst")
        # Exclude the junction that the chain attaches to, since it may be part of a cycle.
        interior = chains.attach(
            chain_ends, chains.nodes.where("degree = 2").select("user_id"), "src"
        )
        dangling = graph.attach(interior, chains.nodes.where("degree = 1"), "dst")
        candidates = bounds.unionByName(
            dangling.selectExpr("src AS user_id", "1L AS bound")
        )
        new_bounds = Snapshot(
            candidates.groupBy("user_id").agg(F.min("bound").alias("bound"))
        )
    chains.discard()
    return new_bounds
