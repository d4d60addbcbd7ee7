"""Find the endpoints of chains, which are paths of degree-2 nodes.

Propagating one hop per iteration takes as many iterations as the longest chain has nodes. Pointer
doubling finds the endpoints of all chains in a logarithmic number of iterations instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.graph.links import Graph, repeated
from tidegauge.scratch import iterate

_DOUBLINGS_PER_SNAPSHOT = 2


def find_chain_ends(graph: Graph, stops: DataFrame | None = None) -> DataFrame:
    """Return the first junction (``end``) and path ``length`` along each edge of each ``user_id``.

    A junction is a node whose degree is not 2, or one listed in ``stops``. A cycle without a
    junction produces no rows.
    """
    interior_nodes = graph.nodes.where("degree = 2")
    if stops is not None:
        interior_nodes = interior_nodes.join(stops, "user_id", "left_anti")
    one_hop_paths = graph.arcs.selectExpr(
        "src",
        "dst",
        "dst AS via",
        "src AS before_dst",
        "1L AS length",
        "true AS is_open",
    )
    double_paths = repeated(
        lambda paths: _extend(graph, paths, paths), _DOUBLINGS_PER_SNAPSHOT
    )
    initial_paths = graph.attach(one_hop_paths, interior_nodes.select("user_id"), "src")
    prev_open_count = None
    for snapshot in iterate(initial_paths, double_paths, n=F.count_if("is_open")):
        # Each doubling completes at least one path per unfinished chain. Only cycles stay open.
        if snapshot.stats["n"] in (0, prev_open_count):
            break
        prev_open_count = snapshot.stats["n"]
    completed_paths = _extend(graph, one_hop_paths, snapshot.rows).where("NOT is_open")
    return completed_paths.selectExpr("src AS user_id", "dst AS end", "length")


def _extend(graph: Graph, paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each path with the one continuing from its endpoint without backtracking, if any."""
    continuations = next_paths.selectExpr(
        "src AS user_id", "struct(dst, via, before_dst, length, is_open) AS next"
    )
    return (
        graph.attach(paths, continuations, "dst", "left")
        .where("next.via IS DISTINCT FROM before_dst")
        .selectExpr(
            "src",
            "coalesce(next.dst, dst) AS dst",
            "via",
            "coalesce(next.before_dst, before_dst) AS before_dst",
            "length + coalesce(next.length, 0) AS length",
            "coalesce(next.is_open, false) AS is_open",
        )
    )
