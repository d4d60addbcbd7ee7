"""Triangle counts and local clustering coefficients from degree-ordered adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.numbers import safe_divide, sum_columns
from tidegauge.graph.links import Graph
from tidegauge.scratch import stored


def count_triangles(graph: Graph) -> DataFrame:
    """Return each user's ``degree``, ``triangles`` and local ``clustering`` coefficient.

    Each edge is oriented from its lower-degree endpoint to its higher-degree one. With ``m`` edges,
    out-degree is then at most ``sqrt(2m)``, and close to zero for hubs. Each triangle is found once
    by intersecting the adjacency lists of its two lower-ranked nodes, without enumerating pairs of
    neighbours.
    """
    edges = graph.arcs
    for endpoint in ("src", "dst"):
        edges = graph.attach(
            edges,
            graph.nodes.selectExpr("user_id", f"degree AS {endpoint}_degree"),
            endpoint,
        )
    adjacency = stored(
        edges.where(
            "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)"
        )
        .groupBy("src")
        .agg(
            F.sort_array(F.collect_list(F.struct("dst_degree", "dst")))["dst"].alias(
                "above"
            )
        )
    )
    # The third node ranks above the second, so each edge only needs the neighbours after its dst.
    candidates = adjacency.selectExpr(
        "*", "posexplode(slice(above, 1, size(above) - 1)) AS (place, dst)"
    )
    candidates = candidates.selectExpr(
        "src", "dst", "slice(above, place + 2, size(above)) AS above"
    )
    common_neighbours = graph.attach(
        candidates, adjacency.toDF("user_id", "further_above"), "dst"
    ).select("src", "dst", F.array_intersect("above", "further_above").alias("apexes"))
    partial_counts = F.concat(
        F.transform(
            F.array("src", "dst"), lambda user: F.array(user, F.size("apexes"))
        ),
        F.transform("apexes", lambda user: F.array(user, F.lit(1))),
    )
    counts = (
        common_neighbours.select(F.explode(partial_counts).alias("credit"))
        .selectExpr("credit[0] AS user_id", "credit[1] AS triangles")
        .groupBy("user_id")
        .agg(*sum_columns("triangles"))
    )
    neighbour_pairs = F.col("degree") / 2 * (F.col("degree") - 1)
    return (
        graph.nodes.join(counts, "user_id", "left")
        .fillna(0, ["triangles"])
        .select(
            "user_id",
            "degree",
            "triangles",
            safe_divide("triangles", neighbour_pairs).alias("clustering"),
        )
    )
