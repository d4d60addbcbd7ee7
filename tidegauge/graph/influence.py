"""Weighted PageRank as a measure of influence in the directed message graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.graph.links import Graph, own, repeated
from tidegauge.scratch import materialize_with_cleanup, iterate

_STEPS_PER_SNAPSHOT = 12


def compute_pagerank(
    graph: Graph, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each user's PageRank ``score``, normalized to mean 1 and accurate to ``tolerance``.

    Dangling nodes (users who send no messages) distribute their score uniformly. This only scales
    all scores by a constant, so the iteration omits it and the final normalization accounts for it.

    No other score depends on a dangling node's, so the iteration runs on senders only. A final step
    over all edges then scores every user, with a relative error no larger than that of the senders.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be positive"
        )

    def compute_raw_scores() -> DataFrame:
        senders = graph.nodes.where("degree > 0").select("user_id", "volume")
        transition_prob = F.try_divide("weight", "volume")
        edges = graph.attach(graph.arcs_into(senders), senders, "src")
        sender_graph = graph.derive(
            edges.select("src", "dst", transition_prob.alias("weight"))
        )
        sender_scores = _iterate_to_convergence(sender_graph, damping, tolerance)
        sender_graph.discard()
        contribs = graph.send(
            senders.join(sender_scores, "user_id", "left")
        ).withColumn("weight", transition_prob)
        all_users = graph.nodes.selectExpr("user_id AS dst")
        return _aggregate_contributions(
            contribs.unionByName(all_users, allowMissingColumns=True), damping
        )

    scores = materialize_with_cleanup(compute_raw_scores)
    mean = F.lit(scores.agg(F.avg("score")).first()[0]).cast("double")
    return scores.select("user_id", (F.col("score") / mean).alias("score"))


def _iterate_to_convergence(
    graph: Graph, damping: float, tolerance: float
) -> DataFrame:
    """Compute unnormalized scores for a graph whose weights are transition probabilities.

    Scores increase monotonically towards the solution. If the largest relative increase at step
    ``k`` is ``r``, the relative error is at most ``k * r``, which gives the stopping criterion.
    Only steps that check convergence need the previous scores. The others shuffle just an id and
    a sum.
    """

    def update_scores(scores: DataFrame) -> DataFrame:
        return _aggregate_contributions(
            graph.attach(graph.arcs, scores, "src", "left"), damping
        )

    def run_steps(scores: DataFrame) -> DataFrame:
        scores = repeated(update_scores, _STEPS_PER_SNAPSHOT - 1)(
            scores.select("user_id", "score")
        )
        contribs = graph.send(scores, to_self=True, how="left")
        return _aggregate_contributions(
            contribs, damping, own("score").alias("previous")
        )

    initial_scores = graph.nodes.select("user_id", F.lit(1 - damping).alias("score"))
    max_increase = F.zeroifnull(F.max(F.col("score") / F.col("previous") - 1))
    for iteration, scores in enumerate(
        iterate(initial_scores, run_steps, rise=max_increase), start=1
    ):
        error_bound = iteration * _STEPS_PER_SNAPSHOT * scores.stats["rise"]
        if error_bound <= tolerance / (1 + tolerance):
            break
    # The error bound already holds before the last step, which the caller repeats over all edges.
    return scores.rows.selectExpr("user_id", "previous AS score")


def _aggregate_contributions(
    contribs: DataFrame, damping: float, *extra_aggs: Column
) -> DataFrame:
    """Compute each receiver's next ``score``. A null sender score defaults to ``1 - damping``."""
    base_score = F.lit(1 - damping)
    weighted_sum = F.zeroifnull(F.sum(F.col("score") * F.col("weight")))
    return (
        contribs.withColumn("score", F.coalesce("score", base_score))
        .groupBy(F.col("dst").alias("user_id"))
        .agg((base_score + damping * weighted_sum).alias("score"), *extra_aggs)
    )
