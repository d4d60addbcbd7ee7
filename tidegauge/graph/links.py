"""Message graph construction and shared primitives for graph algorithms.

A graph is a table of directed edges (arcs) with columns ``src``, ``dst`` and ``weight``. An
undirected edge is stored as one row in each direction.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.numbers import sum_columns
from tidegauge.operators.skew import salted_join
from tidegauge.scratch import Snapshot
from tidegauge.sources.events import filter_user_to_user_messages

# Users with more edges than this are hubs. Their edges are salted across several tasks.
HUB_DEGREE = 50_000

# The degree threshold is raised on large graphs to cap the number of hubs at this value.
_MAX_HUBS = 2_000


def get_messenger_users(messages: DataFrame) -> DataFrame:
    """Return each distinct non-null ``user_id`` that sent or received a message."""
    participants = F.explode(F.array("user_id", "receiver_id")).alias("user_id")
    return messages.select(participants).dropna().distinct()


def build_message_edges(messages: DataFrame) -> DataFrame:
    """Build directed edges from senders to receivers, weighted by message count."""
    endpoints = [F.col("user_id").alias("src"), F.col("receiver_id").alias("dst")]
    return (
        filter_user_to_user_messages(messages)
        .groupBy(*endpoints)
        .agg(F.count("*").alias("weight"))
    )


def build_contact_edges(messages: DataFrame) -> DataFrame:
    """Build undirected edges between users with a message in either direction."""
    return _to_bidirectional_edges(_pairs(messages))


def build_mutual_edges(messages: DataFrame) -> DataFrame:
    """Build undirected edges between users with messages in both directions."""
    return _to_bidirectional_edges(_pairs(messages).where("is_mutual"))


def _pairs(messages: DataFrame) -> DataFrame:
    endpoints = ("user_id", "receiver_id")
    return (
        filter_user_to_user_messages(messages)
        .groupBy(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .agg((F.min("user_id") != F.max("user_id")).alias("is_mutual"))
    )


def _to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("stack(2, a, b, b, a) AS (src, dst)", "1L AS weight")


class Graph:
    """A graph whose edges are materialized for reuse."""

    def __init__(self, edges: DataFrame, hub_degree: int = HUB_DEGREE) -> None:
        snapshot = Snapshot(edges, count=F.count("*"))
        self.arcs = snapshot.rows
        self.n_arcs = snapshot.stats["count"]
        self._snapshots = [snapshot]
        self._hub_degree = hub_degree
        self._rows_per_piece = max(hub_degree, math.ceil(self.n_arcs / _MAX_HUBS))

    @cached_property
    def nodes(self) -> DataFrame:
        """Each ``user_id`` with its out-degree (``degree``) and outgoing weight (``volume``)."""
        endpoints = self.arcs.selectExpr(
            "stack(2, src, 1, weight, dst, 0, 0 * weight) AS (user_id, degree, volume)"
        )
        self._snapshots.append(
            Snapshot(endpoints.groupBy("user_id").agg(*sum_columns("degree", "volume")))
        )
        return self._snapshots[-1].rows

    @cached_property
    def hubs(self) -> dict[int, int]:
        """The number of salt buckets for each user with too many edges for one task."""
        return self._hot_keys(self.arcs, "src")

    def _hot_keys(self, df: DataFrame, key: str) -> dict[int, int]:
        if self.n_arcs <= self._rows_per_piece:
            return {}
        hot_key_counts = (
            df.groupBy(key).count().where(F.col("count") > self._rows_per_piece)
        )
        return {
            value: math.ceil(count / self._rows_per_piece)
            for value, count in hot_key_counts.collect()
        }

    def arcs_into(self, users: DataFrame) -> DataFrame:
        """Return the edges into ``users``, salting hot receivers. ``users`` must be distinct."""
        receivers = users.selectExpr("user_id AS dst")
        hot_keys = self._hot_keys(self.arcs, "dst")
        return salted_join(self.arcs, receivers, "dst", hot_keys, ["src", "dst"])

    def send(
        self, values: DataFrame, *, to_self: bool = False, how: str = "inner"
    ) -> DataFrame:
        """Join each edge to the ``values`` of its source ``user_id``.

        ``to_self`` adds a zero-weight self-loop to each node. A step can then use ``own`` to get a
        node's values from its incoming edges, so it reads ``values`` only once. This lets many
        steps run as one query whose plan grows only linearly.
        """
        edges = self.arcs
        if to_self:
            self_loops = self.nodes.selectExpr(
                "user_id AS src", "user_id AS dst", "0L AS weight"
            )
            edges = edges.unionByName(self_loops)
        return self.attach(edges, values, "src", how)

    def attach(
        self, edges: DataFrame, values: DataFrame, endpoint: str, how: str = "inner"
    ) -> DataFrame:
        """Join edges to the ``values`` of the ``user_id`` at ``endpoint``, salting hub keys."""
        values = values.withColumnRenamed("user_id", endpoint)
        return salted_join(edges, values, endpoint, self.hubs, ["src", "dst"], how)

    def attach_by_label(self, users: DataFrame, values: DataFrame) -> DataFrame:
        """Left join users to ``values`` on ``label``, salting hot labels."""
        hot_keys = self._hot_keys(users, "label")
        return salted_join(users, values, "label", hot_keys, ["user_id"], "left")

    def final_labels(self, users: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
        """Add each user's final ``label`` after successive levels of graph contraction.

        A node missing from a level keeps its id. The later, smaller levels are joined first.
        """
        labels = users.selectExpr("user_id", "user_id AS label").where("false")
        for level in reversed(levels):
            next_labels = labels.selectExpr("user_id AS label", "label AS later")
            merged = self.attach_by_label(level, next_labels)
            labels = merged.selectExpr("user_id", "coalesce(later, label) AS label")
        labelled = users.join(labels, "user_id", "left")
        return labelled.withColumn("label", F.coalesce("label", "user_id"))

    def merged(self, labels: DataFrame, *, keep_loops: bool) -> Graph:
        """Return a graph with nodes that share a ``label`` contracted into one node of that id."""
        edges = self.arcs
        for endpoint in ("src", "dst"):
            edges = self.attach(
                edges, labels.withColumnRenamed("label", f"{endpoint}_label"), endpoint
            )
        edges = edges.selectExpr("src_label AS src", "dst_label AS dst", "weight")
        if not keep_loops:
            edges = edges.where("src <> dst")
        return self.derive(edges.groupBy("src", "dst").agg(*sum_columns("weight")))

    def derive(self, edges: DataFrame) -> Graph:
        """Create a graph from ``edges`` with the same settings as this one."""
        return Graph(edges, self._hub_degree)

    def discard(self) -> None:
        """Delete the materialized edges and nodes."""
        for snapshot in self._snapshots:
            snapshot.discard()


def own(column: str) -> Column:
    """Return an aggregate that reads ``column`` from the self-loop of ``send(to_self=True)``."""
    return F.expr(f"max(CASE WHEN src = dst THEN {column} END)")


def repeated(
    step: Callable[[DataFrame], DataFrame], n_steps: int
) -> Callable[[DataFrame], DataFrame]:
    """Chain ``n_steps`` calls of ``step`` into one query, which shuffles the edges only once."""

    def run_steps(state: DataFrame) -> DataFrame:
        for _ in range(n_steps):
            state = step(state)
        return state

    return run_steps
