"""Plans for analyzing the messaging contact graph."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidegauge.functions.clock import yesterday
from tidegauge.graph.communities import detect_communities
from tidegauge.graph.components import connected_components
from tidegauge.graph.cores import compute_core_numbers
from tidegauge.graph.distances import distance_to_nearest
from tidegauge.graph.influence import compute_pagerank
from tidegauge.graph.links import (
    Graph,
    build_contact_edges,
    build_message_edges,
    get_messenger_users,
    build_mutual_edges,
)
from tidegauge.graph.triangles import count_triangles
from tidegauge.plans.conversations import PAIRS_SQL
from tidegauge.plans.defaults import AS_OF
from tidegauge.sources.folder import load_events, load_messages

TRIANGLES_SQL = f"""
WITH links AS (SELECT user_a AS a, user_b AS b FROM ({PAIRS_SQL})), corners AS (
    SELECT unnest([x.a, x.b, y.b]) AS user_id
    FROM links x JOIN links y ON y.a = x.b JOIN links z ON z.a = x.a AND z.b = y.b
)
SELECT user_id, degree, coalesce(n, 0) AS triangles,
       triangles / nullif(degree * (degree - 1) / 2, 0) AS clustering
FROM (SELECT user_id, count(*) AS degree FROM links, unnest([a, b]) t(user_id) GROUP BY ALL)
LEFT JOIN (SELECT user_id, count(*) AS n FROM corners GROUP BY ALL) USING (user_id)
"""


def contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute triangles and clustering per user. Clustering is low for bulk senders and spammers."""
    return count_triangles(Graph(build_contact_edges(load_messages(spark, data_dir))))


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of two-way conversations."""
    messages_df = load_messages(spark, data_dir)
    return connected_components(
        Graph(build_mutual_edges(messages_df)), get_messenger_users(messages_df)
    )


def contact_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the directed graph, weighted by message counts."""
    return compute_pagerank(Graph(build_message_edges(load_messages(spark, data_dir))))


def contact_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's k-core number. The highest values mark the graph's dense core."""
    return compute_core_numbers(
        Graph(build_contact_edges(load_messages(spark, data_dir)))
    )


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect user communities in the graph of two-way conversations."""
    return detect_communities(Graph(build_mutual_edges(load_messages(spark, data_dir))))


def distance_to_feed_users(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the hop distance to the nearest of yesterday's feed users, for win-back campaigns."""
    events = load_events(spark, data_dir)
    feed_users_df = events.on_days([yesterday(as_of)]).feed
    return distance_to_nearest(
        Graph(build_mutual_edges(events.messages)), feed_users_df
    )
