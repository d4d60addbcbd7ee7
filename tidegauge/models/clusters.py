"""User segmentation using k-means on log-transformed activity volumes."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.operators.users import VOLUME_COLUMNS, compute_user_volumes
from tidegauge.scratch import Snapshot, stored
from tidegauge.sources.events import Events

_TOLERANCE = 0.01


def cluster_users(events: Events, k: int = 5) -> DataFrame:
    """Return each user's lifetime volumes with a ``cluster`` id from 0 to ``k - 1``.

    Many users have identical volumes, so the model is fitted on distinct points weighted by user
    count. All ``k`` clusters are non-empty if there are at least ``k`` distinct points.
    """
    users = stored(compute_user_volumes(events).select("user_id", *VOLUME_COLUMNS))
    points = Snapshot(
        users.groupBy(*VOLUME_COLUMNS).agg(F.count("*").alias("users")), n=F.count("*")
    )
    try:
        if points.stats["n"] < 2:
            return users.withColumn("cluster", F.lit(0))
        centres = fill_empty_clusters(
            points.rows, _fit_centres(points.rows, min(k, points.stats["n"]))
        )
    finally:
        points.discard()
    return users.withColumn("cluster", _find_nearest_centre(centres)["cluster"])


def fill_empty_clusters(
    points: DataFrame, centres: list[list[float]]
) -> list[list[float]]:
    """Reseed any clusters that the fit left empty and return the updated centres.

    An empty cluster's centre moves to the point farthest from its nearest centre, then Lloyd's
    algorithm resumes. Every move and iteration lowers the cost, so the loop terminates.
    """
    centres, has_moved = list(centres), False
    mean = F.array(
        *(F.sum(F.log1p(x) * F.col("users")) / F.sum("users") for x in VOLUME_COLUMNS)
    )
    while True:
        nearest = _find_nearest_centre(centres)
        farthest = F.max(F.struct(nearest["distance"], _log_volume_features()))
        cluster_stats = sorted(
            points.groupBy(nearest["cluster"]).agg(mean, farthest).collect()
        )
        assigned_ids, means, outliers = zip(*cluster_stats)
        if empty_ids := set(range(len(centres))).difference(assigned_ids):
            centres[min(empty_ids)], has_moved = max(outliers)[1], True
        elif has_moved and not np.allclose(means, centres, rtol=0, atol=_TOLERANCE):
            centres = list(means)
        else:
            return centres


def _log_volume_features() -> Column:
    return F.array(*map(F.log1p, VOLUME_COLUMNS))


def _find_nearest_centre(centres: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and its ``cluster`` id."""

    def build_distance_sql(cluster: int, centre: list[float]) -> str:
        squares = (
            f"pow(log1p({name}) - {coord!r}D, 2)"
            for name, coord in zip(VOLUME_COLUMNS, centre)
        )
        return f"struct({' + '.join(squares)} AS distance, {cluster} AS cluster)"

    return F.expr(
        f"least({', '.join(build_distance_sql(*pair) for pair in enumerate(centres))})"
    )


def _fit_centres(points: DataFrame, k: int) -> list[list[float]]:
    kmeans = KMeans(k=k, seed=0, weightCol="users", maxIter=100, tol=_TOLERANCE)
    model = kmeans.fit(
        points.withColumn("features", array_to_vector(_log_volume_features()))
    )
    centres = [centre.tolist() for centre in model.clusterCenters()]
    # KMeans may return fewer than ``k`` centres. Pad with duplicates, which are reseeded later.
    return centres + centres[:1] * (k - len(centres))
