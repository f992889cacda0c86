"""Customer segments found from the data: k-means over the R, F and M scores.

Scores run from 1 to 5, so however many customers there are, they stand on at most 125
points. Spark counts the customers of each point; clustering the weighted points then
equals clustering all customers, and doesn't depend on their order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORES = ["R_score", "F_score", "M_score"]


def kmeans(points: np.ndarray, weights: np.ndarray, start: np.ndarray, clusters: int) -> np.ndarray:
    """Cluster of every point, from 0. ``start`` groups the points to begin with; every
    step lowers the squared distances or keeps them, so the result is never worse than
    the start, as long as that has no more than ``clusters`` groups."""
    wanted = min(clusters, len(points))
    groups, labels = np.unique(start, return_inverse=True)
    if len(groups) > wanted:  # begin with the largest groups
        largest = np.argsort(-np.bincount(labels, weights), kind="stable")[:wanted]
        centres = np.stack([np.average(points[labels == g], 0, weights[labels == g]) for g in largest])
        labels = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
    while True:
        _, labels = np.unique(labels, return_inverse=True)  # leaves out emptied clusters
        centres = np.stack([np.average(points[labels == g], 0, weights[labels == g]) for g in range(labels.max() + 1)])
        distance = ((points[:, None] - centres) ** 2).sum(2)
        own = distance[np.arange(len(points)), labels]
        if len(centres) < wanted:
            labels[(own * weights).argmax()] = len(centres)  # the costliest point founds a cluster
            continue
        nearest = np.where(distance.min(1) < own - 1e-9, distance.argmin(1), labels)
        if (nearest == labels).all():
            return labels
        labels = nearest


def cluster_scores(segments: DataFrame, clusters: int = 9) -> tuple[DataFrame, DataFrame]:
    """``(points, means)``: the cluster of every occurring combination of scores, and each
    cluster's mean scores and customers. Clusters count from 1, highest scores first.

    ``segments`` are scored purchasers; their named segments are the starting groups.
    """
    spark = segments.sparkSession
    found = segments.groupBy(*SCORES).agg(F.count("*").alias("customers"), F.min("segment").alias("segment"))
    rows = found.orderBy(*SCORES).collect()  # at most 125
    points = np.array([[r[c] for c in SCORES] for r in rows], float).reshape(-1, 3)
    weights = np.array([r["customers"] for r in rows], float)
    labels = kmeans(points, weights, np.array([r["segment"] for r in rows]), clusters) if rows else []
    means = [
        [*np.average(points[labels == g], 0, weights[labels == g]).tolist(), int(weights[labels == g].sum()), g]
        for g in sorted(set(labels))
    ]
    means.sort(key=lambda m: -sum(m[:3]))
    number = {m[-1]: i + 1 for i, m in enumerate(means)}
    ints = ", ".join(f"{c} int" for c in SCORES)
    table = [(*[r[c] for c in SCORES], number[g]) for r, g in zip(rows, labels)]
    return (
        spark.createDataFrame(table, f"{ints}, cluster int"),
        spark.createDataFrame(
            [(number[m[-1]], *m[:4]) for m in means],
            "cluster int, mean_R double, mean_F double, mean_M double, customers long",
        ),
    )


def with_clusters(segments: DataFrame, points: DataFrame) -> DataFrame:
    """Every purchaser with its scores and cluster."""
    return segments.join(F.broadcast(points), SCORES).select("customer_id", *SCORES, "cluster")
