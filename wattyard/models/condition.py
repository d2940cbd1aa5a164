"""Cluster packs into four condition groups by health, temperature and current while charging.

Uses k-means, initialized with a technician's heuristic: health above or below average, and current above
or below average. An iteration never increases the within-cluster variance, so the result is never worse
than the heuristic and does not depend on a random seed. Spark's DataFrame-based k-means does not accept
initial centroids, hence the custom loop; each iteration is one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions import payload, slots
from wattyard.operators.ingest import extract_slot_fields

NUM_CLUSTERS = 4
MEAN_COLUMNS = {"mean_soh": "soh", "mean_temp": "bms_temp", "mean_current": "bms_i"}
#: Clustering has converged when at most this fraction of packs would be reassigned.
_CONVERGENCE_TOLERANCE = 0.005


def build_pack_profiles(history: DataFrame) -> DataFrame:
    """Compute each valid pack's mean health, temperature and current over its complete charging messages."""
    inputs = {key: payload.number(key) for key in MEAN_COLUMNS.values()}
    return (
        extract_slot_fields(history, bms_id=payload.text("bms_id"), **inputs)
        .dropna(subset=list(inputs))
        .filter(slots.is_valid_pack() & slots.is_charging(F.col("bms_i")))
        .groupBy("bms_id")
        .agg(*(F.avg(key).alias(name) for name, key in MEAN_COLUMNS.items()))
    )


def _add_z_scores(profiles: DataFrame) -> DataFrame:
    """Add the fleet-wide z-score of each mean column as ``z_<name>``, or 0 if the column is constant."""
    stats = profiles.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in MEAN_COLUMNS)
    ).first()
    z_scores = {}
    for name, (mean, stddev) in zip(MEAN_COLUMNS, stats):
        # Means of a constant can differ by floating-point error, which scaling must not amplify into distances.
        has_variance = stddev is not None and stddev > 1e-12 * abs(mean)
        z_scores[f"z_{name}"] = (
            (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        )
    return profiles.withColumns(z_scores)


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's ``cluster``."""
    candidates = []
    for cluster, centroid in centroids.items():
        distance_sql = " + ".join(
            f"pow(z_{name} - double('{value}'), 2)"
            for name, value in zip(MEAN_COLUMNS, centroid)
        )
        candidates.append(f"struct({distance_sql} as distance, {cluster} as cluster)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def assign_clusters(profiles: DataFrame) -> DataFrame:
    """Add ``cluster`` to the output of :func:`build_pack_profiles`. The input is read once per iteration."""
    points = _add_z_scores(profiles)
    point = F.array(*(f"z_{name}" for name in MEAN_COLUMNS))
    centroid = F.array(*(F.avg(f"z_{name}") for name in MEAN_COLUMNS)).alias("centre")

    assignment = F.expr("2 * int(z_mean_soh > 0) + int(z_mean_current > 0)")
    centroids = dict(points.groupBy(assignment).agg(centroid).collect())
    reseeded = False
    while centroids:
        nearest = _nearest_centroid(centroids)
        cluster_stats = (
            points.withColumns({"nearest": nearest, "before": assignment})
            .groupBy("nearest.cluster")
            .agg(
                centroid,
                F.count("*").alias("packs"),
                F.expr("count_if(nearest.cluster != before) as moved"),
                F.max(F.struct("nearest.distance", point)).alias("farthest"),
            )
            .collect()
        )
        max_distance, farthest_point = max(row.farthest for row in cluster_stats)
        centroids = {row.cluster: row.centre for row in cluster_stats}
        # Reseed an empty cluster at the point farthest from its centroid, unless every point lies on a centroid.
        empty_clusters = (
            sorted(set(range(NUM_CLUSTERS)) - centroids.keys())
            if max_distance > 1e-12
            else []
        )
        converged = sum(
            row.moved for row in cluster_stats
        ) <= _CONVERGENCE_TOLERANCE * sum(row.packs for row in cluster_stats)
        if converged and not empty_clusters and not reseeded:
            break
        assignment = nearest["cluster"]
        reseeded = bool(empty_clusters)
        if empty_clusters:
            centroids[empty_clusters[0]] = farthest_point
    return points.select(*profiles.columns, assignment.alias("cluster"))


def summarise_clusters(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size and its centroid in the original units."""
    return assignments.groupBy("cluster").agg(
        F.count("*").alias("packs"), *(F.avg(name).alias(name) for name in MEAN_COLUMNS)
    )
