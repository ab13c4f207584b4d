"""Clustering of budgets by their monthly plan phasing.

K-means is prone to poor local optima, and restarts over all budgets are expensive. A single distributed
run therefore over-clusters the budgets into several times more groups than requested, and the restarts
run on the driver over those groups' weighted centres, whose number is fixed.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.dates import MONTH_NUMBERS, in_year
from costloom.functions.numbers import is_finite
from costloom.functions.sql import all_not_null, join_expressions, to_named_columns
from costloom.layouts import BUDGET, PLAN_YEAR
from costloom.session import checkpoint

SHARE_COLUMNS = tuple(f"share_{month:02d}" for month in MONTH_NUMBERS)
GROUPS_PER_CLUSTER = 8
KMEANS_RESTARTS = 30


def build_phasing_profiles(expense: DataFrame, year: int = PLAN_YEAR) -> DataFrame:
    """Return each budget's `annual_plan` (the sum of its positive amounts) and each month's share of it."""
    shares = {
        name: f"sum(if(month(plan_month) = {month}, plan_amount, 0D)) / sum(plan_amount)"
        for month, name in enumerate(SHARE_COLUMNS, 1)
    }
    return (
        expense.filter(f"{all_not_null(BUDGET)} AND {in_year('plan_month', year)}")
        .filter(f"plan_amount > 0 AND {is_finite('plan_amount')}")
        .groupBy(*BUDGET)
        .agg(*to_named_columns(annual_plan="sum(plan_amount)", **shares))
    )


def assign_clusters(
    profiles: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Add a zero-based `cluster_no` to `profiles`. Fewer clusters result if there are too few distinct profiles."""
    profiles = checkpoint(profiles)
    if profiles.isEmpty():
        return profiles.selectExpr("*", "0 AS cluster_no")
    vectors = profiles.select(
        array_to_vector(F.array(*SHARE_COLUMNS)).alias("features")
    )
    # The default solver fails when there are fewer than k distinct profiles.
    model = KMeans(
        k=num_clusters * GROUPS_PER_CLUSTER, maxIter=3, seed=seed, solver="row"
    ).fit(vectors)
    points = np.array(model.clusterCenters())
    weights = np.array(model.summary.clusterSizes[: len(points)], dtype=float)

    rng = np.random.default_rng(seed)
    _, centres = min(
        (
            _weighted_kmeans(points, weights, num_clusters, rng)
            for _ in range(KMEANS_RESTARTS)
        ),
        key=lambda t: t[0],
    )
    distances = join_expressions(
        _squared_distance(f"array({join_expressions(f'{share}D' for share in centre)})")
        for centre in centres
    )
    return profiles.selectExpr("*", f"array({distances}) AS distances").selectExpr(
        "* EXCEPT (distances)",
        "int(array_position(distances, array_min(distances))) - 1 AS cluster_no",
    )


def compute_cluster_centres(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size (`budgets`) and `centre`, the mean of its members' twelve monthly shares."""
    centre = f"array({join_expressions(f'avg({share})' for share in SHARE_COLUMNS)})"
    return assignments.groupBy("cluster_no").agg(
        *to_named_columns(budgets="count(*)", centre=centre)
    )


def distances_to_centres(assignments: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each budget with its cluster and its squared distance from the cluster centre."""
    # Safe to broadcast: there is only one row per cluster.
    return assignments.join(F.broadcast(centres), "cluster_no").selectExpr(
        *BUDGET,
        "annual_plan",
        "cluster_no",
        f"{_squared_distance('centre')} AS squared_distance",
    )


def _squared_distance(centre: str) -> str:
    differences = f"zip_with(array({join_expressions(SHARE_COLUMNS)}), {centre}, (share, mean) -> share - mean)"
    return f"aggregate({differences}, 0D, (so_far, gap) -> so_far + gap * gap)"


def _weighted_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    num_clusters: int,
    rng: np.random.Generator,
    num_iterations: int = 10,
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm once with k-means++ initialisation and return the cost and centres."""
    points, weights = points[weights > 0], weights[weights > 0]

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres[None]) ** 2).sum(axis=2)

    centre_indices, sampling_weights = [], weights
    while len(centre_indices) < num_clusters and sampling_weights.sum() > 0:
        centre_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(points[centre_indices]).min(
            axis=1
        )
    centres = points[centre_indices]
    for _ in range(num_iterations):
        labels = squared_distances(centres).argmin(axis=1)
        cluster_masks = [labels == cluster for cluster in np.unique(labels)]
        centres = np.array(
            [
                np.average(points[mask], axis=0, weights=weights[mask])
                for mask in cluster_masks
            ]
        )
    return float(weights @ squared_distances(centres).min(axis=1)), centres
