"""K-means clustering of editions' sales curves over their first selling years."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstally.models.history import (
    aggregate_edition_years,
    unit_histories,
    units_in_year_sql,
)
from presstally.storage import materialize

CURVE_YEARS = 4
SHARE_COLUMNS = [f"share_{offset}" for offset in range(CURVE_YEARS)]
# K-means stops when an iteration reduces inertia by less than this fraction.
TOLERANCE = 1e-3
MAX_ITERATIONS = 100
# Decimal sums are independent of row order, which keeps the clustering deterministic.
_EXACT_DECIMAL_TYPE = "decimal(38,28)"


class _Cluster(NamedTuple):
    size: int
    mean: np.ndarray
    variance: np.ndarray

    @property
    def spread(self) -> float:
        return self.size * self.variance.sum()


def sales_curves(print_sales: DataFrame, last_complete_year: int) -> DataFrame:
    """Compute each ISBN's yearly unit shares over its first four selling years, if complete."""
    first_year_sql = (
        "array_min(map_keys(map_filter(history, (year, units) -> units > 0)))"
    )
    units_sql = [
        units_in_year_sql(f"first_year + {offset}") for offset in range(CURVE_YEARS)
    ]
    return (
        unit_histories(aggregate_edition_years(print_sales))
        .withColumn("first_year", F.expr(first_year_sql))
        .filter(F.col("first_year") <= last_complete_year - CURVE_YEARS + 1)
        .withColumn("units", F.expr(" + ".join(units_sql)))
        .selectExpr(
            "isbn_13",
            *[
                f"{sql} / units AS {name}"
                for sql, name in zip(units_sql, SHARE_COLUMNS)
            ],
        )
    )


def cluster_sales_curves(curves: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a k-means `cluster` to the output of `sales_curves`. Cluster 0 decays fastest.

    Each iteration is one distributed aggregation over the exact shares. Initialization is
    deterministic: starting from one cluster, the cluster with the highest inertia is split along
    its highest-variance dimension until there are `num_clusters`. Fewer clusters are used if there
    are not enough distinct curves.
    """
    curves = materialize(curves)
    centroids = [np.zeros(CURVE_YEARS)]
    inertia = np.inf
    for _ in range(MAX_ITERATIONS):
        clusters = sorted(
            _compute_cluster_stats(curves, centroids),
            key=lambda cluster: cluster.spread,
        )
        prev_inertia = inertia
        inertia = sum(cluster.spread for cluster in clusters)
        if len(clusters) < num_clusters and inertia > 0:
            centroids = [
                *(cluster.mean for cluster in clusters[:-1]),
                *_split_cluster(clusters[-1]),
            ]
            inertia = np.inf
        elif not clusters or inertia >= prev_inertia * (1 - TOLERANCE):
            break
        else:
            centroids = [cluster.mean for cluster in clusters]
        centroids.sort(key=tuple, reverse=True)
    return curves.withColumn("cluster", _nearest_centroid(centroids))


def _split_cluster(cluster: _Cluster) -> list[np.ndarray]:
    split_dim = cluster.variance.argmax()
    offset = np.sqrt(cluster.variance[split_dim]) / 2 * np.eye(CURVE_YEARS)[split_dim]
    return [cluster.mean - offset, cluster.mean + offset]


def _compute_cluster_stats(
    curves: DataFrame, centroids: list[np.ndarray]
) -> list[_Cluster]:
    """Assign curves to their nearest centroid and return statistics for each non-empty cluster."""
    offset_exprs = [
        f"{name} - array({', '.join(f'{coord}D' for coord in coords)})[cluster] AS {name}"
        for name, coords in zip(SHARE_COLUMNS, np.transpose(centroids))
    ]

    def aggregate_shares(template: str) -> Column:
        return F.expr(
            f"array({', '.join(template.format(name) for name in SHARE_COLUMNS)})"
        )

    # Aggregate offsets from the centroid to preserve precision when curves are nearly identical.
    rows = (
        curves.withColumn("cluster", _nearest_centroid(centroids))
        .selectExpr("cluster", *offset_exprs)
        .groupBy("cluster")
        .agg(
            F.count("*"),
            aggregate_shares(f"double(sum(CAST({{0}} AS {_EXACT_DECIMAL_TYPE})))"),
            aggregate_shares(
                f"double(sum(CAST({{0}} * {{0}} AS {_EXACT_DECIMAL_TYPE})))"
            ),
            aggregate_shares("min({0}) < max({0})"),
        )
        .collect()
    )
    clusters = []
    for cluster_id, size, sums, sum_squares, has_variance in sorted(rows):
        mean_offset = np.array(sums) / size
        variance = (
            np.maximum(np.array(sum_squares) / size - mean_offset**2, 1e-28)
            * has_variance
        )
        clusters.append(_Cluster(size, centroids[cluster_id] + mean_offset, variance))
    return clusters


def _nearest_centroid(centroids: list[np.ndarray]) -> Column:
    def squared_distance(centroid: np.ndarray) -> Column:
        return F.expr(
            " + ".join(
                f"pow({name} - {coord}D, 2)"
                for name, coord in zip(SHARE_COLUMNS, centroid)
            )
        )

    distances = F.array(*map(squared_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
