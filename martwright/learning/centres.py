"""K-means clustering and nearest-centroid assignment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroid = Sequence[float]

# Convergence tolerance: stop once the relative decrease in cost is below this for every restart.
MIN_IMPROVEMENT = 1e-3


def nearest_centroid(
    point: Sequence[Column | str], centroids: Sequence[Centroid]
) -> Column:
    """Return a struct with the `squared_distance` and 1-based `number` of the nearest centroid.

    Ties resolve to the first centroid.
    """
    coordinates = F.array(*point)

    def build_candidate(centroid: Column, index: Column) -> Column:
        deltas = [coordinates[axis] - centroid[axis] for axis in range(len(point))]
        squared_distance = sum(delta * delta for delta in deltas)
        return F.struct(
            squared_distance.alias("squared_distance"), (index + 1).alias("number")
        )

    return F.array_min(
        F.transform(F.lit([list(centroid) for centroid in centroids]), build_candidate)
    )


def fit_k_means(points_df: DataFrame, k: int, starts: int) -> list[Centroid]:
    """Fit up to `k` centroids to rows of coordinates; return the lowest-cost of `starts` restarts.

    Each iteration runs one aggregation for all restarts. Sampling uses hashes of the points and
    sums are exact, so the result does not depend on partitioning.
    """
    centroid_sets, costs = (
        _init_centroids(points_df, k, starts),
        [float("inf")] * starts,
    )
    while True:
        nearest = F.array(
            *(
                nearest_centroid(points_df.columns, centroids)
                for centroids in centroid_sets
            )
        )
        assignments_df = points_df.select(
            "*", F.posexplode(nearest).alias("start", "nearest")
        )
        sums = [
            _exact_sum(name)
            for name in ("nearest.squared_distance", *points_df.columns)
        ]
        previous_costs, costs = costs, [0.0] * starts
        for row in (
            assignments_df.groupBy("start", "nearest.number")
            .agg(F.count("*"), *sums)
            .collect()
        ):
            restart, cluster_number, cluster_size, cost, *coordinate_sums = row
            centroid_sets[restart][cluster_number - 1] = [
                float(total / cluster_size) for total in coordinate_sums
            ]
            costs[restart] = round(costs[restart] + float(cost), 6)
        if all(
            current >= previous * (1 - MIN_IMPROVEMENT)
            for current, previous in zip(costs, previous_costs)
        ):
            return centroid_sets[costs.index(min(costs))]


def _init_centroids(points_df: DataFrame, k: int, starts: int) -> list[list[Centroid]]:
    """Initialize with k-means++, weighting points by squared distance to the nearest centroid."""
    centroid_sets: list[list[Centroid]] = [[] for _ in range(starts)]
    point = F.array(*points_df.columns)

    def sample_centroid(restart: int, centroids: list[Centroid]) -> Column:
        weight = (
            nearest_centroid(points_df.columns, centroids)["squared_distance"]
            if centroids
            else 1.0
        )
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(point, F.lit(restart), F.lit(len(centroids))), 12
        )
        return F.max(F.struct(weight / -F.log((hash_bits + 0.5) / 2**52), point))

    for _ in range(k):
        samples = points_df.agg(
            *map(sample_centroid, range(starts), centroid_sets)
        ).first()
        for centroids, (priority, centroid) in zip(centroid_sets, samples, strict=True):
            centroids += [centroid] if priority > 0 else []
    return centroid_sets


def _exact_sum(column: str) -> Column:
    return F.sum(F.col(column).cast("decimal(28, 6)"))
