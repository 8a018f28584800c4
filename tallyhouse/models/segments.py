"""K-means segmentation of stores by seasonal sales profile."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import mean
from tallyhouse.functions.rows import complex_literal, make_struct
from tallyhouse.plans.current import store_weeks
from tallyhouse.schemas import STORE_KEY
from tallyhouse.session import materialized

MONTHS = 12
NUM_SEGMENTS = 4
MAX_ITERATIONS = 1000
# K-means has converged when at most this fraction of stores would be reassigned.
CONVERGENCE_THRESHOLD = 0.01
DISTANCE_TOLERANCE = 1e-12

Centroids = dict[int, list[float]]


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


def build_seasonal_profiles(sales: DataFrame) -> DataFrame:
    """Return monthly-to-overall ratios of mean weekly sales per store with positive sales; missing months get 1."""
    monthly_means = [
        mean(F.when(F.month("dt") == month + 1, F.col("total_sales")))
        for month in range(MONTHS)
    ]
    store_means = (
        store_weeks(sales)
        .groupBy(*STORE_KEY)
        .agg(
            mean("total_sales").alias("overall"),
            F.array(*monthly_means).alias("monthly"),
        )
        .where(F.col("overall") > 0)
    )
    profile = F.transform(
        "monthly",
        lambda month_mean: F.coalesce(month_mean / F.col("overall"), F.lit(1.0)),
    )
    return store_means.select(*STORE_KEY, profile.alias("profile"))


def segment_stores(profiles: DataFrame, max_steps: int = MAX_ITERATIONS) -> DataFrame:
    """Cluster profiles into four segments with k-means, and return each store's segment and centroid distance.

    Segments are initialized from the quarter of each store's peak month. Iterations never increase the cost, so the
    result is deterministic and never worse than that baseline. Each iteration is one aggregation of four centroids.
    Raises :class:`ConvergenceError` if the segments don't converge within ``max_steps``.
    """
    profiles = materialized(profiles)
    peak_month = F.array_position("profile", F.array_max("profile")) - 1
    segment = F.floor(peak_month / (MONTHS // NUM_SEGMENTS)).cast("int")
    centroids, _ = _compute_centroids(profiles, segment, segment)
    for step in count() if centroids else ():
        if step == max_steps:
            raise ConvergenceError(
                f"the store segments haven't settled in {max_steps} steps"
            )
        seeds = _reseed_empty_segment(profiles, centroids)
        nearest_segment = F.array_min(_centroid_distances(seeds)).segment
        new_centroids, reassigned_fraction = _compute_centroids(
            profiles, nearest_segment, segment
        )
        if (
            reassigned_fraction <= CONVERGENCE_THRESHOLD
            and seeds == centroids
            and len(new_centroids) == len(centroids)
        ):
            break
        segment = nearest_segment
        centroids = new_centroids
    distance = _euclidean_distance(
        F.try_element_at(_centroids_literal(centroids), F.col("segment"))
    )
    return profiles.withColumn("segment", segment).select(
        *STORE_KEY, "segment", distance.alias("distance")
    )


def _compute_centroids(
    profiles: DataFrame, segment: Column, previous_segment: Column
) -> tuple[Centroids, float]:
    """Return the centroid of each segment and the fraction of stores that were reassigned."""
    segment_stats = (
        profiles.select(
            "profile", segment.alias("segment"), previous_segment.alias("previous")
        )
        .groupBy("segment")
        .agg(
            F.expr(
                f"array({', '.join(f'avg(profile[{month}])' for month in range(MONTHS))})"
            ).alias("centre"),
            F.count("*").alias("stores"),
            F.count_if(F.col("segment") != F.col("previous")).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in segment_stats) / max(
        1, sum(row.stores for row in segment_stats)
    )
    return {row.segment: row.centre for row in segment_stats}, reassigned_fraction


def _reseed_empty_segment(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed one empty segment with the profile farthest from its nearest centroid, unless all match a centroid."""
    empty_segments = [
        segment for segment in range(NUM_SEGMENTS) if segment not in centroids
    ]
    if not empty_segments:
        return centroids
    min_distance = F.array_min(_centroid_distances(centroids)).distance
    distance, profile = profiles.agg(F.max(F.struct(min_distance, "profile"))).first()[
        0
    ]
    return (
        {**centroids, empty_segments[0]: profile}
        if distance > DISTANCE_TOLERANCE
        else centroids
    )


def _centroids_literal(centroids: Centroids) -> Column:
    return complex_literal(centroids, "map<string,array<double>>").cast(
        "map<int,array<double>>"
    )


def _centroid_distances(centroids: Centroids) -> Column:
    return F.transform(
        F.map_entries(_centroids_literal(centroids)),
        lambda entry: make_struct(
            distance=_euclidean_distance(entry.value), segment=entry.key
        ),
    )


def _euclidean_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
