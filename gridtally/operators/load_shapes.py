"""Average daily load shapes per meter, and k-means clustering of those shapes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    array_size,
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    sort_array,
    struct,
    transform,
    zip_with,
)

from gridtally.functions.literals import nested_literal
from gridtally.functions.local_time import clock_hour
from gridtally.operators.huber import dot
from gridtally.session import checkpoint
from gridtally.vocabulary import PORTFOLIO_SEGMENT_KEY

HOURS_PER_DAY = 24

# Tolerance within which squared distances are treated as equal.
_EPSILON = 1e-12

Centroids = list[list[float] | None]


def compute_daily_shapes(meters_df: DataFrame) -> DataFrame:
    """Compute each clock hour's fraction of the average day (`shares`) and the `peak_hour`.

    Meters are dropped unless they have all 24 hours and a positive total.
    """
    hourly_means = sort_array(collect_list(struct("clock_hour", "mean")))["mean"]
    rounded_shares = transform("shares", lambda share: F.round(share, 9))
    return (
        meters_df.groupBy(*PORTFOLIO_SEGMENT_KEY, clock_hour().alias("clock_hour"))
        .agg(avg("value").alias("mean"))
        .groupBy(*PORTFOLIO_SEGMENT_KEY)
        .agg(hourly_means.alias("means"), F.sum("mean").alias("total"))
        .filter((array_size("means") == HOURS_PER_DAY) & (col("total") > 0))
        .withColumn("shares", transform("means", lambda mean: mean / col("total")))
        .withColumn(
            "peak_hour",
            array_position(rounded_shares, array_max(rounded_shares)).cast("int") - 1,
        )
        .select(*PORTFOLIO_SEGMENT_KEY, "peak_hour", "shares")
    )


def cluster_shapes(
    shapes_df: DataFrame, num_clusters: int = 6, tolerance: float = 0.001
) -> DataFrame:
    """Add each shape's `cluster`, its centroid (`mean_shares`) and the squared `distance` to it.

    Lloyd's algorithm is initialized by grouping on peak hour and can only improve on that grouping.
    Spark ML's k-means does not support this initialization. Iteration stops when the fraction of
    shapes closer to another centroid than their own is at most `tolerance`. Each iteration is a
    single aggregation that collects one row per cluster.
    """
    shapes_df = checkpoint(shapes_df)
    mean_shape = expr(
        f"array({', '.join(f'avg(shares[{hour}])' for hour in range(HOURS_PER_DAY))})"
    )

    def collect_cluster_stats(
        assignment: Column, *agg_exprs: Column
    ) -> tuple[Centroids, list]:
        grouped = shapes_df.groupBy(assignment.alias("cluster"))
        stats = grouped.agg(mean_shape.alias("mean"), *agg_exprs).collect()
        mean_by_cluster = {row.cluster: row.mean for row in stats}
        return [mean_by_cluster.get(label) for label in range(num_clusters)], stats

    assignment = (col("peak_hour") * num_clusters / HOURS_PER_DAY).cast("int")
    means, stats = collect_cluster_stats(assignment)
    centroids = means
    while stats:
        distances = _squared_distances(centroids)
        min_distance = array_min(distances)
        nearest_cluster = array_position(distances, min_distance).cast("int") - 1
        next_means, stats = collect_cluster_stats(
            nearest_cluster,
            count("*").alias("size"),
            count_if(get(distances, assignment) - min_distance > _EPSILON).alias(
                "moved"
            ),
            F.max(struct(min_distance.alias("distance"), "shares")).alias("farthest"),
        )
        next_centroids = _reseed_empty_cluster(
            next_means, max(row.farthest for row in stats)
        )
        converged = sum(row.moved for row in stats) <= tolerance * sum(
            row.size for row in stats
        )
        if converged and centroids is means and next_centroids is next_means:
            break
        assignment, means, centroids = nearest_cluster, next_means, next_centroids

    return shapes_df.withColumn("cluster", assignment).withColumns(
        {
            "mean_shares": get(_centroids_literal(means), "cluster"),
            "distance": get(_squared_distances(means), "cluster"),
        }
    )


def _centroids_literal(centroids: Centroids) -> Column:
    return nested_literal(centroids, "array<array<double>>")


def _squared_distances(centroids: Centroids) -> Column:
    """Return the squared distance to each centroid, or null for a cluster without one."""

    def squared_distance(centroid: Column) -> Column:
        diff = zip_with("shares", centroid, lambda share, mean: share - mean)
        return dot(diff, diff)

    return transform(_centroids_literal(centroids), squared_distance)


def _reseed_empty_cluster(means: Centroids, farthest_shape) -> Centroids:
    """Reseed one empty cluster with the farthest shape, or return the same `means` object."""
    if None not in means or farthest_shape.distance <= _EPSILON:
        return means
    empty_index = means.index(None)
    return [*means[:empty_index], farthest_shape.shares, *means[empty_index + 1 :]]
