"""Detection of the plant's shifts by clustering hourly sensor activity."""

from collections.abc import Callable, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.columns import all_not_null
from sensorhouse.model import FEED
from sensorhouse.sources.staging import resolve_output_folder, stage
from sensorhouse.sources.tables import read_table, create_small_df, write_result

MIN_READINGS = 30

# The hours of the early, late and night shifts.
NOMINAL_SHIFTS = (range(6, 14), range(14, 22), (22, 23, 0, 1, 2, 3, 4, 5))

Centroids = list[list[float]]


def build_hourly_profiles(feed: DataFrame) -> DataFrame:
    """Return the reading count, peak hour and 24 hourly ``shares`` of each serial with at least ``MIN_READINGS``."""
    by_hour = (
        feed.filter(all_not_null("sensor_serial", "create_at"))
        .groupBy("sensor_serial", F.hour("create_at").alias("hour"))
        .count()
        .groupBy("sensor_serial")
        .agg(
            F.sum("count").alias("n_readings"),
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "by_hour"
            ),
        )
        .filter(F.col("n_readings") >= MIN_READINGS)
    )
    counts = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), F.lit(0)),
    )
    return by_hour.withColumn("counts", counts).select(
        "sensor_serial",
        "n_readings",
        _index_of_extreme(F.array_max, F.col("counts")).alias("peak_hour"),
        F.transform("counts", lambda count: count / F.col("n_readings")).alias(
            "shares"
        ),
    )


def fit_centroids(profiles: DataFrame, seed: int = 0) -> Centroids:
    """Fit up to three centroids, using k-means only if it fits the profiles better than the nominal shifts."""
    nominal_centroids, nominal_cost, n_profiles = _compute_nominal_centroids(profiles)
    if n_profiles <= len(NOMINAL_SHIFTS):
        return nominal_centroids
    model = KMeans(k=len(NOMINAL_SHIFTS), seed=seed).fit(
        profiles.select(array_to_vector("shares").alias("features"))
    )
    if model.summary.trainingCost >= nominal_cost:
        return nominal_centroids
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    if not centroids:
        return F.lit(0)
    distances = [
        _array_sum(
            F.zip_with("shares", F.lit(list(centroid)), lambda x, c: (x - c) * (x - c))
        )
        for centroid in centroids
    ]
    return _index_of_extreme(F.array_min, F.array(*distances))


def cluster_sensor_shifts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group the sensors into at most three clusters by their hourly activity profiles.

    The centroids are saved; their low-activity hours are the off-peak windows for scheduling loads.
    """
    profiles = stage(build_hourly_profiles(read_table(spark, data_dir, FEED)))
    centroids = create_small_df(
        spark, "cluster int, shares array<double>", enumerate(fit_centroids(profiles))
    )
    out_dir = resolve_output_folder(spark, "cluster_sensor_shifts", out_dir)
    saved_centroids = write_result(centroids.coalesce(1), out_dir, "centres")
    cluster = nearest_centroid(
        [centroid.shares for centroid in sorted(saved_centroids.collect())]
    )
    return profiles.select(
        "sensor_serial", "n_readings", "peak_hour", cluster.alias("cluster")
    )


def _compute_nominal_centroids(profiles: DataFrame) -> tuple[Centroids, float, int]:
    """Return the mean profile per nominal shift, the within-cluster sum of squares and the sensor count."""
    shares = F.col("shares")
    dominant_shift = _index_of_extreme(
        F.array_max,
        F.array(*(sum(shares[hour] for hour in hours) for hours in NOMINAL_SHIFTS)),
    )
    shift_stats = sorted(
        profiles.groupBy(dominant_shift.alias("shift"))
        .agg(
            F.count("*").alias("size"),
            F.array(*(F.avg(shares[hour]) for hour in range(24))).alias("centre"),
            F.sum(_array_sum(F.transform(shares, lambda x: x * x))).alias("squares"),
        )
        .collect()
    )
    cost = sum(
        shift.squares - shift.size * sum(x * x for x in shift.centre)
        for shift in shift_stats
    )
    return (
        [shift.centre for shift in shift_stats],
        cost,
        sum(shift.size for shift in shift_stats),
    )


def _index_of_extreme(extreme_fn: Callable[[Column], Column], values: Column) -> Column:
    """Return the zero-based index of the array's first minimum or maximum, as selected by ``extreme_fn``."""
    return (F.array_position(values, extreme_fn(values)) - 1).cast("int")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
