"""Repartitioning that clusters rows by sensor to improve shuffle compression.

A shuffle serializes every name in every row, and its compression window spans only a few hundred rows.
The feed interleaves all sensors, so compression gets worse as the number of sensors grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorhouse.operators.joins import choose_num_partitions


def cluster_within_partitions(rows: DataFrame, column: str) -> DataFrame:
    """Sort ``rows`` within each partition so that equal values of ``column`` are adjacent."""
    # The always-true filter on the partition id stops the optimizer from eliminating the sort.
    return rows.sortWithinPartitions(F.xxhash64(column)).filter(
        F.spark_partition_id() >= 0
    )


def gather_by_sensor(rows: DataFrame, period: str = "day") -> DataFrame:
    """Repartition by ``sensor_serial`` and ``period``, so a high-volume sensor is split across its periods.

    Aggregations and windows whose keys include both columns then need no further shuffle. The partition
    count is explicit because Spark would otherwise coalesce partitions based on their compressed size.
    """
    return cluster_within_partitions(rows, "sensor_serial").repartition(
        choose_num_partitions(rows), "sensor_serial", period
    )
