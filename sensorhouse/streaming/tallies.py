"""Streams that maintain a table of running aggregates.

Rows are counted no matter how late they arrive, so these streams have no watermark. Their state is
one small row per key, and each micro-batch is partially aggregated before the shuffle.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sensorhouse.functions.columns import holds, all_not_null
from sensorhouse.functions.readings import is_plausible_time
from sensorhouse.functions.times import HOUR, floor_time
from sensorhouse.model import LONG, TEXT, TIME, Table, build_schema
from sensorhouse.operators.dimensions import unpivot_feed_names, read_dimension_names
from sensorhouse.sources.staging import resolve_output_folder, short_lived_stages, stage
from sensorhouse.sources.tables import ParquetTable, collect_distinct_days, read_table
from sensorhouse.streaming.base import FeedStream
from sensorhouse.streaming.upserts import UpsertTable


class HourlyCounts(FeedStream):
    """Maintains ``hourly_counts``: on-time and late row counts per department and event-time hour.

    The number of hours is unbounded, so they are not kept in streaming state. Each micro-batch is merged
    into the affected day partitions and labeled with its batch ID, so a replayed batch is skipped.
    """

    GRACE = HOUR
    TABLE = Table(
        "hourly_counts",
        build_schema(
            department_name=TEXT,
            window_start=TIME,
            n_on_time=LONG,
            n_late=LONG,
            first_expire=TIME,
        ),
        day_column="window_start",
    )

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.counts = ParquetTable(spark, out_dir, self.TABLE)

    def outputs(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "counts": feed_df.filter(
                all_not_null("create_at")
            ).writeStream.foreachBatch(self._add_batch)
        }

    def result(self) -> DataFrame:
        return self.counts.read()

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if self.counts.has_written(label) or not (
            days := collect_distinct_days(batch_df, "create_at")
        ):
            return
        is_late = F.col("landed_at") > F.col("window_start") + F.lit(HOUR + self.GRACE)
        increments_df = batch_df.withColumn(
            "window_start", floor_time("create_at", HOUR)
        ).withColumns(
            {
                "n_on_time": holds(~is_late).cast("long"),
                "n_late": holds(is_late).cast("long"),
                "first_expire": F.when(~is_late, F.col("product_expire")),
            }
        )
        totals_df = (
            increments_df.select(*self.TABLE.columns)
            .union(self.counts.read(days))
            .groupBy("department_name", "window_start")
            .agg(
                *(F.sum(c).alias(c) for c in ("n_on_time", "n_late")),
                F.min("first_expire").alias("first_expire"),
            )
        )
        self.counts.replace(totals_df, days, label=label)


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts per department; rows arriving over an hour after the window ends count as late."""
    return HourlyCounts(
        spark, resolve_output_folder(spark, "stream_hourly_counts", out_dir)
    ).replay(data_dir)


class SensorStatus(FeedStream):
    """Maintains ``sensor_status``: the latest reading per serial. Late, older readings never overwrite it."""

    sorts_rows = True

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        schema = """sensor_serial string, last_at timestamp_ntz, department_name string, product_name string,
            product_expire timestamp_ntz, first_at timestamp_ntz, n_readings bigint"""
        self.status = UpsertTable(
            spark, out_dir, "sensor_status", schema, ["sensor_serial"]
        )

    def outputs(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        recency_key = F.struct(
            F.col("create_at").alias("last_at"),
            "landed_at",
            "product_name",
            "product_expire",
            "department_name",
        )
        status_df = (
            feed_df.filter(all_not_null("sensor_serial") & is_plausible_time())
            .groupBy("sensor_serial")
            .agg(
                F.max(recency_key).alias("latest"),
                F.min("create_at").alias("first_at"),
                F.count("*").alias("n_readings"),
            )
            .select("sensor_serial", "latest.*", "first_at", "n_readings")
        )
        return {"status": self.status.follow(status_df)}

    def result(self) -> DataFrame:
        return self.status.read()


def stream_sensor_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each sensor's latest reading, first reading time and reading count, ignoring future-dated readings."""
    return SensorStatus(
        spark, resolve_output_folder(spark, "stream_sensor_status", out_dir)
    ).replay(data_dir)


class UnknownNames(FeedStream):
    """Maintains ``unknown_names``: feed names missing from the dimension tables in ``warehouse_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, warehouse_dir: str):
        super().__init__(spark, out_dir)
        self.warehouse_dir = warehouse_dir
        schema = """table_name string, name string,
            first_landed_at timestamp_ntz, last_landed_at timestamp_ntz, n_rows bigint"""
        self.unknown = UpsertTable(
            spark, out_dir, "unknown_names", schema, ["table_name", "name"]
        )

    def outputs(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        # Aggregate to one row per name before the join, so hot keys cannot skew it.
        names_df = (
            feed_df.select(unpivot_feed_names(), "landed_at")
            .filter(all_not_null("name"))
            .groupBy(*self.unknown.key)
            .agg(
                F.min("landed_at").alias("first_landed_at"),
                F.max("landed_at").alias("last_landed_at"),
                F.count("*").alias("n_rows"),
            )
        )
        return {
            "names": names_df.writeStream.outputMode("update").foreachBatch(
                self._keep_unknown
            )
        }

    def result(self) -> DataFrame:
        return self.unknown.read()

    def _keep_unknown(self, names_df: DataFrame, batch_id: int) -> None:
        known_df = read_dimension_names(
            partial(read_table, self.spark, self.warehouse_dir)
        )
        self.unknown.upsert(names_df.join(known_df, self.unknown.key, "left_anti"))


def stream_unknown_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the feed for departments, sensors and products that are not yet in the warehouse."""
    return UnknownNames(
        spark, resolve_output_folder(spark, "stream_unknown_names", out_dir), data_dir
    ).replay(data_dir)


class DepartmentConflicts(FeedStream):
    """Maintains ``conflicts``: serials seen in multiple departments, recorded as soon as a batch reveals them."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        key = ["sensor_serial", "other_department"]
        schema_template = "sensor_serial string, other_department string, {} alert_at timestamp_ntz, n_rows bigint"
        self.pairs = UpsertTable(
            spark, out_dir, "pairs", schema_template.format(""), key
        )
        self.conflicts = UpsertTable(
            spark,
            out_dir,
            "conflicts",
            schema_template.format("first_department string,"),
            key,
        )

    def outputs(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        pairs_df = (
            feed_df.filter(all_not_null("sensor_serial", "department_name"))
            .groupBy(
                "sensor_serial", F.col("department_name").alias("other_department")
            )
            .agg(F.min("landed_at").alias("alert_at"), F.count("*").alias("n_rows"))
        )
        return {
            "pairs": pairs_df.writeStream.outputMode("update").foreachBatch(
                self._find_conflicts
            )
        }

    def result(self) -> DataFrame:
        return self.conflicts.read().filter(
            F.col("other_department") != F.col("first_department")
        )

    def _find_conflicts(self, pairs_df: DataFrame, batch_id: int) -> None:
        """Recheck all pairs for the batch's serials, so an out-of-order row can correct the first department."""
        # A serial has at most one row per department.
        serial_window = Window.partitionBy("sensor_serial")
        first_department = F.min(F.struct("alert_at", "other_department")).over(
            serial_window
        )["other_department"]
        with short_lived_stages():
            changed_df = stage(pairs_df)
            self.pairs.upsert(changed_df)
            candidates_df = (
                self.pairs.read()
                .join(changed_df, "sensor_serial", "left_semi")
                .withColumns(
                    {
                        "first_department": first_department,
                        "n_departments": F.count("*").over(serial_window),
                    }
                )
            )
            self.conflicts.upsert(candidates_df.filter(F.col("n_departments") > 1))


def stream_department_conflicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when a serial appears in a second department, which would violate the sensor table's unique constraint."""
    return DepartmentConflicts(
        spark, resolve_output_folder(spark, "stream_department_conflicts", out_dir)
    ).replay(data_dir)
