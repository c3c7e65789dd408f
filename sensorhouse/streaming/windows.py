"""Windowed streaming aggregations that emit each window once, when the watermark closes it.

Open windows exist only in the query's state store. The result reads them from there, so it is
complete whenever the stream stops, and the stream can still be resumed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sensorhouse.functions.columns import all_not_null
from sensorhouse.functions.readings import has_usual_shelf_life, landed_within
from sensorhouse.functions.times import from_instant, to_instant
from sensorhouse.sources.staging import resolve_output_folder
from sensorhouse.sources.tables import write_result
from sensorhouse.streaming.base import MAX_DELAY, FeedStream, watermark_delay


class FaultAlerts(FeedStream):
    """Appends to ``alerts`` each one-hour sliding window (by arrival time) with a high department fault rate."""

    FEWEST_ROWS = 20
    TOLERATED_PERCENT = 5
    SCHEMA = "department_name string, window_start timestamp_ntz, n_rows bigint, n_faulty bigint, fault_rate double"

    clock = "landed_at"

    def outputs(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        is_faulty = ~(
            all_not_null("sensor_serial", "product_name") & has_usual_shelf_life()
        )
        counts_df = (
            feed_df.filter(all_not_null("department_name"))
            .select(
                "department_name",
                to_instant("landed_at").alias("clock"),
                is_faulty.alias("is_faulty"),
            )
            .withWatermark("clock", watermark_delay(timedelta(0)))
            .groupBy("department_name", F.window("clock", "60 minutes", "15 minutes"))
            # State store fields are named after their aggregate functions, so two counts would be ambiguous.
            .agg(F.count("*"), F.sum(F.col("is_faulty").cast("long")))
        )
        return {"alerts": self.to_files(self._alerts(counts_df), "alerts")}

    def result(self) -> DataFrame:
        closed_df = self.from_files("alerts", self.SCHEMA)
        state_df = self.open_state("alerts")
        if state_df is None:
            return closed_df
        return closed_df.union(
            write_result(
                self._alerts(state_df.select("key.*", "value.*")),
                self.out_dir,
                "open_alerts",
            )
        )

    def _alerts(self, counts_df: DataFrame) -> DataFrame:
        n_rows = F.col("n_rows")
        n_faulty = F.col("n_faulty")
        return (
            counts_df.toDF("department_name", "window", "n_rows", "n_faulty")
            .filter(
                (n_rows >= self.FEWEST_ROWS)
                & (100 * n_faulty > self.TOLERATED_PERCENT * n_rows)
            )
            .select(
                "department_name",
                from_instant("window.start").alias("window_start"),
                n_rows,
                n_faulty,
                (n_faulty / n_rows).alias("fault_rate"),
            )
        )


def stream_fault_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when over 5% of a department's rows in a one-hour sliding window are incomplete or have a bad expiry."""
    return FaultAlerts(
        spark, resolve_output_folder(spark, "stream_fault_alerts", out_dir)
    ).replay(data_dir)


class SensorSessions(FeedStream):
    """Sessionizes each sensor's readings with a ten-minute inactivity gap and appends the results to ``sessions``."""

    SCHEMA = "sensor_serial string, first_at timestamp_ntz, last_at timestamp_ntz, n_readings bigint"

    # Merge sessions within each partition before the shuffle, so a high-volume sensor shuffles few rows.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    clock = "create_at"
    sorts_rows = True

    def outputs(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        sessions_df = (
            feed_df.filter(all_not_null("sensor_serial") & landed_within(MAX_DELAY))
            .select(
                "sensor_serial", "create_at", to_instant("create_at").alias("clock")
            )
            .withWatermark("clock", watermark_delay(MAX_DELAY))
            .groupBy("sensor_serial", F.session_window("clock", "10 minutes"))
            .agg(F.min("create_at"), F.max("create_at"), F.count("*"))
        )
        return {"sessions": self.to_files(self._sessions(sessions_df), "sessions")}

    def result(self) -> DataFrame:
        closed_df = self.from_files("sessions", self.SCHEMA)
        state_df = self.open_state("sessions")
        if state_df is None:
            return closed_df
        return closed_df.union(
            write_result(
                self._sessions(state_df.select("value.*")),
                self.out_dir,
                "open_sessions",
            )
        )

    def _sessions(self, windows_df: DataFrame) -> DataFrame:
        return windows_df.drop("session_window").toDF(
            "sensor_serial", "first_at", "last_at", "n_readings"
        )


def stream_sensor_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute activity sessions per sensor; a reading up to 72 hours late can still extend or merge earlier ones."""
    return SensorSessions(
        spark, resolve_output_folder(spark, "stream_sensor_sessions", out_dir)
    ).replay(data_dir)
