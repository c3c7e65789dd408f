"""Base class and helpers for starting, resuming and replaying streaming jobs."""

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager, nullcontext
from datetime import timedelta
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sensorhouse.functions.times import HOUR, moment
from sensorhouse.model import FEED
from sensorhouse.operators.joins import estimate_size_bytes
from sensorhouse.session import is_local, temporary_settings
from sensorhouse.sources.feed import stream_feed
from sensorhouse.sources.folders import Folder
from sensorhouse.sources.tables import (
    get_parquet_options,
    read_table,
    small_splits,
    unsorted_writes,
    create_writer,
)
from sensorhouse.streaming.watch import BEHIND_WATERMARK, WatermarkListener

# Maximum delay between a reading's event time and its arrival. Watermarks add a margin so that
# readings exactly at the limit, or in files listed out of order, are not dropped as late.
MAX_DELAY = 72 * HOUR
WATERMARK_MARGIN = HOUR

MIN_REPLAY_BATCHES = 3
BYTES_PER_REPLAY_BATCH = 256 * 2**30

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Keep state on disk rather than on the heap, and checkpoint only the changelog for each micro-batch.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.join.stateFormatVersion": "3",
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


class OutOfOrderError(RuntimeError):
    """Raised when files are processed so far out of arrival order that their rows fall behind the watermark."""


class FeedStream(ABC):
    """A streaming job whose outputs and checkpoints are stored in ``out_dir`` and must be kept together."""

    settings: dict[str, str] = {}

    # The feed's event-time column, if the job uses a watermark.
    clock: str | None = None

    # Whether each task sorts its entire input. If so, a backlog is read in splits that fit in memory.
    sorts_rows = False

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir
        self._watch: WatermarkListener | None = None

    @abstractmethod
    def outputs(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's configured stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far."""

    def start(
        self,
        landing_dir: str,
        every: timedelta | None = None,
        max_bytes: int | None = None,
    ) -> list[StreamingQuery]:
        """Start or resume the queries with the trigger interval ``every``, or with ``availableNow`` if unset.

        ``max_bytes`` limits the micro-batch size for a backlog, which is read oldest files first. Rows
        behind the watermark are logged as an error and written to the ``behind_watermark`` table.
        """
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )
        with temporary_settings(self.spark, self._default_settings()):
            writers = self.outputs(stream_feed(self.spark, landing_dir, max_bytes))
            checkpoint_dirs = {
                f"{name}_{uuid4().hex}": self._progress(name).path for name in writers
            }
            if self.clock:
                self._stop_watching()
                self._watch = WatermarkListener(
                    self.spark, self.out_dir, self.clock, checkpoint_dirs
                )
                self.spark.streams.addListener(self._watch)
            return [
                writer.queryName(name)
                .option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
                for writer, (name, checkpoint_dir) in zip(
                    writers.values(), checkpoint_dirs.items(), strict=True
                )
            ]

    def catch_up(self, landing_dir: str, max_bytes: int | None = None) -> None:
        """Process all new files since the last run, then stop. Raise if any micro-batch dropped late rows."""
        with self._splits():
            queries = self.start(landing_dir, max_bytes=max_bytes)
            listener = self._watch
            try:
                for query in queries:
                    query.awaitTermination()
                if listener:
                    listener.await_last_batches(queries)
            finally:
                for query in queries:
                    query.stop()
                self._stop_watching()
        if listener and listener.n_dropped:
            late_rows_path = f"{self.out_dir}/{BEHIND_WATERMARK.name}"
            raise OutOfOrderError(
                f"{listener.n_dropped} rows came behind the watermark; they are in {late_rows_path}"
            )

    def replay(self, data_dir: str, waves: int | None = None) -> DataFrame:
        """Backfill from the feed table in ``data_dir`` and return the result.

        The feed is split into ``waves`` equal-sized batches and replayed in arrival order. The stream stops
        after each batch and resumes from its checkpoint. An interrupted replay resumes the same way.
        """
        pending_dir, landing_dir = (
            Folder(self.spark, f"{self.out_dir}/replay/{name}")
            for name in ("waiting", "landed")
        )
        if not pending_dir.exists():
            staging_dir = Folder(self.spark, f"{pending_dir.path}-{uuid4().hex}")
            with self._splits():
                _write_replay_batches(
                    read_table(self.spark, data_dir, FEED), staging_dir.path, waves
                )
            staging_dir.move_to(pending_dir)
        if landing_dir.create().names():
            self.catch_up(landing_dir.path)
        for index in sorted(
            int(name.removeprefix("wave="))
            for name in pending_dir.names()
            if name.startswith("wave=")
        ):
            pending_dir.child(f"wave={index}").move_to(landing_dir.child(str(index)))
            self.catch_up(landing_dir.path)
        return self.result()

    def to_files(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Create a Parquet sink that appends to ``name``. Spark's metadata log gives readers exactly-once output."""
        return df.writeStream.format("parquet").options(
            path=f"{self.out_dir}/{name}", **get_parquet_options(df)
        )

    def from_files(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            Folder(self.spark, f"{self.out_dir}/{name}").create().path
        )

    def open_state(self, name: str) -> DataFrame | None:
        """Read the ``key`` and ``value`` of state not yet evicted by the watermark, if the query has run."""
        checkpoint_dir = self._progress(name)
        if not any(
            file_name.isdigit() for file_name in checkpoint_dir.child("commits").names()
        ):
            return None
        return self.spark.read.format("statestore").load(checkpoint_dir.path)

    def _splits(self) -> AbstractContextManager:
        return small_splits(self.spark) if self.sorts_rows else nullcontext()

    def _stop_watching(self) -> None:
        if self._watch:
            self.spark.streams.removeListener(self._watch)
            self._watch = None

    def _default_settings(self) -> dict[str, str]:
        """Return the job's default Spark settings, excluding any already set on the session."""
        session_conf = self.spark.conf.getAll
        defaults = dict(self.settings)
        if f"{_STATE_STORE_PREFIX}.providerClass" not in session_conf:
            defaults |= _ROCKSDB_SETTINGS
        if is_local(self.spark):
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        return {
            key: value for key, value in defaults.items() if key not in session_conf
        }

    def _progress(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.out_dir}/progress/{name}")


def watermark_delay(delay: timedelta) -> str:
    return f"{int((delay + WATERMARK_MARGIN).total_seconds())} seconds"


def _write_replay_batches(
    feed_df: DataFrame, path: str, num_batches: int | None
) -> None:
    num_batches = num_batches or max(
        MIN_REPLAY_BATCHES, ceil(estimate_size_bytes(feed_df) / BYTES_PER_REPLAY_BATCH)
    )
    quantiles = F.percentile_approx(
        "landed_at", [i / num_batches for i in range(num_batches)], 100 * num_batches
    )
    start_times = feed_df.select(quantiles).first()[0] or []
    batch_index = F.size(
        F.filter(
            F.array(*map(moment, start_times[1:])),
            lambda start: start <= F.col("landed_at"),
        )
    )
    with unsorted_writes(feed_df.sparkSession):
        create_writer(feed_df.withColumn("wave", batch_index)).parquet(
            path, partitionBy="wave"
        )
