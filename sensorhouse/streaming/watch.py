"""Tracking of late rows that are already behind the watermark when their file is processed."""

import json
import logging
from datetime import datetime
from threading import Condition
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from sensorhouse.functions.times import moment
from sensorhouse.model import FEED
from sensorhouse.sources.feed import read_feed
from sensorhouse.sources.tables import ParquetTable

log = logging.getLogger(__name__)

BEHIND_WATERMARK = FEED.named("behind_watermark")


class WatermarkListener(StreamingQueryListener):
    """Logs an error and saves the late rows whenever a monitored query drops rows behind its watermark.

    ``checkpoint_dirs`` maps query names to checkpoint directories. All feed rows of an affected batch whose
    ``event_time_column`` is at or before the watermark are appended to ``behind_watermark`` in ``out_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        event_time_column: str,
        checkpoint_dirs: dict[str, str],
    ):
        self.n_dropped = 0
        self._spark = spark
        self._table = ParquetTable(spark, out_dir, BEHIND_WATERMARK)
        self._clock = event_time_column
        self._progress_folders = checkpoint_dirs
        self._ended: set[str] = set()
        self._changed = Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        n_dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if n_dropped and progress.name in self._progress_folders:
            self.n_dropped += n_dropped
            log.error(
                "%d rows of batch %d of %s came behind the watermark",
                n_dropped,
                progress.batchId,
                progress.name,
            )
            self._write_out(progress)

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()

    def await_last_batches(
        self, queries: list[StreamingQuery], timeout_seconds: float = 3600
    ) -> None:
        """Wait for each query's termination event. Events are asynchronous but ordered, so it follows all batches."""
        with self._changed:
            if not self._changed.wait_for(
                lambda: all(query.runId in self._ended for query in queries),
                timeout_seconds,
            ):
                raise TimeoutError("the last batches of the stream were never reported")

    def _write_out(self, progress: StreamingQueryProgress) -> None:
        """Save the batch's late rows, looking up its input files by offset in the checkpoint's file source log."""
        log_offset = json.loads(progress.json)["sources"][0]["endOffset"]["logOffset"]
        source_log_df = self._spark.read.json(
            f"{self._progress_folders[progress.name]}/sources/0",
            "path string, batchId long",
        )
        files = (
            source_log_df.filter(F.col("batchId") == log_offset)
            .select("path")
            .distinct()
            .collect()
        )
        watermark = datetime.fromisoformat(progress.eventTime["watermark"]).replace(
            tzinfo=None
        )
        batch_df = read_feed(self._spark, [unquote(path) for (path,) in files])
        self._table.append(batch_df.filter(F.col(self._clock) <= moment(watermark)))
