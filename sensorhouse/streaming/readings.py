"""Streaming jobs that deduplicate readings and detect expiry mismatches between nearby readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from sensorhouse.functions.columns import (
    all_of,
    floor_divide,
    zero_if_null,
    all_not_null,
)
from sensorhouse.functions.readings import landed_within
from sensorhouse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    day_of,
    from_ticks,
    to_ticks,
    to_instant,
)
from sensorhouse.model import (
    LONG,
    NAME_COLUMNS,
    READING_COLUMNS,
    READING_SCHEMA,
    SHELF_LIFE_DAYS,
    TIME,
    Table,
    build_schema,
)
from sensorhouse.operators.codes import NameEncoder
from sensorhouse.operators.crowds import join_in_blocks
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.sources.staging import resolve_output_folder, short_lived_stages, stage
from sensorhouse.sources.tables import (
    ParquetTable,
    collect_distinct_days,
    unsorted_writes,
)
from sensorhouse.streaming.base import MAX_DELAY, FeedStream, watermark_delay

PAIRING_WINDOW = 2 * MINUTE
EXPIRY_TOLERANCE = 3 * DAY

# A no-data micro-batch would only evict state, which the next non-empty batch does anyway.
_NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

_BYTES_PER_CHUNK = 32 * 2**20

# Upper bound that keeps event times within the pandas timestamp range.
_MAX_EVENT_TIME = "2262-01-01"


def filter_on_time_readings(feed_df: DataFrame) -> DataFrame:
    """Return the readings that arrived on time, with a watermark on the ``clock`` column.

    A stateful operator shuffles all duplicates of a row to one task. Each chunk of Arrow batches is
    therefore deduplicated first, and sorted so that repeated names compress well in the shuffle.
    """

    def deduplicate_in_chunks(batches):
        import pyarrow as pa

        def deduplicate_and_sort(chunk):
            table = pa.Table.from_batches(chunk)
            table = table.group_by(table.column_names, use_threads=False).aggregate([])
            return table.sort_by(
                [("sensor_serial", "ascending"), ("create_at", "ascending")]
            ).to_batches()

        chunk, chunk_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            if (chunk_bytes := chunk_bytes + batch.nbytes) >= _BYTES_PER_CHUNK:
                yield from deduplicate_and_sort(chunk)
                chunk, chunk_bytes = [], 0
        if chunk:
            yield from deduplicate_and_sort(chunk)

    readings_df = (
        feed_df.where(landed_within(MAX_DELAY))
        .select(*READING_COLUMNS)
        .mapInArrow(deduplicate_in_chunks, READING_SCHEMA)
    )
    event_time = F.least(
        to_instant("create_at"), F.lit(_MAX_EVENT_TIME).cast("timestamp")
    )
    return readings_df.withColumn("clock", event_time).withWatermark(
        "clock", watermark_delay(MAX_DELAY)
    )


class Deduplication(FeedStream):
    """Appends deduplicated on-time readings to ``readings``, and rows that are not on time to ``diverted``.

    One state entry per reading would be many times the size of the feed. Instead, each event-time window
    of length ``STRETCH`` is hashed into ``GROUPS`` buckets, each stored as one compressed value for as long
    as duplicates can still arrive. A micro-batch rewrites only the buckets with new readings, and a task
    loads one bucket at a time. Neither constant can be changed for an existing checkpoint.
    """

    STRETCH = 6 * HOUR
    GROUPS = 16

    settings = _NO_EMPTY_BATCHES
    clock = "create_at"

    def outputs(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "readings": self.to_files(
                self._first_copies(filter_on_time_readings(feed_df)), "readings"
            ),
            "diverted": self.to_files(
                feed_df.where(~landed_within(MAX_DELAY)), "diverted"
            ),
        }

    def result(self) -> DataFrame:
        return self.from_files("readings", READING_SCHEMA)

    def _first_copies(self, readings_df: DataFrame) -> DataFrame:
        # Encode timestamps as non-null integers to avoid precision loss and range limits in pandas.
        schema = """department_name string, sensor_serial string, product_name string,
            at bigint, expire bigint, dated boolean"""
        columns = StructType.fromDDL(schema).names
        window_ms = int(self.STRETCH.total_seconds() * 1000)

        # Defined locally with its own imports, so that executors do not need this package installed.
        def deduplicate_group(key, pdf_iter, state):
            import numpy as np
            import pyarrow as pa
            import pyarrow.parquet as pq

            if state.hasTimedOut:
                state.remove()
                return
            arrow_schema = pa.schema(
                zip(
                    columns,
                    [pa.string()] * 3 + [pa.int64()] * 2 + [pa.bool_()],
                    strict=True,
                )
            )
            seen = (
                pq.ParquetFile(pa.BufferReader(state.get[0])).read()
                if state.exists
                else arrow_schema.empty_table()
            )
            flagged_seen = seen.append_column(
                "is_new", pa.array(np.zeros(len(seen), bool))
            )
            incoming = [
                pa.table([pdf[name] for name in columns], schema=arrow_schema)
                for pdf in pdf_iter
            ]
            flagged_incoming = [
                table.append_column("is_new", pa.array(np.ones(len(table), bool)))
                for table in incoming
            ]
            merged = pa.concat_tables([flagged_seen, *flagged_incoming]).group_by(
                columns, use_threads=False
            )
            merged = merged.aggregate([("is_new", "all")]).sort_by(
                [("sensor_serial", "ascending"), ("at", "ascending")]
            )
            new_rows = merged.filter(merged["is_new_all"]).select(columns)
            if len(new_rows):
                buffer = pa.BufferOutputStream()
                pq.write_table(
                    merged.select(columns),
                    buffer,
                    compression="zstd",
                    write_statistics=False,
                )
                state.update((buffer.getvalue().to_pybytes(),))
            state.setTimeoutTimestamp(
                max((int(key[0]) + 1) * window_ms, state.getCurrentWatermarkMs() + 1)
            )
            yield new_rows.to_pandas()

        hash_bucket = F.pmod(
            F.xxhash64("sensor_serial", "product_name", to_ticks("create_at", HOUR)),
            self.GROUPS,
        )
        grouped = readings_df.select(
            *NAME_COLUMNS,
            to_ticks("create_at").alias("at"),
            zero_if_null(to_ticks("product_expire")).alias("expire"),
            all_not_null("product_expire").alias("dated"),
            "clock",
            floor_divide(F.unix_millis("clock"), window_ms).alias("stretch"),
            hash_bucket.alias("group"),
        ).groupBy("stretch", "group")
        timeout = GroupStateTimeout.EventTimeTimeout
        deduplicated_df = grouped.applyInPandasWithState(
            deduplicate_group, schema, "seen binary", "append", timeout
        )
        timestamps = {
            "create_at": from_ticks("at"),
            "product_expire": F.when(F.col("dated"), from_ticks("expire")),
        }
        return deduplicated_df.withColumns(timestamps).select(*READING_COLUMNS)


def stream_deduplicate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate readings, diverting rows that cannot be checked because they arrive early or over 72 hours late."""
    return Deduplication(
        spark, resolve_output_folder(spark, "stream_deduplicate", out_dir)
    ).replay(data_dir)


class ExpiryMismatches(FeedStream):
    """Appends to ``mismatches`` each pair of nearby readings whose expiries differ by more than the tolerance.

    Any reading may match one that arrives later, so all are appended to the ``seen`` table at a few bytes
    each. A micro-batch reads the surrounding day partitions from it and commits the pairs it completes
    under its batch id. Files can therefore arrive in any order, and replaying a batch is idempotent.

    Two readings with a normal shelf life cannot exceed the tolerance, so only the few outliers are
    joined to the rest. The join uses time buckets of a few minutes, with a block join for skewed buckets.
    """

    SCHEMA = """department_name string, product_name string,
        first_serial string, first_at timestamp_ntz, first_expire timestamp_ntz,
        second_serial string, second_at timestamp_ntz, second_expire timestamp_ntz"""
    SEEN = Table(
        "seen",
        StructType([*READING_SCHEMA, *build_schema(landed_at=TIME, batch=LONG)]),
        day_column="landed_at",
    )

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.seen = ParquetTable(spark, out_dir, self.SEEN, in_order=True)
        self.mismatches = ParquetTable(
            spark, out_dir, Table("mismatches", StructType.fromDDL(self.SCHEMA))
        )

    def outputs(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        readings_df = feed_df.where(
            all_not_null(*READING_COLUMNS) & landed_within(MAX_DELAY)
        )
        return {"mismatches": readings_df.writeStream.foreachBatch(self._add_batch)}

    def result(self) -> DataFrame:
        return self.mismatches.read()

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if self.mismatches.has_written(label):
            return
        if not self.seen.has_written(label):
            with unsorted_writes(batch_df.sparkSession):
                self.seen.append(batch_df.withColumn("batch", F.lit(batch_id)), label)
        # A matching reading has an event time on the same or an adjacent day, and arrived within MAX_DELAY.
        offsets = F.explode(F.sequence(F.lit(-1), F.lit(MAX_DELAY.days + 1))).alias(
            "offset"
        )
        days_df = (
            batch_df.select(day_of("create_at").alias("day"))
            .distinct()
            .select("day", offsets)
        )
        seen_df = self.seen.read(
            collect_distinct_days(
                days_df.select(F.date_add("day", "offset").alias("day")), "day"
            )
        )
        with short_lived_stages():
            encoder = NameEncoder(seen_df)
            new_mismatches_df = stage(
                _find_mismatches(encoder.encode(seen_df)).where(
                    F.col("batch") == batch_id
                )
            )
            name_columns = (
                "department_name",
                "product_name",
                "first_serial",
                "second_serial",
            )
            self.mismatches.append(
                encoder.decode(new_mismatches_df, *name_columns), label
            )


def stream_expiry_mismatches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return pairs of nearby readings of the same product whose expiries differ by more than 3 days.

    Nearby readings come from different sensors in the same department, at most 2 minutes apart.
    """
    return ExpiryMismatches(
        spark, resolve_output_folder(spark, "stream_expiry_mismatches", out_dir)
    ).replay(data_dir)


def _find_mismatches(seen_df: DataFrame) -> DataFrame:
    """Return mismatched pairs of distinct readings, each with the first ``batch`` in which both were available."""
    join_keys = ["department_name", "product_name", "cell"]
    bucket_width = 2 * PAIRING_WINDOW
    shelf_life = F.col("product_expire") - F.col("create_at")
    is_outlier = ~shelf_life.between(
        min(SHELF_LIFE_DAYS) * DAY, max(SHELF_LIFE_DAYS) * DAY
    )

    def deduplicate(df: DataFrame, alias: str) -> DataFrame:
        first_seen_df = df.groupBy(*READING_COLUMNS, "cell").agg(
            F.min("batch").alias("batch")
        )
        payload = F.struct(
            "sensor_serial",
            "create_at",
            "product_expire",
            "batch",
            is_outlier.alias("is_unusual"),
        )
        return stage(first_seen_df.select(*join_keys, payload.alias(alias)))

    buckets = (
        to_ticks(F.col("create_at") + F.lit(offset), bucket_width)
        for offset in (-PAIRING_WINDOW, PAIRING_WINDOW)
    )
    outliers_df = deduplicate(
        seen_df.where(is_outlier).withColumn("cell", F.explode(F.array(*buckets))),
        "one",
    )
    bucketed_df = seen_df.withColumn("cell", to_ticks("create_at", bucket_width))
    candidates_df = deduplicate(
        skew_aware_join(
            bucketed_df,
            stage(outliers_df.select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        ),
        "other",
    )

    left, right = F.col("one"), F.col("other")
    is_left_first = left["create_at"] < right["create_at"]
    is_mismatch = all_of(
        F.abs(left["create_at"] - right["create_at"]) <= F.lit(PAIRING_WINDOW),
        left["create_at"] != right["create_at"],
        left["sensor_serial"] != right["sensor_serial"],
        F.abs(left["product_expire"] - right["product_expire"])
        > F.lit(EXPIRY_TOLERANCE),
        # A pair of outliers matches in both directions; keep only one to avoid duplicates.
        is_left_first | ~right["is_unusual"],
    )
    pair_columns = [
        F.when(is_left_first, reading[column])
        .otherwise(swapped[column])
        .alias(f"{prefix}_{suffix}")
        for prefix, reading, swapped in (
            ("first", left, right),
            ("second", right, left),
        )
        for suffix, column in (
            ("serial", "sensor_serial"),
            ("at", "create_at"),
            ("expire", "product_expire"),
        )
    ]
    batch_id = F.greatest(left["batch"], right["batch"]).alias("batch")
    pairs_df = join_in_blocks(outliers_df, candidates_df, join_keys).where(is_mismatch)
    return pairs_df.select("department_name", "product_name", *pair_columns, batch_id)
