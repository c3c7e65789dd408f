"""Read feed files from a landing folder and write readings partitioned by time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    from_nanoseconds,
    format_file_timestamp,
)
from sensorhouse.model import FEED, FEED_NANOS, READING_COLUMNS
from sensorhouse.sources.tables import export_folder

SLICE_LENGTHS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# Effectively disables maxFileAge. By default, Spark skips files over a week older than the newest one seen.
_UNLIMITED_FILE_AGE = f"{10_000 * 365}d"


def read_feed(
    spark: SparkSession, path: str | list[str], nanoseconds: bool = False
) -> DataFrame:
    """Read all feed files under ``path`` into one DataFrame. An empty folder yields no rows.

    If ``nanoseconds`` is set, both time columns are read as nanoseconds, stored either as
    integers or as Parquet timestamps.
    """
    if nanoseconds:
        raw_df = spark.read.load(path, "parquet", FEED_NANOS.schema)
        return _with_delivery_metadata(
            to_microseconds(raw_df).withColumns(
                {"file_name": F.lit(None), "landed_at": F.lit(None)}
            )
        )
    return _with_delivery_metadata(spark.read.load(path, "parquet", FEED.schema))


def stream_feed(
    spark: SparkSession, path: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the feed files under ``path`` in arrival order, regardless of file age."""
    reader = spark.readStream.schema(FEED.schema).options(
        recursiveFileLookup="true", maxFileAge=_UNLIMITED_FILE_AGE
    )
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return _with_delivery_metadata(reader.parquet(path))


def to_microseconds(df: DataFrame) -> DataFrame:
    """Convert ``create_at`` and ``product_expire`` from epoch nanoseconds to timestamps."""
    return df.withColumns(
        {column: from_nanoseconds(column) for column in ("create_at", "product_expire")}
    )


def write_slices(
    readings_df: DataFrame, path: str, granularity: str = "hour"
) -> DataFrame:
    """Overwrite ``path`` with one ``label=...`` partition per minute, hour or day, and read it back.

    Each partition can be read independently. Readings with a null timestamp go to ``unknown``. The
    rebalance hint writes a small partition as one file and splits a large one across several tasks.
    """
    label = F.coalesce(
        format_file_timestamp(floor_time("create_at", SLICE_LENGTHS[granularity])),
        F.lit("unknown"),
    )
    labelled_df = readings_df.select(*READING_COLUMNS, label.alias("label"))
    return export_folder(
        labelled_df.hint("rebalance", "label"), path, partition_by="label"
    )


def _with_delivery_metadata(df: DataFrame) -> DataFrame:
    """Fill null ``file_name`` and ``landed_at`` values from the source file's name and modification time."""
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    landed_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return df.select(
        *READING_COLUMNS,
        F.coalesce("file_name", file_name).alias("file_name"),
        F.coalesce("landed_at", landed_at).alias("landed_at"),
    )
