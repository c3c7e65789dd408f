"""Compaction of fact tables fragmented by frequent appends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorhouse.functions.columns import truncate_divide
from sensorhouse.functions.times import day_of
from sensorhouse.model import READING_LOG
from sensorhouse.operators.joins import estimate_size_bytes, skew_aware_join
from sensorhouse.operators.numbering import add_row_numbers
from sensorhouse.sources.staging import resolve_output_folder, short_lived_stages, stage
from sensorhouse.sources.tables import ParquetTable, collect_distinct_days, read_table

ROWS_PER_FILE = 100_000
SMALL_FILE_BYTES = 2**23


def find_fragmented_partitions(
    parquet_table: ParquetTable, rows_per_file: int
) -> set[str]:
    """Return the day partitions with more files than needed, an oversized file, or overlapping id ranges."""
    id_col = parquet_table.table.id_column
    day = day_of(parquet_table.table.day_column).alias("day")
    file_stats = (
        parquet_table.read()
        .select(day, id_col, F.input_file_name().alias("file"))
        .groupBy("day", "file")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(id_col).alias("first"),
            F.max(id_col).alias("last"),
        )
        .withColumn(
            "overlaps",
            F.lag("last").over(Window.partitionBy("day").orderBy("first"))
            > F.col("first"),
        )
    )
    has_excess_files = F.count("*") > F.ceil(F.sum("n_rows") / rows_per_file)
    is_fragmented = (
        has_excess_files | (F.max("n_rows") > rows_per_file) | F.bool_or("overlaps")
    )
    return collect_distinct_days(
        file_stats.groupBy("day")
        .agg(is_fragmented.alias("is_fragmented"))
        .filter("is_fragmented"),
        "day",
    )


def compact_partitions(
    parquet_table: ParquetTable, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Rewrite fragmented day partitions as full-size files with non-overlapping id ranges.

    Rows are numbered within each day and repartitioned by output file, so a large day is written
    by multiple tasks. Old files are deleted only after the new ones are complete.
    """
    sort_columns = ["day", parquet_table.table.id_column]

    def repartition_by_file(df: DataFrame) -> DataFrame:
        numbered = add_row_numbers(df, "number", sort_columns).rows
        day_offsets = stage(numbered.groupBy("day").agg(F.min("number").alias("first")))
        file_index = truncate_divide(F.col("number") - F.col("first"), rows_per_file)
        repartitioned = skew_aware_join(
            numbered, day_offsets, "day", match_nulls=True
        ).repartition("day", file_index)
        return repartitioned.select(*df.columns).sortWithinPartitions(*sort_columns)

    parquet_table.finish_write()
    if days := find_fragmented_partitions(parquet_table, rows_per_file):
        with short_lived_stages():
            parquet_table.replace(
                parquet_table.read(days),
                days,
                arrange=repartition_by_file,
                rows_per_file=rows_per_file,
            )


def compact_unpartitioned(parquet_table: ParquetTable) -> None:
    """Compact an unpartitioned table if repeated loads have left it with too many small files."""
    parquet_table.finish_write()
    df = parquet_table.read()
    if len(df.inputFiles()) > 1 + estimate_size_bytes(df) // SMALL_FILE_BYTES:
        parquet_table.replace(df, arrange=lambda output: output.hint("rebalance"))


def warehouse_compact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    n_appends: int = 20,
) -> DataFrame:
    """Copy ``reading_log`` in ``n_appends`` appends to simulate frequent loads, then compact the copy in place.

    Returns every fact with its ``day`` and ``file``.
    """
    parquet_table = ParquetTable(
        spark, resolve_output_folder(spark, "warehouse_compact", out_dir), READING_LOG
    )
    facts = read_table(spark, data_dir, READING_LOG)
    for batch_id in range(n_appends):
        if not parquet_table.has_written(f"append{batch_id}"):
            parquet_table.append(
                facts.filter(F.pmod("log_id", F.lit(n_appends)) == batch_id),
                f"append{batch_id}",
            )
    compact_partitions(parquet_table, rows_per_file)
    return parquet_table.read().withColumns(
        {"day": day_of("create_at"), "file": F.input_file_name()}
    )
