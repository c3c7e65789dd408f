"""Test the shuffles, sorts and intermediate storage used by jobs."""

import re
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorhouse.jobs import JOBS
from sensorhouse.model import FEED
from sensorhouse.operators.codes import NameEncoder
from sensorhouse.plans.feed.layout import merge_into_daily_partitions
from sensorhouse.session import get_setting_bytes, temporary_settings
from sensorhouse.sources.staging import stage
from sensorhouse.sources.tables import SPLIT_BYTES, small_splits, create_small_df
from sensorhouse.streaming.readings import Deduplication, ExpiryMismatches
from tests.support import at, to_multiset, make_feed, reading, write_rows, write_tables

# Spark plans suffix long columns with an L, so this pattern does not match names encoded as longs.
SHUFFLED_BY_NAME = (
    r"Exchange hashpartitioning\([^)]*(sensor_serial|product_name)#\d+[,)]"
)
GROUPED_BY_SERIAL = r"Exchange hashpartitioning\(sensor_serial#\d+, \w+#"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def writes(monkeypatch):
    """Record each Parquet write's plan, its partition column, and whether Spark would sort by that column."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        requires_sort = (
            writer._df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
            == "0"
        )
        recorded_writes.append(
            (get_executed_plan(writer._df), kwargs.get("partitionBy"), requires_sort)
        )
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


@pytest.fixture
def few_dir(tmp_path):
    rows = [
        reading(serial=f"s{n % 2}", time=at(n), shelf_days=88 * (n % 3))
        for n in range(6)
    ]
    return write_tables(tmp_path / "data", sensor_feed=rows)


def assert_shuffles_no_names(result_df, writes):
    assert not re.search(
        SHUFFLED_BY_NAME,
        "".join([get_executed_plan(result_df), *(plan for plan, _, _ in writes)]),
    )


def count_serial_runs(table) -> int:
    """Count the runs of consecutive identical sensor serials in an Arrow table."""
    return len(list(groupby(table["sensor_serial"].to_pylist())))


@pytest.fixture
def splits(monkeypatch, spark):
    """Record the maximum input split size in bytes at each ``awaitTermination`` call."""
    split_sizes = []
    original_await = StreamingQuery.awaitTermination

    def record_split_size(query):
        split_sizes.append(
            get_setting_bytes(spark, "spark.sql.files.maxPartitionBytes")
        )
        return original_await(query)

    monkeypatch.setattr(StreamingQuery, "awaitTermination", record_split_size)
    return split_sizes


def test_name_encoder_resolves_hash_collisions(spark):
    class CollidingEncoder(NameEncoder):
        def _code(self, column):
            return super()._code(column) if self._seed else super()._code(column) % 2

    df = create_small_df(
        spark,
        "sensor_serial string",
        [(name,) for name in ("a", "a", "A", "a ", "", None)],
    )
    encoder = CollidingEncoder(df)
    assert encoder.encode(df).distinct().count() == 5
    assert to_multiset(
        encoder.decode(encoder.encode(df), "sensor_serial")
    ) == to_multiset(df)


def test_replay_writes_batches_without_sorting_feed(spark, few_dir, writes):
    JOBS["stream_hourly_counts"](spark, few_dir)
    assert [
        requires_sort
        for _, partition_col, requires_sort in writes
        if partition_col == "wave"
    ] == [False]


def test_high_cardinality_serials_stay_dictionary_encoded(spark):
    serials_df = spark.range(0, 200_000, 1, 1).select(
        F.sha2(F.expr("string(id div 4)"), 256).alias("sensor_serial")
    )
    (path,) = stage(serials_df).inputFiles()
    column = (
        pq.ParquetFile(path.removeprefix("file://")).metadata.row_group(0).column(0)
    )
    assert column.compression == "ZSTD" and "PLAIN" not in column.encodings


def test_deduplication_keeps_one_state_entry_for_many_readings(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    stream = Deduplication(spark, str(tmp_path / "out"))
    landing_dir.mkdir()
    rows = [
        reading(time=at(n / 10), shelf_days=days)
        for n in range(100)
        for days in (88, None)
    ]
    for batch_id, batch in enumerate((rows[:150] * 2, rows)):
        write_rows(landing_dir / f"{batch_id}.parquet", FEED, batch)
        stream.catch_up(str(landing_dir))
    assert to_multiset(stream.result()) == {row[:5]: 1 for row in rows}
    assert stream.open_state("readings").count() == 1


def test_mismatch_is_written_once_across_batches_without_state(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    stream = ExpiryMismatches(spark, str(tmp_path / "out"))
    landing_dir.mkdir()
    normal_row = reading(time=at(1), delay_minutes=72 * 60)
    mismatched_row = reading(serial="s2", time=at(-1), shelf_days=5)
    for batch_id, batch in enumerate(
        ([normal_row], [mismatched_row, normal_row], [mismatched_row])
    ):
        write_rows(landing_dir / f"{batch_id}.parquet", FEED, batch)
        stream.catch_up(str(landing_dir))
    assert to_multiset(stream.result()) == {
        ("d1", "p1", "s2", at(-1), at(-1, 5), "s1", at(1), at(1, 88)): 1
    }
    assert not (tmp_path / "out" / "progress" / "mismatches" / "state").exists()


def test_stored_fact_filter_does_not_shuffle_by_name(hostile, few_dir, writes):
    assert_shuffles_no_names(
        JOBS["approx_stored_fact_filter"](hostile, few_dir), writes
    )


def test_recall_spread_does_not_shuffle_by_name(hostile, few_dir, writes):
    assert_shuffles_no_names(JOBS["recall_spread"](hostile, few_dir), writes)


def test_restoring_reading_times_does_not_shuffle_by_name(hostile, few_dir, writes):
    assert_shuffles_no_names(
        JOBS["datalog_restore_reading_time"](hostile, few_dir), writes
    )


def test_archiving_does_not_shuffle_by_name_or_rebalance_by_day(
    hostile, few_dir, writes
):
    assert_shuffles_no_names(JOBS["feed_archive_loaded"](hostile, few_dir), writes)
    assert not any(
        requires_sort or "REBALANCE" in plan
        for plan, partition_col, requires_sort in writes
        if partition_col == "day"
    )


def test_dimension_id_lookup_does_not_shuffle_by_name(hostile, few_dir, writes):
    JOBS["stream_warehouse_load"](hostile, few_dir)
    fact_writes = [write for write in writes if write[1] == "day"]
    assert fact_writes and not any(
        re.search(SHUFFLED_BY_NAME, plan) for plan, _, _ in fact_writes
    )


def test_load_series_partitions_feed_by_week_without_sorting(spark, few_dir, writes):
    JOBS["warehouse_load_series"](spark, few_dir)
    assert [
        requires_sort
        for _, partition_col, requires_sort in writes
        if partition_col == "week"
    ] == [False]


def test_validation_partitions_feed_by_verdict_without_sorting(spark, few_dir, writes):
    JOBS["feed_validate"](spark, few_dir)
    assert [
        requires_sort
        for _, partition_col, requires_sort in writes
        if partition_col == "verdict"
    ] == [False]


def test_key_collision_detection_does_not_shuffle_by_name(hostile, few_dir, writes):
    assert_shuffles_no_names(JOBS["fact_key_collisions"](hostile, few_dir), writes)


def test_department_prediction_does_not_shuffle_by_name(hostile, few_dir, writes):
    assert_shuffles_no_names(JOBS["learn_sensor_department"](hostile, few_dir), writes)


def test_merge_clusters_readings_by_sensor(spark, tmp_path):
    rows = [reading(serial=f"s{n % 5}", time=at(n)) for n in range(200)]
    for n_merges, batch in enumerate((rows[:100], rows), 1):
        merge_into_daily_partitions(
            make_feed(spark, batch * 2).coalesce(1), str(tmp_path)
        )
        (path,) = tmp_path.glob("*/*.parquet")
        merged_table = pq.read_table(path)
        assert (
            merged_table.num_rows == len(batch)
            and count_serial_runs(merged_table) <= 5 * n_merges
        )


@pytest.mark.parametrize(
    ("chosen", "expected"), [("128m", [SPLIT_BYTES, 2**15]), ("2m", [2**21, 2**20])]
)
def test_small_splits_never_increases_split_size_and_restores_settings(
    spark, chosen, expected
):
    settings = {
        "spark.sql.files.maxPartitionBytes": chosen,
        "spark.sql.files.openCostInBytes": "1m",
    }
    with temporary_settings(spark, settings):
        with small_splits(spark):
            assert [get_setting_bytes(spark, key) for key in settings] == expected
        assert {key: spark.conf.get(key) for key in settings} == settings


def test_restatement_does_not_group_readings_by_serial_string(hostile, few_dir, writes):
    assert JOBS["warehouse_restate"](hostile, few_dir).count() == 6
    assert not any(re.search(GROUPED_BY_SERIAL, plan) for plan, _, _ in writes)


def test_status_stream_processes_backlog_in_small_splits(spark, few_dir, splits):
    assert JOBS["stream_sensor_status"](spark, few_dir).count() == 2
    assert set(splits) == {SPLIT_BYTES}


def test_minute_series_shuffles_feed_once(spark, few_dir, writes):
    assert JOBS["sensor_minute_series"](spark, few_dir).count() == 10
    assert [plan.count("Exchange") for plan, _, _ in writes] == [1]


def test_session_stream_processes_backlog_in_small_splits(spark, few_dir, splits):
    assert JOBS["stream_sensor_sessions"](spark, few_dir).count() == 2
    assert set(splits) == {SPLIT_BYTES}
