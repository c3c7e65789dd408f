"""Tests for the tables written by the feed and maintenance jobs, including idempotency and failure recovery."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from sensorhouse.functions.readings import has_usual_shelf_life
from sensorhouse.model import DATALOG, FEED, PRODUCT, READING_LOG
from sensorhouse.plans.feed.archive import ARCHIVE, LANDING, feed_archive_loaded
from sensorhouse.plans.feed.deliveries import feed_latest_deliveries
from sensorhouse.plans.feed.layout import merge_into_daily_partitions, read_days
from sensorhouse.plans.feed.repair import expiry_repair
from sensorhouse.plans.feed.validation import feed_validate
from sensorhouse.plans.integrity.content import warehouse_reconcile
from sensorhouse.plans.maintenance.compaction import (
    compact_partitions,
    warehouse_compact,
)
from sensorhouse.plans.maintenance.merges import (
    product_merge_variants,
    sensor_department_upsert,
    staged_readings_merge,
)
from sensorhouse.plans.maintenance.restatement import warehouse_restate
from sensorhouse.plans.maintenance.stamps import datalog_remove_replays
from sensorhouse.sources.tables import (
    ParquetTable,
    read_result,
    read_table,
    create_small_df,
)
from sensorhouse.sources.warehouse import ParquetWarehouse
from tests.support import (
    assert_matches_sql_definition,
    at,
    to_multiset,
    connect_duckdb,
    make_feed,
    reading,
    write_tables,
)


def stop(*_, **__):
    raise InterruptedError


def test_validation_splits_feed_into_clean_and_quarantined_rows(
    spark, awkward_dir, tmp_path
):
    quarantined_df = feed_validate(spark, awkward_dir, str(tmp_path)).drop("reason")
    clean_df = (
        read_result(spark, str(tmp_path), "validated_feed")
        .filter("verdict = 'clean'")
        .drop("reason", "verdict")
    )
    assert to_multiset(clean_df) + to_multiset(quarantined_df) == to_multiset(
        read_table(spark, awkward_dir, FEED)
    )


def test_writes_only_latest_deliveries(spark, awkward_dir, tmp_path):
    feed_latest_deliveries(spark, awkward_dir, str(tmp_path))
    latest_sql = "SELECT * FROM sensor_feed QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_name)"
    assert to_multiset(read_table(spark, str(tmp_path), FEED)) == to_multiset(
        connect_duckdb(awkward_dir).sql(latest_sql).to_arrow_table()
    )


def test_expiry_repair_fixes_expiries_and_preserves_other_columns(
    spark, awkward_dir, tmp_path
):
    expiry_repair(spark, awkward_dir, str(tmp_path))
    repaired_df = read_table(spark, str(tmp_path), FEED)
    assert to_multiset(repaired_df.drop("product_expire")) == to_multiset(
        read_table(spark, awkward_dir, FEED).drop("product_expire")
    )
    assert (
        repaired_df.filter("create_at IS NOT NULL")
        .filter(~has_usual_shelf_life())
        .isEmpty()
    )


def test_merge_overwrites_only_partitions_with_new_rows(spark, tmp_path):
    def snapshot_files():
        return {
            path.parent.name: (path.name, path.stat().st_mtime_ns)
            for path in tmp_path.glob("*/*.parquet")
        }

    existing_rows = [reading(time=at(days=0)), reading(time=at(days=1), product=None)]
    incoming_rows = [
        *existing_rows,
        reading(time=at(5)),
        reading(time=at(5)),
        reading(time=at(days=2)),
        reading(time=None),
    ]
    merge_into_daily_partitions(make_feed(spark, existing_rows), str(tmp_path))
    before = snapshot_files()
    merge_into_daily_partitions(make_feed(spark, incoming_rows), str(tmp_path))
    after = snapshot_files()
    merge_into_daily_partitions(make_feed(spark, incoming_rows), str(tmp_path))

    assert {day for day in after if after[day] != before.get(day)} == {
        "day=2023-01-02",
        "day=2023-01-04",
    }
    assert snapshot_files() == after
    assert to_multiset(read_days(spark, str(tmp_path)).drop("day")) == Counter(
        {row[:5] for row in incoming_rows if row[2]}
    )


def test_reconciliation_writes_differences_with_feed_and_stored_counts(
    spark, awkward_dir, tmp_path
):
    daily_counts = (
        warehouse_reconcile(spark, awkward_dir, str(tmp_path)).toArrow().to_pylist()
    )
    differences = (
        read_result(spark, str(tmp_path), "differences")
        .select("n_feed", "n_stored")
        .collect()
    )
    assert sum(abs(n_feed - n_stored) for n_feed, n_stored in differences) == sum(
        row["n_missing"] + row["n_extra"] for row in daily_counts
    )


@pytest.mark.parametrize("job, table", [(datalog_remove_replays, DATALOG)])
def test_retry_after_interruption_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, job, table
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetWarehouse, "replace", stop)
        job(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_sql_definition(
            job, job(spark, awkward_dir, str(tmp_path)), awkward_dir
        )

    retained, archived = (
        to_multiset(read_table(spark, str(tmp_path), t))
        for t in (table, table.named(f"{table.name}_archive"))
    )
    assert (
        retained
        and archived
        and retained + archived == to_multiset(read_table(spark, awkward_dir, table))
    )


def test_staged_readings_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_df, second_run_df = (
        staged_readings_merge(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert to_multiset(second_run_df.drop("action")) == to_multiset(
        first_run_df.drop("action")
    )
    assert set(to_multiset(second_run_df.select("action"))) == {("unchanged",)}
    reasons = {
        reason
        for (reason,) in to_multiset(
            read_result(spark, str(tmp_path), "rejected_readings").select("reason")
        )
    }
    assert reasons == {
        "log_id missing",
        "log_id conflicting",
        "product_id unknown",
        "sensor_id unknown",
    }


def test_sensor_upsert_preserves_ids_and_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = sensor_department_upsert(spark, awkward_dir, str(tmp_path)).collect()
    new_ids = [row.sensor_id for row in first_run if row.stored_id is None]
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > max(
        row.stored_id for row in first_run if row.stored_id is not None
    )

    second_run = sensor_department_upsert(spark, awkward_dir, str(tmp_path)).collect()
    assert {row.action for row in second_run} == {"unchanged"}
    assert {row.sensor_id: row.department_name for row in second_run} == {
        row.sensor_id: row.department_name for row in first_run
    }


def test_product_merge_remaps_facts_to_surviving_products(spark, awkward_dir, tmp_path):
    products = product_merge_variants(spark, awkward_dir, str(tmp_path)).collect()
    survivors = {
        (row.product_id, row.clean_name)
        for row in products
        if row.product_id == row.survivor_id
    }
    assert set(to_multiset(read_table(spark, str(tmp_path), PRODUCT))) == survivors

    survivor_id_map = {row.product_id: row.survivor_id for row in products}
    before, after = (
        to_multiset(read_table(spark, folder, READING_LOG))
        for folder in (awkward_dir, str(tmp_path))
    )
    assert after == Counter(
        (*fact[:2], survivor_id_map.get(fact[2], fact[2]), *fact[3:]) for fact in before
    )


@pytest.mark.parametrize(
    "job", [staged_readings_merge, product_merge_variants, warehouse_restate]
)
def test_rewrites_only_changed_partitions(spark, tmp_path, job):
    valid_row = (2, at(days=5), 1, 1, at(days=93))
    stale_row = (1, at(0), 2, 1, at(days=1))
    data_dir = write_tables(
        tmp_path / "data",
        sensor_feed=[reading(time=at(days=5))],
        product=[(1, "p1"), (2, "P1 ")],
        sensor=[(1, "s1", None)],
        reading_staged=[(1, at(1), 1, 1, None), valid_row],
    )
    fact_table = ParquetTable(spark, str(tmp_path / "out"), READING_LOG)
    fact_table.append(
        create_small_df(spark, READING_LOG.schema, [valid_row, stale_row])
    )
    files_before = set(fact_table.read().inputFiles())
    job(spark, data_dir, str(tmp_path / "out"))
    assert [
        path.split("/")[-2]
        for path in files_before & set(fact_table.read().inputFiles())
    ] == ["day=2023-01-07"]
    assert valid_row in to_multiset(fact_table.read()) and stale_row not in to_multiset(
        fact_table.read()
    )


def test_compaction_fills_files_with_disjoint_id_ranges_and_is_idempotent(
    hostile, awkward_dir, tmp_path
):
    ids_by_day_and_file = defaultdict(lambda: defaultdict(list))
    for row in warehouse_compact(
        hostile, awkward_dir, str(tmp_path), rows_per_file=7, n_appends=3
    ).collect():
        ids_by_day_and_file[row.day][row.file].append(row.log_id)
    for ids_by_file in ids_by_day_and_file.values():
        sorted_ids = sorted(
            log_id for log_ids in ids_by_file.values() for log_id in log_ids
        )
        assert sorted(ids_by_file.values()) == [
            sorted_ids[start : start + 7] for start in range(0, len(sorted_ids), 7)
        ]
    written_files = set(tmp_path.glob("reading_log/*/*.parquet"))
    assert (
        len(written_files)
        == sum(map(len, ids_by_day_and_file.values()))
        > len(ids_by_day_and_file)
    )

    warehouse_compact(hostile, awkward_dir, str(tmp_path), rows_per_file=7, n_appends=3)
    assert set(tmp_path.glob("reading_log/*/*.parquet")) == written_files


@pytest.mark.parametrize("step", ["_mark", "_overwrite"])
def test_compaction_preserves_rows_on_interruption_and_skips_compacted_partitions(
    spark, tmp_path, monkeypatch, step
):
    rows = [(n, at(days=n % 2), None, None, None) for n in range(6)]
    fact_table = ParquetTable(spark, str(tmp_path), READING_LOG)
    fact_table.append(create_small_df(spark, READING_LOG.schema, rows[:5]))
    compact_partitions(fact_table)
    (compacted_file,) = [
        path for path in fact_table.read().inputFiles() if "day=2023-01-02" in path
    ]
    fact_table.append(create_small_df(spark, READING_LOG.schema, rows[5:]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, step, stop)
        compact_partitions(fact_table)
    assert to_multiset(fact_table.read()) == Counter(rows)

    compact_partitions(fact_table)
    assert to_multiset(fact_table.read()) == Counter(rows)
    assert (
        compacted_file in fact_table.read().inputFiles()
        and len(fact_table.read().inputFiles()) == 2
    )


def test_retry_after_interruption_does_not_lose_or_duplicate_deliveries(
    spark, small_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "replace", stop)
        feed_archive_loaded(spark, small_dir, str(tmp_path))
    assert_matches_sql_definition(
        feed_archive_loaded,
        feed_archive_loaded(spark, small_dir, str(tmp_path)),
        small_dir,
    )
    landing, archive = (
        to_multiset(read_table(spark, str(tmp_path), table))
        for table in (LANDING, ARCHIVE)
    )
    assert (
        landing
        and archive
        and landing + archive == to_multiset(read_table(spark, small_dir, FEED))
    )
