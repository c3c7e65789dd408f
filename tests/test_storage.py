import os
from collections import Counter
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sensorhouse.model import DATALOG, PRODUCT, READING_COLUMNS, READING_LOG
from sensorhouse.plans.maintenance.compaction import compact_unpartitioned
from sensorhouse.session import run_in_parallel, temporary_settings
from sensorhouse.sources import staging
from sensorhouse.sources.feed import read_feed, write_slices
from sensorhouse.sources.folders import Folder
from sensorhouse.sources.tables import (
    NULL_DAY_PARTITION,
    ParquetTable,
    read_table,
    create_small_df,
)
from sensorhouse.sources.warehouse import ParquetWarehouse
from tests.support import at, to_multiset, make_feed, reading, write_rows, write_tables


def products(spark, *rows):
    return create_small_df(spark, PRODUCT.schema, rows)


def names(spark, *values):
    return create_small_df(spark, "product_name string", [(value,) for value in values])


def test_appends_accumulate_until_replace(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), PRODUCT)
    table.append(products(spark, (1, "a")), label="first")
    snapshot_df = table.read()
    table.append(products(spark, (2, "b")).select("product_name", "product_id"))
    assert set(to_multiset(table.read())) == {(1, "a"), (2, "b")}
    assert set(to_multiset(snapshot_df)) == {(1, "a")}

    table.replace(table.read().filter("product_id = 2"))
    assert set(to_multiset(read_table(spark, str(tmp_path), PRODUCT))) == {(2, "b")}
    assert table.has_written("first") and not table.has_written("second")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), PRODUCT)
    table.append(products(spark, (1, "a")))
    failing_df = spark.range(100).select(
        F.col("id").alias("product_id"),
        F.assert_true(F.col("id") < 99).alias("product_name"),
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    os.makedirs(tmp_path / "_notes" / "product" / "draft-7")
    write_rows(
        tmp_path / "_notes" / "product" / "draft-7" / "half.parquet",
        PRODUCT,
        [(9, "half written")],
    )

    table.append(products(spark, (2, "b")))
    assert set(to_multiset(table.read())) == {(1, "a"), (2, "b")}


def test_warehouse_copy_is_complete_and_leaves_source_unchanged(spark, tmp_path):
    source_dir = write_tables(tmp_path / "original", product=[(5, "a")])
    for name in ("b", "c"):
        copy = ParquetWarehouse.copy_of(
            spark, source_dir, str(tmp_path / "copy"), [PRODUCT]
        )
        copy.append(PRODUCT, names(spark, name))
    assert set(to_multiset(copy.read_appended(PRODUCT))) == {(7, "c")}
    assert set(to_multiset(read_table(spark, str(tmp_path / "copy"), PRODUCT))) == {
        (5, "a"),
        (6, "b"),
        (7, "c"),
    }
    assert set(to_multiset(read_table(spark, source_dir, PRODUCT))) == {(5, "a")}


def test_deleted_ids_and_orphaned_foreign_keys_are_not_reused(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "original", product=[(5, "a")], datalog=[(1, None, 8, None, None)]
    )
    warehouse = ParquetWarehouse.copy_of(
        spark, source_dir, str(tmp_path / "copy"), [PRODUCT, DATALOG]
    )
    warehouse.append(PRODUCT, names(spark, "b"))
    assert set(to_multiset(warehouse.read_appended(PRODUCT))) == {(9, "b")}
    warehouse.replace(PRODUCT, products(spark))
    warehouse.append(PRODUCT, names(spark, "c"))
    assert set(to_multiset(warehouse.read_appended(PRODUCT))) == {(10, "c")}


def test_dimension_compaction_merges_files_and_preserves_id_sequence(spark, tmp_path):
    warehouse = ParquetWarehouse(spark, str(tmp_path), [PRODUCT])
    for name in "abc":
        warehouse.append(PRODUCT, names(spark, name))
    compact_unpartitioned(ParquetTable(spark, str(tmp_path), PRODUCT))
    warehouse.append(PRODUCT, names(spark, "d"))
    assert (
        to_multiset(warehouse.read(PRODUCT))
        == to_multiset(warehouse.read_appended(PRODUCT))
        == Counter(enumerate("abcd", 1))
    )
    assert len(warehouse.read(PRODUCT).inputFiles()) == 2


def make_facts(spark, *rows):
    return create_small_df(
        spark,
        READING_LOG.schema,
        [(log_id, time, None, None, None) for log_id, time in rows],
    )


def test_copied_table_supports_partition_read_and_overwrite_and_can_be_moved(
    spark, tmp_path
):
    times = {1: at(0), 2: at(days=1), 3: None, 4: datetime(9999, 12, 31)}
    source_dir = write_tables(
        tmp_path / "original",
        reading_log=[(*fact, None, None, None) for fact in times.items()],
    )
    table = ParquetTable(spark, str(tmp_path / "copy"), READING_LOG)
    table.start_as_copy(source_dir)
    table.append(
        make_facts(spark, *((log_id + 10, time) for log_id, time in times.items()))
    )
    assert set(
        to_multiset(table.read({"2023-01-03", NULL_DAY_PARTITION}).select("log_id"))
    ) == {(2,), (3,), (12,), (13,)}

    with pytest.raises(ValueError):
        table.replace(make_facts(spark, (20, None)), {"2023-01-02"})
    table.replace(make_facts(spark, (20, None)), {"2023-01-02", NULL_DAY_PARTITION})
    os.rename(tmp_path / "copy", tmp_path / "moved")
    moved_df = read_table(spark, str(tmp_path / "moved"), READING_LOG)
    assert set(to_multiset(moved_df.select("log_id"))) == {
        (2,),
        (4,),
        (12,),
        (14,),
        (20,),
    }


def test_partition_overwrite_is_visible_to_external_readers_and_leaves_no_stale_files(
    spark, tmp_path
):
    table = ParquetTable(spark, str(tmp_path), READING_LOG)
    table.append(make_facts(spark, (1, at(0)), (2, at(days=1)), (3, None)))
    for log_id in (4, 5):
        table.replace(
            make_facts(spark, (log_id, at(0))), {"2023-01-02", NULL_DAY_PARTITION}
        )
    assert duckdb.sql(
        f"SELECT log_id FROM '{tmp_path}/reading_log/*/*.parquet' ORDER BY 1"
    ).fetchall() == [(2,), (5,)]
    assert len(list(tmp_path.rglob("*.parquet"))) == 3


@pytest.mark.parametrize("kind", ["append", "some days", "all days"])
def test_partially_published_write_is_fully_readable_and_recovered_by_next_write(
    spark, tmp_path, monkeypatch, kind
):
    def fail_after_one_partition(*_, **__):
        (staged_file,) = tmp_path.glob(
            "_notes/reading_log/draft-*/day=2023-01-02/*.parquet"
        )
        (os.rename if kind == "append" else os.link)(
            staged_file, tmp_path / "reading_log" / "day=2023-01-02" / staged_file.name
        )
        raise InterruptedError

    table = ParquetTable(spark, str(tmp_path), READING_LOG)
    new_df = make_facts(spark, (3, at(0)), (4, None))
    table.append(make_facts(spark, (1, at(0)), (2, at(days=1))))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_content_to", fail_after_one_partition)
        patch.setattr(ParquetTable, "_overwrite", fail_after_one_partition)
        if kind == "append":
            table.append(new_df, "stopped")
        else:
            table.replace(
                new_df,
                {"2023-01-02", NULL_DAY_PARTITION} if kind == "some days" else None,
                label="stopped",
            )

    expected = [
        (n,)
        for n in {"append": (1, 2, 3, 4), "some days": (2, 3, 4), "all days": (3, 4)}[
            kind
        ]
    ]
    assert to_multiset(
        read_table(spark, str(tmp_path), READING_LOG).select("log_id")
    ) == Counter(expected)
    assert table.has_written("stopped")
    ParquetTable(spark, str(tmp_path), READING_LOG).append(
        make_facts(spark, (5, at(0)))
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "reading_log")).select("log_id")
    ) == Counter([*expected, (5,)])
    assert table.has_written("stopped")


def test_write_rejects_non_empty_unmanaged_directory(spark, tmp_path):
    (tmp_path / "product").mkdir()
    (tmp_path / "product" / "theirs.txt").write_text("keep me")
    for write in (ParquetTable.append, ParquetTable.replace):
        with pytest.raises(FileExistsError):
            write(
                ParquetTable(spark, str(tmp_path), PRODUCT), products(spark, (1, "a"))
            )
    assert os.listdir(tmp_path / "product") == ["theirs.txt"]


def test_write_labels_never_expire(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), PRODUCT)
    df = products(spark, (1, "a"))
    for label in [f"write/{number}" for number in range(101)] * 2:
        if not table.has_written(label):
            table.append(df, label)
    assert table.read().count() == 101


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), PRODUCT)


@pytest.mark.parametrize("unit", ["us", "ns"])
def test_read_feed_derives_delivery_columns_from_file_metadata(spark, tmp_path, unit):
    row = reading()[:5]
    schema = pa.schema(
        zip(
            READING_COLUMNS,
            [
                pa.string(),
                pa.string(),
                pa.timestamp(unit),
                pa.string(),
                pa.timestamp(unit),
            ],
        )
    )
    file_name = "2023-01-02 00-00-00+1.parquet"
    pq.write_table(
        pa.Table.from_pylist([dict(zip(READING_COLUMNS, row))], schema),
        tmp_path / file_name,
    )

    (actual,) = to_multiset(read_feed(spark, str(tmp_path), nanoseconds=unit == "ns"))
    assert actual[:6] == (*row, file_name)
    assert abs(actual[6] - datetime.now()).days < 2


def test_empty_landing_directory_yields_no_rows(spark, tmp_path):
    assert read_feed(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("length, n_slices", [("minute", 4), ("hour", 3), ("day", 2)])
def test_slices_overwrite_directory_and_are_individually_readable(
    spark, tmp_path, length, n_slices
):
    rows = [reading(time=time) for time in (at(0), at(0), at(1), at(61), None)]
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        write_slices(
            make_feed(spark, [reading(time=at(days=9))]), str(tmp_path), length
        )
        written_df = write_slices(make_feed(spark, rows), str(tmp_path), length)
    assert to_multiset(written_df.drop("label")) == Counter(row[:5] for row in rows)
    assert len(list(tmp_path.glob("label=*/*.parquet"))) == n_slices
    assert read_feed(spark, str(tmp_path / "label=unknown")).count() == 1


def test_staging_scope_cleans_up_only_its_own_files(spark):
    def get_file_path(df):
        return df.inputFiles()[0].removeprefix("file://")

    unscoped_path = get_file_path(staging.stage(spark.range(3)))
    with staging.short_lived_stages():
        scoped_path = get_file_path(staging.stage(spark.range(3)))
        assert os.path.exists(scoped_path)
    assert os.path.exists(unscoped_path) and not os.path.exists(scoped_path)
    assert staging.get_shared_folder(spark).removeprefix("file:") in unscoped_path


def test_parallel_steps_inherit_enclosing_staging_scope(spark):
    with staging.short_lived_stages():
        staged_paths = run_in_parallel(
            spark,
            [
                lambda: staging.stage(spark.range(3))
                .inputFiles()[0]
                .removeprefix("file://")
            ]
            * 2,
        )
        assert all(map(os.path.exists, staged_paths))
    assert not any(map(os.path.exists, staged_paths))


def test_temporary_settings_are_reverted_on_exit(spark):
    settings = {
        "spark.sql.shuffle.partitions": "77",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_conf = spark.conf.getAll
    with temporary_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
    assert spark.conf.getAll == original_conf
