from collections import Counter

import pytest

from sensorhouse.model import DATALOG, DIMENSIONS, READING_LOG
from sensorhouse.plans.maintenance.rollback import roll_back
from sensorhouse.sources.tables import ParquetTable
from sensorhouse.sources.warehouse import ParquetWarehouse
from tests.support import at, to_multiset, write_tables

TABLES = (*DIMENSIONS, DATALOG)
CUT_OFF = at(days=1)

# ID 1 is referenced before and after the cutoff, 2 only after, 3 never, and 4 also by a fact with a null timestamp.
ROWS = {
    "department": [
        (1, "shared"),
        (2, "late"),
        (3, "unused"),
        (4, "of a late and an unused sensor"),
    ],
    "product": [(1, "shared"), (2, "late"), (3, "unused"), (4, None)],
    "sensor": [
        (1, "shared", 1),
        (2, "late", 2),
        (3, "unused", 4),
        (5, "late too", 4),
        (6, "late, alone", None),
    ],
    "datalog": [
        (1, at(0), 1, 1, at(days=88)),
        (2, None, 4, None, at(days=89)),
        (3, CUT_OFF, 1, 2, at(days=89)),
        (4, at(days=2), 2, 1, None),
        (5, at(days=2), 4, 5, None),
        (6, at(days=2), 99, 6, None),
    ],
}
REMOVED_IDS = {
    "department": {2},
    "product": {2},
    "sensor": {2, 5, 6},
    "datalog": {3, 4, 5, 6},
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse.copy_of(
        spark, write_tables(tmp_path / "data", **ROWS), str(tmp_path / "live"), TABLES
    )


def content(spark, directory):
    return {
        table.name: to_multiset(ParquetTable(spark, str(directory), table).read())
        for table in TABLES
    }


def assert_rolled_back(spark, tmp_path):
    for subdir, is_removed in (("live", False), ("archive", True)):
        expected = {
            name: Counter(
                row for row in ROWS[name] if (row[0] in REMOVED_IDS[name]) == is_removed
            )
            for name in ROWS
        }
        assert content(spark, tmp_path / subdir) == expected


def test_rollback_removes_only_rows_exclusive_to_reverted_loads_and_is_idempotent(
    spark, warehouse, tmp_path
):
    untouched_files = set(tmp_path.glob("live/datalog/day=2023-03-31/*.parquet"))
    assert roll_back(warehouse, str(tmp_path / "archive"), CUT_OFF) == {
        name: len(ids) for name, ids in REMOVED_IDS.items()
    }
    assert_rolled_back(spark, tmp_path)

    files = set(tmp_path.rglob("*.parquet"))
    assert not any(roll_back(warehouse, str(tmp_path / "archive"), CUT_OFF).values())
    assert untouched_files and untouched_files <= files == set(
        tmp_path.rglob("*.parquet")
    )


def test_interrupted_rollback_preserves_referential_integrity_and_resumes(
    spark, warehouse, tmp_path, monkeypatch
):
    original_write = ParquetTable._write

    def fail_after_change(table, df, replaced, *args, **kwargs):
        if original_write(table, df, replaced, *args, **kwargs) or replaced != []:
            raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(ParquetTable, "_write", fail_after_change)
        for _ in range(2 * len(TABLES)):
            with pytest.raises(InterruptedError):
                roll_back(warehouse, str(tmp_path / "archive"), CUT_OFF)
            live = content(spark, tmp_path / "live")
            allowed_ids = {
                name: {None, 99, *(row[0] for row in rows)}
                for name, rows in live.items()
            }
            assert all(
                fact[2] in allowed_ids["product"] and fact[3] in allowed_ids["sensor"]
                for fact in live["datalog"]
            )
            assert all(
                sensor[2] in allowed_ids["department"] for sensor in live["sensor"]
            )
    assert_rolled_back(spark, tmp_path)


def test_rollback_keeps_rows_referenced_by_another_fact_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", **ROWS, reading_log=[(1, at(0), 2, 2, None)]
    )
    warehouse = ParquetWarehouse.copy_of(
        spark, data_dir, str(tmp_path / "live"), (*TABLES, READING_LOG)
    )
    removed_counts = roll_back(warehouse, str(tmp_path / "archive"), CUT_OFF)
    assert removed_counts == {"datalog": 4, "sensor": 2, "product": 0, "department": 0}
    assert not (tmp_path / "archive" / "product").exists()
