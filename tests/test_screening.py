"""Tests for landing file validation. The corrupt files are synthetic."""

import io
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorhouse.cli import main
from sensorhouse.model import READING_COLUMNS
from sensorhouse.plans.feed.screening import validate_files
from sensorhouse.sources.feed import read_feed
from tests.support import to_multiset, reading

ROWS = [
    row[:5] for row in (reading(), reading(), reading(None, "", None, "É" * 300, None))
]
VALID_TABLE = pa.Table.from_pylist([dict(zip(READING_COLUMNS, row)) for row in ROWS])


def parquet(table: pa.Table) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(table, buffer)
    return buffer.getvalue()


def parquet_with_types(**types: pa.DataType) -> bytes:
    return parquet(
        VALID_TABLE.cast(
            pa.schema(
                (column.name, types.get(column.name, column.type))
                for column in VALID_TABLE.schema
            )
        )
    )


VALID_PARQUET = parquet(VALID_TABLE)
FILES = {
    "2023-01-02 00-00-00+1%.parquet": ("accepted", VALID_PARQUET),
    "later/reordered.parquet": (
        "accepted",
        parquet(
            VALID_TABLE.select(READING_COLUMNS[::-1]).append_column("n", [[1] * 3])
        ),
    ),
    "other_writer": (
        "accepted",
        parquet_with_types(
            sensor_serial=pa.large_string(), create_at=pa.timestamp("ms")
        ),
    ),
    "no_rows.parquet": ("accepted", parquet(VALID_TABLE.slice(0, 0))),
    "no_expiry.parquet": (
        "bad_schema",
        parquet(VALID_TABLE.drop_columns("product_expire")),
    ),
    "text_times.parquet": ("bad_schema", parquet_with_types(create_at=pa.string())),
    "zoned.parquet": (
        "bad_schema",
        parquet_with_types(create_at=pa.timestamp("us", "UTC")),
    ),
    "nanoseconds.parquet": (
        "bad_schema",
        parquet_with_types(product_expire=pa.timestamp("ns")),
    ),
    "half.parquet": ("unreadable", VALID_PARQUET[: len(VALID_PARQUET) // 2]),
    "sound_footer.parquet": (
        "unreadable",
        VALID_PARQUET[:4] + b"\xff" * 60 + VALID_PARQUET[64:],
    ),
    "just begun.parquet": ("unreadable", b""),
    "notes.txt": ("unreadable", b"not Parquet at all"),
}


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "the landing" / "later").mkdir(parents=True)
    for name, (_, content) in FILES.items():
        (tmp_path / "the landing" / name).write_bytes(content)
    return str(tmp_path / "the landing")


def assert_validation_result(result):
    assert to_multiset(result.files.select("source_file", "status")) == Counter(
        (name, status) for name, (status, _) in FILES.items()
    )
    assert all(
        bool(row.reason) == (row.status != "accepted") for row in result.files.collect()
    )
    assert to_multiset(result.feed) == Counter(
        (*row, name) for name in list(FILES)[:3] for row in ROWS
    )


def test_reports_all_files_and_quarantines_invalid_files_unchanged_on_rerun(
    hostile, landing, tmp_path
):
    for _ in range(2):
        result = validate_files(hostile, landing, str(tmp_path / "out"))
    assert_validation_result(result)
    expected_quarantine = Counter(
        (name, content)
        for name, (status, content) in FILES.items()
        if status != "accepted"
    )
    assert (
        to_multiset(result.quarantine.select("source_file", "content"))
        == expected_quarantine
    )
    assert all(
        (tmp_path / "the landing" / name).read_bytes() == content
        for name, (_, content) in FILES.items()
    )


def test_files_over_task_memory_limit_get_same_validation_result(
    spark, landing, tmp_path
):
    assert_validation_result(
        validate_files(spark, landing, str(tmp_path / "out"), bytes_in_memory=100)
    )


def test_validated_feed_is_readable_and_empty_directory_yields_empty_outputs(
    spark, landing, tmp_path
):
    main(["screen", landing, str(tmp_path / "out")])
    assert read_feed(spark, str(tmp_path / "out" / "screened_feed")).count() == 3 * len(
        ROWS
    )
    (tmp_path / "empty").mkdir()
    assert all(
        df.isEmpty()
        for df in validate_files(spark, str(tmp_path / "empty"), str(tmp_path / "out"))
    )
