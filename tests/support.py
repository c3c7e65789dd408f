"""Helpers for building small test datasets and comparing results."""

import os
from collections import Counter
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from sensorhouse import model
from sensorhouse.jobs import get_reference_sql
from sensorhouse.sources.tables import create_small_df

TABLES = (
    model.FEED,
    model.FEED_NANOS,
    *model.DIMENSIONS,
    model.DATALOG,
    model.READING_LOG,
    model.SENSOR_STAGED,
    model.READING_STAGED,
)

ADVERSARIAL_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}

START = datetime(2023, 1, 2)


def at(minutes: float = 0, days: float = 0) -> datetime:
    return START + timedelta(days=days, minutes=minutes)


def reading(
    department="d1",
    serial="s1",
    time=START,
    product="p1",
    shelf_days=88,
    delay_minutes=1,
) -> tuple:
    """Build a feed row; ``time`` and ``shelf_days`` may be None."""
    base_time = time or START
    expires_at = None if shelf_days is None else base_time + timedelta(days=shelf_days)
    landed_at = base_time + timedelta(minutes=delay_minutes)
    return (
        department,
        serial,
        time,
        product,
        expires_at,
        f"{base_time:%Y-%m-%d %H-%M-%S}.parquet",
        landed_at,
    )


def make_feed(spark, rows) -> DataFrame:
    return create_small_df(spark, model.FEED.schema, rows)


def write_rows(path, table: model.Table, rows) -> None:
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_tables(data_dir, **rows_by_table) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are empty; larger ones span several files."""
    for table in TABLES:
        rows = rows_by_table.pop(table.name, [])
        os.makedirs(f"{data_dir}/{table.name}.parquet")
        n_files = 3 if len(rows) > 100 else 1
        for part in range(n_files):
            write_rows(
                f"{data_dir}/{table.name}.parquet/{part}.parquet",
                table,
                rows[part::n_files],
            )
    assert not rows_by_table
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        path = f"{data_dir}/{table.name}.parquet"
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def to_multiset(rows: DataFrame | pa.Table) -> Counter:
    """Return a multiset of row tuples, with doubles rounded to 11 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.11g}")
        return tuple(value) if isinstance(value, list) else value

    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return Counter(
        zip(*(map(normalize, column.to_pylist()) for column in table.columns))
    )


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    missing = expected - actual
    extra = actual - expected
    assert (
        not missing and not extra
    ), f"{missing.total()} rows missing, such as {list(missing)[:3]}; {extra.total()} extra, such as {list(extra)[:3]}"


def assert_matches_sql_definition(job, result_df: DataFrame, data_dir: str) -> int:
    """Assert that values and types match the job's reference SQL on the columns it selects; return the row count."""
    reference_sql = get_reference_sql(job)
    expected = connect_duckdb(data_dir).sql(reference_sql).to_arrow_table()
    if not reference_sql.startswith("-- Without"):
        assert result_df.columns == expected.column_names
    actual = result_df.toArrow().select(expected.column_names)
    for actual_type, expected_type in zip(
        actual.schema.types, expected.schema.types, strict=True
    ):
        assert actual_type.id == expected_type.id
    assert_same_rows(to_multiset(actual), to_multiset(expected))
    return actual.num_rows
