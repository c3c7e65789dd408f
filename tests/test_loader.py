from collections import Counter

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorhouse.functions.times import moment
from sensorhouse.model import DATALOG, DIMENSIONS, FEED, PRODUCT, READING_LOG, SENSOR
from sensorhouse.operators.dimensions import with_dimension_names
from sensorhouse.plans.loading.series import load_new_deliveries
from sensorhouse.plans.loading.strict import warehouse_load_strict
from sensorhouse.sources.tables import read_table
from sensorhouse.sources.warehouse import ParquetWarehouse
from tests.support import at, to_multiset, make_feed, reading, write_tables

BASE = [
    reading("d1", "s1", at(0), "p1", 89),
    reading("d1", "s1", at(0), "p1", 89),
    reading("d1", "s2", at(0), "p2", 87),
    reading("d2", "s3", at(0), "p1", 88),
]
ALL_NEW = reading("d3", "s4", at(1), "p3", 89)
SAME_EXPIRY = reading("d1", "s1", at(days=1), "p1", 88)
MOVED = reading("d2", "s1", at(days=2), "p1", 89)
NO_PRODUCT = reading("d1", "s1", at(days=3), None, 89)
NO_DEPARTMENT = reading(None, "s5", at(days=4), "p1", 89)
TOO_LONG = reading("d1", "s1", at(days=5), "x" * 256, 89)

# Each scenario lists the batches in load order, the (department, product, sensor, fact) row counts after
# strict loads and after incremental loads, and the constraint that fails the last strict load, if any.
SCENARIOS = {
    "unchanged reload": ([BASE, BASE], (2, 2, 3, 4), (2, 2, 3, 4), None),
    "one more row": ([BASE, [*BASE, ALL_NEW]], (3, 3, 4, 9), (3, 3, 4, 5), None),
    "new reading with an old expiry": (
        [BASE, [SAME_EXPIRY]],
        (2, 2, 3, 4),
        (2, 2, 3, 5),
        None,
    ),
    "sensor moves": ([BASE, [MOVED]], (2, 2, 3, 4), (2, 2, 3, 5), "unique"),
    "null product": ([[*BASE, NO_PRODUCT]] * 2, (2, 4, 3, 10), (2, 2, 3, 5), None),
    "null department": (
        [[*BASE, NO_DEPARTMENT]] * 2,
        (4, 2, 4, 5),
        (2, 2, 4, 5),
        "unique",
    ),
    "name too long": ([BASE, [TOO_LONG]], (2, 2, 3, 4), (2, 2, 3, 4), "length"),
    "no rows": ([[]], (0, 0, 0, 0), (0, 0, 0, 0), None),
}


def make_warehouse(spark, warehouse_dir, fact_table=READING_LOG):
    return ParquetWarehouse(spark, str(warehouse_dir), (*DIMENSIONS, fact_table))


def stored_readings(warehouse):
    facts_df = with_dimension_names(
        *(warehouse.read(table) for table in (READING_LOG, PRODUCT, SENSOR))
    )
    return to_multiset(
        facts_df.select("sensor_serial", "create_at", "product_name", "product_expire")
    )


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_strict_load_reports_failed_constraint_and_trims_trailing_spaces(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", sensor_feed=[*BASE, MOVED, reading(product="x" * 255 + "  ")]
    )
    assert set(
        to_multiset(warehouse_load_strict(spark, data_dir, str(tmp_path / "out")))
    ) == {
        ("department", "loaded", 2, None, 0),
        ("product", "loaded", 3, None, 0),
        ("sensor", "refused", 0, "unique", 1),
        ("datalog", "not reached", 0, None, 0),
    }
    assert "x" * 255 in {
        name
        for _, name in to_multiset(read_table(spark, str(tmp_path / "out"), PRODUCT))
    }


def test_skips_already_loaded_deliveries(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    assert load_new_deliveries(make_feed(spark, BASE), warehouse).rows_read == 4
    assert load_new_deliveries(make_feed(spark, BASE), warehouse) is None
    assert (
        load_new_deliveries(make_feed(spark, [*BASE, ALL_NEW]), warehouse).rows_read
        == 1
    )


def make_scattered_feed(spark, n_rows, day_offset):
    """Generate distinct readings in 32 partitions, each containing rows from every day."""
    row_id = F.col("id")
    event_time = moment(at(0)) + F.make_dt_interval(
        day_offset.cast("int"), secs=F.pmod(F.xxhash64(row_id), F.lit(86_400))
    )
    columns = [
        F.lit("d1"),
        (row_id % 97).cast("string"),
        event_time,
        (row_id % 89).cast("string"),
        event_time,
        F.lit("file"),
        event_time,
    ]
    return spark.range(0, n_rows, numPartitions=32).select(*columns).toDF(*FEED.columns)


def files_per_day(warehouse, table):
    return Counter(path.split("/")[-2] for path in warehouse.read(table).inputFiles())


names = st.sampled_from([None, "", "a", "A", "a ", "x" * 256])
rows = st.lists(
    st.builds(
        reading,
        names,
        names,
        st.sampled_from([None, at(0), at(1)]),
        names,
        st.sampled_from([None, 88]),
    )
)
