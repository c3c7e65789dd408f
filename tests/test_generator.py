import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from sensorhouse.model import DEPARTMENT, NAME_LENGTHS, PERIOD_END, PRODUCT, SENSOR
from sensorhouse.plans.feed import generator
from sensorhouse.plans.feed.generator import (
    PlantConfig,
    generate_feed,
    generate_sensor_slots,
    synthetic_feed,
    synthetic_readings,
)
from sensorhouse.sources.tables import read_table
from tests.support import at, to_multiset

SMALL_PLANT = PlantConfig(departments=4, products=10)


def test_generates_5_to_29_slots_per_department_with_a_few_duplicate_serials(spark):
    slots = generate_sensor_slots(spark, PlantConfig(departments=400)).collect()
    slot_counts = Counter(slot.department_name for slot in slots)
    assert len(slot_counts) == 400 and set(slot_counts.values()) == set(range(5, 30))
    departments_by_serial = defaultdict(set)
    for slot in slots:
        departments_by_serial[slot.sensor_serial].add(slot.department_name)
    assert {len(names) for names in departments_by_serial.values()} == {1}
    assert 0.01 < 1 - len(departments_by_serial) / len(slots) < 0.03


def test_generates_a_valid_row_per_sensor_slot_per_minute(hostile):
    # The period spans the DST gap in the session time zone.
    start = at(days=69) + timedelta(minutes=95)
    rows = (
        generate_feed(hostile, SMALL_PLANT, start, start + timedelta(minutes=130))
        .toArrow()
        .to_pylist()
    )
    expected_slots = to_multiset(
        generate_sensor_slots(hostile, SMALL_PLANT).drop("slot")
    )
    slots_by_minute = defaultdict(Counter)
    for row in rows:
        slots_by_minute[row["create_at"]][
            row["department_name"], row["sensor_serial"]
        ] += 1
    assert slots_by_minute == {
        start + timedelta(minutes=minute): expected_slots for minute in range(131)
    }

    assert all(
        re.fullmatch(f"[a-z]{{{n}}}", row[column])
        for row in rows
        for column, n in NAME_LENGTHS.items()
    )
    assert len({row["product_name"] for row in rows}) == 10
    assert {row["product_expire"] - row["create_at"] for row in rows} == {
        timedelta(days=n) for n in (87, 88, 89)
    }


def test_output_depends_on_seed_not_partitioning(spark, monkeypatch):
    baseline = to_multiset(generate_feed(spark, SMALL_PLANT, at(0), at(60)))
    monkeypatch.setattr(generator, "ROWS_PER_TASK", 100)
    assert to_multiset(generate_feed(spark, SMALL_PLANT, at(0), at(60))) == baseline
    assert (
        not to_multiset(generate_feed(spark, PlantConfig(4, 10, seed=1), at(0), at(60)))
        & baseline
    )


def test_rejects_end_before_start(spark):
    with pytest.raises(ValueError):
        generate_feed(spark, SMALL_PLANT, at(1), at(0))


def test_synthetic_feed_approximates_stored_sensor_count_without_reusing_serials(
    spark, small_dir, tmp_path
):
    rows = synthetic_feed(
        spark, small_dir, str(tmp_path), timedelta(minutes=9)
    ).collect()
    stored_serials = {
        row.sensor_serial for row in read_table(spark, small_dir, SENSOR).collect()
    }
    assert 0.6 < len(rows) / 10 / len(stored_serials) < 1.4
    assert not stored_serials & {row.sensor_serial for row in rows}
    assert len(list(tmp_path.glob("slices/label=*/*.parquet"))) == 10


def test_synthetic_readings_use_every_stored_sensor_and_stored_names_only(
    spark, awkward_dir
):
    rows = synthetic_readings(spark, awkward_dir).toArrow().to_pylist()
    departments, products = (
        dict(read_table(spark, awkward_dir, table).collect())
        for table in (DEPARTMENT, PRODUCT)
    )
    sensors = [
        row
        for row in read_table(spark, awkward_dir, SENSOR).collect()
        if row.sensor_serial is not None
    ]
    assert Counter(
        (row["department_name"], row["sensor_serial"], row["create_at"]) for row in rows
    ) == Counter(
        (
            departments.get(sensor.department_id),
            sensor.sensor_serial,
            PERIOD_END + timedelta(minutes=minute),
        )
        for sensor in sensors
        for minute in range(1, 61)
    )
    assert {row["product_name"] for row in rows} == set(products.values()) - {None}
