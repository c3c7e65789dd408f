import random
from collections import Counter, defaultdict

import pytest

from sensorhouse.model import READING_LOG, SENSOR
from sensorhouse.plans.maintenance.summary import (
    DAILY_SUMMARY,
    ChangeSet,
    build_summary,
    refresh_summary,
    find_affected_groups,
)
from sensorhouse.sources.tables import ParquetTable, create_small_df
from sensorhouse.sources.warehouse import ParquetWarehouse
from tests.support import at, to_multiset


def summarised(facts, sensors) -> dict:
    department_by_sensor = {sensor[0]: sensor[2] for sensor in sensors}
    groups = defaultdict(list)
    for _, time, product, sensor, expiry in facts:
        groups[time and time.date(), department_by_sensor.get(sensor), product].append(
            (sensor, expiry)
        )
    return {
        group: (
            len(rows),
            len({s for s, _ in rows} - {None}),
            min((e for _, e in rows if e), default=None),
        )
        for group, rows in groups.items()
    }


def setup_refresh_scenario(spark, directory, facts, sensors):
    """Build the summary from the old facts and sensors, then load their new versions into the warehouse.

    Return the stale summary, the warehouse and a change set for each table.
    """
    warehouse = ParquetWarehouse(spark, directory, (SENSOR, READING_LOG))
    summary = ParquetTable(spark, directory, DAILY_SUMMARY)
    versions = [(READING_LOG, facts), (SENSOR, sensors)]
    changes = []
    for table, (before, _) in versions:
        warehouse.replace(table, create_small_df(spark, table.schema, before))
    build_summary(summary, warehouse)
    for table, (before, after) in versions:
        warehouse.replace(table, create_small_df(spark, table.schema, after))
        diffs = set(before) - set(after), set(after) - set(before)
        changes.append(
            ChangeSet(*(create_small_df(spark, table.schema, rows) for rows in diffs))
        )
    return summary, warehouse, *changes


@pytest.mark.parametrize("session, seed", [("spark", 0), ("hostile", 1)])
def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    request, tmp_path, session, seed
):
    spark = request.getfixturevalue(session)
    rng = random.Random(seed)

    def make_fact(log_id):
        times = [None, *(at(days=day) for day in range(6))]
        return (
            log_id,
            rng.choice(times),
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, *range(14)]),
            rng.choice(times),
        )

    def make_sensor(sensor_id):
        return sensor_id, "serial", rng.choice([None, 1, 2, 3])

    def make_versions(make_row, count):
        before = list(map(make_row, range(count)))
        retained_rows = [
            make_row(row[0]) if rng.random() < 0.2 else row
            for row in before
            if rng.random() < 0.85
        ]
        return before, [*retained_rows, make_row(count), make_row(count + 1)]

    facts = make_versions(make_fact, 150)
    sensors = make_versions(make_sensor, 10)
    summary, *refresh_args = setup_refresh_scenario(
        spark, str(tmp_path), facts, sensors
    )
    old, new = map(summarised, facts, sensors)
    expected_actions = {
        (
            *group,
            (
                "inserted"
                if group not in old
                else "updated" if group in new else "deleted"
            ),
        )
        for group in old | new
        if old.get(group) != new.get(group)
    }
    assert (
        to_multiset(refresh_summary(summary, *refresh_args))
        == Counter(expected_actions)
        and len({row[-1] for row in expected_actions}) == 3
    )
    assert to_multiset(summary.read()) == Counter(
        (*group, *measures) for group, measures in new.items()
    )

    files = set(tmp_path.rglob("*.parquet"))
    assert (
        refresh_summary(summary, *refresh_args).isEmpty()
        and set(tmp_path.rglob("*.parquet")) == files
    )


def test_refresh_recomputes_only_affected_groups_and_prunes_other_partitions(
    spark, tmp_path
):
    unchanged_facts = [(2, at(days=1), 1, 1, None), (3, at(0), 9, 1, None)]
    facts = [(1, at(0), 1, 1, None), *unchanged_facts], [
        (1, at(0), 2, 1, None),
        *unchanged_facts,
    ]
    sensors = [(1, "old serial", 7)], [(1, "new serial", 7)]
    summary, warehouse, *changes = setup_refresh_scenario(
        spark, str(tmp_path), facts, sensors
    )
    for path in tmp_path.glob("*/day=2023-01-03/*.parquet"):
        path.write_text("deliberately corrupted, so that reading it fails")

    day = at(0).date()
    assert set(to_multiset(find_affected_groups(warehouse, *changes))) == {
        (day, 7, 1),
        (day, 7, 2),
    }
    refresh_summary(summary, warehouse, *changes)
    assert set(to_multiset(summary.read({"2023-01-02"}))) == {
        (day, 7, 2, 1, 1, None),
        (day, 7, 9, 1, 1, None),
    }
