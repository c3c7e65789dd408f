"""Test reports and integrity checks on synthetic rows, with hand-computed results for ties, nulls and boundaries."""

from collections import Counter
from datetime import date

import pytest

from sensorhouse.jobs import JOBS
from tests.support import at, to_multiset, reading, write_tables


def fact(log_id, time=None, product=None, sensor=None, expire=None) -> tuple:
    return log_id, time, product, sensor, expire


def readings_at_minutes(*minutes, **overrides) -> list[tuple]:
    return [reading(time=at(minute), **overrides) for minute in minutes]


def readings_for_products(serial: str, products: str) -> list[tuple]:
    return [reading(serial=serial, product=product) for product in products]


DAY = date(2023, 1, 2)


def test_skewed_serial_with_alternating_departments_gets_one_version_per_reading(
    hostile, tmp_path
):
    rows = [reading("ab"[n % 2], time=at(n)) for n in range(3000)]
    expected = Counter(
        ("s1", n + 1, "ab"[n % 2], at(n), at(n + 1) if n < 2999 else None, 1)
        for n in range(3000)
    )
    assert (
        to_multiset(
            JOBS["sensor_department_history"](
                hostile, write_tables(tmp_path, sensor_feed=rows)
            )
        )
        == expected
    )
