"""Evaluate the models on held-out data and check for data leakage."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from sensorhouse.plans.learning.departments import learn_sensor_department
from sensorhouse.plans.learning.faults import learn_faulty_sensors
from sensorhouse.plans.learning.products import learn_missing_product
from sensorhouse.plans.learning.shifts import NOMINAL_SHIFTS, cluster_sensor_shifts
from sensorhouse.plans.learning.volumes import forecast_department_volume
from sensorhouse.sources.tables import read_result
from tests.awkward import generate_edge_case_tables
from tests.support import at, to_multiset, connect_duckdb, reading, write_tables


def write_modified_tables(data_dir, transform_row):
    tables = generate_edge_case_tables(seed=0)
    return write_tables(
        data_dir,
        **{
            **tables,
            "sensor_feed": [transform_row(row) for row in tables["sensor_feed"]],
        },
    )


def test_department_predictions_meet_accuracy_threshold(spark, large_dir):
    connection = connect_duckdb(large_dir)
    labels = dict(
        connection.sql(
            """SELECT sensor_serial, min(department_name) FROM sensor JOIN department USING (department_id)
               WHERE department_name IS NOT NULL AND sensor_serial IN (SELECT sensor_serial FROM sensor_feed)
               GROUP BY ALL"""
        ).fetchall()
    )
    feed_stats = connection.sql(
        """SELECT sensor_serial, count(product_name), mode(department_name) FROM sensor_feed
           WHERE sensor_serial IS NOT NULL GROUP BY ALL HAVING count(product_name) > 0"""
    )
    unlabelled = {
        serial: (n, true_label)
        for serial, n, true_label in feed_stats.fetchall()
        if serial not in labels
    }
    rows = learn_sensor_department(spark, large_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (serial, n) for serial, (n, _) in unlabelled.items()
    )
    known_labels = set(labels.values())
    assert all(
        row.predicted_department in known_labels and 0 <= row.confidence <= 1
        for row in rows
    )

    is_correct = [
        row.predicted_department == true_label
        for row in rows
        if (true_label := unlabelled[row.sensor_serial][1]) in known_labels
    ]
    assert len(is_correct) >= 100 and np.mean(is_correct) >= 0.9


def test_feed_department_does_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    modified_dir = write_modified_tables(tmp_path, lambda row: (None, *row[1:]))
    assert to_multiset(learn_sensor_department(spark, modified_dir)) == to_multiset(
        learn_sensor_department(spark, awkward_dir)
    )


def test_held_out_product_predictions_meet_accuracy_threshold(
    spark, small_dir, tmp_path
):
    targets = connect_duckdb(small_dir).sql(
        """SELECT sensor_serial, create_at, list(product_name) FILTER (product_name IS NOT NULL) FROM sensor_feed
           WHERE sensor_serial IS NOT NULL AND create_at IS NOT NULL
           GROUP BY ALL HAVING minute(create_at) = 30 OR count(product_name) < count(*)"""
    )
    products = {(serial, time): names for serial, time, names in targets.fetchall()}
    rows = to_multiset(learn_missing_product(spark, small_dir, str(tmp_path)))
    assert sorted(row[:3] for row in rows.elements()) == sorted(
        (*key, key[1].minute == 30) for key in products
    )
    assert all(
        product is not None and 0 <= confidence <= 1 for *_, product, confidence in rows
    )

    is_correct = [
        row[3] in products[row[:2]] for row in rows if row[2] and products[row[:2]]
    ]
    assert len(is_correct) >= 500 and np.mean(is_correct) >= 0.8
    assert tuple(
        read_result(spark, str(tmp_path), "accuracy").first()
    ) == pytest.approx((len(is_correct), np.mean(is_correct)))


def test_held_out_products_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    modified_dir = write_modified_tables(
        tmp_path,
        lambda row: (
            (*row[:3], "other", *row[4:]) if row[2] and row[2].minute == 30 else row
        ),
    )
    predictions = to_multiset(learn_missing_product(spark, awkward_dir))
    assert to_multiset(learn_missing_product(spark, modified_dir)) == predictions
    assert all(row[3] is not None for row in predictions)


@pytest.mark.parametrize("scale", ["small_dir", "large_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    daily_counts = connect_duckdb(data_dir).sql(
        "SELECT department_name, create_at::DATE, count(*) FROM sensor_feed GROUP BY ALL"
    )
    volumes = {(department, day): n for department, day, n in daily_counts.fetchall()}
    rows = forecast_department_volume(spark, data_dir).collect()
    assert all(
        row.actual == volumes.get(row[:2], 0) and row.forecast >= 0 for row in rows
    )
    assert len(rows) == 7 * len({row.department_name for row in rows})

    baseline_error = sum(
        abs(
            row.actual
            - volumes.get((row.department_name, row.day - timedelta(days=7)), 0)
        )
        for row in rows
    )
    assert sum(abs(row.actual - row.forecast) for row in rows) < 0.9 * baseline_error


def test_held_out_week_does_not_leak_into_forecast(spark, awkward_dir, tmp_path):
    modified_dir = write_modified_tables(
        tmp_path,
        lambda row: (
            ("other", *row[1:]) if row[2] and row[2] >= datetime(2023, 1, 24) else row
        ),
    )
    before, after = (
        to_multiset(forecast_department_volume(spark, data_dir).drop("actual"))
        for data_dir in (awkward_dir, modified_dir)
    )
    assert before == after


@pytest.mark.parametrize("scale", ["small_dir", "awkward_dir"])
def test_clusters_fit_at_least_as_well_as_the_nominal_shifts(
    spark, request, tmp_path, scale
):
    data_dir = request.getfixturevalue(scale)
    hours = connect_duckdb(data_dir).sql(
        """SELECT sensor_serial, list(hour(create_at)) FROM sensor_feed
           WHERE sensor_serial IS NOT NULL AND create_at IS NOT NULL GROUP BY ALL HAVING count(*) >= 30"""
    )
    hourly_counts = {
        serial: np.bincount(values, minlength=24) for serial, values in hours.fetchall()
    }
    rows = cluster_sensor_shifts(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (serial, n.sum(), n.argmax()) for serial, n in hourly_counts.items()
    )
    assert (
        {row.cluster for row in rows}
        == {
            row.cluster
            for row in read_result(spark, str(tmp_path), "centres").collect()
        }
        == {0, 1, 2}
    )

    profiles = np.array(
        [hourly_counts[row.sensor_serial] / row.n_readings for row in rows]
    )

    def compute_inertia(labels):
        return sum(
            ((profiles[labels == label] - profiles[labels == label].mean(0)) ** 2).sum()
            for label in set(labels)
        )

    nominal_labels = np.argmax(
        [profiles[:, list(shift)].sum(1) for shift in NOMINAL_SHIFTS], axis=0
    )
    assert compute_inertia(
        np.array([row.cluster for row in rows])
    ) <= 1.001 * compute_inertia(nominal_labels)


def test_faulty_sensors_rank_above_healthy_and_low_volume_sensors(spark, tmp_path):
    rng = random.Random(5)

    def generate_readings(serial, skipped=0.03, late=0.05, future=0.0, wrong=0.005):
        for minute in range(300):
            delay = -420 if rng.random() < future else 90 if rng.random() < late else 1
            if rng.random() >= skipped:
                yield reading(
                    serial=serial,
                    time=at(minute),
                    shelf_days=5 if rng.random() < wrong else 88,
                    delay_minutes=delay,
                )

    fault_rates = {
        "dropouts": {"skipped": 0.3},
        "late": {"late": 0.5},
        "future": {"future": 0.2},
        "bad_expiry": {"wrong": 0.2},
    }
    feed = [row for n in range(60) for row in generate_readings(f"sound{n}")]
    feed += [
        row
        for name, rates in fault_rates.items()
        for row in generate_readings(name, **rates)
    ]
    feed += [
        reading(serial="tiny", delay_minutes=90),
        reading(serial="tiny", time=at(1)),
        reading(serial=None),
    ]

    ranked = sorted(
        learn_faulty_sensors(spark, write_tables(tmp_path, sensor_feed=feed)).collect()
    )
    assert [row.place for row in ranked] == list(range(1, 66))
    assert {row.sensor_serial: row.main_symptom for row in ranked[:4]} == {
        name: name for name in fault_rates
    }
    assert ranked[3].score > 5 > ranked[4].score
