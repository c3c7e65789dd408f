import random
from dataclasses import replace
from datetime import date

import pytest

from sensorhouse.model import DIMENSIONS, READING_LOG
from sensorhouse.session import temporary_settings
from sensorhouse.sources.database import (
    SETTINGS_PREFIX,
    Connection,
)
from sensorhouse.sources.database.client import DatabaseClient
from sensorhouse.sources.tables import read_table
from tests.support import at


@pytest.fixture
def uploads(monkeypatch):
    """Record the row count of each database insert during the test."""
    row_counts = []
    original_insert = DatabaseClient.insert

    def record_insert(client, table, df):
        row_counts.append(df.count())
        original_insert(client, table, df)

    monkeypatch.setattr(DatabaseClient, "insert", record_insert)
    return row_counts


@pytest.fixture
def queries(monkeypatch):
    """Record the queries sent over the direct connection during the test."""
    sent_queries = []
    original_numbers = DatabaseClient.numbers
    monkeypatch.setattr(
        DatabaseClient,
        "numbers",
        lambda client, query: sent_queries.append(query)
        or original_numbers(client, query),
    )
    return sent_queries


def make_sensor_facts(spark, n_rows):
    return spark.range(n_rows).toDF("sensor_id")


# Each value is (IDs, maximum number of aggregate queries). Each extra query narrows a bucket by at least 32x.
ID_PATTERNS = {
    "dense": (range(5, 6005), 1),
    "scattered": (random.Random(0).sample(range(10**12), 6000), 1),
    "clustered": ([*range(4500), *range(2**33, 2**33 + 1500)], 1),
    "clustered and patchy": ([*range(4500), *range(2**33, 2**33 + 3000, 2)], 2),
    "nested": (
        [-(2**63), 2**63 - 1, *range(-3000, 3000, 3), *(n**4 for n in range(10, 4008))],
        64 // 5,
    ),
}


def test_connection_reads_session_config_and_hides_password_in_repr(spark):
    # The URL and password are dummy test values.
    settings = {
        "url": "jdbc:example:plant",
        "password": "made-up",
        "numPartitions": "5",
    }
    with temporary_settings(
        spark, {SETTINGS_PREFIX + key: value for key, value in settings.items()}
    ):
        connection = Connection.from_session(spark)
    assert connection == Connection(
        "jdbc:example:plant", {"password": "made-up"}, max_connections=5
    )
    assert "made-up" not in repr(connection)
    assert Connection.from_session(spark) is None
