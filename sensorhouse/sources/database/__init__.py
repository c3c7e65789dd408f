"""Relational database access over JDBC, using standard SQL that targets PostgreSQL and Derby."""

from sensorhouse.sources.database.client import (
    SETTINGS_PREFIX,
    Connection,
    RefusedError,
)

__all__ = ["SETTINGS_PREFIX", "Connection", "RefusedError"]
