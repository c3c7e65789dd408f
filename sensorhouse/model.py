"""Schemas, keys and constraints for the sensor feed and the warehouse tables.

    department 1--n sensor 1--n facts n--1 product

Timestamps are timezone-naive. Name comparisons are sensitive to case, whitespace and Unicode normalization.
"""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
TIME = TimestampNTZType()

# Feed specification: name lengths in characters, shelf lives in days and the covered date range.
NAME_LENGTHS = {"department_name": 32, "sensor_serial": 64, "product_name": 16}
SHELF_LIFE_DAYS = (87, 88, 89)
PERIOD_START = datetime(2023, 1, 1)
PERIOD_END = datetime(2023, 1, 31)

# Maximum name length in the warehouse, in characters.
MAX_NAME_LENGTH = 255

NAME_COLUMNS = tuple(NAME_LENGTHS)
READING_COLUMNS = (
    "department_name",
    "sensor_serial",
    "create_at",
    "product_name",
    "product_expire",
)
DELIVERY_COLUMNS = ("file_name", "landed_at")


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema and warehouse constraints.

    ``id_column`` is the surrogate primary key and ``name_column`` the unique natural key. A table
    references each of its ``parents`` through a foreign key named after the parent's ``id_column``.
    Its files are partitioned by the date of ``day_column``.
    """

    name: str
    schema: StructType
    id_column: str | None = None
    name_column: str | None = None
    parents: tuple["Table", ...] = ()
    day_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        return [column for column in self.columns if column != self.id_column]

    def named(self, name: str) -> "Table":
        """Return a copy of this table definition with a different name."""
        return replace(self, name=name)


READING_SCHEMA = build_schema(
    department_name=TEXT,
    sensor_serial=TEXT,
    create_at=TIME,
    product_name=TEXT,
    product_expire=TIME,
)

# The landing folder as a single table. A delivery is identified by file_name and landed_at.
FEED = Table(
    "sensor_feed",
    StructType([*READING_SCHEMA, *build_schema(file_name=TEXT, landed_at=TIME)]),
)

# Legacy feed files, with timestamps in nanoseconds since the Unix epoch.
FEED_NANOS = Table(
    "feed_nanos",
    build_schema(
        department_name=TEXT,
        sensor_serial=TEXT,
        create_at=LONG,
        product_name=TEXT,
        product_expire=LONG,
    ),
)

DEPARTMENT = Table(
    "department",
    build_schema(department_id=LONG, department_name=TEXT),
    "department_id",
    "department_name",
)
PRODUCT = Table(
    "product",
    build_schema(product_id=LONG, product_name=TEXT),
    "product_id",
    "product_name",
)
SENSOR = Table(
    "sensor",
    build_schema(sensor_id=LONG, sensor_serial=TEXT, department_id=LONG),
    "sensor_id",
    "sensor_serial",
    parents=(DEPARTMENT,),
)

# Listed in load order: parents before their children.
DIMENSIONS = (DEPARTMENT, PRODUCT, SENSOR)

# Fact table where create_at is the load time. Loads look up its rows by expiry.
DATALOG = Table(
    "datalog",
    build_schema(
        log_id=LONG,
        create_at=TIME,
        product_id=LONG,
        sensor_id=LONG,
        product_expire=TIME,
    ),
    "log_id",
    parents=(PRODUCT, SENSOR),
    day_column="product_expire",
)

# Fact table where create_at is the event time of the reading.
READING_LOG = replace(DATALOG, name="reading_log", day_column="create_at")

# Unvalidated exports from another warehouse instance.
SENSOR_STAGED = SENSOR.named("sensor_staged")
READING_STAGED = READING_LOG.named("reading_staged")

# Columns that match a fact to its source reading, in datalog and reading_log respectively.
STAMPED_KEY = ("product_id", "sensor_id", "product_expire")
READING_KEY = ("create_at", *STAMPED_KEY)
