"""Small edge-case tables designed to maximize collisions. All names and corruptions are synthetic.

Low-cardinality names and a few short time intervals make ties, duplicates and near matches common.
The feed is heavily skewed toward one row and one serial, and the stored tables violate every
constraint that is not guaranteed.
"""

import random
from datetime import datetime, timedelta

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
EPOCH = datetime(1970, 1, 1)

DEPARTMENTS = ["a" * 32, "b" * 32, "c" * 32, "d" * 32]
SERIALS = [letter * 64 for letter in "abcdefghijkl"]
PRODUCTS = [letter * 16 for letter in "abcdefghij"]

EDGE_CASE_NAMES = [
    None,
    None,
    "",
    " ",
    "é",
    "é",
    "\U0001f600",
    "￮",
    "x" * 255,
    "é" * 255,
    "a\x00b",
    "a\x00c",
]
OVERLONG_NAMES = ["x" * 256, "x" * 255 + "  ", "x" * 255 + " \t", "\U0001f600" * 256]

# Covers midnights, a Monday, the period boundaries, and New York's DST gap and overlap.
INTERVAL_STARTS = [
    datetime(2022, 12, 31, 23, 45),
    datetime(2023, 1, 8, 23, 40),
    datetime(2023, 1, 10, 6, 10),
    datetime(2023, 1, 12, 23, 30),
    datetime(2023, 1, 24, 14, 15),
    datetime(2023, 1, 30, 23, 30),
    datetime(2023, 3, 12, 1, 45),
    datetime(2023, 11, 5, 1, 30),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    feed = _generate_feed(rng)
    department = _generate_dimension(rng, DEPARTMENTS[:3], first_id=-2)
    product = _generate_dimension(
        rng,
        [*PRODUCTS[:8], "A" * 16, " " + "b" * 16 + "\t", "unused", "É"],
        first_id=2**40,
    )
    department_ids = [row[0] for row in department]
    sensor = [
        (
            sensor_id,
            serial,
            rng.choice([*department_ids, None, max(department_ids) + 1]),
        )
        for sensor_id, serial in _generate_dimension(
            rng, [*SERIALS[:9], "unused"], first_id=1
        )
    ]

    def make_fact(row: tuple, timestamp: datetime | None) -> tuple:
        return (
            timestamp,
            _sample_foreign_key(rng, product, row[3]),
            _sample_foreign_key(rng, sensor, row[1]),
            row[4],
        )

    readings = [make_fact(row, row[2]) for row in rng.choices(feed, k=900)]
    timestamps = [
        None,
        datetime(2023, 1, 9),
        datetime(2023, 1, 9, 0, 20),
        datetime(2023, 1, 13),
        datetime(2023, 2, 1),
    ]
    feed_sample = rng.sample(feed, 250)
    reading_log = _with_ids(rng, readings)
    staged = [
        (
            rng.choice([log_id, log_id, log_id + 1, None]),
            *rng.choice([values, values, rng.choice(readings)]),
        )
        for log_id, *values in rng.choices(reading_log, k=200)
    ]
    return {
        "sensor_feed": feed,
        "feed_nanos": [_to_nanoseconds(rng, row) for row in rng.choices(feed, k=300)],
        "department": department,
        "product": product,
        "sensor": sensor,
        "datalog": _with_ids(
            rng,
            [
                make_fact(row, rng.choice(timestamps))
                for row in rng.choices(feed_sample, k=900)
            ],
        ),
        "reading_log": reading_log,
        "sensor_staged": [
            (
                rng.choice([row[0], row[0], 50, 51, None]),
                rng.choice([row[1], row[1], "new"]),
                rng.choice([row[2], 99]),
            )
            for row in rng.choices(sensor, k=40)
        ],
        "reading_staged": staged + staged[:20],
    }


def _generate_feed(rng: random.Random) -> list[tuple]:
    rows = []
    for start in INTERVAL_STARTS:
        for dept_idx, department in enumerate(DEPARTMENTS):
            product_sequence = [
                product
                for _ in range(25)
                for product in [rng.choice(PRODUCTS[dept_idx : dept_idx + 7])]
                * rng.randint(1, 5)
            ]
            for minute in range(rng.randint(5, 45)):
                for sensor_idx, serial in enumerate(
                    SERIALS[3 * dept_idx : 3 * dept_idx + 3]
                ):
                    n_readings = rng.choice([0, 1, 1, 1, 1, 2]) * (
                        4 if serial == SERIALS[0] else 1
                    )
                    timestamp, product = (
                        start + minute * MINUTE,
                        product_sequence[minute - sensor_idx],
                    )
                    rows += [
                        _generate_row(rng, department, serial, timestamp, product)
                        for _ in range(n_readings)
                    ]

    resent_files = rng.sample(sorted({row[5] for row in rows}), 40)
    rows += [
        (*row[:6], row[6] + 2 * HOUR)
        for row in rows
        if row[5] in resent_files and rng.random() < 0.97
    ]
    timestamp = INTERVAL_STARTS[2] + 5 * MINUTE
    rows += [
        (
            DEPARTMENTS[0],
            SERIALS[0],
            timestamp,
            PRODUCTS[0],
            timestamp + 88 * DAY,
            "copies",
            timestamp + MINUTE,
        )
    ] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_row(
    rng: random.Random, department: str, serial: str, timestamp: datetime, product: str
) -> tuple:
    def maybe_replace(probability: float, default, *alternatives):
        return rng.choice(alternatives) if rng.random() < probability else default

    def maybe_corrupt(name: str, pool: list[str]) -> str | None:
        name = maybe_replace(
            0.03,
            name,
            *pool,
            name.upper(),
            name + "\n",
            name[1:],
            "z" + name[1:],
            "zz" + name[2:],
        )
        return maybe_replace(
            0.005,
            maybe_replace(0.04, name, *EDGE_CASE_NAMES, None, None, None),
            *OVERLONG_NAMES,
        )

    file_name = maybe_replace(
        0.02,
        f"{timestamp:%Y-%m-%d %H-%M-%S}.parquet",
        "upload.parquet",
        "Upload.parquet",
    )
    boundary_delays = [
        0 * HOUR,
        10 * MINUTE,
        HOUR,
        2 * HOUR,
        DAY,
        72 * HOUR,
        72 * HOUR + MICROSECOND,
        9 * DAY,
    ]
    landed_at = timestamp + maybe_replace(
        0.1, MINUTE + 250 * MICROSECOND, *boundary_delays
    )
    create_at = maybe_replace(
        0.06,
        timestamp,
        timestamp + MICROSECOND,
        timestamp + MINUTE / 2,
        timestamp + 7 * HOUR,
        EPOCH,
        EPOCH - MINUTE / 4,
        None,
    )
    shelf_life = maybe_replace(
        0.05,
        rng.choice([87, 88, 89]) * DAY,
        0 * DAY,
        -DAY,
        84 * DAY,
        90 * DAY,
        88 * DAY + MICROSECOND,
    )
    expiry = maybe_replace(
        0.04,
        (create_at or timestamp) + shelf_life,
        None,
        datetime(2099, 12, 31),
        datetime(9999, 12, 1),
    )
    return (
        maybe_corrupt(department, DEPARTMENTS),
        maybe_corrupt(serial, SERIALS),
        create_at,
        maybe_corrupt(product, PRODUCTS),
        expiry,
        file_name,
        landed_at,
    )


def _generate_dimension(
    rng: random.Random, names: list[str], first_id: int
) -> list[tuple]:
    """Generate rows with non-contiguous IDs, two null names, two duplicated names and one overlong name."""
    names = [*names, *names[:2], None, None, "", "é", OVERLONG_NAMES[0]]
    rng.shuffle(names)
    return [(first_id + 3 * i, name) for i, name in enumerate(names)]


def _sample_foreign_key(
    rng: random.Random, dimension: list[tuple], name: str | None
) -> int | None:
    """Return an ID matching ``name``, if any, or occasionally an orphan key equal to the next ID to be assigned."""
    if rng.random() < 0.03:
        return dimension[-1][0] + 1
    return rng.choice(
        [row[0] for row in dimension if name is not None and row[1] == name] or [None]
    )


def _with_ids(rng: random.Random, facts: list[tuple]) -> list[tuple]:
    rows, log_id = [], -5000
    for fact in facts:
        log_id += rng.choice([2, 3, 4096, 2**29, 2**47]) if rng.random() < 0.1 else 1
        rows.append((log_id, *fact))
    rng.shuffle(rows)
    return rows


def _to_nanoseconds(rng: random.Random, row: tuple) -> tuple:
    def to_epoch_nanos(timestamp: datetime | None) -> int | None:
        if timestamp is None or timestamp.year > 2200:
            return None
        return (timestamp - EPOCH) // MICROSECOND * 1000 + rng.choice(
            [0, 0, 0, 999, -1]
        )

    return row[0], row[1], to_epoch_nanos(row[2]), row[3], to_epoch_nanos(row[4])
