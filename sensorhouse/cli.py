"""Command-line interface: ``python -m sensorhouse`` or ``spark-submit sensorhouse/__main__.py``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from sensorhouse.jobs import JOBS
from sensorhouse.model import DATALOG, DIMENSIONS, PERIOD_END, PERIOD_START, READING_LOG
from sensorhouse.plans.feed.generator import PlantConfig, generate_feed
from sensorhouse.plans.feed.screening import validate_files
from sensorhouse.plans.loading.facts import FactRule
from sensorhouse.plans.loading.loader import (
    MOVED_SENSORS,
    SET_ASIDE,
    load_feed,
    record_report,
)
from sensorhouse.plans.loading.loads import table_counts
from sensorhouse.plans.loading.series import LOADED_DELIVERIES
from sensorhouse.plans.loading.strict import load_strictly
from sensorhouse.plans.maintenance.compaction import (
    compact_partitions,
    compact_unpartitioned,
)
from sensorhouse.plans.maintenance.rollback import roll_back
from sensorhouse.session import get_or_create_session
from sensorhouse.sources.database import (
    SETTINGS_PREFIX,
    Connection,
    Database,
    DatabaseWarehouse,
)
from sensorhouse.sources.feed import SLICE_LENGTHS, read_feed, write_slices
from sensorhouse.sources.tables import ParquetTable
from sensorhouse.sources.warehouse import ParquetWarehouse
from sensorhouse.streaming.load import WarehouseLoad
from sensorhouse.streaming.readings import Deduplication, ExpiryMismatches
from sensorhouse.streaming.tallies import (
    DepartmentConflicts,
    HourlyCounts,
    SensorStatus,
    UnknownNames,
)
from sensorhouse.streaming.windows import FaultAlerts, SensorSessions

STREAMS = {
    "warehouse_load": WarehouseLoad,
    "deduplicate": Deduplication,
    "expiry_mismatches": ExpiryMismatches,
    "fault_alerts": FaultAlerts,
    "sensor_sessions": SensorSessions,
    "hourly_counts": HourlyCounts,
    "sensor_status": SensorStatus,
    "unknown_names": UnknownNames,
    "department_conflicts": DepartmentConflicts,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("sensorhouse").setLevel(logging.INFO)
    options.act(get_or_create_session(), options)


def _run_generate(spark: SparkSession, options: Namespace) -> None:
    plant = PlantConfig(options.departments, options.products, options.seed)
    written_df = write_slices(
        generate_feed(spark, plant, options.start, options.end),
        options.feed,
        options.slice,
    )
    print(f"wrote {written_df.count()} readings to {options.feed}")


def _run_load(spark: SparkSession, options: Namespace) -> None:
    is_strict = options.rule == "strict"
    rule = FactRule.STAMPED if is_strict else FactRule(options.rule)
    tables = (*DIMENSIONS, rule.table)
    if options.database:
        connection = Connection.from_session(spark)
        if connection is None:
            raise SystemExit(f"--database needs the setting {SETTINGS_PREFIX}url")
        warehouse = DatabaseWarehouse(
            Database(spark, connection), options.warehouse, tables
        )
    else:
        warehouse = ParquetWarehouse(spark, options.warehouse, tables)
    warehouse.create()
    if options.database and options.index_days:
        warehouse.database.index_days(rule.table)

    feed = read_feed(spark, options.feed, options.nanoseconds)
    if is_strict:
        load_strictly(feed, warehouse, options.load_time)
    else:
        record_report(
            load_feed(
                feed, warehouse, rule, load_time=options.load_time, report_moves=True
            ),
            warehouse,
        )
    table_counts(warehouse, tables).show()


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    for table in (READING_LOG, DATALOG):
        compact_partitions(
            ParquetTable(spark, options.warehouse, table), options.rows_per_file
        )
    for table in (*DIMENSIONS, SET_ASIDE, MOVED_SENSORS, LOADED_DELIVERIES):
        compact_unpartitioned(ParquetTable(spark, options.warehouse, table))


def _run_screen(spark: SparkSession, options: Namespace) -> None:
    validate_files(spark, options.landing, options.out).files.groupBy(
        "status"
    ).count().show()


def _run_rollback(spark: SparkSession, options: Namespace) -> None:
    warehouse = ParquetWarehouse(
        spark, options.warehouse, (*DIMENSIONS, DATALOG, READING_LOG)
    )
    for table, count in roll_back(warehouse, options.archive, options.cut_off).items():
        print(f"moved {count} rows of {table} to {options.archive}")


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    job_cls = STREAMS[options.stream]
    if job_cls is UnknownNames and not options.warehouse:
        raise SystemExit("unknown_names needs --warehouse")
    stream = (
        job_cls(spark, options.out, options.warehouse)
        if job_cls is UnknownNames
        else job_cls(spark, options.out)
    )
    if options.every:
        stream.start(
            options.landing, timedelta(seconds=options.every), options.max_bytes
        )
        spark.streams.awaitAnyTermination()
    else:
        stream.catch_up(options.landing, options.max_bytes)


def _run_job(spark: SparkSession, options: Namespace) -> None:
    job = JOBS[options.job]
    if options.out and "out_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} writes nothing itself; keep its result with --save"
        )
    result_df = job(
        spark, options.data, **({"out_dir": options.out} if options.out else {})
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="sensorhouse",
        description="Load, check and report on a feed of sensor readings.",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    generate = commands.add_parser("generate", help="write a synthetic feed")
    generate.add_argument("feed", help="the folder to replace")
    generate.add_argument("--departments", type=int, default=PlantConfig.departments)
    generate.add_argument("--products", type=int, default=PlantConfig.products)
    generate.add_argument("--seed", type=int, default=PlantConfig.seed)
    generate.add_argument("--start", type=datetime.fromisoformat, default=PERIOD_START)
    generate.add_argument(
        "--end",
        type=datetime.fromisoformat,
        default=PERIOD_END,
        help="the last minute, included",
    )
    generate.add_argument(
        "--slice",
        choices=SLICE_LENGTHS,
        default="hour",
        help="the time that one folder covers",
    )
    generate.set_defaults(act=_run_generate)

    load = commands.add_parser(
        "load", help="load a feed folder into a warehouse, which is created if absent"
    )
    load.add_argument("feed")
    load.add_argument(
        "warehouse",
        help="the warehouse's folder; with --database it takes the journal only",
    )
    load.add_argument(
        "--rule",
        choices=[*(rule.value for rule in FactRule), "strict"],
        default="incremental",
    )
    load.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        help="the stamp of a stamped or strict load",
    )
    load.add_argument(
        "--nanoseconds", action="store_true", help="the files hold nanosecond times"
    )
    load.add_argument(
        "--database",
        action="store_true",
        help=f"load into the database in {SETTINGS_PREFIX}*",
    )
    load.add_argument(
        "--index-days",
        action="store_true",
        help="give the database's facts an index on their day",
    )
    load.set_defaults(act=_run_load)

    compact = commands.add_parser(
        "compact", help="rewrite a warehouse's tables as few large files"
    )
    compact.add_argument("warehouse")
    compact.add_argument("--rows-per-file", type=int, default=10_000_000)
    compact.set_defaults(act=_run_compact)

    screen = commands.add_parser(
        "screen", help="pass on a landing folder's good files and quarantine the others"
    )
    screen.add_argument("landing")
    screen.add_argument(
        "out", help="the folder for screened_feed, screened_files and quarantine"
    )
    screen.set_defaults(act=_run_screen)

    rollback = commands.add_parser(
        "rollback", help="undo the stamped loads from a time on"
    )
    rollback.add_argument("warehouse")
    rollback.add_argument("archive", help="the folder that takes the removed rows")
    rollback.add_argument(
        "cut_off", type=datetime.fromisoformat, help="the earliest load time to undo"
    )
    rollback.set_defaults(act=_run_rollback)

    follow = commands.add_parser("follow", help="run a stream on a landing folder")
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument("landing")
    follow.add_argument("out", help="the folder for the stream's outputs and progress")
    follow.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running; otherwise catch up and stop",
    )
    follow.add_argument(
        "--max-bytes", type=int, help="the most that one batch reads of a backlog"
    )
    follow.add_argument(
        "--warehouse", help="the data folder whose names unknown_names knows"
    )
    follow.set_defaults(act=_run_stream)

    run = commands.add_parser("run", help="run a job on a data folder")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data")
    run.add_argument("--out", help="the folder for the tables that the job writes")
    run.add_argument(
        "--save", help="a new folder for the result; otherwise its first rows are shown"
    )
    run.set_defaults(act=_run_job)
    return parser
