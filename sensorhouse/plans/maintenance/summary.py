"""Incrementally maintain a materialized daily summary of ``reading_log``."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from sensorhouse.functions.times import day_of
from sensorhouse.model import LONG, READING_LOG, SENSOR, TIME, Table, build_schema
from sensorhouse.operators.bags import union_all
from sensorhouse.operators.dimensions import with_department_id
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.sources.staging import stage, stage_with_count
from sensorhouse.sources.tables import ParquetTable, collect_distinct_days
from sensorhouse.sources.warehouse import Warehouse

GROUP_KEYS = ["day", "department_id", "product_id"]
MEASURES = ["n_facts", "n_sensors", "first_expire"]
DAILY_SUMMARY = Table(
    "daily_summary",
    build_schema(
        day=DateType(),
        department_id=LONG,
        product_id=LONG,
        n_facts=LONG,
        n_sensors=LONG,
        first_expire=TIME,
    ),
    day_column="day",
)


class ChangeSet(NamedTuple):
    """The ``before`` and ``after`` images of a table's changed rows.

    Inserted rows appear only in ``after``, and deleted rows only in ``before``.
    """

    before: DataFrame
    after: DataFrame


def build_summary(summary: ParquetTable, warehouse: Warehouse) -> None:
    """Write the fact count, distinct sensor count and earliest expiry per day, department and product.

    Each fact takes its department from its sensor. Groups with null keys are included.
    """
    summary.replace(
        _aggregate_measures(
            _with_group_keys(warehouse.read(READING_LOG), warehouse.read(SENSOR))
        )
    )


def find_affected_groups(
    warehouse: Warehouse, fact_changes: ChangeSet, sensor_changes: ChangeSet
) -> DataFrame:
    """Return the old and new group keys of changed facts and of facts whose sensor was reassigned.

    Stored facts are scanned only if a sensor changed department, or a sensor with a department was inserted or deleted.
    """
    current_sensors = warehouse.read(SENSOR, "sensor_id", "department_id")
    before, after = (df.select(*current_sensors.columns) for df in sensor_changes)
    previous_sensors = stage(
        current_sensors.join(after, "sensor_id", "left_anti").union(before)
    )
    versions = before.toDF("sensor_id", "old").join(
        after.toDF("sensor_id", "new"), "sensor_id", "full"
    )
    reassigned_ids, n_reassigned = stage_with_count(
        versions.filter("old IS DISTINCT FROM new").select("sensor_id")
    )

    affected_dfs = [
        _with_group_keys(fact_changes.before, previous_sensors),
        _with_group_keys(fact_changes.after, current_sensors),
    ]
    if n_reassigned:
        reassigned_facts = skew_aware_join(
            warehouse.read(READING_LOG), reassigned_ids, "sensor_id", "left_semi"
        )
        reassigned_facts = stage(
            reassigned_facts.select(
                day_of("create_at").alias("create_at"), "product_id", "sensor_id"
            ).distinct()
        )
        affected_dfs += [
            _with_group_keys(reassigned_facts, previous_sensors),
            _with_group_keys(reassigned_facts, current_sensors),
        ]
    return stage(union_all(df.select(*GROUP_KEYS) for df in affected_dfs).distinct())


def refresh_summary(
    summary: ParquetTable,
    warehouse: Warehouse,
    fact_changes: ChangeSet,
    sensor_changes: ChangeSet,
) -> DataFrame:
    """Incrementally refresh the summary after ``fact_changes`` and ``sensor_changes`` were applied to the warehouse.

    Distinct counts and minimums cannot be updated by subtraction, so each affected group is recomputed
    from the stored facts for its day. Only day partitions with a changed group are rewritten.
    The refresh is idempotent and safe to retry after an interruption.

    Returns the changed groups, each with its ``action``: ``inserted``, ``updated`` or ``deleted``.
    """
    affected_groups = find_affected_groups(warehouse, fact_changes, sensor_changes)
    days = collect_distinct_days(affected_groups, "day")
    facts = _with_group_keys(
        warehouse.read_days(READING_LOG, days), warehouse.read(SENSOR)
    )
    versions = {
        "new": _aggregate_measures(
            skew_aware_join(
                facts, affected_groups, GROUP_KEYS, "left_semi", match_nulls=True
            )
        ),
        "old": skew_aware_join(
            summary.read(days),
            affected_groups,
            GROUP_KEYS,
            "left_semi",
            match_nulls=True,
        ),
    }
    new, old = (
        df.select(F.struct(*GROUP_KEYS), F.struct(*MEASURES)).toDF("key", name)
        for name, df in versions.items()
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("updated")
    )
    changed = new.join(old, "key", "full").filter(
        ~F.col("new").eqNullSafe(F.col("old"))
    )
    changed = stage(changed.select("key.*", "new.*", action.alias("action")))

    if days := collect_distinct_days(changed, "day"):
        unchanged = skew_aware_join(
            summary.read(days),
            changed.select(*GROUP_KEYS),
            GROUP_KEYS,
            "left_anti",
            match_nulls=True,
        )
        summary.replace(
            unchanged.unionByName(changed.filter("action != 'deleted'").drop("action")),
            days,
        )
    return changed.select(*GROUP_KEYS, "action")


def _with_group_keys(facts: DataFrame, sensor: DataFrame) -> DataFrame:
    return with_department_id(facts, sensor).withColumn("day", day_of("create_at"))


def _aggregate_measures(facts: DataFrame) -> DataFrame:
    measures = F.count("*"), F.count_distinct("sensor_id"), F.min("product_expire")
    return facts.groupBy(*GROUP_KEYS).agg(*measures).toDF(*GROUP_KEYS, *MEASURES)
