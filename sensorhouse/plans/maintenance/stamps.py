"""Repair ``datalog`` after timestamped loads, which replay readings and overwrite the reading time with the load time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorhouse.functions.columns import (
    value_at_max,
    zero_if_null,
    all_not_null,
    sum_if,
)
from sensorhouse.functions.times import to_ticks
from sensorhouse.model import DATALOG, FEED, PRODUCT, SENSOR, STAMPED_KEY
from sensorhouse.operators.codes import NameEncoder
from sensorhouse.operators.dimensions import with_dimension_names
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.operators.running import with_preceding_aggregates
from sensorhouse.plans.maintenance.retention import move_to_archive
from sensorhouse.sources.staging import resolve_output_folder, stage
from sensorhouse.sources.tables import read_table, write_result
from sensorhouse.sources.warehouse import ParquetWarehouse


def datalog_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct load history from load timestamps: new keys, replayed rows and dropped keys per load.

    A load that is missing keys from the previous load was probably interrupted.
    """
    facts = (
        read_table(spark, data_dir, DATALOG)
        .filter(all_not_null("create_at"))
        .withColumnRenamed("create_at", "load_at")
    )
    # The window sees one row per key and load, regardless of how many duplicates each load stored.
    previous_load_at = F.lag("load_at").over(
        Window.partitionBy(*STAMPED_KEY).orderBy("load_at")
    )
    id_range = [
        F.min("min_log_id").alias("min_log_id"),
        F.max("max_log_id").alias("max_log_id"),
    ]
    load_transitions = stage(
        facts.groupBy(*STAMPED_KEY, "load_at")
        .agg(
            F.count("*").alias("rows"),
            F.min("log_id").alias("min_log_id"),
            F.max("log_id").alias("max_log_id"),
        )
        .withColumn("seen_last", previous_load_at)
        .groupBy("load_at", "seen_last")
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("keys"), *id_range)
    )
    loads = load_transitions.groupBy("load_at").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("keys").alias("n_keys"),
        sum_if(F.isnull("seen_last"), "keys").alias("n_new_keys"),
        sum_if(all_not_null("seen_last"), "rows").alias("n_replayed_rows"),
        *id_range,
    )
    previous_load_aggs = {"before": (F.max, F.struct("load_at", "n_keys"))}
    return (
        with_preceding_aggregates(loads, [], to_ticks("load_at"), previous_load_aggs)
        .withColumn("seen_last", F.col("before.load_at"))
        .join(
            load_transitions.select("load_at", "seen_last", "keys"),
            ["load_at", "seen_last"],
            "left",
        )
        .withColumn(
            "n_dropped_keys", zero_if_null("before.n_keys") - zero_if_null("keys")
        )
        .select(
            "load_at",
            "n_rows",
            "n_keys",
            "n_new_keys",
            "n_replayed_rows",
            "n_dropped_keys",
            "min_log_id",
            "max_log_id",
        )
    )


def mark_replays(datalog: DataFrame) -> DataFrame:
    """Add ``is_replay``, which is false only in the load with the most rows for a key (ties: the earliest).

    Duplicate keys within a single load are genuine repeated readings.
    """
    load_with_most_rows = value_at_max("count", "create_at")
    replayed_keys = stage(
        datalog.groupBy(*STAMPED_KEY, "create_at")
        .count()
        .groupBy(*STAMPED_KEY)
        .agg(load_with_most_rows.alias("kept_load"), F.count("*").alias("n_loads"))
        .filter(F.col("n_loads") > 1)
    )
    is_replay = all_not_null("n_loads") & ~F.col("create_at").eqNullSafe(
        F.col("kept_load")
    )
    return skew_aware_join(
        datalog, replayed_keys, STAMPED_KEY, match_nulls=True
    ).select(*datalog.columns, is_replay.alias("is_replay"))


def datalog_remove_replays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the facts duplicated by reruns and retries, and return the remaining facts."""
    out_dir = resolve_output_folder(spark, "datalog_remove_replays", out_dir)
    warehouse = ParquetWarehouse.copy_of(spark, data_dir, out_dir, [DATALOG])
    move_to_archive(
        warehouse,
        DATALOG,
        stage(mark_replays(warehouse.read(DATALOG)).filter("is_replay")),
    )
    return warehouse.read(DATALOG)


def find_reading_times(facts: DataFrame, feed: DataFrame) -> DataFrame:
    """Find each fact's candidate reading times: the distinct feed times for its natural key that landed by load time.

    Adds their count as ``n_candidates`` and their minimum as ``earliest``. Running aggregates over a
    per-key timeline of arrivals and loads avoid a many-to-many join between facts and candidates.
    """
    key_columns = ["sensor_serial", "product_name", "product_expire"]
    arrivals = (
        feed.filter(all_not_null(*key_columns, "create_at"))
        .groupBy(*key_columns, F.col("create_at").alias("candidate"))
        .agg(F.min("landed_at").alias("at"))
    )
    loads = facts.filter(all_not_null(*key_columns, "create_at")).select(
        *key_columns, F.col("create_at").alias("at")
    )
    timeline = stage(
        arrivals.unionByName(loads, allowMissingColumns=True)
        .groupBy(*key_columns, "at")
        .agg(
            F.count("candidate").alias("n_now"),
            F.min("candidate").alias("now"),
            F.max(F.isnull("candidate")).alias("is_load"),
        )
    )
    running_aggs = {"n_before": (F.sum, "n_now"), "before": (F.min, "now")}
    cumulative = with_preceding_aggregates(
        timeline, key_columns, to_ticks("at"), running_aggs, mostly_small=True
    )
    candidate_stats = cumulative.filter("is_load").select(
        *key_columns,
        F.col("at").alias("create_at"),
        (zero_if_null("n_before") + F.col("n_now")).alias("n_candidates"),
        F.least("before", "now").alias("earliest"),
    )
    return skew_aware_join(facts, candidate_stats, [*key_columns, "create_at"]).fillna(
        0, ["n_candidates"]
    )


def datalog_restore_reading_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``datalog`` with its load time and, where the feed match is unambiguous, the original reading time.

    A fact is ``restored`` if exactly one time in the feed matches its sensor, product and expiry and
    had landed by load time, ``ambiguous`` if several do, and ``unmatched`` if none does.
    """
    datalog, feed, product, sensor = (
        read_table(spark, data_dir, t) for t in (DATALOG, FEED, PRODUCT, SENSOR)
    )
    encoder = NameEncoder(
        feed, product, sensor, columns=("sensor_serial", "product_name")
    )
    feed, product, sensor = map(encoder.encode, (feed, product, sensor))
    n_candidates = F.col("n_candidates")
    status = (
        F.when(n_candidates == 1, "restored")
        .when(n_candidates > 1, "ambiguous")
        .otherwise("unmatched")
    )
    restored = find_reading_times(
        stage(with_dimension_names(datalog, product, sensor)), feed
    ).select(
        "log_id",
        F.col("create_at").alias("loaded_at"),
        "n_candidates",
        status.alias("status"),
        F.when(n_candidates == 1, F.col("earliest")).alias("reading_at"),
        *STAMPED_KEY,
    )
    out_dir = resolve_output_folder(spark, "datalog_restore_reading_time", out_dir)
    return write_result(restored, out_dir, "restored_datalog").drop(*STAMPED_KEY)
