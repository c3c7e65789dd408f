"""Job registry. Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from sensorhouse.plans.estimates.sketches import (
    approx_delay_quantiles,
    approx_distinct_counts,
    approx_heavy_hitters,
    approx_stored_fact_filter,
)
from sensorhouse.plans.feed.archive import feed_archive_loaded
from sensorhouse.plans.feed.deliveries import (
    feed_latest_deliveries,
    late_arrival_report,
    minute_coverage,
)
from sensorhouse.plans.feed.generator import synthetic_readings
from sensorhouse.plans.feed.layout import (
    feed_merge_late_days,
    feed_read_nanos,
    feed_write_slices,
)
from sensorhouse.plans.feed.repair import expiry_repair, fill_missing_departments
from sensorhouse.plans.feed.series import sensor_minute_series
from sensorhouse.plans.feed.validation import (
    fact_key_collisions,
    feed_profile,
    feed_validate,
    name_length_check,
)
from sensorhouse.plans.integrity.content import (
    unused_dimension_rows,
    validation_sample,
    warehouse_reconcile,
)
from sensorhouse.plans.integrity.keys import (
    foreign_key_check,
    log_id_gaps,
    primary_key_check,
    unique_serial_check,
    warehouse_audit,
)
from sensorhouse.plans.learning.departments import learn_sensor_department
from sensorhouse.plans.learning.faults import learn_faulty_sensors
from sensorhouse.plans.learning.products import learn_missing_product
from sensorhouse.plans.learning.shifts import cluster_sensor_shifts
from sensorhouse.plans.learning.volumes import forecast_department_volume
from sensorhouse.plans.loading.dimensions import department_product_load, sensor_load
from sensorhouse.plans.loading.facts import assign_log_ids, datalog_new_facts
from sensorhouse.plans.loading.loads import (
    warehouse_first_load,
    warehouse_load,
    warehouse_load_database,
    warehouse_load_incremental,
)
from sensorhouse.plans.loading.previews import load_dry_run, load_preflight
from sensorhouse.plans.loading.reloads import warehouse_reload_database
from sensorhouse.plans.loading.restart import warehouse_load_restart
from sensorhouse.plans.loading.series import warehouse_load_series
from sensorhouse.plans.loading.strict import warehouse_load_strict
from sensorhouse.plans.maintenance.compaction import warehouse_compact
from sensorhouse.plans.maintenance.exports import (
    database_export,
    database_sync,
    warehouse_denormalize,
)
from sensorhouse.plans.maintenance.merges import (
    product_merge_variants,
    sensor_department_upsert,
    staged_readings_merge,
)
from sensorhouse.plans.maintenance.restatement import warehouse_restate
from sensorhouse.plans.maintenance.retention import purge_expired_readings
from sensorhouse.plans.maintenance.rollback import warehouse_rollback
from sensorhouse.plans.maintenance.stamps import (
    datalog_load_history,
    datalog_remove_replays,
    datalog_restore_reading_time,
)
from sensorhouse.plans.reports.departments import (
    daily_volume_anomalies,
    department_peak_activity,
    sensor_weekly_churn,
)
from sensorhouse.plans.reports.products import (
    product_changeovers,
    product_runs,
    shelf_life_profile,
    top_products_per_department,
)
from sensorhouse.plans.reports.sensors import (
    roster_completeness,
    sensor_department_history,
    sensor_dropouts,
    sensor_roster,
    silent_sensors,
)
from sensorhouse.plans.reports.stored import (
    department_summary,
    expiry_calendar,
    readings_rollup,
)
from sensorhouse.plans.tracing.exposure import expired_product_exposure
from sensorhouse.plans.tracing.lines import production_line_groups
from sensorhouse.plans.tracing.misspellings import misspelled_product_groups
from sensorhouse.plans.tracing.recall import recall_spread
from sensorhouse.plans.tracing.similarity import similar_sensors
from sensorhouse.streaming.load import stream_warehouse_load
from sensorhouse.streaming.readings import stream_deduplicate, stream_expiry_mismatches
from sensorhouse.streaming.tallies import (
    stream_department_conflicts,
    stream_hourly_counts,
    stream_sensor_status,
    stream_unknown_names,
)
from sensorhouse.streaming.windows import stream_fault_alerts, stream_sensor_sessions

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        department_product_load,
        sensor_load,
        datalog_new_facts,
        assign_log_ids,
        warehouse_load,
        warehouse_load_incremental,
        warehouse_first_load,
        warehouse_load_database,
        warehouse_reload_database,
        load_dry_run,
        load_preflight,
        warehouse_load_restart,
        warehouse_load_series,
        warehouse_load_strict,
        feed_latest_deliveries,
        late_arrival_report,
        minute_coverage,
        synthetic_readings,
        feed_read_nanos,
        feed_write_slices,
        feed_merge_late_days,
        feed_archive_loaded,
        sensor_minute_series,
        expiry_repair,
        fill_missing_departments,
        feed_validate,
        feed_profile,
        name_length_check,
        fact_key_collisions,
        warehouse_reconcile,
        unused_dimension_rows,
        validation_sample,
        primary_key_check,
        unique_serial_check,
        foreign_key_check,
        warehouse_audit,
        log_id_gaps,
        warehouse_denormalize,
        database_export,
        database_sync,
        warehouse_restate,
        warehouse_compact,
        warehouse_rollback,
        staged_readings_merge,
        sensor_department_upsert,
        product_merge_variants,
        purge_expired_readings,
        datalog_load_history,
        datalog_remove_replays,
        datalog_restore_reading_time,
        department_peak_activity,
        daily_volume_anomalies,
        sensor_weekly_churn,
        top_products_per_department,
        shelf_life_profile,
        product_runs,
        product_changeovers,
        sensor_roster,
        roster_completeness,
        silent_sensors,
        sensor_dropouts,
        sensor_department_history,
        department_summary,
        readings_rollup,
        expiry_calendar,
        expired_product_exposure,
        production_line_groups,
        misspelled_product_groups,
        recall_spread,
        similar_sensors,
        approx_distinct_counts,
        approx_delay_quantiles,
        approx_heavy_hitters,
        approx_stored_fact_filter,
        learn_sensor_department,
        learn_faulty_sensors,
        learn_missing_product,
        cluster_sensor_shifts,
        forecast_department_volume,
        stream_warehouse_load,
        stream_deduplicate,
        stream_expiry_mismatches,
        stream_hourly_counts,
        stream_sensor_status,
        stream_unknown_names,
        stream_department_conflicts,
        stream_fault_alerts,
        stream_sensor_sessions,
    )
}


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query that defines a job's expected result, or None if there is none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
