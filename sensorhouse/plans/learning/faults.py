"""Anomaly scoring to rank sensors by their deviation from the plant-wide baseline.

Each fault metric (``symptom``) is a count of events out of trials, such as late rows out of all rows.
For each metric, the model holds a baseline rate and an overdispersion factor: the spread across
sensors relative to sampling noise. Both use medians, so faulty sensors do not skew the baseline.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.columns import all_not_null
from sensorhouse.functions.readings import ingestion_delay, has_usual_shelf_life
from sensorhouse.functions.times import MINUTE
from sensorhouse.model import FEED
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.operators.numbering import add_row_numbers
from sensorhouse.plans.reports.sensors import measure_gaps
from sensorhouse.sources.staging import resolve_output_folder, stage
from sensorhouse.sources.tables import read_table, write_result

LATENESS_THRESHOLD = 10 * MINUTE

# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745

# Maps each metric to its (event count, trial count) columns in the per-sensor counts.
FAULT_METRICS = {
    "dropouts": ("dropped_minutes", "running_minutes"),
    "late": ("n_late", "n_timed"),
    "future": ("n_future", "n_timed"),
    "bad_expiry": ("n_bad_expiry", "n_timed"),
}


def compute_fault_metrics(feed: DataFrame) -> DataFrame:
    """Return one row per serial and ``symptom`` with its counts of ``events`` and trials (``chances``)."""
    counts = (
        feed.filter(all_not_null("sensor_serial", "create_at"))
        .groupBy("sensor_serial")
        .agg(
            F.count("*").alias("n_timed"),
            F.count_if(ingestion_delay() > F.lit(LATENESS_THRESHOLD)).alias("n_late"),
            F.count_if(F.col("create_at") > F.col("landed_at")).alias("n_future"),
            F.count_if(~has_usual_shelf_life()).alias("n_bad_expiry"),
        )
        .join(measure_gaps(feed), "sensor_serial")
        .withColumn("running_minutes", F.col("n_minutes") + F.col("dropped_minutes"))
    )
    metric_structs = [
        F.struct(
            F.lit(name).alias("symptom"),
            F.col(events_col).alias("events"),
            F.col(trials_col).alias("chances"),
        )
        for name, (events_col, trials_col) in FAULT_METRICS.items()
    ]
    return counts.select(
        "sensor_serial",
        F.col("n_timed").alias("n_readings"),
        F.inline(F.array(*metric_structs)),
    )


def train(metrics: DataFrame) -> DataFrame:
    """Estimate each metric's baseline (``normal_rate``) and overdispersion (``scatter``, at least 1)."""
    baseline_rates = stage(
        metrics.groupBy("symptom").agg(
            F.percentile_approx(_event_rate(), 0.5).alias("normal_rate")
        )
    )
    dispersion = F.greatest(
        F.percentile_approx(F.abs(_rate_z_score()), 0.5) / _NORMAL_MAD, F.lit(1.0)
    )
    return (
        skew_aware_join(metrics, baseline_rates, "symptom")
        .groupBy("symptom", "normal_rate")
        .agg(dispersion.alias("scatter"))
    )


def score(metrics: DataFrame, model: DataFrame) -> DataFrame:
    """Return each serial's fault rates, anomaly score (L2 norm of positive z-scores) and most anomalous metric."""
    excess_z_score = F.greatest(_rate_z_score() / F.col("scatter"), F.lit(0.0))
    metric_scores = {
        name: F.max(F.when(F.col("symptom") == name, excess_z_score))
        for name in FAULT_METRICS
    }
    top_metric = F.max(
        F.when(
            excess_z_score > 0, F.struct(excess_z_score.alias("surprise"), "symptom")
        )
    )["symptom"]
    return (
        skew_aware_join(metrics, model, "symptom")
        .groupBy("sensor_serial", "n_readings")
        .agg(
            *(
                F.max(F.when(F.col("symptom") == name, _event_rate())).alias(
                    f"{name}_rate"
                )
                for name in FAULT_METRICS
            ),
            F.sqrt(sum(value * value for value in metric_scores.values())).alias(
                "score"
            ),
            top_metric.alias("main_symptom"),
        )
    )


def learn_faulty_sensors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank all sensors, most anomalous first, by dropouts, late arrivals, future timestamps and bad expiry values.

    ``score`` is in standard deviations and accounts for sample size, so a sensor with one late row
    out of two does not rank first. Scores above about 4 are unlikely to be due to chance.
    """
    metrics = stage(compute_fault_metrics(read_table(spark, data_dir, FEED)))
    out_dir = resolve_output_folder(spark, "learn_faulty_sensors", out_dir)
    model = write_result(train(metrics), out_dir, "model")
    scores = score(metrics, model)
    return add_row_numbers(
        scores, "place", [F.desc("score"), "sensor_serial"]
    ).rows.select("place", *scores.columns)


def _event_rate() -> Column:
    return F.col("events") / F.col("chances")


def _rate_z_score() -> Column:
    """Return the rate's z-score against the baseline, using the variance-stabilising arcsine transform."""
    return (
        2
        * F.sqrt("chances")
        * (F.asin(F.sqrt(_event_rate())) - F.asin(F.sqrt("normal_rate")))
    )
