"""Forecasts of reading volumes for upcoming loads."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.times import DAY, day_of, moment
from sensorhouse.model import FEED
from sensorhouse.plans.reports.departments import FIRST_DAY, daily_volumes
from sensorhouse.sources.staging import resolve_output_folder, stage
from sensorhouse.sources.tables import read_table, write_result

LAST_KNOWN_DAY = date(2023, 1, 23)


def is_weekend() -> Column:
    return (F.weekday("day") >= 5).alias("is_weekend")


def train(volumes: DataFrame) -> DataFrame:
    """Compute a weekday and a weekend ``forecast`` for each department with at least one reading.

    Production lines run in short bursts, so daily counts are noisy and pooling similar days works
    better than modelling each day of the week. The forecast averages the median, which is robust to
    spikes, and the mean, which handles departments that often have no readings.
    """
    forecasts = volumes.groupBy("department_name", is_weekend()).agg(
        ((F.avg("n_readings") + F.median("n_readings")) / 2).alias("forecast")
    )
    return forecasts.join(
        volumes.filter(F.col("n_readings") > 0), "department_name", "left_semi"
    )


def forecast_department_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_known: date = LAST_KNOWN_DAY,
) -> DataFrame:
    """Return each department's forecast and actual reading counts for the seven days after ``last_known``."""
    volumes = stage(
        daily_volumes(
            read_table(spark, data_dir, FEED), FIRST_DAY, last_known + 7 * DAY
        )
    )
    is_training_day = F.col("day") <= day_of(moment(last_known))
    out_dir = resolve_output_folder(spark, "forecast_department_volume", out_dir)
    model = write_result(train(volumes.filter(is_training_day)), out_dir, "model")
    actuals = volumes.filter(~is_training_day).select(
        "department_name", "day", F.col("n_readings").alias("actual"), is_weekend()
    )
    return actuals.join(model, ["department_name", "is_weekend"]).drop("is_weekend")
