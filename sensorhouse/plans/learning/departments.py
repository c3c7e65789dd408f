"""Department prediction for sensors with no stored department."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorhouse.functions.columns import value_at_max, all_not_null
from sensorhouse.functions.times import HOUR, to_ticks
from sensorhouse.model import DEPARTMENT, FEED, SENSOR
from sensorhouse.operators.codes import NameEncoder
from sensorhouse.operators.dimensions import with_name
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.sources.staging import resolve_output_folder, stage
from sensorhouse.sources.tables import read_table, write_result

# A feature is either a product at any time (null hour) or a product in a specific hour.
_FEATURE_COLUMNS = ["product_name", "hour"]


def extract_features(feed: DataFrame) -> DataFrame:
    """Return each serial's features with their row counts."""
    readings = feed.filter(all_not_null("sensor_serial", "product_name"))
    with_hour = readings.select(
        "sensor_serial",
        "product_name",
        F.coalesce(to_ticks("create_at", HOUR), F.lit(-1)).alias("hour"),
    )
    grouped = with_hour.groupingSets(
        [["sensor_serial", *_FEATURE_COLUMNS], ["sensor_serial", "product_name"]],
        "sensor_serial",
        *_FEATURE_COLUMNS
    )
    return grouped.count().filter(~F.col("hour").eqNullSafe(-1))


def train(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute a ``vote`` per feature and department: the department's share of the feature's labelled sensors, squared.

    Squaring lets a product exclusive to one department outweigh many products shared by all departments.
    """
    counts = stage(
        skew_aware_join(features, labels, "sensor_serial", "inner")
        .groupBy(*_FEATURE_COLUMNS, "department_name")
        .count()
    )
    # Each feature's window partition has at most one row per department.
    share = F.col("count") / F.sum("count").over(Window.partitionBy(*_FEATURE_COLUMNS))
    return counts.select(
        *_FEATURE_COLUMNS, "department_name", (share * share).alias("vote")
    )


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return the top-scoring department and its share of the votes for each serial with a known feature."""
    votes = skew_aware_join(
        features, model, _FEATURE_COLUMNS, "inner", match_nulls=True
    )
    # Decimal sums do not depend on row order, so ties resolve deterministically.
    scores = votes.groupBy("sensor_serial", "department_name").agg(
        F.sum(F.col("vote").cast("decimal(18,17)")).alias("score")
    )
    score = F.col("score")
    return scores.groupBy("sensor_serial").agg(
        value_at_max(score, "department_name").alias("predicted_department"),
        (F.max(score).cast("double") / F.sum(score).cast("double")).alias("confidence"),
    )


def learn_sensor_department(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on the product and hour features of registered sensors, then predict departments for unlabelled sensors.

    The feed's own department column is not read. A sensor that shares no products with a registered
    sensor falls back to the department with the most sensors, with confidence 0.
    """
    feed, sensor, department = (
        read_table(spark, data_dir, table) for table in (FEED, SENSOR, DEPARTMENT)
    )
    encoder = NameEncoder(feed, sensor, columns=("sensor_serial", "product_name"))
    features = stage(extract_features(encoder.encode(feed)))
    serials = (
        features.filter(F.isnull("hour"))
        .groupBy("sensor_serial")
        .agg(F.sum("count").alias("n_readings"))
    )
    registered = (
        with_name(encoder.encode(sensor), department, DEPARTMENT)
        .groupBy("sensor_serial")
        .agg(F.min("department_name").alias("department_name"))
    )
    serials = stage(serials.join(registered, "sensor_serial", "left"))
    labels = serials.filter(all_not_null("department_name")).drop("n_readings")
    unlabelled = serials.filter(F.isnull("department_name")).drop("department_name")

    out_dir = resolve_output_folder(spark, "learn_sensor_department", out_dir)
    model = write_result(
        encoder.decode(stage(train(features, labels)), "product_name"), out_dir, "model"
    )
    predictions = predict(
        skew_aware_join(features, unlabelled, "sensor_serial", "left_semi"),
        encoder.encode(model),
    )
    largest_department = (
        labels.groupBy("department_name")
        .count()
        .orderBy(F.desc("count"), "department_name")
        .limit(1)
    )
    suggestions = unlabelled.join(predictions, "sensor_serial", "left").select(
        "sensor_serial",
        "n_readings",
        F.coalesce(
            "predicted_department",
            largest_department.select("department_name").scalar(),
        ).alias("predicted_department"),
        F.coalesce("confidence", F.lit(0.0)).alias("confidence"),
    )
    return encoder.decode(stage(suggestions), "sensor_serial")
