"""Imputation of missing product names in readings.

Products are made in runs, so each candidate product is scored by its presence pattern at the same
sensor in the two minutes before and after a reading. The model holds each pattern's observed hit rate.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorhouse.functions.columns import (
    truncate_divide,
    value_at_max,
    one_bit,
    all_not_null,
)
from sensorhouse.functions.times import MINUTE, to_ticks
from sensorhouse.model import FEED
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.operators.minutes import pack_minutes, unpack_minutes
from sensorhouse.sources.staging import resolve_output_folder, stage
from sensorhouse.sources.tables import read_table, write_result

log = logging.getLogger(__name__)

HELD_OUT_MINUTE = 30

# A pattern has one bit per minute, from two minutes before the target to two minutes after.
_CONTEXT_RADIUS_MINUTES = 2
_FULL_PATTERN_MASK = 0b11111
_SAME_MINUTE_MASK = 0b00100
_ADJACENT_MINUTES_MASK = 0b01010


def build_hourly_presence_bitmaps(labelled_readings: DataFrame) -> DataFrame:
    """Build a 64-bit presence bitmap per serial, product and hour: 60 minutes plus two on either side."""
    minute = F.col("minute")
    hours = F.array_distinct(
        F.array(
            truncate_divide(minute - _CONTEXT_RADIUS_MINUTES, 60),
            truncate_divide(minute + _CONTEXT_RADIUS_MINUTES, 60),
        )
    )
    minute_bit = one_bit(minute - F.col("hour") * 60 + _CONTEXT_RADIUS_MINUTES)
    return (
        labelled_readings.withColumn("minute", to_ticks("create_at", MINUTE))
        .withColumn("hour", F.explode(hours))
        .groupBy("sensor_serial", "product_name", "hour")
        .agg(F.bit_or(minute_bit).alias("presence"))
    )


def extract_context_patterns(
    presence: DataFrame, packed_minutes: DataFrame
) -> DataFrame:
    """For each minute in ``packed_minutes``, return the products in its context window and their ``pattern``."""
    pattern = F.call_function(
        "shiftrightunsigned", F.col("presence"), (F.col("minute") % 60).cast("int")
    )
    return (
        unpack_minutes(
            skew_aware_join(
                presence, packed_minutes, ["sensor_serial", "hour"], "inner"
            )
        )
        .select(
            "sensor_serial",
            "minute",
            "product_name",
            pattern.bitwiseAND(_FULL_PATTERN_MASK).alias("pattern"),
        )
        .filter(F.col("pattern") != 0)
    )


def train(presence: DataFrame) -> DataFrame:
    """Mask each labelled minute in turn and estimate how often each pattern predicts a product read in it."""
    labelled_minutes = presence.groupBy("sensor_serial", "hour").agg(
        F.shiftright(F.bit_or("presence"), _CONTEXT_RADIUS_MINUTES).alias("minutes")
    )
    pattern = F.col("pattern")
    is_correct = pattern.bitwiseAND(_SAME_MINUTE_MASK) != 0
    return (
        extract_context_patterns(presence, labelled_minutes)
        .filter(pattern != _SAME_MINUTE_MASK)
        .groupBy(pattern.bitwiseAND(~_SAME_MINUTE_MASK).alias("pattern"))
        .agg(
            F.count("*").alias("n_cases"),
            ((F.count_if(is_correct) + 1) / (F.count("*") + 2)).alias("confidence"),
        )
    )


def predict(targets: DataFrame, presence: DataFrame, model: DataFrame) -> DataFrame:
    """Add the most likely product and a confidence to each target (a serial and timestamp).

    If the context window has no product, fall back to the sensor's most common one, then to the plant's.
    """
    pattern = F.col("pattern")
    # Treat another slot's reading in the same minute as presence in both adjacent minutes.
    in_same_minute = pattern.bitwiseAND(_SAME_MINUTE_MASK) != 0
    model_pattern = F.when(
        in_same_minute, pattern.bitwiseOR(_ADJACENT_MINUTES_MASK) - _SAME_MINUTE_MASK
    ).otherwise(pattern)
    candidates = extract_context_patterns(
        presence, stage(pack_minutes(targets, ["sensor_serial"]))
    ).withColumn("pattern", model_pattern)
    scored = skew_aware_join(candidates, model, "pattern").fillna(0.5, ["confidence"])
    top_candidates = _select_top_product(
        scored, ["sensor_serial", "minute"], "confidence"
    ).toDF("sensor_serial", "minute", "nearby", "sum")

    sensor_weights = presence.groupBy("sensor_serial", "product_name").agg(
        F.sum(F.bit_count("presence")).alias("weight")
    )
    sensor_fallback = _select_top_product(
        sensor_weights, ["sensor_serial"], "weight"
    ).toDF("sensor_serial", "usual", "total")
    global_weights = sensor_weights.groupBy("product_name").agg(
        F.sum("weight").alias("weight")
    )
    global_fallback = global_weights.select(value_at_max("weight", "product_name"))

    targets_with_minute = targets.withColumn("minute", to_ticks("create_at", MINUTE))
    joined = skew_aware_join(
        targets_with_minute, stage(top_candidates), ["sensor_serial", "minute"]
    )
    joined = skew_aware_join(
        joined, stage(sensor_fallback), "sensor_serial", keys_from=targets
    )
    return joined.select(
        *targets.columns,
        F.coalesce(
            "nearby.product_name", "usual.product_name", global_fallback.scalar()
        ).alias("predicted_product"),
        F.coalesce(
            -F.col("nearby.rank"), -F.col("usual.rank") / F.col("total"), F.lit(0.0)
        ).alias("confidence"),
    )


def learn_missing_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the product for readings that lack one and for the holdout set (minute 30 of every hour).

    Holdout labels are used only to compute the ``accuracy``, which is saved alongside
    the ``model``.
    """
    out_dir = resolve_output_folder(spark, "learn_missing_product", out_dir)
    is_held_out = F.col("held_out")
    readings = read_table(spark, data_dir, FEED).filter(
        all_not_null("sensor_serial", "create_at")
    )
    readings = readings.withColumn("held_out", F.minute("create_at") == HELD_OUT_MINUTE)

    presence = stage(
        build_hourly_presence_bitmaps(
            readings.filter(~is_held_out & all_not_null("product_name"))
        )
    )
    model = write_result(train(presence), out_dir, "model")
    targets = stage(
        readings.filter(is_held_out | F.isnull("product_name"))
        .select("sensor_serial", "create_at", "held_out")
        .distinct()
    )
    predictions = stage(predict(targets, presence, model))

    accuracy = write_result(
        _compute_accuracy(
            predictions, readings.filter(is_held_out & all_not_null("product_name"))
        ),
        out_dir,
        "accuracy",
    )
    log.info("held-out readings: %s", accuracy.first())
    return predictions


def _select_top_product(df: DataFrame, keys: list[str], weight_col: str) -> DataFrame:
    """Return the highest-weighted product (ties broken by name) and the total weight for each key."""
    top_product = F.min(F.struct((-F.col(weight_col)).alias("rank"), "product_name"))
    return df.groupBy(*keys).agg(
        top_product.alias("best"), F.sum(weight_col).alias("total")
    )


def _compute_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute accuracy, counting a prediction as correct if it matches any label for its serial and timestamp."""
    join_keys = ["sensor_serial", "create_at"]
    evaluated = (
        skew_aware_join(
            labels.select(*join_keys, "product_name"), predictions, join_keys
        )
        .groupBy(*join_keys)
        .agg(
            F.max(F.col("product_name").eqNullSafe(F.col("predicted_product"))).alias(
                "is_right"
            )
        )
    )
    return evaluated.agg(
        F.count("*").alias("n_held_out"),
        F.avg(F.col("is_right").cast("double")).alias("accuracy"),
    )
