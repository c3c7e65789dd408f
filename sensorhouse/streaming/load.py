"""Streaming ingestion into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sensorhouse.model import DIMENSIONS, PRODUCT, READING_LOG, SENSOR
from sensorhouse.operators.dimensions import with_dimension_names
from sensorhouse.plans.loading.facts import FactRule
from sensorhouse.plans.loading.loader import load_feed
from sensorhouse.sources.staging import resolve_output_folder
from sensorhouse.sources.warehouse import ParquetWarehouse
from sensorhouse.streaming.base import FeedStream


class WarehouseLoad(FeedStream):
    """Loads each micro-batch into the warehouse in ``out_dir``: new dimension rows, then every row as a fact.

    Facts and quarantined rows are committed under the batch id, and dimension rows are only inserted
    if missing, so replaying a batch after a restart is idempotent.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.warehouse = ParquetWarehouse(spark, out_dir, (*DIMENSIONS, READING_LOG))

    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        load_feed(
            batch_df, self.warehouse, FactRule.EVERY_ROW, label=f"batch{batch_id}"
        )

    def outputs(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"load": feed_df.writeStream.foreachBatch(self.load_batch)}

    def result(self) -> DataFrame:
        facts_df = with_dimension_names(
            *(self.warehouse.read(table) for table in (READING_LOG, PRODUCT, SENSOR))
        )
        return facts_df.select(
            "log_id", "create_at", "sensor_serial", "product_name", "product_expire"
        )


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the feed into copies of the dimensions and an empty fact table, loading each row exactly once.

    Returns the stored facts with dimension names in place of ids.
    """
    out_dir = resolve_output_folder(spark, "stream_warehouse_load", out_dir)
    ParquetWarehouse.copy_of(spark, data_dir, out_dir, DIMENSIONS)
    return WarehouseLoad(spark, out_dir).replay(data_dir)
