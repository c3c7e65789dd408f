"""A table with one row per key, maintained by streaming upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sensorhouse.model import Table
from sensorhouse.sources.tables import ParquetTable, conform_to_schema


class UpsertTable:
    """Merges each micro-batch with the existing rows and rewrites the whole table.

    Suitable for dimension-sized tables. Upserts are idempotent, so replaying a batch has no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        key: Sequence[str],
    ):
        self.key = list(key)
        self._stored = ParquetTable(
            spark, folder, Table(name, StructType.fromDDL(schema))
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows by key, using null-safe equality. ``updates_df`` must have one row per key."""
        table = self._stored.table
        union_df = (
            conform_to_schema(updates_df, table)
            .withColumn("_age", F.lit(0))
            .union(self.read().withColumn("_age", F.lit(1)))
        )
        latest = F.min_by(
            F.struct(*(column for column in table.columns if column not in self.key)),
            "_age",
        )
        self._stored.replace(
            union_df.groupBy(*self.key)
            .agg(latest.alias("latest"))
            .select(*self.key, "latest.*")
        )

    def follow(self, agg_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the updated groups of a streaming aggregation after each micro-batch."""
        return agg_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self.upsert(batch_df)
        )

    def read(self) -> DataFrame:
        return self._stored.read()
