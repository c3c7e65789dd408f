"""Hash encoding of name columns to reduce shuffle size.

Parquet dictionary-encodes names, but a shuffle serializes the full string in every row. Each code is a hash
of the name, so encoding needs no join. Codes are checked for collisions before use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorhouse.functions.columns import all_not_null
from sensorhouse.model import NAME_COLUMNS
from sensorhouse.operators.bags import union_all
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.sources.staging import stage


class NameEncoder:
    """Map each distinct name in the ``columns`` of ``dfs`` to a unique long. Nulls are preserved.

    Codes do not preserve sort order and are only valid for names present in ``dfs``.
    """

    def __init__(self, *dfs: DataFrame, columns: Sequence[str] = NAME_COLUMNS):
        self._columns = columns
        names_df = union_all(
            df.select(F.explode(F.array(*self._named(df))).alias("name")) for df in dfs
        )
        self._names = stage(names_df.filter(all_not_null("name")).distinct())
        self._seed = 0
        while (
            not self._names.groupBy(self._code("name"))
            .count()
            .filter(F.col("count") > 1)
            .isEmpty()
        ):
            self._seed += 1

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the names in ``df`` with their codes."""
        return df.withColumns(
            {column: self._code(column) for column in self._named(df)}
        )

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the codes in ``columns`` with names. ``df`` is read repeatedly, so stage it if expensive."""
        decoded_df = df
        for column in columns:
            lookup_df = self._names.select(
                self._code("name").alias(column), F.col("name").alias("_name")
            )
            decoded_df = (
                skew_aware_join(decoded_df, lookup_df, column, keys_from=df)
                .withColumn(column, F.col("_name"))
                .drop("_name")
            )
        return decoded_df

    def _code(self, column: str) -> Column:
        return F.when(all_not_null(column), F.xxhash64(F.lit(self._seed), column))

    def _named(self, df: DataFrame) -> list[str]:
        return [column for column in self._columns if column in df.columns]
