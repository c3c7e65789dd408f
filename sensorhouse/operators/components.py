"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.sources.staging import stage, stage_with_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (a, b) with a ``component``, identified by a member node.

    Each iteration orders the nodes randomly, picks the minimum of each node and its neighbours as its
    representative, and relabels the edges. This removes a constant fraction of the nodes, so even a long chain
    converges in O(log n) iterations on shrinking data. A high-degree node costs no more than an aggregation.
    """
    mappings: list[DataFrame] = []
    edges_df, n_edges = _deduplicate_edges(edges_df)
    while n_edges or not mappings:
        representatives_df = stage(
            _choose_representatives(edges_df, seed=len(mappings))
        )
        mappings.append(representatives_df)
        contracted_df = edges_df
        for endpoint in ("a", "b"):
            contracted_df = _relabel_nodes(
                contracted_df, endpoint, representatives_df, keys_from=edges_df
            )
        edges_df, n_edges = _deduplicate_edges(contracted_df)

    components_df = mappings.pop()
    while mappings:
        components_df = stage(_relabel_nodes(mappings.pop(), "leader", components_df))
    return components_df.withColumnRenamed("leader", "component")


def _deduplicate_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    non_loop_edges_df = edges_df.filter(F.col("a") != F.col("b"))
    return stage_with_count(
        non_loop_edges_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _choose_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(seed), endpoint).alias("place"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        )
    )
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints_df.groupBy("node").agg(F.min("first")["node"].alias("leader"))


def _relabel_nodes(
    df: DataFrame,
    column: str,
    representatives_df: DataFrame,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Replace the nodes in ``column`` with their representatives, leaving unmapped nodes unchanged."""
    joined_df = skew_aware_join(
        df, representatives_df.toDF(column, "_leader"), column, keys_from=keys_from
    )
    return joined_df.withColumn(column, F.coalesce("_leader", column)).drop("_leader")
