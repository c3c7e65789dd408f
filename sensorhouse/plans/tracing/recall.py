"""Recall tracing as reachability in a temporal graph.

Sensors and products are the nodes of a bipartite graph, and each contact is a timestamped edge.
A node is tainted from its earliest tainted contact, as are all its contacts at or after that time.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorhouse.functions.columns import (
    truncate_divide,
    holds,
    all_not_null,
    unpivot_columns,
)
from sensorhouse.functions.readings import is_expired
from sensorhouse.functions.times import MINUTE, day_of, from_ticks, to_ticks
from sensorhouse.model import FEED
from sensorhouse.operators.bags import union_all
from sensorhouse.operators.codes import NameEncoder
from sensorhouse.operators.components import connected_components
from sensorhouse.operators.joins import skew_aware_join
from sensorhouse.sources.staging import stage, stage_with_metrics
from sensorhouse.sources.tables import read_table

CONTACTS_PER_BLOCK = 500_000

_TRACE_KEY = ["department_name", "day"]
_NODE_KEY = [*_TRACE_KEY, "kind", "name"]
_ENDPOINT_COLUMNS = {"sensor": "sensor_serial", "product": "product_name"}


def trace_recall(
    feed: DataFrame, contacts_per_block: int = CONTACTS_PER_BLOCK
) -> DataFrame:
    """Return tainted sensors and products per department and day, with first taint time and tainted row count.

    Each department's day is partitioned into size-bounded blocks of consecutive minutes. One task
    traces each block completely, regardless of path length. If a day has several blocks, their
    results are merged and the blocks are traced again until convergence. Paths within a single
    timestamp are compressed first, so they take only a few iterations regardless of length.
    """
    encoder = NameEncoder(feed)
    contact_blocks_df = _build_contact_blocks(encoder.encode(feed), contacts_per_block)
    contacts, block_metrics = stage_with_metrics(
        contact_blocks_df, last_block=F.max("block")
    )
    tainted_df = stage(_earliest_per_node(_trace_blocks(contacts)))
    pending_df = (
        _rewire_to_component_hubs(contacts.filter("is_split"))
        if block_metrics["last_block"]
        else None
    )
    while block_metrics["last_block"]:
        pending_df, iteration_metrics = stage_with_metrics(
            _find_active_contacts(pending_df, tainted_df),
            sources=F.count_if("is_source"),
        )
        if not iteration_metrics["sources"]:
            break
        tainted_df = stage(
            _earliest_per_node(tainted_df.unionByName(_trace_blocks(pending_df)))
        )

    endpoints_df = contacts.select(
        *_TRACE_KEY,
        unpivot_columns("kind", "name", **_ENDPOINT_COLUMNS),
        "at",
        "n_rows",
    )
    summary_df = stage(
        skew_aware_join(endpoints_df, tainted_df, _NODE_KEY, "inner")
        .filter(F.col("at") >= F.col("since"))
        .groupBy(*_NODE_KEY)
        .agg(
            from_ticks(F.min("at")).alias("tainted_from"),
            F.sum("n_rows").alias("n_tainted"),
        )
    )
    return encoder.decode(summary_df, "department_name", "name")


def recall_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace expired products forward in time through shared sensors and products, per department and day."""
    return trace_recall(read_table(spark, data_dir, FEED))


def _build_contact_blocks(feed: DataFrame, contacts_per_block: int) -> DataFrame:
    """Assign a ``block`` to each distinct contact, starting at each day's first minute with an expired reading."""
    readings_df = feed.filter(
        all_not_null("department_name", *_ENDPOINT_COLUMNS.values(), "create_at")
    ).withColumns({"day": day_of("create_at"), "minute": to_ticks("create_at", MINUTE)})
    first_expired_df = stage(
        readings_df.filter(is_expired())
        .groupBy(*_TRACE_KEY)
        .agg(F.min("minute").alias("first_minute"))
    )
    contacts = stage(
        skew_aware_join(readings_df, first_expired_df, _TRACE_KEY, "inner")
        .filter(F.col("minute") >= F.col("first_minute"))
        .groupBy(
            *_TRACE_KEY,
            "minute",
            *_ENDPOINT_COLUMNS.values(),
            to_ticks("create_at").alias("at"),
        )
        .agg(F.count("*").alias("n_rows"), F.max(is_expired()).alias("is_source"))
    )
    # Each window partition has at most 1,440 rows. A minute that spans blocks is distributed by hash.
    day_window = Window.partitionBy(*_TRACE_KEY)
    contact_count = F.col("count")
    minute_counts_df = stage(
        contacts.groupBy(*_TRACE_KEY, "minute")
        .count()
        .withColumn(
            "earlier",
            F.sum(contact_count).over(day_window.orderBy("minute")) - contact_count,
        )
        .withColumn(
            "is_split", F.sum(contact_count).over(day_window) > contacts_per_block
        )
        .filter("is_split")
    )
    position = F.col("earlier") + F.pmod(
        F.xxhash64(*_ENDPOINT_COLUMNS.values(), "at"), contact_count
    )
    return (
        skew_aware_join(contacts, minute_counts_df, [*_TRACE_KEY, "minute"])
        .withColumns(
            {
                "block": F.coalesce(
                    truncate_divide(position, contacts_per_block), F.lit(0)
                ),
                "is_split": all_not_null("is_split"),
                "is_spread": holds(
                    F.pmod("earlier", F.lit(contacts_per_block)) + contact_count
                    > contacts_per_block
                ),
            }
        )
        .drop("minute", "count", "earlier")
    )


def _rewire_to_component_hubs(contacts: DataFrame) -> DataFrame:
    """For minutes that span blocks, replace each contact with edges from its endpoints to their component's hubs.

    Nodes connected at the same timestamp are tainted together, so linking each to its component's
    lowest sensor or product ID gives the same result and limits paths to three edges.
    """
    cross_block_df = contacts.filter("is_spread")
    endpoints = {
        kind: F.struct(
            "department_name",
            "at",
            F.lit(kind).alias("kind"),
            F.col(column).alias("name"),
        )
        for kind, column in _ENDPOINT_COLUMNS.items()
    }
    components_df = connected_components(
        cross_block_df.select(
            endpoints["sensor"].alias("a"), endpoints["product"].alias("b")
        )
    )
    hub_aggregates = [
        F.min(F.when(F.col("node.kind") == kind, F.col("node.name"))).alias(
            f"first_{kind}"
        )
        for kind in _ENDPOINT_COLUMNS
    ]
    with_component_df = stage(
        skew_aware_join(
            cross_block_df.withColumn("node", endpoints["sensor"]),
            components_df,
            "node",
        )
    )
    with_hubs_df = skew_aware_join(
        with_component_df,
        stage(components_df.groupBy("component").agg(*hub_aggregates)),
        "component",
    )
    rewired_dfs = (
        with_hubs_df.withColumn(column, F.col(f"first_{kind}"))
        for kind, column in _ENDPOINT_COLUMNS.items()
    )
    return stage(
        union_all(
            df.select(*contacts.columns)
            for df in (contacts.filter("NOT is_spread"), *rewired_dfs)
        )
    )


def _find_active_contacts(contacts: DataFrame, tainted_df: DataFrame) -> DataFrame:
    """Return contacts that can still propagate taint, flagging those with exactly one tainted endpoint as sources."""
    flagged_df = contacts
    for kind, column in _ENDPOINT_COLUMNS.items():
        nodes_df = tainted_df.filter(F.col("kind") == kind).select(
            *_TRACE_KEY, F.col("name").alias(column), "since"
        )
        flagged_df = skew_aware_join(
            flagged_df, nodes_df, [*_TRACE_KEY, column], keys_from=contacts
        )
        flagged_df = flagged_df.withColumn(
            kind, holds(F.col("since") <= F.col("at"))
        ).drop("since")
    sensor_tainted, product_tainted = map(F.col, _ENDPOINT_COLUMNS)
    return (
        flagged_df.filter(~(sensor_tainted & product_tainted))
        .withColumn("is_source", sensor_tainted | product_tainted)
        .drop(*_ENDPOINT_COLUMNS)
    )


def _earliest_per_node(nodes_df: DataFrame) -> DataFrame:
    return nodes_df.groupBy(*_NODE_KEY).agg(F.min("since").alias("since"))


def _trace_blocks(contacts: DataFrame) -> DataFrame:
    """Return the nodes reachable from the sources within each block, with their earliest taint time as ``since``."""

    # Nested, with local imports, so executors do not need this package installed.
    def trace_block(block):
        from heapq import heapify, heappop, heappush

        import numpy as np
        import pyarrow as pa

        sensors, products = (
            block[column].combine_chunks().dictionary_encode()
            for column in ("sensor_serial", "product_name")
        )
        n_sensors = len(sensors.dictionary)
        names = pa.concat_arrays([sensors.dictionary, products.dictionary])
        endpoints = sensors.indices.to_numpy(), products.indices.to_numpy() + n_sensors
        src, dst = np.concatenate(endpoints), np.concatenate(endpoints[::-1])
        edge_times, is_source = (
            np.tile(block[column].to_numpy(), 2) for column in ("at", "is_source")
        )

        infinity = np.iinfo(np.int64).max
        taint_times = np.full(len(names), infinity)
        np.minimum.at(taint_times, src[is_source], edge_times[is_source])
        order = np.argsort(src)
        dst, edge_times, offsets = (
            dst[order],
            edge_times[order],
            np.searchsorted(src[order], np.arange(len(names) + 1)),
        )

        # Visit the earliest-tainted node first, as in Dijkstra's algorithm, so each node is settled once.
        queue = [
            (taint_times[source], source)
            for source in np.flatnonzero(taint_times < infinity)
        ]
        heapify(queue)
        while queue:
            time, node = heappop(queue)
            if time == taint_times[node]:
                neighbours, contact_times = (
                    values[offsets[node] : offsets[node + 1]]
                    for values in (dst, edge_times)
                )
                should_relax = (contact_times >= time) & (
                    contact_times < taint_times[neighbours]
                )
                np.minimum.at(
                    taint_times, neighbours[should_relax], contact_times[should_relax]
                )
                for neighbour in np.unique(neighbours[should_relax]):
                    heappush(queue, (taint_times[neighbour], neighbour))

        tainted_nodes = np.flatnonzero(taint_times < infinity)
        key_columns = {
            column: block[column].take(np.zeros_like(tainted_nodes))
            for column in ("department_name", "day")
        }
        kinds = pa.array(["sensor", "product"]).take(
            (tainted_nodes >= n_sensors).astype(int)
        )
        return pa.table(
            {
                **key_columns,
                "kind": kinds,
                "name": names.take(tainted_nodes),
                "since": taint_times[tainted_nodes],
            }
        )

    blocks = contacts.select(
        *_TRACE_KEY, "block", *_ENDPOINT_COLUMNS.values(), "at", "is_source"
    ).groupBy(*_TRACE_KEY, "block")
    return blocks.applyInArrow(
        trace_block,
        "department_name bigint, day date, kind string, name bigint, since bigint",
    )
