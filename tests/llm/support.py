"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import os
import random
from functools import cache

import duckdb
from pyspark.sql import DataFrame

from sensorhouse.jobs import get_reference_sql
from sensorhouse.sources.tables import create_small_df
from tests.support import assert_same_rows, to_multiset

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' output and intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "score",
    "spans",
    "kept",
    "document",
    "carried",
    "recipe",
    "ids",
    "n_tokens",
    "fingerprint",
    "sequence",
    "runs",
    "N_HIT",
    "item_ids",
    "node",
    "count",
    "_salt",
    "a.b",
    "a `b`",
    "form",
    "decoded",
    "term",
    "shard",
)


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoé", k=rng.randint(2, 6)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\x0b\x0c ",
    "x",
    "Two WORDS",
    "\n\nÉté ß İ K ▁ 😀 \x00     日本語\n",
    "a" * 70_000,
    "again " * 5_000,
    "\n".join(random_text(line, 100) for line in range(400)),
]

# All edge-case texts, followed by exact duplicate rows, one ID with two different texts, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1000),
    *[(2000, random_text(2000, 60))] * 3,
    (2001, random_text(2001, 60)),
    (2001, random_text(2002, 60)),
    (None, random_text(2003, 60)),
    (None, None),
]


@cache
def huge_text() -> str:
    """Return several megabytes of distinct lines, enough to exceed one block."""
    return "\n".join(random_text(10_000 + line, 100) for line in range(6_000))


def documents(spark, rows) -> DataFrame:
    """Build a multi-partition DataFrame from (ID, text) pairs, with null metadata in every other row."""
    full_rows = [
        (*row, *((None,) * 3 if i % 2 else ("en", "s", 1)))
        for i, row in enumerate(rows)
    ]
    return create_small_df(spark, DOCUMENT_SCHEMA, full_rows)


def make_docs_with_conflicting_columns(spark, rows) -> DataFrame:
    docs_df = documents(spark, rows)
    return docs_df.select(
        "*", *(docs_df.source.alias(name) for name in CONFLICTING_COLUMNS)
    )


def write_corpus(spark, folder, docs, benchmark=(), labels=()) -> str:
    documents(spark, docs).write.parquet(f"{folder}/documents.parquet")
    create_small_df(spark, "item_id long, text string", benchmark).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    create_small_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def assert_matches_sql(job, spark, data_dir: str) -> int:
    """Assert that a job's column names, types and rows match its reference SQL, and return the row count."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        path = f"{data_dir}/{table}.parquet"
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    actual = job(spark, data_dir).toArrow()
    expected = connection.sql(get_reference_sql(job)).to_arrow_table()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(to_multiset(actual), to_multiset(expected))
    return actual.num_rows


def brute_force_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    component_ids = {}
    for start in sorted(nodes):
        frontier = [] if start in component_ids else [start]
        component_ids.setdefault(start, start)
        while frontier:
            node = frontier.pop()
            neighbors = [
                other
                for other in nodes
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids |= dict.fromkeys(neighbors, start)
            frontier += neighbors
    return component_ids
