"""Check that every job with reference SQL matches its output and uses a scalable physical plan."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from sensorhouse.jobs import JOBS, get_reference_sql
from tests.support import assert_matches_sql_definition

PARAMETRIZE_SQL_JOBS = pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)

UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture
def written_plans(monkeypatch):
    """Record the physical plan of each Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return plans


@PARAMETRIZE_SQL_JOBS
def test_matches_reference_sql_on_typical_tables(spark, small_dir, name):
    assert (
        assert_matches_sql_definition(
            JOBS[name], JOBS[name](spark, small_dir), small_dir
        )
        > 0
    )


@PARAMETRIZE_SQL_JOBS
def test_matches_reference_sql_on_edge_cases_without_broadcasts(
    hostile, awkward_dir, written_plans, name
):
    result_df = JOBS[name](hostile, awkward_dir)
    assert assert_matches_sql_definition(JOBS[name], result_df, awkward_dir) > 0
    assert not re.search(
        f"{UNSCALABLE_OPERATORS}|BroadcastHashJoin",
        "".join([*written_plans, get_physical_plan(result_df)]),
    )


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if get_reference_sql(JOBS[name]):
        assert_matches_sql_definition(JOBS[name], result_df, empty_dir)
    else:
        assert len(result_df.collect()) == (4 if name == "warehouse_load_strict" else 0)
