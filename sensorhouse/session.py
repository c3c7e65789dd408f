"""Spark session creation and configuration.

Jobs run in the session they are given and leave its configuration unchanged.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default codegen cache holds, and later loads can reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Feed files are small. The default open cost would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": "1m",
}


def get_or_create_session(
    app_name: str = "sensorhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the active session or create one. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=_DEFAULTS)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as ``10m`` in bytes."""
    number, unit = re.fullmatch(
        r"\s*(-?\d+)([kmgtp]?)b?\s*", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def run_in_parallel(
    spark: SparkSession, steps: Iterable[Callable[[], object]], max_workers: int = 8
) -> list:
    """Run independent ``steps`` in a thread pool and return their results. Any failure is raised after all finish."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(copy_context().run), step)
            for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the context and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
