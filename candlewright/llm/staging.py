"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from candlewright.session import scratch_path

_listeners: list[list[str]] = []


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return it as read back.

    Cuts the lineage: a job that loses an executor later rereads the table instead of
    repeating the work above it.
    """
    path = scratch_path(df.sparkSession, f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    if _listeners:
        _listeners[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def tables_stored() -> Iterator[list[str]]:
    """The paths of all tables that ``stored`` writes inside this block, for ``discard``."""
    paths: list[str] = []
    _listeners.append(paths)
    try:
        yield paths
    finally:
        _listeners.pop()


def discard(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables that ``stored`` wrote and nothing reads any more, and empty the list."""
    while paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
