"""Tables that the jobs write themselves: read them if they exist, find their newest version.

Everything goes through Spark's readers, so paths may be on any storage that the cluster shares.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.session import scratch_path


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def newest(table: DataFrame | None, column: str) -> int | None:
    """Greatest value of an integer partition column; only folder names are needed for it."""
    return None if table is None else table.agg(F.max(column)).collect()[0][0]


def data_tag(data_dir: str) -> str:
    """Short name that differs between data folders, also if their last parts are equal."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]


def output_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job writes its table unless the caller names a path: per session and data folder."""
    return scratch_path(spark, f"tables/{spark.sparkContext.applicationId}/{job}-{data_tag(data_dir)}")
