"""Shared pieces of the streaming jobs: file sources, run-to-completion, result tables.

Streams read the same stored tables as the batch jobs, as file streams, and
are run with the ``availableNow`` trigger so a replay processes everything that
exists and stops.  Each job keeps its checkpoint and its result table under
one folder of the session's checkpoint directory (or a folder the caller
names), so a restart resumes from the checkpoint without losing or repeating
output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlewright.session import ensure_checkpoint_dir
from candlewright.sources.stored import data_tag


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table of a data folder read as a file stream (one file or a folder of files)."""
    path = os.path.join(data_dir, f"{name}.parquet")
    stored = spark.read.parquet(path)
    reader = spark.readStream.schema(stored.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single_file = [os.path.basename(f) for f in stored.inputFiles()] == [os.path.basename(path)]
    if single_file:
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def job_folder(spark: SparkSession, job: str, data_dir: str, base: str | None = None) -> str:
    """Folder holding a streaming job's checkpoint and result table for one input folder."""
    root = base or os.path.join(ensure_checkpoint_dir(spark), "streams")
    return os.path.join(root, f"{job}-{data_tag(data_dir)}")


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its sources, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
