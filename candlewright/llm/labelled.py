"""Bounded samples of labelled documents for fitting classifiers on the driver."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(parts: int) -> Column:
    """Which of ``parts`` folds a document is in: crc32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> pd.DataFrame:
    """text and label (0 or 1) of up to ``per_class`` documents of either class.

    Documents are picked by a hash of their id, so a sample is stable. Only ids are sorted; the
    texts of at most ``2 * per_class`` documents reach the driver.
    """
    order = F.xxhash64("doc_id", F.lit("sample"))
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    picked = known.where("label = 0").orderBy(order).limit(per_class).unionAll(
        known.where("label = 1").orderBy(order).limit(per_class))
    found = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(picked), "doc_id")
    return found.where("text is not null").toPandas().sort_values(["doc_id", "label"], ignore_index=True)


def scores_frame(docs: DataFrame, model, held_out: Column, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted for every row, scored by ``model.score(column)``.

    The model is sent to the executors once as a broadcast variable.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            values = np.asarray(shared.value.score(batch.column(2)), np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(values), pa.array((values >= threshold).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int")
