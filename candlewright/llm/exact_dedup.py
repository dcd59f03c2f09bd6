"""Exact duplicates by content-defined chunk recipes.

A text is cut where a rolling hash of its last 32 bytes hits a pattern, so equal passages give
equal chunks wherever they stand. Each text is read once and becomes a recipe: the ordered list
of its chunks' 64-bit fingerprints. Fingerprints are verified against the chunks' SHA-256
digests; where one fingerprint stands for two different chunks, the digests take its place.
Texts are equal exactly if their recipes are, so only recipes are shuffled, never long texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewright.llm.staging import stored
from candlewright.llm.words import LOWER, byte_buffer, row_blocks

MIN_CHUNK, MEAN_CHUNK, MAX_CHUNK = 512, 2048, 16384
_WINDOW = 32
_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
_BLOCK_BYTES = 1 << 20


def cut_candidates(data: np.ndarray) -> np.ndarray:
    """Positions after which the rolling hash of the last 32 bytes asks for a cut."""
    rolling, step = _GEAR[data], 1
    while step < _WINDOW:
        shifted = rolling.copy()
        shifted[step:] += rolling[:-step] << np.uint32(step)
        rolling, step = shifted, 2 * step
    return np.flatnonzero(rolling >= np.uint32(2**32 - 2**32 // (MEAN_CHUNK - MIN_CHUNK))) + 1


def chunk_ends(candidates: np.ndarray, first: int, last: int) -> list[int]:
    """Ends of the chunks of one text, given the cut candidates in its range of bytes."""
    ends, at = [], first
    for cut in candidates.tolist():
        while cut - at > MAX_CHUNK:
            at += MAX_CHUNK
            ends.append(at)
        if cut - at >= MIN_CHUNK and cut < last:
            ends.append(cut)
            at = cut
    while last - at > MAX_CHUNK:
        at += MAX_CHUNK
        ends.append(at)
    return ends + [last] if last > at else ends


def recipes(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha256, and the fingerprints and digests of the text's chunks, in order.

    Texts are compared after lower-casing A-Z; null counts as an empty text, which has no chunk.
    """
    schema = "doc_id long, text_sha256 string, fingerprints array<long>, digests array<binary>"

    def cook(batches):
        for batch in batches:
            data, bounds = byte_buffer(batch.column(1))
            whole, prints, digests = [], [], []
            for first, last in row_blocks(bounds, _BLOCK_BYTES):
                block = LOWER[data[bounds[first]:bounds[last]]]
                edges, view = (bounds[first:last + 1] - bounds[first]).tolist(), memoryview(block)
                cuts = cut_candidates(block)
                at = np.searchsorted(cuts, edges, side="right")
                for row in range(last - first):
                    begin, end = edges[row], edges[row + 1]
                    whole.append(hashlib.sha256(view[begin:end]).hexdigest())
                    ends = chunk_ends(cuts[at[row]:at[row + 1]], begin, end)
                    chunks = [view[a:b] for a, b in zip([begin, *ends], ends)]
                    prints.append(np.array([xxhash.xxh3_64_intdigest(c) for c in chunks], np.uint64).view(np.int64))
                    digests.append([hashlib.sha256(c).digest() for c in chunks])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(whole, pa.string()), pa.array(prints, pa.list_(pa.int64())),
                 pa.array(digests, pa.list_(pa.binary()))], ["doc_id", "text_sha256", "fingerprints", "digests"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cook, schema)


def ambiguous_fingerprints(cooked: DataFrame) -> list[int]:
    """Fingerprints that stand for chunks with different digests.

    For n distinct chunks about n * n / 2**65 are expected, so the list is practically always empty.
    """
    chunk = F.explode(F.arrays_zip("fingerprints", "digests")).alias("chunk")
    return [row[0] for row in cooked.select(chunk).select("chunk.fingerprints", "chunk.digests").distinct()
            .groupBy("fingerprints").count().where("count > 1").select("fingerprints").collect()]


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical after lower-casing A-Z; null equals the empty text. Of
    equal texts the row with the largest doc_id is kept. Rows that repeat both doc_id and text
    are the same document and get the same verdict. A row without a doc_id is kept only if no row
    with one has its text. Extra columns are ignored; an empty table gives an empty result.
    """
    cooked = stored(recipes(docs), "recipes")
    twice = ambiguous_fingerprints(cooked)
    none = F.array().cast("array<binary>")
    tie = F.when(F.arrays_overlap("fingerprints", F.array(*map(F.lit, twice))), F.col("digests")).otherwise(
        none) if twice else none
    cooked = cooked.withColumn("tie", tie).drop("digests")
    groups = cooked.groupBy("fingerprints", "tie").agg(F.max("doc_id").alias("keep_id"),
                                                       F.count("*").alias("group_size"))
    return cooked.join(groups, ["fingerprints", "tie"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
