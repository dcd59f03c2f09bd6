"""Stupid-backoff scores of documents from n-gram counts over the whole corpus.

A document is scored by what all other documents say: its own n-grams are taken off every count.
Documents are dealt to chunks. A chunk's distinct n-grams go, with their counts, to the partition
of the count table that their hash names; the table sums them over all chunks and answers each
chunk with the totals in the order asked. The chunk joins these to its exploded n-grams and sums
the scores of each document. Only distinct n-grams travel, so a frequent one costs one entry per
chunk and no partition holds more than its share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewright.llm.staging import stored
from candlewright.llm.words import byte_buffer, distinct, hash_words, ngram_hashes, row_blocks, word_spans

ORDER, BACKOFF = 3, 0.4
#: Two of n distinct n-grams share a hash with odds of n / 2**56; each bit less saves disk.
HASH_BITS = 56
CHUNK_BYTES = 14 << 20
BUCKET_BYTES = 24 << 20
SCORED_BYTES = 2 << 20


def planes(values: np.ndarray) -> bytes:
    """Bytes of an integer array, all first bytes first: sorted or small values then compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unplanes(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def chunk_ngrams(column: pa.Array, order: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """(hashes, counts per row) of the n-grams of each order, and the number of words per row."""
    data, bounds = byte_buffer(column)
    starts, ends, counts = word_spans(data, bounds)
    words = hash_words(data, starts, ends)
    grams = [ngram_hashes(words, counts, n) for n in range(1, order + 1)]
    return [(hashes >> np.uint64(64 - HASH_BITS), sizes) for hashes, sizes in grams], counts


def own_and_all(hashes: np.ndarray, sizes: np.ndarray, keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For every n-gram of every row: its count in all other rows."""
    by_hash = np.argsort(hashes)
    at = np.searchsorted(keys, hashes[by_hash])
    pair = at * len(sizes)
    pair += np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[by_hash]
    by_pair = np.argsort(pair)
    pair.sort()
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[:len(pair)])
    own = np.diff(np.append(first, len(pair)))
    del pair, first
    counts = totals[at[by_pair]]
    counts -= np.repeat(own, own)
    del at
    out = np.empty(len(counts), np.int64)
    out[by_hash[by_pair]] = counts
    return out


def backoff_sums(others: list[np.ndarray], counts: np.ndarray, backoff: float) -> tuple[np.ndarray, np.ndarray]:
    """Per row: sum of log scores without the corpus size, and how often that size divides one.

    ``others`` has the counts in other documents of each row's n-grams, by order. A word is
    scored with the longest n-gram that ends in it and occurs elsewhere; each order given up
    costs the factor ``backoff``. A word that occurs nowhere else counts as half an occurrence.
    """
    total = int(counts.sum())
    place = np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
    score = np.log(np.maximum(others[0], 0.5))
    tried, unigram = np.zeros(total), np.ones(total, bool)
    for n in range(2, len(others) + 1):
        ending = np.flatnonzero(place >= n - 1)
        context = np.flatnonzero((place <= np.repeat(counts, counts) - n + 1) if n > 2 else np.ones(total, bool))
        # The context of an n-gram is the (n-1)-gram that begins at the same word.
        begins = np.full(total, 0, np.int64)
        begins[context] = others[n - 2]
        numerator, denominator = others[n - 1], begins[ending - n + 1]
        seen = numerator > 0
        score[ending] += np.log(backoff)
        score[ending[seen]] = np.log(numerator[seen] / denominator[seen])
        unigram[ending[seen]] = False
        tried[ending] += 1
    row = np.repeat(np.arange(len(counts)), counts)
    return np.bincount(row, score, len(counts)), np.bincount(row, unigram, len(counts)).astype(np.int64)


def score_documents(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """doc_id, n_words, log_score (sum over the words, natural log) and mean_log_score.

    Words are runs without white space and compared without regard to the case of A-Z. A null
    text or one without words has no words, log_score 0 and a null mean. Repeated rows are
    documents of their own and so raise each other's score; extra columns are ignored; an empty
    table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = max(1, round(size / CHUNK_BYTES))
    # About one distinct n-gram of eight bytes per order for every six bytes of text.
    bits = max(0, int(np.ceil(np.log2(max(1, size * order * 8 / 6 / BUCKET_BYTES)))))
    dealt = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk")).repartition("chunk")

    def count(table: pa.Table) -> pa.Table:
        hashes = np.concatenate([hashes for hashes, _ in chunk_ngrams(table["text"], order)[0]])
        rows = {"chunk": [], "bucket": [], "hashes": [], "counts": []}
        # Sorted in place, because several such arrays at once would fill a small executor.
        hashes.sort()
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
        keys, counts = hashes[first], np.diff(first, append=len(hashes))
        del hashes, first
        edges = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(HASH_BITS - bits))
        for bucket, (a, b) in enumerate(zip(edges, [*edges[1:], len(keys)])):
            if a < b:
                rows["chunk"].append(table["chunk"][0].as_py())
                rows["bucket"].append(bucket)
                rows["hashes"].append(planes(keys[a:b]))
                rows["counts"].append(planes(counts[a:b].astype(np.int64)))
        return pa.table(rows, schema=pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()),
                                                ("hashes", pa.binary()), ("counts", pa.binary())]))

    def total(table: pa.Table) -> pa.Table:
        hashes = [unplanes(x.as_py(), np.uint64) for x in table["hashes"]]
        keys, place = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.concatenate([unplanes(x.as_py(), np.int64) for x in table["counts"]])
        sums = np.bincount(place, counts, len(keys)).astype(np.int64)[place]
        cuts = np.cumsum([len(h) for h in hashes])[:-1]
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"],
                         "totals": pa.array(map(planes, np.split(sums, cuts)), pa.binary())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        text = texts["text"].combine_chunks()
        keys = distinct(np.concatenate([hashes for hashes, _ in chunk_ngrams(text, order)[0]]))
        answers = answers.sort_by("bucket")["totals"]
        totals = np.concatenate([np.zeros(0, np.int64), *(unplanes(x.as_py(), np.int64) for x in answers)])
        rows = []
        # Documents are scored a few at a time, so that only the chunk's totals stay in memory.
        for first, last in row_blocks(byte_buffer(text)[1], SCORED_BYTES):
            grams, counts = chunk_ngrams(text.slice(first, last - first), order)
            rows.append((counts, *backoff_sums([own_and_all(*g, keys, totals) for g in grams], counts, backoff)))
        counts, sums, divided = map(np.concatenate, zip(*rows))
        return pa.table({"doc_id": texts["doc_id"], "n_words": counts, "sums": sums, "divided": divided})

    asked = dealt.groupBy("chunk").applyInArrow(count, "chunk long, bucket long, hashes binary, counts binary")
    answers = asked.groupBy("bucket").applyInArrow(total, "chunk long, bucket long, totals binary")
    summed = stored(dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, "doc_id long, n_words long, sums double, divided long"), "scores")
    words = summed.agg(F.sum("n_words")).first()[0] or 1
    log_score = F.col("sums") - F.col("divided") * float(np.log(max(words, 1)))
    return summed.select("doc_id", "n_words", log_score.alias("log_score"),
                         F.when(F.col("n_words") > 0, log_score / F.col("n_words")).alias("mean_log_score"))
