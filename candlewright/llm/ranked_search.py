"""Ranked lexical search for many queries at once, sharing the work that queries have in common.

Scores add up term by term, so queries that share terms share parts of their sums. Shared term
sets are mined from the queries: the two terms, or sets found before, that occur together in most
queries become a new set, until no two are shared. That gives a graph in which every node adds two
others and every query is a node. For a block of documents each node is a row of partial scores,
which is computed once and used by all queries above it.

Documents are read twice at most: the first pass keeps only the counts of query terms.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlewright.llm.staging import stored
from candlewright.llm.words import byte_buffer, distinct, hash_words, row_blocks, word_spans

TOP = 50
TERMS_AT_ONCE = 100_000
_MINED_PAIRS = 5_000_000
_BLOCK_BYTES = 1 << 21
_BLOCK_CELLS = 1 << 22
_CANDIDATES = 1 << 20
_NO_ID = np.iinfo(np.int64).max
# Terms are runs of ASCII digits, ASCII letters and everything beyond ASCII.
ENDS_TERM = np.ones(256, bool)
ENDS_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def term_hashes(column: pa.Array):
    """Yield blocks of rows as (terms of all rows in order, terms per row)."""
    data, bounds = byte_buffer(column)
    for first, last in row_blocks(bounds, _BLOCK_BYTES):
        block, edges = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        starts, ends, counts = word_spans(block, edges, ENDS_TERM)
        yield hash_words(block, starts, ends), counts


def query_terms(items: DataFrame) -> DataFrame:
    """item_id and its distinct terms as 64-bit hashes; rows that repeat an item_id are one query."""

    def collect(batches):
        for batch in batches:
            terms = []
            for hashes, counts in term_hashes(batch.column(1)):
                ends = np.cumsum(counts)
                terms += [distinct(hashes[e - c:e]).view(np.int64) for c, e in zip(counts, ends)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.int64()))],
                                             ["item_id", "terms"])

    found = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        collect, "item_id long, terms array<long>")
    return found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


class SharingGraph:
    """Additions that turn term scores into query scores.

    Nodes 0 to ``terms - 1`` are terms. ``levels`` lists ranges of further nodes with the two nodes
    that each of them adds; ``roots`` names the node of every query.
    """

    def __init__(self, queries: list[list[int]], terms: int):
        self.adds, self.height = [None] * terms, [0] * terms
        holders: dict[int, int] = defaultdict(int)
        for place, query in enumerate(queries):
            for term in query:
                holders[term] |= 1 << place
        # Terms that occur in just the same queries are one set from the start.
        alike = defaultdict(list)
        for term, mask in holders.items():
            alike[mask].append(term)
        holders = {self.sum_of(members): mask for mask, members in alike.items()}
        held = [set() for _ in queries]
        for node, mask in holders.items():
            for place in bits(mask):
                held[place].add(node)
        self.share_pairs(held, holders)
        self.arrange([self.sum_of(nodes) for nodes in held])

    def add(self, a: int, b: int) -> int:
        self.adds.append((a, b))
        self.height.append(1 + max(self.height[a], self.height[b]))
        return len(self.adds) - 1

    def sum_of(self, nodes) -> int:
        """A node for the sum of all the given ones, lowest first."""
        heap = [(self.height[n], n) for n in nodes]
        heapq.heapify(heap)
        while len(heap) > 1:
            node = self.add(heapq.heappop(heap)[1], heapq.heappop(heap)[1])
            heapq.heappush(heap, (self.height[node], node))
        return heap[0][1]

    def share_pairs(self, held: list[set[int]], holders: dict[int, int]) -> None:
        """Replace the pair of nodes that most queries share by its sum, again and again."""
        if sum(len(nodes) ** 2 for nodes in held) > 2 * _MINED_PAIRS:
            return  # The queries are too long to look at all pairs; they still share equal sets.
        pairs = Counter(pair for nodes in held for pair in combinations(sorted(nodes), 2))
        heap = [(-count, pair) for pair, count in pairs.items() if count > 1]
        heapq.heapify(heap)
        while heap:
            count, (a, b) = heapq.heappop(heap)
            both = holders[a] & holders[b]
            if both.bit_count() < -count:
                if both.bit_count() > 1:
                    heapq.heappush(heap, (-both.bit_count(), (a, b)))
                continue
            node = self.add(a, b)
            holders[node], holders[a], holders[b] = both, holders[a] ^ both, holders[b] ^ both
            near = Counter()
            for place in bits(both):
                held[place] -= {a, b}
                near.update(held[place])
                held[place].add(node)
            for other, times in near.items():
                if times > 1:
                    heapq.heappush(heap, (-times, (other, node)))

    def arrange(self, roots: list[int]) -> None:
        """Number the nodes by height, so that all sums of one height are computed in one step."""
        height = np.array(self.height)
        order = np.argsort(height, kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        self.roots, self.nodes, self.levels = number[roots], len(order), []
        edges = np.searchsorted(height[order], np.arange(1, height.max(initial=0) + 2))
        for low, high in zip(edges[:-1], edges[1:]):
            sides = number[np.array([self.adds[n] for n in order[low:high]])]
            self.levels.append((low, high, sides[:, 0], sides[:, 1]))


def bits(mask: int) -> list[int]:
    """Places of the ones in a bit mask."""
    places = []
    while mask:
        places.append((mask & -mask).bit_length() - 1)
        mask &= mask - 1
    return places


def term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, number of terms, and which of the (sorted) query terms occur how often."""

    def count(batches):
        for batch in batches:
            first = 0
            for hashes, counts in term_hashes(batch.column(1)):
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[at] == hashes
                cells = np.sort(np.repeat(np.arange(len(counts)), counts)[known] * len(terms) + at[known])
                starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[:len(cells)])
                found, times = cells[starts], np.diff(np.append(starts, len(cells)))
                edges = pa.array(np.searchsorted(found, np.arange(len(counts) + 1) * len(terms)), pa.int32())
                lists = [pa.ListArray.from_arrays(edges, pa.array(v, pa.int32())) for v in (found % len(terms), times)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts, pa.int64()), *lists],
                    ["doc_id", "n", "terms", "times"])
                first += len(counts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n long, terms array<int>, times array<int>")


def best_rows(items: np.ndarray, docs: np.ndarray, scores: np.ndarray, top: int) -> np.ndarray:
    """Indexes of each item's ``top`` rows with the highest scores, ties by document."""
    order = np.lexsort((docs, -scores, items))
    starts = np.flatnonzero(np.append(True, items[order][1:] != items[order][:-1])[:len(order)])
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < top]


def block_scores(batches, graph: SharingGraph, weights: np.ndarray, n_docs: int, n_terms: int, top: int):
    """The best documents of every query in one task, block by block."""
    step = max(1, _BLOCK_CELLS // graph.nodes)
    best, floor = [np.zeros(0, np.int64)] * 3, np.ones(len(graph.roots), np.int64)
    for batch in batches:
        ids = batch.column(0).fill_null(_NO_ID).to_numpy()
        length = 50 + 50 * batch.column(1).to_numpy() * n_docs // n_terms
        for first in range(0, batch.num_rows, step):
            terms, times = (batch.column(c).slice(first, step) for c in (2, 3))
            size = len(terms)
            row = np.repeat(np.arange(size), terms.value_lengths().to_numpy())
            at, tf = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            sums = np.empty((graph.nodes, size), np.int64)
            sums[:len(weights)] = 0
            sums[at, row] = weights[at] * (1_000_000_000 * tf // (1000 * tf + 20 * length[first:first + step][row]))
            for low, high, left, right in graph.levels:
                np.add(sums[left], sums[right], out=sums[low:high])
            scores = sums[graph.roots]
            item, doc = np.nonzero(scores >= floor[:, None])
            best = [np.append(*pair) for pair in zip(best, (item, ids[first + doc], scores[item, doc]))]
            if len(best[0]) > _CANDIDATES:
                best = [column[best_rows(*best, top)] for column in best]
                full = np.flatnonzero(np.bincount(best[0], minlength=len(floor)) >= top)
                last = np.searchsorted(best[0], full, side="right") - 1
                floor[full] = best[2][last]
    yield from (column[best_rows(*best, top)] for column in best)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of every item: item_id, rank (from 1), doc_id, score.

    ``items`` has item_id and text, whose distinct terms are the query. Case is ignored for A-Z only.
    Only scores above 0 are returned, the highest first, equal ones by doc_id. A null text has no term;
    documents without a doc_id are ranked after equal ones; repeated documents are ranked as often as
    they occur. Extra columns are ignored; without documents or items the result is empty.

    A term that df of the N documents with any term hold weighs ln((2N + 2) / (2 df + 1)); its tf
    occurrences count tf / (tf + 1 + n / mean), up to constant factors, in a document of n terms.
    """
    spark = docs.sparkSession
    queries = stored(query_terms(items).where(F.size("terms") > 0), "query-terms")
    parts = 1 + (queries.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE
    result = spark.createDataFrame([], "item_id long, doc_id long, score long, task int")
    for part in range(parts):
        # A part holds about TERMS_AT_ONCE terms, however many items there are.
        chosen = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        if chosen:
            result = result.unionByName(best_of_part(docs, chosen, top))
    few = Window.partitionBy("item_id", "task").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (result.withColumn("rank", F.row_number().over(few)).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def best_of_part(docs: DataFrame, chosen: list, top: int) -> DataFrame:
    """Each task's best documents for the chosen queries: item_id, doc_id, score, task (a number from 0 to 63)."""
    terms = distinct(np.concatenate([np.array(r.terms, np.int64) for r in chosen]).view(np.uint64))
    graph = SharingGraph([np.searchsorted(terms, np.array(r.terms, np.int64).view(np.uint64)).tolist()
                          for r in chosen], len(terms))
    counts = stored(term_counts(docs, terms), "term-counts")
    n_docs, n_terms = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1)))
                        for t in range(len(terms))], np.int64)
    names = pa.array([r.item_id for r in chosen], pa.int64())

    def score(batches):
        item, doc, value = block_scores(batches, graph, weights, n_docs, n_terms, top)
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(item)), pa.array(doc, mask=doc == _NO_ID), pa.array(value)],
            ["item_id", "doc_id", "score"])

    return (counts.where("n > 0").mapInArrow(score, "item_id long, doc_id long, score long")
            .withColumn("task", F.pmod(F.spark_partition_id(), F.lit(64))))
