"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Each random permutation of a document's shingles gives two signature values, the smallest and
the largest hash, so a signature of 80 values costs 40 hash evaluations per shingle. Documents
that agree on a whole band of four values are candidates: at a similarity of 0.8, one pair in
about 40,000 agrees on none of the 20 bands. Candidates are linked only if their full sets
reach the similarity.

Groups of near copies can be large, so a bucket is never expanded into all its pairs. Two members
of each bucket are compared with the rest: a random one and the most typical one, which shares
most of its other buckets with many documents, as the text that the copies were made from does.
The links found are merged into components. Members outside their bucket's main component are
then compared with each other and with all of that component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewright.llm.staging import stored
from candlewright.llm.words import byte_buffer, distinct, hash_words, ngram_hashes, row_blocks, word_spans

PERMUTATIONS = 40
BAND_VALUES = 4
_FACTORS = np.random.default_rng(41).integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK_BYTES = 1 << 21
_SHINGLES_AT_ONCE = 4096
_BLOCK_SETS = 1000
_FILTER_HASHES = 3
_MAX_FILTER_BITS = 27


def shingle_sets(column: pa.Array, words: int):
    """Yield each row's sorted distinct shingle hashes (rows with fewer words: one for them all)."""
    data, bounds = byte_buffer(column)
    for first, last in row_blocks(bounds, _BLOCK_BYTES):
        block, edges = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        starts, ends, counts = word_spans(block, edges)
        hashes = hash_words(block, starts, ends)
        shingles, sizes = ngram_hashes(hashes, counts, words)
        at, word_at = np.append(0, np.cumsum(sizes)), np.append(0, np.cumsum(counts))
        for row, count in enumerate(counts):
            if 0 < count < words:
                short = hashes[word_at[row]:word_at[row + 1]]
                yield ngram_hashes(short, np.array([count]), int(count))[0]
            else:
                yield distinct(shingles[at[row]:at[row + 1]])


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the min-max signature."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for first in range(0, len(shingles), _SHINGLES_AT_ONCE):
        values = shingles[first:first + _SHINGLES_AT_ONCE, None] * _FACTORS
        low, high = np.minimum(low, values.min(0)), np.maximum(high, values.max(0))
    bands = np.concatenate([low, high]).reshape(-1, BAND_VALUES)
    counts = np.full(len(bands), BAND_VALUES)
    keys = ngram_hashes(bands.ravel(), counts, BAND_VALUES)[0]
    return (keys + np.arange(len(keys), dtype=np.uint64)).view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (digest of the whole set, null if empty) and bands of every row."""
    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>"

    def sign(batches):
        for batch in batches:
            sizes, keys, bands = [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(band_keys(shingles) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, schema)


def filter_places(doc: str, size: int) -> list[Column]:
    """The bits of a Bloom filter of ``size`` bits that stand for a document."""
    return [F.pmod(F.xxhash64(doc, F.lit(k)), F.lit(size)) for k in range(_FILTER_HASHES)]


def bloom_filter(docs: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``doc`` with about 16 bits per document, 16 MB at most.

    Tasks set the bits; only the finished filter reaches the driver. Beyond 8 million documents it
    lets more and more others through, which costs time and changes no result.
    """
    size = 1 << min(_MAX_FILTER_BITS, max(10, (16 * docs.count()).bit_length()))
    words = (docs.select(F.explode(F.array(*filter_places("doc", size))).alias("place"))
             .groupBy(F.expr("place div 64").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toArrow())
    out = np.zeros(size // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out


def full_sets(docs: DataFrame, wanted: np.ndarray, words: int) -> DataFrame:
    """doc_id and the sorted distinct shingle hashes of every row that the Bloom filter lets through."""
    size = 64 * len(wanted)
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def collect(batches):
        for batch in batches:
            places = [c.to_numpy() for c in batch.columns[2:]]
            let_in = np.logical_and.reduce([shared.value[p >> 6] >> (p & 63) & 1 for p in places])
            batch = batch.filter(pa.array(let_in.astype(bool)))
            column = batch.column(1)
            for first in range(0, len(column), 256):
                sets = [s.view(np.int64) for s in shingle_sets(column.slice(first, 256), words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, 256), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    places = [place.alias(f"place_{k}") for k, place in enumerate(filter_places("doc_id", size))]
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
            .select("doc_id", "text", *places).mapInArrow(collect, "doc_id long, shingles array<long>"))


def confirmed(pairs: DataFrame, sets: DataFrame, similarity_pct: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least the given percentage of their union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", common.alias("common"), (F.size("a_set") + F.size("b_set")).alias("sizes"))
            .where(100 * F.col("common") >= similarity_pct * (F.col("sizes") - F.col("common")))
            .select("a", "b").distinct())


def components(links: DataFrame) -> DataFrame:
    """node and the smallest node it is connected with, for every node of the links (a, b).

    Alternates two steps until nothing changes: link a node's larger neighbours to its smallest
    one, then its smaller neighbours and itself. Every step keeps at most the number of links it
    got, and all stars point at their smallest node after a few steps.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                   .where("node <> to").distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        edges = (both.where("to > node").join(lowest, "node")
                 .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        lowest = edges.groupBy("node").agg(F.min("to").alias("low"))
        edges = (edges.join(lowest, "node")
                 .select(F.explode(F.array("node", "to")).alias("node"), F.col("low").alias("to"))
                 .where("node <> to").distinct())
        edges = stored(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select("node", F.col("to").alias("root"))
        seen = state


def linked_sets(own: np.ndarray, values: np.ndarray, owners: np.ndarray, sizes: np.ndarray,
                similarity_pct: int) -> np.ndarray:
    """Which sets are similar enough to ``own``, given all their shingles in order and whose each is."""
    low, high = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
    hits = np.repeat(high - np.cumsum(high - low), high - low) + np.arange((high - low).sum())
    common = np.bincount(owners[hits], minlength=len(sizes))
    return np.flatnonzero(100 * common >= similarity_pct * (sizes + len(own) - common))


def links_between_components(apart: DataFrame, roots: DataFrame, sets: DataFrame, similarity_pct: int) -> DataFrame:
    """Links (a, b) of documents outside a component with its members and with each other.

    ``apart`` has doc, its own root and the component ``main`` that shares a bucket with it. One
    link into each other component is enough. Both sides are dealt to blocks of about
    ``_BLOCK_SETS`` sets, and two blocks are compared through an index of their shingles, so
    pairs of documents are never rows.
    """
    targets = apart.select("main").distinct()
    nodes = roots.select(F.col("node").alias("doc"), "root").unionByName(
        targets.select(F.col("main").alias("doc"), F.col("main").alias("root")))
    inside = (nodes.distinct().join(targets.withColumnRenamed("main", "root"), "root", "left_semi")
              .select("doc", "root", F.col("root").alias("main")).unionByName(apart))
    count = lambda side, name: side.groupBy("main").agg(F.ceil(F.count("*") / _BLOCK_SETS).alias(name))
    many = stored(count(apart, "x_blocks").join(count(inside, "y_blocks"), "main"), "blocks")
    place = lambda column: F.pmod(F.xxhash64("doc"), F.col(column))
    every = lambda column: F.explode(F.sequence(F.lit(0).cast("long"), F.col(column) - 1))
    left = apart.join(many, "main").select("doc", "root", "main", place("x_blocks").alias("x"),
                                           every("y_blocks").alias("y"))
    right = inside.join(many, "main").select("doc", "root", "main", every("x_blocks").alias("x"),
                                             place("y_blocks").alias("y"))

    def with_sets(side: DataFrame) -> DataFrame:
        # New aliases, because both sides come from the same tables.
        return side.join(sets.withColumnRenamed("doc_id", "doc"), "doc").select(
            *[F.col(c).alias(c) for c in (*keys, "doc", "root", "shingles")]).groupBy(*keys)

    keys = ["main", "x", "y"]

    def compare(one: pa.Table, other: pa.Table) -> pa.Table:
        found = []
        if one.num_rows and other.num_rows:
            held = [s.values.to_numpy() for s in other["shingles"]]
            sizes, values = np.array([len(s) for s in held]), np.concatenate(held)
            order = np.argsort(values)
            values, owners = values[order], np.repeat(np.arange(len(held)), sizes)[order]
            docs, groups = other["doc"].to_numpy(), other["root"].to_numpy()
            for doc, root, own in zip(one["doc"].to_pylist(), one["root"].to_pylist(), one["shingles"]):
                linked = linked_sets(own.values.to_numpy(), values, owners, sizes, similarity_pct)
                partners = {groups[i]: docs[i] for i in linked if groups[i] != root}
                found += [sorted((doc, int(partner))) for partner in partners.values()]
        return pa.table({"a": pa.array([p[0] for p in found], pa.int64()),
                         "b": pa.array([p[1] for p in found], pa.int64())})

    return with_sets(left).cogroup(with_sets(right)).applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, similarity_pct: int = 80) -> DataFrame:
    """One row per document with its component of near duplicates.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept
    (true for that document). Texts are split at white space and compared without regard to the
    case of A-Z; a text with fewer words than a shingle is one shingle. Null texts and texts
    without words are linked with nothing. Rows that share a doc_id count as one document. A row
    without a doc_id is kept only if no other row has its set. Extra columns are ignored; an
    empty table gives an empty result.
    """
    signed = stored(signatures(docs, words), "signatures")
    classes = stored(signed.where("set_key is not null").groupBy("set_key")
                     .agg(F.min("doc_id").alias("doc"), F.min("n_shingles").alias("n"), F.min("bands").alias("bands")),
                     "set-classes")
    member = classes.where("doc is not null").select("doc", "n", F.explode("bands").alias("bucket")).distinct()
    shared = member.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    member = stored(member.join(shared, "bucket"), "buckets")
    typical = member.groupBy("doc").agg(F.sum("members").alias("company"))
    hubs = member.join(typical, "doc").groupBy("bucket").agg(
        F.max(F.struct("company", "doc")).getField("doc").alias("first"),
        F.min(F.struct(F.xxhash64("doc", "bucket"), "doc")).getField("doc").alias("second"))
    # The texts are read where they lie and never shuffled. A few sets too many do no harm.
    sets = stored(full_sets(docs, bloom_filter(member.select("doc").distinct()), words), "sets")

    stars = (member.join(hubs, "bucket").select("doc", F.explode(F.array("first", "second")).alias("hub")).where("doc <> hub")
             .select(F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")).distinct())
    links = stored(confirmed(stars, sets, similarity_pct), "confirmed")
    roots = components(links)

    placed = stored(member.where("members > 2").select("bucket", "doc", "n")
                    .join(roots.withColumnRenamed("node", "doc"), "doc", "left")
                    .withColumn("root", F.coalesce("root", "doc")), "placed")
    main = (placed.groupBy("bucket", "root").count().groupBy("bucket")
            .agg(F.max(F.struct("count", "root")).getField("root").alias("main"), F.count("*").alias("parts"))
            .where("parts > 1"))
    apart = stored(placed.join(main, "bucket").where("root <> main"), "apart")
    late = stored(links_between_components(apart.select("doc", "root", "main").distinct(), roots, sets,
                                           similarity_pct), "confirmed")
    if not late.isEmpty():
        roots = components(links.unionByName(late))

    named = (classes.select("set_key", F.col("doc").alias("node")).join(roots, "node", "left")
             .select("set_key", F.coalesce("root", "node").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
