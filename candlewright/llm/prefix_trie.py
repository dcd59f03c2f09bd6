"""Prefix trie of conversations, with the savings of computing shared beginnings once.

A turn becomes a 64-bit id, a conversation a row of ids. Rows are sorted and dealt to range
shards, so the conversations below any node of the trie are neighbours. A shard lays its rows
into padded matrices of a few columns at a time, sorts them and marks in which column a row first
differs from the one above: there nodes start. One pass of sums per matrix gives all nodes of its
depths. A node cut by the border of two shards gives a part in each of them; the parts are added.
Even if most conversations start alike, no task has to see them all.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlewright.llm.staging import stored

SHARD_TURNS = 200_000
BROADCAST_NODES = 100_000
_COLUMNS = 16
_PAD = np.iinfo(np.int64).min
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PART = pa.schema([("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
                   *[(name, pa.int64()) for name in _COUNTS],
                   ("ends", pa.string()), ("node", pa.binary()), ("parent", pa.binary()), ("shard", pa.int32())])
_PART_DDL = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
             "saved_tokens long, ends string, node binary, parent binary, shard int")


def turn_ids(turns: DataFrame) -> DataFrame:
    """conv_id, the ids of its turns in order, and the code points of each turn's text."""
    said = F.coalesce(F.col("turn").cast("string"), "role", "text").isNotNull()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    code = F.greatest(F.xxhash64(F.coalesce(F.col("role").cast("string"), F.lit("")), text), F.lit(int(_PAD) + 1))
    turn = F.when(said, F.struct(F.col("turn").cast("long").alias("turn"), code.alias("id"),
                                 F.char_length(text).alias("chars")))
    return (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.chars").alias("chars")))


def shared_length(one: Column, other: Column) -> Column:
    """Number of equal elements at the start of two arrays."""
    same = F.zip_with(one, other, lambda a, b: a.eqNullSafe(b))
    first = F.array_position(same, False)
    return F.when(first == 0, F.size(same)).otherwise(first - 1).cast("long")


def shard_borders(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """Turns that each shard's first row shares with the row before it, and its last one with the next.

    -1 where there is no such row. Two numbers per shard come to the driver.
    """
    ends = rows.groupBy("shard").agg(F.min("ids").alias("low"), F.max("ids").alias("high"))
    order = Window.orderBy("shard")
    found = ends.select("shard", shared_length(F.lag("high").over(order), F.col("low")).alias("before"),
                        shared_length(F.lead("low").over(order), F.col("high")).alias("after"))
    return {r.shard: tuple(-1 if n is None else n for n in (r.before, r.after)) for r in found.collect()}


class SortedTurns:
    """The rows of one shard in the order of their turn ids, read as padded matrices."""

    def __init__(self, table: pa.Table):
        ids, chars = (table[c].combine_chunks() for c in ("ids", "chars"))
        self.flat, sizes = np.append(ids.flatten().to_numpy(), _PAD), ids.value_lengths().to_numpy().astype(np.int64)
        self.first = np.cumsum(sizes) - sizes
        self.sizes, self.convs = sizes, table["conv_id"].to_numpy()
        self.reach = np.append(0, np.cumsum(chars.flatten().to_numpy().astype(np.int64)))
        order = self.order()
        self.first, self.sizes, self.convs = self.first[order], sizes[order], self.convs[order]

    def matrix(self, rows: np.ndarray, column: int) -> np.ndarray:
        """Ids of the rows in the next columns; shorter rows are padded."""
        at = column + np.arange(_COLUMNS)
        cells = np.minimum(self.first[rows, None] + at, len(self.flat) - 1)
        return np.where(at < self.sizes[rows, None], self.flat[cells], _PAD)

    def order(self) -> np.ndarray:
        """Sort from the last columns to the first; a row joins in at the matrix that holds its end."""
        waiting = np.lexsort((self.convs, self.sizes))
        sizes, order = self.sizes[waiting], waiting[:0]
        for column in range((int(sizes[-1]) - 1) // _COLUMNS * _COLUMNS, -1, -_COLUMNS):
            low, high = np.searchsorted(sizes, [column, column + _COLUMNS], side="right")
            joining = waiting[low:high]
            order = np.concatenate([joining[np.argsort(self.convs[joining], kind="stable")], order])
            order = order[np.lexsort(self.matrix(order, column).T[::-1])]
        return np.concatenate([waiting[:np.searchsorted(sizes, 0, side="right")], order])

    def shared(self) -> np.ndarray:
        """How many turns each row shares with the row before it."""
        lengths, alike, column = np.zeros(len(self.sizes), np.int64), np.arange(1, len(self.sizes)), 0
        while len(alike):
            differs = self.matrix(alike, column) != self.matrix(alike - 1, column)
            changed = np.logical_or.accumulate(differs, axis=1)
            lengths[alike] += (~changed).sum(1)
            column += _COLUMNS
            alike = alike[~changed[:, -1] & (self.sizes[alike] > column)]
        return np.minimum(lengths, self.sizes)


def path_digests(ids: np.ndarray, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` ids."""
    running, out = hashlib.blake2b(digest_size=16), []
    for k in range(depth + 1):
        out.append(running.digest())
        running.update(ids[k:k + 1].tobytes())
    return out


def shard_nodes(table: pa.Table, before: int, after: int) -> pa.Table:
    """All nodes of one shard; those that reach into a neighbouring shard carry a digest of their path."""
    rows, count = SortedTurns(table), table.num_rows
    same = rows.shared()
    names = rows.convs.astype(str).tolist()
    # Rows share with the first (last) row what all rows between them share.
    near_first = np.minimum.accumulate(np.append(np.iinfo(np.int64).max, same[1:]))
    near_last = np.minimum.accumulate(np.append(same[1:], np.iinfo(np.int64).max)[::-1])[::-1]
    starts_at = same.copy()
    starts_at[0] = 0
    same[0] = max(before, 0)
    leaf = np.append(same[1:], after) < rows.sizes
    own = [rows.flat[f:f + s] for f, s in ((rows.first[r], rows.sizes[r]) for r in (0, -1))]
    digests = path_digests(own[0], before) + path_digests(own[1], after)
    digests = pa.array([*digests, None], pa.binary())

    def path(row, depth):
        """Digest of the node at this depth above the row, null unless it reaches over a border."""
        place = np.full(len(row), len(digests) - 1)
        place = np.where((near_last[row] >= depth) & (depth <= after), before + 1 + depth, place)
        place = np.where((near_first[row] >= depth) & (depth <= before), depth, place)
        return digests.take(pa.array(np.where(depth < 0, len(digests) - 1, place)))

    def nodes(row, depth, starts, parents):
        """Sum up the cells (row, depth) from each start to the next."""
        total = lambda values: np.add.reduceat(values.astype(np.int64), starts)
        above = np.maximum(depth - 1, 0)
        saved = rows.reach[rows.first[row] + np.maximum(same[row], above)] - rows.reach[rows.first[row] + above]
        least = np.minimum.reduceat(rows.convs[row], starts)
        top, level, ended = row[starts], depth[starts], total(rows.sizes[row] == depth)
        ends = [",".join(names[r:r + n]) if n else None for r, n in zip(top.tolist(), ended.tolist())]
        return least, pa.Table.from_arrays([pa.array(a) for a in (
            level, least, parents(top), total(np.ones(len(row))),
            total((rows.sizes[row] > depth) & (same[row] <= depth)), total(leaf[row]), total(saved))] + [pa.array(ends, pa.string()), path(top, level), path(top, level - 1),
                                        pa.array(np.full(len(starts), table["shard"][0].as_py(), np.int32))],
            schema=_PART)

    everyone = np.arange(count)
    least, root = nodes(everyone, np.zeros(count, np.int64), np.array([0]), lambda top: pa.nulls(1, pa.int64()))
    found, above = [root], np.full(count, least[0])
    active, column = np.flatnonzero(rows.sizes > 0), 0
    while len(active):
        columns, cells = np.nonzero((column + np.arange(_COLUMNS))[:, None] < rows.sizes[active])
        row, depth = active[cells], column + columns + 1
        begins = starts_at[row] < depth
        starts = np.flatnonzero(begins)
        tops = np.full((_COLUMNS + 1, count), 0, np.int64)
        tops[0] = above
        least = np.minimum.reduceat(rows.convs[row], starts)
        tops[columns + 1, row] = least[np.cumsum(begins) - 1]
        found.append(nodes(row, depth, starts, lambda top: tops[columns[starts], top])[1])
        above, column = tops[-1], column + _COLUMNS
        active = active[rows.sizes[active] > column]
    return pa.concat_tables(found)


def joined_digest(parts: DataFrame) -> DataFrame:
    """node and the SHA-256 of its parts' ``ends``, joined by commas in the order of the shards.

    The parts of a node pass through one task as a stream, since the digest needs them in order.
    """

    def digest(batches):
        node, running = None, None
        for batch in batches:
            done = []
            for name, ends in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if name == node:
                    running.update(b",")
                else:
                    done += [(node, running.hexdigest())] if running else []
                    node, running = name, hashlib.sha256()
                running.update(ends.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()),
                                              pa.array([d[1] for d in done], pa.string())], ["node", "digest"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])],
                                             ["node", "digest"])

    return (parts.where("ends is not null").select("node", "shard", "ends").repartition("node")
            .sortWithinPartitions("node", "shard").mapInArrow(digest, "node binary, digest string"))


def prefix_trie(turns: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node: a distinct sequence of the first ``depth`` turns of some conversation.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``, null first; equal ones
    stand in an order that depends only on their content, and repeated rows are repeated turns. A null
    role or text is empty. A row of nothing but a conv_id names a conversation that may have no turns;
    rows without a conv_id belong to none and are left out. Extra columns are ignored; an empty table
    has no nodes, not even a root.

    Returns conv_id (the smallest of the conversations that start so, the node's members), depth,
    parent_conv_id (the parent's conv_id), n_convs (members), n_children, n_leaves (nodes without
    children from here down), saved_tokens (code points that need no second pass if each node from
    here down is computed once) and ends_sha256 (of the ids, in order and joined by commas, of the
    members that have no further turn). conv_id and depth together name a node.
    """
    rows = stored(turn_ids(turns), "turn-ids")
    shards = 1 + (rows.agg(F.sum(F.size("ids"))).first()[0] or 0) // shard_turns
    rows = stored(rows.repartitionByRange(shards, "ids", "conv_id").withColumn("shard", F.spark_partition_id()),
                  "turn-shards")
    borders = shard_borders(rows)

    def nodes(table: pa.Table) -> pa.Table:
        return shard_nodes(table, *borders[table["shard"][0].as_py()])

    found = stored(rows.groupBy("shard").applyInArrow(nodes, _PART_DDL), "trie-nodes")
    parts = found.where("node is not null")
    digests = joined_digest(parts)
    whole = parts.groupBy("node").agg(F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                      F.first("parent").alias("parent"), *[F.sum(c).alias(c) for c in _COUNTS])
    whole = stored(whole.join(digests, "node", "left")
                   .withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)))
                   .drop("digest"), "border-nodes")
    parents = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("whole_parent"))
    # Only nodes cut by a border of shards are here: at most the shared turns at every border.
    if sum(before + 1 for before, _ in borders.values()) <= BROADCAST_NODES:
        parents = F.broadcast(parents)
    return (found.where("node is null")
            .withColumn("ends_sha256", F.sha2(F.coalesce("ends", F.lit("")).cast("binary"), 256))
            .unionByName(whole.withColumn("parent_conv_id", F.lit(None).cast("long")), allowMissingColumns=True)
            .join(parents, "parent", "left")
            .select("conv_id", "depth", F.coalesce("whole_parent", "parent_conv_id").alias("parent_conv_id"),
                    *_COUNTS, "ends_sha256"))
