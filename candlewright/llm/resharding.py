"""Resharding by minimum-cost flow.

Old shard sizes and new capacities make a small transport problem: which bytes go from which
shard to which, so that every new shard is filled and the fewest bytes move. The flow is solved
on one node per shard. Shards consist of blocks of documents; blocks are then chosen to carry
out the transfers, and only shards that gain or lose a block are written again.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlewright.llm.staging import stored

BLOCKS_PER_SHARD = 1024


def min_cost_flow(supply: list[int], demand: list[int], cost) -> dict[tuple[int, int], int]:
    """Amounts sent from each supply to each demand at the least total cost.

    Finds the cheapest augmenting path again and again (Bellman-Ford, since returned flow has a
    negative cost) and fills it; total supply must not exceed total demand.
    """
    supply, demand = list(supply), list(demand)
    flow: dict[tuple[int, int], int] = defaultdict(int)
    sources, sinks = range(len(supply)), range(len(demand))
    while any(supply):
        reach = {("from", i): (0, None) for i in sources if supply[i]}
        changed = True
        while changed:
            changed = False
            for i in sources:
                for j in sinks:
                    for one, other, price, usable in ((("from", i), ("to", j), cost(i, j), True),
                                                      (("to", j), ("from", i), -cost(i, j), flow[i, j] > 0)):
                        if usable and one in reach and reach[one][0] + price < reach.get(other, (float("inf"),))[0]:
                            reach[other], changed = (reach[one][0] + price, one), True
        end = min((j for j in sinks if demand[j] and ("to", j) in reach), key=lambda j: reach["to", j][0])
        path, node = [], ("to", end)
        while reach[node][1] is not None:
            path.append((reach[node][1], node))
            node = reach[node][1]
        amount = min([supply[node[1]], demand[end],
                      *(flow[b[1], a[1]] for a, b in path if a[0] == "to")])
        for a, b in path:
            if a[0] == "from":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        supply[node[1]] -= amount
        demand[end] -= amount
    return {k: v for k, v in flow.items() if v}


def near_equal_capacities(total: int, shards: int) -> list[int]:
    return [total // shards + (i < total % shards) for i in range(shards)]


def assign_blocks(blocks: list[tuple[int, int, int]], capacities: list[int], move_cost=None) -> dict[tuple[int, int], int]:
    """New shard of each (old shard, block), given (old shard, block, bytes) and the capacities.

    The flow says how many bytes of each old shard go where. Largest blocks are dealt first, each
    to the destination that still misses most of its share. Rounding to whole blocks is evened
    out with the last, smallest blocks, which go where most room is left overall.
    """
    move_cost = move_cost or (lambda old, new: 0 if old == new else 1)
    olds = sorted({old for old, _, _ in blocks})
    totals = [sum(size for shard, _, size in blocks if shard == old) for old in olds]
    flow = min_cost_flow(totals, capacities, lambda i, j: move_cost(olds[i], j))
    share: dict[int, dict[int, int]] = defaultdict(dict)
    for (i, j), amount in flow.items():
        share[olds[i]][j] = amount
    room, placed, small = dict(enumerate(capacities)), {}, []
    limit = sum(capacities) // max(1, len(capacities)) // 100
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        here = share[old]
        to = max(here, key=lambda j: (here[j], j == old, -j))
        if size <= limit and here[to] < size:
            small.append((old, block, size))
            continue
        here[to] -= size
        room[to] -= size
        placed[old, block] = to
    heap = [(-left, j) for j, left in room.items()]
    heapq.heapify(heap)
    for old, block, size in small:
        left, j = heapq.heappop(heap)
        placed[old, block] = j
        heapq.heappush(heap, (left + size, j))
    return placed


def _sized(docs: DataFrame, old_shard: Column, blocks_per_shard: int, *carry: str | Column) -> DataFrame:
    """Size, checksum, old shard and block of each document. A null old shard counts as shard 0."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.coalesce(old_shard.cast("int"), F.lit(0)).alias("old_shard"), *carry
    ).withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks_per_shard)).cast("int"))


def _planned(rows: DataFrame, shards: int, capacities: list[int] | None, move_cost) -> list[tuple[int, int, int, int]]:
    """Old shard, block, new shard and first slot there of every block."""
    found = rows.groupBy("old_shard", "block").agg(F.sum("size"), F.count("*")).collect()
    sizes = [tuple(row[:3]) for row in found]
    placed = assign_blocks(sizes, capacities or near_equal_capacities(sum(s[2] for s in sizes), shards), move_cost)
    filled: dict[int, int] = defaultdict(int)
    plan = []
    for old, block, _, count in sorted(tuple(row) for row in found):
        to = placed[old, block]
        plan.append((old, block, to, filled[to]))
        filled[to] += count
    return plan


def _placed(rows: DataFrame, plan: list[tuple[int, int, int, int]], *carry: str) -> DataFrame:
    """The rows with the shard and slot that the plan gives them."""
    moves = F.broadcast(rows.sparkSession.createDataFrame(plan, "old_shard int, block int, shard int, before long"))
    inside = Window.partitionBy("old_shard", "block").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("place", F.row_number().over(inside) - 1).join(moves, ["old_shard", "block"])
            .select("doc_id", "size", "text_crc32", "old_shard", "shard",
                    (F.col("before") + F.col("place")).alias("slot"), *carry))


def reshard(docs: DataFrame, old_shard: Column, shards: int, capacities: list[int] | None = None,
            blocks_per_shard: int = BLOCKS_PER_SHARD, move_cost=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Place documents from their old shards in ``shards`` new ones, moving the fewest bytes.

    Returns doc_id, size (UTF-8 bytes of the text, plus 1; a null text has none), text_crc32,
    old_shard, shard and slot (gapless from 0 within the shard). ``capacities`` defaults to near
    equal sizes. A null old shard counts as shard 0. Repeated rows are placed as often as they
    occur; extra columns are ignored, except for those named in ``carry``, which the result
    repeats; an empty table gives an empty result. Only the sizes of blocks, at most shards times
    ``blocks_per_shard``, reach the driver. No documents are written; see :func:`reshard_files`.
    """
    rows = stored(_sized(docs, old_shard, blocks_per_shard, *carry), "sizes")
    return _placed(rows, _planned(rows, shards, capacities, move_cost), *carry)


def reshard_files(docs: DataFrame, old_shard: Column, shards: int, target: str, capacities: list[int] | None = None,
                  blocks_per_shard: int = BLOCKS_PER_SHARD, move_cost=None) -> DataFrame:
    """Reshard stored documents: write each shard that gains or loses documents to ``target``.

    The files hold the columns of ``docs`` with old_shard and slot, in folders by shard. Shards that
    keep all their documents are not written. Returns the columns of :func:`reshard` for all
    documents, those of written shards as read back from their files. Documents need no id, as their
    block says where they go. ``docs`` is read twice and has to be the same both times; ``target``
    must be new.
    """
    own = [c for c in docs.columns if c not in ("old_shard", "shard", "slot")]
    rows = _sized(docs, old_shard, blocks_per_shard, F.struct(*own).alias("document"))
    plan = _planned(rows, shards, capacities, move_cost)
    changed = sorted({shard for old, _, to, _ in plan if old != to for shard in (old, to)})
    # No document moves between these shards and the others.
    kept = _placed(rows.where(~F.col("old_shard").isin(changed)), plan)
    if not changed:
        return kept
    files = _placed(rows.where(F.col("old_shard").isin(changed)), plan, "document").select(
        "document.*", "old_shard", "slot", "shard")
    files.write.partitionBy("shard").parquet(target)
    written = docs.sparkSession.read.schema(files.schema).parquet(target)
    return kept.unionByName(_sized(written, F.col("old_shard"), blocks_per_shard, "shard", "slot").drop("block"))


def rewrite_affected(docs: DataFrame, placement: DataFrame, target: str, row: str = "doc_id") -> list[int]:
    """Write the shards that gain or lose documents to ``target``, partitioned by shard.

    Returns the shards written; all others keep their files. ``row`` names the column by which
    ``docs`` and ``placement`` are joined. It must be set and unique in every row: where doc_id
    is not, number the rows in a stored column and have :func:`reshard` carry it. A table that
    breaks this raises an error before anything is written. A shard is written by several tasks.
    """
    total, named = docs.agg(F.count("*"), F.count(row)).first()
    repeated = docs.groupBy(row).count().where("count > 1").limit(1).count()
    if named < total or repeated:
        raise ValueError(f"{row} does not tell the rows apart; carry a row number through reshard")
    moved = placement.where("shard <> old_shard")
    affected = sorted(shard for (shard,) in moved.select(F.explode(F.array("shard", "old_shard"))).distinct().collect())
    (docs.join(placement.where(F.col("shard").isin(affected)).select(row, "shard"), row)
     .write.partitionBy("shard").parquet(target))
    return affected
