"""Packing token sequences of fixed length by minimum bin slack.

Documents become pieces of at most one sequence. A plan is made on the number of pieces of each
length, which has at most ``max_len`` entries however many documents there are: take the longest
length left, find with a bitset of reachable sums the fullest combination that fits beside it,
and use that combination for as many sequences as the counts allow. Pieces are then numbered
within their length and look up their place in the plan.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candlewright.llm.staging import stored

MAX_LEN = 2048
RANK_BUCKETS = 256
# Contractions, letters and digits, other signs (U+001C to U+001F are among them), white space; a
# space belongs to what follows it. The byte-level tokenizer never joins text across these borders.
PIECE = (r"'(?:s|t|re|ve|m|ll|d)| ?[^\W_]+| ?(?:[^\w\s]|[_\x1c-\x1f])+"
         r"|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")
_CACHED_PIECES = 800_000


class PieceIds(dict):
    """Token ids of text pieces as little-endian 32-bit bytes."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        whole = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.whole = re.compile(f"({'|'.join(map(re.escape, whole))})") if whole else None
        self.find = re.compile(PIECE).findall

    def pieces(self, text: str) -> list[str]:
        """Cut a text into pieces; tokens that the tokenizer takes whole, such as <|endoftext|>, come first."""
        if not self.whole or not self.whole.search(text):
            return self.find(text)
        return [piece for place, part in enumerate(self.whole.split(text))
                for piece in ([part] if place % 2 else self.find(part))]

    def learn(self, texts: list[list[str]]) -> None:
        """Encode all pieces of the texts that aren't known yet, in one call."""
        new = list(set().union(*texts).difference(self))
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self[piece] = array("I", found.ids).tobytes()


@lru_cache(maxsize=1)
def piece_ids(tokenizer_path: str) -> PieceIds:
    """The pieces known to this Python process, which its later tasks use again."""
    return PieceIds(tokenizer_path)


def token_pieces(docs: DataFrame, tokenizer_path: str, max_len: int = MAX_LEN, with_ids: bool = False) -> DataFrame:
    """Tokenize every document, end it with id 0 and cut what is longer than ``max_len``.

    Returns doc_id, piece (from 0), start (ids of the document before it), length, ids_crc32 (of
    the ids as little-endian 32-bit numbers) and, with ``with_ids``, the ids themselves. Of a cut
    document the first piece takes what is left over, all others are full. A null text is empty.
    """
    columns = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def cut(batches):
        known = piece_ids(tokenizer_path)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part, owners, rows = batch.slice(first, 512), [], []
                texts = [known.pieces(text or "") for text in part.column(1).to_pylist()]
                if len(known) > _CACHED_PIECES:
                    known.clear()
                known.learn(texts)
                for owner, text in enumerate(texts):
                    ids = b"".join(map(known.__getitem__, text)) + bytes(4)
                    length = len(ids) // 4
                    start, end = 0, (length - 1) % max_len + 1
                    piece = 0
                    while start < length:
                        own = ids[4 * start:4 * end]
                        owners.append(owner)
                        rows.append((piece, start, end - start, zlib.crc32(own), own))
                        piece, start, end = piece + 1, end, end + max_len
                values = list(zip(*rows))
                arrays = [part.column(0).take(pa.array(owners, pa.int64()))]
                arrays += [pa.array(v, t) for v, t in zip(values, columns.values())]
                names = ["doc_id", *columns]
                if with_ids:
                    arrays, names = [*arrays, pa.array(values[4], pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def fullest(counts: dict[int, int], lengths: list[int], room: int) -> list[int]:
    """The available lengths whose sum comes closest to ``room`` without exceeding it."""
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in lengths:
        if length > room:
            continue
        for _ in range(min(counts[length], room // length)):
            wider = reach | (reach << length) & mask
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def packing_plan(histogram: dict[int, int], max_len: int) -> list[tuple[int, dict[int, int]]]:
    """(number of sequences, how many pieces of each length) for every combination used."""
    counts, plan = dict(histogram), []
    while counts:
        lengths = sorted(counts, reverse=True)
        combination: dict[int, int] = defaultdict(int)
        combination[lengths[0]] = 1
        counts[lengths[0]] -= 1
        for length in fullest(counts, lengths, max_len - lengths[0]):
            combination[length] += 1
        counts[lengths[0]] += 1
        times = min(counts[k] // n for k, n in combination.items())
        plan.append((times, dict(combination)))
        for k, n in combination.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
    return plan


def plan_rows(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first rank, last rank, pieces per sequence, first sequence, offset) per plan entry."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for times, combination in plan:
        offset = 0
        for length, each in sorted(combination.items(), reverse=True):
            rows.append((length, used[length], used[length] + each * times - 1, each, sequence, offset))
            used[length] += each * times
            offset += each * length
        sequence += times
    return rows


def pack_pieces(pieces: DataFrame, max_len: int = MAX_LEN) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` from 1 to ``max_len``.

    Offsets are gapless from 0 within a sequence. ``pieces`` is read twice and should be a stored
    table. Ties are broken by doc_id and start.
    """
    spark = pieces.sparkSession
    salted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_BUCKETS)).cast("int"))
    sizes = salted.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored(sizes.withColumn("earlier", F.coalesce(F.sum("pieces").over(before), F.lit(0))), "piece-counts")
    histogram = {row[0]: row[1] for row in sizes.groupBy("length").agg(F.sum("pieces")).collect()}
    rows = plan_rows(packing_plan(histogram, max_len))
    plan = spark.createDataFrame(rows, "length long, low long, high long, each long, sequence long, base long")
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start")
    ranked = (salted.withColumn("place", F.row_number().over(within) - 1)
              .join(F.broadcast(sizes.drop("pieces")), ["length", "part"])
              .withColumn("rank", F.col("place") + F.col("earlier")))
    # The plan has a few entries per length and at most max_len lengths.
    return (ranked.join(F.broadcast(plan), "length").where("rank between low and high")
            .withColumn("sequence_id", F.expr("sequence + (rank - low) div each"))
            .withColumn("offset", F.expr("base + (rank - low) % each * length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, max_len: int = MAX_LEN,
                   tokenizer_file: str = "byte_bpe_50k.json", with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``max_len`` tokens; see the two steps.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR and must be readable on
    every executor. Repeated rows are packed as often as they occur; extra columns are ignored;
    an empty table gives an empty result.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer_file)
    return pack_pieces(stored(token_pieces(docs, path, max_len, with_ids), "pieces"), max_len)
