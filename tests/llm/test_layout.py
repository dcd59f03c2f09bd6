import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from candlewright.llm import queries, resharding, sequence_packing, source_mixing
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packed_pieces_hold_every_token(stored_texts, make_docs, odd_rows, tokenizer):
    for docs in [stored_texts[1], make_docs([r for r in odd_rows if r[0] not in (None, 11)] + [
            (20, "one!<|endoftext|> two  <|endoftext|><|endoftext|>\n <|endoftext", None, None)])]:
        rows = docs.collect()
        got = sequence_packing.pack_documents(docs).collect()
        pieces = defaultdict(list)
        for r in got:
            pieces[r.doc_id].append(r)
        tokens = 0
        for row in rows:
            ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
            tokens += len(ids)
            own = sorted(pieces[row.doc_id], key=lambda r: r.piece)
            assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
            assert all(r.length == 2048 for r in own[1:])
            for r in own:
                part = np.array(ids[r.start:r.start + r.length], "<u4").tobytes()
                assert zlib.crc32(part) == r.ids_crc32 and r.length <= 2048
        sequences = defaultdict(list)
        for r in got:
            sequences[r.sequence_id].append((r.offset, r.length))
        for parts in sequences.values():
            ends = [0, *itertools.accumulate(n for _, n in sorted(parts))]
            assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048
        assert len(sequences) <= -(-tokens // 2048) + 2


def test_packing_keeps_repeated_rows_and_takes_empty_tables(make_docs):
    docs = make_docs([(1, "same text", "en", "a")] * 3 + [(None, None, None, None)])
    got = sequence_packing.pack_documents(docs, with_ids=True).collect()
    assert len(got) == 4 and len({r.sequence_id for r in got}) == 1
    assert sorted(r.offset for r in got)[0] == 0 and all(len(r.ids) == 4 * r.length for r in got)
    assert sequence_packing.pack_documents(make_docs([])).count() == 0


def test_fullest_combination_matches_brute_force():
    choose = random.Random(4)
    for _ in range(200):
        counts = Counter(choose.randint(1, 12) for _ in range(choose.randint(1, 7)))
        room = choose.randint(0, 30)
        items = list(counts.elements())
        best = max(s for k in range(len(items) + 1) for c in itertools.combinations(items, k) if (s := sum(c)) <= room)
        found = sequence_packing.fullest(counts, sorted(counts, reverse=True), room)
        assert sum(found) == best and not Counter(found) - counts


def test_shards_are_balanced_and_gapless(stored_texts, make_docs, odd_rows):
    old = F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(5))
    for docs, most in [(stored_texts[0], 1.02), (stored_texts[1], 1.02), (make_docs(odd_rows), None)]:
        rows = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode()))
                       for r in docs.collect())
        got = resharding.reshard(docs, old, 16).collect()
        assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == rows
        sizes, slots = Counter(), defaultdict(list)
        for r in got:
            sizes[r.shard] += r.size
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        if most:
            assert len(sizes) == 16 and max(sizes.values()) <= most * min(sizes.values())
    assert resharding.reshard(make_docs([]), old, 16).count() == 0


def test_flow_moves_the_fewest_bytes():
    choose = random.Random(9)
    for _ in range(40):
        supply = [choose.randint(0, 9) for _ in range(3)]
        demand = [choose.randint(0, 9) for _ in range(3)]
        demand[0] += max(0, sum(supply) - sum(demand))
        flow = resharding.min_cost_flow(supply, demand, lambda i, j: i != j)
        assert [sum(v for (i, _), v in flow.items() if i == k) for k in range(3)] == supply
        assert all(sum(v for (_, j), v in flow.items() if j == k) <= demand[k] for k in range(3))
        assert sum(v for (i, j), v in flow.items() if i != j) == sum(max(0, s - d) for s, d in zip(supply, demand))


def test_flow_reroutes_when_costs_ask_for_it():
    cost = [[1, 2], [1, 9]]
    assert resharding.min_cost_flow([4, 4], [4, 4], lambda i, j: cost[i][j]) == {(0, 1): 4, (1, 0): 4}


def test_only_affected_shards_are_written(spark, make_docs, tmp_path):
    docs = make_docs([(i, "x" * (900 if i % 3 == 0 else 10), "en", str(i % 3)) for i in range(90)])
    placement = resharding.reshard(docs, F.col("source").cast("int"), 3, capacities=[20_000, 7_360, 330])
    written = resharding.rewrite_affected(docs, placement, str(tmp_path / "new"))
    back = spark.read.parquet(str(tmp_path / "new"))
    assert written == [0, 1]
    assert back.count() == placement.where("shard < 2").count()


def test_shards_are_rewritten_whole_where_documents_have_no_id(spark, make_docs, tmp_path):
    docs = make_docs([(i if i % 3 else None, "x" * (i % 7), "en", str(i % 2)) for i in range(60)]).select(
        "*", F.monotonically_increasing_id().alias("row")).checkpoint()
    placement = resharding.reshard(docs, F.col("source").cast("int"), 3, carry=("row",))
    written = resharding.rewrite_affected(docs, placement, str(tmp_path / "new"), row="row")
    assert written == [0, 1, 2]
    back = spark.read.parquet(str(tmp_path / "new")).select("row", "text", "shard").collect()
    assert sorted(r["row"] for r in back) == sorted(r["row"] for r in docs.collect())
    with pytest.raises(ValueError):
        resharding.rewrite_affected(docs, placement, str(tmp_path / "other"))


def test_balanced_shards_hold_the_documents_themselves(spark, make_docs, odd_rows, tmp_path):
    make_docs([*odd_rows, *odd_rows[:3]]).write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.balanced_shards(spark, str(tmp_path), str(tmp_path / "shards")).collect()
    docs = queries.documents(spark, str(tmp_path))
    back = spark.read.parquet(str(tmp_path / "shards"))
    unchanged = {r.shard for r in got} - {r.shard for r in back.select("shard").distinct().collect()}
    assert all(r.old_shard == r.shard for r in got if r.shard in unchanged)
    files = Counter((r.doc_id, zlib.crc32((r.text or "").encode()), r.shard, r.slot) for r in back.collect())
    assert files and files == Counter(
        (r.doc_id, r.text_crc32, r.shard, r.slot) for r in got if r.shard not in unchanged)
    assert len(got) == docs.count() and not back.select(docs.columns).exceptAll(docs).count()


def test_shards_that_keep_their_documents_are_not_written(spark, make_docs, tmp_path):
    docs = make_docs([(i, "x" * (900 if i % 3 == 0 else 10), "en", str(i % 3)) for i in range(90)])
    old, capacities = F.col("source").cast("int"), [20_000, 7_360, 330]
    got = resharding.reshard_files(docs, old, 3, str(tmp_path / "new"), capacities)
    assert sorted(got.collect()) == sorted(resharding.reshard(docs, old, 3, capacities).collect())
    assert {r.shard for r in spark.read.parquet(str(tmp_path / "new")).select("shard").collect()} == {0, 1}


def expected_targets(rows, share=1.5, most=2.0):
    sizes = Counter()
    for r in rows:
        sizes[r.source] += len(WORD.findall(r.text or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        left = share * sum(sizes.values()) - sum(target.values())
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        if not over:
            return sizes, target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in over}
        open_ -= over
    return sizes, target


def test_mix_follows_its_targets(stored_texts, make_docs, odd_rows):
    for docs in [*stored_texts, make_docs(odd_rows)]:
        rows = docs.collect()
        sizes, target = expected_targets(rows)
        got = source_mixing.mix_sources(docs).collect()
        assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
        taken = Counter()
        for r in got:
            assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
            taken[r.source] += r.taken
        for source, goal in target.items():
            assert abs(taken[source] - goal) <= 0.02 * goal + 200
        again = source_mixing.mix_sources(docs.repartition(3)).collect()
        key = lambda r: tuple((v is None, v) for v in r)
        assert sorted(map(key, got)) == sorted(map(key, again))
    assert source_mixing.mix_sources(make_docs([])).count() == 0


def test_small_sources_get_their_share(make_docs):
    sizes = [20, 40, 70, 150, 200] * 12 + [60_000]
    docs = make_docs([(i, "word " * size, "en", f"s{i:03}") for i, size in enumerate(sizes)])
    got = source_mixing.mix_sources(docs).collect()
    assert len(got) == len(sizes) and all(abs(r.taken - r.target) <= 1 and r.taken <= 2 * r.size for r in got)
