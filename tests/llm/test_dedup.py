import hashlib
import re
from collections import defaultdict

import numpy as np

from candlewright.llm import exact_dedup, near_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, n):
    words = WORD.findall(lowered(text))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_components(rows, n, pct):
    """Compare every pair of documents that share a shingle."""
    sets = {i: shingles(t, n) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for i, own in sets.items():
        for s in own:
            holders[s].append(i)
    pairs = {(a, b) for own in holders.values() for a in own for b in own if a < b}
    for a, b in pairs:
        common = len(sets[a] & sets[b])
        if 100 * common >= pct * (len(sets[a]) + len(sets[b]) - common):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_near_duplicates_match_all_pairs(stored_texts):
    for docs in stored_texts:
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, words=4).collect()}
        assert got == brute_components(rows, 4, 80)


def test_near_duplicates_of_odd_rows(make_docs, odd_rows):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(make_docs(odd_rows)).collect()}
    assert len(near_dedup.near_duplicates(make_docs(odd_rows)).collect()) == len(odd_rows)
    assert [got[i].component_id for i in (1, 2, 3, 7, 8)] == [1, 1, 1, 7, 7]
    assert [(got[i].component_id, got[i].n_shingles, got[i].kept) for i in (4, 5, 6)] == [(i, 0, True) for i in (4, 5, 6)]
    assert got[None].kept and got[11].kept and got[10].n_shingles == 2
    assert near_dedup.near_duplicates(make_docs([])).count() == 0


def test_chain_of_near_copies_is_one_component(make_docs):
    random = np.random.default_rng(1)
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(150):
        words[random.integers(200)] = f"new{i}"
        rows.append((i, " ".join(words), "en", "a"))
    got = near_dedup.near_duplicates(make_docs(rows)).collect()
    assert {r.component_id for r in got} == {0}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100)], "a long, b long")
    got = {r.node: r.root for r in near_dedup.components(links).collect()}
    assert all(got.get(i, 0) == 0 for i in range(61)) and got[101] == 100


def test_exact_duplicates_match_grouping_by_text(stored_texts, make_docs, odd_rows):
    for docs in [*stored_texts, make_docs([r for r in odd_rows if r[0] is not None])]:
        rows = [(r.doc_id, lowered(r.text)) for r in docs.collect()]
        groups = defaultdict(list)
        for i, text in rows:
            groups[text].append(i)
        want = sorted((i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                      for i, t in rows)
        assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want


def test_row_without_id_goes_if_its_text_has_one(make_docs):
    docs = make_docs([(None, "a", None, None), (3, "A", None, None), (None, "b", None, None)])
    got = {(r.doc_id, r.keep_id): r.kept for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == {(None, 3): False, (3, 3): True, (None, None): True}
    assert exact_dedup.exact_duplicates(make_docs([])).count() == 0


def test_fingerprints_that_collide_are_told_apart(spark):
    cooked = spark.createDataFrame([([1, 2], [b"x", b"y"]), ([1], [b"z"]), ([2], [b"y"])],
                                   "fingerprints array<long>, digests array<binary>")
    assert exact_dedup.ambiguous_fingerprints(cooked) == [1]


def test_chunks_cover_a_text_and_survive_an_insertion():
    random = np.random.default_rng(2)
    data = random.integers(97, 123, 60_000).astype(np.uint8)
    moved = np.concatenate([np.frombuffer(b"inserted", np.uint8), data])
    chunks = []
    for text in (data, moved):
        ends = exact_dedup.chunk_ends(exact_dedup.cut_candidates(text), 0, len(text))
        chunks.append([text[a:b].tobytes() for a, b in zip([0, *ends], ends)])
        assert b"".join(chunks[-1]) == text.tobytes()
    assert len(set(chunks[0]) & set(chunks[1])) >= len(chunks[0]) - 2
