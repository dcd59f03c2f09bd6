import math
import random
import re
from collections import Counter

import numpy as np

from candlewright.llm import ranked_search
from candlewright.llm.ranked_search import SharingGraph, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, doc_id string, score string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_ranking(docs, items, top=50):
    """Score every document for every item on its own."""
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item, query in items.items():
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in query if c[t])
            scores += [(-score, doc is None, doc)] if score else []
        rows += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(
            scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top], 1)]
    return sorted(rows)


def ranked(docs, items, **options):
    return sorted(tuple(r) for r in rank_documents(docs, items, **options).collect())


def test_ranking_of_stored_texts(spark, stored_texts, make_docs, odd_rows, monkeypatch):
    queries = [(1, "That and on whether\n12 34"), (2, "x Ünï-cödé"), (3, None), (4, " ?! "), (5, odd_rows[0][1]),
               (5, "THE"), (6, "the and on in"), (7, "the and on of x"), (8, "nowhere-to-be-found")]
    items = spark.createDataFrame([(*q, "x", "y") for q in queries], ITEMS)
    wanted = {i: set().union(*(terms(t) for j, t in queries if j == i)) for i, _ in queries}
    for docs in [stored_texts[1], make_docs(odd_rows).repartition(3)]:
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        assert ranked(docs, items) == brute_ranking(rows, wanted)
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 50)
    monkeypatch.setattr(ranked_search, "_CANDIDATES", 5)
    assert ranked(docs, items, top=3) == brute_ranking(rows, wanted, 3)
    assert not ranked(make_docs([]), items) and not ranked(docs, items.limit(0))


def test_graph_adds_every_term_once_and_shares_sums():
    choose = random.Random(3)
    common = range(20)
    queries = [sorted({*choose.sample(common, 12), *choose.sample(range(20, 60), 5)}) for _ in range(30)]
    graph = SharingGraph(queries, 60)
    sums = np.zeros((graph.nodes, 60), int)
    sums[:60] = np.eye(60)
    for low, high, left, right in graph.levels:
        sums[low:high] = sums[left] + sums[right]
    for query, root in zip(queries, graph.roots):
        assert np.flatnonzero(sums[root]).tolist() == query and sums[root].max() == 1
    assert graph.nodes - 60 < 0.7 * sum(len(q) - 1 for q in queries)
