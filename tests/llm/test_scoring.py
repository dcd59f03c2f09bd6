import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from candlewright.llm import language_id, ngram_scoring, quality_cnn, quality_outliers, queries, toxicity, words
from candlewright.llm.labelled import scores_frame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_word_hashes_match_a_split():
    column = pa.array(["A b\tc", None, "", " x ", "été b", "A", "b" * 300_000 + " b"])
    data, bounds = words.byte_buffer(column.slice(1))
    starts, ends, counts = words.word_spans(data, bounds)
    texts = [data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    assert texts == [w for t in column.slice(1).to_pylist() for w in WORD.findall(t or "")]
    assert counts.tolist() == [0, 0, 1, 2, 1, 2]
    hashes = words.hash_words(data, starts, ends)
    assert len(set(hashes.tolist())) == len({t.lower() for t in texts})


def test_backoff_scores_match_a_plain_loop(make_docs, stored_texts, odd_rows):
    for docs in (make_docs([r for r in odd_rows if r[0] not in (None, 10, 11)]),
                 stored_texts[0].where("doc_id < 150")):
        texts = {r.doc_id: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) for r in docs.collect()}
        grams = {i: Counter(tuple(t[k:k + n]) for n in (1, 2, 3) for k in range(len(t) - n + 1))
                 for i, t in texts.items()}
        total, size = sum(grams.values(), Counter()), sum(map(len, texts.values()))
        got = {r.doc_id: r for r in ngram_scoring.score_documents(docs).collect()}
        for i, text in texts.items():
            score = 0.0
            for k in range(len(text)):
                factor = 1.0
                for n in range(min(3, k + 1), 0, -1):
                    gram = tuple(text[k - n + 1:k + 1])
                    count = total[gram] - grams[i][gram]
                    if n == 1:
                        score += math.log(factor * max(count, 0.5) / size)
                    elif count:
                        score += math.log(factor * count / (total[gram[:-1]] - grams[i][gram[:-1]]))
                        break
                    factor *= 0.4
            assert got[i].n_words == len(text) and got[i].log_score == pytest.approx(score, abs=1e-6)
    assert ngram_scoring.score_documents(make_docs([])).count() == 0


def repeated_words(found):
    places = {}
    for k in range(len(found) - 4):
        places.setdefault(tuple(found[k:k + 5]), []).append(k)
    return len({k + j for own in places.values() if len(own) > 1 for k in own for j in range(5)})


def test_text_rules_match_a_plain_count(stored_texts, make_docs, odd_rows):
    for docs in [*stored_texts, make_docs([r for r in odd_rows if r[0] not in (None, 11)] + [odd_rows[10]])]:
        got = {r.doc_id: r for r in quality_outliers.quality_verdicts(docs).collect()}
        for row in docs.collect():
            text = row.text or ""
            found, lines = WORD.findall(text), [s for s in text.split("\n") if WORD.search(s)]
            repeats = repeated_words(found)
            failed = len(found) < 10 or 100 * repeats > 20 * len(found)
            own = got[row.doc_id]
            assert (own.n_words, own.word_chars, own.n_symbols, own.n_dup_lines, own.n_repeat_words, own.base_failed) == (
                len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                repeats, failed), row.doc_id
            assert not (failed and own.kept)
    assert quality_outliers.quality_verdicts(make_docs([])).count() == 0


def test_outliers_go_and_ordinary_text_stays(make_docs):
    random = np.random.default_rng(6)
    plain = lambda: " ".join("".join(random.choice(list("abcdefgh"), random.integers(2, 9))) for _ in range(80))
    rows = [(i, plain(), "en", "a") for i in range(300)]
    # Junk made up for the test: a symbol after every word. A fifth of the group is of this kind.
    rows += [(1000 + i, plain().replace(" ", "&&& "), "en", "a") for i in range(75)]
    got = {r.doc_id: r.kept for r in quality_outliers.quality_verdicts(make_docs(rows)).collect()}
    assert sum(got[i] for i in range(300)) >= 297 and not any(got[1000 + i] for i in range(75))


def test_junk_goes_from_mixed_and_small_groups(make_docs):
    random = np.random.default_rng(7)
    plain = lambda: " ".join("".join(random.choice(list("abcdefgh"), random.integers(2, 9))) for _ in range(80))
    # Junk made up for the test: a symbol after every word. It is 40% and 60% of the first two groups.
    junk = lambda: plain().replace(" ", "&&& ")
    groups = {"a": (120, 80), "b": (40, 60), "c": (300, 0), "one": (0, 1), "few": (3, 2)}
    rows = [(text(), "en", source) for source, counts in groups.items()
            for text, count in zip((plain, junk), counts) for _ in range(count)]
    rows += [(junk(), "fr", "a"), (plain(), "fr", "a")]
    got = {r.doc_id: r.kept for r in quality_outliers.quality_verdicts(
        make_docs([(i, *row) for i, row in enumerate(rows)])).collect()}
    bad = {i for i, row in enumerate(rows) if "&" in row[0]}
    assert not any(got[i] for i in bad)
    assert sum(got[i] for i in got.keys() - bad) >= 0.99 * (len(rows) - len(bad))


def test_table_fragments_go_and_labelled_good_text_stays(spark, sf_dir, make_docs):
    random = np.random.default_rng(5)
    word = lambda: "".join(random.choice(list("abcdefgh"), random.integers(5, 10)))
    # Table fragments made up for the test: a bar after every third word.
    rows = [(i, " ".join(word() + " |" * (i >= 300 and k % 3 == 0) for k in range(80)), "en", "a") for i in range(330)]
    got = {r.doc_id: r.kept for r in quality_outliers.quality_verdicts(make_docs(rows)).collect()}
    assert not any(got[i] for i in range(300, 330)) and sum(got[i] for i in range(300)) >= 297
    judged = queries.quality_rules(spark, sf_dir).where("not base_failed").join(
        spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").toPandas()
    assert judged.loc[judged["quality"] == 1, "kept"].mean() >= 0.99
    assert not judged.loc[judged["quality"] == 0, "kept"].any()


def test_cholesky_distance_matches_numpy(spark):
    random = np.random.default_rng(8)
    names = list(quality_outliers.STATISTICS)
    values = random.normal(size=(200, 4)) @ random.normal(size=(4, 4))
    rows = spark.createDataFrame(pd.DataFrame(values, columns=names)).withColumn("g", F.lit(1))
    found = quality_outliers.estimates(rows, ["g"], [0.0] * 4)
    got = [r[0] for r in rows.join(found, "g").select(quality_outliers.squared_distance(names)).collect()]
    off = values - values.mean(0)
    inverse = np.linalg.inv(quality_outliers.CONSISTENCY * np.cov(values.T, bias=True))
    assert sorted(got) == pytest.approx(sorted(np.einsum("ij,jk,ik->i", off, inverse, off)))


def held_out_accuracy(scores, labels, column):
    both = scores.where("held_out").join(labels.where(f"{column} is not null"), "doc_id").toPandas()
    return both, (both["predicted"] == both[column]).mean()


def test_classifiers_on_held_out_documents(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    for job, column, least in ((queries.quality_scores, "quality", 0.93), (queries.toxicity_scores, "toxic", 0.9)):
        scores = job(spark, sf_dir)
        both, accuracy = held_out_accuracy(scores, labels, column)
        assert scores.count() == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
        assert both["score"].between(0, 1).all() and accuracy >= least


def test_misspelt_insults_are_found():
    clean = [f"the {a} of a {b} was seen near the {c}" for a in ("house", "river", "garden", "street")
             for b in ("friend", "teacher", "doctor", "painter") for c in ("bridge", "market", "church")]
    rude = [t.replace("was seen", w) for t in clean for w in ("is a moronic fool", "is worthless trash")]
    model = toxicity.SubwordSoftmax().fit(pa.array(clean * 2 + rude), np.repeat([0, 1], len(rude)), epochs=20)
    found = model.score(pa.array(["the house is a morronic fol", "the garden is worthles trrash", clean[3], None, ""]))
    assert (found[:2] > 0.7).all() and (found[2:] < 0.7).all()


def test_scores_of_odd_rows(make_docs, odd_rows):
    sample = pd.DataFrame({"text": ["good text here", "bad!! bad!! bad!!"] * 20, "label": [1, 0] * 20})
    for model in (quality_cnn.fitted(sample), toxicity.fitted(sample), quality_cnn.fitted(sample[:0])):
        got = scores_frame(make_docs(odd_rows), model, F.lit(False)).collect()
        assert len(got) == len(odd_rows) and all(0 <= r.score <= 1 for r in got)
        assert scores_frame(make_docs([]), model, F.lit(False)).count() == 0


def test_phrases_match_a_greedy_parse():
    known = b"the cat sat on the mat and the dog ate the hat"
    model = language_id.LanguageModel({"x": known})
    for text in (b"the cat ate the dog", b"hat dog thesaton e", b"mat"):
        data, rest, phrases = text, text, 0
        while rest:
            size = max((k for k in range(1, len(rest) + 1) if rest[:k] in known + b" "), default=1)
            rest, phrases = rest[size:], phrases + 1
        got = model.phrases(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        assert got[0, 0] == phrases


def test_languages_on_held_out_documents(spark, sf_dir, make_docs, odd_rows):
    got = queries.document_languages(spark, sf_dir).where("held_out")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    both = got.join(docs, "doc_id").toPandas()
    assert (both["lang"] == both["lang_pred"]).mean() >= 0.97
    docs = make_docs(odd_rows)
    found = {r.doc_id: r for r in language_id.identify_languages(docs, language_id.fit_languages(docs)).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {4, 5, 6}
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.fit_languages(make_docs([]))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_quality_score_equals_a_plain_evaluation():
    """Made-up texts, each scored alone: the score follows from its chunks and repeats."""
    random = np.random.default_rng(3)
    texts = ["", None, "a", "word " * 40, "x" * 81, "é" * 30] + [
        "".join(random.choice(list("abcd \n"), size)) for size in (5, 80, 81, 300, 1000)]
    model = quality_cnn.ByteCnn()
    model.weights[-1] = 2.0

    def plain(text):
        data = np.frombuffer((text or "").encode(), np.uint8)
        if not len(data):
            return 1 / (1 + np.exp(-float(model.bias)))
        padded = np.append(data, np.zeros(quality_cnn.CHUNK, np.uint8))
        strongest = np.max([sum(model.filters[k, padded[at + k]] for k in range(quality_cnn.CHUNK))
                            for at in range(0, len(data), quality_cnn.STRIDE)], 0)
        echo = 0.0
        for at in range(0, len(data) - quality_cnn.ECHO_SPAN + 1, quality_cnn.ECHO_SPAN):
            if at >= max(quality_cnn.LAGS):
                window = data[at:at + quality_cnn.ECHO_SPAN]
                echo = max(echo, *(np.mean(window == data[at - lag:at - lag + len(window)]) for lag in quality_cnn.LAGS))
        total = np.tanh(strongest) @ model.weights[:-1] + echo * model.weights[-1] + model.bias
        return 1 / (1 + np.exp(-total))

    for text in texts:
        assert model.score(pa.array([text], pa.string()))[0] == pytest.approx(plain(text), abs=1e-5)
