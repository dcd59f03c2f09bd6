from collections import Counter

import corpus_pipeline


def passage(name):
    return " ".join(f"{name} word{chr(97 + i % 26)} and{chr(97 + i % 7)}" for i in range(30))


def test_stages_judge_rows_with_repeated_and_missing_ids(spark, make_docs):
    alpha, beta, gamma = map(passage, ("alpha", "beta", "gamma"))
    docs = make_docs([(1, alpha, "en", "a")] * 3 + [(2, alpha, "en", "a"), (None, alpha, "en", "a"),
                     (None, beta, "en", "a"), (None, beta, "en", "a"), (None, gamma, "en", "a"), (None, "12", "en", "a")])
    found = lambda stage, rows: Counter((r.doc_id, r.text) for r in stage(spark, rows, "").collect())
    named = corpus_pipeline.known_language(spark, docs, "")
    assert named.columns == docs.columns and named.count() == 8 and named.where("text = '12'").isEmpty()
    assert found(corpus_pipeline.one_of_each_text, docs.where("text <> '12'")) == {
        (2, alpha): 1, (None, beta): 1, (None, gamma): 1}
    assert found(corpus_pipeline.one_of_near_copies, docs.where("text <> '12'")) == {
        (1, alpha): 1, (None, beta): 1, (None, gamma): 1}
    mixed = found(corpus_pipeline.weighted_mix, make_docs([(None, alpha, "en", "a"), (None, beta, "en", "a")]))
    assert set(mixed) == {(None, alpha), (None, beta)}


def test_packing_stage_returns_the_tokens(spark, make_docs):
    got = corpus_pipeline.packed(spark, make_docs([(1, passage("alpha"), "en", "a"), (None, "two", "en", "a")]), "")
    pieces = got.collect()
    assert len(pieces) == 2 and all(len(r.ids) == 4 * r.length for r in pieces)


def test_stages_on_stored_tables_with_clashing_names(spark, make_docs, odd_rows, tmp_path):
    docs = make_docs(odd_rows)
    for name in ("row", "_row", "document", "file", "group"):
        docs = docs.withColumnRenamed({"row": "size", "_row": "part", "document": "bucket", "file": "score"}.get(
            name, "none"), name)
    docs.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    rows = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for place, (_, work) in enumerate(corpus_pipeline.STAGES[:-1]):
        before = {r.text for r in rows.collect()}
        result = work(spark, rows, "")
        assert result.columns == rows.columns
        result.write.parquet(str(tmp_path / str(place)))
        rows = spark.read.parquet(str(tmp_path / str(place)))
        assert {r.text for r in rows.collect()} <= before and not rows.isEmpty()
        assert work(spark, rows.limit(0), "").isEmpty()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.where("length > 1").count() > 0 and packed.count() == packed.select("sequence_id", "offset").distinct().count()
