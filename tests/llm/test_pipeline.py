"""Stages of the corpus pipeline on small made-up rows."""

import pyarrow as pa

import corpus_pipeline
from zipflow.sinks.store import materialize


def test_copies_with_a_changed_passage_are_removed(spark):
    words = [f"word{i}" for i in range(200)]
    changed = words[:90] + [f"new{i}" for i in range(16)] + words[106:]
    other = [f"other{i}" for i in range(200)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((words, changed, other))], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == [0, 2]


def test_repeated_rows_and_rows_without_an_id(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(30)) for w in ("one", "two"))
    rows = [(1, one, 5), (1, one, 6), (None, one, 7), (None, two, 8), (None, two, 9), (2, None, 1), (2, None, 1), (3, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `kept.name` int")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r[0], r[1]) for r in kept.collect()]
    assert len(found) == 4 and sum(t == one for _, t in found) == 1
    assert {(None, two), (2, None), (3, "")} < set(found)


def test_other_columns_keep_their_values(spark):
    text = "the quick brown fox jumps over the lazy dog near old stones and sings"
    docs = spark.createDataFrame([(i, f"{text} {i}", "en", "kept", "too", 1.5) for i in range(20)],
                                 "doc_id long, text string, lang string, lang_pred string, secrets string, `a.b` double")
    for stage in (corpus_pipeline.known_language, corpus_pipeline.no_secrets):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert {tuple(r)[3:] for r in found.collect()} == {("kept", "too", 1.5)}
        assert stage(spark, docs.limit(0), "").isEmpty()


def test_texts_reach_workers_in_small_batches(spark):
    usual = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    docs = spark.range(0, 2500, 1, 1).selectExpr("id AS doc_id", "'some words' AS text", "'en' AS lang")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    try:
        for before, after in (("10000", 1000), ("0", 1000), ("300", 300)):
            spark.conf.set(corpus_pipeline.BATCH_SETTING, before)
            corpus_pipeline.known_language(spark, docs, "")
            assert max(r["n"] for r in docs.mapInArrow(sizes, "n long").collect()) == after
    finally:
        spark.conf.set(corpus_pipeline.BATCH_SETTING, usual)


def test_packing_starts_no_workers_for_its_own_tables(spark):
    docs = spark.createDataFrame([(1, "some words", "web")], "doc_id long, text string, source string")
    stored = materialize(docs, "stored")
    plan = corpus_pipeline.packed(spark, stored, "")._jdf.queryExecution().toString()
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan
