"""Ranked search against scoring every document."""

import random

from tests.llm import brute
from zipflow.llm import ranked_search

DOCS, QUERIES = "doc_id long, text string, score string", "item_id long, text string, rank string"


def words(pick, n):
    return " ".join(f"W{int(pick.paretovariate(.6)) % 300}" for _ in range(n))


def test_best_documents(spark):
    pick = random.Random(4)
    texts = [words(pick, pick.randrange(80)) for _ in range(600)] + [None, "", "--", "x" * 5000, "É-漢字 it's", "w1", "w1", "W1"]
    asked = [words(pick, 12), words(pick, 200), "nothing here", "w1 w1 É", "", None, "漢字"]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS).repartition(5)
    items = spark.createDataFrame([(i, t, "") for i, t in enumerate(asked)] + [(0, asked[0], "again")], QUERIES)
    expected = [(q, rank + 1, *found) for q, text in enumerate(asked) if text
                for rank, found in enumerate(brute.ranked(list(enumerate(texts)), text))]
    for found in (ranked_search.search(docs, items), ranked_search.search(docs, items, block_queries=2)):
        assert sorted(map(tuple, found.collect())) == expected


def test_small_blocks_and_many_terms():
    import numpy as np
    import pyarrow as pa
    pick = random.Random(5)
    held = [sorted(pick.sample(range(150), pick.randrange(1, 60))) for _ in range(400)]
    rows = pa.table({"doc_id": range(400), "n": [len(t) for t in held], "terms": pa.array(held, pa.list_(pa.int32())),
                     "times": pa.array([[pick.randrange(1, 4) for _ in t] for t in held], pa.list_(pa.int64()))})
    block = ranked_search.Block(rows, np.arange(150) * 7, 400, 12_000)
    terms = {t: 1 + t % 2 for t in range(0, 150, 1)}
    every = np.arange(400)
    exact = block.scores(terms, every)
    assert (block.limits(terms) >= exact).all()
    ids, scores = block.best(terms, np.zeros(0, np.int64), np.zeros(0, np.int64), 10)
    assert list(zip(-scores, ids)) == sorted(zip(-exact, every))[:10]


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two", ""), (5, "one two", ""), (5, "one two", ""), (6, "six", "")], DOCS)
    items = spark.createDataFrame([(None, "two", "")], QUERIES)
    found = ranked_search.search(docs, items).collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in found] == [(None, 1, 5), (None, 2, 5), (None, 3, None)]
    assert ranked_search.search(docs.limit(0), items).collect() == []
    assert ranked_search.search(docs, items.limit(0)).collect() == []
