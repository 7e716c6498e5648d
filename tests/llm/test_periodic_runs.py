"""Periodic runs against trying every period at every place."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm import brute
from zipflow.llm import periodic_runs, queries


def periodic_words(pick):
    words = []
    for _ in range(pick.randrange(5)):
        unit = [pick.choice("abc") for _ in range(pick.randrange(1, 15))]
        words += (unit * 40)[:pick.randrange(90)] if pick.random() < .6 else [str(pick.randrange(40)) for _ in range(30)]
    return words


def test_extensions_of_all_pairs():
    pick = random.Random(1)
    for _ in range(30):
        words = [pick.randrange(pick.choice([1, 2, 3])) for _ in range(pick.randrange(50))] + [9]
        first, second = np.array([(i, j) for i in range(len(words)) for j in range(len(words)) if i != j] or [(0, 0)][:0],
                                 np.int64).reshape(-1, 2).T
        for i, j, n in zip(first, second, periodic_runs.Extensions(np.array(words)).of(first, second)):
            assert words[i:i + n] == words[j:j + n]
            assert max(i, j) + n == len(words) or words[i + n] != words[j + n]


def test_runs_of_random_texts():
    pick = random.Random(2)
    for _ in range(150):
        texts = [periodic_words(pick) for _ in range(6)]
        for limits in ((24, 3), (2, 2), (10, 4)):
            found, _ = periodic_runs.search([" ".join(t).encode() for t in texts], *limits)
            assert [tuple(r) for r in found.tolist()] == [
                (d, *r) for d, t in enumerate(texts) for r in brute.periodic_runs(t, *limits)]


def test_collapsed_texts_and_odd_rows(spark):
    pick = random.Random(3)
    texts = [None, "", " \n", "a", "x " * 23, "x\t\n" * 24, "漢 é " * 5000, *(" ".join(periodic_words(pick)) for _ in range(40))]
    rows = [(i, t, "kept out") for i, t in enumerate(texts)] + [(None, "y " * 30, "kept out"), (7, texts[7], "repeated row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.collapse_runs(docs, chunk_bytes=2000).collect()
    assert sorted(map(str, (r["doc_id"] for r in found))) == sorted(str(r[0]) for r in rows)
    for row in found:
        words = (texts[row["doc_id"]] if row["doc_id"] is not None else "y " * 30) or ""
        words = words.split()
        runs = brute.periodic_runs(words) if len(words) < 5000 else [(0, 10000, 2)]
        assert [tuple(r) for r in row["runs"]] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "a " * 24 + "b c d " * 9), (2, None)], "doc_id long, text string")
    one, two = queries.run_digests(docs).orderBy("doc_id").collect()
    assert tuple(one)[1:6] == (2, 0, 24, 1, 24000)
    assert one["runs_sha256"] == hashlib.sha256(b"0,24,1\n24,27,3\n").hexdigest()
    assert one["collapsed_sha256"] == hashlib.sha256(b"a b c d").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(two)[1:] == (0, None, None, None, None, nothing, nothing)
    assert queries.run_digests(docs.where(F.lit(False))).collect() == []
