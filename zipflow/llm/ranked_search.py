"""Rank all documents for each of a set of queries by the words they share.

The score is BM25 in whole numbers.  A query term weighs
``w = floor(1000 ln((2N + 2) / (2 df + 1)))`` for N documents with terms, of which
df hold it.  A document with n terms in a corpus of L has the length factor
``m = 25 + (75 n N) div L`` and scores ``w ((10**9 tf) div (1000 tf + 8 m))`` for each
term of the query, repeats included.

Documents are read once for the counts of the queries' terms, which are stored,
and searched from there in blocks.  For a query, each document of a block gets a
bit mask of the terms it holds.  Documents with the same mask can't score more than
the mask's terms allow, so masks are scored from the highest such limit on, until no
other mask can reach the best ``k`` documents that the task has found so far.

Defined results: a text that is null or has no term is no document for N and is
never found; repeated rows are documents of their own; documents without an id rank
after others of the same score; repeated queries count once, and queries that share
an id but not the text are ranked each; no documents or no queries give no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipflow.sinks.store import materialize

#: Bytes of terms, A-Z in lower case: ASCII letters and digits and all characters beyond ASCII.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
NO_ID = 2**63 - 1
MASK_BITS = 62
FOUND = "query int, item_id long, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and which ``terms`` of the vocabulary it holds, how many ``times``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            sizes, terms, times, ends = [], [], [], [0]
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.extend(found.keys())
                times.extend(found.values())
                ends.append(len(terms))
            places = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(places, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(places, pa.array(times, pa.int64()))], ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<bigint>")


class Block:
    """Documents of one block, with the scores that each term gives them."""

    def __init__(self, rows: pa.Table, weights: np.ndarray, documents: int, length: int):
        self.ids = rows.column("doc_id").to_numpy()
        factors = np.array([25 + 75 * n * documents // length for n in rows.column("n").to_pylist()], np.int64)
        terms = rows.column("terms").combine_chunks()
        doc = np.repeat(np.arange(rows.num_rows), np.diff(terms.offsets.to_numpy()))
        term, times = terms.flatten().to_numpy(), rows.column("times").combine_chunks().flatten().to_numpy()
        order = np.argsort(term, kind="stable")
        term, self.doc, times = term[order], doc[order], times[order]
        self.score = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * factors[self.doc]))
        held, first = np.unique(term, return_index=True)
        ends = np.append(first[1:], len(term))
        self.places = {t: slice(a, b) for t, a, b in zip(held.tolist(), first.tolist(), ends.tolist())}
        self.most = dict(zip(held.tolist(), np.maximum.reduceat(self.score, first).tolist())) if len(term) else {}

    def limits(self, terms: dict[int, int]) -> np.ndarray:
        """The most that each document can score by the mask of the terms it holds."""
        held = [(t, times) for t, times in terms.items() if t in self.places]
        masks = np.zeros((-(-len(held) // MASK_BITS) or 1, len(self.ids)), np.int64)
        for i, (t, _) in enumerate(held):
            masks[i // MASK_BITS, self.doc[self.places[t]]] |= 1 << (i % MASK_BITS)
        group = np.zeros(len(self.ids), np.int64)
        for mask in masks:
            _, part = np.unique(mask, return_inverse=True)
            _, first, group = np.unique(group * len(self.ids) + part, return_index=True, return_inverse=True)
        limit = np.zeros(len(first), np.int64)
        for i, (t, times) in enumerate(held):
            limit += (masks[i // MASK_BITS, first] >> (i % MASK_BITS) & 1) * (times * self.most[t])
        return limit[group]

    def scores(self, terms: dict[int, int], docs: np.ndarray) -> np.ndarray:
        """The exact scores of some documents."""
        total = np.zeros(len(docs), np.int64)
        for t, times in terms.items():
            if t in self.places:
                holders, score = self.doc[self.places[t]], self.score[self.places[t]]
                at = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
                total += times * score[at] * (holders[at] == docs)
        return total

    def best(self, terms: dict[int, int], ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` of the given documents and those of this block."""
        limits = self.limits(terms)
        order = np.argsort(-limits, kind="stable")
        limits, done, size = limits[order], 0, 256
        while done < len(order) and limits[done] > 0 and (len(ids) < k or limits[done] >= scores[-1]):
            some = order[done:done + size]
            ids, scores = np.append(ids, self.ids[some]), np.append(scores, self.scores(terms, some))
            top = np.lexsort([ids, -scores])[:k]
            top = top[scores[top] > 0]
            ids, scores = ids[top], scores[top]
            done, size = done + size, 2 * size
        return ids, scores


def blocks_of(batches: Iterator[pa.RecordBatch], rows: int, values: int) -> Iterator[pa.Table]:
    """Join batches into blocks of some documents or terms."""
    held, size, terms = [], 0, 0
    for batch in batches:
        held.append(batch)
        size, terms = size + batch.num_rows, terms + len(batch.column(2).flatten())
        if size >= rows or terms >= values:
            yield pa.Table.from_batches(held)
            held, size, terms = [], 0, 0
    if size:
        yield pa.Table.from_batches(held)


def search_block(docs: DataFrame, queries: list[tuple[int | None, str]], k: int) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the best documents for a bounded list of queries."""
    spark = docs.sparkSession
    wanted = [Counter(terms_of(text)) for _, text in queries]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
    counted = materialize(count_terms(docs, vocabulary), "query-terms")
    documents, length = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holders in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    shared = spark.sparkContext.broadcast(
        (weights, [{vocabulary[t]: n for t, n in terms.items()} for terms in wanted], [i for i, _ in queries]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted, item_ids = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for rows in blocks_of(batches, 32_768, 4_000_000):
            block = Block(rows, weights, documents, length)
            best = [block.best(terms, *found, k) for terms, found in zip(wanted, best)]
        for query, (ids, scores) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query] * len(ids), pa.int32()), pa.array([item_ids[query]] * len(ids), pa.int64()),
                     pa.array(ids), pa.array(scores)], ["query", "item_id", "doc_id", "score"])

    found = counted.where(F.size("terms") > 0).mapInArrow(run, FOUND)
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def search(docs: DataFrame, queries: DataFrame, k: int = 10, block_queries: int = 5_000,
           block_bytes: int = 4_000_000) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the best ``k`` documents (``doc_id, text``) for each query (``item_id, text``).

    Queries are taken in blocks of some 5,000 or 4 MB of text, each of which reads all documents.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    queries = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    rows, size = queries.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(rows / block_queries), math.ceil(size / block_bytes))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionAll, [
        search_block(docs, [tuple(q) for q in queries.where(number == b).orderBy("item_id", "text").collect()], k)
        for b in range(blocks)])
