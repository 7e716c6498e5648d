"""Pack tokenized documents into training sequences that keep the mixture of sources.

Documents are tokenized once and dealt by a hash into slices of some two
million tokens.  Each slice is packed by deficit round-robin over its sources: every
window (one sequence) adds each source's share of its tokens to that source's
deficit, and the source with the largest deficit is served next.  What a source
was given too much or too little in earlier slices is known from sums of token
counts, and is carried into the slice as its first deficit.  A slice also starts
where the one before it ends, inside a sequence if need be, so sequences are full
and only the very last one is shorter.

Defined results: a null or empty text is a document of just the end token; a null
source is a source of its own; repeated rows are packed each; an empty table
gives no pieces.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipflow.llm.byte_pairs import ByteTokenizer
from zipflow.llm.tokens import read_definition
from zipflow.llm.units import free_caches
from zipflow.sinks.store import materialize

PIECE = "doc_id long, source string, start long, tokens binary, doc_tokens long, sequence_id long, offset long"


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """``doc_id, source, n_tokens, ids`` with ids as little-endian unsigned 32-bit numbers, the end token last."""
    shared = docs.sparkSession.sparkContext.broadcast(ByteTokenizer(read_definition(tokenizer_path)))
    end = np.uint32(end_id).astype("<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_caches()
        tokenizer = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [tokenizer.ids(t.as_py() or "") + end for t in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "source", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    return rows.mapInArrow(run, "doc_id long, source string, n_tokens long, ids binary")


def deal(lengths: list[int], sources: list, deficits: dict, shares: dict, first: int,
         window: int) -> Iterator[tuple[int, int, int, int]]:
    """Deficit round-robin over the queues of one slice: yields (document, start, length, position) of each piece.

    A document cut by the end of a window goes on in the next one before any other is served.
    """
    queues: dict = {}
    for i, source in enumerate(sources):
        queues.setdefault(source, deque()).append(i)
    owed = {s: deficits.get(s, 0.0) for s in queues}
    at, doc, done = first, None, 0
    while queues or doc is not None:
        room = window - at % window
        for s in queues:
            owed[s] += shares.get(s, 0.0) * room
        while room and (queues or doc is not None):
            if doc is None:
                source = max(queues, key=owed.__getitem__)
                doc, done = queues[source].popleft(), 0
                if not queues[source]:
                    del queues[source]
            length = min(room, lengths[doc] - done)
            yield doc, done, length, at
            owed[source] -= length
            at, room, done = at + length, room - length, done + length
            if done == lengths[doc]:
                doc = None


def pack(docs: DataFrame, tokenizer_path: str, window: int = 2048, slice_tokens: int = 2_000_000,
         mixture: dict[str, float] | None = None) -> DataFrame:
    """Pieces of documents with their place in the sequences.

    Columns: ``doc_id, source, start, tokens, doc_tokens, sequence_id, offset``.
    ``mixture`` gives target shares by source, by default those of the corpus, so
    that all sources last to the end.  Every token is packed: when a source runs
    out in a slice, the others fill its share.
    """
    spark = docs.sparkSession
    tokenized = materialize(tokenize(docs, tokenizer_path), "tokenized")
    total = tokenized.agg(F.sum("n_tokens")).first()[0] or 0
    slices = max(1, math.ceil(total / slice_tokens))
    dealt = tokenized.withColumn("slice", F.pmod(F.xxhash64("doc_id", "n_tokens", F.crc32("ids")), F.lit(slices)))

    sums = materialize(dealt.groupBy("slice", "source").agg(F.sum("n_tokens").alias("n")), "slice-sums")
    numbers, firsts, at = [], [], 0
    for row in sums.groupBy("slice").agg(F.sum("n").alias("n")).orderBy("slice").toLocalIterator():
        numbers.append(row["slice"])
        firsts.append(at)
        at += row["n"]
    # An Arrow table needs no Python workers to be read, unlike a list of rows.
    starts = spark.createDataFrame(pa.table({"slice": pa.array(numbers, pa.int64()), "first": pa.array(firsts, pa.int64())}))
    if mixture is None:
        shares = sums.groupBy("source").agg((F.sum("n") / F.lit(max(total, 1))).alias("share"))
    else:
        whole = sum(mixture.values())
        shares = spark.createDataFrame([(s, float(m) / whole) for s, m in mixture.items()], "source string, share double")
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    served = sums.select("slice", "source", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("served"))
    named_shares = shares.select(F.col("source").alias("named"), "share")
    deficits = (served.join(named_shares, served["source"].eqNullSafe(named_shares["named"]), "left")
                .join(starts, "slice")
                .select("slice", "source", F.coalesce("share", F.lit(0.0)).alias("share"), "first",
                        (F.coalesce("share", F.lit(0.0)) * F.col("first") - F.col("served")).alias("deficit")))

    def pack_slice(documents: pa.Table, state: pa.Table) -> pa.Table:
        documents = documents.sort_by([("doc_id", "ascending")])
        names = state.column("source").to_pylist()
        ids, lengths = documents.column("ids").to_pylist(), documents.column("n_tokens").to_pylist()
        pieces = list(deal(lengths, documents.column("source").to_pylist(),
                           dict(zip(names, state.column("deficit").to_pylist())),
                           dict(zip(names, state.column("share").to_pylist())),
                           state.column("first")[0].as_py() if names else 0, window))
        doc, start, length, place = (np.array(c, np.int64) for c in zip(*pieces)) if pieces else [np.zeros(0, np.int64)] * 4
        tokens = [ids[d][4 * s:4 * (s + n)] for d, s, n, _ in pieces]
        del ids
        pa.default_memory_pool().release_unused()
        return pa.table({
            "doc_id": documents.column("doc_id").take(pa.array(doc)), "source": documents.column("source").take(pa.array(doc)),
            "start": start, "tokens": pa.array(tokens, pa.binary()),
            "doc_tokens": documents.column("n_tokens").take(pa.array(doc)),
            "sequence_id": place // window, "offset": place % window})

    # Partitions of some 128 MB, however large the corpus: slices are packed one at a time within them.
    dealt = dealt.repartition(math.ceil(slices / 8), "slice")
    return dealt.groupBy("slice").cogroup(deficits.groupBy("slice")).applyInArrow(pack_slice, PIECE)
