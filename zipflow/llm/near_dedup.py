"""Group documents whose sets of word shingles are nearly equal.

1. Every document gets its set of shingles, a key of that set, and the minima of
   many universal hash functions over it.  Documents with equal sets form a
   class, and only its smallest id goes on.
2. Bands of minima put similar classes into common buckets.  Each bucket member
   looks up its buckets' smallest ids and takes the one it shares most buckets
   with, so there is one pair per class.  The minima estimate the similarity, and
   likely links are confirmed on the full texts.
3. Components of these links are found.  Buckets that still hold several
   components are searched between components, so that no link between them is
   lost; inside a component further links change nothing.  Texts connected by such
   buckets are a family: small families are compared pair by pair, large ones by
   their differences (see ``families``), as their pairs grow with the square.

With 32 bands of 7 minima, two documents at the limit of 0.85 share 10 buckets on
average.  They share none with probability 4e-6, and closer ones practically never.

Defined results: documents without words have an empty set, stay on their own
and are kept; rows without an id are never linked, get no component and are
kept; several rows with one id count as one document and share its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from zipflow.llm.components import connected_components
from zipflow.llm.families import family_links
from zipflow.llm.units import free_caches
from zipflow.sinks.store import materialize

BANDS, ROWS = 32, 7
#: Families up to this size are compared pair by pair.
SMALL_FAMILY = 16


def word_shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    """The distinct runs of ``size`` words, A-Z lowered; a shorter text is one run, an empty one has none."""
    found = (text or "").encode().lower().split()
    if len(found) < size:
        return {tuple(found)} if found else set()
    return set(zip(*[found[i:] for i in range(size)]))


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    length = min(size, len(found))
    mixed = np.zeros(len(found) - length + 1, np.uint64)
    for i in range(length):
        mixed = (mixed ^ hashed[i:len(found) - length + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def hash_minima(shingles: np.ndarray, count: int, seed: int = 1) -> np.ndarray:
    """Minima of ``count`` multiply-shift hash functions over a set."""
    random = np.random.default_rng(seed)
    factor = random.integers(0, 2**63, count, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
    offset = random.integers(0, 2**63, count, np.uint64)[:, None]
    least = np.full(count, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        least = np.minimum(least, (factor * shingles[None, at:at + 1024] + offset).min(axis=1))
    return least >> np.uint64(32)


def band_keys(minima: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One bucket key per band; the band's number is part of the key."""
    keys = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for column in minima.reshape(bands, -1).T:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _signatures(docs: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, buckets, minima`` of each document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_caches()
        for batch in batches:
            sizes, keys, buckets, minima = [], [], [], []
            for body in batch.column(1):
                shingles = shingle_hashes(body.as_py(), shingle_words)
                least = hash_minima(shingles, bands * rows)
                sizes.append(len(shingles))
                keys.append(xxh3_128_digest(shingles.tobytes()))
                buckets.append(band_keys(least, bands))
                minima.append((least & np.uint64(255)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(buckets, pa.list_(pa.int64())), pa.array(minima, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "buckets", "minima"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, buckets array<long>, minima binary")


def _estimated(pairs: DataFrame, classes: DataFrame, least: float, count: int) -> DataFrame:
    """``a, b, estimate`` of the pairs whose ``count`` minima agree in at least a share ``least``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, count)
                           for i in (2, 3))
            share = (left == right).mean(axis=1) if len(left) else np.zeros(0)
            near = pa.array(share >= least)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(near), batch.column(1).filter(near), pa.array(share).filter(near)],
                ["a", "b", "estimate"])

    signed = classes.select("doc_id", "minima")
    return (pairs.join(signed.withColumnsRenamed({"doc_id": "a", "minima": "left"}), "a")
            .join(signed.withColumnsRenamed({"doc_id": "b", "minima": "right"}), "b")
            .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long, estimate double"))


def _confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough; only texts that occur in a pair are moved."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_caches()
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3)):
                one, other = (word_shingles(t.as_py(), shingle_words) for t in (left, right))
                common = len(one & other)
                linked.append(100 * common >= percent * (len(one) + len(other) - common))
            near = pa.array(linked, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(near), batch.column(1).filter(near)], ["a", "b"])

    pairs = materialize(pairs.select("a", "b"), "pairs")
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    texts = materialize(docs.join(wanted, "doc_id", "left_semi"), "texts")
    return (pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "left"}), "a")
            .join(texts.withColumnsRenamed({"doc_id": "b", "text": "right"}), "b")
            .select("a", "b", "left", "right").mapInArrow(check, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    percent: int = 85, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per row; the smallest id of each component is kept.

    Two documents are linked when their shingle sets have a Jaccard similarity of
    at least ``percent`` hundredths.  Lower limits need fewer ``rows`` of minima
    in each of more ``bands``, or links are missed.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = materialize(_signatures(docs, shingle_words, bands, rows), "signatures")
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialize(filled.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("buckets").alias("buckets"),
        F.first("minima").alias("minima")), "classes")

    members = classes.select("doc_id", F.explode("buckets").alias("bucket"))
    first = members.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = materialize(members.join(first.drop("n"), "bucket"), "shared-buckets")

    least = percent / 100 - 0.12
    closest = (shared.where("doc_id != first").groupBy(F.col("doc_id").alias("b"), F.col("first").alias("a"))
               .agg(F.count("*").alias("n")).groupBy("b").agg(F.expr("max_by(a, struct(n, -a))").alias("a")))
    links = materialize(_confirmed(_estimated(closest, classes, least, bands * rows), docs, shingle_words, percent), "links")
    roots = materialize(connected_components(links), "components")

    split = _split_families(shared, roots)
    few = shared.join(split.where(F.col("members") <= SMALL_FAMILY).select("doc_id"), "doc_id", "left_semi")
    between = _estimated(_between_components(few, roots, classes), classes, least, bands * rows).select("a", "b")
    large = _members(docs, split.where(F.col("members") > SMALL_FAMILY), shingle_words)
    rest = _confirmed(between.union(family_links(large, percent)), docs, shingle_words, percent)
    same_id = filled.join(classes.where("copies > 1").select("set_key", F.col("doc_id").alias("a")), "set_key") \
        .select("a", F.col("doc_id").alias("b")).where("a != b")
    links = links.union(rest).union(same_id)
    roots = materialize(connected_components(links), "components")

    return (signed.select("doc_id", "n_shingles").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _split_families(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """``doc_id, root, family, members`` of the documents connected by buckets that hold several components."""
    placed = shared.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "root", F.coalesce("root", "doc_id"))
    split = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    families = materialize(connected_components(
        shared.join(split, "bucket", "left_semi").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))), "families")
    sizes = families.groupBy("root").agg(F.count("*").alias("members"))
    named = families.join(sizes, "root").withColumnsRenamed({"root": "family", "node": "doc_id"})
    return materialize(named.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                       .withColumn("root", F.coalesce("root", "doc_id")), "split-families")


def _members(docs: DataFrame, families: DataFrame, shingle_words: int) -> DataFrame:
    """``family, doc_id, set_key, root, shingles``: the hashed sets of the families' texts, each once."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_caches()
        for batch in batches:
            sets = [shingle_hashes(text.as_py(), shingle_words) for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["family", "doc_id", "root", "set_key", "shingles"])

    texts = docs.join(families, "doc_id").select("family", "doc_id", "root", "text")
    return materialize(texts.mapInArrow(hashed, "family long, doc_id long, root long, set_key binary, shingles array<long>")
                       .dropDuplicates(["doc_id", "set_key"]), "family-members")


def _between_components(shared: DataFrame, roots: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs that share a bucket but lie in different components, each once.

    Members outside a bucket's largest component meet all others.  A pair is
    reported by the smallest bucket it shares, so no pair needs to be moved to
    remove repeats.
    """
    placed = materialize(shared.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("root", "doc_id").alias("root")), "placed")
    main = (placed.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket")
            .agg(F.expr("max_by(root, struct(n, root))").alias("main"), F.count("*").alias("parts")).where("parts > 1"))
    split = materialize(placed.join(main.drop("parts"), "bucket").join(classes.select("doc_id", "buckets"), "doc_id")
                        .select("bucket", "doc_id", "root", (F.col("root") == F.col("main")).alias("in_main"), "buckets"),
                        "split-buckets")
    others = split.where("NOT in_main").select("bucket", F.col("doc_id").alias("x"), F.col("root").alias("rx"),
                                               F.col("buckets").alias("bx"))
    common = F.array_intersect("bx", "buckets")
    pairs = others.join(split, "bucket").where("rx != root AND (in_main OR x < doc_id)").where(
        F.array_min(common) == F.col("bucket"))
    return pairs.select(F.least("x", "doc_id").alias("a"), F.greatest("x", "doc_id").alias("b"))
