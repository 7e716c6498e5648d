"""Find benchmark questions in training documents, also with other numbers or names.

Texts are reduced to templates: numbers, units after numbers, and names
(capitalized words inside a sentence) become typed placeholders.  Windows of five
template words of the documents are looked up among those of the benchmark.  A
document holds a question when at least ``least`` of the question's windows occur
in it, either word by word, or as templates whose slots are filled consistently:
one value of the question stands for one value of the document throughout.  A
capitalized word that begins a sentence may be a name or not, so windows with such
words are looked up in both readings.  This is
judged for each occurrence on its own, as a document may hold a question several
times with other values, and for the whole document, where its parts may lie apart.

Workers skip windows that no question can have by a table of 2**24 marks, of the
same size for every benchmark; the join that follows decides.

Defined results: null and empty texts hold nothing; questions of fewer than five
words have no windows and are never found; documents are told apart by id and
text, so rows with null or repeated ids are judged each; repeated rows are
reported once.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from zipflow.llm.units import UnitCache, only_cache
from zipflow.sinks.store import materialize

WINDOW = 5
MARKS = 1 << 24
#: Units of measure that become a placeholder when they follow a number.
UNITS = frozenset("""mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres
    mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres
    gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months year years
    percent dollar dollars euro euros cent cents degree degrees watt watts volt volts""".split())
NUMBER, UNIT, NAME = 1, 2, 3
WORD = np.dtype([("plain", "<u8"), ("kind", "u1"), ("ends", "u1")])
NUMERIC = re.compile(r"[-+$€£]?\d[\d.,:/]*[%°€$]?")
EDGES = re.compile(r"^\W+|\W+$")


def _describe(units: list[str]) -> list[bytes]:
    """Of each white-space delimited unit: its word's hash (0 for none), its kind, and whether it ends a sentence."""
    out = []
    for unit in units:
        word = EDGES.sub("", unit)
        low = word.lower()
        kind = NUMBER if NUMERIC.fullmatch(word) else UNIT if low in UNITS else NAME if word[:1].isupper() else 0
        plain = xxh3_64_intdigest(low.encode()) | 1 if word else 0
        out.append(struct.pack("<QBB", plain, kind, unit.rstrip("\"')]}")[-1:] in tuple(".!?:")))
    return out


def word_cache() -> UnitCache:
    """The words this worker process has met."""
    return only_cache("words", _describe)


def templates(text: str | None) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The hashes of a text's words, and two readings: the hashes with placeholders, and which words are slots.

    In the second reading, capitalized words at the start of a sentence are names too.
    """
    found = np.frombuffer(b"".join(word_cache().values_of([(text or "").split()])[0]), WORD)
    first = np.ones(len(found), bool)
    first[1:] = found["ends"][:-1] > 0
    filled = found["plain"] > 0
    found, first = found[filled], first[filled]
    number = found["kind"] == NUMBER
    unit = found["kind"] == UNIT
    unit[1:] &= number[:-1]
    unit[:1] = False
    capital = found["kind"] == NAME
    typed = np.where(number, np.uint64(NUMBER), np.where(unit, np.uint64(UNIT), found["plain"]))
    return found["plain"], [(np.where(name, np.uint64(NAME), typed), number | unit | name) for name in (capital & ~first, capital)]


def window_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each run of five words."""
    count = max(len(words) - WINDOW + 1, 0)
    mixed = np.zeros(count, np.uint64)
    for i in range(WINDOW):
        mixed = (mixed ^ words[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return mixed


def template_windows(texts: DataFrame, marks=None) -> DataFrame:
    """Windows of ``id, key, text`` rows as ``id, key, at, template, plain, slots``; ``marks`` limits them to possible hits.

    ``plain`` is the hash of the words as they stand and ``slots`` the hashes of the words in slots.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        possible = None
        if marks is not None:
            possible = np.zeros(MARKS, bool)
            possible[np.frombuffer(marks.value, np.int32)] = True
        for batch in batches:
            rows, places, hashes, plains, slots = [], [], [], [], []
            for row, body in enumerate(batch.column(2)):
                plain, readings = templates(body.as_py())
                before = exact = None
                for typed, slot in readings:
                    template = window_hashes(typed)
                    wanted = np.ones(len(template), bool) if possible is None else possible[template & np.uint64(MARKS - 1)]
                    at = np.flatnonzero(wanted if before is None else wanted & (template != before))
                    before = template
                    if len(at):
                        exact = window_hashes(plain) if exact is None else exact
                        rows.append(np.full(len(at), row))
                        places.append(at)
                        hashes.append(template[at].view(np.int64))
                        plains.append(exact[at].view(np.int64))
                        slots += [plain[i:i + WINDOW][slot[i:i + WINDOW]].view(np.int64) for i in at]
            if rows:
                take = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take), pa.array(np.concatenate(places), pa.int64()),
                     pa.array(np.concatenate(hashes)), pa.array(np.concatenate(plains)),
                     pa.array(slots, pa.list_(pa.int64()))], ["id", "key", "at", "template", "plain", "slots"])

    return texts.mapInArrow(cut, "id long, key long, at long, template long, plain long, slots array<long>")


def _scopes(shift: Column, width: Column) -> Column:
    """The parts of a document in which a window counts, by how far it is shifted against the question.

    Windows of an unchanged occurrence have one shift.  Added or missing words move it, so
    there are also strips as wide as the question, in two layers: shifts that differ by up to
    half the width share a strip.  The last scope is the whole document.
    """
    half = F.floor(width / 2)
    return F.array(*[F.struct(F.lit(layer).alias("layer"), number.cast("long").alias("number")) for layer, number in enumerate(
        (shift, F.floor(shift / width), F.floor((shift + half) / width), F.lit(0)))])


def find_questions(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, text_key, item_id, exact_share, template_share, consistency`` of each question found in a document.

    ``text_key`` is ``xxhash64(text)``.  The figures are those of the question's closest occurrence.
    """
    asked = items.select(F.col("item_id").cast("long").alias("id"), F.xxhash64("text").alias("key"), "text").distinct()
    questions = materialize(template_windows(asked), "questions")
    sizes = questions.groupBy("id", "key").agg(F.count_distinct("at").alias("windows"))
    low = questions.select(F.col("template").bitwiseAND(MARKS - 1).cast("int").alias("mark")).distinct()
    marks = docs.sparkSession.sparkContext.broadcast(low.toArrow().column("mark").to_numpy().astype(np.int32).tobytes())

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"), "text")
    found = template_windows(rows, marks).withColumnsRenamed({"id": "doc_id", "key": "text_key", "plain": "doc_plain",
                                                              "slots": "doc_slots", "at": "place"})
    matched = found.join(questions.join(sizes, ["id", "key"]), "template").select(
        "doc_id", "text_key", "id", "key", "windows", "at", (F.col("plain") == F.col("doc_plain")).alias("exact"),
        F.arrays_zip(F.col("slots").alias("asked"), F.col("doc_slots").alias("given")).alias("fills"),
        F.explode(_scopes(F.col("place") - F.col("at"), F.col("windows") + WINDOW - 1)).alias("scope"))
    # One row per window of a question first: a passage repeated in a scope adds nothing more.
    scope = ["doc_id", "text_key", "id", "key", "windows", "scope"]
    by_window = matched.groupBy(*scope, "at").agg(
        F.max("exact").alias("exact"), F.flatten(F.collect_set("fills")).alias("fills"))
    summed = by_window.groupBy(*scope).agg(
        F.count("*").alias("n"), F.count_if("exact").alias("n_exact"),
        F.array_distinct(F.flatten(F.collect_list("fills"))).alias("fills"))
    slots = F.size(F.array_distinct(F.col("fills.asked")))
    shares = summed.select(
        "doc_id", "text_key", "id", "key", (F.col("n_exact") / F.col("windows")).alias("exact_share"),
        (F.col("n") / F.col("windows")).alias("template_share"),
        F.when(F.size("fills") > 0, slots / F.size("fills")).otherwise(1.0).alias("consistency"))
    held = shares.where((F.col("exact_share") >= least)
                        | ((F.col("template_share") >= least) & (F.col("consistency") >= least)))
    return held.groupBy("doc_id", "text_key", "id", "key").agg(
        F.max(F.struct("exact_share", "template_share", "consistency")).alias("best")).select(
        "doc_id", "text_key", F.col("id").alias("item_id"), "best.*")


def without_questions(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark question."""
    held = materialize(find_questions(docs, items, least).select(
        F.col("doc_id").alias("held_id"), "text_key").distinct(), "held")
    same = docs["doc_id"].cast("long").eqNullSafe(held["held_id"]) & (F.xxhash64(docs["text"]) == held["text_key"])
    return docs.join(held, same, "left_anti")
