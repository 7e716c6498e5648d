"""Language identification with one character model per language.

Each model is an interpolated Kneser-Ney model of character 4-grams, counted
over every training document.  Letters map to 63 symbols and everything else to
a gap, so a 4-gram packs into 24 bits: that packed value is its hash, and a
language never needs more than 64**4 entries however large the corpus grows.
The models are kept as one sorted array of hashes with a column of costs per
language; lower orders are small dense tables.

A text gets the language with the lowest cross-entropy per symbol.  It is
rejected when that cost lies above what the language's own training text costs,
by more than ``max_excess`` bits plus a term for short texts.

Defined results: a text that is null or has no letter, and any text when no
language was learned, gets language ``und``, score 0 and is rejected; ties go to
the language first in alphabetical order; training rows with null text or
language are skipped; repeated rows give repeated rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipflow.llm.units import free_caches

SYMBOLS = 64
ORDER = 4
UNKNOWN = "und"


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """Symbol per code point: 0 for all but letters, 1-26 for a-z, 27-63 for other letters."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return table


def grams_of(text: str | None) -> np.ndarray:
    """The packed 4-grams of a text: one per letter, one per gap between words and one for the end."""
    symbols = symbol_table()[np.frombuffer((text or "").encode("utf-32-le"), "<u4")]
    if not symbols.any():
        return np.zeros(0, np.int32)
    keep = symbols > 0
    keep[1:] |= symbols[:-1] > 0
    s = np.concatenate([np.zeros(ORDER - 1, np.int32), symbols[keep].astype(np.int32)])
    if s[-1] != 0:
        s = np.append(s, np.int32(0))
    return (s[:-3] << 18) | (s[1:-2] << 12) | (s[2:-1] << 6) | s[3:]


@dataclass
class LanguageModels:
    """Costs in bits: ``costs[i]`` for the 4-gram ``keys[i]``, else ``backoff[context] + lower[last three]``."""

    languages: list[str]
    keys: np.ndarray
    costs: np.ndarray
    backoff: np.ndarray
    lower: np.ndarray
    usual: np.ndarray
    spread: np.ndarray

    def cost(self, grams: np.ndarray) -> np.ndarray:
        """Cross-entropy per symbol under each language."""
        total = np.zeros(len(self.languages))
        for at in range(0, len(grams), 1 << 20):
            part = grams[at:at + (1 << 20)]
            place = np.minimum(np.searchsorted(self.keys, part), len(self.keys) - 1)
            known = self.keys[place] == part
            total += self.costs[place[known]].sum(axis=0, dtype=np.float64)
            rest = part[~known]
            if len(rest):
                total += (self.backoff[rest >> 6] + self.lower[rest & (SYMBOLS**3 - 1)]).sum(axis=0, dtype=np.float64)
        return total / max(len(grams), 1)


def _smoothed(counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Interpolated probabilities of one dense order, and the weight each context leaves to the order below."""
    table = counts.reshape(-1, SYMBOLS).astype(np.float64)
    total = table.sum(axis=1, keepdims=True)
    discount = _discount(counts)
    left = np.where(total > 0, discount * (table > 0).sum(axis=1, keepdims=True) / np.maximum(total, 1), 1.0)
    below = np.tile(lower.reshape(-1, SYMBOLS), (len(table) * SYMBOLS // lower.size, 1))
    return (np.maximum(table - discount, 0) / np.maximum(total, 1) + left * below).reshape(-1), left.reshape(-1)


def _discount(counts: np.ndarray) -> float:
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(once / (once + 2 * twice)) if once and twice else 0.5


def fit_models(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Kneser-Ney models from each language's distinct 4-grams and their counts."""
    languages = sorted(counts)
    keys = np.unique(np.concatenate([counts[n][0] for n in languages])).astype(np.int32)
    shape = (SYMBOLS**3, len(languages))
    costs = np.zeros((len(keys), len(languages)), np.float32)
    backoff, lower = np.zeros(shape, np.float32), np.zeros(shape, np.float32)
    usual, spread = np.zeros(len(languages)), np.zeros(len(languages))
    for i, name in enumerate(languages):
        grams, seen = counts[name]
        follows3 = np.bincount(grams & (SYMBOLS**3 - 1), minlength=SYMBOLS**3)
        follows2 = (follows3.reshape(SYMBOLS, -1) > 0).sum(axis=0)
        follows1 = (follows2.reshape(SYMBOLS, -1) > 0).sum(axis=0)
        p1, _ = _smoothed(follows1, np.full(SYMBOLS, 1 / SYMBOLS))
        p2, _ = _smoothed(follows2, p1)
        p3, _ = _smoothed(follows3, p2)
        context = grams >> 6
        total = np.bincount(context, seen, SYMBOLS**3)
        discount = _discount(seen)
        left = np.where(total > 0, discount * np.bincount(context, minlength=SYMBOLS**3) / np.maximum(total, 1), 1.0)
        p4 = left[keys >> 6] * p3[keys & (SYMBOLS**3 - 1)]
        own = np.searchsorted(keys, grams)
        p4[own] += np.maximum(seen - discount, 0) / total[context]
        costs[:, i], backoff[:, i], lower[:, i] = -np.log2(p4), -np.log2(left), -np.log2(p3)
        usual[i] = np.average(costs[own, i], weights=seen)
        spread[i] = np.sqrt(np.average((costs[own, i] - usual[i]) ** 2, weights=seen))
    return LanguageModels(languages, keys, costs, backoff, lower, usual, spread)


def count_grams(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Rows ``lang, gram, n``: each language's 4-gram counts over all its documents, summed per task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def settle(name: str) -> None:
            grams, n = np.unique(np.concatenate(waiting.pop(name)), return_counts=True)
            if name in sums:
                old, m = sums[name]
                merged, at = np.unique(np.concatenate([old, grams]), return_inverse=True)
                grams, n = merged, np.bincount(at, np.concatenate([m, n])).astype(np.int64)
            sums[name] = grams, n

        free_caches()
        held = 0
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams = grams_of(body.as_py())
                waiting.setdefault(name, []).append(grams)
                held += len(grams)
                if held > 1 << 22:
                    for waited in list(waiting):
                        settle(waited)
                    held = 0
        for name in list(waiting):
            settle(name)
        for name, (grams, n) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(grams), pa.string()), pa.array(grams, pa.int32()), pa.array(n, pa.int64())],
                ["lang", "gram", "n"])

    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModels | None:
    """Learn one model per language of the labelled documents; None if there are none.

    The counts that reach the driver are bounded by 64**4 per language.
    """
    counts = count_grams(docs, text, lang).toArrow()
    if not counts.num_rows:
        return None
    names = counts.column("lang").combine_chunks().dictionary_encode()
    code = names.indices.to_numpy()
    gram, n = counts.column("gram").to_numpy(), counts.column("n").to_numpy()
    by_language = {}
    for i, name in enumerate(names.dictionary.to_pylist()):
        own = code == i
        order = np.argsort(gram[own])
        by_language[name] = gram[own][order], n[own][order]
    return fit_models(by_language)


def identify(docs: DataFrame, models: LanguageModels | None, text: str = "text", max_excess: float = 1.5) -> DataFrame:
    """The documents with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected`` added."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score", "lang_rejected")]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept])
    place = kept.index(text)

    def decide(body: str | None) -> tuple[str, float, bool]:
        models, grams = shared.value, grams_of(body)
        if models is None or not len(grams):
            return UNKNOWN, 0.0, True
        cost = models.cost(grams)
        best = int(np.argmin(cost))
        score = 1 / np.exp2(-(cost - cost[best]) * min(len(grams), 40)).sum()
        allowed = models.usual[best] + max_excess + 4 * models.spread[best] / np.sqrt(len(grams))
        return models.languages[best], float(score), bool(cost[best] > allowed)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [decide(body.as_py()) for body in batch.column(place)]
            names, scores, rejected = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(rejected, pa.bool_())], [*kept, "lang_pred", "lang_score", "lang_rejected"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(score, f"{fields}, lang_pred string, lang_score double, lang_rejected boolean")
