"""Find stretches of words that repeat with a period, and collapse them to one period.

A run is a stretch of consecutive words whose smallest period is q (words q apart
are identical), at least ``min_words`` and ``min_periods`` periods long, and that
no neighbouring word extends keeping q.

The words q apart that are equal form a stretch of at least ``min_periods - 1``
periods, so a grid of that step meets every run.  From each grid point where
words match, two questions tell how far the match goes on to the right and to the
left: the longest common extension of two places.  :class:`Extensions` answers
them from the sorted suffixes at a difference cover only, some 4 in 13 places: any
two places meet two such suffixes after at most 12 words, which are compared
directly, and a sparse table of range minima answers for the rest.

Many documents are searched at once, as one array of word numbers with a
different end mark after each.  Memory grows with the longest text.

Defined results: a null text, or one without words, has no runs and collapses to
an empty text; repeated rows give repeated rows; null ids stay; an empty table
gives an empty result.  Runs may overlap.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every difference modulo 13 occurs once between two of these residues.
CYCLE, COVER = 13, np.array([0, 1, 3, 9])
RUNS = "array<struct<start: long, length: long, period: long>>"


def words_to_samples() -> np.ndarray:
    """For two residues: after how many words both places are in the cover."""
    covered = np.isin(np.arange(2 * CYCLE) % CYCLE, COVER)
    return np.array([[next(k for k in range(CYCLE) if covered[i + k] and covered[j + k]) for j in range(CYCLE)]
                     for i in range(CYCLE)])


TO_SAMPLES = words_to_samples()
#: A residue's place within the cover; only looked up for residues that are in it.
NUMBER = np.searchsorted(COVER, np.arange(CYCLE))


def dense_ranks(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by the keys, first key first, and each row's rank; equal rows share one."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return order, ranks


class Extensions:
    """Longest common extensions to the right of any two places of an array.

    The array's last value must occur nowhere else in it.
    """

    def __init__(self, words: np.ndarray):
        # Room for a full cycle beyond the end, with values that never match.
        self.words = np.concatenate([words, -1 - np.arange(3 * CYCLE)])
        cycles = (len(words) + CYCLE) // CYCLE + 1
        sampled = (np.arange(cycles)[:, None] * CYCLE + COVER).ravel()
        order, ranks = dense_ranks(*(self.words[np.minimum(sampled + k, len(self.words) - 1)] for k in range(CYCLE)))
        # levels[k] ranks suffixes by their first 2**k cycles of words.
        levels, step = [ranks], len(COVER)
        while ranks.max(initial=0) < len(ranks) - 1:
            later = np.append(ranks[step:], np.full(min(step, len(ranks)), -1))
            order, ranks = dense_ranks(ranks, later)
            levels.append(ranks)
            step *= 2
        self.ranks = ranks
        self.minima = [self.neighbours_in_common(sampled, order, levels)]
        width = 1
        while 2 * width < len(order):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def neighbours_in_common(self, sampled: np.ndarray, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """How many words each sorted suffix shares with the one before it."""
        a, b, size = order[:-1].copy(), order[1:].copy(), len(order)
        common = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            inside = (a < size) & (b < size)
            same = inside & (levels[k][np.where(inside, a, 0)] == levels[k][np.where(inside, b, 0)])
            step = same * (len(COVER) << k)
            a, b, common = a + step, b + step, common + same * (CYCLE << k)
        return common + self.compare(sampled[order[:-1]] + common, sampled[order[1:]] + common, CYCLE)

    def compare(self, i: np.ndarray, j: np.ndarray, most: int | np.ndarray) -> np.ndarray:
        """Equal words from two places on, at most ``most``."""
        found, end = np.zeros(len(i), np.int64), len(self.words) - 1
        for k in range(int(np.max(most, initial=0))):
            found += (found == k) & (k < most) & (self.words[np.minimum(i + k, end)] == self.words[np.minimum(j + k, end)])
        return found

    def of(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words are equal from places ``i`` and ``j`` on, for ``i`` different from ``j``."""
        ahead = TO_SAMPLES[i % CYCLE, j % CYCLE]
        found = self.compare(i, j, ahead)
        on = np.flatnonzero(found == ahead)
        if len(on):
            first, second = (self.ranks[(p // CYCLE) * len(COVER) + NUMBER[p % CYCLE]]
                             for p in (i[on] + ahead[on], j[on] + ahead[on]))
            low, high = np.minimum(first, second), np.maximum(first, second)
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level):
                at = level == k
                minima = self.minima[k]
                found[on[at]] += np.minimum(minima[low[at]], minima[high[at] - (1 << k)])
        return found


def grid_matches(words: np.ndarray, first: np.ndarray, sizes: np.ndarray, min_words: int, min_periods: int,
                 at_once: int = 4_000_000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, place and period of the grid points where two more words match on one side."""
    most = np.where(sizes >= min_words, sizes // min_periods, 0)
    docs = np.repeat(np.arange(len(sizes)), most)
    periods = np.arange(len(docs)) - np.repeat(np.cumsum(most) - most, most) + 1
    steps = np.maximum(min_words, min_periods * periods) - periods
    points = -(-(sizes[docs] - periods) // steps)
    upto = np.cumsum(points)
    found, done = [], 0
    while done < len(docs):
        end = max(done + 1, int(np.searchsorted(upto, upto[done] + at_once)))
        pair = np.repeat(np.arange(done, end), points[done:end])
        nth = np.arange(len(pair)) - np.repeat(upto[done:end] - points[done:end] - (upto[done] - points[done]), points[done:end])
        place, period = first[docs[pair]] + nth * steps[pair], periods[pair]
        hit = words[place] == words[place + period]
        pair, place, period = pair[hit], place[hit], period[hit]

        def same(k: int) -> np.ndarray:
            return words[np.clip(place + k, 0, len(words) - 1)] == words[np.clip(place + period + k, 0, len(words) - 1)]

        # A match of five words or more goes on for two words on one side of any of its places.
        near = (same(1) & same(2)) | (same(-1) & same(-2)) | (steps[pair] < 5)
        found.append((docs[pair[near]], place[near], period[near]))
        done = end
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def find_runs(words: np.ndarray, sizes: np.ndarray, min_words: int = 24, min_periods: int = 3) -> np.ndarray:
    """Rows of document, start, length and smallest period of all runs, sorted by document, start and period.

    ``words`` holds the numbers of all documents' words, one document after the other.
    """
    ends = np.cumsum(sizes)
    doc, place, period = grid_matches(words, ends - sizes, sizes, min_words, min_periods)
    if not len(doc):
        return np.zeros((0, 4), np.int64)
    # Only documents with matches are searched: each behind a mark of its own, with another at the end.
    chosen, doc = np.unique(doc, return_inverse=True)
    marks = words.max() + 1 + np.arange(len(chosen) + 1)
    parts = [p for d, mark in zip(chosen, marks) for p in (mark[None], words[ends[d] - sizes[d]:ends[d]])]
    joined = np.concatenate([*parts, marks[-1:]])
    starts = np.cumsum(sizes[chosen] + 1) - sizes[chosen]
    place = place - (ends - sizes)[chosen][doc] + starts[doc]
    right = Extensions(joined).of(place, place + period)
    last = len(joined) - 1
    left = Extensions(joined[::-1]).of(last - (place - 1), last - (place + period - 1))
    rows = np.stack([chosen[doc], place - left - starts[doc], left + right + period, period], axis=1)
    rows = rows[rows[:, 2] >= np.maximum(min_words, min_periods * period)]
    # A stretch also repeats with the multiples of its period: the smallest counts.
    rows = rows[np.lexsort(rows.T[[3, 2, 1, 0]])]
    new = np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1))[:len(rows)]
    rows = rows[new]
    return rows[np.lexsort(rows.T[[3, 1, 0]])]


def search(texts: list[bytes], min_words: int, min_periods: int) -> tuple[np.ndarray, list[bytes]]:
    """The runs of some texts, and the texts' words without what runs repeat."""
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    numbers = defaultdict(count().__next__)
    words = np.fromiter((numbers[w] for ws in split for w in ws), np.int64, int(sizes.sum()))
    runs = find_runs(words, sizes, min_words, min_periods)
    bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    for d in np.unique(runs[:, 0]):
        _, start, length, period = runs[bounds[d]:bounds[d + 1]].T
        changes = np.zeros(sizes[d] + 1, np.int64)
        np.add.at(changes, start + period, 1)
        np.add.at(changes, start + length, -1)
        split[d] = compress(split[d], np.cumsum(changes[:-1]) == 0)
    return runs, [b" ".join(w) for w in split]


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 24,
                  min_periods: int = 3, chunk_bytes: int = 4_000_000) -> DataFrame:
    """``doc_id``, ``n_words``, the document's ``runs`` and its ``collapsed`` text.

    Words stand between ASCII white space and count from 0.  ``runs`` is sorted by start, then period.  The
    collapsed text has single blanks, and leaves out what any run holds after its first period.
    """
    def pieces_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = np.cumsum(batch.column(2).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + chunk_bytes, "right")))
            yield batch.slice(at, end - at)
            at = end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in pieces_of(batch)):
            texts = [t.as_py() or b"" for t in part.column(1)]
            runs, collapsed = search(texts, min_words, min_periods)
            ends = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
            found = pa.StructArray.from_arrays([pa.array(c) for c in runs.T[1:]], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(ends, found), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"),
                       F.coalesce(F.octet_length(F.col(text)), F.lit(0)).alias("size"))
    return rows.mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")
