"""Count tokens per document without shuffling any words.

Two tiers answer a word's token count.  The first is a table broadcast to all
workers: the whole words of the vocabulary itself, which are the frequent words
of the language it was made for.  Its size is bounded by the vocabulary.  Words
missing there are encoded once per worker process and kept in a bounded cache.
Both tiers only save time; every count is the tokenizer's own.

Defined results: null and empty texts count 0 tokens; repeated rows give
repeated rows; null ids stay; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipflow.llm.units import UNSURE, UnitCache, only_cache


@lru_cache(maxsize=4)
def load_tokenizer(definition: str):
    """The tokenizer of a JSON definition, one per process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def read_definition(path: str) -> str:
    """A tokenizer file's text, read on the driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def count_units(definition: str, units: list[str]) -> list[int]:
    """Tokens of each unit, without added special tokens."""
    return [len(e.ids) for e in load_tokenizer(definition).encode_batch_fast(units, add_special_tokens=False)]


def count_cache(definition: str) -> UnitCache:
    """The counts this worker process has found so far."""
    return only_cache(("counts", definition), lambda units: count_units(definition, units))


def frequent_word_counts(definition: str, word_end: str = "</w>") -> tuple[bytes, np.ndarray]:
    """The vocabulary's whole words, as one text, and their token counts."""
    vocabulary = load_tokenizer(definition).get_vocab(with_added_tokens=False)
    found = sorted({w for t in vocabulary if t.endswith(word_end) and (w := t[:-len(word_end)]).isascii()
                    and w.split() == [w]})
    return "\n".join(found).encode(), np.array(count_units(definition, found), np.uint8)


def count_tokens(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each document.

    For vocabularies that drop white space and never merge across it.
    """
    definition = read_definition(tokenizer_path)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((definition, *frequent_word_counts(definition)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, frequent, counts = shared.value
        first = dict(zip(frequent.decode().split("\n"), counts.tolist()))
        second = count_cache(definition)
        for batch in batches:
            totals = []
            for at in range(0, batch.num_rows, 500):
                texts = [t.as_py() or "" for t in batch.column(1).slice(at, 500)]
                units = [[t] if UNSURE.search(t) else t.split() for t in texts]
                known = [list(map(first.get, u)) for u in units]
                missed = second.values_of([[w for w, n in zip(u, k) if n is None] for u, k in zip(units, known)])
                totals += [sum(filter(None, k)) + sum(m) for k, m in zip(known, missed)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
