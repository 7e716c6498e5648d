"""Encode texts with byte-level vocabularies of the ``tokenizers`` library, several times faster.

Such a vocabulary merges bytes in the order of its ids, after a fixed split of
the text into words, numbers, signs and blanks.  ``tiktoken`` does the same from
a table of ranks, which is built here from the vocabulary's own file.  Files that
work in any other way, and texts that ``tiktoken`` can't split, are encoded by
``tokenizers`` itself, so the ids are always those of that library.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np

from zipflow.llm.tokens import load_tokenizer

#: How byte-level vocabularies split texts: endings, words, numbers, signs, blanks.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_of_character() -> dict[str, int]:
    """Vocabulary files write each byte as a visible character: visible ones as they are, others from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 256 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """The id of each byte sequence, or None if the file does more than merge bytes in the order of ids."""
    model, split = definition["model"], definition.get("pre_tokenizer") or {}
    plain = (model["type"] == "BPE" and not definition.get("normalizer") and not definition.get("truncation")
             and not any(model.get(k) for k in ("dropout", "byte_fallback", "continuing_subword_prefix", "end_of_word_suffix"))
             and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space"))
    special = {t["content"] for t in definition["added_tokens"]}
    if not plain or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in definition["added_tokens"]):
        return None
    vocabulary, letters = model["vocab"], byte_of_character()
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    words = [w for w in vocabulary if w not in special]
    if merged != sorted(merged) or len(merged) + 256 != len(words):
        return None
    return {bytes(letters[c] for c in word): vocabulary[word] for word in words}


class ByteTokenizer:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers.

    The vocabulary's file is read once, on the driver; workers get the finished table of ranks.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        self.definition, self.ranks = definition, byte_ranks(parsed)
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}

    @cached_property
    def fast(self):
        """The encoder by ranks, built where it is used; None if the vocabulary has no ranks."""
        if self.ranks:
            from tiktoken import Encoding
            return Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=self.special)

    def ids(self, text: str) -> bytes:
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
            except ValueError:  # Some hundred thousand blanks in a row exceed its splitter's stack.
                pass
        return np.array(load_tokenizer(self.definition).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
