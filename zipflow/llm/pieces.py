"""SentencePiece encoding that remembers where each piece came from, and decoding.

A model file carries a compiled character map: a trie of character sequences
with their replacements.  Each text is normalized by the longest sequence of that
map at every position, and every normalized byte keeps the original byte it came
from.  The pieces that the model finds in the normalized text are then projected
to spans of the original UTF-8 bytes.

Defined results: null and empty texts have no ids; repeated rows give repeated
rows; all other columns of the input are ignored; an empty table gives an empty
result.  A character without a piece of its own becomes one piece per byte, and
each such piece spans the bytes that its normalized byte stands for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁".encode()
#: Fields of the model file that say how it normalizes texts.
NORMALIZER, CHARACTER_MAP, DUMMY_PREFIX, SINGLE_BLANKS, MARKED_BLANKS = 3, 2, 3, 4, 5
#: Added at the end of a model file, these settings replace its own: take texts as they are.
AS_IS = b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00"
ROWS = 500


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at:at + size]
            at += size


def one_of(characters: set[str]) -> str:
    """A pattern for one of these characters; those beyond U+FFFF stand apart, as they slow down a whole set."""
    near, far = (re.escape("".join(sorted(c for c in characters if (c > "\uffff") == beyond))) for beyond in (False, True))
    return f"(?:{f'[{near}]' if near else '(?!)'}|{f'(?=[{chr(0x10000)}-{chr(0x10FFFF)}])[{far}]' if far else '(?!)'})"


class CharacterMap:
    """The character sequences of a compiled map (a double-array trie over UTF-8 bytes) and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.rules = dict(self.entries(np.frombuffer(compiled[4:4 + size], "<u4"), compiled[4 + size:]))
        self.longest = max(map(len, self.rules), default=0)
        alone = {k for k in self.rules if len(k) == 1}
        first, second = ({k[i] for k in self.rules if len(k) > 1} for i in (0, 1))
        ways = [one_of(alone), f"{one_of(first)}(?={one_of(second)})"]
        #: Where a sequence may begin.
        self.starts = re.compile("|".join(ways))

    @staticmethod
    def entries(units: np.ndarray, values: bytes) -> Iterator[tuple[str, str]]:
        """All sequences of the trie, byte by byte for all branches at once."""
        def children(nodes: np.ndarray) -> np.ndarray:
            found = units[nodes]
            return nodes ^ ((found >> 10) << ((found & 512) >> 6)).astype(np.int64)

        nodes, keys, every = children(np.zeros(min(1, len(units)), np.int64)), [b""], np.arange(1, 256)
        while len(nodes):
            next_nodes = nodes[:, None] ^ every
            labels = units[np.minimum(next_nodes, len(units) - 1)] & 0x800000FF
            parent, byte = np.nonzero((labels == every) & (next_nodes < len(units)))
            reached = next_nodes[parent, byte]
            keys = [keys[p] + bytes([b + 1]) for p, b in zip(parent, byte)]
            nodes = children(reached)
            for i in np.flatnonzero(units[reached] & 256):
                at = int(units[nodes[i]]) & 0x7FFFFFFF
                yield keys[i].decode(), values[at:values.index(b"\0", at)].decode()

    def apply(self, text: str) -> tuple[bytes, np.ndarray]:
        """The mapped text and, for each of its bytes and for its end, the byte of the original."""
        parts, places, done, at = [], [], 0, 0
        for m in self.starts.finditer(text):
            start = m.start()
            if start < done:
                continue
            for size in range(self.longest, 0, -1):
                new = self.rules.get(text[start:start + size])
                if new is not None:
                    same, new = text[done:start].encode(), new.encode()
                    parts += [same, new]
                    places += [np.arange(at, at + len(same)), np.full(len(new), at + len(same))]
                    done = min(start + size, len(text))
                    at += len(same) + len(text[start:done].encode())
                    break
        rest = text[done:].encode()
        return b"".join([*parts, rest]), np.concatenate([*places, np.arange(at, at + len(rest) + 1)])


class PieceModel:
    """One model file: normalizes texts, finds their pieces and joins pieces again."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self.processor = SentencePieceProcessor(model_proto=model)
        self.as_is = SentencePieceProcessor(model_proto=model + AS_IS)
        settings = {}
        for number, value in fields(model):
            if number == NORMALIZER:
                settings |= dict(fields(value))
        self.characters = CharacterMap(settings.get(CHARACTER_MAP, b""))
        self.prefix, self.single, self.marked = (settings.get(f, 1) for f in (DUMMY_PREFIX, SINGLE_BLANKS, MARKED_BLANKS))
        known = range(self.processor.vocab_size())
        #: UTF-8 bytes of each piece; 0 where only the text tells.
        self.widths = np.array([self.processor.is_byte(i) or (not self.processor.is_unknown(i))
                                * len(self.processor.id_to_piece(i).encode()) for i in known], np.int64)

    def normalize(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalized text and, for each of its bytes and for its end, the byte of the original."""
        new, places = self.characters.apply(text)
        if self.single:
            blank = np.frombuffer(new, np.uint8) == 32
            keep = ~(blank & np.append(True, blank[:-1]))
            if len(new) and blank[-1]:
                keep[np.flatnonzero(keep)[-1:]] = False
            last = np.flatnonzero(keep)[-1:] + 1
            new, places = np.frombuffer(new, np.uint8)[keep].tobytes(), np.append(places[:-1][keep], places[last])
        if not new:
            return b"", np.zeros(1, np.int64)
        if self.prefix:
            new, places = b" " + new, np.append(places[0], places)
        if self.marked:
            widths = np.append(np.where(np.frombuffer(new, np.uint8) == 32, len(BLANK), 1), 1)
            new, places = new.replace(b" ", BLANK), np.repeat(places, widths)
        return new, places

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the pieces, and the first byte and the end of each in the original text."""
        new, places = self.normalize(text)
        ids = self.as_is.encode_as_numpy(new)
        widths = self.widths[ids]
        if widths.all():
            ends = np.cumsum(widths)
        else:
            ends = np.array([e for _, e in self.as_is.encode(new, out_type="offset_mapping", return_bytes=True)["offsets"]])
        return ids, places[np.append(0, ends[:-1])[:len(ids)]], places[ends]


@lru_cache(maxsize=1)
def load_model(model: bytes) -> PieceModel:
    """One model per process."""
    return PieceModel(model)


def share_model(df: DataFrame, model_path: str):
    """A model file's content, read on the driver and sent to the workers once."""
    with open(model_path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts), pa.int32()))


def encode(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the ``ids`` of each document's pieces, and where each piece ``starts`` and ``ends`` in its text.

    Places count UTF-8 bytes from 0; ends are exclusive.
    """
    shared = share_model(docs, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids, starts, ends = zip(*(model.encode(t.as_py() or "") for t in part.column(1)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists(ids), lists(starts), lists(ends)],
                                                 ["doc_id", "ids", "starts", "ends"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for."""
    shared = share_model(encoded, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids, ends = part.column(1).flatten().to_numpy(), part.column(1).offsets.to_numpy()
                ends = ends - ends[0]
                texts = [model.processor.decode(ids[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
