"""Pieces and their places against the installed library's own results."""

import os
import random

import pytest

from zipflow.llm import pieces

ODD = ["", " ", "  a  b ", "a\x00b", "Hello  wörld\n\t漢字𝒳 ▁x", "ｱﾞ ① ﬁ   x  ", "<s> </s> <unk> <0x0A>", "　x　", "é" * 3000]


@pytest.fixture(scope="module")
def model_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def message(number, content):
    """A nested protocol-buffer message."""
    size, length = len(content), b""
    while size > 127:
        length, size = length + bytes([size & 127 | 128]), size >> 7
    return bytes([number << 3 | 2]) + length + bytes([size]) + content


def test_ids_and_places(spark, model_path):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=model_path)
    rows = [(i, t, "other") for i, t in enumerate(ODD)] + [(None, None, "other"), (1, " ", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = pieces.encode(docs, model_path)
    found = sorted(encoded.collect(), key=str)
    assert len(found) == len(rows)
    for row in found:
        text = ODD[row["doc_id"]] if row["doc_id"] is not None else ""
        known = library.encode(text, out_type="offset_mapping", return_bytes=True)
        assert row["ids"] == known["ids"]
        # The library gives all bytes of a character to one of its byte pieces.
        places = [(p, a, b) for p, a, b in zip(known["pieces"], row["starts"], row["ends"]) if not p.startswith(b"<0x")]
        assert places == [(p, a, b) for p, (a, b) in zip(known["pieces"], known["offsets"]) if not p.startswith(b"<0x")]
        assert not row["ids"] or (row["starts"][0] == 0 and row["ends"][-1] == len(text.encode()))
    for row in pieces.decode(encoded, model_path).collect():
        assert row["text"] == library.decode(row["ids"])
    assert pieces.decode(pieces.encode(docs.limit(0), model_path), model_path).collect() == []


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_compiled_character_maps(model_path, rule):
    from sentencepiece import SentencePieceNormalizer
    library = SentencePieceNormalizer(rule_name=rule)
    with open(model_path, "rb") as f:
        blanks_as_usual = b"\x18\x01\x20\x01\x28\x01"
        model = pieces.PieceModel(f.read() + message(3, library.serialized_normalizer_spec()) + message(3, blanks_as_usual))
    pick, sequences = random.Random(6), list(model.characters.rules)
    for text in ODD + ["".join(pick.choice(pick.choice([sequences, " aé漢b"])) for _ in range(pick.randrange(12)))
                       for _ in range(5000)]:
        assert model.normalize(text)[0].decode() == library.normalize(text)
        assert model.encode(text)[0].tolist() == model.processor.encode(text)


def test_places_behind_replaced_characters(model_path):
    from sentencepiece import SentencePieceNormalizer
    spec = SentencePieceNormalizer(rule_name="nfkc").serialized_normalizer_spec()
    with open(model_path, "rb") as f:
        model = pieces.PieceModel(f.read() + message(3, spec) + message(3, b"\x18\x01\x20\x01\x28\x01"))
    text = "  ﬁne   ①x "
    new, places = model.normalize(text)
    raw = text.encode()
    assert new.decode() == "▁fine▁1x"
    assert [raw[a:].decode()[0] for a in places[[3, 4, 5, 6, 7, 10, 11]]] == ["ﬁ", "ﬁ", "n", "e", " ", "①", "x"]
