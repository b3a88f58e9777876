import random

import pyarrow as pa
import pytest
import sentencepiece

from ledgerhouse.llm import piece_encoding
from ledgerhouse.llm.textbytes import text_buffer


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piece_encoding.model_path())


def _texts():
    """Made up for the test: random characters, runs of spaces, no spaces at all, code and several scripts."""
    rng = random.Random(1)
    texts = ["", " ", "Hello  world", "漢字 と😀 12345\n\n\tx", " " * 57, "a" * 300, "\x00 \x00", "é" * 40, "don't   stop\r\n"]
    texts += ["".join(rng.choices(" \n\taeinrst.,0'é ñ漢", k=rng.randint(0, 60))) for _ in range(1500)]
    texts += ["".join(" " * rng.randint(0, 20) + rng.choice(["the", "=", "x1"]) for _ in range(5)) for _ in range(300)]
    texts += ["".join(rng.choices("ab", k=40)) for _ in range(300)]
    return texts + [open(piece_encoding.__file__).read().replace("▁", "")]


def test_pieces_equal_those_of_the_library(library):
    texts = _texts()
    model = piece_encoding.PieceModel(piece_encoding.model_path())
    data, offsets = text_buffer(pa.array(texts))
    pieces, before = piece_encoding.Encoder(model).encode(data, offsets)
    for text, a, b in zip(texts, before, before[1:]):
        assert pieces[a:b].tolist() == library.encode(text), text[:80]
    again, ends = piece_encoding.decode(model, pieces, before)
    assert (again == data).all() and (ends == offsets).all()


def test_tables(spark, library):
    texts = ["Some text", None, "", "a▁b", "long words " * 20_000, "Some text"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pieces int")
    rows = piece_encoding.encoded(docs)
    got = {r.doc_id: r for r in rows.collect()}
    for i, text in enumerate(texts):
        assert got[i].pieces == library.encode(text or "") and got[i].n_pieces == len(got[i].pieces) and got[i].round_trip
    back = {r.doc_id: r.text for r in piece_encoding.decoded(rows).collect()}
    assert back == {i: (t or "").replace("▁", " ") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in piece_encoding.encoded(docs, keep=["text"]).collect()} == dict(enumerate(texts))
    assert piece_encoding.encoded(docs.limit(0)).collect() == []
