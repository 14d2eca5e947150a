"""Fill-in-the-middle texts against their plain definition, and piece ids against the sentencepiece library."""

import hashlib
import os
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import fill_in_middle, sentence_pieces

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def moved(doc_id, text):
    units = UNIT.findall(text)
    h = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_fill_in_middle_matches_its_definition(spark):
    source = random.Random(5)
    shared = " ".join(f"word{source.randrange(999)}" for _ in range(600))
    texts = [None, "", " ", "\n x \t", "has <P> inside", "x" * 3000, "a b 日本 é\x1f", shared, f"before {shared}  ", "<P", shared]
    texts += ["".join(source.choice("ab é\n\t 日<>PSM") for _ in range(source.randrange(300))) for _ in range(400)]
    texts += [shared[source.randrange(900):] + "é" * i + shared for i in range(60)]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, output string")
    got = fill_in_middle.fill_in_middle(docs).withColumn("restored", fill_in_middle.restored()).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: moved(i, t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.restored for r in got} == {i: t or "" for i, t in enumerate(texts)}
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_fill_in_middle_treats_equal_ids_alike(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (7, "a b c"), (7, "a b c")], "doc_id long, text string")
    rows = fill_in_middle.fill_in_middle(docs).collect()
    assert len(rows) == 4 and len(set(rows)) == 2 and fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(max_size=60), st.text(" \n\tabehinort.,$_▁é日😀0127=-", max_size=80)))
def test_pieces_are_those_of_the_library(model, text):
    own = sentence_pieces.PieceModel.of(model)
    ids = own.library.encode(text)
    assert memoryview(own.encode(text)).cast("i").tolist() == ids and own.decode(ids) == own.library.decode(ids)


@settings(max_examples=400, deadline=None)
@given(ids=st.lists(st.one_of(st.integers(0, 31_999), st.integers(0, 260)), max_size=12))
def test_any_ids_decode_as_in_the_library(model, ids):
    own = sentence_pieces.PieceModel.of(model)
    assert own.decode(ids) == own.library.decode(ids)


def test_long_runs_are_encoded_in_time(model):
    own = sentence_pieces.PieceModel.of(model)
    for text in (" " * 5000, "x" * 200_000, "ab" * 50_000, "\n" * 3000):
        assert memoryview(own.encode(text)).cast("i").tolist() == own.library.encode(text)


def test_forgetting_changes_no_ids(model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "KNOWN_STRETCHES", 3)
    monkeypatch.setattr(sentence_pieces, "KNOWN_NEIGHBOURS", 3)
    own = sentence_pieces.PieceModel(model)
    for text in ("one two three four five", "four five six", "one two", "six seven one", "one two three four five"):
        assert memoryview(own.encode(text)).cast("i").tolist() == own.library.encode(text)
        own.trim()
        assert len(own) <= 3 and len(own.fits) <= 3


def test_piece_tables_keep_all_rows(spark, texts, model):
    library = sentence_pieces.PieceModel.of(model).library
    rows = sentence_pieces.decode(sentence_pieces.encode(texts[1], model), model).collect()
    expected = [(d, ids := library.encode(t or ""), library.decode(ids)) for d, t in texts[0]]
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in rows)
    assert sentence_pieces.encode(texts[1].limit(0), model).count() == 0
