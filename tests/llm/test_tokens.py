"""Stored token ids and packed sequences hold exactly what the tokeniser gives for whole texts."""

import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import grammar_store, packing, queries
from shoplens.llm.tokens import token_batches


@pytest.fixture(scope="module")
def encoded(texts, tokenizer):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer)
    return [(d, t.encode(x or "", add_special_tokens=False).ids + [2]) for d, x in texts[0]]


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_store_round_trip(spark, texts, tokenizer, encoded, workdir):
    grammar_store.write_token_ids(texts[1], tokenizer, f"{workdir}/ids")
    got = grammar_store.read_token_digests(spark, f"{workdir}/ids").orderBy("start").collect()
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == sorted(
        (d, len(ids), crc(ids)) for d, ids in encoded if d is not None)
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in got)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()


def test_one_document_is_decoded_alone(spark, texts, tokenizer, encoded, workdir):
    grammar_store.write_token_ids(texts[1].where("doc_id < 9"), tokenizer, f"{workdir}/ids")
    for row in spark.read.schema(grammar_store.STORED).parquet(f"{workdir}/ids").collect():
        for place, doc_id in enumerate(row["doc_ids"]):
            assert grammar_store.read_document(row, place) == dict(encoded)[doc_id]


def test_grammar_expands_to_its_input():
    ids = np.random.default_rng(1).integers(0, 6, 20_000)
    bounds = np.array([0, 0, 7, 9_000, 20_000])
    rules, symbols, _ = grammar_store.compress(ids, bounds)
    assert len(rules) and len(symbols) < len(ids) / 2
    assert (grammar_store.expand(symbols, grammar_store.expansions(rules)) == ids).all()


def test_packed_sequences_hold_every_id_once(texts, tokenizer, encoded):
    rows = packing.pack(texts[1], tokenizer, 64).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == r.length
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    expected = []
    for doc_id, ids in encoded:
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]  # all pieces but the first are full
        expected += [(doc_id, i, a, ids[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))] if len(ids) > 64 else [(doc_id, 0, 0, ids)]
    assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, r.piece, r.start, r.ids)) for r in rows)
    assert len(sequences) <= -(-sum(len(ids) for _, ids in encoded) // 64) + 1


def test_ids_have_checksums_also_in_slices():
    ids = pa.array([[1, 2], [], [70_000], [3]], pa.list_(pa.int32()))
    assert queries.ids_crc32(ids).to_pylist() == [crc(x) for x in ids.to_pylist()]
    assert queries.ids_crc32(ids[1:3]).to_pylist() == [crc([]), crc([70_000])]


def test_regular_long_texts_get_their_own_ids(tokenizer):
    from tokenizers import Tokenizer

    order = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))  # the Thue-Morse word and its mirror
    column = pa.array([order, order.translate({97: "b", 98: "a"}), order[:1024], order[1024:]])
    got = [ids[a:b].tolist() for _, ids, bounds in token_batches(column, tokenizer) for a, b in zip(bounds, bounds[1:])]
    assert got == [Tokenizer.from_file(tokenizer).encode(t.as_py(), add_special_tokens=False).ids + [2] for t in column]


def test_empty_tables(spark, tokenizer, workdir):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(none, tokenizer).count() == 0
    grammar_store.write_token_ids(none, tokenizer, f"{workdir}/ids")
    assert grammar_store.read_token_digests(spark, f"{workdir}/ids").count() == 0
