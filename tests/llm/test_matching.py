"""Searches for shared text, compared with brute force on small made-up tables."""

import hashlib
from collections import Counter

import pytest

from shoplens.llm import decontamination, licenses, repeats, simhash


def cut_repeats(rows):
    starts = Counter(t[p:p + 200] for t in rows for p in range(len(t) - 199))
    out = []
    for t in rows:
        gone = [False] * len(t)
        for p in range(len(t) - 199):
            if starts[t[p:p + 200]] > 1:
                gone[p:p + 200] = [True] * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return out


@pytest.mark.parametrize("together", [20_000, 1])
def test_repeats_match_brute_force(texts, monkeypatch, together):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    expected = cut_repeats([(t or "").encode() for _, t in texts[0]])
    got = [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(texts[1]).collect()]
    assert sorted(got) == sorted(expected)


def test_simhash_links_match_all_pairs(texts):
    rows = simhash.near_duplicates(texts[1]).collect()
    prints = [(d, simhash.fingerprint((t or "").encode())) for d, t in texts[0]]
    groups = [{i} for i in range(len(prints))]
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[j]:
                    groups[k] = groups[i]
    least = [min((prints[k][0] for k in g if prints[k][0] is not None), default=None) for g in groups]
    expected = [(d, simhash.signed(fp), c) for (d, fp), c in zip(prints, least)]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in rows)


def test_thresholds_keep_the_pigeonhole_sum():
    chosen = simhash.allocate([[5, 9, 20, 50, 90], [1, 2, 3, 4, 5], [7, 70, 700, 7000, 70000]], 2)
    assert sum(chosen) == 2 and min(chosen) >= -1


def test_benchmark_passage_with_a_replaced_word(spark):
    passage = [f"q{i}" for i in range(30)]
    changed = passage[:14] + ["other"] + passage[15:]
    docs = spark.createDataFrame([(1, "before it " + " ".join(changed) + " after"), (2, "nothing of it here"), (3, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(passage).upper()), (6, None), (7, "")], "item_id long, text string")
    rows = decontamination.benchmark_overlaps(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.n_words, r.n_equal) for r in rows] == [(1, 5, 2, 30, 29)]
    assert sorted(r.doc_id for r in decontamination.without_benchmark_texts(docs, items).collect()) == [2, 3]


def test_license_phrases_and_notices(spark):
    docs = spark.createDataFrame([
        (1, "Under the MIT-License; mit license. GNU General Public License, version 3"), (2, None), (3, "mit and license"),
        (4, "Redistribution and use in source and binary forms, with or without any modification, are permitted provided "
            "that the following conditions are met")], "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].labels) == (3, 2, 6, ["gpl", "gpl-3.0", "mit"])
    assert (rows[2].n_words, rows[2].n_base, rows[2].first_word, rows[2].score) == (0, 0, None, 0.0)
    assert rows[3].labels == [] and rows[4].labels == ["bsd"] and rows[4].base_labels == []
