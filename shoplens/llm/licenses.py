"""Finding licence notices in texts by voting on diagonals.

Every window of words of a text is joined to the places where a template has the same window. A
joined pair votes for a diagonal: the text place minus the template place. A verbatim copy puts all
its votes on one diagonal; a copy with words put in or left out spreads them over diagonals next to
each other, which are merged. The words on the merged diagonals are then compared with the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.seeds import texts_with_hits, windows
from shoplens.llm.storage import stored
from shoplens.llm.textbytes import text_slices, words

# phrases whose every place is counted, and the label each gives
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]
# notices as their licences word them, and the label each gives
NOTICES = [
    ("all rights reserved", "all-rights-reserved"),
    ("apache license version 2 0", "apache-2.0"),
    ("bsd license", "bsd"),
    ("cc by 4 0", "cc-by-4.0"),
    ("cc by nc 4 0", "cc-by-nc-4.0"),
    ("cc by sa 4 0", "cc-by-sa-4.0"),
    ("dedicated to the public domain", "public-domain"),
    ("gnu general public license version 2", "gpl-2.0"),
    ("gnu general public license version 3", "gpl-3.0"),
    ("gnu lesser general public license", "lgpl"),
    ("mozilla public license", "mpl"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software "
     "and associated documentation files the software to deal in the software without restriction", "mit"),
    ("permission to use copy modify and or distribute this software for any purpose with or without "
     "fee is hereby granted", "isc"),
    ("redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met", "bsd"),
]
LONG = 10  # notices from this many words on are found by windows of LONG_WINDOW words, others by pairs
LONG_WINDOW = 4
NEIGHBOURS = 3  # diagonals at most this far apart belong to one copy of a long notice
LEAST_SHARE = 0.8  # share of a long notice's words that must stand in the text; short ones must be whole

SCAN = ("n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, "
        "score double, spans array<struct<label: string, first_word: int, end_word: int, share: double>>")


def template_rows() -> list[tuple[int, str, str, bool]]:
    return [(i, text, label, i < len(PHRASES)) for i, (text, label) in enumerate(PHRASES + NOTICES)]


def _template_words() -> list[np.ndarray]:
    texts = pa.array([t[1] for t in template_rows()])
    _, data, offsets = next(text_slices(texts))
    hashes, bounds = words(data, offsets)
    return [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def _copies(shifts: list[int], text: np.ndarray, template: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """(first word, end, share of the template) of each copy on diagonals in ascending order."""
    reach = NEIGHBOURS if len(template) >= LONG else 0
    groups: list[list[int]] = []
    for s in shifts:
        if groups and s - groups[-1][-1] <= reach:
            groups[-1].append(s)
        else:
            groups.append([s])
    places = np.arange(len(template))
    for group in groups:
        there, low, high = np.zeros(len(template), bool), len(text), 0
        for s in group:
            inside = places[(places + s >= 0) & (places + s < len(text))]
            equal = inside[text[inside + s] == template[inside]]
            there[equal] = True
            if len(equal):
                low, high = min(low, int(equal[0]) + s), max(high, int(equal[-1]) + s + 1)
        yield low, high, float(there.mean())


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    templates, labels = _template_words(), template_rows()
    names = [c.split(" ")[0] for c in ("doc_id", "n_words", "n_base", "first_word", "last_word",
                                       "base_labels", "labels", "score", "spans")]
    types = [pa.int64()] * 5 + [pa.list_(pa.string())] * 2 + [pa.float64(), pa.list_(pa.struct(
        [("label", pa.string()), ("first_word", pa.int32()), ("end_word", pa.int32()), ("share", pa.float64())]))]
    for batch in batches:
        out = []
        for doc_id, n_words, raw, votes in zip(*(c.to_pylist() for c in batch.columns)):
            spans, base, text = [], [], np.frombuffer(raw or b"", np.uint64)
            by_template: dict[int, list[int]] = {}
            for v in sorted(votes or [], key=lambda v: (v["template"], v["shift"])):
                by_template.setdefault(v["template"], []).append(v["shift"])
            score = 0.0
            for t, shifts in by_template.items():
                for first, end, share in _copies(shifts, text, templates[t]):
                    score = max(score, share)
                    if share == 1.0 or share >= LEAST_SHARE and len(templates[t]) >= LONG:
                        spans.append({"label": labels[t][2], "first_word": first, "end_word": end, "share": share})
                        if labels[t][3]:
                            base.append((first, labels[t][2]))
            out.append((doc_id, n_words, len(base), min(base)[0] if base else None, max(base)[0] if base else None,
                        sorted({b[1] for b in base}), sorted({s["label"] for s in spans}), score,
                        sorted(spans, key=lambda s: (s["first_word"], s["label"]))))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * len(types), types)], names)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per text its number of words and the licence notices in it.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. `n_base`, `first_word`,
    `last_word` and `base_labels` tell of PHRASES alone, `labels` and `spans` of all templates, and `score`
    is the largest share of a template found. Null and empty texts have no words and no notice; repeated
    rows each have theirs; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = spark.createDataFrame(template_rows(), "template long, text string, label string, base boolean")
    pairs, long_windows = (0, 1), tuple(range(LONG_WINDOW))
    is_long = F.size(F.split("text", " ")) >= LONG
    seeds = stored(windows(rows.where(~is_long), "template", [pairs]).unionByName(
        windows(rows.where(is_long), "template", [long_windows])), "licence-windows")
    found = texts_with_hits(docs, "doc_id", [pairs, long_windows], seeds, only_hit=False)
    votes = (found.select("row", F.explode("hits").alias("hit"))
             # the templates are the constants above
             .join(F.broadcast(seeds.withColumnRenamed("place", "template_place")), F.col("hit.seed") == F.col("seed"))
             .groupBy("row", "template", (F.col("hit.place") - F.col("template_place")).alias("shift"))
             .agg(F.count(F.lit(1)).alias("votes"))
             .groupBy("row").agg(F.collect_list(F.struct("template", "shift", "votes")).alias("votes")))
    return (found.join(votes, "row", "left").select("doc_id", "n_words", "words", "votes")
            .mapInArrow(_scan, "doc_id long, n_words long, " + SCAN))
