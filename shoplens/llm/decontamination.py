"""Finding benchmark passages in training texts, also where some words were replaced.

Spaced-seed hashing: a mask reads only some places of a window of words, so a window still matches
when a word at another place differs (Ma, Tromp and Li, "PatternHunter", 2002). Windows of texts and
benchmark items are joined by hash; around each hit the two word sequences are compared place by
place, and the best-scoring stretch decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.seeds import texts_with_hits, windows
from shoplens.llm.storage import stored
from shoplens.llm.textbytes import text_slices, words

MASKS = [(0, 1, 2, 4, 7), (0, 2, 3, 6, 7), (0, 1, 2, 3, 4)]
MISMATCH = 2  # a differing word costs as much as this many equal words earn
LEAST_WORDS = 20  # an overlap has this many words, or LEAST_SHARE of a shorter item
LEAST_SHARE = 0.8
OVERLAP = "doc_id long, item_id long, first_word long, n_words long, n_equal long, share double"


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            hashes, bounds = words(data, offsets)
            yield pa.record_batch({
                "item": batch.column(0).slice(first, len(bounds) - 1),
                "item_words": pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())})


def best_stretch(equal: np.ndarray) -> tuple[int, int]:
    """[start, end) of the stretch with the highest score; the first of equals."""
    total = np.append(0, np.cumsum(np.where(equal, 1, -MISMATCH)))
    gain = total - np.minimum.accumulate(total)
    end = int(np.argmax(gain))
    return int(np.argmin(total[:end + 1])), end


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        doc_ids, items, shifts = (batch.column(i).to_pylist() for i in range(3))
        for i, (doc_id, item, shift) in enumerate(zip(doc_ids, items, shifts)):
            text = np.frombuffer(batch.column(3)[i].as_buffer(), np.uint64)
            passage = np.frombuffer(batch.column(4)[i].as_buffer(), np.uint64)
            low, high = max(0, shift), min(len(text), shift + len(passage))
            equal = text[low:high] == passage[low - shift:high - shift]
            start, end = best_stretch(equal)
            if end - start >= min(LEAST_WORDS, LEAST_SHARE * len(passage)):
                out.append((doc_id, item, low + start, end - start, int(equal[start:end].sum()), (end - start) / len(passage)))
        names = [c.split()[0] for c in OVERLAP.split(", ")]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6,
                                                             [pa.int64()] * 5 + [pa.float64()])], names)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per text and benchmark item that share a passage: the longest shared stretch.

    Words are compared without case and punctuation. Null or empty texts and items share nothing;
    equal items are compared once, under their smallest item_id; items of fewer words than a mask
    has places cannot be found. Repeated documents each have their rows; other columns are ignored.
    """
    items = stored(benchmark.where(F.col("text").isNotNull()).groupBy("text")
                   .agg(F.min("item_id").cast("long").alias("item")), "benchmark-items")
    seeds = stored(windows(items, "item", MASKS), "benchmark-windows")
    found = texts_with_hits(docs, "doc_id", MASKS, seeds)
    lined_up = (found.select("row", F.explode("hits").alias("hit"))
                .join(seeds.withColumnRenamed("place", "item_place"), F.col("hit.seed") == F.col("seed"))
                .select("row", "item", (F.col("hit.place") - F.col("item_place")).alias("shift")).distinct())
    passages = items.select("item", "text").mapInArrow(_item_words, "item long, item_words binary")
    compared = (lined_up.join(found.select("row", "doc_id", "words"), "row").join(passages, "item")
                .select("doc_id", "item", "shift", "words", "item_words").mapInArrow(_overlaps, OVERLAP))
    best = Window.partitionBy("doc_id", "item_id").orderBy(F.desc("n_words"), "first_word")
    return compared.withColumn("_n", F.row_number().over(best)).where("_n = 1").drop("_n")


def without_benchmark_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that share no passage with the benchmark, with all their columns."""
    return docs.join(benchmark_overlaps(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
