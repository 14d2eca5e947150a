"""Finding the word windows that a large table of texts shares with a small one.

Both sides hash windows of words. The hashes of the smaller side go into a bitmap of limited size
that every task holds, so that of the larger side only windows that can match leave their task;
these are joined to the smaller side's windows as rows. A full bitmap lets more windows through
but never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.llm.textbytes import grams, text_slices, words

Picked = tuple[int, ...]
MOST_BITS = 27  # 16 MB
FOUND = "row long, n_words long, words binary, hits array<struct<place: int, seed: long>>"


def bitmap(seeds: DataFrame) -> tuple[np.ndarray, int]:
    """(bits, shift) of a Bloom filter of the column `seed`: each sets a bit named by its first bits
    and one named by its next bits."""
    n = seeds.count()
    bits = min(MOST_BITS, max(16, (512 * n).bit_length()))
    both = F.array("seed", F.shiftleft("seed", bits))
    place = F.shiftrightunsigned("half", 64 - bits) + 1
    blocks = seeds.select(F.explode(both).alias("half")).groupBy(F.bitmap_bucket_number(place).alias("b")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    out = np.zeros(max(1 << bits, 32768) // 8, np.uint8)
    for r in blocks:
        out[(r["b"] - 1) * 4096:r["b"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    return out, 64 - bits


def may_hold(bits: np.ndarray, shift: int, seeds: np.ndarray) -> np.ndarray:
    """False for seeds that are certainly not among those of the bitmap."""
    out = np.ones(len(seeds), bool)
    for half in (seeds, seeds << np.uint64(64 - shift)):
        bit = half >> np.uint64(shift)
        out &= (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return out


def windows(texts: DataFrame, key: str, picked: list[Picked]) -> DataFrame:
    """All windows of a table with columns `key` and text: (key, place, seed)."""
    kind = dict(texts.dtypes)[key]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                hashes, bounds = words(data, offsets)
                for p in picked:
                    at, seeds = grams(hashes, bounds, p)
                    owner = np.searchsorted(bounds, at, "right") - 1
                    yield pa.record_batch({key: batch.column(0).take(pa.array(first + owner)),
                                           "place": pa.array(at - bounds[owner], pa.int32()),
                                           "seed": pa.array(seeds.view(np.int64))})

    return texts.select(key, "text").mapInArrow(rows, f"{key} {kind}, place int, seed long")


def _found(batches, picked: list[Picked], bits: np.ndarray, shift: int, only_hit: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            hashes, bounds = words(data, offsets)
            at, seeds = (np.concatenate(x) for x in zip(*(grams(hashes, bounds, p) for p in picked)))
            hit = np.flatnonzero(may_hold(bits, shift, seeds))
            owner = np.searchsorted(bounds, at[hit], "right") - 1
            order = np.argsort(owner, kind="stable")
            hit, owner = hit[order], owner[order]
            edges = np.searchsorted(owner, np.arange(len(bounds)))
            chosen = np.flatnonzero(np.diff(edges)) if only_hit else np.arange(len(bounds) - 1)
            hits = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(np.diff(edges)[chosen])), pa.int32()),
                pa.StructArray.from_arrays([pa.array(at[hit] - bounds[owner], pa.int32()),
                                            pa.array(seeds[hit].view(np.int64))], ["place", "seed"]))
            yield pa.record_batch({
                "row": batch.column(0).take(pa.array(first + chosen)),
                "n_words": pa.array(np.diff(bounds)[chosen], pa.int64()),
                "words": pa.array([hashes[bounds[i]:bounds[i + 1]].tobytes() if edges[i + 1] > edges[i] else None
                                   for i in chosen.tolist()], pa.binary()),
                "hits": hits})


def texts_with_hits(docs: DataFrame, key: str, picked: list[Picked], seeds: DataFrame,
                    only_hit: bool = True) -> DataFrame:
    """Per text its windows that may be among the seeds, and its word hashes if there are any.

    Stored, with a number `row` for each input row, so repeated or null keys do no harm.
    """
    bits, shift = bitmap(seeds)
    found = docs.select(F.col(key).cast("long").alias("row"), "text").mapInArrow(
        lambda batches: _found(batches, picked, bits, shift, only_hit), FOUND)
    return stored(found.select(F.monotonically_increasing_id().alias("row"), F.col("row").alias(key),
                               "n_words", "words", "hits"), "word-windows")
