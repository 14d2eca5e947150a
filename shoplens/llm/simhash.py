"""SimHash near-duplicates: fingerprints of word shingles, linked at few differing bits.

Pairs are found by the generalised pigeonhole principle (Qin et al., "GPH: Similarity Search in
Hamming Space", 2018). The 64 bits are dealt to parts, bits that vary together into the same one. If
the parts' thresholds add up to the distance minus the number of parts plus one, any two
fingerprints within the distance are within the threshold in some part. Dynamic programming
chooses the thresholds with the fewest expected candidates; -1 leaves a part out. Each
fingerprint then probes all part values within the threshold, and candidates are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.operators.components import star_components

SHINGLE = 4
SEED = 42
DISTANCE = 4
PARTS = 3  # three parts suit up to some 10**8 different fingerprints, two parts more
PROBE = 1.0  # cost of a probed value, counted in candidates


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Bits set in over half of the XXH64 values of the shingles, repeats included; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    if len(words) <= shingle:
        return xxh64_intdigest(b" ".join(words), SEED)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-shingle]).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED)
                       for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fp) of every row; a null text is an empty one."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = np.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "fp": pa.array(found.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, "doc_id long, fp long")


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((64, 64))
    for batch in batches:
        raw = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
        total += bits.T @ bits
    i, j = np.nonzero(total)
    yield pa.record_batch({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()),
                           "n": pa.array(total[i, j].astype(np.int64))})


def group_bits(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits to parts of nearly equal width, each grown around its most correlated bits.

    `both[i, j]` counts the fingerprints in which bits i and j are set.
    """
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    alike = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free, out = set(range(64)), []
    for k in range(parts):
        part = [max(free, key=lambda b: (sum(alike[b, c] for c in free), -b))]
        free -= set(part)
        while len(part) < 64 * (k + 1) // parts - 64 * k // parts:
            part.append(max(free, key=lambda b: (sum(alike[b, c] for c in part), -b)))
            free.discard(part[-1])
        out.append(sorted(part))
    return out


def expected_pairs(part: list[int], ones: np.ndarray, n: int, most: int) -> list[float]:
    """Pairs expected within 0..most differing bits of a part, from how often each bit is set."""
    differ = np.array([1.0])
    for bit in part:
        q = 2 * (ones[bit] / max(n, 1)) * (1 - ones[bit] / max(n, 1))
        differ = np.convolve(differ, [1 - q, q])
    return (n * n / 2 * np.cumsum(differ)[:most + 1]).tolist()


def allocate(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds from -1 on, adding up to `total`, with the least cost; costs[part][t] is that of t."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, chosen) in best.items():
            for t in range(-1, len(cost)):
                to = (spent + (cost[t] if t >= 0 else 0.0), [*chosen, t])
                if used + t + 1 not in step or to < step[used + t + 1]:
                    step[used + t + 1] = to
        best = step
    return best[total + len(costs)][1]


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def linked_pairs(fps: DataFrame, distance: int = DISTANCE, parts: int = PARTS) -> DataFrame:
    """(a, b) with a < b of all pairs of different fingerprints within the distance.

    `fps` has each fingerprint once, in column fp, and is stored.
    """
    counted = fps.select("fp").mapInArrow(_together, "i int, j int, n long").groupBy("i", "j").agg(F.sum("n").alias("n"))
    both, n = np.zeros((64, 64)), fps.count()
    for r in counted.collect():  # 64 x 64 numbers
        both[r["i"], r["j"]] = r["n"]
    bits = group_bits(both, n, parts)
    costs = [[pairs + PROBE * n * sum(comb(len(part), k) for k in range(t + 1))
              for t, pairs in enumerate(expected_pairs(part, np.diag(both), n, distance))] for part in bits]
    probes, index = [], []
    for k, (part, threshold) in enumerate(zip(bits, allocate(costs, distance - parts + 1))):
        mask = sum(1 << b for b in part)
        if threshold >= 0:
            index.append((k, signed(mask)))
        probes += [(k, signed(mask), signed(sum(1 << b for b in flipped)))
                   for t in range(threshold + 1) for flipped in combinations(part, t)]
    spark = fps.sparkSession
    as_array = lambda rows, kind: F.from_json(F.lit(str([list(r) for r in rows])), f"array<{kind}>")
    tried = fps.select("fp", F.explode(as_array(probes, "array<long>")).alias("p")).select(
        F.col("fp").alias("a"), F.col("p")[0].alias("part"),
        F.col("fp").bitwiseAND(F.col("p")[1]).bitwiseXOR(F.col("p")[2]).alias("value"))
    held = fps.select("fp", F.explode(as_array(index, "array<long>")).alias("p")).select(
        F.col("fp").alias("b"), F.col("p")[0].alias("part"), F.col("fp").bitwiseAND(F.col("p")[1]).alias("value"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return tried.join(held, ["part", "value"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Per row: doc_id, fp and component_id, the smallest doc_id reachable over linked fingerprints.

    Texts without words, nulls among them, have fingerprint 0 and are linked like any other. Equal
    fingerprints are handled once. Rows without a doc_id get the component of their fingerprint;
    repeated rows are kept; an empty table gives no rows; other columns are ignored.
    """
    found = stored(fingerprints(docs, shingle), "fingerprints")
    first = stored(found.groupBy("fp").agg(F.min("doc_id").alias("doc_id")), "different-fingerprints")
    pairs = linked_pairs(first, distance)
    stars = star_components(pairs)
    root = stars.select(F.col("b").alias("fp"), F.col("a").alias("root"))
    rooted = first.join(root, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    # star centres are the smallest fingerprints; the smallest doc_id of each star names it
    names = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return found.join(rooted.select("fp", "root").join(names, "root").drop("root"), "fp").select("doc_id", "fp", "component_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates, with all columns."""
    copies = near_duplicates(docs).where("doc_id > component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
