"""Dealing documents to shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text, so equal texts stand together, then by a hash of their
id. To cut that order into shards of equal bytes, the exact bytes below candidate boundaries are
counted over all partitions; each round looks only at the key ranges that still hold a boundary and
divides them further, until every boundary is within the tolerance or down to one key (Kale and
Krishnan, "A Comparison Based Parallel Sorting Algorithm", 1993). No document moves before the
boundaries are final; then each moves once, with all its columns, into the files of its shard.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import slots, stored
from shoplens.plans.inputs import new_workspace

SHARDS = 40
TOLERANCE = 0.001  # of a shard's bytes
ROUND_BITS = 8
ROW_BYTES = 16  # counted for each document besides its text
COPIES_SHARE = 0.02  # copies of a text with less than this share of a shard's bytes are never parted
TASK_BYTES = 16 << 20  # about what one task sorts and writes of a shard


def _signed(key: int) -> int:
    return key - (1 << 64) if key >> 63 else key


def _in_ranges(bits: int, ranges: list[int]) -> Column:
    """Is the row's key, cut to its first `bits` bits, among the ranges?"""
    if not bits:
        return F.lit(True)
    if bits <= 64:
        return F.shiftrightunsigned("text_key", 64 - bits).isin([_signed(r) for r in ranges])
    rest = F.shiftrightunsigned("doc_key", 128 - bits)
    return reduce(or_, [(F.col("text_key") == _signed(r >> (bits - 64))) & (rest == _signed(r & ((1 << (bits - 64)) - 1)))
                        for r in ranges])


def boundaries(sized: DataFrame, total: int, whole: float, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Ascending keys, of 128 bits, at which a new shard begins.

    `sized` has text_key, doc_key (the first and last 64 bits of the key) and size, `total` in all, and is stored.
    No boundary parts copies of a text that have up to `whole` bytes together.
    """
    allowed = tolerance * total / shards
    wanted = {total * i // shards: 0 for i in range(1, shards)}  # bytes below a boundary -> range it lies in
    before, out = {0: 0}, []  # bytes before each range
    for bits in range(ROUND_BITS, 129, ROUND_BITS):
        digits = [F.shiftrightunsigned("text_key", max(0, 64 - bits)).alias("a")]
        digits += [F.shiftrightunsigned("doc_key", 128 - bits).alias("b")] if bits > 64 else [F.lit(0).alias("b")]
        inside: dict[int, list[tuple[int, int, int]]] = {}
        # at most 256 rows for each boundary
        for r in (sized.where(_in_ranges(bits - ROUND_BITS, sorted(before))).groupBy(*digits)
                  .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()):
            p = r["a"] & ((1 << min(bits, 64)) - 1)
            if bits > 64:
                p = p << (bits - 64) | r["b"] & ((1 << (bits - 64)) - 1)
            inside.setdefault(p >> ROUND_BITS, []).append((p, r["size"], r["n"]))
        narrower: dict[int, int] = {}
        for target, outer in list(wanted.items()):
            low = before[outer]
            for p, size, n in sorted(inside.get(outer, [])):
                if low + size >= target:
                    break
                low += size
            else:
                out.append((outer + 1) << (128 - bits + ROUND_BITS))
                del wanted[target]
                continue
            nearest = p if target - low <= low + size - target else p + 1
            if min(target - low, low + size - target) <= allowed or bits == 64 and size <= whole or n == 1 or bits == 128:
                out.append(nearest << (128 - bits))
                del wanted[target]
            else:
                wanted[target] = p
                narrower[p] = low
        if not wanted:
            break
        before = narrower
    return sorted(out)


def _ordered(key: int) -> int:
    """A signed number in the order of unsigned keys."""
    return key - (1 << 63)


def shard_documents(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Write the documents as one folder of files for each shard, and continue from these files.

    Per row: all columns of `docs`, size, shard (0 to shards - 1) and slot, gapless from 0 in its shard. These three
    take the place of columns with the same names. A document's size is the UTF-8 bytes of its text and ROW_BYTES
    more; a null text has no bytes. Copies of a text share a shard unless they are more than the largest document and
    COPIES_SHARE of a shard, and a boundary has to fall among them. Repeated rows are placed like any other; an empty table gives no rows. `docs` is
    read more than once and must be stored.
    """
    text = F.coalesce("text", F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    keyed = docs.select(F.struct(*kept).alias("row"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                        F.xxhash64(text).alias("text_key"), F.xxhash64("doc_id").alias("doc_key"))
    sized = stored(keyed.select("size", "text_key", "doc_key"), "document-sizes")
    total, largest = (x or 0 for x in sized.agg(F.sum("size"), F.max("size")).first())
    # whole documents can't be dealt more evenly than to the largest one, so neither need copies be
    ends = boundaries(sized, total, max(largest, COPIES_SHARE * total / shards), shards, tolerance)
    # the number of boundaries not above a row: one comparison each, for a fixed number of shards
    flipped = F.lit(-(1 << 63))
    row = F.struct(F.col("text_key").bitwiseXOR(flipped).alias("a"), F.col("doc_key").bitwiseXOR(flipped).alias("b"))
    inner = [F.struct(F.lit(_ordered(e >> 64)).alias("a"), F.lit(_ordered(e & ((1 << 64) - 1))).alias("b"))
             for e in ends if e < 1 << 128]
    shard = F.size(F.filter(F.array(*inner), lambda e: e <= row)) if inner else F.lit(0)
    placed = (slots(keyed.withColumn("shard", shard.cast("int")), "shard", "doc_key", -(-total // (shards * TASK_BYTES)) or 1)
              .select("row.*", "size", F.col("slot").cast("long").alias("slot"), "shard"))
    path = new_workspace(docs.sparkSession, "shards")
    placed.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
