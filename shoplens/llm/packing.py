"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Bulk-synchronous best-fit: pieces and the gaps of open sequences are kept in order of size. A
sweep over the sizes, largest first, gives each size class the smallest gaps that hold it, as
many at once as both sides have; ranks inside a class settle which piece goes to which sequence;
gaps are updated and the sweep goes on. Pieces of one size are interchangeable, so the sweep needs
only the number of pieces of each size: a table of at most `length` rows, whatever the data size.
Its outcome, ranges of ranks, is then joined to the pieces, whose ids move once.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import slots, stored
from shoplens.llm.tokens import token_batches

LENGTH = 1024
PIECES = "row long, doc_id long, piece int, start long, length long, ids array<int>"
PLAN = "length long, first_rank long, last_rank long, first_sequence long, offset long"


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, most: int) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        keys = batch.column(0)
        for first, ids, bounds in token_batches(batch.column(1), tokenizer):
            sizes = np.diff(bounds)
            counts = -(-sizes // most)
            owner = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            # all pieces but the first are full
            end = sizes[owner] - (counts[owner] - 1 - piece) * most
            start = np.maximum(end - most, 0)
            edges = pa.array(np.append(bounds[owner] + start, len(ids)), pa.int32())
            yield pa.record_batch({
                "row": pa.array(row + np.arange(len(owner)), pa.int64()),
                "doc_id": keys.take(pa.array(owner + first)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(end - start, pa.int64()),
                "ids": pa.ListArray.from_arrays(edges, pa.array(ids, pa.int32()))})
            row += len(owner)


def best_fit_plan(counts: dict[int, int], most: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, last rank, first sequence, offset).

    The pieces of a length with ranks first..last take consecutive sequences at the same offset.
    """
    gaps: list[int] = []  # sizes of gaps that some sequence has, ascending
    open_at: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first, how many)
    plan, made = [], 0

    def put(gap: int, first: int, n: int) -> None:
        if gap:
            if gap not in open_at:
                open_at[gap] = []
                insort(gaps, gap)
            open_at[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, n = open_at[gap].pop()
                take = min(n, left)
                if take < n:
                    open_at[gap].append((first + take, n - take))
                if not open_at[gap]:
                    del open_at[gap], gaps[at]
            else:  # no gap is large enough: as many new sequences as these pieces fill
                gap, first, take = most, made, -(-left // (most // length))
                made += take
            plan.append((length, rank, rank + take - 1, first, most - gap))
            put(gap - length, first, take)
            rank, left = rank + take, left - take
    return plan


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Place every document's token ids (null text: only the end id) into sequences.

    Documents longer than a sequence are cut into full pieces, after a shorter first one if they don't divide
    evenly. Returns one row per piece: doc_id, piece, start, length, ids, sequence_id, offset. Repeated or null
    doc_ids are packed like any other; an empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _pieces(batches, tokenizer, length), PIECES), "packing")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = spark.createDataFrame(best_fit_plan(counts, length), PLAN)
    ranked = slots(pieces.select("row", "length"), "length", "row")
    # the plan has at most a few rows for each pair of sizes, so its size doesn't follow the data
    placed = (ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")),
                          (F.col("length") == F.col("_length")) & F.col("slot").between(F.col("first_rank"), F.col("last_rank")))
              .select("row", (F.col("first_sequence") + F.col("slot") - F.col("first_rank")).alias("sequence_id"), "offset"))
    return pieces.join(placed, "row").drop("row")
