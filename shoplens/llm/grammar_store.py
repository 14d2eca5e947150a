"""Token ids stored as Re-Pair grammars: compact files that can be read at any document.

Documents are range-partitioned by id. Each partition is cut into shards of some million ids;
in a shard, frequent pairs of neighbouring ids are replaced by new symbols, again and again
(Larsson and Moffat, "Off-line dictionary-based compression", 2000). A shard is one row of a
Parquet table that holds the rules, the number of ids each rule expands to, and the remaining
symbols, so a reader can jump to a document, or to an id inside it, and expand only that.

Rounds replace many pairs at once: pairs are taken by falling frequency, and none is taken whose
symbols could overlap a pair taken before.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.textbytes import spread
from shoplens.llm.tokens import token_batches

FIRST_RULE = 50_257  # symbols from here on are rules; must exceed every token id
LAST_SYMBOL = 65_535  # symbols are stored in two bytes
SHARD_IDS = 2_000_000
PAIRS_A_ROUND = 4_000
LEAST_COUNT = 12  # a rule must save more than it costs to store
LEAST_GAIN = 0.08  # rounds end when one removes less than this share of the symbols

STORED = ("shard long, block int, doc_ids array<long>, ends array<long>, n_ids array<long>, "
          "rules binary, rule_lengths binary, symbols binary")
DECODED = "shard long, block int, doc_id long, before long, n_tokens long, ids_crc32 long"


def _choose(pairs: np.ndarray, counts: np.ndarray, room: int) -> np.ndarray:
    """Frequent pairs of which no two can overlap: no symbol is both a left and a right one."""
    frequent = np.flatnonzero(counts >= LEAST_COUNT)
    order = frequent[np.argsort(-counts[frequent], kind="stable")][:PAIRS_A_ROUND]
    lefts, rights, chosen = set(), set(), []
    for pair in pairs[order].tolist():
        a, b = pair >> 16, pair & 0xFFFF
        if a != b and a not in rights and b not in lefts and len(chosen) < room:
            lefts.add(a)
            rights.add(b)
            chosen.append(pair)
    return np.array(sorted(chosen), np.uint32)


def compress(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rules as pairs, symbols, bounds of the texts in the symbols). No rule crosses a text's edge."""
    symbols, rules = ids.astype(np.uint32), np.zeros(0, np.uint32)
    while len(symbols) > 1:
        pairs = symbols[:-1] << np.uint32(16) | symbols[1:]
        inside = np.ones(len(pairs), bool)
        inside[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(symbols))] - 1] = False
        in_order = np.sort(pairs[inside])
        edges = np.flatnonzero(np.append(True, in_order[1:] != in_order[:-1])) if len(in_order) else np.zeros(0, int)
        chosen = _choose(in_order[edges], np.diff(np.append(edges, len(in_order))),
                         LAST_SYMBOL + 1 - FIRST_RULE - len(rules))
        if not len(chosen):
            break
        left, right = np.zeros(LAST_SYMBOL + 1, bool), np.zeros(LAST_SYMBOL + 1, bool)
        left[chosen >> np.uint32(16)] = right[chosen & np.uint32(0xFFFF)] = True
        hit = np.flatnonzero(left[symbols[:-1]] & right[symbols[1:]] & inside)
        where = np.minimum(np.searchsorted(chosen, pairs[hit]), len(chosen) - 1)
        real = chosen[where] == pairs[hit]
        hit, where = hit[real], where[real]
        symbols[hit] = FIRST_RULE + len(rules) + where
        kept = np.ones(len(symbols), bool)
        kept[hit + 1] = False
        rules = np.append(rules, chosen)
        bounds = np.append(0, np.cumsum(kept))[bounds]
        symbols = symbols[kept]
        if len(hit) < LEAST_GAIN * len(pairs):
            break
    return rules, symbols.astype(np.uint16), bounds


def expansions(rules: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(all expansions end to end, where each symbol's begins, its length)."""
    starts, lengths = np.arange(FIRST_RULE + len(rules)), np.ones(FIRST_RULE + len(rules), np.int64)
    flat, used = [np.arange(FIRST_RULE, dtype=np.uint32)], FIRST_RULE
    grown: dict[int, np.ndarray] = {}
    for symbol, pair in enumerate(rules.tolist(), FIRST_RULE):
        sides = [grown[s] if s >= FIRST_RULE else flat[0][s:s + 1] for s in (pair >> 16, pair & 0xFFFF)]
        grown[symbol] = out = np.concatenate(sides)
        starts[symbol], lengths[symbol] = used, len(out)
        flat.append(out)
        used += len(out)
    return np.concatenate(flat), starts, lengths


def expand(symbols: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    flat, starts, lengths = table
    return flat[spread(starts[symbols], lengths[symbols])]


def _shards(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    part, block = TaskContext.get().partitionId(), 0
    doc_ids, ids, sizes, held = [], [], [], 0

    def row() -> pa.RecordBatch:
        bounds = np.append(0, np.cumsum(np.concatenate(sizes)))
        rules, symbols, ends = compress(np.concatenate(ids), bounds)
        lengths = expansions(rules)[2][FIRST_RULE:].astype(np.uint32)
        return pa.record_batch({
            "shard": pa.array([part], pa.int64()), "block": pa.array([block], pa.int32()),
            "doc_ids": pa.array([np.concatenate(doc_ids)], pa.list_(pa.int64())),
            "ends": pa.array([ends[1:]], pa.list_(pa.int64())),
            "n_ids": pa.array([np.diff(bounds)], pa.list_(pa.int64())),
            "rules": [rules.astype("<u4").tobytes()], "rule_lengths": [lengths.astype("<u4").tobytes()],
            "symbols": [symbols.astype("<u2").tobytes()]})

    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        for first, found, bounds in token_batches(batch.column(1), tokenizer):
            if held and held + len(found) > SHARD_IDS:
                yield row()
                block, doc_ids, ids, sizes, held = block + 1, [], [], [], 0
            doc_ids.append(keys[first:first + len(bounds) - 1])
            ids.append(found)
            sizes.append(np.diff(bounds))
            held += len(found)
    if doc_ids:
        yield row()


def write_token_ids(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode every text (null: empty) and write the ids in ascending order of doc_id.

    Rows without a doc_id are left out: ids could not be found again. Repeated doc_ids are all
    kept. An empty table gives an empty store. Other columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(lambda batches: _shards(batches, tokenizer), STORED)
     .write.parquet(path))


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            table = expansions(np.frombuffer(row["rules"], "<u4"))
            symbols = np.frombuffer(row["symbols"], "<u2")
            ids = expand(symbols, table).astype("<u4")
            ends = np.append(0, np.cumsum(table[2][symbols]))[row["ends"]]
            starts = np.append(0, ends[:-1]).astype(np.int64)
            yield pa.record_batch({
                "shard": pa.array([row["shard"]] * len(ends), pa.int64()),
                "block": pa.array([row["block"]] * len(ends), pa.int32()),
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "before": pa.array(starts, pa.int64()),
                "n_tokens": pa.array(ends - starts, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())],
                                      pa.int64())})


def read_document(row, place: int) -> list[int]:
    """Ids of one document of a stored shard, expanding nothing else."""
    begin = row["ends"][place - 1] if place else 0
    symbols = np.frombuffer(row["symbols"], "<u2")[begin:row["ends"][place]]
    rules = np.frombuffer(row["rules"], "<u4").tolist()
    out, stack = [], symbols[::-1].tolist()
    while stack:
        symbol = stack.pop()
        if symbol < FIRST_RULE:
            out.append(symbol)
        else:
            pair = rules[symbol - FIRST_RULE]
            stack += [pair & 0xFFFF, pair >> 16]
    return out


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read a store back: per document its place among all ids, its number of ids and their crc32.

    Places are running totals in two levels (blocks inside a shard, then shards), so no task sees
    more rows than one shard has blocks or the store has shards.
    """
    stored = spark.read.schema(STORED).parquet(path)
    total = F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, b: a + b)
    blocks = stored.select("shard", "block", total.alias("n"))
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = blocks.groupBy("shard").agg(F.sum("n").alias("n")).select(
        "shard", earlier(Window.orderBy("shard")).alias("shard_start"))
    starts = (blocks.withColumn("block_start", earlier(Window.partitionBy("shard").orderBy("block")))
              .join(shards, "shard").select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("base")))
    return (stored.mapInArrow(_decoded, DECODED).join(starts, ["shard", "block"])
            .select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
