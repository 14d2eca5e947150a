"""Removing long passages that stand more than once anywhere in a corpus, byte for byte.

The index is a sparse suffix array: of the suffixes of all texts it keeps those that start at an
anchor, the least-hashed run of GRAM bytes of some WINDOW bytes, ordered by that hash instead of the
alphabet. Equal windows have equal anchors at equal places, so no repeat is missed, with about one
suffix for 75 bytes. New batches of texts get an index of their own; two indexes of the same size are
merged, and the merge again with its equal (the logarithmic method of Bentley and Saxe, 1980), so a
text's entries are rewritten only logarithmically often as a corpus grows.

An anchor serves a stretch of consecutive windows. Where a whole stretch stands elsewhere too, its hash
alone proves all its windows repeated. Only at the edges of repeated passages do stretches share an anchor
and differ; one copy of each of those is brought together by anchor, and their single windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.seeds import bitmap, may_hold
from shoplens.llm.storage import stored
from shoplens.llm.textbytes import INVERSES, mix, prefix_hashes, span_hashes, spread, text_slices
from shoplens.plans.inputs import new_workspace
from shoplens.sinks.fs import FileSystem

WINDOW = 200
GRAM = 50
BATCHES = 4
CHUNK = 8 << 20  # windows of one text that are looked at together
_PLACE = np.uint64((1 << 24) - 1)
TOGETHER = 20_000  # differing stretches of one anchor compared in one task; more go by single windows
SIDE_BY_SIDE = 8 << 20  # bytes of stretches compared at a time
ENTRY = "gram long, stretch long, place long, n int"
CANDIDATE = "text_hash long, n_bytes long, first int, last int, hash long, gram long, bytes binary"
RANGE = "text_hash long, n_bytes long, first int, last int"


def _stretches(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(gram, stretch hash, first window, last window, prefix hashes, shift) of runs of texts."""
    for begin in range(0, max(1, len(data) - WINDOW + 1), CHUNK):
        part = data[begin:begin + CHUNK + WINDOW - 1]
        if len(part) < WINDOW:
            return
        prefix, n = prefix_hashes(part), len(part) - GRAM + 1
        grams = mix((prefix[GRAM:] - prefix[:n]) * INVERSES(n))
        least = grams & ~_PLACE | np.arange(n, dtype=np.uint64)
        width, span = 1, WINDOW - GRAM + 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = span - width
        anchor = (np.minimum(least[:len(least) - rest], least[rest:]) & _PLACE).astype(np.int64)
        bounds = offsets - begin
        inside = np.zeros(len(anchor) + 1, np.int32)
        low, high = np.clip(bounds[:-1], 0, len(anchor)), np.clip(bounds[1:] - WINDOW + 1, 0, len(anchor))
        real = high > low
        np.add.at(inside, low[real], 1)
        np.add.at(inside, high[real], -1)
        inside = np.cumsum(inside[:-1]) > 0
        edge = np.append(True, anchor[1:] != anchor[:-1])
        edge[low[real]] = True
        first = np.flatnonzero(edge & inside)
        ends = edge | ~inside
        stops = np.append(np.flatnonzero(ends), len(anchor))
        last = stops[np.searchsorted(stops, first, "right")] - 1
        yield grams[anchor[first]], _sized(prefix, first, last + WINDOW), first, last, prefix, begin


def _sized(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix(span_hashes(prefix, starts, ends) + (ends - starts).astype(np.uint64))


def _places(doc_ids: np.ndarray, owner: np.ndarray, first: np.ndarray) -> np.ndarray:
    return mix(doc_ids.astype(np.uint64)[owner] * np.uint64(0x9E3779B97F4A7C15) + first.astype(np.uint64))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            doc_ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)[row:row + len(offsets) - 1]
            for gram, stretch, first, _, _, begin in _stretches(data, offsets):
                owner = np.searchsorted(offsets, first + begin, "right") - 1
                place = _places(doc_ids, owner, first + begin - offsets[owner])
                yield pa.record_batch({name: pa.array(c.view(np.int64)) for name, c in
                                       (("gram", gram), ("stretch", stretch), ("place", place))}
                                      | {"n": pa.array(np.ones(len(gram), np.int32))})


class RepeatIndex:
    """Index levels in the shared folder: tables (gram, stretch, place, n) of 2**rank batches.

    `place` tells one copy of a stretch from the others; n counts the copies.
    """

    def __init__(self, spark):
        self.spark, self.levels = spark, []

    def _write(self, entries: DataFrame) -> str:
        path = new_workspace(self.spark, "repeat-index")
        entries.write.parquet(path)
        return path

    def _merge_last_two(self) -> None:
        (rank, a), (_, b) = self.levels.pop(), self.levels.pop()
        self.levels.append((rank + 1, self._write(
            self.spark.read.parquet(a, b).groupBy("gram", "stretch")
            .agg(F.min("place").alias("place"), F.sum("n").cast("int").alias("n")))))
        for path in (a, b):  # written above or by add()
            FileSystem(self.spark, path).delete_own(path)

    def add(self, texts: DataFrame) -> None:
        """Index a batch of texts (doc_id, text) and merge levels of equal size."""
        self.levels.append((0, self._write(texts.select("doc_id", "text").mapInArrow(_entries, ENTRY))))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            self._merge_last_two()

    def merged(self) -> DataFrame:
        """All levels as one."""
        while len(self.levels) > 1:
            self._merge_last_two()
        return self.spark.read.parquet(self.levels[0][1])


def _candidates(batches: Iterator[pa.RecordBatch], again, crowded, edges) -> Iterator[pa.RecordBatch]:
    """Stretches whose anchor stands elsewhere; of those in `edges` also the bytes, or single windows."""
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(2)):
            doc_ids, keys = (batch.column(i).fill_null(0).to_numpy(zero_copy_only=False)[row:row + len(offsets) - 1] for i in (0, 1))
            for gram, stretch, first, last, prefix, begin in _stretches(data, offsets):
                whole = np.flatnonzero(may_hold(*again, gram))
                gram, stretch, first, last = gram[whole], stretch[whole], first[whole], last[whole]
                owner = np.searchsorted(offsets, first + begin, "right") - 1
                edge = may_hold(*edges, _places(doc_ids, owner, first + begin - offsets[owner]))
                single = may_hold(*crowded, gram)
                by_window, by_bytes = np.flatnonzero(edge & single), np.flatnonzero(edge & ~single)
                windows = spread(first[by_window], last[by_window] - first[by_window] + 1)
                low = np.concatenate([first, windows, first[by_bytes]])
                high = np.concatenate([last, windows, last[by_bytes]])
                owner = np.searchsorted(offsets, low + begin, "right") - 1
                # a stretch may be a single window, which must not count as its own repeat
                singles = mix(_sized(prefix, windows, windows + WINDOW))
                hashes = np.concatenate([stretch, singles, stretch[by_bytes]])
                n, sizes = len(first) + len(windows), last[by_bytes] + WINDOW - first[by_bytes]
                cuts = np.concatenate([np.zeros(n + 1, np.int32), np.cumsum(sizes)]).astype(np.int32)
                snippets = data[begin:][spread(first[by_bytes], sizes)]
                compared = np.arange(len(low)) >= n
                grams = np.zeros(len(low), np.int64)
                grams[n:] = gram[by_bytes].view(np.int64)
                yield pa.record_batch({
                    "text_hash": pa.array(keys[owner]), "n_bytes": pa.array(np.diff(offsets)[owner]),
                    "first": pa.array(low + begin - offsets[owner], pa.int32()),
                    "last": pa.array(high + begin - offsets[owner], pa.int32()),
                    "hash": pa.array(hashes.view(np.int64)), "gram": pa.array(grams, mask=~compared),
                    "bytes": pa.Array.from_buffers(pa.binary(), len(low), [
                        pa.py_buffer(np.packbits(compared, bitorder="little")), pa.py_buffer(cuts), pa.py_buffer(snippets)])})


def _shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that stand more than once among the stretches of a partition."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held).combine_chunks()
    lots = -(-rows.nbytes // SIDE_BY_SIDE)
    lot = mix(rows["gram"].to_numpy().view(np.uint64)) % np.uint64(lots)
    for i in range(lots):  # equal windows have equal anchors, so they meet in one lot
        part = rows.take(pa.array(np.flatnonzero(lot == i))).combine_chunks()
        if not part.num_rows:
            continue
        column = part["bytes"].chunk(0)
        cuts = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(column.buffers()[2], np.uint8)[:cuts[-1]]
        counts = np.diff(cuts) - WINDOW + 1
        starts = spread(cuts[:-1], counts)
        hashes = _sized(prefix_hashes(data), starts, starts + WINDOW)
        _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
        repeated = np.flatnonzero(times[place] > 1)
        owner = np.repeat(np.arange(len(counts)), counts)[repeated]
        at = starts[repeated] - cuts[owner]
        new = np.append(True, (np.diff(owner) > 0) | (np.diff(at) > 1))[:len(at)]
        begins = np.flatnonzero(new)
        ends = np.append(begins[1:], len(at))[:len(begins)] - 1
        shift = part["first"].to_numpy()[owner[begins]]
        picked = part.take(pa.array(owner[begins]))
        yield pa.record_batch({"text_hash": picked["text_hash"].combine_chunks(), "n_bytes": picked["n_bytes"].combine_chunks(),
                               "first": pa.array(at[begins] + shift, pa.int32()), "last": pa.array(at[ends] + shift, pa.int32())})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, digests, kept_texts = [], [], [], []
        for text, found in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
            data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
            change = np.zeros(len(data) + 1, np.int32)
            if found.is_valid:
                pairs = found.values.flatten()
                np.add.at(change, pairs[0].to_numpy(), 1)
                np.add.at(change, pairs[1].to_numpy() + WINDOW, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept = data[~gone].tobytes()
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.append(False, gone[:-1])).sum()))
            digests.append(hashlib.sha256(kept).hexdigest())
            kept_texts.append(len(data))
        yield pa.record_batch({"doc_id": batch.column(0), "n_bytes": pa.array(kept_texts, pa.int64()),
                               "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                               "kept_sha256": pa.array(digests, pa.string())})


def repeated_windows(docs: DataFrame, batches: Iterable[DataFrame]) -> DataFrame:
    """Per different text of `docs` (text_hash, n_bytes) its repeated windows as ranges of starts."""
    index = RepeatIndex(docs.sparkSession)
    for batch in batches:
        index.add(batch)
    entries = index.merged()
    grams = stored(entries.groupBy("gram").agg(F.sum("n").alias("n"), F.count_distinct("stretch").alias("stretches"))
                   .where("n > 1").select(F.col("gram").alias("seed"), "stretches"), "repeated-grams")
    edges = stored(entries.join(grams.where("stretches > 1"), F.col("gram") == F.col("seed"), "left_semi")
                   .select(F.col("place").alias("seed")), "edge-stretches")
    held = bitmap(grams), bitmap(grams.where(F.col("stretches") > TOGETHER)), bitmap(edges)
    found = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        lambda b: _candidates(b, *held), CANDIDATE), "repeat-candidates")
    hashed = found.where("gram is null").select("text_hash", "n_bytes", "first", "last", "hash")
    twice = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    compared = found.where("gram is not null").repartition("gram").mapInArrow(_shared_windows, RANGE)
    return (hashed.join(twice, "hash").drop("hash").unionByName(compared).groupBy("text_hash", "n_bytes")
            .agg(F.collect_set(F.struct("first", "last")).alias("ranges")))


def remove_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Take out each byte covered by a WINDOW-byte string that also starts elsewhere in the corpus.

    Matches never cross texts and may overlap; all copies go, the first included. Returns per row
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256. Null texts count as
    empty, repeated rows as copies of each other; an empty table gives no rows; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    ranges = repeated_windows(docs, [docs.where(lot == i) for i in range(batches)])
    keyed = docs.withColumns({"text_hash": F.xxhash64("text"), "n_bytes": F.octet_length("text").cast("long")})
    return (keyed.join(ranges, ["text_hash", "n_bytes"], "left").select("doc_id", "text", "ranges")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
