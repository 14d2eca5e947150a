"""Hard negatives for contrastive training: near vectors of another label, neither too near nor too far.

Most rows are ruled out without an exact score. A vector is cut into segments, and each segment is summed up by its
mean and its deviation, the length of what is left after taking the mean away. The product of two segments lies
within the product of their deviations around that of their means. Bounds from one segment for the whole
vector drop the first rows, those from 4 and 16 segments more, and only the rest is scored exactly.

The anchors are compared with all rows in blocks: every task holds one block of rows, and all anchors stream
through it, so no task's memory grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

LEVELS = (1, 4, 16)  # segments a vector is cut into, from coarse to fine
MOST_ROWS = 1 << 20  # rows of a block
FOUND = "anchor_id long, positive_id long, row_id long, score long"
ANY = 2.0 ** 62


def matrix(vectors: pa.Array, scale: float, width: int = 1) -> np.ndarray:
    """floor(scale * x) of every component; shorter vectors are filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.floor(pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out


def summary(vectors: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean of each segment, times the root of its size, and deviation of each segment."""
    width = vectors.shape[1]
    cuts = np.unique(np.arange(parts) * width // parts)
    sizes = np.diff(np.append(cuts, width))
    means = np.add.reduceat(vectors, cuts, axis=1) / sizes
    rest = vectors - np.repeat(means, sizes, axis=1)
    return means * np.sqrt(sizes), np.sqrt(np.add.reduceat(rest * rest, cuts, axis=1))


class Block:
    """Rows to search, with their summaries of every level."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.levels = [summary(self.vectors, parts) for parts in LEVELS]
        self.alike = {label: self.labels == label for label in np.unique(labels).tolist()}
        self.none = np.zeros(len(ids), bool)

    def candidates(self, anchor: int, label: int, same: bool) -> np.ndarray:
        alike = self.alike.get(label, self.none)
        return np.flatnonzero((alike if same else ~alike) & (self.ids != anchor))

    def best(self, left: np.ndarray, vector: np.ndarray, low: float, high: float, most: int):
        """(ids, scores) of the `most` best candidates that score from low to high; smaller ids first on ties."""
        for (means, rests), parts in zip(self.levels, LEVELS):
            mean, rest = summary(vector[None], parts)
            middle, around = means[left] @ mean[0], rests[left] @ rest[0]
            around += 1e-9 * (np.abs(middle) + around) + 1e-3  # rounding
            least, greatest = middle - around, middle + around
            sure = least[(least >= low) & (greatest <= high)]  # these lie in the range, so weaker ones can go
            bar = max(low, np.partition(sure, -most)[-most]) if len(sure) >= most else low
            left = left[(greatest >= bar) & (least <= high)]
        scores = self.vectors[left] @ vector
        inside = (scores >= low) & (scores <= high)
        left, scores = left[inside], scores[inside]
        order = np.lexsort((left, -scores))[:most]
        return self.ids[left[order]], scores[order]


def _search(batches: Iterator[pa.RecordBatch], scale: float, most: int, same: bool) -> Iterator[pa.RecordBatch]:
    """Best rows of each block for each query; in a partition a block's rows come before its queries."""
    number, rows, block = None, [], None
    last, left = None, None
    for batch in batches:
        numbers, queries = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        edges = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(queries.astype(np.int8)) != 0)) + 1
        for a, b in zip([0, *edges], [*edges, len(numbers)]):
            part = batch.slice(a, b - a)
            if numbers[a] != number:
                number, rows, block = numbers[a], [], None
            if not queries[a]:
                rows.append(part)
                continue
            if block is None:
                if not rows:
                    continue
                table = pa.Table.from_batches(rows).combine_chunks()
                block = Block(table["id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"].combine_chunks(), scale))
                rows, last = [], None
            vectors = matrix(part.column("vector"), scale, block.vectors.shape[1])[:, :block.vectors.shape[1]]
            found = []
            keys = [part.column(c).to_pylist() for c in ("id", "label", "positive_id", "low", "high")]
            for vector, anchor, label, positive, low, high in zip(vectors, *keys):
                if anchor != last:
                    last, left = anchor, block.candidates(anchor, label, same)
                ids, scores = block.best(left, vector, low, high, most)
                found.append((np.full(len(ids), anchor), [positive] * len(ids), ids, scores))
            yield pa.record_batch({
                "anchor_id": pa.array(np.concatenate([f[0] for f in found]), pa.int64()),
                "positive_id": pa.array([p for f in found for p in f[1]], pa.int64()),
                "row_id": pa.array(np.concatenate([f[2] for f in found]), pa.int64()),
                "score": pa.array(np.concatenate([f[3] for f in found]).astype(np.int64), pa.int64())})


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    one = rows.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))).alias("row"))
    return one.select("id", "row.label", "row.vector")


def _best_rows(rows: DataFrame, queries: DataFrame, blocks: int, scale: float, most: int, same: bool) -> DataFrame:
    """The best rows for each query, from all blocks, with their rank."""
    none = F.lit(None)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    held = rows.select(block.alias("block"), F.lit(False).alias("query"), "id", "label", "vector",
                       none.cast("long").alias("positive_id"), none.cast("double").alias("low"), none.cast("double").alias("high"))
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("query"),
                           "id", "label", "vector", "positive_id", F.col("low").cast("double"), F.col("high").cast("double"))
    found = (held.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "query", "id")
             .mapInArrow(lambda batches: _search(batches, scale, most, same), FOUND))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def _floor_share(score: str, percent: int) -> Column:
    """floor(percent * score / 100) in whole numbers."""
    product = F.col(score) * F.lit(percent)
    return (product - F.pmod(product, F.lit(100))) / F.lit(100)


def mine(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, least: int = 30,
         most: int = 90, scale: float = 256) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    `vectors` has vec_id, label and embedding; a row's score is the inner product of both vectors, each component
    taken as floor(scale * x) (exact below 2**53). Anchors are the rows whose vec_id is divisible by `every`. Their
    positives are the best other rows of the same label, the negatives the best rows of other labels that score
    `least` to `most` percent of the positive. Smaller ids win ties.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. Rows with a null or
    a component that isn't finite take no part. Of rows that share a vec_id, the one with the least label and
    vector counts. Vectors of unequal length count as filled up with zeros. An empty table gives no rows.
    """
    rows = stored(_usable(vectors), "vectors")
    spark = vectors.sparkSession
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // MOST_ROWS))
    anchors = rows.where(F.col("id") % every == 0)
    asked = anchors.select("*", F.lit(None).cast("long").alias("positive_id"), F.lit(-ANY).alias("low"), F.lit(ANY).alias("high"))
    near = stored(_best_rows(rows, asked, blocks, scale, positives, True)
                  .select(F.col("anchor_id").alias("id"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")),
                  "positives")
    # score * 100 lies from least * positive to most * positive
    wanted = near.join(anchors, "id").select(
        "id", "label", "vector", "positive_id", (-_floor_share("positive_score", -least)).alias("low"),
        _floor_share("positive_score", most).alias("high"))
    far = _best_rows(rows, wanted, blocks, scale, negatives, False)
    return (far.join(near.withColumnRenamed("id", "anchor_id"), ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("row_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
