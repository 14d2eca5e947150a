"""Skew-safe "previous row in order" and running numbering per key.

A window partitioned by device alone would send a device holding a large share of all
rows to one task. Here order is taken in two levels:

1. rows are windowed per (key, time bucket): each task sorts one bucket of one key;
2. each (key, bucket) is summarised to its last row and its count of flagged rows; a
   window per key over these summaries (one row per active bucket) gives the last row of
   the previous non-empty bucket and the running offset;
3. the summaries are joined back on (key, bucket), the side already partitioned that way.

The result is exact for any bucket width; the width only moves work between levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  bucket: Column) -> DataFrame:
    """Add `_prev`: struct of `carry` from the previous row of the same key in `order`.

    `bucket` must be non-decreasing along `order` within a key (e.g. floor(ts / hour)).
    """
    local = Window.partitionBy(*keys, "_b").orderBy(*order)
    rows = (df.withColumn("_b", bucket)
            .withColumn("_lprev", F.lag(F.struct(*carry)).over(local)))
    ordered = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                       *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)])
    last = rows.groupBy(*keys, "_b").agg(F.max(ordered).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_b")
    prev_bucket = last.select(
        *keys, "_b", F.lag(F.struct(*[F.col("_last").getField(f"_c{i}").alias(c)
                                      for i, c in enumerate(carry)]))
        .over(across).alias("_bprev"))
    joined = rows.join(prev_bucket, [*keys, "_b"], "left")
    return joined.withColumn("_prev", F.coalesce("_lprev", "_bprev")).drop("_lprev", "_bprev")


def number_flags(df: DataFrame, keys: list[str], order: list[str], flag: str) -> DataFrame:
    """Add `_n`: number of rows with `flag` = 1 at or before each row, per key, in `order`.

    Needs the `_b` bucket column from with_previous. Rows tied in `order` share a number.
    """
    local = Window.partitionBy(*keys, "_b").orderBy(*order).rangeBetween(Window.unboundedPreceding, 0)
    rows = df.withColumn("_local", F.sum(flag).over(local))
    per_bucket = df.groupBy(*keys, "_b").agg(F.sum(flag).alias("_starts"))
    across = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_b", F.coalesce(F.sum("_starts").over(across), F.lit(0))
                                .alias("_offset"))
    return (rows.join(offsets, [*keys, "_b"], "left")
            .withColumn("_n", F.col("_offset") + F.col("_local")).drop("_offset", "_local"))


def with_reach(df: DataFrame, keys: list[str], order: list[str], value: str,
               bucket: Column) -> DataFrame:
    """Add `_reach`: the largest `value` over all earlier rows of the same key in `order`.

    Same two levels as with_previous: a running max inside each (key, bucket), and the
    running max of earlier buckets' maxima from a window over one summary row per bucket.
    `bucket` must be non-decreasing along `order` within a key.
    """
    local = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_b", bucket).withColumn("_lreach", F.max(value).over(local))
    per_bucket = rows.groupBy(*keys, "_b").agg(F.max(value).alias("_bmax"))
    across = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_bucket.select(*keys, "_b", F.max("_bmax").over(across).alias("_breach"))
    return (rows.join(earlier, [*keys, "_b"], "left")
            .withColumn("_reach", F.greatest("_lreach", "_breach")).drop("_lreach", "_breach"))
