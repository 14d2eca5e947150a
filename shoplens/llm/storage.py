"""Intermediate results that survive lost executors: tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans.inputs import new_workspace, table_path


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a DataFrame to a fresh shared folder and continue from the files."""
    path = new_workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def slots(rows: DataFrame, group: str, key: str, ways: int = 64) -> DataFrame:
    """Add `slot`, a gapless number from 0 inside each group, with any group spread over tasks.

    Rows of a group are dealt to `ways` lots by a hash of the key; lots are numbered on their own
    and shifted by the sizes of the lots before them. `rows` is read twice and must be stored.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    dealt = rows.withColumn("_lot", F.pmod(F.xxhash64(key), F.lit(ways)).cast("int"))
    before = Window.partitionBy(group).orderBy("_lot").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy(group, "_lot").agg(F.count(F.lit(1)).alias("_n"))
              .select(group, "_lot", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")))
    place = F.row_number().over(Window.partitionBy(group, "_lot").orderBy(key)) - 1
    return (dealt.withColumn("_place", place).join(shifts, [group, "_lot"])
            .withColumn("slot", F.col("_shift") + F.col("_place")).drop("_lot", "_place", "_shift"))
