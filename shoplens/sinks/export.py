"""CSV export of the ordered report.

Spark's CSV defaults would escape quotes with a backslash, trim spaces and print large
doubles in exponent notation; the options below give RFC-4180 quoting, keep spaces, and
money is formatted as fixed two-decimal text before writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}


def fixed2(col: str):
    """Two-decimal text without exponent (NULL stays NULL)."""
    return F.col(col).cast("decimal(38,2)").cast("string")


def report_as_text(report: DataFrame) -> DataFrame:
    """Report columns as the text written to CSV."""
    return report.select(
        F.date_format("report_month", "yyyy-MM-dd").alias("report_month"),
        "traffic_source_medium",
        fixed2("purchased_value_usd").alias("purchased_value_usd"),
        F.col("total_purchased_items").cast("string").alias("total_purchased_items"),
        F.col("total_purchases").cast("string").alias("total_purchases"),
        fixed2("avg_items_per_purchase").alias("avg_items_per_purchase"),
    )


def export_csv(ordered: DataFrame, path: str, single_file: bool = False) -> None:
    """Write rows in their order as CSV with a header, replacing the folder's earlier export.

    The ordered DataFrame is range-partitioned by its sort, so part files in name order
    hold the rows in order. `single_file` funnels the rows into one task and one file:
    meant for report-sized data only. Merging partitions promises no order, so rows for a
    single file should come in one partition.
    """
    out = ordered.coalesce(1) if single_file else ordered
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


EMPTY_SENTINEL = "\u0000empty\u0000"  # stands for a quoted empty field while parsing


def read_exported_lines(spark, path: str) -> DataFrame:
    """Data lines of an export, parsed back as text columns.

    An unquoted empty field is NULL and a quoted empty field ("") the empty string: the
    parser reports the latter through a sentinel, mapped back to "" here.
    """
    cols = ["report_month", "traffic_source_medium", "purchased_value_usd",
            "total_purchased_items", "total_purchases", "avg_items_per_purchase"]
    df = (spark.read.options(**CSV_OPTIONS).option("emptyValue", EMPTY_SENTINEL)
          .option("multiLine", "true").schema(", ".join(f"{c} string" for c in cols)).csv(path))
    # file name, then position inside the file: the export's own order
    ordered = (df.withColumn("_f", F.col("_metadata.file_name"))
               .withColumn("_i", F.monotonically_increasing_id()).orderBy("_f", "_i"))
    return ordered.select(*[F.when(F.col(c) == EMPTY_SENTINEL, F.lit("")).otherwise(F.col(c)).alias(c)
                            for c in cols])
