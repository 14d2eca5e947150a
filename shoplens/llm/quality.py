"""Quality rules: word and repetition statistics, and lines that a host repeats over many documents.

Everything is a DataFrame expression or an aggregation. Cross-document line frequency: lines are
normalised and hashed, and the documents of a host that hold a line are counted. Lines above the limit
are boilerplate; they are taken out, and a document that has too little left is rejected.

Copies of a document would make each of its lines look like boilerplate, so equal texts count as one
document. Texts that differ at all count each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

SPACE = r"[ \t-\r]+"
TRIMMED = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
MOST_DOCUMENTS = 20  # different documents of one host that may share a line
MOST_SHARE = 0.001  # and the share of the host's documents, for large hosts
LEAST_LEFT = 0.3  # share of its characters that a document keeps, or it is rejected


def _repeated_words(counted: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in windows of WINDOW words that stand twice or more in the text.

    Hashes of 2, 4 and 8 words are made from those of half as many. Columns are added one by one, each used
    more than once by the next: Spark would otherwise put the expression itself into the next one's
    lambda function and evaluate it for every element.
    """
    df = counted.withColumn("_windows", F.transform("words", lambda w: F.xxhash64(w)))
    for width in (1, 2, 4):
        n = F.greatest(F.size("_windows") - width, F.lit(0))
        df = df.withColumn("_windows", F.zip_with(F.slice("_windows", F.lit(1), n), F.slice("_windows", F.lit(width + 1), n),
                                                  lambda a, b: F.xxhash64(a, b)))
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda k, h: F.coalesce(F.get("_sorted", k)["h"] == h, F.lit(False))
    df = df.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, k: same(k - 1, x["h"]) | same(k + 1, x["h"])), lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("_starts", lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - s, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda a, b: a + b)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("_windows", "_sorted", "_starts")


def _occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character), F.lit("")))


def measure(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, host (source), key, the word statistics, and its lines as (hash, characters)."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("host"),
                        F.coalesce("text", F.lit("")).alias("text"), _document_key().alias("key"))
    trimmed = F.btrim("text", F.lit(TRIMMED))
    df = texts.withColumn("words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE)))
    df = _repeated_words(df)
    df = df.withColumn("_lines", F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(TRIMMED)) != ""))
    return df.select(
        "doc_id", "host", "key", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        sum(_occurrences(F.col("text"), c) for c in SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.col("n_repeat_words").cast("long").alias("n_repeat_words"),
        F.transform("_lines", lambda line: F.struct(_line_hash(line).alias("hash"), F.char_length(line).alias("n"))).alias("lines"))


def boilerplate(measured: DataFrame) -> DataFrame:
    """(host, hash) of lines that too many different documents of a host hold."""
    hashes = F.array_distinct(F.transform("lines", lambda x: x["hash"]))
    texts = measured.select("host", F.col("key.text").alias("text"), hashes.alias("hashes"))
    hosts = texts.select("host", "text").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    often = (texts.dropDuplicates(["host", "text"]).select("host", F.explode("hashes").alias("hash"))
             .groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MOST_DOCUMENTS))
    return often.join(hosts, "host").where(F.col("n") > MOST_SHARE * F.col("documents")).select("host", "hash")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line, F.lit(TRIMMED))))


def _document_key() -> Column:
    """What a verdict depends on, besides the id that tells most documents apart."""
    return F.struct(F.col("doc_id").cast("long").alias("id"),
                    F.xxhash64(F.coalesce("source", F.lit("")), F.coalesce("text", F.lit(""))).alias("text"))


def _verdicts(docs: DataFrame) -> DataFrame:
    """The measures of every row with its verdict and `gone`, the hashes of its boilerplate lines."""
    measured = stored(measure(docs).withColumn("row", F.monotonically_increasing_id()), "document-measures")
    common = boilerplate(measured)
    gone = (measured.select("row", "host", F.explode("lines").alias("line"))
            .select("row", "host", F.col("line.hash").alias("hash"), F.col("line.n").alias("n"))
            .join(common, ["host", "hash"]).groupBy("row")
            .agg(F.sum("n").alias("n_gone"), F.collect_set("hash").alias("gone")))  # no more than the document's lines
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda a, x: a + x["n"])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    left = F.when(total > 0, 1 - F.coalesce("n_gone", F.lit(0)) / total).otherwise(0.0)
    return (measured.join(gone, "row", "left").withColumn("left_share", left).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("left_share") >= LEAST_LEFT)))


def judge(docs: DataFrame) -> DataFrame:
    """One row per document with its statistics and the verdict.

    base_failed: fewer than LEAST_WORDS words, or over MOST_REPEATED_PERCENT percent of them in repeated
    windows. kept: not base_failed, and enough is left without boilerplate lines. left_share is that
    share of the characters. Null texts have no words and fail; a null source is a host of its own;
    repeated rows are judged alike; an empty table gives no rows; other columns are ignored.
    """
    return _verdicts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                  "base_failed", "kept", "left_share")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns, and without their boilerplate lines.

    n_chars, if there is such a column, follows the new text. Texts without boilerplate stay as they are.
    """
    changes = (_verdicts(docs).where(~F.col("kept") | F.col("gone").isNotNull())
               .groupBy(F.col("key").alias("_key")).agg(F.first(F.struct("kept", "gone")).alias("_verdict")))
    judged = docs.withColumn("_key", _document_key()).join(changes, "_key", "left")
    gone = F.col("_verdict.gone")
    lines = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(gone, _line_hash(line)))
    out = (judged.where(F.coalesce("_verdict.kept", F.lit(True)))
           .withColumn("text", F.when(gone.isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(gone.isNull(), F.col("n_chars"))
                             .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
