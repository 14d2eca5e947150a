"""The operators of this subpackage applied to the tables of a data folder."""

from __future__ import annotations

import os
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    decontamination, fill_in_middle, grammar_store, licenses, packing, pages, privacy, quality, repeats, sentence_pieces, sharding, simhash,
)
from shoplens.llm.storage import table
from shoplens.plans.inputs import new_workspace


def tokenizer_file() -> str:
    """The byte-level BPE tokeniser in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def compressed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids in grammar-compressed files, read back and summarised."""
    path = new_workspace(spark, "token-ids")
    grammar_store.write_token_ids(table(spark, data_dir, "documents"), tokenizer_file(), path)
    return grammar_store.read_token_digests(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum for the ids of each piece."""
    packed = packing.pack(table(spark, data_dir, "documents"), tokenizer_file())
    return packed.select("doc_id", "piece", "start", "length", F.arrow_udf(ids_crc32, "long")("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def ids_crc32(ids: pa.Array) -> pa.Array:
    """crc32 of each list of ids, as little-endian numbers of four bytes."""
    values, edges = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_pylist()
    return pa.array([crc32(values[a:b]) for a, b in zip(edges, edges[1:])], pa.int64())


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages that stand in documents, also with replaced words."""
    return decontamination.benchmark_overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.scan_licenses(table(spark, data_dir, "documents"))
    return (found.withColumn("base_labels", F.array_join("base_labels", ","))
            .withColumn("labels", F.array_join("labels", ",")))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash."""
    return simhash.near_duplicates(table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 200 bytes and more that stand elsewhere too."""
    return repeats.remove_repeats(table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 40 shards of nearly equal bytes."""
    placed = sharding.shard_documents(table(spark, data_dir, "documents"))
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return placed.select(F.col("doc_id").cast("long").alias("doc_id"), "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the quality verdict of every document."""
    return quality.judge(table(spark, data_dir, "documents"))


def private_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets."""
    return privacy.replace_private_data(table(spark, data_dir, "documents"), surrogate_key())


def surrogate_key() -> str:
    """The secret that fixes the surrogates: SURROGATE_KEY of the environment, or a public default."""
    return os.environ.get("SURROGATE_KEY", "surrogates")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(table(spark, data_dir, "pages"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of all documents as fill-in-the-middle texts, and of the texts restored from them."""
    moved = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of all documents as SentencePiece ids, and of the texts decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = sentence_pieces.decode(sentence_pieces.encode(table(spark, data_dir, "documents"), model), model)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
