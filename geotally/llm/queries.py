"""Corpus queries over a folder of tables, each a function of ``(spark, data_dir)``.

They apply the operators of this package to whole tables and return digests of
what these produce: checksums and counts instead of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm import bpe, decontamination, line_frequency, near_duplicates, nearest, secret_scan, sharding, suffix_dedup, token_alignment, token_counts, toxicity
from geotally.sources import storage
from geotally.sources.tables import table_path


def _table(spark: SparkSession, d: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(d, name))


def _sha256(column: str):
    return F.sha2(F.coalesce(F.col(column), F.lit("")), 256)


def near_duplicate_documents(spark: SparkSession, d: str) -> DataFrame:
    """Groups of documents that are copies of each other but for a few words."""
    return near_duplicates.near_duplicate_groups(_table(spark, d, "documents"))


def toxicity_scores(spark: SparkSession, d: str) -> DataFrame:
    """Toxicity of every document, with a model that never saw the held-out labels."""
    docs = _table(spark, d, "documents")
    scored = toxicity.score_texts(docs.select("doc_id", "text"), toxicity.fit_toxicity(docs, _table(spark, d, "labels")))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, d: str) -> DataFrame:
    """The 5 nearest vectors of every 50th one."""
    return nearest.nearest_vectors(_table(spark, d, "embeddings"))


def repeated_strings(spark: SparkSession, d: str) -> DataFrame:
    """Every document without the 50-byte strings that earlier documents hold."""
    kept = suffix_dedup.drop_repeated_strings(_table(spark, d, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, d: str) -> DataFrame:
    """Secrets in every document: counts by kind, and where all of them stand."""
    found = secret_scan.scan_secrets(_table(spark, d, "documents").select("doc_id", "text"))
    kinds = F.transform(F.split("open_spans", ","), lambda s: F.substring_index(s, ":", 1))
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, _sha256("open_spans").alias("base_sha256"), "spans")


def token_digests(spark: SparkSession, d: str) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    tokenizer = bpe.read_tokenizer()
    encoded = bpe.encode_texts(_table(spark, d, "documents").select("doc_id", "text"), tokenizer, keep_text=False)
    decoded = bpe.decode_texts(encoded, tokenizer)
    return decoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), _sha256("decoded").alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, d: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.benchmark_overlaps(_table(spark, d, "documents"), _table(spark, d, "benchmark"))


def site_boilerplate(spark: SparkSession, d: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    return line_frequency.drop_site_boilerplate(_table(spark, d, "documents")).select("doc_id", "source", "dropped_lines", "text")


def byte_shards(spark: SparkSession, d: str) -> DataFrame:
    """All documents in 8 shards of nearly equal bytes, equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, d, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = sharding.shard_by_bytes(rows, "size", "text_hash", "doc_id", shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, d: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 2,048 tokens."""
    tokenizer = token_counts.TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = _table(spark, d, "documents").select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text")
    counted = token_counts.count_tokens(docs, tokenizer, storage.work_dir(spark, "token_counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def document_token_alignment(spark: SparkSession, d: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual these matches are."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
        aligned = token_alignment.align_tokens(_table(spark, d, "documents").select("doc_id", "text"), first.read(), second.read())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    scored = token_alignment.link_strengths(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
