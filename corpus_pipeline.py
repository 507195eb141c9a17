"""Clean a corpus and encode it for training, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a table; its result is
written and reread before the next stage starts. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm import bpe, decontamination, line_frequency, near_duplicates, toxicity
from geotally.llm.frames import stored
from geotally.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that a model trained on the labelled ones finds clean."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return toxicity.score_texts(docs, model).where("score < 0.5").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that stand on too many pages of their source; every document stays."""
    cleaned = line_frequency.drop_site_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_duplicates.near_duplicate_groups(docs)
    copies = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a passage of a benchmark item."""
    found = decontamination.benchmark_overlaps(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return docs.join(stored(found.select("doc_id").distinct(), "leaking_documents"), "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, token_ids)``: the texts as 4-byte little-endian token ids."""
    encoded = bpe.encode_texts(docs.select("doc_id", "text"), bpe.read_tokenizer(), keep_text=False)
    return encoded.select("doc_id", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
