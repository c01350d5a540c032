"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, redact secrets, encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the folder containing the `documents`,
`labels` and `benchmark` tables. All stages but the last preserve the input columns. Each result is
checkpointed as Parquet in the shared folder, so losing an executor recomputes at most the current
stage. The first stage drops null and empty texts, the second removes duplicate rows, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equipoise.llm.bpe import encode_documents
from equipoise.llm.credentials import redact_credentials
from equipoise.llm.decontamination import drop_contaminated
from equipoise.llm.near_duplicates import drop_near_duplicates
from equipoise.llm.pieces import TokenizerFile
from equipoise.llm.quality import drop_low_quality
from equipoise.llm.queries import WORD_TOKENIZER, quality_model
from equipoise.plans.staging import stage_as_parquet
from equipoise.sources.datasets import read_dataset


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or by the tree model trained on the labels in `sf_dir`."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of exact and near copies, keep the row with the smallest id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the text and recompute `n_chars` if present. No rows are dropped."""
    redacted = redact_credentials(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens`, the token `ids` and the decoded text."""
    return encode_documents(docs, TokenizerFile.read(WORD_TOKENIZER), decoded=True)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage_as_parquet(apply_stage(spark, docs, sf_dir))
    return docs
