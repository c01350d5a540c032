"""Queries that run each operator on a full table with its production settings. Each takes `(spark, data_dir)`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equipoise.llm import credentials, personal_patterns
from equipoise.llm.boosting import Forest
from equipoise.llm.bpe import encode_documents
from equipoise.llm.decontamination import find_contamination
from equipoise.llm.main_text import extract_main_text, fit_content_model
from equipoise.llm.near_duplicates import near_duplicate_groups
from equipoise.llm.page_examples import generate_example_pages
from equipoise.llm.personal_data import find_personal_data, fit_span_model
from equipoise.llm.personal_examples import generate_example_texts
from equipoise.llm.pieces import TokenizerFile
from equipoise.llm.quality import fit_quality_model, score_quality
from equipoise.llm.spans import Pattern, count_spans, format_spans
from equipoise.llm.token_counts import count_tokens
from equipoise.llm.token_files import read_token_files, write_token_files
from equipoise.llm.url_filter import apply_url_rules
from equipoise.sources.datasets import read_dataset
from equipoise.sources.workspace import Workspace

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Default URL filter rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 75% of their five-word shingles."""
    return near_duplicate_groups(read_dataset(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data in every document."""
    spans_df = find_personal_data(
        read_dataset(spark, data_dir, "documents"),
        fit_span_model(generate_example_texts(spark)),
    )
    return _span_report(spans_df, personal_patterns.CERTAIN)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the token ids and decoded text."""
    docs = read_dataset(spark, data_dir, "documents")
    encoded_df = encode_documents(
        docs, TokenizerFile.read(WORD_TOKENIZER), packed=True, decoded=True
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded_df.select("doc_id", "n_tokens", *digests)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 2,048-token context window."""
    return count_tokens(
        read_dataset(spark, data_dir, "documents"), TokenizerFile.read(WORD_TOKENIZER)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using fixed rules and a tree ensemble trained on the labelled documents."""
    return score_quality(
        read_dataset(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials detected in each document."""
    return _span_report(
        credentials.find_credentials(read_dataset(spark, data_dir, "documents")),
        credentials.HIGH_CONFIDENCE_PATTERNS,
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, read it back, and return each document's offset and checksum."""
    folder = Workspace(spark).path("tokens")
    write_token_files(
        read_dataset(spark, data_dir, "documents"),
        folder,
        TokenizerFile.read(BYTE_TOKENIZER),
        end_id=0,
    )
    tokens_df = read_token_files(spark, folder, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the default URL rules."""
    rules_df = spark.createDataFrame(
        list(URL_RULES), "verdict string, host string, path string"
    )
    return apply_url_rules(read_dataset(spark, data_dir, "pages"), rules_df)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the overlapping benchmark items."""
    contamination_df = find_contamination(
        read_dataset(spark, data_dir, "documents"),
        read_dataset(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "contaminated",
        F.size("overlaps").cast("long").alias("n_items"),
        F.array_join(F.col("overlaps.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        read_dataset(spark, data_dir, "pages"),
        fit_content_model(generate_example_pages(spark)),
    )


def quality_model(spark: SparkSession, data_dir: str) -> Forest:
    return fit_quality_model(
        read_dataset(spark, data_dir, "documents"),
        read_dataset(spark, data_dir, "labels"),
    )


def _span_report(
    spans_df: DataFrame, high_confidence_patterns: Sequence[Pattern]
) -> DataFrame:
    return spans_df.select(
        "doc_id",
        *(
            count_spans(F.col("certain"), pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in high_confidence_patterns
        ),
        F.sha2(format_spans(F.col("certain")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
