import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from equipoise.llm import queries
from equipoise.llm.pieces import TokenizerFile
from equipoise.llm.queries_sql import URL_VERDICTS_SQL
from equipoise.plans.staging import stage_as_parquet
from tests.llm import by_hand
from tests.llm.made_up import CONFLICTING_COLUMNS, make_documents_df, substitute_words
from tests.support import assert_matches_sql, assert_same_rows, data_dir

EXPECTED_SCHEMAS = {
    queries.near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    queries.personal_data: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
    "base_sha256 string, spans string",
    queries.bpe_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.document_quality: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, quality_score double",
    queries.leaked_credentials: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
    "base_sha256 string, spans string",
    queries.token_file_round_trip: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.benchmark_overlaps: "doc_id bigint, contaminated boolean, n_items bigint, items string",
    queries.page_main_text: "page_id bigint, url string, text string, n_chars bigint",
    corpus_pipeline.run: "doc_id bigint, n_tokens bigint, ids array<int>, decoded string",
}


def read_arrow_table(name: str) -> pa.Table:
    return pq.read_table(f"{data_dir('sf0.01')}/{name}.parquet")


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    for name in ("documents", "labels", "benchmark", "pages"):
        pq.write_table(read_arrow_table(name)[:0], tmp_path / f"{name}.parquet")
    result_df = query(spark, str(tmp_path))
    assert (
        ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
        and not result_df.collect()
    )


def test_url_verdicts_match_reference_sql(spark):
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir("sf0.01")),
        URL_VERDICTS_SQL,
        data_dir("sf0.01"),
    )


def test_each_stage_processes_previous_stage_output(spark):
    items = read_arrow_table("benchmark")["text"].to_pylist()
    labelled = (
        read_arrow_table("documents")
        .join(read_arrow_table("labels"), "doc_id")
        .sort_by("doc_id")
        .to_pylist()
    )
    high_quality = (
        row["text"]
        for row in labelled
        if row["quality"] == 1 and len(row["text"]) > 1500
    )
    uncontaminated = (
        text
        for text in high_quality
        if all(by_hand.shingles(text).isdisjoint(by_hand.shingles(i)) for i in items)
    )
    first, second, third, fourth = (
        next(t for t in uncontaminated if "=" not in t) for _ in range(4)
    )
    clean = [(1, first), (None, second)]
    # The password is a dummy test value.
    with_secret = (3, f"{third} password=made-up-1")
    contaminated = (4, f"{fourth} {items[0]}")
    duplicates = [
        (1, first),
        (5, first),
        (6, " ".join(substitute_words(random.Random(0), first.split(" "), 2))),
    ]
    low_quality = [
        (7, None),
        (8, ""),
        (9, first + first),
        (10, "### ".join(second.split())),
    ]
    rows = [*clean, with_secret, contaminated, *duplicates, *low_quality]
    redacted = [*clean, (3, f"{third} [REDACTED]")]

    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    for (_, apply_stage), expected in zip(
        corpus_pipeline.STAGES, [rows[:7], rows[:4], rows[:3], redacted]
    ):
        docs_df = stage_as_parquet(apply_stage(spark, docs_df, data_dir("sf0.01")))
        assert_same_rows(
            docs_df,
            [
                (doc_id, text, *CONFLICTING_COLUMNS, len(text))
                for doc_id, text in expected
            ],
        )

    tokenizer = TokenizerFile.read(queries.WORD_TOKENIZER).load()
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir("sf0.01"))
    assert_same_rows(
        encoded_df.select("doc_id", "ids"),
        [(doc_id, tokenizer.encode(text).ids) for doc_id, text in redacted],
    )
