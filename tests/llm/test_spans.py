"""Tests for PII and credential detection and redaction. All addresses, numbers and keys in this file are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from equipoise.llm.credentials import find_credentials, redact_credentials
from equipoise.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from equipoise.llm.personal_examples import generate_example_texts
from tests.llm import by_hand
from tests.llm.made_up import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUp0Key/NotReal+0123456789abcdefGHIJ"


def generate_random_documents(fragments: list[str], count: int = 600) -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 30))))
        for doc_id in range(count)
    ] + EDGE_CASE_ROWS


def get_span_texts(spans_df, texts: list[str]) -> list[list[tuple[str, str]]]:
    spans = dict(spans_df.select("doc_id", "spans").collect())
    return [
        [(kind, text[start:end]) for start, end, kind in spans[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


def assert_certain_spans(spans_df, rows, reference_fn) -> None:
    result = spans_df.collect()
    expected = [(doc_id, reference_fn(text)) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.certain))) for row in result], expected
    )
    assert all(set(row.certain) <= set(row.spans) for row in result)
    assert (
        min(Counter(kind for _, spans in expected for _, _, kind in spans).values())
        > 10
    )


def test_certain_pii_spans_match_regex_reference(spark, span_model):
    fragments = [
        *"a_.@-+ (1😀\n",
        "b.c",
        "x@y.z",
        "255",
        "256.",
        "0001.2",
        "1.2.3",
        "4111 1111 1111 1111",
        "+49 30 12345",
    ]
    rows = generate_random_documents(fragments)
    assert_certain_spans(
        find_personal_data(make_documents_df(spark, rows), span_model),
        rows,
        by_hand.certain_personal_data,
    )


def test_span_model_is_accurate_on_held_out_sentences(spark, span_model):
    holdout_df = generate_example_texts(spark, 1500, seed=1).withColumn(
        "doc_id", F.monotonically_increasing_id()
    )
    expected = {
        (row.doc_id, span) for row in holdout_df.collect() for span in row.spans
    }
    result = find_personal_data(holdout_df, span_model).collect()
    detected, certain = (
        {(row.doc_id, span) for row in result for span in row[name]}
        for name in ("spans", "certain")
    )
    assert len(detected & expected) > 0.96 * len(expected) and len(
        detected - certain - expected
    ) < 0.03 * len(detected)


def test_context_and_checksums_resolve_ambiguous_matches(spark, span_model):
    cases = {
        "Please phone 2025550143 after six.": [("phone", "2025550143")],
        "Your invoice 2025550143 is attached.": [],
        "She was born 14.03.1987 in a small town.": [("birth_date", "14.03.1987")],
        "The minutes were published 14.03.1987 in full.": [],
        "Questions? jo.doe [at] example [dot] org": [
            ("email", "jo.doe [at] example [dot] org")
        ],
        "10.0.0.25 4111111111111111": [
            ("ip", "10.0.0.25"),
            ("card", "4111111111111111"),
        ],
        "Send it to GB82 WEST 1234 5698 7654 32, thanks": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "The war of 1914-1918 ended at 11:00:00, see version 3.": [],
    }
    spans_df = find_personal_data(
        make_documents_df(spark, list(enumerate(cases))), span_model
    )
    assert get_span_texts(spans_df, list(cases)) == list(cases.values())


def test_redaction_handles_long_texts_and_preserves_other_columns(spark, span_model):
    adversarial_text = " ".join(
        ["7" * 100_000, "a" * 100_000 + "@", "1 " * 5_000, "+1" + "(" * 100_000]
    )
    rows = [
        (1, "é😀 mail a@example.org, then 10.1.2.3. " * 3000),
        (2, adversarial_text),
        *EDGE_CASE_ROWS,
    ]
    rows.append((3, "x@" + "a." * 50_000 + "b"))
    expected = [
        (1, "é😀 mail [EMAIL], then [IP]. " * 3000),
        rows[1],
        (3, "[EMAIL]"),
        *EDGE_CASE_ROWS,
    ]
    redacted_df = redact_personal_data(make_documents_df(spark, rows), span_model)
    assert_same_rows(redacted_df, [(*row, *CONFLICTING_COLUMNS) for row in expected])


def test_model_fit_on_empty_data_adds_no_spans(spark):
    model = fit_span_model(generate_example_texts(spark, 0))
    texts = ["call 202-555-0143 or a@example.org"]
    spans_df = find_personal_data(
        make_documents_df(spark, list(enumerate(texts))), model
    )
    assert get_span_texts(spans_df, texts) == [[("email", "a@example.org")]]


def test_certain_credential_spans_match_regex_reference(spark):
    fragments = [
        *"=: '\"😀\nZ",
        "Token",
        "API_KEY = ",
        "secret:",
        "ſecret=",
        "user=",
        "AKIA",
        "0123456789",
        "abcdef012345",
    ]
    rows = generate_random_documents([*fragments, FAKE_ACCESS_KEY_ID[:-1]])
    assert_certain_spans(
        find_credentials(make_documents_df(spark, rows)),
        rows,
        by_hand.certain_credentials,
    )


def test_weak_credential_matches_require_complementary_match_in_scope(spark):
    cases = {
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("opaque", FAKE_SECRET_KEY),
        ],
        f"a digest: {FAKE_SECRET_KEY}": [],
        f"see https://example.org/{FAKE_SECRET_KEY}": [],
        "user=ada\npwd=t0p!": [("identifier", "user=ada"), ("password", "pwd=t0p!")],
        "user=ada\n\npwd=t0p!": [],
        "[one]\nuser=ada\n[two]\npwd=t0p!": [],
        "user=ada pwd=$PASSWORD": [],
        "user=ada host=db.example.org": [],
        "pwd=t0p!"
        + " " * 256
        + "user=ada": [("password", "pwd=t0p!"), ("identifier", "user=ada")],
        "pwd=t0p!" + " " * 257 + "user=ada": [],
        "host: db.example.org; token=abcdef": [
            ("endpoint", "host: db.example.org"),
            ("assign", "token=abcdef"),
        ],
        "db://ada:t0p@example.org": [
            ("endpoint", "db://ada:t0p@example.org"),
            ("password", "ada:t0p"),
        ],
    }
    spans_df = find_credentials(make_documents_df(spark, list(enumerate(cases))))
    assert get_span_texts(spans_df, list(cases)) == list(cases.values())


def test_redaction_removes_all_credentials(spark):
    config = "host=db.example.org user=ada password=abcdef!more é😀\n"
    rows = [
        (1, config * 3000),
        *[(2, f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}")] * 3,
        (None, "f" * 200_000 + "!"),
        *EDGE_CASE_ROWS,
    ]
    expected = [
        (1, "host=db.example.org [REDACTED] [REDACTED] é😀\n" * 3000),
        *[(2, "[REDACTED] [REDACTED]")] * 3,
    ]
    redacted_df = redact_credentials(make_documents_df(spark, rows))
    assert_same_rows(
        redacted_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in [*expected, (None, "[REDACTED]!"), *EDGE_CASE_ROWS]
        ],
    )


def test_pii_and_credential_scans_use_no_python_udfs(spark, span_model):
    docs_df = spark.range(3).selectExpr(
        "id AS doc_id", "concat('user=ada pwd=t0p', id) AS text"
    )
    pii_plan, credentials_plan = (
        result_df._jdf.queryExecution().executedPlan().toString()
        for result_df in (
            find_personal_data(docs_df, span_model),
            find_credentials(docs_df),
        )
    )
    assert not any(
        keyword in pii_plan + credentials_plan
        for keyword in ("Python", "Arrow", "Pandas", "NestedLoop")
    )
    assert "Exchange" not in pii_plan
