"""Compare the built-in queries with pure Python reference implementations on the stored documents."""

import hashlib
import itertools
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from equipoise.llm import queries
from equipoise.llm.pieces import TokenizerFile
from tests.llm import by_hand
from tests.support import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def rows(folder) -> list[tuple]:
    return sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_near_duplicates(spark, folder, rows):
    assert_same_rows(
        queries.near_duplicates(spark, folder), by_hand.find_near_duplicate_groups(rows)
    )


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (
            queries.personal_data,
            by_hand.certain_personal_data,
            ("email", "ip", "card", "phone"),
        ),
        (
            queries.leaked_credentials,
            by_hand.certain_credentials,
            ("assign", "access", "hex"),
        ),
    ],
    ids=["personal data", "credentials"],
)
def test_span_reports(spark, folder, rows, query, find, kinds):
    reports = sorted(query(spark, folder).collect())
    for report, (doc_id, text) in zip(reports, rows, strict=True):
        expected_spans = [f"{kind}:{start}:{end}" for start, end, kind in find(text)]
        counts = Counter(span.split(":")[0] for span in expected_spans)
        assert report[:-1] == (
            doc_id,
            *(counts[kind] for kind in kinds),
            sha256(",".join(expected_spans).encode()),
        )
        assert [
            span for span in report.spans.split(",") if span in expected_spans
        ] == expected_spans
        assert any(map(str.isdigit, text)) or not report.spans


def test_bpe_round_trip_and_token_counts(spark, folder, rows):
    tokenizer = TokenizerFile.read(queries.WORD_TOKENIZER).load()
    encoded = [
        (doc_id, text, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected_digests = [
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)),
            sha256(tokenizer.decode(ids, False).encode()),
        )
        for doc_id, _, ids in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, folder), expected_digests)
    expected_counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(queries.token_counts(spark, folder), expected_counts)


def test_token_file_round_trip(spark, folder, rows):
    tokenizer = TokenizerFile.read(queries.BYTE_TOKENIZER).load()
    encoded = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for _, text in rows
    ]
    offsets = itertools.accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], offset, len(ids), zlib.crc32(pack_token_ids(ids)))
        for row, offset, ids in zip(rows, offsets, encoded)
    ]
    assert_same_rows(queries.token_file_round_trip(spark, folder), expected)


def test_benchmark_overlaps_flags_only_contaminated_documents(spark, folder, rows):
    item_shingles = [
        by_hand.shingles(item)
        for item in pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    ]
    doc_shingles = ((doc_id, by_hand.shingles(text)) for doc_id, text in rows)
    expected = [
        (doc_id, any(2 * len(item & doc) > len(item) for item in item_shingles))
        for doc_id, doc in doc_shingles
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(
        queries.benchmark_overlaps(spark, folder).select("doc_id", "contaminated"),
        expected,
    )
