import json
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from equipoise.llm.arrays import flatten_bytes
from equipoise.llm.bpe import BytePairCodec, decode_documents, encode_documents
from equipoise.llm.elias_fano import EliasFano
from equipoise.llm.hash_table import HashTable
from equipoise.llm.pair_index import MergeTable, PairIndex
from equipoise.llm.pieces import IdCache, Pieces, TokenizerFile
from equipoise.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from equipoise.llm.token_counts import count_tokens, build_piece_length_table
from equipoise.llm.token_files import read_token_files, write_token_files
from equipoise.llm.token_shards import ShardReader
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *"aaaa A'.,;!?1 \n\t\x1c\x85  　̸́<Σİßà😀",
    "'s",
    "'ll",
    "<|endoftext|>",
    "</w>",
    "the",
]
texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
    | st.text(),
    min_size=1,
    max_size=4,
)

get_tokenizer_file = cache(TokenizerFile.read)
get_reference_tokenizer = cache(lambda name: get_tokenizer_file(name).load())
get_codec = cache(lambda name: BytePairCodec(get_tokenizer_file(name)))


def encode_with_reference(name: str, text: str | None) -> list[int]:
    return (
        get_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def rows() -> list[tuple]:
    rng = random.Random(0)
    regular_rows = [
        (doc_id, generate_text(rng, rng.randint(1, 200)))
        for doc_id in rng.sample(range(-50, 5000), 60)
    ]
    return [
        *regular_rows,
        *EDGE_CASE_ROWS,
        (7000, generate_text(rng, 40_000)),
        (7001, "ha" * 20_000 + "a" * 10_001),
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@given(texts)
@example(["a   b", "a  <|endoftext|>  b", "<|ENDOFTEXT|>", ""])
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    ids, offsets = get_codec(name).encode(pa.array(texts))
    expected = [encode_with_reference(name, text) for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected
    assert get_codec(name).decode(ids, offsets).to_pylist() == get_reference_tokenizer(
        name
    ).decode_batch(expected, False)


def test_overlapping_pairs_merge_left_to_right_within_word_boundaries():
    vocabulary = {"a": 0, "b": 1, "aa": 2, "ab": 3, "aaaa": 4}
    merges = MergeTable(vocabulary, [("a", "a"), ("a", "b"), ("aa", "aa")])
    tokens, offsets = PairIndex(
        np.array([0, 0, 0, 0, 0, 1, 0, 0, 0, 1]), np.array([0, 6, 9, 10]), merges
    ).merge_all()
    assert (tokens.tolist(), offsets.tolist()) == ([4, 3, 2, 0, 1], [0, 2, 4, 5])
    with pytest.raises(ValueError, match="rank after"):
        MergeTable(vocabulary, [("aa", "aa"), ("a", "a")])


def test_encode_documents_matches_reference_tokenizer(spark):
    encoded_df = encode_documents(
        make_documents_df(spark, rows()),
        get_tokenizer_file(WORD_TOKENIZER),
        decoded=True,
    )
    expected = [
        (doc_id, encode_with_reference(WORD_TOKENIZER, text)) for doc_id, text in rows()
    ]
    decode = get_reference_tokenizer(WORD_TOKENIZER).decode
    assert_same_rows(
        encoded_df,
        [(doc_id, len(ids), ids, decode(ids, False)) for doc_id, ids in expected],
    )


@pytest.mark.parametrize("packed", [False, True])
def test_byte_level_encoding_round_trips(spark, packed):
    tokenizer_file = get_tokenizer_file(BYTE_TOKENIZER)
    decoded_df = decode_documents(
        encode_documents(
            make_documents_df(spark, EDGE_CASE_ROWS), tokenizer_file, packed
        ),
        tokenizer_file,
    )
    assert_same_rows(
        decoded_df, [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    )


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    partial_char_id = encode_with_reference(BYTE_TOKENIZER, "😀")[0]
    ids_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -5, 99_999, 65]), (3, [partial_char_id])],
        "doc_id int, ids array<int>",
    )
    assert_same_rows(
        decode_documents(ids_df, get_tokenizer_file(BYTE_TOKENIZER)),
        [(1, ""), (2, "ab"), (3, "�")],
    )


def test_non_splittable_tokenizer_encodes_whole_texts(tmp_path):
    config = json.loads(get_tokenizer_file(BYTE_TOKENIZER).json)
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    tokenizer_file = TokenizerFile.read("spaced.json", str(tmp_path))
    assert (
        get_tokenizer_file(BYTE_TOKENIZER).can_be_cut
        and get_tokenizer_file(WORD_TOKENIZER).can_be_cut
        and not tokenizer_file.can_be_cut
    )
    assert (
        BytePairCodec(tokenizer_file).encode(pa.array(["one,\ntwo"]))[0].tolist()
        == tokenizer_file.load().encode("one,\ntwo").ids
    )
    with pytest.raises(ValueError, match="does not split into bytes"):
        BytePairCodec(TokenizerFile(json.dumps(config | {"pre_tokenizer": None})))


def test_cache_encodes_each_piece_once_until_full():
    cache_misses = []
    id_cache = IdCache(
        lambda texts: cache_misses.append(sorted(texts))
        or flatten_bytes(pa.array(texts, "string")),
        capacity=2,
    )
    for text in (" a bb a", " bb", " a ccc", " a"):
        ids, _ = id_cache.token_ids(
            Pieces(pa.array([text]), get_tokenizer_file(BYTE_TOKENIZER))
        )
        assert bytes(ids.tolist()) == text.encode()
    assert cache_misses == [[" a", " bb"], [], [" ccc"], [" a"]]


@given(
    st.dictionaries(
        st.integers(0, 63).map(lambda key: key << 58 | key % 3), st.integers(0, 127)
    )
)
def test_hash_table_handles_collisions(lengths):
    table = HashTable.empty(np.int8)
    for batch_slice in (slice(0, None, 2), slice(1, None, 2)):
        table.insert(
            np.array(list(lengths), np.uint64)[batch_slice],
            np.array(list(lengths.values()), np.int64)[batch_slice],
        )
    keys = [key << 58 | key % 3 for key in range(64)]
    assert table.lookup(np.array(keys, np.uint64)).tolist() == [
        lengths.get(key, -1) for key in keys
    ]


@pytest.mark.parametrize(
    ("name", "capacity"), [(WORD_TOKENIZER, 500), (BYTE_TOKENIZER, 2)]
)
def test_token_counts_match_reference_across_lookup_tiers(spark, name, capacity):
    docs_df = make_documents_df(spark, rows())
    table = build_piece_length_table(docs_df, get_tokenizer_file(name), capacity)
    assert 0 < table.size <= capacity
    counts = [
        (doc_id, len((text or "").encode()), len(encode_with_reference(name, text)))
        for doc_id, text in rows()
    ]
    assert_same_rows(
        count_tokens(docs_df, get_tokenizer_file(name), 3, table),
        [(*row, row[2] > 3) for row in counts],
    )


@given(
    st.lists(st.integers(0, 40) | st.integers(0, (1 << 64) - 1), max_size=600).map(
        sorted
    )
)
@example([(1 << 64) - 1])
@example([0] * 500 + [1 << 40] * 500)
def test_elias_fano_round_trips_all_values(values):
    deserialized = EliasFano.from_bytes(
        EliasFano.of(np.array(values, np.uint64)).to_bytes()
    )
    assert deserialized.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_encoded_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    assert (
        8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets) < np.log2(1000) + 2.5
    )


def test_token_files_store_all_documents_in_order(spark, tmp_path):
    output_dir = tmp_path / "with space"
    tokenizer_file = get_tokenizer_file(BYTE_TOKENIZER)
    manifest = write_token_files(
        make_documents_df(spark, rows()),
        str(output_dir),
        tokenizer_file,
        end_id=0,
        shard_tokens=2000,
    ).collect()
    # Use dummy bytes to simulate a partial shard left by a failed task attempt.
    (output_dir / "shard-00000000-000000-lost.bin").write_bytes(b"half a shard")
    stored_rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, [*encode_with_reference(BYTE_TOKENIZER, text), 0])
        for doc_id, text in rows()
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == [
        *sorted(row[0] for row in rows() if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(len(row.ids) for row in stored_rows)]
    )[:-1].tolist()

    shards = sorted(manifest, key=lambda shard: shard.file)
    raw_tokens = np.concatenate(
        [
            np.fromfile(output_dir / shard.file, "<u2", shard.n_tokens)
            for shard in shards
        ]
    )
    assert len(shards) > 4 and raw_tokens.tolist() == [
        token for row in stored_rows for token in row.ids
    ]
    with pa.OSFile(str(output_dir / shards[0].file)) as source:
        assert ShardReader(source)[1].tolist() == stored_rows[1].ids
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(b"half a shard"))
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []), str(output_dir), tokenizer_file, end_id=0
        )


def test_token_files_support_ids_wider_than_16_bits(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, [(1, "a")]),
        str(tmp_path),
        get_tokenizer_file(BYTE_TOKENIZER),
        end_id=70_000,
    )
    assert_same_rows(read_token_files(spark, str(tmp_path)), [(1, 0, 2, [64, 70_000])])
