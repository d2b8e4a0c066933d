"""Token files must round-trip the reference tokenizer's IDs in order and detect corruption."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from feedlens.llm import tokenizing
from feedlens.llm.corpus import resolve_tokenizer_path
from feedlens.llm.range_coder import BLOCK_IDS, LANE_IDS, decode_block, encode_block
from feedlens.llm.shards import DatasetError
from feedlens.llm.token_files import read_tokens, run_token_files, write_tokens
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

FRAGMENTS = [*" \n\t.,!'sa7éß×Ж東\x1c\x85\xa0 　", "  ", "'ll", "word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(vocabulary) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def caching(library) -> tokenizing.CachingTokenizer:
    return tokenizing.CachingTokenizer(library.to_str())


def reference_token_ids(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_caching_tokenizer_matches_reference(library, caching, texts):
    encoded = caching.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert encoded == [reference_token_ids(library, text) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_each_tokenizer_matches_reference_after_cache_reset(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_BYTES", 0)
    library = Tokenizer.from_file(resolve_tokenizer_path(name))
    caching_tokenizer = tokenizing.CachingTokenizer(library.to_str())
    for _ in range(2):
        encoded = (
            caching_tokenizer.encode(pa.array(EDGE_CASE_TEXTS)).to_lists().to_pylist()
        )
        assert encoded == [
            reference_token_ids(library, text) for text in EDGE_CASE_TEXTS
        ]


def test_cache_slot_collisions_do_not_change_token_ids(library, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_SLOTS", 16)
    caching_tokenizer = tokenizing.CachingTokenizer(library.to_str())
    for text in (generate_text(0, 300), generate_text(1, 300), generate_text(0, 300)):
        assert caching_tokenizer.encode(
            pa.array([text])
        ).values.tolist() == reference_token_ids(library, text)


@pytest.mark.parametrize("size", [1, 300, 1 << 18])
def test_blocks_of_any_length_decode_independently(size):
    rng = np.random.default_rng(size)
    sparse_ids = rng.integers(size, size=BLOCK_IDS) * (rng.random(BLOCK_IDS) < 1e-5)
    blocks = [rng.integers(size, size=300_000), np.full(5000, size - 1), sparse_ids]
    lengths = [1, 2, LANE_IDS, LANE_IDS + 1, *rng.integers(1, 50_000, size=8)]
    for ids in [*blocks, *(rng.zipf(1.3, length) % size for length in lengths)]:
        assert np.array_equal(
            decode_block(encode_block(ids, size), len(ids), size), ids
        )
    with pytest.raises(ValueError, match="vocabulary"):
        encode_block(np.array([size]), size)


def test_each_context_order_compresses_its_matching_pattern():
    rng = np.random.default_rng(0)
    alphabet = rng.integers(50_000, size=4)
    blocks = [
        rng.integers(50_000, size=BLOCK_IDS),
        rng.choice(alphabet, BLOCK_IDS),
        (
            rng.choice(rng.integers(50_000, size=64), (BLOCK_IDS // 2, 1)) + [0, 1]
        ).ravel(),
        np.resize(
            alphabet[[0, 0, 1, 0, 2, 0, 3, 1, 1, 2, 1, 3, 2, 2, 3, 3]], BLOCK_IDS
        ),
    ]
    noise, order_0, order_1, order_2 = (
        8 * len(encode_block(b, 50_257)) / len(b) for b in blocks
    )
    assert noise < 16.5 and order_0 < 3 and order_1 < 5.5 and order_2 < 0.7


def test_sample_data_round_trips_as_contiguous_stream(spark, sample_dir, library):
    expected, offset = [], 0
    for doc in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*reference_token_ids(library, doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(run_token_files(spark, sample_dir).collect()) == expected


def test_edge_case_rows_round_trip_across_files_and_corruption_is_detected(
    spark, tmp_path, vocabulary, library
):
    rows = [
        *make_edge_case_rows(),
        *((n * 7919 % 401 - 200, generate_text(n, 90)) for n in range(400)),
    ]
    manifest_df = write_tokens(
        documents(spark, rows), tmp_path, vocabulary, 50_256, 200_000, 30_000
    )
    assert manifest_df.count() > 1
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    actual_rows = collect_rows(read_tokens(spark, tmp_path))
    offset = 0
    for actual, (doc_id, text, *_) in zip(
        sorted(actual_rows, key=lambda r: r["start"]), rows, strict=True
    ):
        assert (actual["doc_id"], actual["start"]) == (doc_id, offset)
        assert np.frombuffer(actual["ids"], "<u4").tolist() == [
            *reference_token_ids(library, text),
            50_256,
        ]
        offset += actual["n_tokens"]

    with pytest.raises(DatasetError, match="already holds"):
        write_tokens(documents(spark, rows), tmp_path, vocabulary)
    # Flip one bit to simulate corruption.
    token_file = Path(tmp_path, manifest_df.first()["name"])
    content = bytearray(token_file.read_bytes())
    content[100] ^= 1
    token_file.write_bytes(content)
    with pytest.raises(PythonException, match="wrong checksum"):
        read_tokens(spark, tmp_path).collect()


def test_incomplete_dataset_raises_and_empty_table_round_trips(
    spark, tmp_path, vocabulary
):
    with pytest.raises(DatasetError, match="no finished dataset"):
        read_tokens(spark, tmp_path)
    assert write_tokens(documents(spark, []), tmp_path, vocabulary).isEmpty()
    assert read_tokens(spark, tmp_path).isEmpty()
