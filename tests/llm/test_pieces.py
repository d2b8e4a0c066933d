"""Tests n-best segmentation against exhaustive search and SentencePiece's unigram encoder."""

import struct
from collections.abc import Iterator

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from feedlens.llm.corpus import resolve_tokenizer_path
from feedlens.llm.pieces import (
    SCORE_SCALE,
    SPACE_MARK,
    PieceModel,
    decode_pieces,
    encode_pieces,
    run_piece_encoding,
)
from tests.comparing import collect_column, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, read_table_rows, table

# Synthetic unigram vocabulary; an underscore stands for SPACE_MARK.
UNIGRAM_SCORES = dict(_=-2.1, a=-2.33, b=-2.71, ab=-3.9, _a=-3.17, ba=-4.6, _aba=-7.3)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(resolve_tokenizer_path("piece_bpe_32k.model"))


def build_unigram_model_proto() -> bytes:
    """Return a serialized model protobuf containing the unknown piece and UNIGRAM_SCORES."""

    def serialize_piece(name: str, score: float, piece_type: int) -> bytes:
        text = name.replace("_", SPACE_MARK).encode()
        body = struct.pack(
            f"<BB{len(text)}sBfBB", 0x0A, len(text), text, 0x15, score, 0x18, piece_type
        )
        return bytes([0x0A, len(body)]) + body

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*piece, 1) for piece in UNIGRAM_SCORES.items()
    )


def enumerate_segmentations(
    normalized_text: str, processor: SentencePieceProcessor
) -> Iterator[list[int]]:
    if not normalized_text:
        yield []
    for end in range(1, len(normalized_text) + 1):
        ids = [processor.piece_to_id(normalized_text[:end])]
        if ids == [processor.unk_id()] and end == 1:
            ids = [
                processor.piece_to_id(f"<0x{byte:02X}>")
                for byte in normalized_text[0].encode()
            ]
        if ids != [processor.unk_id()]:
            yield from (
                ids + suffix_ids
                for suffix_ids in enumerate_segmentations(
                    normalized_text[end:], processor
                )
            )


def get_n_best_segmentations(
    model: PieceModel, texts: list[str], n_best: int
) -> list[tuple[list, list]]:
    ids, alternatives, scores = model.encode(pa.array(texts, pa.string()), n_best)
    paths = [
        [best, *others]
        for best, others in zip(ids.to_pylist(), alternatives.to_pylist())
    ]
    return list(zip(paths, scores))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("the a.é\n𓀀", min_size=1, max_size=11), min_size=1),
    st.integers(1, 9),
)
def test_n_best_segmentations_match_exhaustive_search(model, library, texts, n_best):
    for text, (paths, scores) in zip(
        texts, get_n_best_segmentations(model, texts, n_best)
    ):
        all_paths = list(enumerate_segmentations(library.normalize(text), library))
        ranked_scores = sorted(
            (model.scores[ids].sum() / SCORE_SCALE for ids in all_paths), reverse=True
        )
        assert (
            scores
            == ranked_scores[:n_best]
            == [model.scores[ids].sum() / SCORE_SCALE for ids in paths]
        )
        assert all(ids in all_paths and paths.count(ids) == 1 for ids in paths)


def test_unigram_ranking_matches_sentencepiece():
    model_proto = build_unigram_model_proto()
    texts = ["abab ba", "  baba   a ", "aba?b"]
    processor = SentencePieceProcessor(model_proto=model_proto)
    for text, (paths, _) in zip(
        texts, get_n_best_segmentations(PieceModel(model_proto), texts, 3)
    ):
        assert [*map(sorted, paths)] == [
            *map(sorted, processor.nbest_encode_as_ids(text, 3))
        ]
        assert paths[0] == processor.encode(text)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(), min_size=1))
def test_every_segmentation_round_trips(model, texts):
    for text, (paths, _) in zip(texts, get_n_best_segmentations(model, texts, 3)):
        assert set(model.decode(pa.array(paths, pa.list_(pa.int32()))).to_pylist()) == {
            text
        }


def test_sample_data_round_trips_with_sentencepiece_in_both_directions(
    spark, sample_dir, model, library
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")
    }
    rows = collect_rows(run_piece_encoding(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert row["round_trip"] and row["n_pieces"] == len(row["ids"])
        decoded = set(map(library.decode, [row["ids"], *row["alternatives"]]))
        assert decoded == {texts[row["doc_id"]]}
    bpe_ids = pa.array(library.encode(list(texts.values())))
    assert model.decode(bpe_ids).to_pylist() == list(texts.values())


def test_edge_case_rows_round_trip(spark, model):
    encoded_df = encode_pieces(
        documents(spark, make_edge_case_rows()), model, keep=["doc_id", "ids"]
    )
    decoded_df = decode_pieces(encoded_df, model, ["doc_id", "round_trip"])
    assert decoded_df.collect() == [
        (row[0], True, row[1] or "") for row in make_edge_case_rows()
    ]


def test_decodes_null_control_and_invalid_ids(spark, model, library):
    word_ids = library.encode("word")
    utf8_lead_byte_id = library.piece_to_id("<0xC3>")
    sequences = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, utf8_lead_byte_id],
        [*word_ids, None, -1, 10**6],
    ]
    encoded_df = table(spark, enumerate(sequences), "doc_id long, ids array<int>")
    expected = [
        None,
        "",
        "word",
        "word\N{REPLACEMENT CHARACTER}",
        library.decode([*word_ids, 0, 0, 0]),
    ]
    assert collect_column(decode_pieces(encoded_df, model), "text") == expected


def test_empty_input(spark, model):
    assert decode_pieces(encode_pieces(documents(spark, []), model), model).isEmpty()
