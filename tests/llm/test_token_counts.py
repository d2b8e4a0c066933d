"""Prefix token counts must match the result of encoding each prefix with sentencepiece."""

from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from feedlens.llm import prefix_bpe
from feedlens.llm.corpus import resolve_tokenizer_path
from feedlens.llm.pieces import SPACE_MARK
from feedlens.llm.prefix_bpe import PrefixCounter
from feedlens.llm.token_counts import (
    budget_report,
    max_prefix_length,
    count_prefix_tokens,
    run_token_counts,
    tokens_in_prefix,
    truncate,
)
from feedlens.settings import SettingsError
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.llm.test_pieces import build_unigram_model_proto

# Protobuf field numbers of two flags in the model's normalizer spec.
ADD_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACES = 3, 4

FRAGMENTS = (
    " ",
    "   ",
    SPACE_MARK,
    "\n",
    "a",
    "e",
    "th",
    "ing",
    "tion",
    "A",
    "=",
    "-",
    "*",
    ".",
    "7",
    "é",
    "ст",
    "東",
    "🙂",
    "\x00",
    "\N{REPLACEMENT CHARACTER}",
    "<s>",
    "<0x41>",
)


@pytest.fixture(scope="module")
def counter() -> PrefixCounter:
    return PrefixCounter.load()


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(resolve_tokenizer_path("piece_bpe_32k.model"))


def reference_prefix_counts(
    processor: SentencePieceProcessor, text: str | None
) -> list[int]:
    text = text or ""
    return [len(processor.encode(text[:end])) for end in range(len(text) + 1)]


@pytest.mark.parametrize(
    "few_words", [0, 3, 10**6], ids=["in step", "both ways", "alone"]
)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text())
)
def test_prefix_counts_match_reference_for_arbitrary_text(
    counter, library, few_words, texts
):
    with patch.object(prefix_bpe, "WORDS_WORTH_ARRAYS", few_words):
        prefix_counts = (
            counter.tables(pa.array(texts, pa.string())).to_lists().to_pylist()
        )
    assert prefix_counts == [reference_prefix_counts(library, text) for text in texts]


def test_prefix_counts_for_all_pieces_and_repeated_characters(counter, library):
    pieces = library.id_to_piece(list(range(library.get_piece_size())))
    char_runs = [f"{character * 70}x" for character in " =-*._#aA"]
    texts = [
        *pieces,
        *map("".join, zip(pieces, pieces[7:])),
        *char_runs,
        *EDGE_CASE_TEXTS,
    ]
    prefix_counts = counter.tables(pa.array(texts)).to_lists().to_pylist()
    assert prefix_counts == [reference_prefix_counts(library, text) for text in texts]


@pytest.mark.parametrize("letters", ["a", "=", "acgt", "стоя"])
def test_prefix_counts_for_text_with_very_long_word(counter, library, letters):
    rng = Random(0)
    text = f"{generate_text(1, 300)} {''.join(rng.choices(letters, k=100_000))} {generate_text(2, 300)}"
    prefix_counts = counter.tables(pa.array([text])).values
    for end in (*rng.sample(range(len(text)), 5), len(text)):
        assert prefix_counts[end] == len(library.encode(text[:end]))


def test_token_counts_match_reference_on_sample_data(spark, sample_dir, library):
    expected = {}
    for row in read_table_rows(sample_dir, "documents"):
        num_tokens = len(library.encode(row["text"]))
        expected[row["doc_id"]] = (
            len(row["text"].encode()),
            num_tokens,
            num_tokens > 4096,
        )
    assert {
        row[0]: row[1:] for row in run_token_counts(spark, sample_dir).collect()
    } == expected
    assert {over_limit for _, _, over_limit in expected.values()} == {False, True}


def test_count_prefix_tokens_handles_edge_case_rows(spark, counter, library):
    docs_df = documents(spark, make_edge_case_rows()).withColumn(
        "prefix_tokens", lit("extra")
    )
    rows = collect_rows(count_prefix_tokens(docs_df, counter, keep=docs_df.columns))
    assert [row["doc_id"] for row in rows] == [row[0] for row in make_edge_case_rows()]
    for row in rows:
        text = row["text"] or ""
        prefix_counts = row["prefix_tokens"]
        assert len(prefix_counts) == len(text) + 1 and row["dotted.name"] == "extra"
        for end in (0, len(text) // 3, len(text)):
            assert prefix_counts[end] == len(library.encode(text[:end]))
    assert not count_prefix_tokens(documents(spark, []), counter).count()


@pytest.fixture(scope="module")
def stored(spark, counter, tmp_path_factory):
    table_path = str(tmp_path_factory.mktemp("counts") / "table")
    texts = [*EDGE_CASE_TEXTS, generate_text(4, 30), "international understanding"]
    count_prefix_tokens(documents(spark, enumerate(texts)), counter).write.parquet(
        table_path
    )
    return texts, spark.read.parquet(table_path)


def longest_prefix_within_budget(
    processor: SentencePieceProcessor, text: str | None, budget: int
) -> tuple:
    return max(
        pair
        for pair in enumerate(reference_prefix_counts(processor, text))
        if pair[1] <= budget
    )


@pytest.mark.parametrize("budget", [0, 1, 5, 1000])
def test_truncate_keeps_longest_prefix_within_budget(stored, library, budget):
    texts, counts_df = stored
    for text, row in zip(
        texts, collect_rows(truncate(counts_df, budget).orderBy("doc_id")), strict=True
    ):
        end, num_tokens = longest_prefix_within_budget(library, text, budget)
        assert (row["text"], row["n_tokens"]) == (text and text[:end], num_tokens)
        assert row["truncated"] == (row["text"] != text)
        assert row["prefix_tokens"] == reference_prefix_counts(library, row["text"])


def test_longer_prefix_can_have_fewer_tokens(stored):
    columns = [tokens_in_prefix(n) for n in (-1, 10, 13, 99)] + [
        max_prefix_length(n) for n in (-1, 1)
    ]
    row = stored[1].where("text like 'international%'").select(*columns).first()
    assert tuple(row) == (0, 2, 1, 2, None, 13)


def test_budget_report_aggregates_per_distinct_budget(stored, library):
    texts, counts_df = stored
    totals = [reference_prefix_counts(library, text)[-1] for text in texts]
    assert sorted(map(tuple, budget_report(counts_df, [8, 2, 8]).collect())) == [
        (
            budget,
            len(texts),
            sum(total > budget for total in totals),
            sum(totals),
            sum(
                longest_prefix_within_budget(library, text, budget)[1] for text in texts
            ),
        )
        for budget in (2, 8)
    ]
    assert not budget_report(counts_df.limit(0), [8]).count()


def with_normalizer_flag(
    processor: SentencePieceProcessor, field_number: int, value: bool
) -> bytes:
    """Return the serialized model with a normalizer flag appended; protobuf uses the last value."""
    return processor.serialized_model_proto() + bytes(
        [3 << 3 | 2, 2, field_number << 3, value]
    )


def test_supports_model_without_dummy_prefix(library):
    model_proto = with_normalizer_flag(library, ADD_DUMMY_PREFIX, False)
    texts = [*EDGE_CASE_TEXTS, generate_text(5, 20), "  two", ""]
    prefix_counts = (
        PrefixCounter(model_proto).tables(pa.array(texts)).to_lists().to_pylist()
    )
    no_prefix_processor = SentencePieceProcessor(model_proto=model_proto)
    assert prefix_counts == [
        reference_prefix_counts(no_prefix_processor, text) for text in texts
    ]
    assert prefix_counts != [reference_prefix_counts(library, text) for text in texts]


def test_rejects_unigram_and_normalizing_models(library):
    with pytest.raises(SettingsError, match="normalise"):
        PrefixCounter(with_normalizer_flag(library, REMOVE_EXTRA_WHITESPACES, True))
    with pytest.raises(SettingsError, match="BPE"):
        PrefixCounter(build_unigram_model_proto())
