"""Test that prefix token counts match encoding each prefix separately with `tokenizers`."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models
from tokenizers.pre_tokenizers import ByteLevel

from feedlens.llm.corpus import resolve_tokenizer_path
from feedlens.llm.prefix_bytes import BytePrefixCounter
from feedlens.llm.token_counts import (
    load_counter,
    count_prefix_tokens,
    run_token_counts,
    truncate,
)
from feedlens.settings import SettingsError
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    read_table_rows,
)

VOCABULARY = "byte_bpe_50k.json"
FRAGMENTS = (
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "'",
    "'s",
    "'re",
    "'ll",
    "'v",
    "e",
    "l",
    "S",
    "the",
    "ing",
    "7",
    "2000",
    "²",
    ".",
    "--",
    "é",
    "東",
    "🙂",
    "\x00",
    "<|",
    "<|endoftext|>",
)


@pytest.fixture(scope="module")
def counter() -> BytePrefixCounter:
    return load_counter(resolve_tokenizer_path(VOCABULARY))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY))


def count_reference_tokens(tokenizer: Tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def assert_prefix_counts_match(
    counter: BytePrefixCounter, tokenizer: Tokenizer, texts: list
) -> None:
    actual = counter.tables(pa.array(texts, pa.string())).to_lists().to_pylist()
    non_null_texts = [text or "" for text in texts]
    assert actual == [
        [count_reference_tokens(tokenizer, t[:end]) for end in range(len(t) + 1)]
        for t in non_null_texts
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text())
)
def test_prefix_counts_match_for_arbitrary_text(counter, library, texts):
    assert_prefix_counts_match(counter, library, texts)


def test_prefix_counts_match_for_adjacent_tokens_and_repeated_characters(
    counter, library
):
    rng = Random(0)
    token_ids = range(library.get_vocab_size())
    texts = [library.decode(rng.choices(token_ids, k=3)) for _ in range(3000)]
    runs = [f"{character * 70}x" for character in " \n=-'0a"]
    assert_prefix_counts_match(counter, library, [*texts, *runs, *EDGE_CASE_TEXTS])


def test_applies_only_listed_merges_and_respects_partial_word_boundaries():
    merges = [
        ("b", "c"),
        ("a", "b"),
        ("ab", "c"),
        ("'", "r"),
        ("'r", "e"),
        ("Ġ", "Ġ"),
        ("Ġ", "a"),
    ]
    vocab = [*ByteLevel.alphabet(), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    texts = [
        "".join(Random(seed).choices([*"abc ", "'re"], k=20)) for seed in range(300)
    ]
    assert count_reference_tokens(tokenizer, "abc") == 2
    assert_prefix_counts_match(BytePrefixCounter(tokenizer.to_str()), tokenizer, texts)


def test_token_counts_match_for_sample_documents(spark, sample_dir, library):
    counts_df = run_token_counts(
        spark, sample_dir, tokenizer=resolve_tokenizer_path(VOCABULARY)
    )
    source_rows = read_table_rows(sample_dir, "documents")
    expected = {
        row["doc_id"]: count_reference_tokens(library, row["text"])
        for row in source_rows
    }
    assert dict(counts_df.select("doc_id", "n_tokens").collect()) == expected


def test_truncates_edge_case_rows_to_token_limit(spark, counter, library):
    rows = collect_rows(
        truncate(
            count_prefix_tokens(documents(spark, make_edge_case_rows()), counter), 5
        )
    )
    assert [row["doc_id"] for row in rows] == [row[0] for row in make_edge_case_rows()]
    assert all(
        row["n_tokens"] == count_reference_tokens(library, row["text"]) <= 5
        for row in rows
    )
    assert not count_prefix_tokens(documents(spark, []), counter).count()


def test_rejects_unsupported_tokenizers(library):
    with pytest.raises(SettingsError, match="byte-level"):
        load_counter(resolve_tokenizer_path("word_bpe_49k.json"))
    overlapping_tokenizer = Tokenizer.from_str(library.to_str())
    overlapping_tokenizer.add_special_tokens(["<|end"])
    with pytest.raises(SettingsError, match="added tokens"):
        BytePrefixCounter(overlapping_tokenizer.to_str())
