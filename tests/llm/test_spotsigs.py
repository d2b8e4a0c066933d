"""Tests SpotSigs fingerprints, Jaccard similarity and clusters against a word-tuple reference."""

import re
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit

from feedlens.llm.spotsigs import SpotSigs, fingerprints, matching_classes
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
)

FRAGMENTS = ["the", "The", "of,", "cat", "dog!", "é", "7", "-", "\n"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map(" ".join)


def reference_spot_signatures(text: str | None, spotsigs: SpotSigs) -> set[tuple]:
    words = []
    for line in (text or "").encode().lower().decode().split("\n"):
        line_words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", line)
        words += (
            [None, *line_words, None]
            if set(line_words) & set(spotsigs.anchors)
            else line_words
        )
    content_words = [word for word in words if word and word not in spotsigs.anchors]
    signatures, offset = set(), 0
    for is_anchor, group in groupby(
        words, lambda word: word and word in spotsigs.anchors
    ):
        word_run = list(filter(None, group))
        for word in word_run:
            offset += not is_anchor
            if is_anchor or len(word_run) >= min(spotsigs.gap, len(content_words) / 2):
                next_words = content_words[
                    offset : offset + spotsigs.chain * spotsigs.distance
                ]
                signatures.add(
                    (word, *next_words[spotsigs.distance - 1 :: spotsigs.distance])
                )
    return signatures


def likeness(left: set, right: set, threshold_percent: int) -> float:
    intersection_size = len(left & right)
    union_size = len(left | right)
    return (
        intersection_size
        / union_size
        * (100 * intersection_size >= threshold_percent * union_size)
        if union_size
        else 1
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(TEXTS, TEXTS), min_size=1),
    st.builds(
        SpotSigs,
        chain=st.integers(1, 3),
        distance=st.integers(1, 2),
        percent=st.integers(1, 100),
        gap=st.integers(1, 16),
    ),
)
def test_pruning_does_not_change_similarity(pairs, spotsigs):
    actual = spotsigs.likeness(*(spotsigs.sets(pa.array(side)) for side in zip(*pairs)))
    expected = [
        likeness(
            reference_spot_signatures(a, spotsigs),
            reference_spot_signatures(b, spotsigs),
            spotsigs.percent,
        )
        for a, b in pairs
    ]
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    "length, place", [(100, 0), (100, 20), (100, 50), (100, 100), (8, 4)]
)
def test_inserting_one_anchor_word_preserves_existing_signatures(length, place):
    words = [f"item{i}" for i in range(length)]
    texts = " ".join(words), " ".join([*words[:place], "the", *words[place:]])
    without_anchor, with_anchor = (
        set(SpotSigs().sets(pa.array([text])).values) for text in texts
    )
    assert len(without_anchor) == length and without_anchor < with_anchor


def test_list_signatures_still_match_when_half_is_replaced_by_prose():
    spotsigs = SpotSigs()
    words = [f"item{i}" for i in range(100)]
    texts = "\n".join(words), "\n".join([*words[:50], generate_text(0, 80)])
    original_signatures, modified_signatures = (
        set(spotsigs.sets(pa.array([text])).values) for text in texts
    )
    assert len(original_signatures & modified_signatures) == 50 - spotsigs.chain


def test_edge_case_fingerprints_ignore_navigation_menus_but_not_appended_text(spark):
    spotsigs = SpotSigs(percent=5)
    docs_df = documents(spark, make_edge_case_rows()).withColumns(
        {
            "framed": concat(lit("Home | News | Login\n"), "text"),
            "longer": concat("text", lit(" and one more clause")),
        }
    )
    rows = collect_rows(
        fingerprints(docs_df, spotsigs, ["text", "longer"], versus=["framed", "longer"])
    )
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        signatures = reference_spot_signatures(row["text"], spotsigs)
        assert len(row["fingerprint"]) == 8 * row["n_signatures"] == 8 * len(signatures)
        assert row["near_longer"] == likeness(
            signatures, reference_spot_signatures(row["longer"], spotsigs), 5
        )
        if " the " in (row["text"] or ""):
            assert (
                row["framed_fingerprint"]
                == row["fingerprint"]
                != row["longer_fingerprint"]
            )


def test_partitioned_index_matches_brute_force_clusters(spark):
    spotsigs = SpotSigs(percent=60)
    originals = [generate_text(seed, 100 + 40 * seed) for seed in range(12)]
    texts = [edited(text, seed, 6 * seed) for text in originals for seed in range(5)]
    texts += [
        text[: len(text) * tenths // 10] for text in originals for tenths in (3, 5, 7)
    ]
    texts_by_id = dict(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]))
    expected = brute_force_components(
        {
            n: reference_spot_signatures(text, spotsigs)
            for n, text in texts_by_id.items()
        },
        spotsigs.percent,
    )
    clusters_df = matching_classes(documents(spark, texts_by_id.items()), spotsigs)
    assert dict(clusters_df.select("doc_id", "component_id").collect()) == expected


@pytest.mark.parametrize("operator", [fingerprints, matching_classes])
def test_empty_input(spark, operator):
    assert operator(documents(spark, [])).isEmpty()
