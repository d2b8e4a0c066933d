"""Tests that each pipeline stage consumes the previous stage's output and applies its changes."""

from collections import Counter
from pathlib import Path

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from feedlens.llm.corpus import DOCUMENT_COLUMNS, resolve_tokenizer_path
from feedlens.storage.files import mounted_path
from feedlens.storage.scratch import materialize, get_shared_folder
from tests.comparing import collect_column, collect_rows
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
)


def test_all_stages_with_duplicates_pii_and_edge_cases(spark):
    languages = enumerate([*SYLLABLES] * 20)
    clean_rows = [
        (n, generate_text(n + 10, 150, lang), lang, f"s{n % 4}")
        for n, lang in languages
    ]
    # The email address is fictitious.
    pii_row = (102, f"{generate_text(102, 80)} jo@example.com", None, "s0")
    duplicate_rows = [
        (100, *clean_rows[0][1:]),
        (101, edited(clean_rows[1][1], 0, 1), *clean_rows[1][2:]),
    ]
    docs_df = documents(
        spark, [*clean_rows, *duplicate_rows, pii_row, *make_edge_case_rows()]
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        stage_outputs.append(collect_rows(docs_df))
    assert all(tuple(rows[0]) == DOCUMENT_COLUMNS for rows in stage_outputs[:-1])
    identified, deduplicated, redacted, mixed, encoded = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )

    assert identified.keys() >= {*range(60), 100, 101, 102, 999, None}
    assert identified.keys().isdisjoint({1000, 1001, 1002, 1003, 1005})
    assert identified - deduplicated == Counter([100, 101, 999])
    assert redacted == deduplicated
    original_texts, redacted_texts = (
        {row["doc_id"]: row["text"] for row in rows} for rows in stage_outputs[1:3]
    )
    assert redacted_texts == original_texts | {102: f"{generate_text(102, 80)} [EMAIL]"}
    assert all(
        row["n_chars"] == len(row["text"]) and row["lang"] for row in stage_outputs[2]
    )
    assert mixed.keys() <= redacted.keys() and max(mixed.values()) == 2
    assert encoded == mixed
    processor = SentencePieceProcessor(resolve_tokenizer_path("piece_bpe_32k.model"))
    assert all(
        processor.decode(row["ids"]) == redacted_texts[row["doc_id"]]
        for row in stage_outputs[-1]
    )


def test_retains_unlabelled_corpus_and_cleans_up_intermediate_output(
    spark, tmp_path, caplog
):
    rows = [
        *((n, generate_text(n, 60), None, "crawl") for n in range(12)),
        (12, "12 345"),
        (13, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    scratch_dir = Path(mounted_path(get_shared_folder(spark)))
    existing_paths = set(scratch_dir.glob("*"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert set(collect_column(encoded_df, "doc_id")) == set(range(12))
    assert "no document has a language" in caplog.text
    new_folder_names = [
        folder.name for folder in set(scratch_dir.glob("*")) - existing_paths
    ]
    assert new_folder_names == [Path(encoded_df.inputFiles()[0]).parent.name]


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
