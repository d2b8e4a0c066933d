"""Five-stage pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage takes a SparkSession, the previous stage's output and the data directory, and fits any
model it needs on those input documents only. Every stage but the last returns exactly the
`documents` schema, so extra columns are dropped. No stage truncates text, regardless of length,
and empty input produces empty output at every stage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from feedlens.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from feedlens.llm.language import (
    LETTER_PATTERN,
    LanguageModel,
    fit_language_model,
    filter_by_language,
)
from feedlens.llm.mixing import mix
from feedlens.llm.near_duplicates import drop_near_duplicates
from feedlens.llm.pieces import PieceModel, encode_pieces
from feedlens.llm.pii import fit_on_corpus, redact
from feedlens.storage.scratch import (
    ScratchFolder,
    scratch_folder,
    scratch_scope,
    get_shared_folder,
)

logger = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop rows whose text is null, has no letters or has no clear language; impute null `lang`.

    If no `model` is given, one is fitted on the rows that have a `lang`. If there are none, as in
    a raw crawl, every row containing a letter is kept unchanged and a warning is logged.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = model or fit_language_model(docs)
    if model.languages:
        return filter_by_language(docs, model)
    logger.warning(
        "no document has a language to learn from, so none is rejected for its language"
    )
    return docs.where(col("text").rlike(LETTER_PATTERN))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, and deduplicate repeated IDs."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return redact(docs, fit_on_corpus(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to meet per-source targets. Each document keeps its ID and appears at most twice."""
    return mix(docs.select(*DOCUMENT_COLUMNS))


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's text into its best segmentations. Null text yields no pieces."""
    return encode_pieces(docs, PieceModel.load(), keep=("doc_id", "lang", "source"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet.

    Intermediate outputs contain PII, so they are deleted even if the run fails.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    folders = [
        ScratchFolder(get_shared_folder(spark), name) for name, _ in intermediate_stages
    ]
    try:
        for index, (_, stage) in enumerate(intermediate_stages):
            docs = _written(stage, docs, sf_dir, folders[index].location)
            if index:
                folders[index - 1].remove()
        return _written(last_stage, docs, sf_dir, scratch_folder(spark, "corpus"))
    finally:
        for folder in folders:
            folder.remove()


def _written(
    stage: Callable, docs: DataFrame, sf_dir: str, output_path: str
) -> DataFrame:
    with scratch_scope():
        result = stage(docs.sparkSession, docs, sf_dir)
        result.write.parquet(output_path)
    return docs.sparkSession.read.schema(result.schema).parquet(output_path)
