"""Group spelling variants by mapping each rare word to a more frequent one at edit distance 1.

Two such words are identical outside any window that contains the edit. The vocabulary is therefore
partitioned into cells by word length, window (initially half the word) and the letters outside the
window. Oversized cells are bisected until they are small enough. Within a cell, a bit-sliced
position index counts each word's neighbours and finds the most frequent one. Word pairs are never
materialized, and each pair of neighbours is counted exactly once.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    explode,
    inline,
    left,
    lit,
    right,
    shiftright,
    struct,
    when,
    xxhash64,
)

from feedlens.llm.batches import (
    CHUNK_BYTES,
    RaggedArray,
    byte_lookup_table,
    iter_chunks,
    lengths_to_offsets,
)
from feedlens.llm.corpus import broadcast_if_small, repartition_if_small
from feedlens.llm.position_index import find_word_neighbours
from feedlens.llm.words import extract_lowercase_tokens
from feedlens.operators.chains import find_terminal_nodes
from feedlens.operators.tasks import BatchIterator, map_batches, choose_task_count
from feedlens.settings import SettingsError
from feedlens.storage.scratch import materialize, materialize_with_count

CELL_WORDS = 4096
WORD_COUNT_BUFFER_BYTES = 32 * 1024 * 1024
WORDS_PER_TASK = 250_000

IS_ASCII_LETTER = byte_lookup_table(string.ascii_letters.encode())
# UTF-8 lead byte of the code points U+00C0 to U+00FF.
LATIN_1_LEAD_BYTE = 0xC3


@dataclass(frozen=True)
class SpellingConfig:
    """Minimum word length and count, and the minimum frequency ratio of a form to its variant."""

    min_length: int = 5
    min_count: int = 3
    ratio: float = 2

    def __post_init__(self) -> None:
        if self.ratio <= 1:
            raise SettingsError(
                f"ratio must be above 1 for forms to end, not {self.ratio}"
            )


def find_spelling_variants(
    docs_df: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Count the words in all texts with `count_words`, then group them with `group_variants`.

    Null and empty texts contribute no words, long texts and words are not truncated, and duplicate
    rows are counted each time. Columns other than `text` are ignored. Empty input produces no rows.
    """
    return group_variants(count_words(docs_df, config), config)


def extract_letter_runs(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Extract lowercased runs of A-Z, a-z and U+00C0 to U+00FF using `extract_lowercase_tokens`."""
    text_bytes = RaggedArray.of_texts(texts)
    is_lead_byte = text_bytes.values == LATIN_1_LEAD_BYTE
    is_letter = IS_ASCII_LETTER.take(text_bytes.values) | is_lead_byte
    is_letter[1:] |= is_lead_byte[:-1]
    return extract_lowercase_tokens(text_bytes, is_letter)


def count_words(
    docs_df: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return `word` and its count `n` for letter runs that meet `min_length` and `min_count`."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_word = pa.Table.from_batches(partial_counts).group_by(
            "word", use_threads=False
        )
        return (
            by_word.aggregate([("n", "sum")]).rename_columns(["word", "n"]).to_batches()
        )

    def count_partition(batches: BatchIterator) -> BatchIterator:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for chunk in iter_chunks(batch, "text", CHUNK_BYTES):
                words, counts = (
                    extract_letter_runs(chunk["text"])[0]
                    .to_texts()
                    .value_counts()
                    .flatten()
                )
                chunk_counts = pa.record_batch(
                    {"word": words.cast(pa.string()), "n": counts}
                )
                is_long_enough = pc.utf8_length(words).to_numpy() >= config.min_length
                buffer.append(chunk_counts.filter(is_long_enough))
            if (
                sum(chunk_counts.nbytes for chunk_counts in buffer)
                >= WORD_COUNT_BUFFER_BYTES
            ):
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts_df = map_batches(
        repartition_if_small(docs_df.select("text")),
        count_partition,
        "word string, n long",
    )
    totals_df = partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    return totals_df.where(col("n") >= config.min_count)


def group_variants(
    counts: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return `word`, `form`, `root`, `n`, `n_near` and `form_n` for a table of `word` and `n`.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution.
    A word's form is its most frequent neighbour (ties broken by code point order), provided that
    neighbour is at least `ratio` times as frequent. Its root is the last word in its chain of
    forms, or the word itself if it has no form.

    Rows without a word or a positive count are dropped, and counts for the same word are summed.
    Other columns are ignored. Empty input produces no rows.
    """
    valid_df = counts.where((col("word") != "") & (col("n") > 0))
    words, size = materialize_with_count(
        valid_df.groupBy("word").agg(F.sum("n").alias("n"))
    )
    # Negate the count so that min picks the most frequent neighbour, breaking ties by code point.
    best_neighbour = F.min(
        when(col("n_near") > 0, struct((-col("form_n")).alias("rarity"), "form"))
    )
    meets_ratio = -col("best.rarity") >= config.ratio * col("n")
    forms_df = materialize(
        words.unionByName(
            _find_neighbours_by_cell(words, size), allowMissingColumns=True
        )
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.sum("n_near").alias("n_near"),
            best_neighbour.alias("best"),
        )
        .select(
            "word",
            when(meets_ratio, col("best.form")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(meets_ratio, -col("best.rarity")).alias("form_n"),
        )
    )
    roots_df = find_terminal_nodes(forms_df.select("word", "form").dropna()).selectExpr(
        "node as word", "end"
    )
    return forms_df.join(roots_df, "word", "left").select(
        "word", "form", coalesce("end", "word").alias("root"), "n", "n_near", "form_n"
    )


def assign_cells(words: DataFrame) -> DataFrame:
    """Assign words to cells, returning one row per word and cell.

    A cell covers edits to words of `length` within the `width` positions from `start`. Each word
    belongs to cells for its own length and for that length plus one. A cell either has at most
    CELL_WORDS words or has width 1, which limits it to one word per letter plus one shorter word.
    """
    length = explode(array(F.length("word"), F.length("word") + 1)).alias("length")
    full_width_df = words.select("word", "n", length).selectExpr(
        "*", "0 as start", "length as width"
    )
    members_df = _bisect_cells(full_width_df)
    finalized_dfs = []
    while True:
        keyed_df = members_df.withColumn("cell", xxhash64(*cell_key()))
        cell_sizes_df = keyed_df.where("width > 1").groupBy("cell").count()
        oversized_df, num_oversized = materialize_with_count(
            cell_sizes_df.where(col("count") > CELL_WORDS)
        )
        if not num_oversized:
            return reduce(DataFrame.unionByName, finalized_dfs, members_df)
        oversized_df = broadcast_if_small(oversized_df, num_oversized)
        finalized_dfs.append(
            keyed_df.join(oversized_df, "cell", "left_anti").drop("cell")
        )
        members_df = materialize(
            _bisect_cells(keyed_df.join(oversized_df, "cell", "left_semi"))
        )


def cell_key() -> list[Column]:
    """Return a cell's key columns: the edit window and the letters outside it (`frame`)."""
    suffix_length = col("length") - col("start") - col("width")
    frame = concat(left("word", "start"), right("word", suffix_length)).alias("frame")
    return [col("width"), col("start"), frame]


def _bisect_cells(members_df: DataFrame) -> DataFrame:
    start = col("start")
    width = col("width")
    half_width = shiftright("width", 1)
    left_half = struct(start, half_width.alias("width"))
    right_half = struct(
        (start + half_width).alias("start"), (width - half_width).alias("width")
    )
    halves_df = members_df.select(
        "word", "n", "length", inline(array(left_half, right_half))
    )
    return halves_df.where("width > 0")


def _find_neighbours_by_cell(words: DataFrame, size: int) -> DataFrame:
    is_long = (F.length("word") == col("length")).alias("is_long")
    members_df = assign_cells(words).select(*cell_key(), "word", "n", is_long)
    key = members_df.columns[:3]
    num_tasks = choose_task_count(
        words.sparkSession, size / WORDS_PER_TASK, worthwhile=size / CELL_WORDS
    )
    sorted_df = members_df.repartition(num_tasks, *key).sortWithinPartitions(
        *key, desc("n"), "word"
    )

    def compare_cells(batches: BatchIterator) -> BatchIterator:
        return (
            _compare_cell_members(*chunk)
            for chunk in _iter_complete_cells(batches, key)
        )

    return map_batches(
        sorted_df, compare_cells, "word string, n_near long, form string, form_n long"
    )


def _iter_complete_cells(
    batches: BatchIterator, key: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield sorted rows as batches of complete cells of one window width, with cell offsets."""

    def find_group_offsets(rows: pa.RecordBatch, column_names: list[str]) -> np.ndarray:
        key_changed = reduce(
            pc.or_,
            (pc.not_equal(rows[name][1:], rows[name][:-1]) for name in column_names),
        )
        return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(rows)]])

    def split_by_width(
        rows: pa.RecordBatch,
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for start, end in pairwise(
            find_group_offsets(rows, ["width"]).tolist() if len(rows) else ()
        ):
            yield rows[start:end], find_group_offsets(rows[start:end], key)

    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        last_cell_start = int(find_group_offsets(rows, key)[-2])
        yield from split_by_width(rows[:last_cell_start])
        carryover = [rows[last_cell_start:]]
    for rows in carryover:
        yield from split_by_width(rows)


def _compare_cell_members(
    members: pa.RecordBatch, cell_offsets: np.ndarray
) -> pa.RecordBatch:
    """Return each word's neighbour count and most frequent neighbour within its cell.

    Each cell is sorted by descending count, so the first neighbour is the most frequent.
    """
    words = members["word"]
    width = members["width"][0].as_py()
    word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
    code_points = np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), np.int32
    )
    positions = (
        word_offsets[:-1] + members["start"].to_numpy() + np.arange(width + 1)[:, None]
    )
    letters = np.where(
        positions < word_offsets[1:], code_points.take(positions, mode="clip"), -1
    )
    neighbours = find_word_neighbours(
        letters, np.asarray(members["is_long"]), cell_offsets
    )
    matched_indices = np.flatnonzero(neighbours.counts)
    best_neighbours = members.take(neighbours.firsts[matched_indices])
    columns = [
        words.take(matched_indices),
        neighbours.counts[matched_indices],
        best_neighbours["word"],
        best_neighbours["n"],
    ]
    return pa.record_batch(columns, names=["word", "n_near", "form", "form_n"])
