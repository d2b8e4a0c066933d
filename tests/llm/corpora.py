"""Small test corpora. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedlens.llm.corpus import WORD_PATTERN
from feedlens.operators.tasks import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMN_NAMES = (
    "size",
    "row",
    "rows",
    "copies",
    "score",
    "kept",
    "range",
    "words",
    "version",
    "spans",
    "ids",
    "quality",
    "features",
    "count",
    "_rows",
    "_1",
    "dotted.name",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "a",
    "12 345 !?",
    "two  spaces\n\nand a\N{NO-BREAK SPACE} hard one \N{LINE SEPARATOR} à é ",
    "ÉTÉ Straße İi 東京 🙂🙂 \x00\x1c \N{LOWER ONE EIGHTH BLOCK}",
    "it's <|endoftext|> <s> </s>, isn't it?",
    "same same same same same same\nline\nline\n \n \nline",
)
SYLLABLES = {
    "en": ("the", "ing", "th", "wh", "and", "ly", "of", "sh"),
    "de": ("sch", "ung", "ei", "der", "ü", "keit", "zu", "ch"),
    "ru": ("ост", "ни", "ко", "ра", "ть", "по", "ль", "же"),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate text from random words of one to four syllables in the given language."""
    rng, syllables = Random(seed), SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(("other", f"own{seed}"))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(WORD_PATTERN, text or "")


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from null-padded rows, adding columns that collide with operator internals."""
    names = [field.split()[0] for field in schema.split(", ")]
    df = create_local_df(spark, [dict(zip(names, row)) for row in rows], schema)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES if name not in names}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a `table` with the document schema: doc_id, text, lang, source and n_chars."""
    return table(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Build rows with edge-case texts, a very long text, a very long word, a null id and a duplicate."""
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), "x" * 20_000]
    duplicate = (first_id - 1, generate_text(2, 70), "en", "odd")
    return [
        *enumerate(texts, first_id),
        (None, generate_text(3, 70), "en", "odd"),
        duplicate,
        duplicate,
    ]


def read_table_rows(folder: str, name: str) -> list[dict]:
    """Read all rows of a Parquet table in a data folder."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def brute_force_components(
    sets: dict[int, set], threshold_percent: int
) -> dict[int, int]:
    """Map each id to the minimum id in its connected component, using all-pairs Jaccard similarity."""
    components = {key: key for key in sets}
    for (id_a, set_a), (id_b, set_b) in combinations(sets.items(), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= threshold_percent * (
            len(set_a) + len(set_b) - overlap
        ):
            low, high = sorted((components[id_a], components[id_b]))
            if low != high:
                components = {
                    key: low if label == high else label
                    for key, label in components.items()
                }
    return components


def extract_letter_runs(text: str | None) -> list[str]:
    """Extract runs of ASCII and Latin-1 letters, lowercasing only A-Z."""
    return re.findall("[a-z\xc0-\xff]+", (text or "").encode().lower().decode())


def brute_force_variants(counts: dict[str, int]) -> list[tuple]:
    """Compute (word, form, root, n, n_near, form_n) by trying every single-character deletion."""
    neighbors = {word: set() for word in counts}
    deletion_index = defaultdict(list)
    for word in counts:
        for position in range(len(word)):
            shortened = word[:position] + word[position + 1 :]
            bucket = deletion_index[position, hash(shortened)]
            for other in [*bucket, *neighbors.keys() & {shortened}]:
                neighbors[word].add(other)
                neighbors[other].add(word)
            bucket.append(word)
    top_neighbor = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w), default=word)
        for word in counts
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )
