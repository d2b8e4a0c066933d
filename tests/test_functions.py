"""Property-based tests comparing column expressions with the Python standard library."""

import html
import json
import posixpath
from base64 import b64decode
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.functions import icons, markup, paths, text, times
from feedlens.operators.tasks import create_local_df
from tests.comparing import collect_rows

# Each example runs a Spark job, so use few examples and batch many values into each.
few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)


def many(elements):
    return st.lists(elements, min_size=40, max_size=60)


def concatenated_strings(*fragments: str):
    return st.lists(st.sampled_from(fragments), max_size=7).map("".join)


def evaluate_columns(spark, values: list, data_type: str, *columns) -> list[tuple]:
    df = create_local_df(
        spark, [{"value": value} for value in values], f"value {data_type}"
    )
    aliased_columns = (column.alias(f"result_{i}") for i, column in enumerate(columns))
    return [
        tuple(row.values())
        for row in collect_rows(df.select("value", *aliased_columns))
    ]


@few_examples
@given(many(st.binary(min_size=1, max_size=9).map(lambda chunk: chunk * 31)))
def test_data_uri_decodes_to_original_bytes(spark, contents):
    uri = icons.data_uri("value", markup.concat_parts("a/b"))
    for content, actual in evaluate_columns(spark, contents, "binary", uri):
        assert (
            b64decode(actual.removeprefix("data:a/b;base64,"), validate=True) == content
        )


@few_examples
@given(many(concatenated_strings(*"&<>\"'\\\n\r\té🙂", "&amp;", "null")))
def test_escaped_text_is_single_line_and_round_trips(spark, texts):
    columns = markup.escape_html("value"), markup.to_json_value("value")
    for value, as_html, as_json in evaluate_columns(spark, texts, "string", *columns):
        assert html.unescape(as_html) == json.loads(as_json) == value
        assert not set(as_html) & set('<>"\n\r\t') and not set(as_json) & set("\n\r\t")


@few_examples
@given(many(concatenated_strings(".", ".", "/", "a", "JS", " ", "\n")))
def test_file_extension(spark, names):
    for name, actual in evaluate_columns(
        spark, names, "string", paths.file_extension("value")
    ):
        assert actual == posixpath.splitext(name)[1].lower()


@few_examples
@given(
    many(
        concatenated_strings(
            "http://", "HTTPS://", "www.", "É.example", "/", "#", "?q", " ", "\t"
        )
    )
)
def test_normalize_url(spark, urls):
    for url, actual in evaluate_columns(
        spark, urls, "string", text.normalize_url("value")
    ):
        base_url = url.strip(" ").lower().partition("#")[0]
        without_scheme = base_url.removeprefix(
            "https://" if base_url.startswith("https://") else "http://"
        )
        assert actual == (without_scheme.removeprefix("www.").rstrip("/") or None)


@few_examples
@given(many(st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1))))
def test_utc_formatting_and_truncation(spark, naive_datetimes):
    funcs = (
        times.utc_text,
        times.utc_hour,
        times.utc_day,
        times.utc_week,
        times.utc_month,
    )
    timestamps = [dt.replace(tzinfo=timezone.utc) for dt in naive_datetimes]
    for ts, *actual in evaluate_columns(
        spark, timestamps, "timestamp", *(func("value") for func in funcs)
    ):
        day = ts.date()
        hour = ts.replace(minute=0, second=0, microsecond=0)
        assert actual == [
            str(ts),
            hour,
            day,
            day - timedelta(day.weekday()),
            day.replace(day=1),
        ]


def test_words_applies_unicode_case_folding(spark):
    titles = ["Straße, Зима & café 42", "STRASSE зима CAFÉ: 42!"]
    for _, actual in evaluate_columns(spark, titles, "string", text.words("value")):
        assert actual == ["strasse", "зима", "café", "42"]
