"""PII regexes: strict patterns that are always reported, and loose ones that generate candidates.

Every pattern runs in linear time, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
import string
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "secret")

EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
BASE_DOMAIN_PATTERN = r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
BASE_PATTERNS = {
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
MIN_BASE_LENGTH = len("0.0.0.0")
STRIP_SEPARATORS = str.maketrans("", "", " ()+-.")
# Matches every text that contains a base span.
BASE_PREFILTER = r"@|\d\.\d+\.\d+\.\d|\d(?:[ -]?\d){15}|\+\d"

# Context keywords that indicate each kind of PII, or a likely false positive ("number", "code").
PASSWORD_CUES = ("password", "passwd", "pwd", "passphrase", "passwort", "contraseña")
CUES = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "client", "server", "address", "gateway"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "secret": ("token", "key", "secret", "bearer", "apikey", *PASSWORD_CUES),
    "password": PASSWORD_CUES,
    "number": (
        "order",
        "invoice",
        "tracking",
        "isbn",
        "serial",
        "sku",
        "item",
        "total",
        "years",
    ),
    "code": (
        "commit",
        "checksum",
        "sha",
        "hash",
        "version",
        "build",
        "timestamp",
        "uuid",
    ),
}


class CandidateGenerator(NamedTuple):
    """Emits the last capture group of every `pattern` match, in texts that match `sign`.

    `sign` is a prefilter regex without lookarounds, which Arrow evaluates far faster than Python.
    """

    kind: str
    sign: str
    pattern: str

    @classmethod
    def at_every_token(cls, kind: str, pattern: str) -> CandidateGenerator:
        """Build a generator that matches `pattern` between token boundaries. Spans may overlap."""
        return cls(kind, pattern, rf"(?<![a-z\d])(?=({pattern})(?![a-z\d]))")

    @classmethod
    def of_addresses(cls, at_pattern: str, dot_pattern: str) -> CandidateGenerator:
        """Build a generator for email addresses of any length, given patterns for '@' and '.'."""
        address = rf"[\w.%+-]++{at_pattern}[\w-]++(?:{dot_pattern}[\w-]++)++"
        return cls(
            "email",
            rf"{at_pattern}[\w-]+{dot_pattern}",
            rf"(?<![\w.%+-])[_.%+-]*+(?=({address}))",
        )

    @classmethod
    def of_runs(cls, symbols: str) -> CandidateGenerator:
        """Build a generator for long runs of letters, digits and `symbols`, without rescanning."""
        has_digit_and_letter = rf"(?=[a-z{symbols}]*+\d)(?=[\d{symbols}]*+[a-z])"
        char = rf"[a-z\d{symbols}]"
        prefilter = rf"\d{char}{{10}}|{char}{{10}}\d"
        return cls(
            "secret",
            prefilter,
            rf"(?<!{char})(?={char}{{20}})[_-]*+{has_digit_and_letter}({char}{{20,}}+=*+)",
        )


COUNTRY_CODE_PATTERN = r"(?:(?:\+|00)\d{1,3}[ .-]?)?"
NUMBER_PATTERNS = (
    ("ip", r"\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}"),
    ("ip", r"[\da-f]{1,4}(?:::?[\da-f]{1,4}){2,7}"),
    ("card", r"\d{13,19}"),
    ("card", r"\d{4}(?:[ .-]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"),
    (
        "phone",
        rf"{COUNTRY_CODE_PATTERN}(?:\(\d{{2,5}}\) ?|\d{{2,5}}[ ./-])\d{{3,4}}[ .-]?\d{{3,4}}",
    ),
    ("phone", rf"{COUNTRY_CODE_PATTERN}\d{{1,2}}(?:[ .-]\d\d){{4}}|\+?\d{{7,12}}"),
    ("ssn", r"\d{3}[ -]\d\d[ -]\d{4}"),
)
SECRET_CUE_PATTERN = f"(?:{'|'.join(CUES['secret'])})"
SECRET_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|(\S*[^\s.,;!)"']))"""
SECRET_PATTERNS = (
    # In order: an assignment, a mention in prose, XML element content, and a password in a URL.
    rf"""{SECRET_CUE_PATTERN}["']?[ \t]*(?:=>|:=|[=:])[ \t]*{SECRET_VALUE_PATTERN}""",
    rf"{SECRET_CUE_PATTERN} (?:is )?([\w+/.-]{{19,}}[\w+/-]=*)",
    rf"{SECRET_CUE_PATTERN}>([^<>\n]+)</",
    r"://[^\s:/@]*:([^\s/@]+)@",
)
DOTTED_TOKEN_PATTERN = r"[\w-]{8,}\.[\w-]{6,}\.[\w-]{16,}"
OPENING, CLOSING = r" ?[\[({<] ?", r" ?[\])}>] ?"
BRACKETED_AT = rf"{OPENING}(?:at|@){CLOSING}"
BRACKETED_DOT = rf"{OPENING}(?:dot|\.){CLOSING}"
GENERATORS = (
    CandidateGenerator.of_addresses(
        f"(?: ?@ ?|{BRACKETED_AT})", rf"(?:\.| dot |{BRACKETED_DOT})"
    ),
    CandidateGenerator.of_addresses(" at ", " dot "),
    *(
        CandidateGenerator.at_every_token(kind, pattern)
        for kind, pattern in NUMBER_PATTERNS
    ),
    *map(CandidateGenerator.of_runs, ("_-", "_+/-")),
    *(CandidateGenerator("secret", pattern, pattern) for pattern in SECRET_PATTERNS),
    CandidateGenerator(
        "secret", r"\.[\w-]{6,}\.[\w-]{16}", rf"(?<![\w.-])({DOTTED_TOKEN_PATTERN})"
    ),
)
COMBINED_PREFILTER = "|".join(
    [BASE_PREFILTER, *(generator.sign for generator in GENERATORS)]
)


class Candidates(NamedTuple):
    """Distinct spans in columnar form: text index, index into KINDS, and start and end offsets."""

    rows: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def part(self, indexer: np.ndarray | slice) -> Candidates:
        """Return the candidates selected by a mask, index array or slice."""
        return Candidates(*(column[indexer] for column in self))

    def spans(self) -> list[tuple[int, Span]]:
        """Return a (row, span) pair for each candidate."""
        records = zip(*(column.tolist() for column in self))
        return [
            (row, Span(KINDS[kind], start, end)) for row, kind, start, end in records
        ]


class Span(NamedTuple):
    """A half-open range [`start`, `end`) of code points, labeled with its PII kind."""

    kind: str
    start: int
    end: int


def base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches per kind, dropping any that fail validation."""
    spans, prev_end = [], 0
    for domain in re.finditer(BASE_DOMAIN_PATTERN, text):
        start = domain.start()
        while start > prev_end and text[start - 1] in EMAIL_LOCAL_CHARS:
            start -= 1
        if start < domain.start():
            spans.append(Span("email", start, prev_end := domain.end()))
    for kind, pattern in BASE_PATTERNS.items():
        matches = (
            match
            for match in re.finditer(pattern, text)
            if len(match[0]) >= MIN_BASE_LENGTH
        )
        spans += [
            Span(kind, *match.span()) for match in matches if is_valid(kind, match[0])
        ]
    return spans


def is_valid(kind: str, value: str) -> bool:
    """Validate an IP's octets, a card's length and Luhn checksum, or a phone number's length."""
    if kind == "ip":
        octets = value.split(".")
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255 for octet in octets
        )
    digits = value.translate(STRIP_SEPARATORS)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return 8 <= len(digits) <= 15


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is zero if the check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def find_matching_rows(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return the indices of the texts that contain a case-insensitive match of `pattern`."""
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern, ignore_case=True).fill_null(False)
    )


def candidates(texts: pa.Array) -> Candidates:
    """Return the deduplicated candidates of all generators. Each scans a text at most once."""
    chunks = [np.empty((4, 0), np.int32)]
    strings = texts.to_pylist()
    for kind, prefilter, pattern in GENERATORS:
        find_matches = re.compile(pattern, re.ASCII | re.IGNORECASE).finditer
        for row in find_matching_rows(texts, prefilter).tolist():
            ends = chain.from_iterable(
                match.span(match.lastindex) for match in find_matches(strings[row])
            )
            starts, ends = np.fromiter(ends, np.int32).reshape(-1, 2).T
            chunks.append(np.broadcast_arrays(row, KINDS.index(kind), starts, ends))
    table = np.concatenate(chunks, axis=1, dtype=np.int32)
    table = table.take(np.lexsort(table[::-1]), axis=1)
    is_first_occurrence = np.ones(table.shape[1], bool)
    is_first_occurrence[1:] = (table[:, 1:] != table[:, :-1]).any(axis=0)
    return Candidates(*table).part(is_first_occurrence)


def candidate_spans(text: str) -> list[Span]:
    """Return the candidate spans of a single text."""
    return [span for _, span in candidates(pa.array([text])).spans()]
