"""Synthetic PII training examples, built by injecting fake values into unlabeled passages."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from feedlens.llm.pii_patterns import CUES, KINDS, Span, luhn_remainder

# In a format string, each key below expands to a random character from its value. In addition,
# ~ expands to a random word and | to a random number.
PLACEHOLDERS = {
    "#": string.digits,
    "^": "23456789",
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "&": string.ascii_letters,
    "?": string.ascii_letters + string.digits + "+/",
    "`": "!$@_-.+",
}

# Each entry is (kind, probability of a preceding cue word, format strings).
FORMATS = (
    (
        "email",
        0.3,
        (
            "~.##@~.com",
            "~ [at] ~ [dot] org",
            "~(at)~.de",
            "~ at ~ dot com",
            "~ @ ~.net",
        ),
    ),
    (
        "email",
        0.3,
        ("~{at}~{dot}com", "~.~ <at> ~.org", "~[@]~[.]net", "~ ( at ) ~ ( dot ) fr"),
    ),
    (
        "ip",
        0.3,
        ("1##.##.1##.#", "##[.]1##[.]#[.]##", "2###:%%%::%%%%:#", "2###" + ":%%%%" * 7),
    ),
    ("card", 0.3, ("#" * 16, "#" * 16, "#### #### #### ####", "####-####-####-####")),
    (
        "card",
        0.6,
        ("####.####.####.####", "37## ###### #####", "3" + "#" * 14, "#" * 16),
    ),
    (
        "phone",
        0.3,
        ("+1 (###) ###-####", "(^##) ###-####", "^##-###-####", "^##.###.####"),
    ),
    (
        "phone",
        0.3,
        ("+## ## #### ####", "0# ## ## ## ##", "0##/#######", "+###########"),
    ),
    ("phone", 0.3, ("0#-##-##-##-##", "0#.##.##.##.##", "+## #-##-##-##-##")),
    ("phone", 1.0, ("#" * 10, "#" * 9, "### ### ###")),
    ("ssn", 0.5, ("###-##-####",)),
    ("secret", 1.0, ("%" * 32, "%" * 40, "%" * 64, "*" * 24, "*" * 40)),
    ("secret", 0.3, ("~_" + "*" * 36, "~-" + "*" * 48)),
    (
        "secret",
        1.0,
        ("&" * 22, "&" * 32, "?" * 40, "?" * 43 + "=", "?" * 86 + "==", "~" * 6),
    ),
    (
        "secret",
        1.0,
        ("*" * 36 + "." + "*" * 60 + "." + "*" * 43, "-".join(["*" * 12] * 9)),
    ),
    (
        "secret",
        0.5,
        ("eyJ" + "*" * 17 + ".eyJ" + "*" * 40 + "." + "*" * 20 + "_" + "*" * 22,),
    ),
    (
        "password",
        1.0,
        ("*" * 8, "*" * 14, "~", "~##", "&~`#", "&~`&~####", "~-~-~", "#" * 6),
    ),
    (
        "code",
        0.0,
        ("key: ~", "key = ~", "token = ~.~(~)", "token: &~", "secret: ~", "key=#"),
    ),
    ("code", 0.0, ("/~/~/~##/~/~", "~/~#/~_~/~-~.py", "key ~-~-~-~-~", "secret = ~_~")),
    (
        "code",
        0.0,
        ("~~.~_~.~_~_~_~", "~~.&~&~.&~&~&~&~", "<key>&~&~</key>", "key => ~"),
    ),
    ("number", 0.0, (" ".join("|" * 4), " ".join("|" * 10), " ".join(["##"] * 9))),
    (
        "number",
        0.0,
        ("\n".join([" ".join("|" * 5)] * 3), " ".join(["####"] * 3), "|-| |"),
    ),
    (
        "number",
        1.0,
        ("#" * 16, "#" * 10, "#" * 14, "####-####-####-####", "###-###-####"),
    ),
    (
        "number",
        0.2,
        ("978" + "#" * 10, "19## 19## 20## 20##", "## ### ###", "##.###.###"),
    ),
    (
        "number",
        0.0,
        ("#" * 7, "#" * 8, "#" * 9, "#" * 10, "#" * 12, "#." + "#" * 16, "$########"),
    ),
    (
        "code",
        0.4,
        ("%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
    ),
    (
        "code",
        0.1,
        (
            "1#:##:##",
            "1" + "#" * 12,
            "#.#.9##.##",
            "~-~-~-~-20##",
            "~_~_~_~#",
            "# @ #.##",
        ),
    ),
    (
        "code",
        0.0,
        (
            "https://~.org/~/" + "#" * 16,
            "https://~.com/" + "*" * 24,
            "20##-0#-1# 1#:##",
        ),
    ),
)
ASSIGNMENT_TEMPLATES = (
    ("{}: ", ""),
    ('{} = "', '"'),
    ("{}=", ""),
    ("'{}' => '", "'"),
    ("<{}>", "</{}>"),
)
CUE_TEMPLATES = (("{} ", ""), ("{} is ", ""), *ASSIGNMENT_TEMPLATES)
CREDENTIAL_TEMPLATES = (*ASSIGNMENT_TEMPLATES, ("ftp://user:", "@localhost/"))
TRAILING_PUNCTUATION = ("", "", "", ".", ",", "!", ")", " |")
INVALID_CARD_RATE = 0.5

# An example has up to eight words before each of at most three values, and four after the last.
EXAMPLE_WORDS = 28


def generate_synthetic_examples(
    passages: Sequence[str], num_examples: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield texts with the spans of their injected PII. Injected hard negatives get no span.

    Words containing a digit or '@' are removed from a passage first, since their labels are unknown.
    """
    rng = Random(seed)
    for _ in range(num_examples):
        passage = rng.choice(passages or [""])
        words = [word for word in passage.split() if not re.search(r"[\d@]", word)]
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            gap = rng.choice((0, 2, 4, 6, 8))
            text, words = (
                text + "".join(f"{word} " for word in words[:gap]),
                words[gap:],
            )
            kind, cue_probability, formats = rng.choice(FORMATS)
            templates = CREDENTIAL_TEMPLATES if kind == "password" else CUE_TEMPLATES
            prefix, suffix = (
                rng.choice(templates) if rng.random() < cue_probability else ("", "")
            )
            cue = rng.choice(CUES[kind])
            text += prefix.format(cue)
            value = _generate_fake_value(kind, rng.choice(formats), rng)
            kind = "secret" if kind == "password" else kind
            if kind in KINDS:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += f"{value}{suffix.format(cue)}{rng.choice(TRAILING_PUNCTUATION)} "
        yield text + " ".join(words[:4]), spans


def _generate_fake_value(kind: str, value_format: str, rng: Random) -> str:
    def expand_placeholder(character: str) -> str:
        if character == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        if character == "|":
            return str(rng.randrange(10 ** rng.randint(2, 5)))
        return rng.choice(PLACEHOLDERS.get(character, character))

    value = "".join(map(expand_placeholder, value_format))
    if kind == "card" and rng.random() >= INVALID_CARD_RATE:
        digits = re.sub(r"\D", "", value[:-1])
        return f"{value[:-1]}{-luhn_remainder(digits + '0') % 10}"
    return value
