"""Generate synthetic annotated texts for training the span classifier when no real annotations exist.

Real PII is not needed to learn its formats. Every value is generated at random and embedded in random words,
alongside non-PII look-alikes: versions, dates, order numbers, checksums and placeholders.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

from gaugeloom.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    KEY_PREFIXES,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# In a format, each of these characters expands to a random character of its alphabet, and "~" to a random word.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "&": string.ascii_letters + string.digits,
}

# Formats that are PII in any context, and formats that are PII only after a context keyword.
_UNAMBIGUOUS_PII_FORMATS = {
    "email": (
        "~@~.com",
        "~.~##@~.~.org",
        "~ [at] ~ [dot] com",
        "~(at)~.net",
        "~ AT ~ DOT org",
        "~ @ ~.de",
    ),
    "ip": (
        "1##.##.1##.#",
        "##.#.##.1##",
        "1##[.]##[.]#[.]##",
        "2%%%:%%%:%%%%:%:%%%%:%%%%:%%%:%%%%",
        "2%%%:%%%::%%%%",
    ),
    "card": (
        "4###############",
        "53##############",
        "51## #### #### ####",
        "4###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "+## ## #### ####",
        "+## ### #######",
        "+## # ## ## ## ##",
        "0# ## ## ## ##",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE00##################",
        "FR00 #### #### #### #### #### ###",
        "GB00 ^^^^ #### #### #### ##",
    ),
    "secret": tuple(
        prefix + ("^" * 16 if prefix.isupper() else "&" * 32) for prefix in KEY_PREFIXES
    ),
}
_CONTEXTUAL_PII_FORMATS = {
    "phone": ("##########", "### ### ####", "0### #######", "0##/#######"),
    "national_id": ("#########", "### ## ####"),
    "secret": (
        "~##",
        "~####!",
        *("%" * n for n in (12, 16, 24, 32, 48, 64, 256)),
        *("&" * n for n in (8, 12, 20, 40, 400)),
        "eyJ" + "&" * 30 + ".eyJ" + "&" * 90 + "." + "&" * 40,
    ),
}

# Negative examples: formats that are non-PII in any context, after a non-PII keyword, and after a secret keyword.
_NON_PII_FORMATS = (
    "#.#.#",
    "9##.###.7##.###",
    "#.#.#.#.#.#",
    "20##-0#-##",
    "0#/##/20##",
    "0#.##.19##",
    "##:##:##",
    "#########",
    "##########",
    "#############",
    "################",
    "978-#-###-#####-#",
    "19## 19## 20## 20##",
    "+#.##",
    "+##.####",
    "0#-##",
    "0#.##",
    "~@#.#.#",
    "%" * 32,
    "%" * 40,
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
    "~_~_~_~_#",
    "~-~-~-~-20##",
    "~~~~#",
    "XY## #### #### ####",
    "AB##########",
    "# ## ### # ##",
    "### ### ####",
    "### ## ####",
)
_HARD_NEGATIVE_FORMATS = (
    "###-###-####",
    "#.##.#.##",
    "###-##-####",
    "####-####-####-####",
    "&" * 24,
)
_PLACEHOLDER_FORMATS = (
    "********",
    "xxxxxxxx",
    "<~>",
    "${~}",
    "{{~}}",
    "None",
    "null",
    "true",
    "~",
    "~_~",
    "~.~()",
)


def generate_synthetic_examples(
    n_examples: int = 5_000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic texts with the spans of the PII values they contain."""
    rng = Random(seed)
    for _ in range(n_examples):
        text, spans = _random_words(rng, 4), []
        for _ in range(rng.randint(1, 3)):
            kind, keywords, value_format = _sample_case(rng)
            value = _with_check_digits(
                kind,
                "".join(
                    _expand_format_char(rng, character) for character in value_format
                ),
            )
            prefix, suffix = _sample_context(rng, keywords)
            if kind:
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += (
                prefix
                + value
                + suffix
                + rng.choice((" ", " ", ", ", "\n"))
                + _random_words(rng, rng.choice((0, 6)))
            )
        yield text, spans


def _sample_case(rng: Random) -> tuple[str | None, tuple[str, ...], str]:
    """Sample a value's kind (None for non-PII), the context keywords that may precede it, and its format."""
    case = rng.choices(
        ("evident", "announced", "harmless", "disclaimed", "placeholder"),
        (8, 3, 7, 1, 1),
    )[0]
    has_keyword = rng.random() < 0.4
    if case == "evident":
        kind = rng.choice(list(_UNAMBIGUOUS_PII_FORMATS))
        return (
            kind,
            CONTEXT_KEYWORDS[kind] if has_keyword else (),
            rng.choice(_UNAMBIGUOUS_PII_FORMATS[kind]),
        )
    if case == "announced":
        kind = rng.choice(list(_CONTEXTUAL_PII_FORMATS))
        return kind, CONTEXT_KEYWORDS[kind], rng.choice(_CONTEXTUAL_PII_FORMATS[kind])
    if case == "harmless":
        return (
            None,
            NON_PII_KEYWORDS if has_keyword else (),
            rng.choice(_NON_PII_FORMATS),
        )
    if case == "disclaimed":
        return None, NON_PII_KEYWORDS, rng.choice(_HARD_NEGATIVE_FORMATS)
    return None, CONTEXT_KEYWORDS["secret"], rng.choice(_PLACEHOLDER_FORMATS)


def _sample_context(rng: Random, keywords: tuple[str, ...]) -> tuple[str, str]:
    """Sample the prefix and suffix for a value introduced by one of the keywords."""
    if not keywords:
        return "", ""
    separator = rng.choice((" ", ": ", "=", " = ", " is "))
    quote = rng.choice(("", "", '"', "'"))
    return rng.choice(keywords) + separator + quote, quote


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + digit))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value


def _expand_format_char(rng: Random, character: str) -> str:
    return (
        _random_word(rng)
        if character == "~"
        else rng.choice(_ALPHABETS.get(character, character))
    )


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _random_words(rng: Random, max_words: int) -> str:
    return "".join(_random_word(rng) + " " for _ in range(rng.randint(0, max_words)))
