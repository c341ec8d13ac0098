"""Find possible PII spans with strict patterns, whose matches are always accepted, and loose, high-recall patterns.

Every pattern runs in time linear in the text length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import regex

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "national_id", "iban", "secret")


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    span: Span
    generator: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (
        sum(map(int, digits[-1::-2]))
        + sum(doubled[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if it is valid."""
    characters = re.sub("[^0-9A-Z]", "", value)
    remainder = 0
    for character in characters[4:] + characters[:4]:
        remainder = (
            remainder * (10 if character.isdigit() else 100) + int(character, 36)
        ) % 97
    return remainder


def _has_valid_octets(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", value)]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


# A match that fails validation is dropped, and the search resumes after it. The lookbehinds do not change the
# matches; they prevent retrying a long run of letters or digits at every position.
_STRICT_PATTERNS = (
    (
        "email",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        lambda value: True,
    ),
    ("ip", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _has_valid_octets),
    (
        "card",
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    (
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
)

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| AT )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| DOT )"
_SECRET_NAME = "(?i:pass(?:word|wd|phrase)|pwd|secret|token|key)"
_NUMBER_START = r"(?<![0-9A-Za-z])"
_NUMBER_END = r"(?![0-9A-Za-z])"

# Group 1 captures the candidate span. Each pattern is tried at every valid start position, so candidates may overlap.
_FORMAT_GENERATORS = tuple(
    (kind, re.compile(f"{start}(?={body})", re.ASCII))
    for kind, start, body in (
        (
            "email",
            r"(?<![\w.%+-])",
            rf"([\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,8}})",
        ),
        (
            "ip",
            _NUMBER_START,
            rf"(\d{{1,3}}(?:(?:\.|\[\.\])\d{{1,3}}){{3}}){_NUMBER_END}",
        ),
        ("ip", r"(?<![\w:])", r"([0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7})(?!\w)"),
        (
            "card",
            _NUMBER_START,
            r"(\d{12,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{5})"
            + _NUMBER_END,
        ),
        (
            "phone",
            _NUMBER_START,
            rf"((?:\+?1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-]?)\d{{3}}[ .-]?\d{{4}}){_NUMBER_END}",
        ),
        (
            "phone",
            _NUMBER_START,
            rf"([+0]\d{{1,4}}(?:[ ./-]\d{{1,8}}){{1,5}}){_NUMBER_END}",
        ),
        (
            "national_id",
            _NUMBER_START,
            rf"(\d{{3}}[ -]?\d{{2}}[ -]?\d{{4}}){_NUMBER_END}",
        ),
        (
            "iban",
            _NUMBER_START,
            rf"([A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?){_NUMBER_END}",
        ),
    )
)
# A secret may be of any length, so these patterns consume the whole run and resume after it.
_SECRET_GENERATORS = tuple(
    ("secret", re.compile(pattern, re.ASCII))
    for pattern in (
        _SECRET_NAME + r"""(?:["']? ?[:=] ?| is )["']?([^\s"',;]{4,}+)""",
        r"(?i:bearer) ([\w.~+/=-]{16,}+)",
        r"(?<![\w-])((?=[A-Za-z_-]*+\d|A[KS]IA)[\w-]{20,}+)",
    )
)
_GENERATORS = _FORMAT_GENERATORS + _SECRET_GENERATORS

# A line that does not match this prefilter cannot match any PII pattern.
PREFILTER_PATTERN = (
    r"[0-9@:=]|[\[({]at[\])}]| AT |A[KS]IA|(?i:bearer) |" + _SECRET_NAME + " is "
)

# Context keywords that indicate each kind of PII, and keywords that indicate non-PII numbers and codes.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "server", "client", "address"),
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
    "national_id": ("ssn", "social", "taxpayer", "tin"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "passphrase",
        "secret",
        "token",
        "apikey",
        "key",
        "bearer",
    ),
}
NON_PII_KEYWORDS = (
    "version",
    "release",
    "build",
    "section",
    "isbn",
    "order",
    "invoice",
    "serial",
    "part",
    "sku",
    "ref",
    "tracking",
    "commit",
    "sha",
    "checksum",
    "hash",
    "uuid",
    "timestamp",
    "total",
)

# API key prefixes of some widely used services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Issuer prefixes and number lengths of the major card networks.
_CARD_ISSUER_RE = re.compile(
    r"4\d{15}(\d{3})?|(5[1-5]|2[2-7]|35|6[0245])\d{14}|3[47]\d{13}|3[068]\d{12}"
)

_CONTEXT_CHARS = 32
_LINE_RE = re.compile(r"[^\n]+")
_PREFILTER_RE = re.compile(PREFILTER_PATTERN)
_CHAR_CLASS_PATTERNS = tuple(
    map(
        re.compile,
        (
            "[0-9]",
            "[a-z]",
            "[A-Z]",
            "[g-zG-Z]",
            " ",
            r"\.",
            "-",
            ":",
            "[(+]",
            "_",
            "[<>{}$*]",
        ),
    )
)


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of lines that pass the prefilter. No pattern matches across a line break."""
    return (
        line.span()
        for line in _LINE_RE.finditer(text)
        if _PREFILTER_RE.search(text, *line.span())
    )


def find_strict_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield the leftmost, non-overlapping matches of each strict pattern that pass its validator."""
    for kind, pattern, is_valid in _STRICT_PATTERNS:
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text, start, end)
            if is_valid(match[0])
        )


def candidates(text: str, start: int, end: int) -> Iterator[Candidate]:
    for index, (kind, pattern) in enumerate(_GENERATORS):
        yield from (
            Candidate(Span(kind, *match.span(1)), index)
            for match in pattern.finditer(text, start, end)
        )


def candidate_features(text: str, candidate: Candidate) -> list[float]:
    """Extract features describing the span's format and its surrounding context."""
    kind, start, end = candidate.span
    value = text[start:end]
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + 2]
    digit_groups = re.findall("[0-9]+", value) or [""]
    words_before = re.findall(r"[^\W_]+", before.lower())[::-1]

    def keyword_proximity(keywords: tuple[str, ...]) -> float:
        return next(
            (
                1 / (1 + distance)
                for distance, word in enumerate(words_before)
                if word in keywords
            ),
            0,
        )

    return [
        *(candidate.generator == index for index in range(len(_GENERATORS))),
        len(value),
        *(len(pattern.findall(value)) for pattern in _CHAR_CLASS_PATTERNS),
        len(digit_groups),
        len(digit_groups[0]),
        -sum(
            n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
        ),
        value.startswith("0"),
        value.startswith(KEY_PREFIXES),
        _passes_validation(kind, value),
        keyword_proximity(CONTEXT_KEYWORDS[kind]),
        keyword_proximity(NON_PII_KEYWORDS),
        bool(re.search(r"(?:[0-9][./:-]|[+(]|\+[0-9]{1,3} )\Z", before)),
        bool(re.search(r"[0-9] \Z", before)),
        bool(re.match("[./:-][0-9]", after)),
        bool(re.match(" [0-9]", after)),
    ]


def _passes_validation(kind: str, value: str) -> bool:
    """Return whether the value passes the checksum or range check for its kind, or False if the kind has none."""
    if kind == "card":
        return bool(_CARD_ISSUER_RE.fullmatch(extract_digits(value))) and passes_luhn(
            extract_digits(value)
        )
    if kind == "iban":
        return iban_remainder(value) == 1
    return kind == "ip" and "." in value and _has_valid_octets(value)
