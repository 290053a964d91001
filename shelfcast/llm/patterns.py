"""Regex patterns for structured PII, and heuristic rules for weakly labelling training data."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import regex

PatternRegistry = Mapping[str, tuple[regex.Pattern, Callable[[str], bool]]]


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


# Pattern and match validator for each PII type. (*SKIP) keeps matching linear on long words: if a
# run of characters fails to match, none of its suffixes can match either.
PII_PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[\x20-]?[0-9])+"), _is_card),
    "phone": (regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
}
# The patterns above greedily consume a trailing number, such as a card's expiry date, and then fail
# validation. The strict patterns stop at word boundaries. Four digit groups inside a longer sequence
# of groups are assumed to be tabular data and are not matched.
_FOUR_GROUPS = (
    r"(?<![0-9]{4}\x20)[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?!\1[0-9]{4})"
)
_BEGINS, _ENDS = r"(?<![\w.+-])", r"(?![.-]?\w)"
STRICT_PII_PATTERNS = {
    "card": (
        regex.compile(rf"{_BEGINS}(?:[0-9]{{13,19}}|{_FOUR_GROUPS}){_ENDS}"),
        _is_card,
    ),
    "phone": (
        regex.compile(rf"\+(?:[0-9][\x20().-]{{0,2}}){{8,14}}[0-9]{_ENDS}"),
        _is_phone,
    ),
}
# Matches never span lines and always contain one of these characters, so other lines can be skipped.
PII_PREFILTER = regex.compile(r"[0-9@]")

# Cue words that precede a name or a secret in English, German, French and Spanish, and linking words
# that may appear between the cue and the value.
CUE_WORDS = {
    "name": "mr mrs ms dr prof dear name herr frau mme mlle monsieur madame sr sra señor señora",
    "secret": "password passwd pwd passphrase secret token apikey api_key passwort contraseña",
    "link": "= is ist est es",
}
# Access keys with a well-known prefix, which need no cue word.
ACCESS_KEY_PATTERN = (
    r"(?:AKIA|ASIA)[A-Z0-9]{16}|(?:gh[pousr]_|sk-|xox[abp]-)[A-Za-z0-9_-]{16,}"
)


def _build_cue_pattern(cue_kind: str) -> str:
    return f"(?i:{'|'.join(CUE_WORDS[cue_kind].split())})"


SECRET_ASSIGNMENT_PATTERN = rf"{_build_cue_pattern('secret')}[\"']?[=:][\"']?"
_NAME_WORD = r"\p{Lu}\p{Ll}[\p{L}-]*"
_CUE_PATTERNS = {
    "name": regex.compile(
        rf"\b(?:{_build_cue_pattern('name')}[.:]? (?:{_build_cue_pattern('link')} )?)+\K{_NAME_WORD}(?: {_NAME_WORD})*"
    ),
    "secret": regex.compile(
        rf"\b(?:{ACCESS_KEY_PATTERN})|(?:{SECRET_ASSIGNMENT_PATTERN}|{_build_cue_pattern('secret')}:? (?:{_build_cue_pattern('link')} )?[\"']?)"
        r"\K(?=[\w+/-]*[0-9])[\w+/-]{6,}"
    ),
}


def find_pattern_spans(
    text: str, patterns: PatternRegistry = PII_PATTERNS
) -> list[Span]:
    """Return each pattern's leftmost matches that pass validation, by start and then pattern order."""
    spans, line_end = [], 0
    while hit := PII_PREFILTER.search(text, line_end):
        line_start = text.rfind("\n", 0, hit.start()) + 1
        line_end = text.find("\n", hit.start())
        line_end = len(text) if line_end < 0 else line_end
        for kind, (pattern, is_valid) in patterns.items():
            matches = pattern.finditer(text, line_start, line_end)
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def find_rule_spans(text: str) -> list[Span]:
    """Return weak labels: all occurrences of words matched by a cue pattern, plus structured PII."""
    kind_by_word = {
        word: kind
        for kind, pattern in _CUE_PATTERNS.items()
        for match in pattern.finditer(text)
        for word in match[0].split()
    }
    words = regex.finditer(r"[\w+/-]+", text) if kind_by_word else []
    mentions = [
        Span(kind_by_word[word[0]], *word.span())
        for word in words
        if word[0] in kind_by_word
    ]
    return (
        mentions
        + find_pattern_spans(text, STRICT_PII_PATTERNS)
        + find_pattern_spans(text)
    )
