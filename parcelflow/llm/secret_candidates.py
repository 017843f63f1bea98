"""Detect candidate credentials and extract features for the random forest classifier."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

CONTEXT_CHARS = 48

_BARE_VALUE = r"""["'`]?(?!//)([^\s"'`,;:=]{6,}={0,2})(?![^\s"'`,;])"""
_QUOTED_VALUE = "|".join(
    rf"{quote}((?:[^{quote}\\]|\\.){{6,}}){quote}" for quote in "\"'`"
)
_ASSIGNMENT_PREFIX = r"[:=]>?[ \t]*"

# High-recall patterns, most specific first. Group 1 captures the candidate.
_PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([\w+/][\w+/=\s\\]*[\w+/=])",
    "url_password": r"://[^\s:/@]{1,128}:([^\s/@]+)@",
    "web_token": r"(eyJ(?<![\w-]...)[\w-]{8,}\.[\w-]{8,}\.[\w-]+)",
    "assignment": _ASSIGNMENT_PREFIX + _BARE_VALUE,
    "token": r"([\w+/-]{20,}={0,2})",
}
_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in _PATTERNS.items()
}

# Context keywords that indicate a credential, a public identifier, or an example value.
SECRET_WORDS = frozenset(
    """apikey auth authorization bearer credential credentials key pass passphrase passwd password
    private pwd secret token""".split()
)
PUBLIC_WORDS = frozenset(
    "build checksum commit digest etag hash id integrity md revision sha uuid version".split()
)
EXAMPLE_WORDS = frozenset(
    "changeme dummy example fake here insert placeholder redacted replace sample your".split()
)
# Path keywords that indicate generated or fake values, and those that indicate real configuration.
FIXTURE_PATH_WORDS = frozenset(
    "doc docs examples fixtures lock mock test tests vendor".split()
)
SETTINGS_PATH_WORDS = frozenset(
    "conf config credentials deploy env prod secrets settings".split()
)

# Matches a secret keyword, possibly at the end of an identifier, followed by spaces or tabs.
_KEYWORD_PREFIX = (
    rf"(?:(?<![A-Za-z])|(?=[A-Z]))(?i:{'|'.join(sorted(SECRET_WORDS))})[ \t]+"
)
# Full values, which may contain other candidates. The lookahead allows overlapping matches.
_FULL_VALUE_PATTERNS = {
    "assignment": re.compile(
        rf"{_ASSIGNMENT_PREFIX}(?={_QUOTED_VALUE})", re.ASCII | re.DOTALL
    ),
    "named": re.compile(
        rf"{_KEYWORD_PREFIX}(?={_QUOTED_VALUE}|{_BARE_VALUE})", re.ASCII | re.DOTALL
    ),
}

_REPEATED_WHITESPACE = re.compile(r"[ \t]{2,}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TEMPLATE = re.compile(
    r"^(?:\$\{|\$[A-Z_]+$|\{\{|<|\[|%\()|^[\w.]+[(\[]$|^[a-z_.]+\.\w+(\(\))?$"
)
_HEX = re.compile(r"[0-9a-f-]+|[0-9A-F-]+")


class Candidate(NamedTuple):
    start: int
    end: int
    kind: str


def find_candidates(text: str) -> list[Candidate]:
    """Return candidates sorted by position. On overlap, the more specific kind takes precedence.

    A full value sorts before any candidates nested in it. Nested candidates are also kept, because
    an otherwise benign sentence may contain a credential.
    """
    candidates, match_mask = [], bytearray(len(text))
    for kind, pattern in _COMPILED_PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if match_mask.find(1, start, end) < 0:
                match_mask[start:end] = b"\x01" * (end - start)
                candidates.append(Candidate(start, end, kind))
    for kind, pattern in _FULL_VALUE_PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(match.lastindex)
            if match_mask.find(0, start, end) >= 0:
                candidates.append(Candidate(start, end, kind))
    return sorted(candidates, key=lambda candidate: (candidate.start, -candidate.end))


def extract_context(text: str, candidate: Candidate) -> tuple[str, str, str]:
    """Return a candidate's preceding context, its value, and its following context.

    Runs of spaces and tabs in the preceding context are collapsed, so that alignment padding does
    not push the variable name out of the context window.
    """
    start, end, _ = candidate
    before, lookback = "", 0
    while len(before) < CONTEXT_CHARS and lookback < start:
        lookback = min(2 * lookback + CONTEXT_CHARS, start)
        before = _REPEATED_WHITESPACE.sub(" ", text[start - lookback : start])
    return before[-CONTEXT_CHARS:], text[start:end], text[end : end + CONTEXT_CHARS]


class FeatureExtractor:
    """Builds a feature vector from a candidate and its context, given a common-word dictionary."""

    def __init__(self, dictionary: Iterable[str]) -> None:
        self._words = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in {*dictionary, *SECRET_WORDS, *EXAMPLE_WORDS}:
            self._words.add_word(word)
        self._words.make_automaton()

    def features(self, path: str, before: str, value: str, after: str) -> list[float]:
        return [
            *_extract_value_features(value),
            self._coverage(value),
            *_extract_context_features(before, value, after),
            not FIXTURE_PATH_WORDS.isdisjoint(_split_words(path)),
            not SETTINGS_PATH_WORDS.isdisjoint(_split_words(path)),
        ]

    def _coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words."""
        lowered = value.lower()
        covered = bytearray(len(lowered))
        for end_index, length in self._words.iter(lowered):
            covered[end_index + 1 - length : end_index + 1] = b"\x01" * length
        return covered.count(1) / len(covered)


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(text)]


def _extract_value_features(value: str) -> list[float]:
    """Compute length, entropy, character class, character transition and format features."""
    length = len(value)
    char_classes = [
        char.islower() + 2 * char.isupper() + 3 * char.isdigit() for char in value
    ]
    transitions = Counter(pairwise(char_classes))
    return [
        length,
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(char_classes.count(char_class) / length for char_class in range(4)),
        sum(count for (prev, curr), count in transitions.items() if prev != curr)
        / length,
        (transitions[1, 3] + transitions[2, 3]) / length,
        transitions[1, 2] / length,
        sum(abs(ord(prev) - ord(curr)) <= 1 for prev, curr in pairwise(value)) / length,
        sum(map(value.count, "/._-")) / length,
        _HEX.fullmatch(value) is not None,
        _TEMPLATE.search(value) is not None,
    ]


def _extract_context_features(before: str, value: str, after: str) -> list[float]:
    """Compute word distances to preceding keywords, plus example, assignment and `@` flags."""
    nearest_first = _split_words(before)[::-1]

    def distance_to(keywords: frozenset[str]) -> int:
        return next(
            (i for i, word in enumerate(nearest_first) if word in keywords),
            CONTEXT_CHARS,
        )

    return [
        distance_to(SECRET_WORDS),
        distance_to(PUBLIC_WORDS),
        not EXAMPLE_WORDS.isdisjoint(_split_words(value)),
        not EXAMPLE_WORDS.isdisjoint(nearest_first + _split_words(after)),
        before.rstrip(" \t\"'`").endswith(("=", ":", "=>")),
        after.startswith("@"),
    ]
