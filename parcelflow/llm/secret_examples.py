"""Synthetic training data for teams that do not yet have labelled findings of their own.

All values are randomly generated: strings in common credential formats, plus typical false
positives such as digests, placeholders, identifiers and long words. Filler text is sampled from
the corpus dictionary, so that the model is trained on the vocabulary it will scan.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterator, Sequence

from parcelflow.llm.secret_candidates import (
    EXAMPLE_WORDS,
    FIXTURE_PATH_WORDS,
    PUBLIC_WORDS,
    SECRET_WORDS,
    SETTINGS_PATH_WORDS,
    find_candidates,
    extract_context,
)

FINDING_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
# Publicly documented service token prefixes, and common config assignment formats.
_TOKEN_PREFIXES = ("AIza", "ghp_", "glpat-", "hf_", "npm_", "sk-", "sk_live_", "xoxb-")
_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "{} = '{}'",
    "export {}={}",
    "{} {}",
)
_QUOTED_TEMPLATES = ('{} = "{}"', '{}="{}"', '"{}": "{}",', "{}: '{}'", '{} "{}"')


def generate_synthetic_texts(
    dictionary: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple]:
    """Yield `count` tuples of `(path, text, value, is_secret)`, with `value` embedded in `text`."""
    generator = _ExampleGenerator(dictionary, seed)
    for i in range(count):
        is_secret = i % 2 == 0
        line, value = generator.secret() if is_secret else generator.harmless()
        text = generator.choice("   \n").join(
            (generator.prose(), line, generator.prose())
        )
        if generator.random() < 0.1:
            text, value = text.upper(), value.upper()
        yield generator.path(is_secret), text, value, is_secret


def generate_synthetic_findings(
    dictionary: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple]:
    """Yield roughly `count` rows matching `FINDING_SCHEMA`, about half labelled as secrets."""
    for path, text, value, is_secret in generate_synthetic_texts(
        dictionary, count, seed
    ):
        for candidate in find_candidates(text):
            before, matched_value, after = extract_context(text, candidate)
            if not is_secret or matched_value == value:
                yield path, before, matched_value, after, is_secret


class _ExampleGenerator(random.Random):
    def __init__(self, dictionary: Sequence[str], seed: int) -> None:
        super().__init__(seed)
        self._dictionary = sorted({*dictionary, *FIXTURE_PATH_WORDS})

    def secret(self) -> tuple[str, str]:
        """Generate a positive example as `(line, credential)`."""
        kinds = ("named", "password", "phrase", "bare", "url", "key")
        kind = self.choices(kinds, (8, 4, 3, 4, 2, 1))[0]
        if kind == "named":
            value = self.choice((self._digest, self._random_text, self._branded))()
            return self._assigned(SECRET_WORDS, value), value
        if kind == "password":
            value = self._password()
            return self._assigned(SECRET_WORDS, value), value
        if kind == "phrase":
            value = self._phrase(
                self.choice((self._word, self._password, self._fragment))
            )
            return self._assigned(SECRET_WORDS, value, _QUOTED_TEMPLATES), value
        if kind == "bare":
            value = self._branded()
            return value, value
        if kind == "url":
            value = self._password()
            return (
                f"postgres://{self._word()}:{value}@{self._word()}.invalid/{self._word()}",
                value,
            )
        value = "\n".join(
            self._drawn(_BASE64, 64, 64) for _ in range(self.randint(1, 25))
        )
        return f"-----BEGIN PRIVATE KEY-----\n{value}\n-----END PRIVATE KEY-----", value

    def harmless(self) -> tuple[str, str]:
        """Generate a negative example as `(line, value)`. The value only resembles a credential."""
        kinds = (
            "digest",
            "placeholder",
            "setting",
            "words",
            "bare",
            "sentence",
            "mention",
        )
        kind = self.choices(kinds, (4, 4, 3, 5, 1, 2, 2))[0]
        if kind == "sentence":
            value = self._phrase(self._word)
            if self.random() < 0.5:
                public_id = self.choice(
                    (self._digest, self._random_text, self._figure)
                )()
                value = f"{value} {self.choice(sorted(PUBLIC_WORDS))} {public_id} {self._word()}"
            value = self.choice((value, value.capitalize() + self.choice(".!?")))
            return self.choice(_QUOTED_TEMPLATES).format(self._word(), value), value
        if kind == "mention":
            value = self.choice((str.lower, str.capitalize))(self._word())
            value += self.choice(("", "", ".", ")", "?"))
            return f"{self.choice(sorted(SECRET_WORDS))} {value}", value
        if kind == "digest":
            value = self.choice((self._digest, self._digest, self._random_text))()
            return self._assigned(PUBLIC_WORDS, value), value
        if kind == "placeholder":
            value = self._placeholder()
            return self._assigned(SECRET_WORDS, value), value
        if kind == "setting":
            value = self.choice((self._compound, self._word, self._figure))()
            return self.choice(_ASSIGNMENT_TEMPLATES).format(self._word(), value), value
        value = (
            self._compound()
            if kind == "words"
            else self.choice((self._digest, self._figure))()
        )
        return value, value

    def prose(self) -> str:
        return " ".join(self._word() for _ in range(self.randint(0, 9)))

    def path(self, is_secret: bool) -> str:
        """Generate a file path. Most are neutral, and the rest correlate with the label."""
        folder_pools = (
            self._dictionary,
            sorted(SETTINGS_PATH_WORDS),
            sorted(FIXTURE_PATH_WORDS),
        )
        folders = self.choices(folder_pools, (6, 3, 1) if is_secret else (6, 1, 3))[0]
        return f"{self.choice(folders)}/{self._word()}"

    def _word(self) -> str:
        return self.choice(self._dictionary)

    def _drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def _fragment(self) -> str:
        return self._drawn(_ALPHANUMERIC + "!#%*", 3, 8)

    def _phrase(self, generate_part: Callable[[], str]) -> str:
        separator = self.choice((" ", " ", ",", ";", ", "))
        return separator.join(generate_part() for _ in range(self.randint(2, 6)))

    def _assigned(
        self,
        keywords: frozenset[str],
        value: str,
        templates: Sequence[str] = _ASSIGNMENT_TEMPLATES,
    ) -> str:
        name = self.choice(("", "", "api_", f"{self._word()}_")) + self.choice(
            sorted(keywords)
        )
        return self.choice(templates).format(self.choice((name, name.upper())), value)

    def _digest(self) -> str:
        group_lengths = self.choice(((32,), (40,), (40,), (64,), (8, 4, 4, 4, 12)))
        return "-".join(self._drawn(_HEX, length, length) for length in group_lengths)

    def _random_text(self) -> str:
        alphabet = self.choice(
            (_ALPHANUMERIC, _BASE64, string.ascii_lowercase + string.digits)
        )
        return self._drawn(alphabet, 16, 64)

    def _branded(self) -> str:
        return self.choice(
            (
                self.choice(_TOKEN_PREFIXES) + self._drawn(_ALPHANUMERIC, 24, 48),
                self.choice(_TOKEN_PREFIXES)
                + self._drawn(_ALPHANUMERIC + "-_", 32, 64),
                "AKIA" + self._drawn(string.ascii_uppercase + "234567", 16, 16),
                "eyJ"
                + ".".join(self._drawn(_ALPHANUMERIC + "-_", 20, 80) for _ in range(3)),
            )
        )

    def _password(self) -> str:
        word_based = (
            self._word().capitalize()
            + self._drawn(string.digits, 1, 4)
            + self.choice("!#$%*")
        )
        return self.choice((word_based, self._drawn(_ALPHANUMERIC + "!#%*", 8, 24)))

    def _placeholder(self) -> str:
        name = self.choice(sorted(SECRET_WORDS))
        example_word = self.choice(sorted(EXAMPLE_WORDS))
        return self.choice(
            (
                self.choice("_-").join(
                    (example_word, name, self.choice(("here", "value", "goes_here")))
                ),
                self.choice("xX*0") * self.randint(6, 40),
                (string.digits + _ALPHANUMERIC)[: self.randint(10, 36)],
                f"${{{name.upper()}_{self._word().upper()}}}",
                f"<{example_word}-{name}>",
                f"[{name.upper()}]",
                f"{self._word()}.{self._word()}{self.choice(('', '(', '['))}",
                self._word(),
            )
        )

    def _compound(self) -> str:
        words = [self._word() for _ in range(self.randint(2, 6))]
        if self.random() < 0.25:
            return "".join(map(str.capitalize, words))
        if self.random() < 0.25:
            words.append(self._drawn(string.digits, 1, 4))
        joined = self.choice(("", "", "", "_", "-", "/")).join(words)
        return self.choice((joined, joined.capitalize(), joined[2:-2]))

    def _figure(self) -> str:
        parts = (self._drawn(string.digits, 2, 8) for _ in range(self.randint(1, 5)))
        return self.choice(("", "-", ".", "/")).join(parts)
