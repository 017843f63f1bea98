"""Byte-level BPE as a single-pass streaming transducer with bounded memory.

Appending bytes to a text can change how its suffix is merged, but the effect is bounded: each step
backwards requires a later merge rule than the previous one. The merge list therefore has a finite
lookahead, and a token that ends at least that far before the last byte read is final. See Berglund
and van der Merwe, "Formalizing BPE tokenization", NCMA 2023.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, count, pairwise

import regex
from tokenizers.pre_tokenizers import ByteLevel

# Splits text into pieces that merges never cross: contractions, words, numbers, symbols and spaces.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?[^\s{letter}{number}]+|\s+(?!\S)|\s+"
# A piece this long is a run of one character class, so further input cannot change its type.
_LONG_PIECE_THRESHOLD = 32
_MAX_CACHED_PIECES = 2**19
_NO_MERGE_RANK = 2**29
_IDS_PER_BATCH = 4096

Merges = Mapping[tuple[int, int], tuple[int, int]]


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary mapping token ids to bytes, and mergeable id pairs to (rank, merged id)."""

    spellings: Sequence[bytes]
    byte_ids: Sequence[int]
    merges: Merges
    special_ids: Mapping[str, int]
    lookahead: int
    recent_letters: str

    @classmethod
    def from_json(cls, json_text: str) -> Vocabulary:
        """Parse the `tokenizers` JSON format. Raises ValueError for unsupported models."""
        config = json.loads(json_text)
        _validate_byte_level_bpe(config)
        token_to_id = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        token_bytes = [b""] * (
            max(chain(token_to_id.values(), special_ids.values())) + 1
        )
        for token, token_id in (token_to_id | special_ids).items():
            is_special = token in special_ids
            token_bytes[token_id] = (
                token.encode() if is_special else bytes(map(char_to_byte.get, token))
            )
        merges = {}
        for rank, rule in enumerate(config["model"]["merges"]):
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            merges[token_to_id[left], token_to_id[right]] = (
                rank,
                token_to_id[left + right],
            )
        byte_ids = [token_to_id[char] for char in alphabet]
        lookahead = compute_lookahead_bytes(merges, token_bytes)
        return cls(
            token_bytes,
            byte_ids,
            merges,
            special_ids,
            lookahead,
            _find_newer_unicode_chars(),
        )


def compute_lookahead_bytes(merges: Merges, token_bytes: Sequence[bytes]) -> int:
    """Return the maximum number of trailing bytes whose tokens can change with further input.

    If a rule's right token can change, so can its left token and the merged token, which start
    earlier by the left token's length. Rules apply in order, so one pass finds the longest chain.
    """
    lookaheads: defaultdict[int, int] = defaultdict(int)
    for (left, right), (_, merged) in merges.items():
        if merged in lookaheads:
            raise ValueError(
                "Streaming needs each token to be made once, before it is used"
            )
        lookaheads[left] = lookaheads[merged] = max(
            lookaheads[left], len(token_bytes[left]) + lookaheads[right]
        )
    return max(lookaheads.values(), default=0)


def _validate_byte_level_bpe(config: Mapping) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported_settings = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, model_options),
        *(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        ),
    ]
    if (
        "merges" not in model
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_settings)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def _byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, else the next free code point from U+0100."""
    fallback_chars = map(chr, count(256))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in chars
    ]


def _find_newer_unicode_chars() -> str:
    """Find letters and numbers known to `regex` but not to the tokenizer's older Unicode tables.

    The tokenizer treats them as symbols, so they must be split as symbols here too.
    """
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    alphanumeric_chars = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    unassigned_chars = (
        char for char in alphanumeric_chars if unicodedata.category(char) == "Cn"
    )
    return "".join(
        char
        for char in unassigned_chars
        if len(pre_tokenizer.pre_tokenize_str("!" + char)) == 1
    )


class _PieceCache(dict):
    """Cache of packed token ids by piece. Stores only short pieces and is cleared when full."""

    def __init__(self, encode: Callable[[bytes], list[int]]) -> None:
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array("i", self._encode(piece.encode())).tobytes()
        if len(self) == _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) < _LONG_PIECE_THRESHOLD:
            self[piece] = packed_ids
        return packed_ids


class Encoder:
    """Streaming encoder that reads `chunk_chars` characters at a time, with bounded memory."""

    def __init__(self, vocabulary: Vocabulary, chunk_chars: int = 8192) -> None:
        self.vocabulary = vocabulary
        self._chunk_chars = chunk_chars
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._packed_ids = _PieceCache(self._finish).__getitem__
        self._window = 2 * (vocabulary.lookahead + max(map(len, vocabulary.spellings)))
        self._rank_after: list[dict[int, int]] = [
            {} for _ in range(len(vocabulary.spellings) + 1)
        ]
        for (left, right), (rank, _) in vocabulary.merges.items():
            self._rank_after[left][right] = rank
        self._result_of = dict(vocabulary.merges.values())

        # The regex that excludes newer Unicode characters is slower, so use it only if they occur.
        newer_chars = vocabulary.recent_letters or chr(sys.maxunicode)
        self._may_be_recent = re.compile(f"[{newer_chars[0]}-{newer_chars[-1]}]").search
        self._recent = frozenset(newer_chars)
        self._usual_pieces = regex.compile(
            _PRETOKENIZE_PATTERN.format(letter=r"\p{L}", number=r"\p{N}")
        )
        letter_class, number_class = (
            rf"[\p{{{category}}}--[{newer_chars}]]" for category in "LN"
        )
        self._older_pieces = regex.compile(
            _PRETOKENIZE_PATTERN.format(letter=letter_class, number=number_class),
            regex.V1,
        )

    def stream(self, text: str) -> Iterator[Sequence[int]]:
        """Yield token ids in small batches as soon as further input cannot change them."""
        start = 0
        for special_match in self._special.finditer(text):
            yield from self._stream_ordinary(text, start, special_match.start())
            yield [self.vocabulary.special_ids[special_match.group()]]
            start = special_match.end()
        yield from self._stream_ordinary(text, start, len(text))

    def _stream_ordinary(
        self, text: str, start: int, end: int
    ) -> Iterator[Sequence[int]]:
        """Encode a span that contains no special tokens.

        Unsplit text and the pending bytes of an incomplete piece are buffered between chunks.
        """
        pending_text, pending_bytes = "", b""
        for chunk_start in range(start, end, self._chunk_chars):
            chunk_end = min(chunk_start + self._chunk_chars, end)
            pieces = self._split(pending_text + text[chunk_start:chunk_end])
            # The last piece may grow. If short, it may also join the previous piece, as in 'll.
            in_long_piece = chunk_end < end and len(pieces[-1]) >= _LONG_PIECE_THRESHOLD
            num_pending = (
                0 if chunk_end == end else 1 if in_long_piece else min(2, len(pieces))
            )
            complete_pieces = pieces[: len(pieces) - num_pending]
            pending_text = "".join(pieces[len(pieces) - num_pending :])
            if complete_pieces and pending_bytes:
                yield self._finish(pending_bytes + complete_pieces.pop(0).encode())
                pending_bytes = b""
            yield array("i", b"".join(map(self._packed_ids, complete_pieces)))
            if in_long_piece:
                stable_ids, pending_bytes = self._settle(
                    pending_bytes + pending_text[:-2].encode()
                )
                pending_text = pending_text[-2:]
                yield stable_ids

    def _split(self, text: str) -> list[str]:
        has_newer_chars = self._may_be_recent(text) and not self._recent.isdisjoint(
            text
        )
        return (self._older_pieces if has_newer_chars else self._usual_pieces).findall(
            text
        )

    def _finish(self, piece: bytes) -> list[int]:
        """Encode a piece, or its remaining bytes, once its end is known."""
        if len(piece) <= self._window:
            return self._merge(piece)
        stable_ids, remainder = self._settle(piece)
        return stable_ids + self._merge(remainder) if remainder else stable_ids

    def _settle(self, piece: bytes) -> tuple[list[int], bytes]:
        """Encode the stable prefix of a piece using a sliding window.

        A token is stable if it ends at least `lookahead` bytes before the end of the window.
        Returns the stable token ids and the remaining bytes, which span less than half a window.
        """
        stable_ids = []
        offset = 0
        end = 0
        token_bytes = self.vocabulary.spellings
        while end < len(piece):
            end = min(offset + self._window, len(piece))
            for token_id in self._merge(piece[offset:end]):
                if (
                    offset + len(token_bytes[token_id])
                    > end - self.vocabulary.lookahead
                ):
                    break
                stable_ids.append(token_id)
                offset += len(token_bytes[token_id])
        return stable_ids, piece[offset:]

    def _merge(self, window: bytes) -> list[int]:
        """Apply merges by rank, leftmost first. A trailing -1 is the sentinel for both ends."""
        merge_ranks = self._rank_after
        byte_ids = self.vocabulary.byte_ids
        tokens = [*map(byte_ids.__getitem__, window), -1]
        ranks = [
            merge_ranks[left].get(right, _NO_MERGE_RANK)
            for left, right in pairwise(tokens)
        ]
        while (min_rank := min(ranks)) != _NO_MERGE_RANK:
            index = ranks.index(min_rank)
            tokens[index] = merged = self._result_of[min_rank]
            del tokens[index + 1], ranks[index]
            ranks[index] = merge_ranks[merged].get(tokens[index + 1], _NO_MERGE_RANK)
            ranks[index - 1] = merge_ranks[tokens[index - 1]].get(
                merged, _NO_MERGE_RANK
            )
        return tokens[:-1]


def decode_stream(vocabulary: Vocabulary, ids: Sequence[int]) -> Iterator[str]:
    """Yield decoded text in chunks, buffering only an incomplete UTF-8 sequence between them."""
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    token_bytes = vocabulary.spellings
    for start in range(0, len(ids), _IDS_PER_BATCH):
        batch = ids[start : start + _IDS_PER_BATCH]
        yield decoder.decode(b"".join([token_bytes[token_id] for token_id in batch]))
    yield decoder.decode(b"", final=True)
