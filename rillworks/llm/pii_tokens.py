"""Tokenizer for PII detection. Tokens are stored as offsets and converted to strings only on demand."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rillworks.llm.arrays import TokenizedTexts, lengths_to_offsets, split_words

# Character type bit flags. A joiner is part of a token only when it is between two letters or digits.
LOWER, UPPER, DIGIT, AT, JOINER, STOP, SIGN, COMMA = (1 << bit for bit in range(8))
_GAP_MASK = np.uint8(STOP | SIGN | COMMA)
_JOINERS = "._-+@"
_DOMAIN = re.compile("@[^ ]*")

N_LETTER_CLASSES = 256


class Tokens(NamedTuple):
    """A text's code points and the start and end offsets of its tokens.

    ``contents`` holds the combined character flags of each token and the gap after it. ``initials`` holds the letter
    class of each token's first character, which is the same for all tokens with the same normalised form.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    contents: np.ndarray
    initials: np.ndarray

    def resembling(self, words: Collection[str]) -> np.ndarray:
        """Return a mask of tokens matching any of ``words`` (lowercase Latin) on length and first and last letter."""
        classes = _letter_classes()
        length_cap = max(map(len, words)) + 1
        signatures = np.zeros(
            (length_cap + 1, N_LETTER_CLASSES, N_LETTER_CLASSES), bool
        )
        for word in words:
            signatures[len(word), classes[ord(word[0])], classes[ord(word[-1])]] = True
        lengths = np.minimum(self.ends - self.starts, length_cap)
        last_classes = classes.take(self.codes[self.ends - 1])
        return signatures[lengths, self.initials, last_classes]

    def look_up(self, mask: np.ndarray, word_to_id: Mapping[str, int]) -> np.ndarray:
        """Map each selected token, lowercased, to its uint8 id in ``word_to_id``. All other tokens get 0."""
        words = _words(self._spelled(mask).lower())
        ids = np.zeros(len(mask), np.uint8)
        indices = pc.index_in(
            words.vocabulary, pa.array(list(word_to_id), pa.large_string())
        ).fill_null(len(word_to_id))
        ids[mask] = np.array([*word_to_id.values(), 0], np.uint8)[indices.to_numpy()][
            words.ids
        ]
        return ids

    def forms(self, mask: np.ndarray) -> TokenizedTexts:
        """Normalise the selected tokens by lowercasing them and removing joiners and email domains."""
        text = _DOMAIN.sub("", self._spelled(mask).lower())
        for joiner in _JOINERS:
            text = text.replace(joiner, "")
        return _words(text)

    def _spelled(self, mask: np.ndarray) -> str:
        """Concatenate the selected tokens, each followed by a space."""
        bounds = np.column_stack([self.starts[mask], self.ends[mask] + 1]).ravel()
        # Runs alternate between skipped characters and selected tokens.
        run_lengths = np.diff(bounds, prepend=0, append=len(self.codes))
        selected_codes = self.codes[
            np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        ]
        selected_codes[np.cumsum(run_lengths[1::2]) - 1] = ord(" ")
        return str(selected_codes, "utf-32-le")


def find_tokens(text: str) -> Tokens:
    """Tokenize ``text``, appending a space so that the last token is also followed by a gap."""
    codes = np.frombuffer(f"{text} ".encode("utf-32-le"), np.uint32)
    flags = _character_kinds()[codes]
    in_token = (flags & (LOWER | UPPER | DIGIT)) > 0
    in_token[1:-1] |= (flags[1:-1] & JOINER > 0) & in_token[:-2] & in_token[2:]
    # Only joiners can appear in both tokens and gaps.
    joiner_idx = np.flatnonzero(flags & JOINER > 0)
    flags[joiner_idx] &= np.where(in_token[joiner_idx], ~_GAP_MASK, _GAP_MASK)
    starts, ends = (
        np.flatnonzero(np.diff(in_token, prepend=False, append=False)).reshape(-1, 2).T
    )
    return Tokens(
        codes,
        starts,
        ends,
        np.bitwise_or.reduceat(flags, starts),
        _letter_classes().take(codes[starts]),
    )


def _words(text: str) -> TokenizedTexts:
    return split_words(pa.array([text], pa.large_string()))


def _all_characters() -> np.ndarray:
    return np.arange(0x110000, dtype=np.uint32).view("U1")


@cache
def _character_kinds() -> np.ndarray:
    characters = _all_characters()
    flags = np.zeros(len(characters), np.uint8)
    for flag, predicate in (
        (LOWER, np.strings.isalpha),
        (UPPER, np.strings.isupper),
        (DIGIT, np.strings.isdigit),
    ):
        flags[predicate(characters)] = flag
    for flag, members in (
        (JOINER, _JOINERS),
        (AT, "@"),
        (STOP, ".!?\n"),
        (SIGN, ":="),
        (COMMA, ","),
    ):
        flags[list(map(ord, members))] |= flag
    return flags


@cache
def _letter_classes() -> np.ndarray:
    """Build a lookup table from code point to case-insensitive uint8 letter class."""
    lower_codes = np.arange(0x110000, dtype=np.uint32)
    upper_codes = np.flatnonzero(np.strings.istitle(_all_characters()))
    lower_codes[upper_codes] = [ord(chr(code).lower()[0]) for code in upper_codes]
    return (lower_codes % N_LETTER_CLASSES).astype(np.uint8)
