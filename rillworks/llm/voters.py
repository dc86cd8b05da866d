"""Lexicons, regex patterns and vectorised term matching for the toxicity labelling functions.

A term is a lower-case word, or a stem of four to seven letters followed by ``*``.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rillworks.llm.arrays import TokenizedTexts, split_words

STEM_LENGTHS = (4, 5, 6, 7)

# Common abusive English terms by category. Terms in other languages are learnt from the labelled rows.
SEED_LEXICONS = {
    "insults": "clown cretin creep dumb fool freak idiot* imbecile jerk loser* moron* stupid*".split(),
    "contempt": "disgusting filth* garbage pathetic scum* trash ugly useless vermin vile worthless".split(),
    "profanity": "asshole bastard bitch* bullshit crap damn dickhead fuck* shit shitty".split(),
    "violence": "exterminate kill lynch murder slaughter stab strangle".split(),
}

# Polite terms, which count as evidence against toxicity.
COURTESY_TERMS = "appreciate grateful kindly please sorry thank* welcome".split()

# Patterns for hostile phrases and writing styles, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such |so |nothing but |just |a total )",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|go die|kill yourself|nobody likes you|hate you)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)",
    "shouting": r"(?:[A-Z]{3,}[^A-Za-z]+){3}",
    "exclaiming": r"[!?]!",
}

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Lower-case the texts and split them on ASCII whitespace and punctuation."""
    lowered = pc.utf8_lower(texts)
    validity, offsets, content = lowered.buffers()
    without_punctuation = pa.py_buffer(
        content.to_pybytes().translate(_PUNCTUATION_TO_SPACES)
    )
    return split_words(
        pa.Array.from_buffers(
            lowered.type, len(lowered), [validity, offsets, without_punctuation]
        )
    )


def term_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems at each length. A stem is null if the word is too short."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        stems = pc.utf8_rpad(
            pc.utf8_slice_codeunits(vocabulary, 0, length), length + 1, "*"
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def drop_subsumed_terms(terms: Iterable[str]) -> list[str]:
    """Return the sorted terms, dropping any already covered by a stem in ``terms`` to avoid double counting."""
    unique_terms = set(terms)
    stems = {
        term: {f"{term.rstrip('*')[:length]}*" for length in STEM_LENGTHS} - {term}
        for term in unique_terms
    }
    return sorted(term for term in unique_terms if unique_terms.isdisjoint(stems[term]))


def term_counts(words: TokenizedTexts, terms: Sequence[str]) -> np.ndarray:
    """Count the occurrences of each term in each text. ``terms`` must be distinct."""
    search_terms = pa.array(terms, words.vocabulary.type)
    # Prefilter by prefix, since few words share one with any term.
    matches_prefix = pc.is_in(
        *(
            pc.utf8_slice_codeunits(values, 0, STEM_LENGTHS[0])
            for values in (words.vocabulary, search_terms)
        )
    )
    positions = np.flatnonzero(matches_prefix.to_numpy(zero_copy_only=False)[words.ids])
    text_indices = np.searchsorted(np.cumsum(words.lengths), positions, side="right")
    counts = np.zeros((len(words.lengths), len(terms)), np.float32)
    for forms in term_forms(words.vocabulary.take(words.ids[positions])):
        term_indices = pc.index_in(forms, search_terms).fill_null(-1).to_numpy()
        is_match = term_indices >= 0
        np.add.at(counts, (text_indices[is_match], term_indices[is_match]), 1)
    return counts


def lexicon_counts(
    counts: np.ndarray, terms: Sequence[str], lexicons: Sequence[Sequence[str]]
) -> np.ndarray:
    """Sum the per-term ``counts`` by lexicon."""
    return (
        counts
        @ np.array(
            [np.isin(terms, list(lexicon)) for lexicon in lexicons], np.float32
        ).T
    )


def pattern_votes(texts: pa.Array) -> np.ndarray:
    matches = (
        pc.match_substring_regex(texts, pattern) for pattern in PATTERNS.values()
    )
    return np.column_stack([match.to_numpy(zero_copy_only=False) for match in matches])
