"""PII detection using regex patterns and a skip-chain conditional random field (Sutton and McCallum, 2004).

The CRF's nodes are tokens containing an uppercase letter, a digit or an @, cued tokens (those that follow a cue word or
match a pattern), and all other mentions of cued tokens in the same text; the rest is context. Chain edges connect
adjacent nodes. Skip edges connect mentions with the same normalised form (ignoring case, punctuation and email domain)
at any distance. Each mention links to a single anchor, the first mention with the strongest cue, so the edge count is
linear in the text length. A name introduced once by a title is therefore labelled throughout its document.

A bare token (no uppercase letter, digit or @) is indistinguishable from an ordinary word. Its skip edges therefore only
propagate beliefs away from the anchor; otherwise frequency alone could get a word labelled as a name.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rillworks.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from rillworks.llm.blocks import Columns, map_blocks
from rillworks.llm.crf import Crf, Graph
from rillworks.llm.pii_examples import Example, generate_synthetic_examples
from rillworks.llm.pii_patterns import Span, find_pattern_spans
from rillworks.llm.pii_tokens import (
    AT,
    COMMA,
    DIGIT,
    N_LETTER_CLASSES,
    SIGN,
    STOP,
    UPPER,
    Tokens,
    find_tokens,
)
from rillworks.llm.tables import select_id_and_text

LABELS = ("other", "contact", "name", "number", "secret")
TRAINING_EXAMPLES = 800

# Cue words that typically precede PII, grouped by the kind of value they introduce.
_CUES = (
    "mr mrs ms miss dr prof herr frau mme mlle monsieur madame sr sra señor señora",
    "dear regards sincerely signed attn",
    "name named surname nom nombre",
    "password passwd passphrase pwd secret token key apikey api_key bearer",
    "account iban passport ssn card",
    "pin cvv",
)
_CUE_NO = {
    word: cue_id for cue_id, words in enumerate(_CUES, 1) for word in words.split()
}
_TITLE = _CUE_NO["dr"]
_CUE_WINDOW = 3

# Copulas, which can link a cue to its value, and other function words. In lowercase they get their own shape feature.
_COPULAS = frozenset("is was ist lautet est es".split())
_FUNCTION_WORDS = _COPULAS | frozenset(
    """a about after all also an and any are as at be because been before but by can could did do does for from had has
    have he her here him his how i if in into it its may me must my no not now of on only or our out over s she should
    so some than that the their them then there these they this those to too under until up us very we were what when
    where which while who why will with would you your
    aber als am auch auf aus bei das dem den der des die ein eine er für hat ich im mit nach nicht oder sich sie sind
    und vom von war wie wir wird zu zum zur
    à au aux avec ce d dans de du elle en et il je l la le les mais ne nous ou par pas pour que qui sont sur un une vous
    al como con del el ella las lo los o para pero por se su sus una y""".split()
)
_FUNCTION_WORD, _COPULA = 1, 2
_GRAMMAR = dict.fromkeys(_FUNCTION_WORDS, _FUNCTION_WORD) | dict.fromkeys(
    _COPULAS, _COPULA
)

_LENGTH_CLASSES = (3, 7, 11, 22)
_N_SHAPES = 8 * (len(_LENGTH_CLASSES) + 1)
_SLOT_SIZE = _N_SHAPES * 2 * (len(_CUES) + 1)
# Edge types. Edges with a bare endpoint have their own types; other skip edges are split by whether the anchor is cued.
_CHAIN, _PLAIN_SKIP, _CUED_SKIP, _BARE_SKIP, _BARE_CHAIN = range(5)


def train(examples: Sequence[Example]) -> Crf:
    """Train the CRF on a bounded list of (text, spans) examples. Span kinds must be in ``LABELS``."""
    texts = [text for text, _ in examples]
    pattern_spans = [find_pattern_spans(text) for text in texts]
    nodes = _build_token_graph(texts, pattern_spans)
    labels = np.where(
        _overlaps_spans(nodes.origins, nodes.starts, nodes.ends, pattern_spans),
        LABELS.index("contact"),
        0,
    )
    for label, kind in enumerate(LABELS):
        label_spans = [
            [span for span in spans if span.kind == kind] for _, spans in examples
        ]
        labels[
            _overlaps_spans(nodes.origins, nodes.starts, nodes.ends, label_spans)
        ] = label
    return Crf.fit(
        nodes.graph,
        labels,
        nodes.graph.features.shape[1] * _SLOT_SIZE,
        len(LABELS),
        _PLAIN_SKIP,
    )


def train_on_corpus(documents: DataFrame, n_examples: int = TRAINING_EXAMPLES) -> Crf:
    """Train the CRF on an unlabelled corpus by injecting synthetic PII into ``n_examples`` passages."""
    return train(generate_synthetic_examples(documents, n_examples))


def find_personal_data(documents: DataFrame, model: Crf) -> DataFrame:
    """Return doc_id and PII ``spans`` of (kind, start, end) for each (doc_id, text) row. Offsets are in code points.

    Pattern matches (email, ip, card, phone) come first and are always kept. CRF spans (contact, name, number, secret)
    follow and never overlap them. Null and empty texts have no spans, and each text is processed as one graph
    regardless of length. Duplicate rows are preserved, ids may be null or non-unique, and empty input returns no
    rows. Does not shuffle.
    """

    def detect_in_block(block: pa.RecordBatch) -> Columns:
        return block["doc_id"], detect_spans(block["text"].to_pylist(), model)

    schema = "doc_id bigint, spans array<struct<kind:string,start:int,end:int>>"
    return map_blocks(select_id_and_text(documents), detect_in_block, schema)


def detect_spans(texts: Sequence[str], model: Crf) -> list[list[Span]]:
    pattern_spans = [find_pattern_spans(text) for text in texts]
    nodes = _build_token_graph(texts, pattern_spans)
    labels = model.marginals(nodes.graph).argmax(axis=0)
    labels[_overlaps_spans(nodes.origins, nodes.starts, nodes.ends, pattern_spans)] = 0
    src, dst = np.hstack(
        [nodes.graph.edges[edge_type] for edge_type in (_CHAIN, _BARE_CHAIN)]
    )
    continues_span = np.zeros(len(labels) + 1, bool)
    continues_span[dst] = labels[src] == labels[dst]

    crf_spans: list[list[Span]] = [[] for _ in texts]
    first_nodes = np.flatnonzero((labels > 0) & ~continues_span[:-1])
    last_nodes = np.flatnonzero((labels > 0) & ~continues_span[1:])
    for first, last in zip(first_nodes, last_nodes, strict=True):
        offset = nodes.origins[nodes.owners[first]]
        span = Span(
            LABELS[labels[first]],
            int(nodes.starts[first] - offset),
            int(nodes.ends[last] - offset),
        )
        crf_spans[nodes.owners[first]].append(span)
    return [
        matched + sorted(predicted)
        for matched, predicted in zip(pattern_spans, crf_spans, strict=True)
    ]


class _TokenGraph(NamedTuple):
    """CRF graph for a batch of texts, with node and text offsets into the concatenated batch."""

    graph: Graph
    origins: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _build_token_graph(
    texts: Sequence[str], pattern_spans: Sequence[Sequence[Span]]
) -> _TokenGraph:
    # Prepend padding tokens to each text so that cue windows never cross text boundaries.
    padding = "\nx" * _CUE_WINDOW + "\n"
    joined = "".join(padding + text for text in texts) + padding
    text_offsets = lengths_to_offsets(
        [len(padding) + len(text) for text in texts]
    ) + len(padding)
    tokens = find_tokens(joined)
    starts = tokens.starts
    ends = tokens.ends
    char_flags = tokens.contents
    first_tokens = np.searchsorted(starts, text_offsets)
    text_ids = lengths_to_parent_indices(np.diff(first_tokens, prepend=0)) - 1
    in_text = np.ones(len(starts), bool)
    in_text[first_tokens[:, None] - np.arange(1, _CUE_WINDOW + 1)] = False

    cue_ids = tokens.look_up(tokens.resembling(_CUE_NO), _CUE_NO)
    is_cue, is_bare = cue_ids > 0, (char_flags & (UPPER | DIGIT | AT)) == 0
    is_match, after_stop = (
        _overlaps_spans(text_offsets, starts, ends, pattern_spans),
        (np.roll(char_flags, 1) & STOP) > 0,
    )
    is_adjacent = (
        (starts - np.roll(ends, 1) == 1)
        & ~after_stop
        & (is_bare == np.roll(is_bare, 1))
    )
    is_cued = in_text & (
        is_match
        | np.roll(is_cue, 1)
        | np.roll(is_cue, 2)
        | (is_adjacent & np.roll(is_cue, 3))
    )
    node_idx, group_ids = _find_mentions(tokens, text_ids, in_text, is_bare, is_cued)
    is_bare_node = np.zeros(len(starts), bool)
    is_bare_node[node_idx] = is_bare[node_idx]
    word_classes = tokens.look_up(is_bare_node | np.roll(is_bare_node, -1), _GRAMMAR)
    is_bare, is_cued, is_match, after_stop = (
        is_bare[node_idx],
        is_cued[node_idx],
        is_match[node_idx],
        after_stop[node_idx],
    )

    cues = [cue_ids[node_idx - lag].astype(int) for lag in range(1, _CUE_WINDOW + 1)]
    is_chained = (
        np.r_[False, np.diff(node_idx) == 1][: len(node_idx)] & is_adjacent[node_idx]
    )
    contexts = [
        0,
        is_match,
        *(
            2 * cue + (is_chained if lag else after_stop)
            for lag, cue in enumerate(cues)
        ),
    ]
    # For bare tokens, only context distinguishes "password: swordfish" from "password manager".
    after_sign = (char_flags[node_idx - 1] & SIGN) > 0
    after_copula = word_classes[node_idx - 1] == _COPULA
    before_comma = (char_flags[node_idx] & COMMA) > 0
    is_function_word = word_classes > 0
    context_flags = (
        (0, after_sign),
        (0, before_comma),
        (1, after_copula),
        (2, is_function_word[node_idx - 1]),
    )
    contexts += [is_bare * (2 * cues[lag] + flag) for lag, flag in context_flags]
    lengths = ends[node_idx] - starts[node_idx]
    coarse_shapes = np.where(
        is_bare & is_function_word[node_idx], 0, char_flags[node_idx] % 8
    ).astype(int)
    shapes = coarse_shapes + 8 * np.searchsorted(_LENGTH_CLASSES, lengths, side="right")
    # Use column-major order because the CRF reads features one slot at a time.
    features = np.empty((len(node_idx), 2 * len(contexts)), int, order="F")
    for slot, (context, shape) in enumerate(product(contexts, (shapes, coarse_shapes))):
        features[:, slot] = _SLOT_SIZE * slot + _N_SHAPES * context + shape

    has_strong_cue = is_cued & (
        ~is_bare | is_match | after_sign | after_copula | (cues[0] == _TITLE)
    )
    anchors = _find_anchors(group_ids, is_cued, has_strong_cue)
    skip_nodes = np.flatnonzero(
        (anchors != np.arange(len(node_idx))) & (lengths >= _LENGTH_CLASSES[0])
    )
    edge_types = np.select(
        [is_bare | is_bare[anchors], is_cued[anchors]],
        [_BARE_SKIP, _CUED_SKIP],
        _PLAIN_SKIP,
    )[skip_nodes]
    skips_by_type = (
        skip_nodes[edge_types == edge_type]
        for edge_type in (_PLAIN_SKIP, _CUED_SKIP, _BARE_SKIP)
    )
    chain = np.flatnonzero(is_chained & ~is_bare)
    bare_chain = np.flatnonzero(is_chained & is_bare)
    edges = (
        (chain - 1, chain),
        *((anchors[mentions], mentions) for mentions in skips_by_type),
        (bare_chain - 1, bare_chain),
    )
    return _TokenGraph(
        Graph(features, edges, one_way=(_BARE_SKIP,)),
        text_offsets,
        text_ids[node_idx],
        starts[node_idx],
        ends[node_idx],
    )


def _find_mentions(
    tokens: Tokens,
    text_ids: np.ndarray,
    in_text: np.ndarray,
    is_bare: np.ndarray,
    is_cued: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's token index and group id, grouping nodes by text and normalised form."""
    # A bare token is a node only if it shares a cued token's normalised form, so prefilter on the first letter.
    is_candidate = in_text & (
        ~is_bare | _is_in(text_ids * N_LETTER_CLASSES + tokens.initials, is_cued)
    )
    forms = tokens.forms(is_candidate)
    candidate_idx = np.flatnonzero(is_candidate)
    group_ids = text_ids[candidate_idx] * len(forms.vocabulary) + forms.ids
    is_node = ~is_bare[candidate_idx] | _is_in(group_ids, is_cued[candidate_idx])
    return candidate_idx[is_node], group_ids[is_node]


def _is_in(keys: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur in ``keys[mask]``."""
    return pc.is_in(keys, pa.array(keys[mask])).to_numpy(zero_copy_only=False)


def _find_anchors(
    group_ids: np.ndarray, is_cued: np.ndarray, has_strong_cue: np.ndarray
) -> np.ndarray:
    """Return each node's anchor: the first mention in its group, preferring a strong cue, then any cue."""
    order = np.lexsort((~is_cued, ~has_strong_cue, group_ids))
    return order[np.searchsorted(group_ids[order], group_ids)]


def _overlaps_spans(
    text_offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    spans: Sequence[Sequence[Span]],
) -> np.ndarray:
    """Return a boolean mask of the nodes that overlap a span in their text."""
    overlaps = np.zeros(len(starts), bool)
    for offset, text_spans in zip(text_offsets, spans, strict=False):
        for span in text_spans:
            overlaps[
                ends.searchsorted(offset + span.start, "right") : starts.searchsorted(
                    offset + span.end
                )
            ] = True
    return overlaps
