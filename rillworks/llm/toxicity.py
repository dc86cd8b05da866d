"""Toxicity scoring with weak supervision.

Lexicon- and regex-based labelling functions vote on every document. A generative label model estimates their
accuracies and correlations from the votes and converts the votes into posterior labels. The posteriors are then used
to select terms and train a logistic regression, so the classifier also learns words that no labelling function covers.

Manual labels are optional. They add lexicons for the languages in the corpus and anchor the label model.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, lit, rtrim, struct

from rillworks.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    flatten_to_numpy,
    lengths_to_parent_indices,
)
from rillworks.llm.blocks import Columns, map_blocks
from rillworks.llm.joins import split_documents, with_texts
from rillworks.llm.label_model import LabelModel
from rillworks.llm.tables import (
    ROW_KEY_SCHEMA,
    CheckpointStore,
    select_id_and_text,
    row_key,
    sample_rows,
)
from rillworks.llm.voters import (
    COURTESY_TERMS,
    PATTERNS,
    SEED_LEXICONS,
    tokenize_words,
    drop_subsumed_terms,
    lexicon_counts,
    pattern_votes,
    term_counts,
    term_forms,
)
from rillworks.operators.small_tables import create_empty_table

_SEED_TERMS = sorted(chain(*SEED_LEXICONS.values()))
_LEARNT_LEXICONS = 4
_HITS_TO_COVER = 2
_MAX_HITS_COUNTED = 5
_L2_PENALTY = 0.1
_NEWTON_STEPS = 15

# Number of candidate terms whose hit counts are held in memory at once. Does not affect which terms are selected.
_TERMS_PER_FETCH = 1000

# Labelling functions over all abuse lexicons combined. Each requires two hits and this fraction of a text's words.
_DENSITY_THRESHOLDS = {
    "repeated_abuse": 0,
    "frequent_abuse": 0.003,
    "dense_abuse": 0.01,
}

LABELLING_FUNCTIONS = (
    *_DENSITY_THRESHOLDS,
    *SEED_LEXICONS,
    *(f"learnt_{i}" for i in range(_LEARNT_LEXICONS)),
    "courtesy",
    *PATTERNS,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The label model uses all documents; terms and weights use a sample of distinct texts.

    The sample contains at most ``sample_size`` labelled rows and as many unlabelled rows. A term must occur in at
    least ``min_texts`` toxic texts, which must account for at least ``min_precision`` of its occurrences. Manual
    labels and posteriors each contribute at most ``max_terms`` terms.
    """

    sample_size: int = 10_000
    max_terms: int = 200
    min_texts: int = 3
    min_precision: float = 0.75


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier. The estimates in ``label_model`` follow the order of ``LABELLING_FUNCTIONS``."""

    learnt_terms: Sequence[str]
    weights: np.ndarray
    label_model: LabelModel


def train(
    documents: DataFrame,
    labels: DataFrame | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a toxicity model on ``documents`` (doc_id, text) and optional ``labels`` (doc_id, toxic).

    Null labels and labels with no matching document are ignored. An id with conflicting labels is treated as toxic.
    If there are no documents, the model classifies every text as non-toxic.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    labels = (
        create_empty_table(spark, "doc_id bigint, toxic int")
        if labels is None
        else labels
    )
    known_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy(
        col("doc_id").cast("bigint").alias("doc_id")
    )
    with CheckpointStore(spark) as checkpoints:
        known_labels = checkpoints.store(
            known_labels.agg(F.max(col("toxic").cast("double")).alias("label"))
        )
        sample = checkpoints.store(_sample(texts, known_labels, config.sample_size))
        supervised_terms = _select_discriminative_terms(
            sample.dropna(subset=["label"]), config, checkpoints
        )
        label_model = _fit_label_model(texts, known_labels, supervised_terms)

        def fill_missing_labels(block: pa.RecordBatch) -> Columns:
            manual_labels = block["label"].to_numpy(zero_copy_only=False)
            posterior = label_model.posterior(
                _apply_labelling_functions(supervised_terms, block["text"])
            )
            return block["text"], np.where(
                np.isnan(manual_labels), posterior, manual_labels
            )

        relabelled = checkpoints.store(
            map_blocks(sample, fill_missing_labels, "text string, label double")
        )
        learnt_terms = sorted(
            {
                *supervised_terms,
                *_select_discriminative_terms(relabelled, config, checkpoints),
            }
        )
        features, targets = _collect_training_matrix(
            relabelled, partial(_extract_features, learnt_terms)
        )
    return ToxicityModel(
        learnt_terms, _fit_logistic_regression(features, targets), label_model
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each (doc_id, text) row from 0 to 1, returning doc_id, score and row_key.

    A score depends only on the full text. Null text is treated as empty and scores like a text with no sign of
    abuse. Duplicate rows are preserved, ids may be null or non-unique, and empty input returns no rows.
    """

    def score_block(block: pa.RecordBatch) -> Columns:
        return block["row_key"], _sigmoid(
            _extract_features(model.learnt_terms, block["text"]) @ model.weights
        )

    keyed = select_id_and_text(documents).select(row_key().alias("row_key"), "text")
    return map_blocks(keyed, score_block, f"{ROW_KEY_SCHEMA}, score double").select(
        "row_key.doc_id", "score", "row_key"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose :func:`score` is below ``threshold``, preserving all columns."""
    with CheckpointStore(documents.sparkSession) as checkpoints:
        toxic_keys = checkpoints.keep(
            score(documents, model).filter(col("score") >= threshold).select("row_key")
        )
    candidates, clean = split_documents(documents, toxic_keys)
    return clean.union(
        candidates.join(toxic_keys, "row_key", "left_anti").select("row.*")
    )


def _sample(texts: DataFrame, known_labels: DataFrame, size: int) -> DataFrame:
    ids = texts.select("doc_id").join(known_labels, "doc_id", "left")
    labelled, unlabelled = (
        sample_rows(ids.filter(f"label IS {null_check}"), size, "doc_id")
        for null_check in ("NOT NULL", "NULL")
    )
    return (
        with_texts(labelled.union(unlabelled).distinct(), texts)
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )


def _select_discriminative_terms(
    sample: DataFrame, config: TrainingConfig, checkpoints: CheckpointStore
) -> list[str]:
    """Greedily select high-precision terms until each toxic text in the (text, label) sample has two hits.

    Set cover excludes the many incidental words shared by near-duplicates. Each selection considers every eligible
    term: the top candidates are collected, and all terms are re-ranked as soon as an uncollected one could be better.
    """
    eligible_terms = checkpoints.store(
        map_blocks(
            sample,
            _term_statistics,
            "term string, toxic_texts double, toxic_hits double, hits double",
        )
        .groupBy("term")
        .agg(
            *(
                F.round(F.sum(name), 1).alias(name)
                for name in ("toxic_texts", "toxic_hits", "hits")
            )
        )
        .withColumn("precision", col("toxic_hits") / col("hits"))
        .filter(
            (col("toxic_texts") >= config.min_texts)
            & (col("precision") >= config.min_precision)
        )
    )
    tie_break = struct(
        -col("toxic_texts") * col("precision"), -length(rtrim("term", lit("*"))), "term"
    )
    toxic_texts = sample.filter(col("label") >= 0.5)
    chosen = []
    while len(chosen) < config.max_terms:
        candidates = (
            map_blocks(
                toxic_texts, partial(_term_gains, chosen), "term string, gain bigint"
            )
            .join(eligible_terms.select("term", tie_break.alias("tie_break")), "term")
            .groupBy("term", "tie_break")
            .agg(F.sum("gain").alias("gain"))
            .filter(col("gain") >= config.min_texts)
            .orderBy(desc("gain"), "tie_break")
            .take(_TERMS_PER_FETCH + 1)
        )
        next_best = candidates.pop() if len(candidates) > _TERMS_PER_FETCH else None
        if candidates:
            chosen = _extend_greedy_cover(
                toxic_texts, chosen, candidates, next_best, config
            )
        if next_best is None:
            break
    return chosen


def _extend_greedy_cover(
    toxic_texts: DataFrame,
    chosen: Sequence[str],
    candidates: Sequence[Row],
    next_best: Row | None,
    config: TrainingConfig,
) -> list[str]:
    """Return ``chosen`` extended with ``candidates`` while they outrank ``next_best``, the best uncollected term.

    Marginal gains never increase as the cover grows, so each selected term is the best among all terms.
    """
    tie_breaks = {row.term: row.tie_break for row in candidates}
    terms, chosen = [*chosen, *sorted(tie_breaks, key=tie_breaks.get)], list(chosen)
    hits, _ = _collect_training_matrix(
        toxic_texts, lambda texts: term_counts(tokenize_words(texts), terms)
    )
    coverage = sum(
        (_pop_term_hits(hits, terms, i) for i in range(len(chosen))),
        np.zeros(len(hits)),
    )
    while len(chosen) < config.max_terms:
        gains = np.count_nonzero(hits[coverage < _HITS_TO_COVER], axis=0)
        best = int(gains.argmax())
        if gains[best] < max(config.min_texts, 1):
            break
        if next_best is not None and (-next_best.gain, next_best.tie_break) < (
            -gains[best],
            tie_breaks[terms[best]],
        ):
            break
        chosen.append(terms[best])
        coverage += _pop_term_hits(hits, terms, best)
    return chosen


def _pop_term_hits(
    hits: np.ndarray, terms: Sequence[str], term_index: int
) -> np.ndarray:
    """Return column ``term_index`` of ``hits``. In the texts it matches, zero all terms sharing its stem in place."""
    term_hits = hits[:, term_index].copy()
    hits[np.ix_(term_hits > 0, _shares_stem(terms, terms[term_index]))] = 0
    return term_hits


def _shares_stem(terms: Sequence[str], chosen_term: str) -> np.ndarray:
    """Return a mask of the terms that share a stem with ``chosen_term``.

    A word and its stems are the same evidence, so they must not cover the same text twice.
    """
    stem = chosen_term.rstrip("*")
    return np.array(
        [term.startswith(stem) or stem.startswith(term.rstrip("*")) for term in terms],
        bool,
    )


def _term_statistics(block: pa.RecordBatch) -> Columns:
    """Return each term in a block with its toxic text count, hits in toxic texts and total hits."""
    terms, term_indices, text_indices, hits = _term_hits(tokenize_words(block["text"]))
    labels, hits = block["label"].to_numpy()[text_indices], np.minimum(
        hits, _MAX_HITS_COUNTED
    )
    return terms, *(
        np.bincount(term_indices, weights) for weights in (labels, labels * hits, hits)
    )


def _term_gains(chosen: Sequence[str], block: pa.RecordBatch) -> Columns:
    """Return the terms that add coverage beyond ``chosen``, each with the number of texts in the block it improves."""
    words = tokenize_words(block["text"])
    terms, term_indices, text_indices, _ = _term_hits(words)
    hits = term_counts(words, chosen)
    chosen_hits = [_pop_term_hits(hits, chosen, i) for i in range(len(chosen))]
    adds_coverage = (sum(chosen_hits, np.zeros(len(block))) < _HITS_TO_COVER)[
        text_indices
    ]
    for chosen_term, term_hits in zip(chosen, chosen_hits, strict=True):
        cooccurring = np.flatnonzero(adds_coverage & (term_hits > 0)[text_indices])
        adds_coverage[cooccurring] = ~_shares_stem(
            terms.take(term_indices[cooccurring]).to_pylist(), chosen_term
        )
    candidate_indices, gains = np.unique(
        term_indices[adds_coverage], return_counts=True
    )
    return terms.take(candidate_indices), gains


def _term_hits(
    words: TokenizedTexts,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse term-document matrix as (terms, term indices, text indices, hit counts)."""
    text_indices = lengths_to_parent_indices(words.lengths)
    n_texts = len(words.lengths)
    terms = []
    parts = []
    for forms in term_forms(words.vocabulary):
        encoded = forms.dictionary_encode()
        term_indices = (
            encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[words.ids]
        )
        pairs, hits = np.unique(
            (term_indices * n_texts + text_indices)[term_indices >= 0],
            return_counts=True,
        )
        parts.append((pairs // n_texts + sum(map(len, terms)), pairs % n_texts, hits))
        terms.append(encoded.dictionary)
    return pa.concat_arrays(terms), *map(np.concatenate, zip(*parts, strict=True))


def _apply_labelling_functions(
    learnt_terms: Sequence[str], texts: pa.Array
) -> np.ndarray:
    """Return a binary matrix indicating which ``LABELLING_FUNCTIONS`` fire on each text."""
    learnt_lexicons = [
        learnt_terms[i::_LEARNT_LEXICONS] for i in range(_LEARNT_LEXICONS)
    ]
    words = tokenize_words(texts)
    terms = sorted({*_SEED_TERMS, *learnt_terms, *COURTESY_TERMS})
    lexicons = [
        drop_subsumed_terms([*_SEED_TERMS, *learnt_terms]),
        *SEED_LEXICONS.values(),
        *learnt_lexicons,
        COURTESY_TERMS,
    ]
    abuse_hits, lexicon_hits = np.hsplit(
        lexicon_counts(term_counts(words, terms), terms, lexicons), [1]
    )
    is_dense = abuse_hits >= np.maximum(
        np.outer(words.lengths, list(_DENSITY_THRESHOLDS.values())), 2
    )
    return np.column_stack([is_dense, lexicon_hits > 0, pattern_votes(texts)]).astype(
        int
    )


def _fit_label_model(
    texts: DataFrame, known_labels: DataFrame, learnt_terms: Sequence[str]
) -> LabelModel:
    """Fit the label model on document counts grouped by vote pattern and label.

    There are at most 3 * 2 ** len(LABELLING_FUNCTIONS) groups.
    """
    bit_positions = np.arange(len(LABELLING_FUNCTIONS))

    def encode_votes(block: pa.RecordBatch) -> Columns:
        return block["doc_id"], _apply_labelling_functions(
            learnt_terms, block["text"]
        ) @ (1 << bit_positions)

    doc_votes = map_blocks(texts, encode_votes, "doc_id bigint, votes bigint")
    vote_counts = (
        doc_votes.join(known_labels, "doc_id", "left")
        .groupBy("votes", "label")
        .count()
        .toArrow()
        .sort_by("votes")
    )
    votes = (vote_counts["votes"].to_numpy()[:, None] >> bit_positions) & 1
    polarities = np.array([int(name != "courtesy") for name in LABELLING_FUNCTIONS])
    initial_posteriors = 1 - 0.25 ** votes[
        :, : LABELLING_FUNCTIONS.index("courtesy")
    ].sum(axis=1)
    return LabelModel.fit(
        votes,
        vote_counts["count"].to_numpy(),
        vote_counts["label"].to_numpy(),
        polarities,
        initial_posteriors,
    )


def _extract_features(learnt_terms: Sequence[str], texts: pa.Array) -> np.ndarray:
    """Build the feature matrix: intercept, per-term counts, total term count and density, and pattern matches."""
    words = tokenize_words(texts)
    terms = drop_subsumed_terms([*_SEED_TERMS, *learnt_terms])
    counts = term_counts(words, terms)
    total_hits = counts.sum(axis=1)
    density_pct = 100 * total_hits / np.maximum(words.lengths, 1)
    parts = (
        np.ones(len(texts)),
        np.log1p(counts),
        np.log1p(total_hits),
        np.log1p(density_pct),
        pattern_votes(texts),
    )
    return np.column_stack([part.astype(np.float32) for part in parts])


def _collect_training_matrix(
    sample: DataFrame, feature_fn: Callable[[pa.Array], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the bounded sample's feature matrix and labels, prepending a non-toxic row for the empty text."""
    empty_text_features = feature_fn(pa.array([""]))

    def to_sparse_rows(block: pa.RecordBatch) -> Columns:
        matrix = feature_fn(block["text"]).astype(np.float32)
        lengths = np.count_nonzero(matrix, axis=1)
        return (
            to_list_array(matrix.nonzero()[1], lengths),
            to_list_array(matrix[matrix != 0], lengths),
            block["label"],
        )

    rows = map_blocks(
        sample,
        to_sparse_rows,
        "columns array<smallint>, values array<float>, label double",
    ).toArrow()
    matrix = np.zeros((len(rows) + 1, empty_text_features.shape[1]), np.float32)
    matrix[0] = empty_text_features
    lengths = rows["columns"].combine_chunks().value_lengths().to_numpy()
    matrix[
        lengths_to_parent_indices(lengths) + 1, flatten_to_numpy(rows["columns"])
    ] = flatten_to_numpy(rows["values"])
    return matrix, np.r_[0, rows["label"].to_numpy()]


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise L2-regularised cross-entropy on soft targets using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + _L2_PENALTY * weights
        )
        current_loss = loss(weights)
        while loss(weights - step) > current_loss + 1e-6:
            step /= 2
        weights -= step
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
