"""Tests for the weakly supervised toxicity classifier. All abusive texts and words are synthetic test data."""

import random

import numpy as np
import pytest

from rillworks.llm import toxicity
from rillworks.llm.label_model import LabelModel
from rillworks.llm.tables import CheckpointStore
from tests.llm.support import make_documents_df, edge_case_documents, random_text
from tests.support import make_df, sort_rows, collect_tuples


def corpus(toxic_words):
    """Generate 500 documents, appending three toxic words to every fifth one."""
    rng = random.Random(0)
    return [
        (
            n,
            " ".join(
                [
                    random_text(n, 60, 800),
                    *(rng.sample(toxic_words, 3) if n % 5 == 0 else []),
                ]
            ),
        )
        for n in range(500)
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    true_positive_rates = np.array([0.8, 0.7, 0.6, 0.7, 0.8, 0.3])
    false_positive_rates = np.array([0.01, 0.02, 0.05, 0.01, 0.03, 0.25])
    votes = rng.random((len(true_labels), 6)) < np.where(
        true_labels[:, None], true_positive_rates, false_positive_rates
    )
    votes = np.column_stack([votes, votes[:, 5], votes[:, 5]]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    initial_posteriors = (patterns[:, :6].sum(axis=1) > 1).astype(float)
    model = LabelModel.fit(
        patterns,
        counts,
        np.full(len(counts), np.nan),
        np.ones(8, int),
        initial_posteriors,
    )
    assert model.accuracies == pytest.approx(
        [true_labels[column == 1].mean() for column in votes.T], abs=0.04
    )
    assert model.correlations[5, 6] > 0.99
    assert abs(model.correlations[0, 1]) < 0.1
    assert model.posterior(np.array([[0, 0, 0, 0, 0, 1, 1, 1]]))[0] < 0.05
    assert np.mean((model.posterior(votes) > 0.5) == true_labels) > 0.98


def test_classifier_learns_out_of_lexicon_term_without_labels(spark):
    model = toxicity.train(
        make_documents_df(
            spark, corpus(["idiot", "Moron!", "pathetic", "scum", "zorgle"])
        )
    )
    assert "zorgle" in model.learnt_terms
    unseen = [(1, f"{random_text(901, 30)} zorgle, zorgle"), (2, random_text(902, 30))]
    assert collect_tuples(
        toxicity.drop_toxic(make_documents_df(spark, unseen), model).select("doc_id")
    ) == [(2,)]


def test_learns_unknown_language_from_labels_and_keeps_edge_case_rows(spark):
    rows = corpus(
        [f"grubz{suffix}" for suffix in ("a", "ón", "heit", "ik", "ul", "em")]
    )
    labels = [
        *((n, int(n % 5 == 0)) for n in range(150)),
        (0, 0),
        (7, None),
        (None, 1),
        (12345, 1),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *rows,
            *edge_case_documents(),
            (None, "GRUBZING grubzer"),
            (9006, "grubzing grubzer"),
        ],
    )
    model = toxicity.train(
        docs_df,
        make_df(spark, labels, "doc_id bigint, toxic int"),
        toxicity.TrainingConfig(sample_size=120),
    )
    clean_df = toxicity.drop_toxic(docs_df, model)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_tuples(clean_df.select("doc_id", "text")) == sort_rows(
        [*(row for row in rows if row[0] % 5), *edge_case_documents()]
    )


def test_long_toxic_near_duplicates_do_not_displace_terms_from_another_language(spark):
    long_text = random_text(1000, 1000, 10**8).replace("w", "q")
    near_duplicates = [
        (1000 + n, f"{long_text} idiot moron {random_text(n, 3, 800)}")
        for n in range(300)
    ]
    rows = [
        *corpus([f"grubz{suffix}" for suffix in ("a", "ón", "heit", "ik", "ul", "em")]),
        *near_duplicates,
    ]
    labels_df = make_df(
        spark,
        [(n, int(n % 5 == 0 or n >= 1000)) for n, _ in rows],
        "doc_id bigint, toxic int",
    )
    model = toxicity.train(make_documents_df(spark, rows), labels_df)
    assert "grubz*" in model.learnt_terms
    assert len(model.learnt_terms) < 10
    unseen = [
        (1, f"{random_text(901, 60, 800)} grubza grubzik grubzul"),
        (2, random_text(902, 60, 800)),
        near_duplicates[0],
    ]
    assert collect_tuples(
        toxicity.drop_toxic(make_documents_df(spark, unseen), model).select("doc_id")
    ) == [(2,)]


@pytest.mark.parametrize("per_fetch", [1, 3, 1000])
def test_term_selection_is_independent_of_fetch_size(spark, monkeypatch, per_fetch):
    counts_by_text = {
        "grubza vex": 6,
        "grubzik": 4,
        "nax nax zog": 5,
        "zog pof": 3,
        "rare": 2,
    }
    rows = [
        (text + " " * n, 1.0)
        for text, count in counts_by_text.items()
        for n in range(count)
    ]
    sample_df = make_df(
        spark, [*rows, ("", 1.0), ("pof", 0.0)], "text string, label double"
    )
    monkeypatch.setattr(toxicity, "_TERMS_PER_FETCH", per_fetch)
    with CheckpointStore(spark) as checkpoints:
        assert toxicity._select_discriminative_terms(
            sample_df, toxicity.TrainingConfig(), checkpoints
        ) == ["grubz*", "zog", "vex", "nax", "pof"]


def test_model_trained_on_empty_corpus_predicts_non_toxic(spark):
    model = toxicity.train(make_documents_df(spark, []))
    assert toxicity.score(make_documents_df(spark, []), model).isEmpty()
    assert all(
        0 < row.score < 0.5
        for row in toxicity.score(
            make_documents_df(spark, edge_case_documents()), model
        ).collect()
    )
