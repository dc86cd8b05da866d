"""Tests for the Bloom filter language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from rillworks.llm import language_model
from rillworks.llm.language_model import Limits
from tests.llm.support import make_documents_df, edge_case_documents, reference_words
from tests.support import sort_rows, collect_tuples


def random_walk_text(seed):
    """Generate text from a Markov chain in which each word has only a few likely successors."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(60):
        word_id = (
            (3 * word_id + rng.randrange(3)) % 200
            if rng.random() < 0.9
            else rng.randrange(2000)
        )
        words.append(f"W{word_id}")
    return " ".join(words)


TRAINING_ROWS = [
    *((n, random_walk_text(n)) for n in range(300)),
    *edge_case_documents(),
]
ROWS = [
    *TRAINING_ROWS[-20:],
    (500, random_walk_text(500)),
    (501, " ".join(sorted(random_walk_text(500).split()))),
    (502, "never seen"),
]


def tokens(text):
    return [*reference_words(text), " "]


def quantise(count):
    if count < 4:
        return count
    step = 2 ** (count.bit_length() - 2)
    return math.sqrt(count // step * step * (count // step * step + step - 1))


def reference_scores():
    unigrams = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    bigrams = Counter(
        bigram for _, text in TRAINING_ROWS for bigram in pairwise([" ", *tokens(text)])
    )
    successor_counts = Counter(context for context, _ in bigrams)
    total = unigrams.total() + len(unigrams) + 1

    def bigram_probability(context, word):
        backoff = (
            (quantise(successor_counts[context]) + 1)
            * (quantise(unigrams[word]) + 1)
            / total
        )
        return min(
            1,
            (quantise(max(bigrams[context, word] - 1, 0)) + backoff)
            / (quantise(unigrams[context]) + 1),
        )

    return sort_rows(
        (
            doc_id,
            len(doc_tokens),
            sum(token in unigrams for token in doc_tokens),
            sum(math.log10((unigrams[token] + 1) / total) for token in doc_tokens),
            sum(
                math.log10(bigram_probability(*bigram))
                for bigram in pairwise([" ", *doc_tokens])
            ),
        )
        for doc_id, doc_tokens in ((doc_id, tokens(text)) for doc_id, text in ROWS)
    )


@pytest.mark.parametrize(
    "limits",
    [Limits(), Limits(16_000, 100, 2000), Limits(filter_bytes=4000), Limits(0, 0, 500)],
    ids=["filter", "filter_and_joins", "frequent_words_beyond_the_filter", "joins"],
)
def test_scores_match_reference_within_false_positive_tolerance(spark, limits):
    model = language_model.train(make_documents_df(spark, TRAINING_ROWS), limits)
    assert model.bloom.value.words.nbytes <= limits.filter_bytes + 8
    assert (model.least_level == 1) == (limits == Limits())
    actual = collect_tuples(language_model.score(make_documents_df(spark, ROWS), model))
    expected = reference_scores()
    assert [row[:4] for row in actual] == [pytest.approx(row[:4]) for row in expected]
    tolerance = 0.03 if limits.filter_bytes else 1e-9
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=tolerance
    )

    fluent, scrambled = (
        next(row for row in actual if row[0] == doc_id) for doc_id in (500, 501)
    )
    assert fluent[4] > fluent[3] + 30 > scrambled[4] + 30


def test_train_and_score_handle_empty_input(spark):
    model = language_model.train(make_documents_df(spark, []))
    assert collect_tuples(
        language_model.score(make_documents_df(spark, [(1, "a b")]), model)
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert language_model.score(make_documents_df(spark, []), model).isEmpty()
