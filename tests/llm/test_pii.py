"""Tests for PII detection. All names, addresses, numbers and secrets are synthetic."""

import re
import tracemalloc
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillworks.llm import pii, pii_tokens
from rillworks.llm.arrays import split_words
from rillworks.llm.crf import Crf, Graph
from rillworks.llm.pii_examples import generate_synthetic_examples
from rillworks.llm.pii_patterns import find_pattern_spans
from rillworks.llm.plans import read_table
from tests.llm.support import make_documents_df, edge_case_documents, random_text
from tests.support import sort_rows, collect_tuples


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(digits[::-2])
        + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in digits[-2::-2])
    ) % 10 == 0


def reference_regex_spans(text):
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    )
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def model(spark, recorded_tables):
    return pii.train_on_corpus(read_table(spark, recorded_tables, "documents"))


def detect_pii(text, model):
    return [
        (span.kind, text[span.start : span.end])
        for span in pii.detect_spans([text], model)[0]
    ]


PII_FRAGMENTS = [
    "a",
    "_",
    "@",
    "@b.c",
    ".",
    "-",
    " ",
    "+1",
    "(",
    "0",
    "25",
    "256",
    "1.2",
    ".3",
    "4111",
    "1111",
    "é",
    "😀",
]


@settings(max_examples=1500, database=None, deadline=None)
@given(
    st.lists(st.sampled_from([*PII_FRAGMENTS, "4111 1111-1111 1111"]), max_size=25).map(
        "".join
    )
)
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_regex_spans(text)


def test_long_character_runs_do_not_stall_detection(model):
    text = "a" * 10**6 + " @x.y " + "1" * 10**6 + " " + "@a" * 10**5
    assert [kind for kind, _ in detect_pii(text, model)] == ["number"]


def test_crf_marginals_are_exact_on_tree_and_approximate_on_cyclic_graph():
    rng = np.random.default_rng(1)
    crf = Crf(rng.normal(size=(3, 4)), rng.normal(scale=0.5, size=(2, 3, 3)))
    for skip_edges, tolerance in (([(0, 3)], 1e-9), ([(0, 3), (0, 2)], 0.02)):
        edges = [(0, 1), (1, 2)], skip_edges
        exact = np.zeros((3, 4))
        for labels in product(range(3), repeat=4):
            pairwise_scores = (
                crf.pairwise[kind, labels[a], labels[b]]
                for kind in (0, 1)
                for a, b in edges[kind]
            )
            exact[labels, range(4)] += np.exp(
                crf.unary[labels, range(4)].sum() + sum(pairwise_scores)
            )
        graph = Graph(
            np.arange(4)[:, None], [tuple(np.array(edge_list).T) for edge_list in edges]
        )
        assert crf.marginals(graph) == pytest.approx(
            exact / exact.sum(axis=0), abs=tolerance
        )


def test_crf_marginals_do_not_allocate_per_label_and_feature():
    rng = np.random.default_rng(2)
    no_edges = [(np.zeros(0, int), np.zeros(0, int))]
    crf = Crf(rng.normal(size=(5, 100)), rng.normal(size=(1, 5, 5)))
    features = rng.integers(100, size=(5000, 60))
    tracemalloc.start()
    try:
        marginals = crf.marginals(Graph(features, no_edges))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    potentials = np.exp(crf.unary[:, features].sum(axis=2))
    assert np.allclose(marginals, potentials / potentials.sum(axis=0))
    assert peak_bytes < features.nbytes
    assert crf.marginals(Graph(features[:0], no_edges)).shape == (5, 0)


@pytest.mark.parametrize("repeats", [1, 200])
def test_single_cue_labels_all_name_mentions_in_same_document_only(model, repeats):
    text_without_cue = (
        f"Okafor wrote. {random_text(1, 3000)} and "
        + "then OKAFOR left for Lisbon, and " * repeats
    )
    text = f"{text_without_cue} we thanked Dr. Okafor"
    assert detect_pii(text, model) == [
        ("name", "Okafor"),
        *[("name", "OKAFOR")] * repeats,
        ("name", "Okafor"),
    ]
    assert detect_pii(text, model._replace(pairwise=model.pairwise * 0)) in (
        [],
        [("name", "Okafor")],
    )
    assert pii.detect_spans([f"{text} and Dr.", text_without_cue], model)[1] == []


def test_crf_detects_similar_mentions_secrets_and_numbers(model):
    text = (
        "😀 Mail jo.reyes7@example.org or find joreyes7 online. Since 2019 version 2.0 of the Apache License applies. "
        'We set token = "0123456789abcdef0123456789abcdef01234567" and paid with 1234567812345678 in May.'
    )
    assert detect_pii(text, model) == [
        ("email", "jo.reyes7@example.org"),
        ("contact", "joreyes7"),
        ("number", "1234567812345678"),
        ("secret", "0123456789abcdef0123456789abcdef01234567"),
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "We met Dr. Okafor today, and later okafor left.",
            [("name", "Okafor"), ("name", "okafor")],
        ),
        ("we met dr. okafor, and later okafor left.", [("name", "okafor")] * 2),
        (
            "my name is ada okafor and people say Okafor.",
            [("name", "ada okafor"), ("name", "Okafor")],
        ),
        ("We met Dr. محمود, and later محمود left.", [("name", "محمود")] * 2),
        (
            "Use password: swordfish and then type swordfish again.",
            [("secret", "swordfish")] * 2,
        ),
        (
            "Ask john.smith@example.org or john.smith.",
            [("email", "john.smith@example.org"), ("contact", "john.smith")],
        ),
    ],
)
def test_detects_mentions_without_capitals_or_digits(model, text, expected):
    assert detect_pii(text, model) == expected


@pytest.mark.parametrize("repeats", [1, 500])
def test_labels_lowercase_repeats_without_false_positives_near_cues(model, repeats):
    repeated_text = "The manager wrote that okafor had a point in the game. " * repeats
    text = f"Dr. Okafor wrote about the name of the game, a key point and a password manager. {repeated_text}"
    assert detect_pii(text, model) == [
        ("name", "Okafor"),
        *[("name", "okafor")] * repeats,
    ]
    assert pii.detect_spans([text, "password:", repeated_text, "ask dr."], model)[
        1:
    ] == [[], [], []]


def test_only_candidate_tokens_are_materialised(model, monkeypatch):
    materialised_words = []

    def split_words_spy(texts):
        words = split_words(texts)
        materialised_words.extend(words.vocabulary.to_pylist())
        return words

    monkeypatch.setattr(pii_tokens, "split_words", split_words_spy)
    text = (
        "We met Dr. Okafor today. "
        + "quiet jungle lizards " * 1000
        + "and later okafor left."
    )
    assert detect_pii(text, model) == [("name", "Okafor"), ("name", "okafor")]
    assert "okafor" in materialised_words and {"quiet", "jungle", "lizards"}.isdisjoint(
        materialised_words
    )


def test_lowercasing_preserves_character_class():
    cased_characters = [
        chr(code) for code in range(0x110000) if chr(code).lower() != chr(code)
    ]
    classes = pii_tokens._letter_classes()
    assert all(
        classes[ord(character)] == classes[ord(character.lower()[0])]
        for character in cased_characters
    )


# Letters whose lowercase form is longer, belongs to another script, or depends on their position in the word.
SPECIAL_CASING_LETTERS = ["İ", "\N{KELVIN SIGN}", "Σ", "ǅ", "ẞ"]
WORD_FRAGMENTS = [
    *SPECIAL_CASING_LETTERS,
    "ey",
    "KEY",
    "Señor",
    "api",
    "x",
    "7",
    "名",
    *"._-+@",
    " ",
    " ",
    ", ",
    "\n",
    "😀",
]


@settings(max_examples=500, database=None, deadline=None)
@given(st.lists(st.sampled_from(WORD_FRAGMENTS), max_size=15).map("".join))
def test_cue_lookup_and_normalised_forms_match_per_token_reference(text):
    tokens = pii_tokens.find_tokens(text)
    cues = {"key": 1, "api_key": 1, "señor": 2}
    words = [
        text[start:end].lower()
        for start, end in zip(tokens.starts, tokens.ends, strict=True)
    ]
    assert tokens.look_up(tokens.resembling(cues), cues).tolist() == [
        cues.get(word, 0) for word in words
    ]
    forms = tokens.forms(np.ones(len(words), bool))
    assert forms.vocabulary.take(forms.ids).to_pylist() == [
        re.sub("@.*|[._+-]", "", word) for word in words
    ]


def test_texts_without_tokens_do_not_affect_rest_of_batch(model):
    texts = [
        "",
        "Dr. Okafor and okafor",
        " ",
        "...",
        "okafor",
        "password:",
        "",
        "swordfish",
        "x\nx\nx",
        "a@b.c",
        "",
    ]
    assert (
        pii.detect_spans(texts * 2, model)
        == [pii.detect_spans([text], model)[0] for text in texts] * 2
    )
    assert pii.detect_spans([], model) == []


def test_precision_and_recall_on_held_out_examples(
    spark, larger_recorded_tables, model
):
    examples = generate_synthetic_examples(
        read_table(spark, larger_recorded_tables, "documents"), 1000
    )[pii.TRAINING_EXAMPLES :]
    texts, expected_spans = zip(*examples, strict=True)

    def get_labelled_offsets(spans_per_text):
        spans = (
            (n, span)
            for n, spans in enumerate(spans_per_text)
            for span in spans
            if span.kind in pii.LABELS
        )
        return {
            (n, span.kind, offset)
            for n, span in spans
            for offset in range(span.start, span.end)
            if texts[n][offset] != " "
        }

    expected = get_labelled_offsets(expected_spans)
    predicted = get_labelled_offsets(pii.detect_spans(texts, model))
    assert len(expected & predicted) / len(expected) > 0.93
    assert len(expected & predicted) / len(predicted) > 0.93


def test_handles_edge_case_rows_and_empty_input(spark):
    model = pii.train_on_corpus(make_documents_df(spark, []))
    rows = [*edge_case_documents(), (1, "é 10.0.0.255")]
    expected = [
        (doc_id, [{"kind": "ip", "start": 2, "end": 12}] if doc_id == 1 else [])
        for doc_id, _ in rows
    ]
    assert collect_tuples(
        pii.find_personal_data(make_documents_df(spark, rows), model)
    ) == sort_rows(expected)
    assert pii.find_personal_data(make_documents_df(spark, []), model).isEmpty()
    assert pii.detect_spans([""], model) == [[]]
