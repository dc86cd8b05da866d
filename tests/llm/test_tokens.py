"""Tests for token counts and SentencePiece ids against the reference tokenizer libraries."""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rillworks.llm import pieces
from rillworks.llm.plans import PIECE_MODEL
from rillworks.llm.token_counts import CountCache, count_tokens
from rillworks.llm.vocabularies import Vocabulary
from tests.llm.support import make_documents_df, edge_case_documents, random_text
from tests.support import make_df, sort_rows, collect_tuples

ROWS = [
    (1, "Hello <s> <|endoftext|>  world "),
    (2, random_text(1, 40)),
    (3, random_text(1, 40)),
    (0, "zero"),
    *edge_case_documents(),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, PIECE_MODEL)


def reference_token_counts(rows, encode):
    return sort_rows(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    )


def test_each_distinct_text_is_encoded_once_per_tokenizer(
    spark, vocabulary, library, output
):
    cache = CountCache(spark, output)
    for rows in ([], ROWS[:3], ROWS, ROWS):
        assert collect_tuples(
            count_tokens(make_documents_df(spark, rows), vocabulary, cache)
        ) == reference_token_counts(rows, library.encode)
        assert cache.entries(vocabulary).count() == len(
            {text or "" for _, text in rows}
        )

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    bpe_tokenizer = Tokenizer.from_file(path)
    counts_df = count_tokens(
        make_documents_df(spark, ROWS), Vocabulary.load(spark, path), cache
    )
    assert collect_tuples(counts_df) == reference_token_counts(
        ROWS, lambda text: bpe_tokenizer.encode(text, add_special_tokens=False)
    )


def test_uses_cached_counts_and_ignores_uncommitted_appends(spark, vocabulary, output):
    def make_cache_entry(text, n_tokens):
        return make_df(
            spark,
            [(hashlib.sha256(text.encode()).digest(), n_tokens)],
            "digest binary, n_tokens bigint",
        )

    cache = CountCache(spark, output)
    cache.append(vocabulary, make_cache_entry("stored", 77))
    cache.append(vocabulary, make_cache_entry("stored", 77))
    make_cache_entry("new", 99).write.parquet(
        f"{output}/{vocabulary.version}/crashed/attempt"
    )
    counts_df = count_tokens(
        make_documents_df(spark, [(1, "stored"), (2, "new")]), vocabulary, cache
    )
    assert collect_tuples(counts_df) == [(1, 6, 77), (2, 3, 1)]


@pytest.mark.parametrize("chunk_chars", [32, 101, pieces.CHUNK_CHARS])
def test_chunked_encoding_matches_whole_text_encoding(
    spark, vocabulary, library, chunk_chars
):
    rng = random.Random(chunk_chars)
    fragments = [
        "inter",
        "national",
        "ization",
        " ",
        "  ",
        "=",
        "-",
        "a",
        "\r\n",
        "é",
        "😀",
        "①",
        "the",
        "ing",
        "\0",
    ]
    edge_cases = [
        "a" * 700,
        " " * 333,
        "=" * 515,
        "ab" * 300,
        "①" * 150,
        "x" * 31,
        "x" * 32,
        "x" * 33,
        "x" * 63,
    ]
    edge_cases += ["".join(rng.choices(fragments, k=300)) for _ in range(20)]
    rows = [
        *enumerate(edge_cases, 100),
        (100, edge_cases[0]),
        (100, edge_cases[1]),
        (None, edge_cases[2]),
        *ROWS,
    ]

    encoded_df = pieces.encode(make_documents_df(spark, rows), vocabulary, chunk_chars)
    decoded_df = pieces.decode(encoded_df, vocabulary).select(
        "doc_id", "token_ids", "text"
    )
    assert collect_tuples(decoded_df) == sort_rows(
        (doc_id, library.encode(text or ""), text or "") for doc_id, text in rows
    )


def test_max_plus_scan_selects_optimal_path_over_greedy_path():
    boundary, near, far = (0, 0), (0, 1), (-1, 1)
    matrices = [
        {(boundary, near): -1.0, (boundary, far): -3.0},
        {(near, near): -5.0, (far, near): -1.0, (far, far): -2.0},
        {(near, boundary): -4.0, (far, boundary): -1.0},
    ]
    assert pieces.best_states(matrices) == [
        (boundary, far),
        (far, far),
        (far, boundary),
    ]
    a, b, c = matrices
    assert (
        pieces.max_plus(pieces.max_plus(a, b), c)
        == pieces.max_plus(a, pieces.max_plus(b, c))
        == {(boundary, boundary): -6}
    )


def test_decode_handles_nulls_empty_arrays_and_empty_input(spark, vocabulary, library):
    rows = [(1, None, "old"), (2, [], "old"), (3, [*library.encode("hi"), None], "old")]
    decoded_df = pieces.decode(
        make_df(spark, rows, "doc_id bigint, token_ids array<int>, text string"),
        vocabulary,
    )
    assert collect_tuples(decoded_df.drop("token_ids")) == [(1, ""), (2, ""), (3, "hi")]
    assert pieces.decode(
        pieces.encode(make_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_invalid_settings(spark, vocabulary):
    with pytest.raises(ValueError, match="must end in"):
        Vocabulary.load(spark, "ranks.tiktoken")
    with pytest.raises(ValueError, match="chunk_chars"):
        pieces.encode(make_documents_df(spark, []), vocabulary, chunk_chars=8)
