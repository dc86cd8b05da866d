"""Synthetic documents and helpers shared by the corpus operator tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_COLUMNS = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row row_key salt kept digest words spans node score filter_word copy_no n_tokens host toxic".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a reproducible string of random lowercase words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans(string.digits, "aebidofuky")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return documents covering nulls, blanks, very long text, duplicate rows, duplicate IDs and unusual characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, random_text(9004, 30_000)),
        (9005, "a repeated row"),
        (9005, "a repeated row"),
        (9006, "one text of a shared id"),
        (9006, "another that has nothing in common"),
        (None, "a row without an id"),
        (None, None),
        (-9007, "ÉCOLE école İ K   \x00 \x1c 😀 日本語"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_COLUMNS
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
    )
