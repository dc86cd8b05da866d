"""Generate training examples from an unlabelled corpus by injecting synthetic PII into sampled passages."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import left, lit

from rillworks.llm.pii_patterns import Span
from rillworks.llm.tables import sample_rows, sanitise_text

Example = tuple[str, list[Span]]

_PASSAGE_CHARS = 400
_LOWER_CASED_SHARE = 0.25

# Label for each PII placeholder. Unlisted placeholders are hard negatives that only resemble PII.
_LABELS = {"first": "name", "last": "name", "handle": "contact", "local": "contact"}
_LABELS |= {"password": "secret", "key": "secret", "number": "number", "pin": "number"}

# Pairs of (first-mention templates, repeat-mention templates). The "!l" conversion lowercases a value.
_TEMPLATES = (
    (
        ("Mr {last}", "Dr. {last}", "Ms. {last},", "Frau {last}", "Dr. {last!l}"),
        ("{last}", "{last},", ". {last}", ". Then {last}", "{LAST}", "{last!l}"),
    ),
    (
        (
            "Dear {first},",
            "Regards,\n{first}",
            "my name is {first}",
            "my name is {first!l}",
        ),
        ("{first}", ". {first}", "{first}.", "{FIRST}", "{first!l}"),
    ),
    (
        (
            "Mrs {first} {last}",
            "Prof. {first} {last}",
            "Name: {first} {last}",
            "name is {first} {last}",
            "name is {first!l} {last!l}",
        ),
        (
            "{last}",
            "{first}",
            ". {last}",
            "{first} {last}",
            "{LAST}",
            "{first!l} {last!l}",
        ),
    ),
    (
        (
            "{handle}@example.org",
            "write to {handle}@mail.example.com",
            "{handle}@example.net {number}",
        ),
        ("{handle}", "({handle})"),
    ),
    (("+1 (555) {local}", "call +44 20 {local}"), ("{local}", "on {local}.")),
    (
        ("password: {password}", "password is {password}", 'secret = "{password}"'),
        ("{password}", "{password}."),
    ),
    (('token = "{key}"', "api key {key}", "Bearer {key}", "{key}"), ("{key}",)),
    (
        (
            "account {number}",
            "passport no. {number}",
            "SSN: {number}",
            "{number}",
            "{number}.",
        ),
        ("{number}",),
    ),
    (("PIN {pin}", "pin is {pin}"), ("{pin}",)),
    (
        ("in {place}", "the {place} {thing}", "key {thing}", "account of {place}"),
        ("{place}", ". {thing}", "{THING}"),
    ),
    (
        ("{year}", "version {version}", "card {small}", "{code}"),
        ("{year}", "{version}", "{code}", "{small}"),
    ),
    (
        ("{date}", "model {model}", "{THING} {PLACE}!!", "token of {thing}"),
        ("{date}", "{model}", "{thing} {place}"),
    ),
    (
        (
            "password {word}",
            "key {word},",
            "secret. {word}",
            "token of {word}",
            "card {word}",
        ),
        ("{word}", "{WORD}"),
    ),
    (
        (
            "signed {word}",
            "name {word}",
            "name of the {word}",
            "miss the {word}",
            "key is in",
        ),
        ("{word}", "{WORD}"),
    ),
    (
        ("{compound}", "{word}@{verb}", "{compound!l}@{word}"),
        ("{compound}", ". {compound}"),
    ),
    (("KEY {THING}", "SECRET {PLACE}! {THING}", "TOKEN OF {THING}"), ("{THING}",)),
)
_NEXT_WORDS = ("and", "then", "so", "{verb}", "{verb} the")


def generate_synthetic_examples(documents: DataFrame, n_examples: int) -> list[Example]:
    """Generate ``n_examples`` deterministic examples from at most that many short corpus passages.

    Long words and words containing a digit or @ are dropped so that real PII is not labelled as negative.
    Falls back to filler text if the corpus has no usable passage.
    """
    passages = documents.select(
        left(sanitise_text(), lit(_PASSAGE_CHARS)).alias("passage"), "doc_id"
    )
    sampled_rows = sample_rows(passages, n_examples, "doc_id", "passage").collect()
    words = (
        [word for word in row.passage.split() if not re.search(r"[\d@]|.{20}", word)]
        for row in sampled_rows
    )
    base_passages = [passage for passage in words if passage] or [
        "And so it went on, as it had before.".split()
    ]
    rng = random.Random(0)
    return [
        _generate_example(rng, base_passages[i % len(base_passages)])
        for i in range(n_examples)
    ]


def _generate_example(rng: random.Random, passage_words: list[str]) -> Example:
    parts = [word.replace("{", "(").replace("}", ")") for word in passage_words]
    for first_mentions, repeat_mentions in [
        rng.choice(_TEMPLATES[:3]),
        *rng.sample(_TEMPLATES[3:], len(_TEMPLATES[3:]) // 3),
    ]:
        for phrase in [
            rng.choice(first_mentions),
            *rng.choices(repeat_mentions, k=rng.choice((0, 0, 1, 2, 3, 8))),
        ]:
            parts.insert(
                rng.randint(0, len(parts)), f"{phrase} {rng.choice(_NEXT_WORDS)}"
            )
    values = _generate_fake_values(rng)
    text = ""
    spans = []
    is_lowercased = rng.random() < _LOWER_CASED_SHARE
    for literal, placeholder, _, conversion in string.Formatter().parse(
        " ".join(parts)
    ):
        text += literal.lower() if is_lowercased else literal
        if placeholder:
            value = (
                values[placeholder]
                if placeholder.islower()
                else values[placeholder.lower()].upper()
            )
            value = value.lower() if is_lowercased or conversion == "l" else value
            if label := _LABELS.get(placeholder.lower()):
                spans.append(Span(label, len(text), len(text) + len(value)))
            text += value
    return text, spans


def _generate_fake_values(rng: random.Random) -> dict[str, str]:
    def rand_str(alphabet: str, min_len: int, max_len: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_len, max_len)))

    letters = string.ascii_lowercase
    digits = string.digits
    sep = rng.choice((".", "_", ""))
    return {
        name: rand_str(letters, 3, 9).title()
        for name in ("first", "last", "place", "thing")
    } | {
        "handle": rand_str(letters, 3, 8)
        + rng.choice((sep + rand_str(digits, 2, 4), sep + rand_str(letters, 3, 8), "")),
        "local": f"{rand_str(digits, 3, 3)}-{rand_str(digits, 4, 4)}",
        "password": rng.choice(
            (
                rand_str(string.ascii_letters, 4, 10) + rand_str(digits, 1, 4),
                rand_str(letters, 5, 14),
            )
        ),
        "key": rand_str(
            rng.choice(("abcdef", "ABCDEF", string.ascii_letters)) + digits, 24, 64
        ),
        "number": rng.choice(
            (
                rand_str(digits, 11, 26),
                "-".join(rand_str(digits, 4, 4) for _ in range(rng.randint(3, 4))),
            )
        ),
        "pin": rand_str(digits, 4, 6),
        "word": rand_str(letters, 2, 12),
        "verb": rand_str(letters, 2, 12),
        "compound": rand_str(letters, 13, 30).title(),
        "year": str(rng.randint(1900, 2030)),
        "small": rand_str(digits, 1, 2),
        "date": f"{rng.randint(1900, 2030)}-{rand_str(digits, 2, 2)}-{rand_str(digits, 2, 2)}",
        "version": ".".join(rand_str(digits, 1, 3) for _ in range(rng.randint(2, 3))),
        "code": rand_str(letters, 1, 3).upper() + rand_str(digits, 1, 3),
        "model": f"{rand_str(letters, 4, 9)}-{rand_str(digits, 1, 4)}",
    }
