"""Test the strict JSON, CSV and text functions against Python's standard parsers.

All input is synthetic, much of it generated by randomly corrupting valid lines.
"""

import json
import random
import sys

import pytest
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StructType

from rillworks.functions.json_values import json_integer, parse_json_object, json_string
from rillworks.functions.text import strip_white_space, decode_utf8, count_words
from rillworks.functions.times import (
    HOUR,
    floor_time,
    format_percent,
    format_utc,
    iso_time,
    utc_day,
    zoned_time,
)
from rillworks.operators.envelopes import unwrap_records
from rillworks.operators.json_lines import parse_json_lines
from rillworks.operators.messages import ARCHIVE_COLUMNS, to_kafka_schema, encode_json
from rillworks.operators.validation import classify_csv_lines
from rillworks.plans.validation import ENTRY_COLUMNS
from tests.made_up_tables import wrap_in_envelopes
from tests.support import monday_plus, make_df, sort_rows, make_record, collect_tuples


def corrupt_text(rng: random.Random, text: str, fragments: list[str]) -> str:
    for _ in range(rng.randrange(3)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(fragments)
            + text[position + rng.randrange(3) :]
        )
    return text


def parse_strict_json_object(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_json_objects_and_field_types_match_python(spark):
    rng = random.Random(11)
    seeds = [
        '{"a":12,"b":"x\\n"}',
        '{"b":[1,{"a":2}], "a" : "7"}',
        '{"c":{"d":null},"a":-9223372036854775808}',
        "{}",
    ]
    fragments = [
        *"{}[]\",:\\ \t\n0-.e'",
        "",
        "null",
        "NaN",
        "true",
        '"a":3,',
        "]}",
        ',{"a":1}',
    ]
    texts = {corrupt_text(rng, rng.choice(seeds), fragments) for _ in range(20_000)}
    expected = []
    for text in texts:
        fields = parse_strict_json_object(text)
        a = (fields or {}).get("a")
        b = (fields or {}).get("b")
        is_integer = type(a) is int and -(2**63) <= a < 2**63
        expected.append(
            (
                text,
                fields is not None,
                a if is_integer else None,
                b if isinstance(b, str) else None,
            )
        )
    parsed = make_df(spark, zip(texts), "text string").withColumn(
        "o", parse_json_object(col("text"), ["a", "b"])
    )
    actual_df = parsed.select(
        "text", isnotnull("o"), json_integer(col("o.a")), json_string(col("o.b"))
    )
    assert set(collect_tuples(actual_df)) == set(expected)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    lines = [
        '{"n":1,"x":1.5,"tags":["a"],"s":{"k": 1}}',
        '{"n":128,"x":"wide","tags":7,"s":2}',
        " ",
        "[{}, {}]",
    ]
    schema = StructType.fromDDL("n tinyint, x double, tags array<string>, s string")
    parsed = parse_json_lines(
        make_df(spark, zip(lines), "value string"), "value", schema
    )
    assert collect_tuples(parsed) == sort_rows(
        [(1, 1.5, ["a"], '{"k":1}'), (None, None, None, "2"), (None,) * 4]
    )


def test_string_fields_preserve_number_formatting(spark):
    texts = [
        "1.10",
        "12345678901234567890.123456789",
        "1e999",
        "-0",
        '{"2.50":[1.50,"\\"3.0",-2E+1,7]}',
    ]
    lines = [f'{{"n":{n},"s": {text}}}' for n, text in enumerate(texts)]
    lines += ['{"n":9,"x":0.5,"s":"a: 1.10"}', "{1.5:2.0}"]
    parsed = parse_json_lines(
        make_df(spark, zip(lines), "value string"),
        "value",
        StructType.fromDDL("n int, s string"),
    )
    assert collect_tuples(parsed) == sort_rows(
        [*enumerate(texts), (9, "a: 1.10"), (None, None)]
    )


def test_field_names_cannot_spoof_end_of_input_sentinel(spark):
    lines = {
        '{"a":1},{"__rillworks_end":true}': None,
        '{"a":1,"__rillworks_end":"x"}': 1,
        '{"a":1},{}]}': None,
    }
    parsed = make_df(spark, zip(lines), "text string").withColumn(
        "o", parse_json_object(col("text"), ["a"])
    )
    assert (
        dict(collect_tuples(parsed.select("text", json_integer(col("o.a"))))) == lines
    )


def test_strftime_patterns_match_python(spark):
    pattern = " %Y/%y %m%b%B '%d' %j%a%A\"%F/%Hh%I%p%M%S %%d "
    times = [monday_plus(seconds=-1), monday_plus(days=200, seconds=3723)]
    actual_df = make_df(spark, zip(times), "t timestamp").select(
        format_percent("t", pattern)
    )
    assert collect_tuples(actual_df) == sort_rows(
        (time.strftime(pattern),) for time in times
    )


@pytest.mark.parametrize(
    ("read", "times"),
    [
        (
            zoned_time,
            {
                "2025-03-03T05:30:00.000001+05:30": monday_plus(microseconds=1),
                "2025-03-03T00:00:00": None,
            },
        ),
        (
            zoned_time,
            dict.fromkeys(
                [
                    "2025-03-03T00:00:00.1234567Z",
                    "2025-03-03T00:00:00Z\n",
                    "2025-03-03T00:00:60Z",
                ]
            ),
        ),
        (
            iso_time,
            {
                "2025-03-03T01:00": monday_plus(hours=1),
                "2025-03-03T01:00-01": monday_plus(hours=2),
                "2025-02-29T00:00:00Z": None,
            },
        ),
        (
            iso_time,
            {
                "2025-03-03T00:00:00.1234567+0000": monday_plus(microseconds=123456),
                "2025": None,
                "now": None,
            },
        ),
        (
            iso_time,
            {
                "20250303T040506Z": monday_plus(seconds=14_706),
                "2025-03-03T04:05:06,5Z": monday_plus(seconds=14_706.5),
            },
        ),
        (
            iso_time,
            {
                "20250303T0405+0100": monday_plus(minutes=185),
                "20250303T04050Z": None,
                "20250303T0405:06": None,
            },
        ),
    ],
)
def test_timestamps_are_parsed_strictly(spark, read, times):
    assert (
        dict(
            collect_tuples(
                make_df(spark, zip(times), "text string").select(
                    "text", read(col("text"))
                )
            )
        )
        == times
    )


def test_time_buckets_use_utc_before_epoch_and_across_dst_transition(spark):
    times = [
        monday_plus(days=-30_000, microseconds=-1),
        *(monday_plus(days=6, minutes=30 * n) for n in range(16)),
    ]
    bucket_cols = floor_time("t", HOUR), utc_day("t"), format_utc("t", "dd, HH:mm")
    expected = [
        (t.replace(minute=0, second=0, microsecond=0), t.date(), f"{t:%d, %H:%M}")
        for t in times
    ]
    assert collect_tuples(
        make_df(spark, zip(times), "t timestamp").select(*bucket_cols)
    ) == sort_rows(expected)


def test_invalid_utf8_replacement_matches_python(spark):
    rng = random.Random(4)
    alphabet = b" A\x80\x90\x9f\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xff"
    payloads = [bytes(rng.choices(alphabet, k=n % 7)) for n in range(5000)]
    text = decode_utf8(col("payload"))
    actual_df = make_df(spark, zip(payloads), "payload binary").select(
        text, count_words(text)
    )
    expected = [
        (payload.decode(errors="replace"), payload.count(b" ") + 1)
        for payload in payloads
    ]
    assert collect_tuples(actual_df) == sort_rows(expected)


def test_strips_exactly_the_unicode_whitespace_characters(spark):
    # Python also treats the four information separators as whitespace; Unicode does not.
    whitespace = [
        char
        for char in map(chr, range(sys.maxunicode))
        if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
    ]
    cases = {f"{char} a{char}b {char}": f"a{char}b" for char in whitespace} | {
        "\x1fa\N{ZERO WIDTH SPACE}": None
    }
    actual_df = make_df(spark, zip(cases), "text string").select(
        "text", strip_white_space("text")
    )
    assert dict(collect_tuples(actual_df)) == {
        text: expected or text for text, expected in cases.items()
    }


CSV_CASES_BY_CATEGORY = {
    "blank_lines": ["", " \t"],
    "header_lines": ["entry_id,entry_date,author,amount,remark"],
    "bad_shape": [
        ",,,",
        ",,,,,",
        ',,a"b,,',
        ',,"a"b,,',
        ',, "a",,',
        ',,,,"open',
        ',,,,"a""',
        ',,,,x,"',
    ],
    "bad_value": [
        *["+1,,,,", "1 ,,,,", "١,,,,", '"""1""",,,,'],
        *[",2025-04-31,,,", ",0000-01-01,,,"],
        *[",,,1.,", ",,,.5,", ",,,1e2,"],
    ],
    "good_lines": [
        ",,,,",
        f'-{2**63},9999-12-31,"a,""b",-1234567890.12,',
        '007,"",\\,"0",' + "x" * 100_000,
    ],
}


def test_csv_lines_get_first_matching_category(spark):
    expected = {
        line: category
        for category, lines in CSV_CASES_BY_CATEGORY.items()
        for line in lines
    }
    classified = classify_csv_lines(
        make_df(spark, zip(expected), "line_text string"),
        StructType.fromDDL(ENTRY_COLUMNS),
    )
    assert dict(collect_tuples(classified)) == expected


def test_unwrapping_recovers_payloads_after_repeated_topic_copies(spark):
    payloads = [b"text", b"", None, b"\xff\x00", b'{"value":"YQ=="}']
    records = make_df(
        spark,
        [make_record("origin", n, payload) for n, payload in enumerate(payloads)],
        ARCHIVE_COLUMNS,
    )
    for _ in range(3):
        messages = encode_json(to_kafka_schema(records.orderBy("msg_offset"))).collect()
        records = make_df(
            spark,
            [make_record("relay", n, row.value) for n, row in enumerate(messages)],
            ARCHIVE_COLUMNS,
        )
    unwrapped = unwrap_records(records.union(records)).drop("topic", "partition_no")
    assert collect_tuples(unwrapped) == [
        (n, 3, "origin", payload) for n, payload in enumerate(payloads)
    ]


def test_unwrapping_has_no_depth_limit(spark):
    records = make_df(
        spark,
        [
            make_record("relay", hops, wrap_in_envelopes(b"", hops))
            for hops in range(30)
        ],
        ARCHIVE_COLUMNS,
    )
    actual_df = unwrap_records(records).select("msg_offset", "hops", "payload")
    assert collect_tuples(actual_df) == sort_rows(
        (hops, hops, b"") for hops in range(30)
    )
