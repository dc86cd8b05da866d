"""DuckDB SQL fragments shared by plan definitions."""

from __future__ import annotations

# Regexes for hex-encoded UTF-8: a continuation byte, the first two bytes of 3- and 4-byte sequences, a valid character.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{_CONTINUATION_BYTE})"
_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F[1-3]{_CONTINUATION_BYTE}|F48.)"
_UTF8_CHARACTER = f"[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_PREFIX}{_CONTINUATION_BYTE}|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"


def utf8_text(blob: str) -> str:
    """Return SQL that decodes bytes as UTF-8, replacing each maximal subpart of an invalid sequence with U+FFFD."""
    byte_sequences = f"regexp_extract_all(hex({blob}), '{_UTF8_CHARACTER}|{_FOUR_BYTE_PREFIX}(?:{_CONTINUATION_BYTE})?|{_THREE_BYTE_PREFIX}|..')"
    sanitized = f"list_transform({byte_sequences}, lambda p: if(regexp_full_match(p, '{_UTF8_CHARACTER}'), p, 'EFBFBD'))"
    return f"coalesce(try(decode({blob})), decode(unhex(array_to_string({sanitized}, ''))))"


def json_object(text: str) -> str:
    """Return SQL that yields ``text`` if it is a single valid JSON object, otherwise null.

    NaN, infinity and trailing commas are rejected explicitly because DuckDB's parser accepts them.
    """
    outside_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    is_strict = rf"NOT regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[\]}}]')"
    return (
        f"CASE WHEN try(json_type({text})) = 'OBJECT' AND {is_strict} THEN {text} END"
    )


def json_integer(document: str, field: str, sql_type: str = "BIGINT") -> str:
    is_integer = f"json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(json_extract_string({document}, '$.{field}') AS {sql_type}) END"


def json_string(document: str, field: str) -> str:
    is_string = f"json_type({document}, '$.{field}') = 'VARCHAR'"
    return (
        f"CASE WHEN {is_string} THEN json_extract_string({document}, '$.{field}') END"
    )


def parse_timestamptz(text: str) -> str:
    iso_pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
    )
    return f"CASE WHEN regexp_full_match({text}, '{iso_pattern}') THEN try_cast({text} AS TIMESTAMPTZ) END"


def floor_time(timestamp: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch_us({timestamp}) / {seconds * 1_000_000}) * {seconds})"


def epoch_millis(timestamp: str) -> str:
    return f"floor(epoch_us({timestamp}) / 1000)::BIGINT"


def utc_day(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::DATE"


def format_utc(timestamp: str, pattern: str) -> str:
    return f"strftime(timezone('UTC', {timestamp}), '{pattern}')"


def json_time(timestamp: str) -> str:
    return format_utc(timestamp, "%Y-%m-%dT%H:%M:%S.%gZ")


def strip_white_space(text: str) -> str:
    return (
        rf"regexp_replace({text}, '^[\pZ\t-\r\x{{85}}]+|[\pZ\t-\r\x{{85}}]+$', '', 'g')"
    )


def explode_words(relation: str, text: str) -> str:
    """Return a subquery with the columns of ``relation`` and one row per ``word``."""
    return f"(SELECT *, unnest(string_split({text}, ' ')) AS word FROM {relation})"


def word_counts(relation: str, text: str) -> str:
    return f"SELECT word, count(*) AS count FROM {explode_words(relation, text)} GROUP BY word"


def week_delivery_number(timestamp: str) -> str:
    return f"""
    CASE WHEN {timestamp} < TIMESTAMPTZ '2025-03-05 00:00:00+00' THEN 1
         WHEN {timestamp} < TIMESTAMPTZ '2025-03-08 00:00:00+00' THEN 2 ELSE 3 END"""


DISTINCT_RECORDS = "(SELECT DISTINCT * FROM topic_records)"

TEXT_MESSAGES = f"""(
    SELECT *, {utf8_text("msg_value")} AS text FROM topic_records WHERE topic IN ('lines', 'chat', 'reviews', 'alerts')
)"""

MESSAGE_WORDS = explode_words(TEXT_MESSAGES, "text")

LINE_WORDS = explode_words("file_lines", "line_text")

# Whether a record, left-joined to start_offsets, is at or after its partition's starting offset.
IS_FROM_START = "(coalesce(start_offset, -2) = -2 OR (start_offset <> -1 AND msg_offset >= start_offset))"

LATEST_NOTES = """(
    SELECT * FROM topic_records WHERE topic = 'notes' AND msg_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_ts DESC, partition_no DESC, msg_offset DESC) = 1
)"""

LINE_WORD_PAIRS = """(
    SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
    FROM (SELECT list_filter(string_split(line_text, ' '), lambda word: word <> '') AS words FROM file_lines)
)"""
