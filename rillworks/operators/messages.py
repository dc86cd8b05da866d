"""Schemas for topic records, and serialization of rows as message payloads.

Records have two sets of column names. Sources use the Kafka consumer names. Archives and this library's operators
use longer names, because several of the Kafka names are SQL keywords.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
)
from pyspark.sql.types import StructType

from rillworks.functions.text import decode_utf8

# Maps Kafka column names to archive column names.
ARCHIVE_COLUMN_MAPPING = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "partition_no",
    "offset": "msg_offset",
    "timestamp": "msg_ts",
    "timestampType": "ts_type",
}

ARCHIVE_COLUMNS = "msg_key binary, msg_value binary, topic string, partition_no int, msg_offset bigint, msg_ts timestamp, ts_type int"

# Deduplication key: rows that match on these columns are deliveries of the same record.
RECORD_KEYS = ("topic", "partition_no", "msg_offset")

_JSON_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "true"}


def to_archive_schema(kafka_records: DataFrame) -> DataFrame:
    return kafka_records.withColumnsRenamed(ARCHIVE_COLUMN_MAPPING)


def to_kafka_schema(archive_records: DataFrame) -> DataFrame:
    return archive_records.select(*ARCHIVE_COLUMN_MAPPING.values()).toDF(
        *ARCHIVE_COLUMN_MAPPING
    )


def with_text(records: DataFrame) -> DataFrame:
    """Add a ``text`` column with the payload decoded as UTF-8, replacing each invalid sequence with U+FFFD."""
    return records.withColumn("text", decode_utf8(col("msg_value")))


def message_digest() -> Column:
    """Return the SHA-256 of a record's topic, key, payload and timestamp, using length prefixes (-1 for null)."""
    parts = [col(name).cast("binary") for name in ("topic", "msg_key", "msg_value")]
    lengths = (coalesce(octet_length(part), lit(-1)) for part in parts)
    header = concat_ws(":", unix_micros("msg_ts"), *lengths, lit("")).cast("binary")
    return unhex(
        sha2(concat(header, *(coalesce(part, lit(b"")) for part in parts)), 256)
    )


def encode_json(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object in ``value``.

    Fields follow column order, and nulls are omitted. Binary values are base64-encoded, and timestamps are UTC,
    truncated to milliseconds. A consumed record is therefore wrapped in an envelope that includes its partition and
    offset, rather than mirrored.
    """
    return df.select(to_json(struct("*"), _JSON_OPTIONS).alias("value"))


def decode_json(messages: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize the ``value`` written by :func:`encode_json`. Data that does not match ``schema`` becomes null."""
    row = from_json(col("value").cast("string"), schema, _JSON_OPTIONS)
    return messages.select(row.alias("row")).select("row.*")
