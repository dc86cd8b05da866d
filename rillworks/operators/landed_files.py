"""Detect late-arriving and duplicate files, which a file stream would handle incorrectly.

The input has one row per line, with ``file_path``, ``line_no``, ``landed_at`` and ``line_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    greatest,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring,
    unix_millis,
    when,
)

from rillworks.functions.times import HOUR, utc_day, zoned_time

_HOUR_FOLDER_PATTERN = r"(?s)\A(\d{4})/(\d{2})/(\d{2})/(\d{2})/.*"
_HEX_DIGITS_PER_PART = 15


def lateness_by_day(lines: DataFrame) -> DataFrame:
    """Summarize file lateness per ``folder_day``, measured from the end of each folder's hour (yyyy/MM/dd/HH, UTC).

    ``late_files`` counts files that landed after their hour ended, and ``late_lines`` counts their lines. Files
    outside this folder layout are grouped under a null day.
    """
    files = lines.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at"), count("*").alias("lines")
    )
    folder_ts = zoned_time(
        regexp_replace("file_path", _HOUR_FOLDER_PATTERN, "$1-$2-$3T$4:00:00Z")
    )
    hour = when(col("file_path").rlike(_HOUR_FOLDER_PATTERN), folder_ts)
    late_ms = greatest(
        unix_millis("landed_at") - unix_millis("hour") - HOUR * 1000, lit(0)
    )
    by_day = files.withColumn("hour", hour).groupBy(utc_day("hour").alias("folder_day"))
    return by_day.agg(
        count("*").alias("files"),
        count_if(late_ms > 0).alias("late_files"),
        F.sum(when(late_ms > 0, col("lines")).otherwise(0)).alias("late_lines"),
        F.max(late_ms).alias("max_late_ms"),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return one row per group of identical files, with its ``first_file``, ``lines``, ``copies`` and landing times.

    A file's fingerprint is the XOR of 120 bits of the SHA-256 of each numbered line. XOR is order-independent, so
    even a huge file is never collected into a single task, and no line text is shuffled.
    """
    digests = lines.withColumn(
        "digest", sha2(concat_ws(":", "line_no", "line_text"), 256)
    )
    digest_parts = {
        name: conv(
            substring("digest", 1 + index * _HEX_DIGITS_PER_PART, _HEX_DIGITS_PER_PART),
            16,
            10,
        )
        for index, name in enumerate(("high", "low"))
    }
    fingerprints = digests.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at"),
        count("*").alias("lines"),
        *(
            bit_xor(part.cast("bigint")).alias(name)
            for name, part in digest_parts.items()
        ),
    )
    file_groups = fingerprints.groupBy("lines", *digest_parts).agg(
        F.min(struct("landed_at", "file_path"))["file_path"].alias("first_file"),
        count("*").alias("copies"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return file_groups.filter(col("copies") > 1).select(
        "first_file", "lines", "copies", "first_landed", "last_landed"
    )
