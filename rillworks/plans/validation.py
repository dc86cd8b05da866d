"""Plans for validating landed files and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillworks.operators.json_schema import schema_from_profile, profile_fields
from rillworks.operators.landed_files import lateness_by_day, find_duplicate_files
from rillworks.operators.validation import csv_file_report
from rillworks.plans import sql_parts as sql
from rillworks.plans.recordings import Replay, read_table
from rillworks.storage import Folder
from rillworks.streaming.quarantine import ingest_log_lines
from rillworks.workspace import checkpointed

ENTRY_COLUMNS = "entry_id bigint, entry_date date, author string, amount decimal(12,2), remark string"

LOG_LINE_OUTCOMES_SQL = rf"""
WITH parsed AS (
    SELECT *, {sql.json_integer("document", "event_id")} AS id,
           {sql.parse_timestamptz(sql.json_string("document", "ts"))} AS time
    FROM (SELECT *, {sql.json_object("line_text")} AS document FROM json_lines)
)
SELECT file_path, line_no,
       CASE WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
            WHEN document IS NULL THEN 'malformed'
            WHEN id IS NULL THEN 'bad_id'
            WHEN time IS NULL THEN 'bad_time'
            ELSE 'accepted' END AS outcome,
       CASE WHEN outcome = 'accepted' THEN id END AS event_id,
       CASE WHEN outcome = 'accepted' THEN time END AS ts
FROM parsed
"""


def json_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid log events into a table, quarantine invalid lines with a reason, and return the union of both."""
    with Replay(spark, data_dir) as replay:
        lines_df = replay.stream(replay.table("json_lines", spread=True))
        events_path = replay.output("events")
        quarantine_path = replay.output("quarantine")
        job = ingest_log_lines(
            lines_df, events_path, quarantine_path, checkpoint=replay.checkpoint()
        )
        return job.result().select("file_path", "line_no", "outcome", "event_id", "ts")


_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

CSV_LINE_CLASSES_SQL = rf"""
WITH split AS (
    SELECT *, regexp_full_match(line_text, '{",".join([_CSV_FIELD] * 5)}') AS has_shape,
           regexp_extract(line_text, '^{",".join([_CSV_FIELD] * 5)}$', ['id', 'day', 'author', 'amount']) AS raw
    FROM csv_lines
), fields AS (
    SELECT *, regexp_replace(raw.id, '^"(.*)"$', '\1') AS id, regexp_replace(raw.day, '^"(.*)"$', '\1') AS day,
           regexp_replace(raw.amount, '^"(.*)"$', '\1') AS amount
    FROM split
), classes AS (
    SELECT file_path, CASE
        WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
        WHEN line_text = 'entry_id,entry_date,author,amount,remark' THEN 'header'
        WHEN NOT has_shape THEN 'shape'
        WHEN id <> '' AND NOT (regexp_full_match(id, '-?\d+') AND try_cast(id AS BIGINT) IS NOT NULL) THEN 'value'
        WHEN day <> '' AND (NOT regexp_full_match(day, '\d{{4}}-\d\d-\d\d')
                            OR try_cast(day AS DATE)::VARCHAR IS DISTINCT FROM day) THEN 'value'
        WHEN NOT regexp_full_match(amount, '(-?\d{{1,10}}(\.\d\d?)?)?') THEN 'value'
        ELSE 'good' END AS class
    FROM fields
)
SELECT file_path, count(*) AS total_lines, count(*) FILTER (class = 'blank') AS blank_lines,
       count(*) FILTER (class = 'header') AS header_lines, count(*) FILTER (class = 'shape') AS bad_shape,
       count(*) FILTER (class = 'value') AS bad_value, count(*) FILTER (class = 'good') AS good_lines
FROM classes
GROUP BY file_path
"""


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed CSV file against the declared schema and report its line counts by outcome."""
    return csv_file_report(
        read_table(spark, data_dir, "csv_lines"), StructType.fromDDL(ENTRY_COLUMNS)
    )


LATE_FILES_SQL = rf"""
WITH files AS (
    SELECT count(*) AS lines, max(landed_at) AS landed_at,
           timezone('UTC', try_strptime(regexp_extract(file_path, '^\d{{4}}(/\d\d){{3}}/'), '%Y/%m/%d/%H/')) AS hour
    FROM file_lines
    GROUP BY file_path
), delays AS (
    SELECT *, greatest({sql.epoch_millis("landed_at")} - {sql.epoch_millis("hour")} - 3600000, 0) AS late_ms FROM files
)
SELECT {sql.utc_day("hour")} AS folder_day, count(*) AS files, count(*) FILTER (late_ms > 0) AS late_files,
       sum(if(late_ms > 0, lines, 0))::BIGINT AS late_lines, max(late_ms) AS max_late_ms
FROM delays
GROUP BY ALL
"""


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late text files arrive in their hourly partitions, to determine when a partition is complete."""
    return lateness_by_day(read_table(spark, data_dir, "file_lines"))


RESENT_FILES_SQL = """
WITH files AS (
    SELECT file_path, max(landed_at) AS landed_at, list((line_no, line_text) ORDER BY line_no) AS content
    FROM file_lines
    GROUP BY file_path
)
SELECT first(file_path ORDER BY landed_at, file_path) AS first_file, len(content) AS lines, count(*) AS copies,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM files
GROUP BY content
HAVING copies > 1
"""


def resent_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate text files with different names, which a file stream would re-ingest and double-count."""
    return find_duplicate_files(read_table(spark, data_dir, "file_lines"))


def json_schema_discovery(
    spark: SparkSession, data_dir: str, schema_file: str | None = None
) -> DataFrame:
    """Profile the fields of the landed JSON files, including type conflicts, and write the inferred schema.

    The schema is written in the JSON format a file source accepts, to a new file at ``schema_file`` or, by default,
    in the run's output directory.
    """
    with Replay(spark, data_dir) as replay:
        profile_df = checkpointed(profile_fields(replay.read("json_lines")))
        Folder(spark, schema_file or replay.output("schema.json")).write_bytes(
            schema_from_profile(profile_df).json().encode()
        )
        return profile_df
