"""Tests for the command-line interface."""

import shlex
from pathlib import Path

import pytest

from rillworks.cli import main
from rillworks.cli.options import parse_options
from rillworks.plans.monitoring import LATENESS_SQL
from rillworks.sinks import Catalog, TableSink
from rillworks.sources import KafkaSource
from rillworks.sources.files import TEXT_SCHEMA
from tests.support import Inbox, assert_matches_sql, monday_plus, collect_tuples


def run(command: str) -> None:
    main(shlex.split(command))


def file_source_args(folder: Path) -> str:
    return (
        f"--source FILE --source-option path={folder} --source-option 'schema={TEXT_SCHEMA}' "
        "--source-option max-files-per-trigger=10 --source-option recursive=true"
    )


def test_copy(spark, tmp_path, checkpoint, output):
    inbox = Inbox(tmp_path)
    inbox.land_text("a=b\n", "2025/03")
    sink_args = f"--sink file --sink-option path={output} --sink-option format=csv --sink-option options.header=true"
    run(
        f"copy {file_source_args(inbox.folder)} {sink_args} --checkpoint {checkpoint} --drain"
    )
    assert [file.read_text() for file in Path(output).glob("*.csv")] == ["value\na=b\n"]


def test_word_count(spark, tmp_path, checkpoint, output):
    inbox = Inbox(tmp_path)
    inbox.land_text("a b,a\n")
    sink_args = f"--sink table --sink-option table=typed_counts --sink-option format=parquet --sink-option location={output}"
    job_args = f"""--text-expression "replace(value, ',', ' ')" --trigger-seconds 5 --checkpoint {checkpoint} --drain"""
    run(f"word-count {file_source_args(inbox.folder)} {sink_args} {job_args}")
    assert collect_tuples(spark.table("typed_counts")) == [("a", 2), ("b", 1)]


@pytest.fixture
def corpus(tmp_path) -> Path:
    (tmp_path / "corpus.txt").write_text(" only line \n")
    return tmp_path / "corpus.txt"


def test_generate_files(spark, corpus, checkpoint, output):
    generator_args = (
        "--seconds-per-file 0.5 --lines-per-file 3 --folder-pattern yyyy/MM --seconds 6"
    )
    run(
        f"generate-files --corpus {corpus} --path {output} {generator_args} --checkpoint {checkpoint}"
    )
    assert {file.read_text() for file in Path(output).glob("2*/*/*.txt")} == {
        "only line\n" * 3
    }


def test_generate_files_with_default_corpus_and_progress_log(
    spark, tmp_path, checkpoint, output
):
    generator_args = (
        "--seconds-per-file 0.5 --lines-per-file 3 --folder-pattern %Y/%mm --seconds 6"
    )
    run(
        f"generate-files --path {output} {generator_args} --checkpoint {checkpoint} --progress-log {tmp_path}/log"
    )
    assert {
        len(file.read_text().splitlines()) for file in Path(output).glob("2*/??m/*.txt")
    } == {3}
    assert not spark.read.parquet(f"{tmp_path}/log").isEmpty()


def test_generate_messages(spark, corpus, checkpoint, output):
    sink_args = f"--sink message-folder --sink-option path={output}"
    run(
        f"generate-messages --corpus {corpus} {sink_args} --records-per-second 5 --seconds 6 --checkpoint {checkpoint}"
    )
    assert set(collect_tuples(spark.read.parquet(output).select("value"))) == {
        (b"only line",)
    }


def test_compact(spark, tmp_path, output, capsys):
    inbox = Inbox(tmp_path, "seen timestamp")
    for hour in range(3):
        inbox.land_rows((monday_plus(hours=hour),))
    run(f"compact --source {inbox.folder} --target {output} --time seen")
    assert len(list(Path(output).glob("day=2025-03-03/*.parquet"))) == 1
    assert "|2025-03-03|3|3|1|" in capsys.readouterr().out.replace(" ", "")


def test_lists_and_runs_plans(spark, odd_tables, output, capsys):
    run("plans")
    assert "late_record_report\n    Measure how far" in capsys.readouterr().out
    run(f"plan late_record_report --data-dir {odd_tables} --output {output}")
    assert_matches_sql(spark.read.parquet(output), LATENESS_SQL, odd_tables)


def test_parse_options_handles_types_and_nested_keys():
    kafka_options = [
        "subscribe=7",
        "fail-on-data-loss=False",
        "min-partitions=64",
        "client-options.ssl.protocol=a=b",
    ]
    assert parse_options(KafkaSource, kafka_options) == {
        "subscribe": "7",
        "fail_on_data_loss": False,
        "min_partitions": 64,
        "client_options": {"ssl.protocol": "a=b"},
    }
    catalog_options = [
        "catalog.name=lake",
        "catalog.type=hadoop",
        "catalog.warehouse=/lake",
    ]
    assert parse_options(TableSink, catalog_options) == {
        "catalog": Catalog("lake", "hadoop", warehouse="/lake")
    }


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("copy --source console --sink console", "console cannot be used as a source"),
        (
            "copy --source rate --source-option rows-per-second=fast --sink console",
            "must be a whole number",
        ),
        (
            "copy --source rate --source-option rows-per-second --sink console",
            "KEY=VALUE",
        ),
        (
            "generate-messages --sink console --records-per-second 1 --corpus {corpus}",
            "need a topic",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, corpus, checkpoint, capsys, command, message
):
    with pytest.raises(SystemExit) as exc_info:
        run(f"{command.format(corpus=corpus)} --checkpoint {checkpoint}")
    assert exc_info.value.code == 2
    assert message in capsys.readouterr().err


def test_unknown_flag_error_does_not_leak_value(capsys):
    # This is a dummy password.
    with pytest.raises(SystemExit):
        run(
            "copy --source rate --sink kafka --checkpoint c --snk-option client-options.password=made-up-secret"
        )
    stderr = capsys.readouterr().err
    assert "--snk-option" in stderr
    assert "made-up-secret" not in stderr


def test_lists_connectors_with_options(capsys):
    run("connectors")
    stdout = capsys.readouterr().out
    assert all(
        line in stdout
        for line in ("source kafka:", "sink iceberg:", "rows-per-second (required)")
    )
