"""CLI subcommands and argument parsing."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rillworks import connectors
from rillworks.arguments import validate_choice
from rillworks.cli.options import describe_connectors, parse_options, get_doc_summary
from rillworks.operators.load import DEFAULT_SEED, read_corpus
from rillworks.plans.index import all_plans
from rillworks.sinks import Sink
from rillworks.sinks.base import OUTPUT_MODES
from rillworks.sinks.time_folders import HOURLY_FOLDER_FORMAT
from rillworks.sources import Source
from rillworks.streaming.compaction import Compaction
from rillworks.streaming.core import copy, word_count
from rillworks.streaming.generators import generate_files, generate_messages
from rillworks.streaming.job import StreamJob


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args, unknown = parser.parse_known_args(argv)
    if unknown:
        parser.error(
            f"unrecognized arguments: {' '.join(argument.partition('=')[0] for argument in unknown)}"
        )
    try:
        args.action(args)
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _copy(args: Namespace) -> None:
    """Copy rows from a source to a sink."""
    source = _build_source(args)
    sink = _build_sink(args)
    _run_job(
        copy(
            _get_spark_session(args),
            source,
            sink,
            **_select_args(args, "checkpoint", "output_mode", "trigger_seconds"),
        ),
        args,
    )


def _word_count(args: Namespace) -> None:
    """Maintain a running word count over a source."""
    source = _build_source(args)
    sink = _build_sink(args)
    settings = _select_args(
        args, "text_expression", "checkpoint", "output_mode", "trigger_seconds"
    )
    _run_job(word_count(_get_spark_session(args), source, sink, **settings), args)


def _generate_files(args: Namespace) -> None:
    """Write corpus lines to time-partitioned text files."""
    spark = _get_spark_session(args)
    settings = _select_args(
        args,
        "path",
        "lines_per_file",
        "seconds_per_file",
        "folder_pattern",
        "seed",
        "checkpoint",
    )
    _run_job(generate_files(spark, corpus=_load_corpus(spark, args), **settings), args)


def _generate_messages(args: Namespace) -> None:
    """Publish corpus lines as raw messages."""
    spark = _get_spark_session(args)
    settings = _select_args(args, "records_per_second", "seed", "checkpoint")
    _run_job(
        generate_messages(
            spark, _build_sink(args), corpus=_load_corpus(spark, args), **settings
        ),
        args,
    )


def _compact(args: Namespace) -> None:
    """Compact small Parquet files into daily partitions."""
    compaction = Compaction(
        **_select_args(args, "source", "target", "time", "day", "target_file_bytes")
    )
    compaction.run(_get_spark_session(args)).orderBy(args.day, ascending=False).show()


def _run_plan(args: Namespace) -> None:
    """Run a plan over recorded tables."""
    plans = all_plans()
    result = plans[validate_choice("the plan", args.name, plans)](
        _get_spark_session(args), args.data_dir
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _list_plans(args: Namespace) -> None:
    """List the plans with their descriptions."""
    for name, plan in all_plans().items():
        print(f"{name}\n    {get_doc_summary(plan)}")


def _list_connectors(args: Namespace) -> None:
    """List the sources and sinks with their options."""
    print(describe_connectors())


def _get_spark_session(args: Namespace) -> SparkSession:
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(f"rillworks {args.command}").getOrCreate()
    )


def _build_source(args: Namespace) -> Source:
    options = parse_options(
        connectors.get_connector_class(args.source, "source"), args.source_option
    )
    return connectors.source(args.source, **options)


def _build_sink(args: Namespace) -> Sink:
    options = parse_options(
        connectors.get_connector_class(args.sink, "sink"), args.sink_option
    )
    return connectors.sink(args.sink, **options)


def _load_corpus(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return read_corpus(spark, args.corpus) if args.corpus else None


def _select_args(args: Namespace, *names: str) -> dict[str, object]:
    return {name: getattr(args, name) for name in names}


def _run_job(job: StreamJob, args: Namespace) -> None:
    job = replace(job, progress_log=args.progress_log)
    if args.drain:
        job.drain()
    elif args.seconds is not None:
        job.run_for(args.seconds)
    else:
        job.run()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rillworks", description="Streaming copies, word counts and test load."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, action: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=get_doc_summary(action), description=get_doc_summary(action)
        )
        subparser.set_defaults(action=action)
        return subparser

    _add_stream_arguments(add_command("copy", _copy), default_mode="append")

    word_count_parser = add_command("word-count", _word_count)
    word_count_parser.add_argument(
        "--text-expression", required=True, help="SQL that gives each row's text"
    )
    _add_stream_arguments(word_count_parser, default_mode="complete")

    files_parser = add_command("generate-files", _generate_files)
    files_parser.add_argument(
        "--path", required=True, help="folder below which the time folders are made"
    )
    files_parser.add_argument(
        "--folder-pattern",
        default=HOURLY_FOLDER_FORMAT,
        help="in UTC, like yyyy/MM/dd or %%Y/%%m/%%d",
    )
    files_parser.add_argument("--seconds-per-file", type=float, required=True)
    files_parser.add_argument("--lines-per-file", type=int, required=True)
    _add_generator_arguments(files_parser)

    messages_parser = add_command("generate-messages", _generate_messages)
    messages_parser.add_argument("--records-per-second", type=int, required=True)
    _add_connector_arguments(messages_parser, "sink")
    _add_generator_arguments(messages_parser)

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("--source", required=True, help="folder of small files")
    compact_parser.add_argument(
        "--target", required=True, help="folder below which the daily folders are made"
    )
    compact_parser.add_argument(
        "--time", required=True, help="timestamp column that gives each row's UTC day"
    )
    compact_parser.add_argument(
        "--day", default="day", help="name of the partition column"
    )
    compact_parser.add_argument(
        "--target-file-bytes", type=int, default=Compaction.target_file_bytes
    )

    plan_parser = add_command("plan", _run_plan)
    plan_parser.add_argument("name", help="see the plans command")
    plan_parser.add_argument(
        "--data-dir", required=True, help="folder of recorded tables"
    )
    plan_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are printed",
    )

    add_command("plans", _list_plans)
    add_command("connectors", _list_connectors)
    return parser


def _add_stream_arguments(parser: ArgumentParser, default_mode: str) -> None:
    _add_connector_arguments(parser, "source")
    _add_connector_arguments(parser, "sink")
    parser.add_argument(
        "--output-mode", type=str.lower, choices=OUTPUT_MODES, default=default_mode
    )
    parser.add_argument(
        "--trigger-seconds",
        type=int,
        default=0,
        help="time between batches; 0 for no pause",
    )
    _add_run_arguments(parser)


def _add_generator_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--corpus",
        help="text file from which the lines are drawn; by default, built-in text",
    )
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    _add_run_arguments(parser)


def _add_connector_arguments(parser: ArgumentParser, role: str) -> None:
    parser.add_argument(
        f"--{role}", required=True, metavar="NAME", help="see the connectors command"
    )
    parser.add_argument(
        f"--{role}-option", action="append", default=[], metavar="KEY=VALUE"
    )


def _add_run_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder from which a restart resumes"
    )
    parser.add_argument(
        "--progress-log",
        help="folder of a Parquet table that gets a row for every batch",
    )
    stop_group = parser.add_mutually_exclusive_group()
    stop_group.add_argument(
        "--drain",
        action="store_true",
        help="stop once the input that exists now is taken in",
    )
    stop_group.add_argument("--seconds", type=float, help="stop after this long")
