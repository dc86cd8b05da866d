"""Tests for table overwrites, upserts and the underlying ``MergedFolder`` storage."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from rillworks import copy, word_count
from rillworks.operators.groups import KeyedAggregator
from rillworks.sinks import TableSink
from rillworks.sinks.merged_folder import MergedFolder
from rillworks.sinks.table import merge_into
from tests.support import Inbox, delete_last_commit, make_df, sort_rows, collect_tuples

COUNTS_SCHEMA = "word string, count bigint"


def make_table_sink(path: str, addressed_by: str, **options) -> TableSink:
    if addressed_by == "path":
        return TableSink(path, "parquet", **options)
    return TableSink(Path(path).parent.name, "parquet", location=path, **options)


@pytest.mark.parametrize("mode", ["complete", "update"])
@pytest.mark.parametrize("addressed_by", ["path", "name"])
def test_table_is_up_to_date_after_each_run_and_replay(
    spark, tmp_path, checkpoint, output, addressed_by, mode
):
    inbox = Inbox(tmp_path)
    sink = make_table_sink(output, addressed_by, keys="word")
    job = word_count(
        spark,
        inbox.source(),
        sink,
        text_expression="value",
        checkpoint=checkpoint,
        output_mode=mode,
    )
    assert collect_tuples(job.result()) == []
    inbox.land_text("a b a\n")
    inbox.land_text("b c\n")
    assert collect_tuples(job.result()) == [("a", 2), ("b", 2), ("c", 1)]
    delete_last_commit(checkpoint)
    assert collect_tuples(job.result()) == [("a", 2), ("b", 2), ("c", 1)]
    inbox.land_text("c\n")
    assert collect_tuples(job.result()) == [("a", 2), ("b", 2), ("c", 2)]


@pytest.mark.parametrize("addressed_by", ["path", "name"])
def test_upserts_insert_update_and_delete(
    spark, tmp_path, checkpoint, output, addressed_by
):
    inbox = Inbox(tmp_path, "id int, state string")
    inbox.land_rows((1, "new"), (2, "new"), (3, "new"), (None, "new"))
    inbox.land_rows((1, None), (2, "gone"), (3, "gone"), (4, "gone"), (None, "changed"))
    inbox.land_rows((3, "back"))
    sink = make_table_sink(
        output, addressed_by, keys=["id"], delete_when="state = 'gone'"
    )
    job = copy(
        spark,
        inbox.source("parquet"),
        sink,
        checkpoint=checkpoint,
        output_mode="update",
    )
    assert collect_tuples(job.result()) == sort_rows(
        [(1, None), (3, "back"), (None, "changed")]
    )


def test_catalog_table_is_written_incrementally_and_readable_with_spark_sql(
    spark, tmp_path, checkpoint, output
):
    inbox = Inbox(tmp_path, "id int, `the state` string")
    sink = make_table_sink(output, "name", keys="id")
    job = copy(
        spark,
        inbox.source("parquet"),
        sink,
        checkpoint=checkpoint,
        output_mode="update",
    )
    inbox.land_rows(*((n, "new") for n in range(500)))
    inbox.land_rows((7, "changed"))
    job.drain()
    assert (
        spark.read.option("recursiveFileLookup", "true").parquet(output).count() == 501
    )
    current_df = spark.newSession().sql(f"SELECT * FROM {sink.table}")
    assert collect_tuples(current_df) == sort_rows(
        (n, "changed" if n == 7 else "new") for n in range(500)
    )


@pytest.mark.parametrize(
    ("table", "mode", "message"),
    [
        (TableSink("/counts", "parquet"), "update", "keys is required"),
        (TableSink("counts", "parquet"), "complete", "needs a location"),
        (TableSink("/counts", "csv"), "complete", "can only be appended to"),
        (TableSink("/counts", "iceberg", keys="word"), "update", "need a catalog name"),
    ],
)
def test_rejects_table_incompatible_with_output_mode(
    spark, tmp_path, checkpoint, table, mode, message
):
    source = Inbox(tmp_path).source()
    job = word_count(
        spark,
        source,
        table,
        text_expression="value",
        checkpoint=checkpoint,
        output_mode=mode,
    )
    with pytest.raises(ValueError, match=message):
        job.start()


def test_table_with_mismatched_schema_is_not_overwritten(
    spark, tmp_path, checkpoint, output
):
    make_df(spark, [(1,)], "id int").write.option(
        "path", str(tmp_path / "other")
    ).saveAsTable("other_columns")
    sink = TableSink("other_columns", "parquet", location=output)
    with pytest.raises(ValueError, match="other columns"):
        word_count(
            spark,
            Inbox(tmp_path).source(),
            sink,
            text_expression="value",
            checkpoint=checkpoint,
        ).start()
    assert collect_tuples(spark.table("other_columns")) == [(1,)]


def test_unknown_table_format_fails_without_fallback(
    spark, tmp_path, checkpoint, output
):
    with pytest.raises(
        Exception, match="Failed to find the data source: no-such-format"
    ):
        copy(
            spark,
            Inbox(tmp_path).source(),
            TableSink(output, "no-such-format"),
            checkpoint=checkpoint,
        ).drain()
    assert not Path(output).exists()


def test_merge_statement_resolves_against_target_table(spark, output):
    df = make_df(spark, [("a", 1)], COUNTS_SCHEMA)
    df.write.option("path", output).saveAsTable("merge_target")
    # Spark resolves all identifiers before rejecting MERGE INTO on a plain file-based table.
    with pytest.raises(Exception, match="does not support MERGE INTO"):
        merge_into("default.merge_target", df, ["word"], "count = 0")


def make_totals_folder(spark, path: str, **options) -> MergedFolder:
    return MergedFolder(
        spark,
        path,
        StructType.fromDDL(COUNTS_SCHEMA),
        KeyedAggregator(["word"], sums=["count"]),
        **options,
    )


def test_merged_folder_compacts_batches_and_preserves_totals(spark, output):
    rng = random.Random(1)
    totals = Counter()
    snapshots = []
    folder = make_totals_folder(spark, output, fan_in=2, kept_batches=1)
    for batch_id in range(11):
        deltas = {word: rng.randrange(1, 9) for word in rng.sample("abcde", 3)}
        snapshots.append(dict(totals))
        totals.update(deltas)
        folder.add(make_df(spark, deltas.items(), COUNTS_SCHEMA), batch_id)
        assert dict(collect_tuples(folder.read())) == totals
        assert dict(collect_tuples(folder.read(before=batch_id))) == snapshots[-1]
    retained_dirs = {path.name for path in Path(output).iterdir()}
    assert retained_dirs == {"batches_0_to_7", "batches_8_to_9", "batches_10_to_10"}


def test_merged_folder_ignores_partial_writes_and_preserves_previous_run_files(
    spark, output
):
    make_totals_folder(spark, output).replace(
        make_df(spark, [("a", 1)], COUNTS_SCHEMA), 0
    )
    make_df(spark, [("half written", 1)], COUNTS_SCHEMA).write.parquet(
        f"{output}/batches_1_to_1/crashed"
    )
    existing_files = set(Path(output).rglob("*"))

    reopened_folder = make_totals_folder(spark, output, fan_in=4, kept_batches=1)
    assert collect_tuples(reopened_folder.read()) == [("a", 1)]
    for batch_id in range(1, 6):
        reopened_folder.add(make_df(spark, [("a", 1)], COUNTS_SCHEMA), batch_id)
    assert collect_tuples(reopened_folder.read()) == [("a", 6)]
    assert existing_files <= set(Path(output).rglob("*"))
