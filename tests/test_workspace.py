"""Tests for workspace directories and for restoring session configuration after a run."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from rillworks import word_count
from rillworks.sinks import BatchFolderSink
from rillworks.storage import Folder
from rillworks.workspace import Workspace, shared_folder
from tests.support import Inbox

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def make_fake_session(master: str, **conf: str):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        shared_folder(
            make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
        ).path
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "spark://head.example:7077"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session(master))


def test_cleanup_deletes_only_scratch_and_is_skipped_on_failure(spark):
    with Workspace(spark) as workspace:
        folders = [
            Folder(spark, path).create()
            for path in (
                workspace.output("a"),
                workspace.checkpoint(),
                workspace.scratch("a"),
            )
        ]
    assert all(folder.path.startswith(shared_folder(spark).path) for folder in folders)
    assert [folder.exists() for folder in folders] == [True, True, False]

    with pytest.raises(RuntimeError), Workspace(spark) as workspace:
        scratch = Folder(spark, workspace.scratch("a")).create()
        raise RuntimeError("made to fail")
    assert scratch.exists()


@pytest.mark.parametrize(
    ("chosen", "used"),
    [
        (None, "RocksDB"),
        (
            "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
            "HDFSBacked",
        ),
    ],
)
def test_state_store_defaults_to_rocksdb_unless_overridden(
    spark, tmp_path, checkpoint, output, chosen, used
):
    session = spark.newSession()
    inbox = Inbox(tmp_path)
    if chosen:
        session.conf.set(STATE_STORE_PROVIDER_KEY, chosen)
    inbox.land_text("a\n")
    word_count(
        session,
        inbox.source(),
        BatchFolderSink(output),
        text_expression="value",
        checkpoint=checkpoint,
    ).drain()
    assert f"{used}StateStoreProvider" in Path(checkpoint, "offsets", "0").read_text()
    assert session.conf.get(STATE_STORE_PROVIDER_KEY, None) == chosen
