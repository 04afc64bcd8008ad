from unittest.mock import Mock, call

import pytest

from hubscape.session import (
    CHECKPOINT_SETTING,
    checkpoint_as_table,
    release_checkpoints,
    shared_folder,
)
from hubscape.sources.filesystem import exists


def mock_session_without_checkpoints(master: str, conf: dict) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_checkpoint_dir_setting():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(mock_session_without_checkpoints("yarn", {}))


@pytest.mark.parametrize(
    ("in_use", "calls"),
    [(None, 1), ("file:/elsewhere/1", 1), ("hdfs://name:8020/shared/1", 0)],
)
def test_uses_configured_checkpoint_dir(in_use, calls):
    session = mock_session_without_checkpoints(
        "yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    session.sparkContext.getCheckpointDir.return_value = in_use
    shared_folder(session)
    assert (
        session.sparkContext.setCheckpointDir.call_args_list
        == [call("hdfs:///shared/")] * calls
    )


def test_checkpoint_tables_are_written_to_shared_dir(spark):
    checkpoint_dir = shared_folder(spark).removeprefix("file:")
    files = checkpoint_as_table(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in file for file in files)


def test_release_deletes_only_checkpoint_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    checkpoint_df = checkpoint_as_table(spark.range(3))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    release_checkpoints(checkpoint_df, external_df)
    assert [
        exists(spark, df.inputFiles()[0]) for df in (checkpoint_df, external_df)
    ] == [False, True]
