from pathlib import Path
from types import SimpleNamespace

import pytest

from wagecurve.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    get_checkpoint_folder,
)


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_folder(spark).removeprefix("file:")
    assert (
        new_scratch_path(spark, "rows").removeprefix("file:").startswith(checkpoint_dir)
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_data_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_df.count() == 3
