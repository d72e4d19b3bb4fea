"""Tests that intermediate results are written to the cluster's configured checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from quotewell.workspace import (
    checkpoint_dataframe,
    resolve_output_dir,
    get_checkpoint_dir,
)


def test_checkpoints_and_default_outputs_use_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint_dataframe(spark.range(3))
    assert (
        len(set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before) == 1
        and checkpointed_df.count() == 3
    )
    assert Path(resolve_output_dir(spark, "report")).parent == checkpoint_dir


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
