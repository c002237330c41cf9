"""Tests for shared folder resolution and materialization of intermediate results."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.runtime import materialize, resolve_output_folder, get_shared_folder


def session(master, configured_dir=None):
    """Return a stub session with no checkpoint directory set, and a list recording ``setCheckpointDir`` calls."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
        ),
        checkpoint_dirs,
    )


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(session("yarn")[0])
    cluster_session, checkpoint_dirs = session("yarn", "hdfs:///scratch")
    assert resolve_output_folder(cluster_session, None, "job").startswith(
        "hdfs:///scratch/riskloom/job-"
    )
    assert checkpoint_dirs == ["hdfs:///scratch"]


def test_materialized_rows_are_computed_once(spark):
    materialized_df = materialize(
        spark.range(5).select(F.current_timestamp().alias("now"))
    )
    assert materialized_df.collect() == materialized_df.select("*").collect()
