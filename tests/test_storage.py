from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from starmart.storage.scratch import get_checkpoint_dir, stage

TABLE, OTHER = "layer.table", "layer.other"


def test_stage_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
