from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from starloom.sources.scratch import create_scratch_folder, stage, stage_with_metrics
from tests.compare import collect_sorted_rows


def test_scratch_folder_is_under_checkpoint_dir_and_cleanup_preserves_siblings(spark):
    sibling = create_scratch_folder(spark)
    with create_scratch_folder(spark) as scratch:
        stage(spark.range(1), scratch)
        assert str(scratch).startswith(spark.conf.get("spark.checkpoint.dir") + "/")
    assert not scratch.exists()
    assert sibling.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_spark = Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_spark)


def test_staged_rows_are_computed_once(spark, folder):
    df = spark.range(5).select(
        F.expr("reflect('java.util.UUID', 'randomUUID')").alias("id")
    )
    staged_df, metrics = stage_with_metrics(df, folder, greatest=F.max("id"))
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(staged_df.select("id"))
    assert collect_sorted_rows(staged_df)[-1] == (metrics["greatest"],)
