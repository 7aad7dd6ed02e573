from pathlib import Path
from unittest.mock import Mock

import pytest

from quotelake.sources import files
from quotelake.workspace import materialize, new_shared_path, scratch, get_shared_root


def get_input_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_shared_path_is_under_checkpoint_dir(spark):
    assert new_shared_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(mock_spark)


def test_scratch_deletes_only_files_created_in_its_context(spark):
    retained_files = get_input_files(materialize(spark.range(3), "before"))
    with scratch(spark):
        scratch_files = get_input_files(materialize(spark.range(3), "within"))
    retained_files += get_input_files(materialize(spark.range(3), "after"))
    assert {path.exists() for path in retained_files} == {True}
    assert {path.exists() for path in scratch_files} == {False}


def test_data_materialized_outside_scratch_is_marked_delete_on_exit(spark):
    output_dir = get_input_files(materialize(spark.range(3), "returned"))[0].parent
    file_system, hadoop_path = files.resolve_hadoop_path(spark, str(output_dir))
    assert file_system.cancelDeleteOnExit(hadoop_path)
