"""Tests for atomic publishing and for scratch table storage in the shared folder."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from sponsorlens.sources.scratch import materialized, get_shared_folder
from sponsorlens.sources.tables import open_tables
from sponsorlens.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.support.faults import stopped_before_writing
from tests.support.tables import build_source


def ids(df):
    return sorted(row.id for row in df.collect())


def test_overwrite_preserves_existing_reader_snapshot(spark, output):
    warehouse = Warehouse(spark, output)
    warehouse.publish({"numbers": spark.range(2)})
    old_folders = warehouse.folders("numbers")
    snapshot_df = warehouse["numbers"]
    warehouse.publish({"numbers": spark.range(5, 7)})
    warehouse.publish(append={"numbers": spark.range(9, 10)})

    assert ids(snapshot_df) == [0, 1]
    assert ids(Warehouse(spark, output)["numbers"]) == [5, 6, 9]
    assert warehouse.unused_folders() == old_folders


def test_interrupted_publish_commits_no_tables(spark, output):
    Warehouse(spark, output).publish({"first": spark.range(1)})
    with stopped_before_writing("second"):
        Warehouse(spark, output).publish(
            {"first": spark.range(3), "second": spark.range(3)}
        )
    warehouse = Warehouse(spark, output)
    assert list(warehouse) == ["first"] and ids(warehouse["first"]) == [0]


def test_rejects_concurrent_writer(spark, output):
    first_writer = Warehouse(spark, output)
    second_writer = Warehouse(spark, output)
    first_writer.publish({"numbers": spark.range(1)})
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish({"numbers": spark.range(2)})
    assert ids(Warehouse(spark, output)["numbers"]) == [0]


def test_append_rejects_schema_mismatch(spark, output):
    warehouse = Warehouse(spark, output)
    warehouse.publish({"numbers": spark.range(1)})
    with pytest.raises(ValueError, match="Cannot append"):
        warehouse.publish(append={"numbers": spark.range(1).toDF("other")})


def test_soft_deleted_rows_stay_hidden_until_overwrite(spark, output):
    warehouse = Warehouse(spark, output)
    with warehouse.release() as release:
        release.write("numbers", spark.range(4))
        release.withdraw("numbers", spark.range(1, 3))
    assert ids(Warehouse(spark, output)["numbers"]) == [0, 3]
    warehouse.publish({"numbers": spark.range(2)})
    assert ids(warehouse["numbers"]) == [0, 1]


def test_table_resolves_to_first_matching_source_folder(spark, tmp_path, output):
    source = build_source(tmp_path)
    Warehouse(spark, output).publish(
        {"creators": open_tables(spark, source)["creators"].limit(0)}
    )
    tables = open_tables(spark, [output, source])
    assert (tables["creators"].count(), tables["brands"].count()) == (0, 1)


def test_missing_table_error_includes_table_name_and_search_paths(spark, tmp_path):
    with pytest.raises(KeyError, match=f"creators.*{tmp_path.name}"):
        open_tables(spark, str(tmp_path))["creators"]


def test_scratch_table_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with materialized(spark.range(3)) as df:
        folder = Path(urlparse(df.inputFiles()[0]).path).parent
        assert folder.parent == Path(urlparse(get_shared_folder(spark)).path)
        assert ids(df) == [0, 1, 2]
    assert not folder.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
