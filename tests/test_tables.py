"""Tests for versioned tables and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.schemas import SchemaMismatchError, schema_of
from tallyhouse.session import CHECKPOINT_SETTING, materialized, shared_folder
from tallyhouse.sources.tables import ConcurrentWriteError, Table
from tests.builders import collect_sorted


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"), schema_of("store_id"))


def ids(spark, *values: int):
    return spark.createDataFrame(
        [(value,) for value in values], "store_id bigint"
    ).coalesce(1)


def test_reads_are_snapshot_isolated_and_ignore_failed_writes(spark, table):
    assert table.read().isEmpty()
    snapshot_df = table.overwrite(ids(spark, 1)).read()
    table.overwrite(ids(spark, 2))

    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(4).selectExpr("if(id = 3, raise_error('lost'), id) AS store_id")
        )

    assert collect_sorted(snapshot_df) == [(1,)]
    assert collect_sorted(table.read()) == [(2,)]


def test_current_returns_latest_version_after_each_commit(table):
    for commit_number in range(1, 19):
        table.current().commit({}, write=commit_number)
        assert table.current().marks == {"write": commit_number}


def test_rejects_concurrent_write(spark, table):
    base_version = table.current()
    base_version.replace(table.stage(ids(spark, 1)))

    with pytest.raises(ConcurrentWriteError):
        base_version.replace(table.stage(ids(spark, 2)))

    assert collect_sorted(table.read()) == [(1,)]


def test_overwrites_single_partition_and_lists_old_folder_as_unused(spark, table):
    partition_expr = (F.col("store_id") % 2).cast("string")
    first_version = table.current().commit(
        table.stage(ids(spark, 1, 2), partition_expr)
    )
    first_version.commit(table.stage(ids(spark, 3), partition_expr), drop=["1"])

    assert collect_sorted(table.read()) == [(2,), (3,)]
    assert table.unused_folders(keep_versions=2) == []
    assert table.unused_folders() == [
        f"{table.path}/{first_version.partitions['1'][0]}"
    ]


def test_appends_are_bundled_without_data_loss(spark, table):
    for store_id in range(7):
        table.current().append(ids(spark, store_id), appends_per_bundle=3)

    assert collect_sorted(table.read()) == [(store_id,) for store_id in range(7)]
    assert len(table.current().folders()) == 3


def test_rejects_schema_mismatch_instead_of_casting(spark, table):
    with pytest.raises(
        SchemaMismatchError, match="store_id should be bigint but is string"
    ):
        table.overwrite(spark.sql("SELECT '1' AS store_id"))


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    [file_uri] = materialized(ids(spark, 1)).inputFiles()
    assert file_uri.startswith(Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri())


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
