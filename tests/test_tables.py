"""Tests for atomic table writes, upserts and scratch directories."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gradewood.errors import CommitConflictError, GradewoodError, InputNotFoundError
from gradewood.session import create_local_df
from gradewood.sources.filesystem import Location
from gradewood.sources.scratch import ScratchDir, get_checkpoint_dir
from gradewood.sources.tables import KeyedTable, Table
from tests.support import collect_sorted_rows

COUNTS_DDL = "name string, n bigint"


def add_up(rows):
    return rows.groupBy("name").agg(F.sum("n").alias("n"))


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), COUNTS_DDL).read().columns == ["name", "n"]
    with pytest.raises(InputNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_replace_is_atomic_and_preserves_reader_snapshots(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    snapshot_df = table.replace(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.replace(table.read().selectExpr("id + 5 AS id"))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(0,), (1,)],
        [(5,), (6,)],
    )


def test_append_skips_replayed_batch_and_detects_lost_checkpoint(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    with pytest.raises(CommitConflictError, match="checkpoint"):
        table.append(spark.range(1), 0)


def test_small_appends_are_compacted(spark, tmp_path):
    for batch_id in range(20):
        batch_df = create_local_df(spark, [("a", batch_id)], COUNTS_DDL)
        Table(spark, str(tmp_path)).append(batch_df, batch_id)
    table = Table(spark, str(tmp_path))
    assert collect_sorted_rows(table.read(), "n") == [(n,) for n in range(20)]
    assert table.head().version == 20 and len(table.folders()) <= 8


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path, monkeypatch):
    stale_writer = Table(spark, str(tmp_path))
    stale_head = stale_writer.head()
    Table(spark, str(tmp_path)).replace(spark.range(1))
    monkeypatch.setattr(stale_writer, "head", lambda: stale_head)
    with pytest.raises(CommitConflictError, match="another writer"):
        stale_writer.replace(spark.range(5))
    assert Table(spark, str(tmp_path)).read().count() == 1


def test_small_upserts_are_compacted_without_rewriting_base_data(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_DDL, add_up)
    table.upsert(spark.range(20_000).selectExpr("string(id) AS name", "1L AS n"), 0)
    (base_dir,) = table.folders()
    for batch_id in (1, 2, 2, 3, 4, 5, 6, 7, 8):
        table.upsert(create_local_df(spark, [("7", 10)], COUNTS_DDL), batch_id)

    assert table.folders()[0] == base_dir
    assert len(table.folders()) <= 4
    assert table.read().count() == 20_000
    assert collect_sorted_rows(table.read().filter("n > 1")) == [("7", 81)]
    with pytest.raises(GradewoodError, match="upserts"):
        Table(spark, str(tmp_path)).read()

    table.compact()
    table.upsert(create_local_df(spark, [("7", 10)], COUNTS_DDL), 8)
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read().filter("n > 1")) == [
        ("7", 81)
    ]


def test_scratch_dir_is_under_checkpoint_dir_and_deletes_only_its_own_files(spark):
    with ScratchDir(spark) as outer_scratch:
        outer_df = outer_scratch.keep(spark.range(2))
        with ScratchDir(spark) as inner_scratch:
            assert inner_scratch.new_location().startswith(get_checkpoint_dir(spark))
            inner_file = inner_scratch.keep(spark.range(3)).inputFiles()[0]
        assert not Location(spark, inner_file).exists()
        assert outer_df.count() == 2


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(GradewoodError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"


def test_local_session_uses_default_checkpoint_dir_without_changing_config():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert get_checkpoint_dir(
        SimpleNamespace(sparkContext=context, conf={})
    ).startswith("file:/")
