"""Tests for stored table commits, partitions and upserts, and for scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import collect_tuples
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.stored import Batch, StoredTable
from tillbook.workspace import materialize, generate_temp_path, scratch_scope


def make_partition_df(spark, *rows):
    values_sql = ", ".join(
        f"({'NULL' if part is None else repr(part)}, {n})" for part, n in rows
    )
    return spark.sql(f"SELECT string(part), n FROM VALUES {values_sql} AS t(part, n)")


def test_interrupted_replace_preserves_previous_version(
    spark, warehouse, stop_before_commit
):
    table = warehouse.table("t")
    table.replace(make_partition_df(spark, ("a", 1)))
    with stop_before_commit("t"):
        table.replace(make_partition_df(spark, ("b", 2)))
    assert collect_tuples(table.read()) == [("a", 1)]

    table.replace(table.read().selectExpr("part", "n + 1 AS n"))
    assert collect_tuples(table.read()) == [("a", 2)]
    superseded = [Path(path).name for path in table.superseded_paths()]
    assert len(superseded) == 3 and superseded[-1] == "000000000001.json"
    assert not any(name in table.read().inputFiles()[0] for name in superseded)


def test_stale_writer_cannot_commit(spark, warehouse, monkeypatch):
    slow_writer = warehouse.table("t")
    fast_writer = warehouse.table("t")
    stale_commit = slow_writer.last_commit()
    monkeypatch.setattr(slow_writer, "last_commit", lambda: stale_commit)
    fast_writer.append(make_partition_df(spark, ("a", 1)))
    with pytest.raises(FileExistsError):
        slow_writer.append(make_partition_df(spark, ("b", 2)))
    assert collect_tuples(fast_writer.read()) == [("a", 1)]


def test_batch_append_is_idempotent_per_writer(spark, warehouse):
    table = warehouse.table("t")
    for batch in (Batch("tills", 0), Batch("tills", 0), Batch("web", 0)):
        table.append(make_partition_df(spark, (batch.writer, 1)), batch)
    assert sorted(collect_tuples(table.read())) == [("tills", 1), ("web", 1)]


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, warehouse
):
    table = warehouse.table("t", ["part"])
    table.replace(make_partition_df(spark, ("a", 1), ("b/c", 2), ("d", 3), (None, 4)))
    untouched_files = table.read(["d", None]).inputFiles()
    table.replace_partitions(make_partition_df(spark, ("a", 5)), ["b/c"])
    assert set(collect_tuples(table.read())) == {("a", 5), ("d", 3), (None, 4)}
    assert sorted(table.read(["d", None]).inputFiles()) == sorted(untouched_files)


@pytest.mark.parametrize(("partition_by", "folders"), [(["part"], 2), ([], 1)])
def test_compaction_preserves_rows_and_batch_ids(
    spark, warehouse, partition_by, folders
):
    table = warehouse.table("t", partition_by)
    table.append(make_partition_df(spark, ("a", 1), (None, 2)))
    for _ in range(2):
        table.append(make_partition_df(spark, (None, 3)), Batch("tills", 0))
        table.compact()
    assert collect_tuples(table.read().orderBy("n")) == [("a", 1), (None, 2), (None, 3)]
    assert len(table.last_commit().folders) == folders


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    table = warehouse.table("t")
    table.append(make_partition_df(spark, ("a", 1)))
    table.append(make_partition_df(spark, ("b", 2)).selectExpr("*", "'gift' AS memo"))
    assert sorted(collect_tuples(table.read())) == [("a", 1, None), ("b", 2, "gift")]
    with pytest.raises(TypeError, match="stored as integer"):
        table.append(make_partition_df(spark, ("c", 1.5)))


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.fact()


def test_upserts_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["part"], max_writes=2)
    for n, part in enumerate(["a", None, "a", "b", None]):
        table.upsert(make_partition_df(spark, (part, n)), Batch("writer", n))
    table.upsert(make_partition_df(spark, ("a", 99)), Batch("writer", 2))
    assert set(collect_tuples(table.read())) == {("a", 2), ("b", 3), (None, 4)}
    assert collect_tuples(table.read(make_partition_df(spark, (None, 0)))) == [
        (None, 4)
    ]
    assert set(table.versions.writes_by_partition().values()) == {1}


def test_upsert_rewrites_at_most_one_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"], max_writes=2)
    table.upsert(spark.range(500))
    for _ in range(3):
        folders_before = set(table.versions.last_commit().folders)
        table.upsert(spark.range(500))
        rewritten = folders_before - set(table.versions.last_commit().folders)
        assert len({folder.partition("/")[2] for folder in rewritten}) == 1
    assert table.read().count() == 500


def test_replace_files_handles_null_and_escaped_partition_values(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "a table"), ["part"])
    table.replace(make_partition_df(spark, ("b/c %", 1), (None, 2), ("d", 3)))
    files = table.files_holding(lambda df: df.filter("n < 3"))
    table.replace_files(files, table.read_files(files).selectExpr("part", "-n AS n"))
    assert set(collect_tuples(table.read())) == {("b/c %", -1), (None, -2), ("d", 3)}
    superseded = [Path(path).name for path in table.superseded_paths()]
    assert superseded[:-1] == ["part=__HIVE_DEFAULT_PARTITION__", "part=b%2Fc %25"]


def test_rejects_batch_from_different_checkpoint(spark, warehouse):
    table = warehouse.table("t")
    table.append(make_partition_df(spark, ("a", 1)), Batch("tills", 5, "first"))
    with pytest.raises(RuntimeError, match="another checkpoint"):
        table.append(make_partition_df(spark, ("b", 2)), Batch("tills", 0, "second"))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [inner_file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert (
        outer_df.count() == 3 and not Path(inner_file.removeprefix("file://")).exists()
    )


def make_cluster_session(**settings):
    settings.setdefault("spark.sql.warehouse.dir", "file:/opt/job/spark-warehouse")
    session = Mock(conf={"spark.master": "yarn", "spark.app.id": "app-1", **settings})
    session.sparkContext.getCheckpointDir.return_value = None
    return session


@pytest.mark.parametrize("setting", ["spark.checkpoint.dir", "spark.sql.warehouse.dir"])
def test_temp_path_uses_shared_storage(setting):
    session = make_cluster_session(**{setting: "hdfs:///shared/"})
    assert generate_temp_path(session, "step").startswith(
        "hdfs:///shared/tillbook-app-1/step-"
    )


def test_temp_path_raises_on_cluster_without_shared_storage():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        generate_temp_path(make_cluster_session(), "step")
