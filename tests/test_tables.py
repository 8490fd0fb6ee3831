"""Tests for table storage and the scratch space used for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, nullif

from carestrata.operators.ordered import order_within_keys
from carestrata.session import run_concurrently
from carestrata.sources import scratch, tables
from tests.helpers import make_dataframe, rows, stop_before_publishing

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def keyed(catalog):
    return catalog.table("silver", "pairs", keys=["key"])


def test_missing_table_reads_as_empty_only_with_declared_schema(catalog):
    assert not catalog.audit_log.exists()
    assert rows(catalog.audit_log.read()) == []
    with pytest.raises(FileNotFoundError):
        catalog.gold("unknown").read()


def test_overwrite_replaces_schema_with_snapshot_isolation(spark, keyed):
    keyed.overwrite(make_dataframe(spark, KEY_VALUE_SCHEMA, ("a", 1), ("b", 2)))
    snapshot_df = keyed.read()
    assert (
        keyed.overwrite(
            snapshot_df.where("value = 1").selectExpr("key", "'x' AS value")
        )
        == 1
    )
    assert rows(keyed.read()) == [("a", "x")]
    assert rows(snapshot_df) == [("a", 1), ("b", 2)]


def test_append_adds_columns_without_rewriting(spark, catalog):
    table = catalog.table("raw", "log")
    table.append(make_dataframe(spark, "key string", "a", "a"))
    old_files = set(table.read().inputFiles())
    table.append(make_dataframe(spark, KEY_VALUE_SCHEMA, ("a", 1)))
    assert rows(table.read()) == [("a", None), ("a", None), ("a", 1)]
    assert old_files < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="another type"):
        table.append(make_dataframe(spark, "value string", "x"))
    with pytest.raises(ValueError, match="no key"):
        table.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA))


def test_upsert_keys_apply_when_table_is_reopened_by_name(spark, catalog, keyed):
    for batch in (
        [],
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2), (None, 2)],
        [],
        [("a", 3)],
    ):
        keyed.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, *batch))
    reopened_table = catalog.table("silver", "pairs")
    assert rows(reopened_table.read()) == [(None, 2), ("a", 3), ("b", 1)]
    assert rows(reopened_table.last_written()) == [("a", 3)]
    with pytest.raises(ValueError, match="must be upserted"):
        reopened_table.append(make_dataframe(spark, KEY_VALUE_SCHEMA))


def test_linked_files_are_read_in_place_and_not_modified(spark, keyed, tmp_path):
    path = str(tmp_path / "elsewhere")
    original_rows = [("a", 1), ("b", 1)]
    make_dataframe(spark, KEY_VALUE_SCHEMA, *original_rows).write.parquet(path)
    keyed.link(path)
    assert keyed.folder.names() == ["manifests"]
    keyed.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, ("a", 2)))
    assert (
        rows(keyed.read())
        == rows(spark.read.parquet(keyed.compact()))
        == [("a", 2), ("b", 1)]
    )
    assert rows(spark.read.parquet(path)) == original_rows
    assert all(folder.startswith(keyed.path) for folder in keyed.unused_folders())


def test_failed_and_interrupted_writes_are_not_visible(spark, keyed):
    keyed.overwrite(make_dataframe(spark, KEY_VALUE_SCHEMA, ("a", 1)))
    with pytest.raises(PySparkException):
        keyed.overwrite(
            spark.range(8).selectExpr("'b' AS key", "int(1 / (id - 7)) AS value")
        )
    with stop_before_publishing(keyed):
        keyed.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, ("a", 2)))
    assert rows(keyed.read()) == [("a", 1)]
    keyed.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, ("b", 3)))
    assert rows(keyed.read()) == [("a", 1), ("b", 3)]


def test_publish_text_does_not_overwrite_existing_file(catalog):
    catalog.root.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        catalog.root.publish_text("1.json", "second")
    assert catalog.root.read_text("1.json") == "first"


def test_small_upserts_are_compacted_without_full_rewrite(spark, keyed, monkeypatch):
    monkeypatch.setattr(tables, "MAX_WRITES", 3)
    expected = {f"{n:02d}": 0 for n in range(100)}
    keyed.overwrite(make_dataframe(spark, KEY_VALUE_SCHEMA, *expected.items()))
    (first_write,) = keyed.manifest().writes
    for step, batch_size in enumerate([1, 2, 1, 1, 50, 1], 1):
        updates = {f"{n:02d}": step for n in range(batch_size)}
        keyed.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, *updates.items()))
        expected |= updates
        assert len(keyed.manifest().writes) <= 3
        assert (first_write in keyed.manifest().writes) == (step < 6)
        assert rows(keyed.read()) == list(expected.items())


def test_compaction_preserves_partitioning_and_retains_old_files(spark, catalog):
    table = catalog.table("silver", "pairs", keys=["key"], partition_by=["value"])
    table.overwrite(make_dataframe(spark, KEY_VALUE_SCHEMA, ("a", 1), ("b", 1)))
    table.upsert(make_dataframe(spark, KEY_VALUE_SCHEMA, ("a", 2)))
    folder = catalog.table("silver", "pairs").compact()
    assert (
        rows(spark.read.parquet(folder)) == rows(table.read()) == [("a", 2), ("b", 1)]
    )
    assert rows(spark.read.parquet(f"{folder}/value=2")) == [("a",)]
    assert len(table.unused_folders()) == 2


def test_unused_folders_excludes_retained_versions_and_in_progress_write(spark, keyed):
    folders = []
    for value in range(3):
        keyed.overwrite(make_dataframe(spark, KEY_VALUE_SCHEMA, ("a", value)))
        folders.append(keyed.compact())
    with stop_before_publishing(keyed):
        keyed.overwrite(make_dataframe(spark, KEY_VALUE_SCHEMA, ("a", 3)))
    assert [keyed.unused_folders(num_retained) for num_retained in (1, 2, 9)] == [
        folders[:2],
        folders[:1],
        [],
    ]


def test_split_routes_each_row_to_first_matching_condition(spark, catalog):
    id_col = col("id")
    conditions = [id_col < 2, id_col < 0, nullif(id_col, lit(3)) < 5]
    with tables.split(spark.range(6), conditions, catalog.root) as parts:
        counts = [catalog.gold(f"t{n}").overwrite(part) for n, part in enumerate(parts)]
    written_ids = [
        [n for (n,) in rows(catalog.gold(f"t{index}").read())] for index in range(4)
    ]
    assert (counts, written_ids) == ([2, 0, 2, 2], [[0, 1], [], [2, 4], [3, 5]])
    assert catalog.root.names() == ["gold"]


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope():
        (materialized_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3))
        )
        with scratch.scratch_scope():
            scratch.materialize(materialized_df)
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
        assert materialized_df.count() == 3
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(cluster_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        order_within_keys(
            SimpleNamespace(sparkSession=cluster_session), ["key"], ["value"]
        )
