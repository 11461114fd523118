"""Test table storage, merges by key, and scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from cartlake.operators import keys, merge
from cartlake.session import map_concurrently
from cartlake.sources.scratch import materialize, scratch_folder, scratch_scope
from cartlake.sources.tables import Table, read_layer_table
from tests.helpers import failing_publish, create_df, values

SCHEMA = "k int, p string, v int"
INITIAL_ROWS = [
    (None, None, 0),
    (1, "a", 1),
    (1, "a", 2),
    (2, "a", 3),
    (3, "b", 4),
    (4, "c", None),
]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/t", partition_by=col("p"))
    table.replace(create_df(spark, SCHEMA, *INITIAL_ROWS))
    return table


def reopen_table(table):
    return Table(table.spark, table.path)


def test_append_commits_rows_and_metadata(spark, table):
    assert table.append(create_df(spark, SCHEMA, (9, "a", 9)), {"batch": 1}) == 1
    assert values(reopen_table(table).read()) == [*INITIAL_ROWS, (9, "a", 9)]
    assert (reopen_table(table).notes, table.partitions) == (
        {"batch": 1},
        ["none", "a", "b", "c"],
    )
    assert values(spark.read.parquet(*table.folders(["b"]))) == [(3, "b", 4)]


def test_table_can_be_replaced_by_a_query_on_itself(table):
    snapshot = table.read()
    table.replace(snapshot.filter("k = 3"))
    assert (values(table.read()), values(snapshot)) == ([(3, "b", 4)], INITIAL_ROWS)


def test_replace_with_empty_input_truncates_table_by_default(spark, table):
    table.replace(create_df(spark, SCHEMA), unless_empty=True)
    assert values(reopen_table(table).read()) == INITIAL_ROWS
    table.replace(create_df(spark, SCHEMA))
    assert (values(reopen_table(table).read()), table.read().columns) == (
        [],
        ["k", "p", "v"],
    )


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "v", when(col("k") == 3, raise_error(lit("made up"))).otherwise(1)
    )
    with pytest.raises(Exception, match="made up"):
        table.replace(failing_df)
    assert values(reopen_table(table).read()) == INITIAL_ROWS


def test_stale_writer_fails_on_version_conflict(spark, table):
    stale_table = reopen_table(table)
    table.append(create_df(spark, SCHEMA, (9, "a", 9)))
    with pytest.raises(FileExistsError):
        stale_table.append(create_df(spark, SCHEMA, (8, "a", 8)))


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="holds"):
        table.append(create_df(spark, "k string, p string", ("x", "a")))


def test_merge_rejects_schema_mismatch_on_full_rewrite(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(create_df(spark, SCHEMA, *INITIAL_ROWS))
    with pytest.raises(ValueError, match="holds"):
        merge.merge_by_key(table, create_df(spark, "k int, v string", (1, "x")), "k")
    assert values(reopen_table(table).read()) == INITIAL_ROWS


def test_retired_folders_match_unreferenced_folders(spark, table):
    superseded_folders = table.folders(["b"])
    merge.merge_by_key(table, create_df(spark, SCHEMA, (3, "a", 5)), "k")
    retired_data_folders = [
        folder
        for folder in table.retired_folders()
        if any(Path(folder).rglob("*.parquet"))
    ]
    assert retired_data_folders == superseded_folders
    assert not [
        folder
        for folder in table.folders()
        if folder.startswith(tuple(table.retired_folders()))
    ]


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    for key in (7, 8):
        table.append(create_df(spark, SCHEMA, (key, "a", 0)))
    rows = values(table.read())
    other_folders = table.folders(["none", "b", "c"])
    assert (table.compact(min_folders=3), table.compact(min_folders=3)) == (["a"], [])
    assert (values(reopen_table(table).read()), reopen_table(table).row_count) == (
        rows,
        len(rows),
    )
    assert (len(table.folders(["a"])), table.folders(["none", "b", "c"])) == (
        1,
        other_folders,
    )


def test_read_layer_table_reads_plain_parquet_and_ignores_uncommitted_writes(
    spark, tmp_path
):
    spark.range(3).write.parquet(f"{tmp_path}/plain")
    Table(spark, f"{tmp_path}/unfinished").stage(spark.range(3))
    assert read_layer_table(spark, str(tmp_path), "plain").count() == 3
    assert read_layer_table(spark, str(tmp_path), "unfinished") is None
    assert read_layer_table(spark, str(tmp_path), "absent") is None


@pytest.mark.parametrize("broadcast_limit", [0, 10_000])
def test_merge_replaces_all_rows_per_key_and_skips_unaffected_partitions(
    spark, table, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keys, "DEFAULT_KEY_BROADCAST_BYTES", broadcast_limit)
    original_folders = table.folders(["none", "b", "c"])
    updates = [(1, "b", 7), (1, "b", 8), (1, "b", 9), (5, "c", 1)]
    for _ in range(2):
        assert merge.merge_by_key(table, create_df(spark, SCHEMA, *updates), "k") == 4
        assert values(table.read()) == [
            INITIAL_ROWS[0],
            *updates[:3],
            *INITIAL_ROWS[3:],
            updates[3],
        ]
    assert original_folders[0] in table.folders()


def test_insert_only_merge_does_not_rewrite_existing_data(spark, table):
    original_folders = table.folders()
    merge.merge_by_key(table, create_df(spark, SCHEMA, (7, "a", 1)), "k")
    assert set(original_folders) < set(table.folders())


def test_failed_merge_preserves_data_and_can_be_retried(spark, table):
    updates_df = create_df(spark, SCHEMA, (2, "b", 0))
    scope = keys.KeySet.of(create_df(spark, "k int", (1,), (2,)), "k")
    with failing_publish("t"), pytest.raises(OSError):
        merge.merge_by_key(table, updates_df, "k", scope=scope)
    assert values(reopen_table(table).read()) == INITIAL_ROWS
    merge.merge_by_key(table, updates_df, "k", scope=scope)
    assert values(reopen_table(table).read()) == [
        INITIAL_ROWS[0],
        (2, "b", 0),
        *INITIAL_ROWS[4:],
    ]


def test_change_feed_compares_all_rows_per_key(spark):
    before = create_df(spark, SCHEMA, *INITIAL_ROWS[1:])
    after = create_df(
        spark, SCHEMA, (1, "a", 1), (3, "z", 4), (4, "c", None), (5, "a", 1)
    )
    feed = merge.compute_change_feed(before, after, "k", ignoring=["p"])
    assert values(feed) == [
        (1, "update", 2, 1),
        (2, "delete", 1, 0),
        (5, "insert", 0, 1),
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn"),
        conf={"spark.checkpoint.dir": "hdfs:///s/"},
    )
    assert scratch_folder(cluster_session, "step").startswith(
        "hdfs:///s/cartlake/step-"
    )
    files = materialize(spark.range(3)).inputFiles()
    root = scratch_folder(spark, "step").rpartition("/")[0]
    assert files and all(urlparse(root).path in file for file in files)


def test_scratch_scope_cleans_up_its_own_data_across_threads(spark):
    def get_data_folder(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_folder = get_data_folder(materialize(spark.range(3)))
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        scoped_folders = map_concurrently(
            spark,
            lambda count: get_data_folder(materialize(spark.range(count))),
            [1, 2],
        )
        assert all(folder.exists() for folder in scoped_folders)
        raise ZeroDivisionError
    assert unscoped_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )
    assert get_data_folder(materialize(spark.range(3))).parent == unscoped_folder.parent


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "step")
