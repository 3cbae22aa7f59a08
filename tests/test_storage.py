"""Tests for versioned tables, file I/O and shared storage paths."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, expr, lit

from hourcast.errors import ConflictError, MissingInputError, SettingsError
from hourcast.functions.text import split_list_column, split_list
from hourcast.runtime import create_literal_df, qualify_path, new_scratch_path
from hourcast.sources import files, folders, versioned
from tests.support import collect_sorted_rows


def numbers(spark, words_by_id: dict[int, str]):
    return create_literal_df(spark, words_by_id.items(), "id int, word string")


def test_interrupted_write_leaves_table_unchanged(spark, workspace, stop_at_commit):
    table = workspace.table("words")
    with pytest.raises(MissingInputError):
        table.read()
    first_snapshot_df = table.replace(numbers(spark, {1: "one"}))
    with stop_at_commit(1):
        table.replace(numbers(spark, {2: "two"}))
    assert collect_sorted_rows(table.read()) == [(1, "one")]
    assert collect_sorted_rows(table.replace(numbers(spark, {3: "three"}))) == [
        (3, "three")
    ]
    assert collect_sorted_rows(first_snapshot_df) == [(1, "one")]
    assert len(table.stale_folders()) == 2


def test_upsert_rewrites_only_affected_partitions(spark, workspace):
    table = workspace.table("words", partition_by=expr("id % 2"))
    table.upsert(numbers(spark, {1: "one", 2: "two", 3: "three"}), ["id"])
    even_partition_files = table.read([0]).inputFiles()
    table.upsert(numbers(spark, {3: "drei", 5: "fünf"}), ["id"])
    assert collect_sorted_rows(table.read()) == [
        (1, "one"),
        (2, "two"),
        (3, "drei"),
        (5, "fünf"),
    ]
    assert table.read([0]).inputFiles() == even_partition_files


def test_write_repeating_last_commit_marker_is_skipped(spark, workspace):
    table = workspace.table("words")
    table.append(numbers(spark, {1: "one"}), mark=0)
    table.append(numbers(spark, {1: "one"}), mark=0)
    table.upsert(numbers(spark, {1: "uno"}), ["id"], mark=0)
    table.append(numbers(spark, {2: "two"}), mark=1)
    assert collect_sorted_rows(table.read()) == [(1, "one"), (2, "two")]


def test_compaction_preserves_rows_partitions_and_commit_marker(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLDERS_PER_TIER", 2)
    table = workspace.table("words", partition_by=expr("id % 2"), file_format="json")
    table.append(numbers(spark, {1: "one", 2: "two"}), mark=0)
    table.append(numbers(spark, {3: "three"}), mark=1)
    assert [
        collect_sorted_rows(table.read([partition]), "id") for partition in (0, 1)
    ] == [[(2,)], [(1,), (3,)]]
    assert [len(names) for names in table.last_commit().folders.values()] == [1, 1]
    assert table.has_mark(1) and len(table.stale_folders()) == 1


def test_write_raises_conflict_after_concurrent_commit(spark, workspace):
    table = workspace.table("words")
    table.append(numbers(spark, {1: "one"}))

    def merge_with_concurrent_append(existing_df, new_df):
        workspace.table("words").append(numbers(spark, {2: "two"}))
        return existing_df.union(new_df)

    with pytest.raises(ConflictError, match="Another job"):
        table.merge(numbers(spark, {3: "three"}), merge_with_concurrent_append)
    assert collect_sorted_rows(table.read(), "id") == [(1,), (2,)]


def test_repeated_appends_keep_commit_metadata_small_without_listing_commits(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLDERS_PER_TIER", 3)
    monkeypatch.setattr(files, "list_folder", None)
    table = workspace.table("words")
    for i in range(14):
        table.append(numbers(spark, {i: "word"}))
        assert table.last_commit().version == i
    assert collect_sorted_rows(table.read(), "id") == [(i,) for i in range(14)]
    assert len(table.last_commit().folders[""]) == 4


def test_empty_partitioned_table_preserves_columns(spark, workspace):
    stored_df = workspace.table("words", partition_by=col("id")).replace(
        numbers(spark, {})
    )
    assert (stored_df.columns, stored_df.count()) == (["id", "word"], 0)


def test_special_file_names_round_trip_without_path_traversal(spark, tmp_path):
    names = [
        "a._COPYING_",
        "_hidden",
        ".dot",
        "a/b c+d",
        "../up",
        "/root",
        "100%41",
        "é:[*]?\\",
        "a//b/",
        "two\nlines",
    ]
    contents = {name: name.encode() for name in names} | {"100% empty": b""}
    files_df = create_literal_df(spark, contents.items(), "name string, content binary")
    folder = str(tmp_path / "with space" / "files")
    assert folders.write_files(files_df, folder, str(tmp_path / "drafts")) == len(
        contents
    )
    outside_paths = [
        path
        for path in tmp_path.rglob("*")
        if path.is_file() and not path.is_relative_to(folder)
    ]
    assert [str(path.parent) for path in outside_paths] == [f"{folder}.empty"]
    assert collect_sorted_rows(
        folders.read_files(spark, folder, ["*"]), "name", "content"
    ) == collect_sorted_rows(files_df)


def test_overwritten_empty_file_is_read_once(spark, tmp_path):
    for content in (b"", b"full"):
        files_df = create_literal_df(
            spark, [("a", content)], "name string, content binary"
        )
        folders.write_files(files_df, str(tmp_path / "files"), str(tmp_path / "drafts"))
        assert collect_sorted_rows(
            folders.read_files(spark, str(tmp_path / "files"), ["*"]), "content"
        ) == [(content,)]


def test_rejects_unqualified_local_path_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    with pytest.raises(SettingsError, match="Each machine has its own"):
        qualify_path(spark, "/data")
    assert qualify_path(spark, "file:/mnt/shared/") == "file:/mnt/shared"


def test_small_file_read_options_are_restored_on_exit(spark):
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    with folders.small_file_read_options(spark):
        assert spark.conf.get("spark.sql.files.openCostInBytes") != original_open_cost
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    first_path = new_scratch_path(spark)
    second_path = new_scratch_path(spark)
    assert first_path != second_path
    assert first_path.startswith(
        qualify_path(spark, checkpoint_dir)
        if checkpoint_dir
        else spark.sparkContext.getCheckpointDir()
    )


def test_split_list_column_matches_split_list(spark):
    text = " naive, seasonal,, le vel\x1f ,\n"
    assert split_list(text) == ["naive", "seasonal", "le vel"]
    assert spark.range(1).select(split_list_column(lit(text))).first()[0] == split_list(
        text
    )
