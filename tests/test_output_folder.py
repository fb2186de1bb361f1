"""Tests that output commits are atomic and never delete files."""

from pathlib import Path

import pytest

from firmfold import InputError, OutputFolder
from firmfold.errors import ConcurrentCommitError
from firmfold.sinks import folder as folder_module
from tests.support import frame, collect_sorted_rows

KEY_VALUE_SCHEMA = "key string, value int"


def upsert(spark, output, rows):
    with OutputFolder(spark, output).commit() as txn:
        txn.upsert("pairs", frame(spark, KEY_VALUE_SCHEMA, rows), ["key"])


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, output):
    upsert(spark, output, [("a", 1), ("a", 2), ("b", 3)])
    upsert(spark, output, [("a", None), ("c", 5), ("c", 6)])
    upsert(spark, output, [("c", 7)])
    assert collect_sorted_rows(OutputFolder(spark, output).table("pairs")) == [
        ("a", None),
        ("b", 3),
        ("c", 7),
    ]
    assert collect_sorted_rows(
        OutputFolder(spark, output, version=1).table("pairs")
    ) == [("a", 1), ("a", 2), ("b", 3)]


@pytest.mark.parametrize("small_table_bytes", [0, folder_module.SMALL_TABLE_BYTES])
def test_merge_reads_latest_row_per_key(spark, output, monkeypatch, small_table_bytes):
    def add_stored_value(joined_df):
        return joined_df.selectExpr("key", "value + coalesce(stored.value, 0) AS value")

    monkeypatch.setattr(folder_module, "SMALL_TABLE_BYTES", small_table_bytes)
    upsert(spark, output, [("a", 1), ("b", 2)])
    upsert(spark, output, [("a", 10)])
    with OutputFolder(spark, output).commit() as txn:
        txn.merge(
            "pairs",
            frame(spark, KEY_VALUE_SCHEMA, [("a", 5), ("c", 7)]),
            add_stored_value,
            "value",
        )
    assert collect_sorted_rows(OutputFolder(spark, output).table("pairs")) == [
        ("a", 15),
        ("b", 2),
        ("c", 7),
    ]


def test_created_table_is_empty_and_enforces_schema(spark, output):
    with OutputFolder(spark, output).commit() as txn:
        txn.create("pairs", KEY_VALUE_SCHEMA, ["key"])
    pairs_df = OutputFolder(spark, output).table("pairs")
    assert (pairs_df.count(), pairs_df.dtypes) == (
        0,
        [("key", "string"), ("value", "int")],
    )
    with pytest.raises(InputError), OutputFolder(spark, output).commit() as txn:
        txn.upsert(
            "pairs", frame(spark, "key string, value string", [("a", "1")]), ["key"]
        )


def test_interrupted_transaction_commits_nothing(spark, output):
    upsert(spark, output, [("a", 1)])
    with pytest.raises(KeyboardInterrupt), OutputFolder(spark, output).commit() as txn:
        txn.upsert("pairs", frame(spark, KEY_VALUE_SCHEMA, [("a", 2)]), ["key"])
        txn.replace("other", frame(spark, KEY_VALUE_SCHEMA, [("b", 1)]))
        raise KeyboardInterrupt
    folder = OutputFolder(spark, output)
    assert collect_sorted_rows(folder.table("pairs")) == [("a", 1)]
    assert "other" not in folder


def test_later_of_two_concurrent_commits_is_rejected(spark, output):
    with pytest.raises(ConcurrentCommitError), OutputFolder(
        spark, output
    ).commit() as txn:
        txn.replace("pairs", frame(spark, KEY_VALUE_SCHEMA, [("slow", 1)]))
        upsert(spark, output, [("fast", 1)])
    assert collect_sorted_rows(OutputFolder(spark, output).table("pairs")) == [
        ("fast", 1)
    ]


def test_upserts_are_compacted_without_deleting_files(spark, output, monkeypatch):
    monkeypatch.setattr(folder_module, "MAX_PARTS", 2)
    upsert(spark, output, [("a", 1), ("b", 1)])
    upsert(spark, output, [("a", 2)])
    files_before = set(Path(output).rglob("*"))
    upsert(spark, output, [("c", 3)])
    folder = OutputFolder(spark, output)
    assert len(folder.paths("pairs")) == 1
    assert collect_sorted_rows(folder.table("pairs")) == [("a", 2), ("b", 1), ("c", 3)]
    assert files_before < set(Path(output).rglob("*"))


def test_compacting_small_writes_does_not_rewrite_large_part(
    spark, output, monkeypatch
):
    monkeypatch.setattr(folder_module, "MAX_PARTS", 2)
    upsert(spark, output, [(str(i), i) for i in range(20_000)])
    upsert(spark, output, [("1", -1), ("2", -1)])
    upsert(spark, output, [("2", -2)])
    folder = OutputFolder(spark, output)
    assert folder.paths("pairs")[:-1] == OutputFolder(spark, output, version=1).paths(
        "pairs"
    )
    assert collect_sorted_rows(folder.table("pairs").filter("value < 3")) == [
        ("0", 0),
        ("1", -1),
        ("2", -2),
    ]
