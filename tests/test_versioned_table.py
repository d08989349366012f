"""Check that upserts are atomic and idempotent and that earlier versions stay readable."""

import pytest
from pyspark.sql import functions as F

from countwise.sources import files, versioned_table
from countwise.sources.tables import create_literal_df
from countwise.sources.versioned_table import VersionedTable

SCHEMA = "key string, n bigint"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda key=("key",): VersionedTable(spark, str(tmp_path), SCHEMA, key)


@pytest.fixture
def rows(spark):
    return lambda **counts: create_literal_df(spark, counts.items(), SCHEMA)


def content(table, version=None):
    return sorted(table.read(version).collect())


def test_upserts_insert_update_and_delete(open_table, rows):
    open_table().replace(rows(a=1, b=2, c=3), "first")
    open_table().upsert(rows(b=20, c=0, d=4), "second", delete=F.col("n") == 0)
    open_table().upsert(rows(c=30), "third")
    assert content(open_table()) == [("a", 1), ("b", 20), ("c", 30), ("d", 4)]
    assert content(open_table(), 2) == [("a", 1), ("b", 20), ("d", 4)]
    assert content(open_table(), 1) == [("a", 1), ("b", 2), ("c", 3)]
    assert content(open_table(), 0) == []


def test_writes_with_same_tag_are_idempotent(open_table, rows):
    for tag in ("monday", "tuesday", "monday"):
        open_table().add(rows(a=1), tag)
    assert content(open_table()) == [("a", 2)]


def test_table_without_key_preserves_duplicates(open_table, rows):
    for tag in ("monday", "tuesday"):
        open_table(key=()).append(rows(a=1), tag)
    assert content(open_table(key=())) == [("a", 1), ("a", 1)]


def test_failure_before_commit_preserves_previous_version(
    open_table, rows, monkeypatch
):
    def interrupt_commit(*_):
        raise KeyboardInterrupt

    open_table().add(rows(a=1), "first")
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(files, "touch", interrupt_commit)
        open_table().add(rows(a=10, b=10), "second")
    assert content(open_table()) == [("a", 1)]
    open_table().add(rows(a=10, b=10), "second")
    assert content(open_table()) == [("a", 11), ("b", 10)]


def test_snapshots_limit_directories_scanned(open_table, rows, monkeypatch):
    monkeypatch.setattr(versioned_table, "CHANGES_PER_SNAPSHOT", 2)
    table = open_table()
    table.replace(rows(kept=1, dropped=1), "first")
    for day in range(2):
        table.add(rows(a=1), f"day {day}")
    table.upsert(rows(dropped=0, b=1), "last", delete=F.col("n") == 0)
    assert content(open_table()) == [("a", 2), ("b", 1), ("kept", 1)]
    assert (
        len({path.rsplit("/", 1)[0] for path in open_table().read().inputFiles()}) == 1
    )


def test_appends_are_compacted_and_reads_avoid_listing_full_history(
    open_table, rows, monkeypatch
):
    table = open_table(key=())
    for batch in range(50):
        table.append(rows(a=batch), f"batch {batch}")
    list_calls, folders_with = [], files.folders_with
    monkeypatch.setattr(
        files, "folders_with", lambda *a: list_calls.append(a) or folders_with(*a)
    )
    latest_df = open_table(key=()).read()
    assert len(list_calls) < 25
    assert len({path.rsplit("/", 1)[0] for path in latest_df.inputFiles()}) == 8
    assert sorted(latest_df.collect()) == [("a", batch) for batch in range(50)]
    assert content(table, 11) == [("a", batch) for batch in range(11)]
