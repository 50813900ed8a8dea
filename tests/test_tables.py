"""Tests for atomic writes to versioned tables."""

from random import Random

import pytest
from pyspark.sql import functions as F

from stratamart import schemas
from stratamart.sources import files, tables
from stratamart.sources.tables import AppendTable, UpsertTable, store_once
from stratamart.sources.versions import ConcurrentWriteError, VersionKind
from tests.support import inject_task_failure, make_df, sorted_rows

SCHEMA = schemas.layout(key=schemas.BIGINT, value=schemas.BIGINT)


@pytest.fixture
def keyed(spark, tmp_path) -> UpsertTable:
    return UpsertTable(spark, str(tmp_path), SCHEMA, F.col("key"))


def test_table_starts_empty_and_supports_append_and_replace(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert sorted_rows(table.read()) == []
    table.append(make_df(spark, SCHEMA, [(1, 1)]))
    table.append(make_df(spark, SCHEMA, [(1, 1)]))
    appended_df = table.read()
    table.replace(make_df(spark, SCHEMA, [(2, 2)]))
    assert sorted_rows(appended_df) == [(1, 1), (1, 1)]
    assert sorted_rows(table.read()) == [(2, 2)]
    assert set(table.log.unused_folders()) == {
        v.folder for v in table.log.versions()[:2]
    }


def test_upsert_replaces_all_rows_per_key_and_writes_only_changes(spark, keyed):
    keyed.replace(make_df(spark, SCHEMA, [(1, 1), (1, 2), (2, 3), (None, 4), (5, 5)]))
    changes_df = make_df(
        spark, SCHEMA, [(1, 9), (None, 8), (None, 8), (3, None), (5, 0)]
    )
    keyed.upsert(changes_df, delete_if=F.col("value") == 0)
    assert sorted_rows(keyed.read()) == [
        (None, 8),
        (None, 8),
        (1, 9),
        (2, 3),
        (3, None),
    ]
    assert spark.read.parquet(keyed.log.latest().folder).count() == changes_df.count()


def test_failed_write_leaves_rows_and_progress_unchanged(spark, keyed):
    keyed.replace(make_df(spark, SCHEMA, [(1, 1)]), progress=3)
    for write in (keyed.upsert, keyed.replace):
        with pytest.raises(Exception, match="stopped on purpose"):
            write(inject_task_failure(make_df(spark, SCHEMA, [(1, 2)])), progress=4)
    assert (sorted_rows(keyed.read()), keyed.log.progress) == ([(1, 1)], 3)


def test_concurrent_write_rejects_later_commit(spark, keyed):
    concurrent_writer = AppendTable(spark, keyed.log.path, SCHEMA)
    with pytest.raises(ConcurrentWriteError), keyed.log.publishing():
        concurrent_writer.replace(make_df(spark, SCHEMA, [(1, 1)]))
    assert sorted_rows(keyed.read()) == [(1, 1)]


def test_racing_writers_cannot_commit_same_version(spark, keyed, monkeypatch):
    def create_marker_after_concurrent_commit(*marker_args):
        monkeypatch.undo()
        AppendTable(spark, keyed.log.path, SCHEMA).replace(
            make_df(spark, SCHEMA, [(1, 1)])
        )
        files.create_marker(*marker_args)

    monkeypatch.setattr(files, "create_marker", create_marker_after_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        keyed.replace(make_df(spark, SCHEMA, [(2, 2)]))
    assert (keyed.log.number, sorted_rows(keyed.read())) == (1, [(1, 1)])


@pytest.mark.parametrize(
    "stored, tidied_by", [(10, VersionKind.COMPACTED), (50_000, VersionKind.SQUASHED)]
)
def test_compacting_or_squashing_pending_upserts_preserves_rows(
    spark, keyed, monkeypatch, stored, tidied_by
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 3)
    rng = Random(3)
    expected = {key: key + 1 for key in range(stored)}
    keyed.replace(make_df(spark, SCHEMA, expected.items()))
    for _ in range(6):
        changes = {rng.randrange(-3, 6): rng.randrange(3) for _ in range(4)}
        changes_df = make_df(spark, SCHEMA, changes.items()).coalesce(1)
        keyed.upsert(changes_df, delete_if=F.col("value") == 0)
        expected = {key: value for key, value in (expected | changes).items() if value}

    assert {version.kind for version in keyed.log.versions()} == {
        VersionKind.FULL,
        VersionKind.UPSERT,
        tidied_by,
    }
    assert sorted_rows(keyed.read()) == sorted(expected.items())
    removed_df, added_df = keyed.changes_between(1, keyed.log.number)
    assert sorted_rows(keyed.read(1).exceptAll(removed_df).union(added_df)) == sorted(
        expected.items()
    )


def test_store_once_does_not_overwrite_existing_data(spark, tmp_path):
    store_once(make_df(spark, SCHEMA, [(1, 1)]), str(tmp_path))
    assert sorted_rows(store_once(make_df(spark, SCHEMA, [(2, 2)]), str(tmp_path))) == [
        (1, 1)
    ]
