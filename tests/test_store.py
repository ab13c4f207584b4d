"""Test read consistency of committed tables after interrupted, failed and concurrent writes."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest

from costloom.errors import ConcurrentCommitError, JobError
from costloom.session import CHECKPOINT_SETTING, create_scratch_folder
from costloom.sources import store
from costloom.sources.store import REJECTS, Layout, Table, save_table
from costloom.sources.tables import adopt_table, read_table, create_working_copy
from tests.builders import expense_row, write_tables

BY_PARITY = Layout({"parity": "string(id % 2)"})


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_parts_become_visible_atomically_on_commit(spark, tmp_path):
    txn = Table(spark, str(tmp_path)).begin()
    txn.append(spark.range(3))
    txn.append(spark.range(1), REJECTS)
    assert not Table(spark, str(tmp_path)).parts
    table = txn.commit()
    assert (table.count(), table.count(REJECTS)) == (3, 1)


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    save_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="broken"):
        save_table(
            spark.range(9).selectExpr("if(id = 8, raise_error('broken'), id) AS id"),
            str(tmp_path),
        )
    assert ids(Table(spark, str(tmp_path)).read()) == [0, 1, 2]


def test_second_writer_fails_with_commit_conflict(spark, tmp_path):
    first_txn = Table(spark, str(tmp_path)).begin()
    second_txn = Table(spark, str(tmp_path)).begin()
    first_txn.commit(writer=1)
    with pytest.raises(ConcurrentCommitError):
        second_txn.commit(writer=2)
    assert Table(spark, str(tmp_path)).marks == {"writer": 1}


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    barrier = Barrier(4)

    def try_commit(writer: int) -> bool:
        txn = Table(spark, str(tmp_path)).begin()
        barrier.wait()
        try:
            txn.commit(writer=writer)
        except ConcurrentCommitError:
            return False
        return True

    with ThreadPoolExecutor(4) as pool:
        for _ in range(60):
            successful_writers = [
                writer
                for writer, committed in enumerate(pool.map(try_commit, range(4)))
                if committed
            ]
            assert successful_writers == [Table(spark, str(tmp_path)).marks["writer"]]


def test_repeated_appends_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MERGE_AT", 3)
    for batch in range(10):
        txn = Table(spark, str(tmp_path)).begin()
        txn.append(spark.range(2 * batch, 2 * batch + 2, 1, 1), by=BY_PARITY)
        txn.append(spark.range(batch, batch + 1, 1, 1), REJECTS)
        table = txn.commit()
    assert [
        [folder.tier for folder in part.folders] for part in table.parts.values()
    ] == [[2, 2, 0, 0], [2, 0]]
    assert (ids(table.read(partitions=["1"])), ids(table.read(REJECTS))) == (
        list(range(1, 20, 2)),
        list(range(10)),
    )


def test_latest_commit_is_found_regardless_of_history_length(spark, tmp_path):
    for version in range(20):
        table = Table(spark, str(tmp_path))
        assert table.version == version
        table.begin().commit()


def test_partition_overwrite_preserves_other_files_and_older_versions(spark, tmp_path):
    save_table(spark.range(6), str(tmp_path), BY_PARITY)
    before = Table(spark, str(tmp_path))
    txn = before.begin()
    txn.replace(spark.range(11, 12), by=BY_PARITY, partitions=["1"])
    after = txn.commit()
    assert ids(after.read()) == [0, 2, 4, 11]
    assert (
        after.read(partitions=["0"]).inputFiles()
        == before.read(partitions=["0"]).inputFiles()
    )
    assert ids(Table(spark, str(tmp_path), version=1).read()) == list(range(6))


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    save_table(
        spark.range(0).selectExpr("id", "array('a') AS tags"), str(tmp_path), BY_PARITY
    )
    stored_df = Table(spark, str(tmp_path)).read()
    assert (stored_df.dtypes, stored_df.count()) == (
        [("id", "bigint"), ("tags", "array<string>")],
        0,
    )


def test_schema_evolution_on_append_only_allows_new_trailing_columns(spark, tmp_path):
    save_table(spark.range(1), str(tmp_path))
    txn = Table(spark, str(tmp_path)).begin()
    with pytest.raises(JobError):
        txn.append(spark.range(1).selectExpr("string(id) AS id"))
    txn.append(spark.range(5, 6).selectExpr("id", "'new' AS note"))
    assert sorted(txn.commit().read().collect()) == [(0, None), (5, "new")]


def test_committed_table_is_read_by_name_and_working_copy_is_isolated(spark, tmp_path):
    folder = write_tables(
        tmp_path / "data with space", expense=[expense_row(), expense_row()]
    )
    adopt_table(spark, folder, "expense", f"{folder}/expense")
    save_table(read_table(spark, folder, "expense").limit(1), f"{folder}/expense")
    txn = Table(spark, create_working_copy(spark, folder, "expense")).begin()
    txn.append(read_table(spark, folder, "expense"))
    assert (txn.commit().count(), read_table(spark, folder, "expense").count()) == (
        2,
        1,
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_scratch_folder(spark, "test")
    second_path = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path
    assert Path(second_path).parent == Path(checkpoint_dir)
