"""Tests for table reads, writes and recovery from interrupted jobs."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from factorloom.functions.sql import with_columns
from factorloom.plans.loads import insert_new_rows
from factorloom.sources import folders, tables
from factorloom.sources.folders import Folder
from factorloom.sources.journal import run_resumable_steps
from factorloom.sources.parquet import read_table, overwrite_table
from factorloom.sources.schemas import SCORES
from factorloom.sources.scratch import materialize, scratch_scope, get_scratch_root
from factorloom.sources.tables import Period
from tests.support import (
    SimulatedCrash,
    list_data_files,
    day,
    frame,
    collect_sorted_rows,
    settings,
    stop,
    stopped,
)

STORED_ROWS = [
    ("A", day(0), 1.0),
    ("A", day(40), 2.0),
    ("A", day(70), 3.0),
    ("B", day(40), 4.0),
]


@pytest.fixture
def table(spark, warehouse):
    warehouse.scores.replace(frame(spark, SCORES, STORED_ROWS))
    (warehouse.root / "report").create()
    return replace(warehouse.scores, followers=["report", "absent"])


def test_missing_table_reads_as_empty(warehouse):
    df = warehouse.scores.read_newest()
    assert df.isEmpty() and dict(df.dtypes) == SCORES


def test_reads_date_range_and_latest_partition(table):
    assert collect_sorted_rows(table.read(since=day(40), before=day(70))) == [
        STORED_ROWS[1],
        STORED_ROWS[3],
    ]
    assert collect_sorted_rows(table.read_newest()) == [STORED_ROWS[2]]
    with pytest.raises(ValueError, match="partitioned by trade_day"):
        replace(table, period=Period.MONTH).read()


def test_rows_are_sorted_by_key_within_files(spark, table):
    table.replace(
        frame(spark, SCORES, [(code, day(n), 1.0) for code in "DBCA" for n in (1, 0)])
    )
    assert [
        pq.ParquetFile(path).read()["ts_code"].to_pylist()
        for path in list_data_files(table)
    ] == [list("ABCD")] * 2


def test_upsert_writes_only_affected_partitions_once(spark, table, monkeypatch):
    table.append(frame(spark, SCORES, [("B", day(41), 6.0)]))
    unaffected_files = {
        path for path in list_data_files(table) if "20240210" not in path
    }
    original_write = DataFrameWriter.parquet
    written_row_counts = []

    def write_and_count_rows(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        written_row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
    changes = [("A", day(40), None), ("C", day(100), 5.0)]
    table.upsert(frame(spark, SCORES, changes))
    assert collect_sorted_rows(table.read()) == [
        STORED_ROWS[0],
        changes[0],
        *STORED_ROWS[2:],
        ("B", day(41), 6.0),
        changes[1],
    ]
    assert unaffected_files < list_data_files(table) and written_row_counts == [3]


def test_file_count_is_independent_of_task_count(spark, table):
    date_expr = "DATE '2024-01-01' + int(id % 3)"
    df = with_columns(
        spark.range(0, 3_000, 1, 20),
        ts_code="string(id)",
        trade_date=date_expr,
        etf_score="1D",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 50}):
        for write in (table.replace, table.upsert):
            write(df)
            assert len(list_data_files(table)) == 3


def test_small_loads_are_compacted_and_leave_journal_empty(spark, table):
    table = replace(table, followers=[])
    for i in range(20):
        insert_new_rows(table, frame(spark, SCORES, [(f"N{i // 2}", day(0), 1.0)]))
        table.expire()
    assert table.read().count() == len(STORED_ROWS) + 10
    assert len(list_data_files(table)) <= 6
    assert (
        (table.folder / "_changes").names()
        == (table.folder / "_rewrites").names()
        == []
    )


def test_change_batch_is_retained_for_consumers_and_not_deleted_by_later_run(
    spark, table, monkeypatch
):
    insert_new_rows(table, frame(spark, SCORES, [("C", day(1), 5.0)]))
    table.expire()
    (batch_name,) = (table.folder / "_changes").names()

    monkeypatch.setattr(folders, "_own_folders", {})
    assert table.follow("report", lambda df: df.count()) == 1
    table.expire()
    assert (
        (table.folder / "_changes").names(),
        (table.folder / "_retired").names(),
    ) == ([], [batch_name])


def test_scoped_upsert_deletes_rows_even_if_partition_becomes_empty(spark, table):
    scope_df = frame(spark, {"trade_date": "date"}, [(day(0),), (day(40),)])
    table.upsert(frame(spark, SCORES, [("C", day(40), 9.0)]), scope_df)
    assert collect_sorted_rows(table.read()) == [STORED_ROWS[2], ("C", day(40), 9.0)]


@pytest.mark.parametrize("moves_made", [0, 1, 2])
def test_upsert_recovers_from_crash_between_renames(spark, table, moves_made):
    original_move = Folder.move_entries
    completed_moves = []

    def move_then_crash(*args):
        if len(completed_moves) < moves_made:
            completed_moves.append(original_move(*args))
        if len(completed_moves) == moves_made:
            stop()

    update_df = with_columns(
        frame(spark, SCORES, [("A", day(40), 9.0)]), action="'update'"
    )
    with stopped(Folder, "move_entries", move_then_crash):
        table.load(lambda: update_df)
    assert table.load(lambda: update_df.limit(0)).n_rows == 1
    assert collect_sorted_rows(table.read()) == [
        STORED_ROWS[0],
        ("A", day(40), 9.0),
        *STORED_ROWS[2:],
    ]


def test_partially_committed_append_recovers_without_duplicates(spark, table):
    def partially_append_then_crash(self, df):
        tables.append_to_table(
            df.filter("ts_code = 'C'").drop("action"),
            self.folder / "trade_day=20240410",
        )
        stop()

    batch = [("C", day(100), 5.0), ("D", day(41), 6.0)]
    with stopped(tables.Table, "append", partially_append_then_crash):
        insert_new_rows(table, frame(spark, SCORES, batch))
    assert (
        collect_sorted_rows(
            insert_new_rows(table, frame(spark, SCORES, batch)).rows, *SCORES
        )
        == batch
    )
    assert collect_sorted_rows(table.read()) == STORED_ROWS + batch


def test_orphaned_files_from_killed_write_are_not_committed(spark, table):
    partition_dir = Path(table.folder.path, "trade_day=20240101")
    shutil.copytree(
        partition_dir,
        partition_dir.parent
        / "_temporary/0/task_202401010000_0001_m_000000"
        / partition_dir.name,
    )
    table.append(frame(spark, SCORES, [("C", day(1), 5.0)]))
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS, ("C", day(1), 5.0)]


def test_changes_are_redelivered_until_consumer_succeeds(spark, table):
    insert_new_rows(table, frame(spark, SCORES, [("C", day(1), 5.0)]))
    with pytest.raises(SimulatedCrash):
        table.follow("report", stop)
    insert_new_rows(
        table, frame(spark, SCORES, [("C", day(1), 6.0), ("D", day(1), 7.0)])
    )
    assert table.follow("report", lambda df: collect_sorted_rows(df, "etf_score")) == [
        (5.0,),
        (7.0,),
    ]
    assert table.follow("report", stop) is None


def test_consumer_recovers_interrupted_load_before_reading(spark, table):
    with stopped(tables.Table, "append"):
        insert_new_rows(table, frame(spark, SCORES, [("C", day(1), 5.0)]))
    assert (
        table.follow("report", lambda _: table.read().count()) == len(STORED_ROWS) + 1
    )


def test_steps_resume_only_incomplete_run_with_same_fingerprint(folder):
    executed_steps = []
    steps = {name: lambda name=name: executed_steps.append(name) for name in "abc"}
    for fingerprint, expected in (("same", "bc"), ("changed", "abc")):
        with pytest.raises(SimulatedCrash):
            run_resumable_steps(folder, "same", {**steps, "b": stop})
        run_resumable_steps(folder, fingerprint, steps)
        assert "".join(executed_steps) == f"a{expected}"
        executed_steps.clear()


def test_write_casts_to_schema_and_read_projects_columns(spark, folder):
    overwrite_table(
        spark.range(1).selectExpr("id", "'2' AS x"),
        folder / "t",
        {"x": "double", "id": "int"},
    )
    assert read_table(folder / "t").dtypes == [("x", "double"), ("id", "int")]
    assert collect_sorted_rows(read_table(folder / "t", columns=["x"])) == [(2.0,)]


def test_overwrite_rejects_non_table_directory(spark, folder, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        overwrite_table(spark.range(1), folder)
    assert (tmp_path / "notes.txt").exists()


def test_scratch_data_is_written_to_shared_root_and_deleted_on_scope_exit(spark):
    scratch_root = get_scratch_root(spark)
    with scratch_scope():
        dir_name = materialize(spark.range(3)).inputFiles()[0].split("/")[-2]
        assert (scratch_root / dir_name).exists()
    assert not (scratch_root / dir_name).exists()
