"""Tests for run directories, table snapshots and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lendlake import Tables, latest_run
from lendlake.schema import BOOKS, MEMBERS
from lendlake.sources.runs import ConcurrentModificationError, start_run
from lendlake.sources.scratch import (
    IterationCheckpoint,
    clear_scratch,
    materialize,
    get_shared_folder,
)
from tests.support import add_file, assert_same_rows, stopped_at


def two_step_job(spark, input_dir, target, size, **parameters):
    with start_run(Tables(spark, input_dir), target, "two_steps", **parameters) as run:
        return [
            run.write(name, spark.range(size)).count() for name in ("first", "second")
        ]


def test_interrupted_run_is_unpublished_and_resumes_from_failed_step(
    spark, empty, tmp_path
):
    with stopped_at("second"):
        two_step_job(spark, empty, tmp_path, size=1)
    with pytest.raises(FileNotFoundError):
        latest_run(spark, tmp_path)
    assert two_step_job(spark, empty, tmp_path, size=2) == [1, 2]
    assert latest_run(spark, tmp_path).folder.endswith("run-000001")
    assert len(list(tmp_path.glob("run-000001/_unfinished-*/part-0"))) == 1


def test_changed_parameters_start_new_run(spark, empty, tmp_path):
    with stopped_at("second"):
        two_step_job(spark, empty, tmp_path, size=1, day=1)
    assert two_step_job(spark, empty, tmp_path, size=2, day=2) == [2, 2]


def test_changed_input_starts_new_run(spark, tables, tmp_path):
    input_dir = tables()
    with stopped_at("second"):
        two_step_job(spark, input_dir, tmp_path, size=1)
    add_file(input_dir, BOOKS, [("i1",)])
    assert two_step_job(spark, input_dir, tmp_path, size=2) == [2, 2]


def test_each_table_is_read_from_latest_published_run_containing_it(spark, tables):
    lake_dir = tables(books=[("i1",), ("i2",), ("i3",)], members=[("C1",)])

    def drop_book(isbn):
        db = Tables(spark, lake_dir)
        with start_run(db, lake_dir, "drop_book") as run:
            run.write("books", db[BOOKS].filter(F.col("isbn") != isbn))
            run.write("report", spark.range(1))

    initial_snapshot = Tables(spark, lake_dir)
    drop_book("i1")
    with stopped_at("report"):
        drop_book("i2")
    assert_same_rows(Tables(spark, lake_dir)[BOOKS].select("isbn"), [("i2",), ("i3",)])
    drop_book("i2")
    assert_same_rows(Tables(spark, lake_dir)[BOOKS].select("isbn"), [("i3",)])
    assert Tables(spark, lake_dir)[MEMBERS].count() == 1
    assert initial_snapshot[BOOKS].count() == 3


def test_write_from_stale_snapshot_raises_concurrent_modification_error(spark, tables):
    lake_dir = tables(books=[("i1",), ("i2",)])
    initial_snapshot = Tables(spark, lake_dir)

    def write(db, name, condition):
        with start_run(db, lake_dir, "write") as run:
            run.write(name, db[BOOKS].filter(condition))

    # Report writes do not conflict with table updates, whichever is published first.
    write(initial_snapshot, "report", "true")
    write(initial_snapshot, "books", "isbn != 'i1'")
    write(initial_snapshot, "report", "true")
    with pytest.raises(ConcurrentModificationError, match="run-000002"):
        write(initial_snapshot, "books", "isbn != 'i2'")
    assert_same_rows(Tables(spark, lake_dir)[BOOKS].select("isbn"), [("i2",)])
    write(Tables(spark, lake_dir), "books", "isbn != 'i2'")
    assert Tables(spark, lake_dir)[BOOKS].isEmpty()


def test_scratch_uses_shared_folder_and_cleanup_preserves_unrelated_files(spark):
    session = spark.newSession()
    unrelated_file = Path(get_shared_folder(session)) / "someone-elses-file"
    unrelated_file.touch()
    checkpoint = IterationCheckpoint(rows=F.count("*"))
    old_file, new_file, materialized_file = (
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (checkpoint.save(session.range(1)), checkpoint.save(session.range(2)))
        + (materialize(session.range(3)),)
    )
    assert checkpoint.measured == {"rows": 2}
    assert materialized_file.is_relative_to(unrelated_file.parent)
    assert [path.exists() for path in (old_file, new_file, materialized_file)] == [
        False,
        True,
        True,
    ]
    clear_scratch(session)
    assert [
        path.exists() for path in (new_file, materialized_file, unrelated_file)
    ] == [False, False, True]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))
