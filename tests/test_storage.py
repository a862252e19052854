from pathlib import Path
from types import SimpleNamespace

import pytest

from stockflow.sinks.tables import StoredTable
from stockflow.storage import get_shared_root, stage, staged


def ids(df):
    return sorted(row.id for row in df.collect())


def test_append_and_replace(spark, output):
    table = StoredTable(spark, f"{output}/week [25]")
    with pytest.raises(FileNotFoundError):
        table.read()
    for _ in range(2):
        with table.append() as load:
            load.write(spark.range(2))
    previous_df = table.read()
    with table.replace() as load:
        load.write(previous_df.selectExpr("id + 5 AS id").distinct())
        assert ids(table.read()) == [0, 0, 1, 1]
    assert ids(table.read()) == [5, 6]
    assert ids(previous_df) == [0, 0, 1, 1]
    assert len(table.superseded()) == 2


def test_side_output_failure_rolls_back_entire_load(spark, output):
    Path(output).mkdir()
    (Path(output) / "notes.txt").write_text("not ours")
    with pytest.raises(Exception, match="broken"), StoredTable(
        spark, output
    ).replace() as load:
        load.write(
            spark.range(2),
            rejected=spark.range(1)
            .coalesce(1)
            .selectExpr("string(raise_error('broken')) AS x"),
        )
    assert [path.name for path in Path(output).iterdir()] == ["notes.txt"]


def test_read_ignores_uncommitted_files(spark, output):
    table = StoredTable(spark, output)
    with table.append() as load:
        load.write(spark.range(1))
    spark.range(5).write.parquet(f"{output}/00000002-append-abandoned/rows")
    assert ids(table.read()) == [0]


def test_commit_fails_after_concurrent_commit(spark, output):
    table = StoredTable(spark, output)
    with pytest.raises(
        RuntimeError, match="Another run"
    ), table.replace() as stale_load:
        stale_load.write(spark.range(1))
        with table.replace() as concurrent_load:
            concurrent_load.write(spark.range(2))
    assert ids(table.read()) == [0, 1]


def test_staged_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in file for file in stage(spark.range(3)).inputFiles())
    paths_before = set(Path(checkpoint_dir).iterdir())
    with staged(spark.range(3)) as staged_df:
        assert ids(staged_df) == [0, 1, 2]
        assert len(set(Path(checkpoint_dir).iterdir()) - paths_before) == 1
    assert set(Path(checkpoint_dir).iterdir()) == paths_before


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
