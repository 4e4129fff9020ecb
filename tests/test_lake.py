"""Tests for atomic writes to lake tables."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cartage.sources import lake as lake_module
from cartage.sources.storage import Storage
from tests.support import get_file_mtimes, create_df, stopping_after, collect_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "month string, id int, amount int", values)


@pytest.fixture
def table(lake):
    return lake.table("gold/example", F.col("month"))


def stored(table) -> list[tuple]:
    return sorted(collect_tuples(table.read()), key=repr)


def test_distinguishes_missing_table_from_empty_table(table, rows):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows())
    assert table.exists()
    assert (table.read().dtypes, stored(table)) == (rows().dtypes, [])


def test_replace_supports_self_overwrite_and_retains_previous_version(
    spark, table, rows
):
    original_df = table.replace(rows(("may", 1, 10)))
    table.replace(original_df.withColumn("amount", F.col("amount") + 1))
    retained_df = spark.read.parquet(*table.unused_folders()).drop("part")
    assert (collect_tuples(retained_df), stored(table)) == (
        [("may", 1, 10)],
        [("may", 1, 11)],
    )


@pytest.mark.parametrize("partition", [None, "month"])
def test_external_readers_see_only_current_rows(spark, lake, rows, partition):
    table = lake.table("gold/example", partition and F.col(partition))

    def assert_visible_ids(*ids: int) -> None:
        assert sorted(pq.read_table(table.path)["id"].to_pylist()) == list(ids)
        assert sorted(
            duckdb.sql(f"SELECT id FROM '{table.path}/**/*.parquet'").fetchall()
        ) == [(key,) for key in ids]
        assert spark.read.parquet(table.path).select(
            "month", "id", "amount"
        ).count() == len(ids)

    table.replace(rows(("may", 1, 10)))
    table.replace(rows(("may", 2, 10), ("june", 3, 10)))
    table.append(rows(("june", 4, 10)))
    table.upsert(rows(("june", 3, 11)), ["month", "id"])
    assert_visible_ids(2, 3, 4)
    table.replace_partitions(rows(), table.partitions())
    assert_visible_ids()
    table.append(rows(("may", 5, 10)))
    assert_visible_ids(5)


@pytest.mark.parametrize("moves_made", [0, 1, 3])
def test_next_read_completes_write_interrupted_during_moves(
    table, rows, monkeypatch, moves_made
):
    table.replace(rows(("may", 1, 10), ("june", 2, 20)))
    with stopping_after(monkeypatch, Storage, "move", moves_made):
        table.replace_partitions(rows(("may", 1, 11), ("june", 2, 21)), ["may", "june"])
    assert stored(table) == [("june", 2, 21), ("may", 1, 11)]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("may", 1, 10)))
    failing_df = (
        rows(("may", 2, 20), ("june", 3, 30))
        .repartition(2)
        .where(F.assert_true(F.col("id") < 3).isNull())
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    assert stored(table) == [("may", 1, 10)]


def test_ignores_uncommitted_files(table, rows):
    table.replace(rows(("may", 1, 10)))
    uncommitted_dir = f"{Path(table.path).parent}/_example/00000002-new-abandoned"
    rows(("may", 2, 20)).write.parquet(f"{uncommitted_dir}/part=may")
    assert stored(table) == [("may", 1, 10)]
    assert table.unused_folders() == []
    table.append(rows(("may", 3, 30)))
    assert stored(table) == [("may", 1, 10), ("may", 3, 30)]
    assert table.unused_folders() == [uncommitted_dir]


def test_purge_is_limited_to_run_that_created_table(table, rows, monkeypatch):
    for amount in (10, 11):
        table.replace(rows(("may", 1, amount)))
    with monkeypatch.context() as other_run_patch:
        other_run_patch.setattr(lake_module, "_own_writes", {})
        assert len(table.purge()) == 1
    assert (table.purge(), stored(table)) == ([], [("may", 1, 11)])


def test_batch_write_cost_does_not_grow_with_batch_count(lake, rows, monkeypatch):
    """Stub the Parquet write with an empty file, since Spark's cost is the same for every batch."""
    history_table = lake.table("gold/history", F.col("month"), gather=False)
    snapshot_df = rows()
    listed_names = []
    original_names = Storage.names
    costs = []

    def fake_write(_writer, path: str) -> None:
        Path(path, f"part={batch_id}").mkdir(parents=True)
        Path(path, f"part={batch_id}", "part-0.parquet").touch()

    monkeypatch.setattr(DataFrameWriter, "parquet", fake_write)
    monkeypatch.setattr(
        Storage,
        "names",
        lambda *args: listed_names.extend(original_names(*args))
        or original_names(*args),
    )
    for batch_id in range(200):
        listed_names.clear()
        history_table.replace_partitions(snapshot_df, [str(batch_id)], batch_id)
        assert history_table.partitions(among=[str(batch_id), "other"]) == {
            str(batch_id)
        }
        costs.append(
            (
                len(listed_names),
                Path(lake.root, "gold/_history/marker.json").stat().st_size,
            )
        )
    assert costs[199][0] == costs[1][0] and costs[199][1] <= costs[1][1] + 10


def test_append_is_idempotent_per_batch_id(table, rows):
    for batch_id in [0, 0, 1, 1]:
        table.append(rows(("may", batch_id, 10)), batch_id)
    assert stored(table) == [("may", 0, 10), ("may", 1, 10)]


def test_append_rejects_stream_restarted_from_batch_zero(table, rows):
    table.append(rows(("may", 1, 10)), batch_id=5)
    with pytest.raises(RuntimeError, match="lost its progress"):
        table.append(rows(("may", 2, 20)), batch_id=0)
    assert stored(table) == [("may", 1, 10)]


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table.replace(rows(("may", 1, 10), ("june", None, 20), ("june", 3, 30)))
    may_files = table.read(["may"]).inputFiles()
    may_mtimes = get_file_mtimes(f"{table.path}/part=may")
    table.upsert(rows(("june", None, 21), ("july", 4, 40)), ["month", "id"])
    assert stored(table) == [
        ("july", 4, 40),
        ("june", 3, 30),
        ("june", None, 21),
        ("may", 1, 10),
    ]
    assert table.read(["may"]).inputFiles() == may_files
    assert may_mtimes.items() <= get_file_mtimes(table.path).items()


def test_replace_partitions_drops_empty_partition(table, rows):
    table.replace(rows(("may", 1, 10), ("june", 2, 20)))
    table.replace_partitions(rows(), ["june"])
    assert (table.partitions(), stored(table)) == ({"may"}, [("may", 1, 10)])


def test_repeated_appends_trigger_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(lake_module, "APPENDS_PER_MERGE", 3)
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 6]:
        table.append(rows(("may", batch_id, 10)), batch_id)
    assert stored(table) == [("may", batch_id, 10) for batch_id in range(7)]
    assert len(table.read().inputFiles()) == 3


def test_append_allows_new_columns_and_rejects_missing_columns(table, rows):
    table.replace(rows(("may", 1, 10)))
    table.append(rows(("may", 2, 20)).withColumn("note", F.lit("new")))
    assert stored(table) == [("may", 1, 10, None), ("may", 2, 20, "new")]
    with pytest.raises(ValueError, match="must have all"):
        table.append(rows(("may", 3, 30)))


def test_replace_partitions_rejects_unpartitioned_table(lake, table, rows):
    lake.table("gold/example").replace(rows(("may", 1, 10)))
    with pytest.raises(ValueError, match="other partitions"):
        table.replace_partitions(rows(("may", 1, 11)), ["may"])
