"""Test that shards are balanced in size, stratified by source and deterministically ordered for a given seed."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartage.llm.rows import COPIES_PER_TASK
from cartage.llm.sharding import interleave, write_shards
from tests.llm.support import (
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
)
from tests.support import collect_dicts

SOURCES = ["hot"] * 600 + ["news"] * 290 + [None] * 70 + ["rare"] * 14
DOCS = [
    *((doc_id, "the same text", source) for doc_id, source in enumerate(SOURCES)),
    *[(5000, "again", "news")] * 40,
    *make_edge_case_rows(),
]
NUM_SHARDS = 7


def get_docs_in_shard_order(rows: list[dict]) -> list[tuple]:
    return [
        (row["doc_id"], row["text"])
        for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    ]


@pytest.fixture(scope="module")
def placed(spark):
    return interleave(documents(spark, DOCS, "shard", "Slot"), NUM_SHARDS)


def test_rows_get_unique_contiguous_slots(placed):
    rows = collect_dicts(placed)
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in rows
    ) == Counter(DOCS)
    shard_sizes = Counter(row["shard"] for row in rows)
    assert (
        sorted(shard_sizes) == list(range(NUM_SHARDS))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert {(row["shard"], row["slot"]) for row in rows} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }
    assert_colliding_columns_preserved(rows)
    assert_no_python_udfs(placed)


def test_stratifies_by_source_and_spreads_duplicates_across_shards(placed):
    rows = collect_dicts(placed)
    counts = Counter((row["shard"], row["source"]) for row in rows)
    for source, size in Counter(source for *_, source in DOCS).items():
        assert all(
            abs(counts[shard, source] - size / NUM_SHARDS) <= 2.5
            for shard in range(NUM_SHARDS)
        )
    assert (
        len({row["shard"] for row in rows if row["doc_id"] == 5000}) >= NUM_SHARDS - 1
    )


def test_order_depends_on_seed_not_partitioning(spark, placed, as_if_large):
    repartitioned_df = documents(spark, DOCS[::-1], "shard", "Slot").repartition(5)
    assert get_docs_in_shard_order(
        collect_dicts(interleave(repartitioned_df, NUM_SHARDS))
    ) == get_docs_in_shard_order(collect_dicts(placed))
    assert get_docs_in_shard_order(
        collect_dicts(interleave(repartitioned_df, NUM_SHARDS, seed=1))
    ) != get_docs_in_shard_order(collect_dicts(placed))


def test_writes_one_sorted_file_per_shard(placed, tmp_path):
    write_shards(placed, str(tmp_path / "shards"))
    for shard in range(NUM_SHARDS):
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        slots = pq.read_table(file, columns=["slot"])["slot"].to_pylist()
        assert slots == list(range(len(slots)))


def test_large_shard_is_written_to_numbered_files_by_multiple_tasks(
    spark, tmp_path, as_if_large
):
    write_shards(
        spark.range(1000).selectExpr("0 AS shard", "999 - id AS slot"),
        str(tmp_path / "shards"),
        64,
    )
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    slots = [
        pq.read_table(file, columns=["slot"])["slot"].to_pylist() for file in files
    ]
    assert slots == [
        list(range(start, min(start + 64, 1000))) for start in range(0, 1000, 64)
    ]
    assert len({file.name.split("-")[1] for file in files}) > 1


def test_duplicate_rows_do_not_cause_partition_skew(spark, as_if_large):
    docs = [(1, "again")] * 10 * COPIES_PER_TASK + [(2, "once")]
    rows = collect_dicts(
        interleave(documents(spark, docs), NUM_SHARDS).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(docs)
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(docs)
    assert max(Counter(row["task"] for row in rows).values()) < 0.6 * len(docs)
    assert_colliding_columns_preserved(rows)


@pytest.mark.parametrize("size", [0, 2])
def test_fewer_rows_than_shards(spark, size):
    assert [
        row["slot"]
        for row in collect_dicts(interleave(documents(spark, DOCS[:size]), NUM_SHARDS))
    ] == [0] * size
