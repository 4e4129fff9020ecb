"""Test that source mixing meets its targets and produces consistent blocks, documents and usage counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartage.llm.mixing import cyclic_weights, mix_sources, named_weights, permute_index
from cartage.llm.rows import COPIES_PER_TASK
from tests.llm.support import (
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    split_on_whitespace,
)
from tests.support import collect_dicts, collect_tuples

SOURCES = ["hot"] * 70 + ["Zeta"] * 6 + ["é"] * 25 + ["news"] * 30 + [None] * 12
# Each word encodes its document ID and its position in that document.
DOCS = [
    (
        doc_id,
        "\n".join(f"{doc_id}:{position}" for position in range(1 + doc_id * 7 % 60)),
        source,
    )
    for doc_id, source in enumerate(SOURCES)
]
ALL_DOCS = [*DOCS, *make_edge_case_rows(long_words=3000)]
SMALL_SHARD_OPTIONS = {"block_words": 16, "blocks_per_shard": 50}


def compute_expected_targets(sizes: Counter) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {
        name: (5, 2, 1)[index % 3] for index, name in enumerate(names)
    }, {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: 2 * sizes[name]
            for name, weight in weights.items()
            if words_per_weight * weight > 2 * sizes[name]
        }
        if not capped:
            return targets | {
                name: words_per_weight * weight for name, weight in weights.items()
            }
        targets, weights = targets | capped, {
            name: weight for name, weight in weights.items() if name not in capped
        }


def sum_by_source(rows: list[dict], column: str) -> Counter:
    return Counter(
        {
            source: sum(row[column] for row in rows if row["source"] == source)
            for source in {row["source"] for row in rows}
        }
    )


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        documents(spark, ALL_DOCS, "offset", "target", "runs"),
        cyclic_weights(),
        **SMALL_SHARD_OPTIONS,
    )


@pytest.fixture(scope="module")
def usage(mix):
    return collect_dicts(mix.usage())


@pytest.fixture(scope="module")
def blocks(mix):
    return collect_dicts(mix.blocks())


def test_each_source_meets_target_within_two_epochs(mix, usage):
    assert Counter((row["doc_id"], row["size"]) for row in usage) == Counter(
        (row[0], len(split_on_whitespace(row[1]))) for row in ALL_DOCS
    )
    sizes = sum_by_source(usage, "size")
    targets = compute_expected_targets(sizes)
    assert dict(sum_by_source(usage, "taken")) == pytest.approx(targets, abs=0.5)
    for row in usage:
        assert (row["source_size"], row["target"]) == pytest.approx(
            (sizes[row["source"]], targets[row["source"]])
        )
        assert (
            row["size"] * (row["target"] // max(row["source_size"], 1))
            <= row["taken"]
            <= 2 * row["size"]
        )
    assert_no_python_udfs(mix.usage())


def test_blocks_have_fixed_length_and_fill_mixed_source_shards(blocks):
    assert sorted(row["shard"] * 50 + row["slot"] for row in blocks) == list(
        range(len(blocks))
    )
    assert max(len(row["words"]) for row in blocks) == 16
    assert (
        max(Counter(row["source"] for row in blocks if len(row["words"]) < 16).values())
        <= 2
    )
    hot_blocks_by_shard = Counter(
        row["shard"] for row in blocks if row["source"] == "hot"
    )
    counts = [hot_blocks_by_shard[shard] for shard in range(len(blocks) // 50)]
    share = hot_blocks_by_shard.total() / len(blocks)
    assert len(set(counts)) > 1 and all(
        abs(count - 50 * share) < 4 * (50 * share * (1 - share)) ** 0.5
        for count in counts
    )


def test_blocks_documents_and_usage_are_consistent(mix, usage, blocks):
    sampled_docs = collect_dicts(mix.documents())
    word_counts = Counter(word for row in blocks for word in row["words"])
    assert word_counts == Counter(
        word for row in sampled_docs for word in split_on_whitespace(row["text"])
    )
    counts_by_doc = Counter(word.partition(":")[0] for word in word_counts.elements())
    assert all(
        row["taken"] == counts_by_doc[str(row["doc_id"])]
        for row in usage
        if row["doc_id"] in range(len(DOCS))
    )
    assert all(
        row["text"] in DOCS[row["doc_id"]][1]
        for row in sampled_docs
        if row["doc_id"] in range(len(DOCS))
    )
    assert_colliding_columns_preserved(sampled_docs)


def test_usage_is_independent_of_input_order_and_partitioning(spark, mix, as_if_large):
    repartitioned_mix = mix_sources(
        documents(spark, ALL_DOCS[::-1], "offset", "target", "runs").repartition(5),
        cyclic_weights(),
        **SMALL_SHARD_OPTIONS,
    )
    assert Counter(collect_tuples(repartitioned_mix.usage())) == Counter(
        collect_tuples(mix.usage())
    )


def test_preserves_all_copies_of_heavily_duplicated_row(spark):
    num_copies = 3 * COPIES_PER_TASK
    upsampled_mix = mix_sources(
        documents(spark, [(1, "one two")] * num_copies + [(2, "three")]),
        cyclic_weights(),
        scale=2,
    )
    expected = {"one": 2 * num_copies, "two": 2 * num_copies, "three": 2}
    assert (
        Counter(
            word
            for row in collect_dicts(upsampled_mix.documents())
            for word in split_on_whitespace(row["text"])
        )
        == expected
    )
    assert (
        Counter(
            word
            for row in collect_dicts(upsampled_mix.blocks())
            for word in row["words"]
        )
        == expected
    )


def test_excludes_unlisted_sources_and_caps_others_at_two_epochs(spark):
    rows = collect_dicts(
        mix_sources(
            documents(spark, DOCS),
            named_weights({"Zeta": 1, None: 3}),
            **SMALL_SHARD_OPTIONS,
        ).usage()
    )
    assert all(
        row["taken"] == 2 * row["size"] * (row["source"] in ("Zeta", None))
        for row in rows
    )


def test_permutations_are_bijective_and_differ_by_key(spark):
    cases_df = (
        spark.range(3)
        .withColumn("size", F.explode(F.lit([1, 2, 97, 256])))
        .withColumn("index", F.explode(F.sequence(F.lit(0), F.col("size") - 1)))
    )
    permutations = {}
    for key, size, _, position in collect_tuples(
        cases_df.withColumn(
            "place", permute_index(F.col("index"), F.col("size"), F.col("id"))
        )
    ):
        permutations.setdefault((key, size), []).append(position)
    assert all(
        sorted(permutation) == list(range(size))
        for (_, size), permutation in permutations.items()
    )
    assert (
        sum(
            left == right
            for left, right in zip(
                permutations[0, 256], permutations[1, 256], strict=True
            )
        )
        < 8
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_produces_empty_mix(spark, rows):
    empty_mix = mix_sources(documents(spark, rows), cyclic_weights())
    assert [
        (row["target"], row["taken"]) for row in collect_dicts(empty_mix.usage())
    ] == [(0, 0)] * len(rows)
    assert collect_dicts(empty_mix.documents()) == []
