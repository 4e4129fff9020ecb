"""Check generic operators against brute-force results on random rows with a hot key, null keys and ties."""

import datetime
import math
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise, permutations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from cartage.operators import joins
from cartage.operators.components import connected_components
from cartage.operators.cooccurrence import (
    count_pairs,
    top_partners_by_surplus,
    top_partners,
)
from cartage.operators.dedup import keep_greatest, keep_least
from cartage.operators.itemsets import find_frequent_itemsets
from cartage.operators.joins import (
    as_of_join,
    lookup_join,
    bloom_filter_matches,
    sparse_left_join,
)
from cartage.operators.paths import find_nearest_goals
from cartage.operators.ranking import compute_exact_medians, with_rank_by_count
from cartage.operators.sampling import stratified_sample
from cartage.operators.sequences import Sequences
from tests.support import parse_utc, create_df, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

KEYS = ["hot"] * 4 + [None, "a", "b", "c", "d", "e", "f", "g"]
SCHEMA = "key string, place int, value int"


@pytest.fixture
def random() -> Random:
    return Random(3)


@pytest.fixture
def rows(random) -> list[tuple]:
    return [
        (random.choice(KEYS), pos, random.randrange(-5, 9))
        for pos in random.sample(range(-900, 900), 600)
    ]


def group_sequences_by_key(rows: list[tuple]) -> dict[str | None, list[tuple]]:
    grouped = defaultdict(list)
    for key, *rest in sorted(rows, key=lambda row: row[1]):
        grouped[key].append(tuple(rest))
    return grouped


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplication_is_independent_of_partition_count(spark, rows, partitions):
    df = create_df(spark, SCHEMA, [*rows, ("a", 2000, None)]).repartition(partitions)
    by_value = {
        key: sorted(group, key=lambda row: row[::-1])
        for key, group in group_sequences_by_key(rows).items()
    }
    by_value["a"].insert(0, (2000, None))
    assert set(collect_tuples(keep_greatest(df, ["key"], ["value"]))) == {
        (key, *group[-1]) for key, group in by_value.items()
    }
    assert set(collect_tuples(keep_least(df, ["key"], ["value"]))) == {
        (key, *group[0]) for key, group in by_value.items()
    }


@pytest.mark.parametrize("segment_length", [1, 50, None])
def test_lag_lead_and_running_aggregates_span_segments(
    spark, rows, monkeypatch, segment_length
):
    monkeypatch.setattr("cartage.operators.sequences.ROW_BITS_PER_SEGMENT", 4)
    df = create_df(spark, SCHEMA, rows)
    if segment_length:
        segmented = Sequences.cut_at(
            df, ["key"], ["place"], F.floor(F.col("place") / segment_length)
        )
    else:
        segmented = Sequences.cut_evenly(df, ["key"], ["place"])
    neighbours = segmented.with_previous("value").with_next().stored()
    result = (
        neighbours.with_running_sums(total=F.col("value"))
        .with_running_maxima(peak=F.col("value"))
        .rows()
    )

    expected = []
    for key, sequence in group_sequences_by_key(rows).items():
        positions, values = zip(*sequence, strict=True)
        columns = [
            positions,
            (None, *values[:-1]),
            (*positions[1:], None),
            accumulate(values),
            accumulate(values, max),
        ]
        expected += [(key, *row) for row in zip(*columns, strict=True)]
    actual = collect_tuples(
        result.select(
            "key",
            "place",
            "previous.value",
            F.col("next.place").alias("next"),
            "total",
            "peak",
        )
    )
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("reach", [1, 4, 40])
def test_gap_based_runs_span_segments(spark, rows, reach):
    rows = rows + [("unbroken", pos, 1) for pos in range(-100, 100)]
    events = [
        (key, parse_utc("1970-01-01") + datetime.timedelta(seconds=pos), value)
        for key, pos, value in rows
    ]
    steps = Sequences.of_steps(
        create_df(spark, "key string, time timestamp, value int", events),
        ["key"],
        ["time"],
        reach,
    )
    result = steps.runs(
        "run_no",
        F.col("previous").isNull(),
        size=(F.sum, F.lit(1)),
        peak=(F.max, "value"),
    )

    expected = []
    for key, sequence in group_sequences_by_key(rows).items():
        runs = [[sequence[0][1]]]
        for (prev_pos, _), (pos, value) in pairwise(sequence):
            if pos - prev_pos > reach:
                runs.append([])
            runs[-1].append(value)
        expected += [
            (key, run_no, len(run), max(run)) for run_no, run in enumerate(runs, 1)
        ]
    assert Counter(collect_tuples(result)) == Counter(expected)


@pytest.mark.parametrize("in_memory", [0, 2, 10**6])
def test_medians_are_exact_for_even_and_odd_counts(spark, rows, in_memory):
    rows = [*rows, ("two", 0, 1), ("two", 1, 4), ("one", 0, 3)]
    result = compute_exact_medians(
        create_df(spark, SCHEMA, [*rows, ("none", 0, None)]),
        ["key"],
        "value",
        "median",
        in_memory,
    )
    groups = group_sequences_by_key(rows)
    assert dict(collect_tuples(result)) == {
        key: statistics.median(value for _, value in groups[key]) for key in groups
    }


def test_equal_counts_share_a_rank(spark, rows):
    result = collect_tuples(
        with_rank_by_count(create_df(spark, SCHEMA, rows), ["key"], "value", "rank")
    )
    groups = group_sequences_by_key(rows)
    expected = [
        (key, pos, value, 1 + sum(other > value for _, other in groups[key]))
        for key, pos, value in rows
    ]
    assert Counter(result) == Counter(expected)


@pytest.mark.parametrize(
    ("how", "nulls_match"), [("left", False), ("inner", False), ("inner", True)]
)
def test_salted_lookup_join_does_not_drop_or_duplicate_facts(
    spark, rows, how, nulls_match
):
    labels = {"hot": "H", None: "N", "a": "A", "unused": "U"}
    lookup_df = create_df(spark, "key string, label string", labels.items())
    result = lookup_join(
        create_df(spark, SCHEMA, rows), lookup_df, ["key"], how, nulls_match
    )
    joined = [
        (*row, labels.get(row[0]) if row[0] or nulls_match else None) for row in rows
    ]
    assert Counter(collect_tuples(result)) == Counter(
        row for row in joined if row[-1] or how == "left"
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "20")
    facts_df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    lookup_df = spark.range(60_000).select(
        F.col("id").alias("key"), F.col("id").alias("label")
    )
    partition_sizes_df = (
        lookup_join(facts_df, lookup_df, ["key"])
        .groupBy(F.spark_partition_id())
        .agg(F.count("label"))
    )
    assert max(size for _, size in collect_tuples(partition_sizes_df)) < 2 * 60_000 / 20


def test_as_of_join_matches_latest_version_at_or_before_each_fact(spark, rows, random):
    timeline = [(key, pos, pos) for key, pos, _ in random.sample(rows, 60)] + [
        ("hot", None, -1000)
    ]
    facts = [*rows, ("hot", None, 0), ("unknown", 5, 0)]
    versions_df = create_df(spark, "key string, place int, since int", timeline)
    result = as_of_join(create_df(spark, SCHEMA, facts), versions_df, "key", "place")

    def get_version_as_of(key, pos):
        candidates = [
            since
            for version_key, _, since in timeline
            if version_key == key and pos is not None and since <= pos
        ]
        return max(candidates, default=None)

    assert Counter(collect_tuples(result)) == Counter(
        (*fact, get_version_as_of(*fact[:2])) for fact in facts
    )


def test_stratified_sample_meets_quotas_and_is_deterministic_per_seed(spark, rows):
    df = create_df(
        spark,
        SCHEMA,
        [*rows, ("lone", 1000, 0), *(("large", pos, 0) for pos in range(2000, 7000))],
    )

    def draw_sample(seed: int, partitions: int) -> set[tuple]:
        return set(
            collect_tuples(
                stratified_sample(
                    df.repartition(partitions), ["key"], "place", 10, seed
                )
            )
        )

    sample = draw_sample(seed=1, partitions=1)
    sizes = Counter(key for key, _, _ in collect_tuples(df))
    assert Counter(row[0] for row in sample) == {
        key: math.ceil(size / 10) for key, size in sizes.items()
    }
    assert sum(row[-1] for row in sample) == pytest.approx(sizes.total())
    assert (
        draw_sample(seed=1, partitions=5) == sample != draw_sample(seed=2, partitions=1)
    )


def test_connected_components_handles_long_chains_and_hubs(spark, random):
    nodes = random.sample(range(-1000, 1000), 420)
    chain = nodes[:300]
    hub = nodes[300:400]
    ring = nodes[400:418]
    pair = nodes[418:]
    spokes = [(hub[0], node) for node in hub]
    edges = [
        *pairwise(chain),
        *spokes,
        *pairwise(ring + ring),
        pair,
        pair[::-1],
        (5000, 5000),
    ]
    expected = [
        (node, min(component))
        for component in (chain, hub, ring, pair)
        for node in component
        if node != min(component)
    ]
    assert Counter(
        collect_tuples(connected_components(create_df(spark, "a int, b int", edges)))
    ) == Counter(expected)


@pytest.mark.parametrize("tile_side", [4, 64])
def test_nearest_goals_are_found_across_tiles(spark, random, tile_side):
    cells = list(product(range(-6, 6), repeat=2))
    offsets = [(0, 1), (1, 0), (0, -1), (-1, 0), (5, 5)]
    edges = [
        (y, x, y + dy, x + dx, random.randint(1, 3))
        for y, x in cells
        for dy, dx in random.sample(offsets, 2)
    ]
    goals = random.sample(cells, 4)

    shortest_paths = {goal: (0, *goal) for goal in goals}
    for _, (y, x, to_y, to_x, cost) in product(cells, edges):
        if (to_y, to_x) in shortest_paths:
            remaining_cost, *goal = shortest_paths[to_y, to_x]
            shortest_paths[y, x] = min(
                shortest_paths.get((y, x), (math.inf,)), (cost + remaining_cost, *goal)
            )

    edges_df = create_df(
        spark, "from_y int, from_x int, to_y int, to_x int, cost bigint", edges
    )
    result = find_nearest_goals(
        edges_df, create_df(spark, "y int, x int", goals), tile_side
    )
    routes = collect_tuples(result.select("y", "x", "cost", "goal_y", "goal_x"))
    assert len(goals) < len(shortest_paths) < len(cells)
    assert Counter(routes) == Counter(
        (*cell, *route) for cell, route in shortest_paths.items()
    )


@pytest.fixture
def baskets(random) -> list[list[int]]:
    products = [-1, 2**40, *range(14)]
    small_baskets = [
        sorted(random.sample(products, random.choice([1, 2, 3, 3, 6])))
        for _ in range(150)
    ]
    return [*small_baskets, *small_baskets[:10], sorted(products)]


@pytest.mark.parametrize("rectangle_cells", [1, 4, 1000])
def test_pair_counts_and_top_partners_are_exact(
    spark, baskets, monkeypatch, rectangle_cells
):
    monkeypatch.setattr(
        "cartage.operators.cooccurrence.RECTANGLE_CELLS", rectangle_cells
    )
    baskets_df = create_df(
        spark, "items array<bigint>", [(basket,) for basket in baskets]
    )
    counts = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    frequent = sorted(
        (item, -count, partner)
        for (item, partner), count in counts.items()
        if count >= 7
    )
    assert sorted(collect_tuples(count_pairs(baskets_df, 16, 7))) == sorted(
        (item, partner, -count) for item, count, partner in frequent
    )

    ranked = group_sequences_by_key(
        [(item, (count, partner)) for item, count, partner in frequent]
    )
    expected = [
        (item, row[0][1], -row[0][0], rank)
        for item in ranked
        for rank, row in enumerate(ranked[item][:3], 1)
    ]
    assert sorted(collect_tuples(top_partners(baskets_df, 10_000, 7, 3))) == sorted(
        expected
    )


@pytest.mark.parametrize("min_count", [3, 6, 1000])
def test_frequent_itemsets_are_exact(spark, baskets, min_count):
    baskets_df = create_df(
        spark, "items array<bigint>", [(basket,) for basket in baskets]
    )
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 6)
        for itemset in combinations(basket, size)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in counts.items()
        if count >= min_count
    ]
    assert sorted(
        collect_tuples(find_frequent_itemsets(baskets_df, min_count, 5))
    ) == sorted(expected)


def test_partners_are_ranked_by_surplus_instead_of_count(spark):
    baskets_df = create_df(
        spark, "items array<bigint>", [([1, 2],)] * 9 + [([1, 3],)] * 3
    )
    weights_df = create_df(
        spark, "item bigint, weight double", [(1, 2.0), (2, 4.0), (3, 0.25)]
    )
    assert collect_tuples(
        top_partners_by_surplus(baskets_df, 3, 2, 1, weights_df).where("item = 1")
    ) == [(1, 3, 3, 2.5, 1)]


def test_stratified_sample_meets_quota_when_prefilter_keeps_too_few_rows(
    spark, monkeypatch
):
    df = spark.range(600).withColumn("key", F.col("id") % 20)
    expected = sorted(collect_tuples(stratified_sample(df, ["key"], "id", 10, seed=1)))
    monkeypatch.setattr("cartage.operators.sampling.SPARE_DEVIATIONS", 0)
    assert (
        sorted(collect_tuples(stratified_sample(df, ["key"], "id", 10, seed=1)))
        == expected
    )


def test_hot_key_detection_flags_only_frequent_keys(spark):
    facts_df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    assert [
        len(joins._find_hot_key_hashes(facts_df, [column])) for column in ("key", "id")
    ] == [1, 0]


@pytest.mark.parametrize(
    "bitmap_words", [1, 2**19], ids=["full bitmap", "sparse bitmap"]
)
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, bitmap_words):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", bitmap_words)
    keys = [None, *range(500)]
    df = create_df(spark, "key int", [(key,) for key in keys])
    lookup_df = create_df(
        spark, "key int, finding int", [(key, 1) for key in keys[::5]]
    )
    candidate_keys = {
        key for (key,) in collect_tuples(bloom_filter_matches(df, lookup_df, "key"))
    }
    assert candidate_keys >= set(keys[::5]) and (len(candidate_keys) > 110) == (
        bitmap_words == 1
    )
    expected = [(key, 1 if key in keys[5::5] else None) for key in keys]
    assert Counter(collect_tuples(sparse_left_join(df, lookup_df, "key"))) == Counter(
        expected
    )
