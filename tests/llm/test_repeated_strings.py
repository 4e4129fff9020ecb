"""Test exact substring deduplication and suffix array construction against brute-force references."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartage.llm import suffix_sort
from cartage.llm.repeated_strings import find_repeated_strings
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_words,
    find_consecutive_runs,
    text,
)
from tests.support import collect_dicts


def make_random_string(length: int, seed: int, alphabet: str = "abcdefgh") -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> dict:
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        data[start : start + length]
        for data in texts
        for start in range(len(data) - length + 1)
    )
    actual = collect_dicts(
        find_repeated_strings(documents(spark, rows, "kept_bytes"), length, **options)
    )
    assert len(actual) == len(rows)
    for row in actual:
        data = (row["text"] or "").encode()
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            is_removed[start : start + length] |= (
                counts[data[start : start + length]] > 1
            )
        assert row["repeated_bytes"] == find_consecutive_runs(
            np.flatnonzero(is_removed).tolist()
        ), row["doc_id"]
        assert row["kept_bytes"] == np.frombuffer(data, np.uint8)[~is_removed].tobytes()
    assert_colliding_columns_preserved(actual)
    return {
        row["doc_id"]: sum(
            span["end"] - span["start"] for span in row["repeated_bytes"]
        )
        for row in actual
    }


def test_detects_injected_repeats_and_handles_edge_cases(spark):
    at_threshold = make_random_string(400, 1)
    below_threshold = make_random_string(399, 2)
    long_text = text(generate_words(12_000, 902))
    rows = [
        (1, f"1{at_threshold}1"),
        (2, f"22{at_threshold}2"),
        (3, f"3{below_threshold}3"),
        (4, f"4{below_threshold}4"),
        (5, "z" * 401),
        (6, "y" * 400),
        (
            7,
            make_random_string(50, 3) + "tick tock " * 9000 + make_random_string(50, 4),
        ),
        (8, f"{make_random_string(500, 5)}-{make_random_string(500, 5)}"),
        (9, make_random_string(800, 6)[:399]),
        (10, make_random_string(800, 6)[399:700]),
        (11, make_random_string(800, 6)),
        (12, f"é{make_random_string(400, 7)}é"),
        (13, f"ĩ{make_random_string(400, 7)}è"),
        (14, long_text[60_000:63_000]),
        *[(15, make_random_string(450, 8))] * 2,
        *((doc_id, make_random_string(700, 9)) for doc_id in range(100, 140)),
        *make_edge_case_rows(long_words=12_000),
    ]
    removed_byte_counts = assert_matches_brute_force(spark, rows, 400)
    assert [removed_byte_counts[doc_id] for doc_id in (1, 3, 5, 6, 8, 11, 12, 15)] == [
        400,
        0,
        401,
        0,
        1000,
        0,
        402,
        450,
    ]


@pytest.mark.parametrize(
    "bucket_bytes", [2**20, 60], ids=["whole buckets", "crowded buckets"]
)
def test_handles_many_partial_matches(spark, bucket_bytes):
    shared = make_random_string(14, 0, "ab")
    rows = [
        (
            doc_id,
            make_random_string(30, doc_id, "ab")
            + shared
            + make_random_string(30, -doc_id - 500, "ab"),
        )
        for doc_id in range(1, 150)
    ]
    assert (
        0.2
        < sum(
            assert_matches_brute_force(
                spark, rows, 20, bucket_bytes=bucket_bytes
            ).values()
        )
        / (74 * 149)
        < 0.8
    )


def test_repeat_length_is_measured_in_bytes_not_words(spark):
    passage = " ".join(make_random_string(4, seed) for seed in range(70))
    assert assert_matches_brute_force(
        spark, [(1, f"1 {passage} 1"), (2, f"2 {passage} 2")], 400
    ) == {1: 0, 2: 0}


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(find_repeated_strings(documents(spark, []))) == []


def assert_valid_suffix_array(data: bytes, max_length: int, prime: int) -> None:
    starts = np.arange(len(data) + 1)
    suffix_array, lcp_array = suffix_sort.sort_suffixes(
        data, starts, np.minimum(len(data) - starts, max_length), prime
    )
    suffixes = [data[start : start + max_length] for start in suffix_array]
    assert sorted(suffix_array) == list(starts) and suffixes == sorted(suffixes)
    assert list(lcp_array[1:]) == [
        len(os.path.commonprefix(pair))
        for pair in zip(suffixes, suffixes[1:], strict=False)
    ]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=70).map(bytes), st.integers(1, 80)
)
def test_suffixes_are_sorted_lexicographically(data, max_length):
    assert_valid_suffix_array(data, max_length, suffix_sort.PRIME)


def test_sort_retries_on_hash_collision(monkeypatch):
    attempts = []
    original_mergesort = suffix_sort._mergesort
    monkeypatch.setattr(
        suffix_sort,
        "_mergesort",
        lambda *args: attempts.append(1) or original_mergesort(*args),
    )
    for seed in range(20):
        assert_valid_suffix_array(
            make_random_string(40, seed, "ab").encode(), 40, prime=509
        )
    assert len(attempts) > 20
