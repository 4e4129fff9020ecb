"""Test near-duplicate clustering against exact pairwise Jaccard similarity of full shingle sets."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cartage.llm import near_duplicates
from cartage.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    estimate_similarities,
    find_near_duplicates,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_words,
    text,
)
from tests.support import collect_dicts, collect_tuples

STRICT_SIMILARITY = SimilarityConfig(width=3, threshold=0.85)
BASE = generate_words(90, 1)
ROAD = generate_words(400, 2)
LONG = generate_words(60_000, 902)
DOCS = [
    # Variants whose pairwise similarities straddle the threshold, then a transitive chain whose ends share no shingles.
    *(
        (
            doc_id,
            text(
                replace_words(
                    BASE, *random.Random(doc_id).sample(range(90), 1 + doc_id % 4)
                )
            ),
        )
        for doc_id in range(100, 220)
    ),
    *((400 - step, text(ROAD[5 * step : 5 * step + 100])) for step in range(60)),
    *((doc_id, text(generate_words(40, 3))) for doc_id in range(500, 650)),
    (1, text(generate_words(22, 4))),
    (2, text(generate_words(19, 4))),
    (3, text(generate_words(22, 5))),
    (4, text(generate_words(18, 5))),
    (5, "Two\tWORDS"),
    (6, " two words\n"),
    (7, "two"),
    (8, "ÉÉ"),
    (9, "éé"),
    (10, text(replace_words(LONG, 59_000))),
    (11, text(LONG[:20_000])),
    *make_edge_case_rows(),
]


def shingles(value: str | None, width: int = 3) -> set[tuple]:
    words = (value or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def compute_expected_clusters(rows: list[tuple]) -> Counter:
    doc_shingles = [(row[0], shingles(row[1])) for row in rows]
    roots = {doc_id: doc_id for doc_id, _ in doc_shingles}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        [pair for pair in doc_shingles if pair[0] is not None and pair[1]], 2
    ):
        overlap = len(left_shingles & right_shingles)
        if roots[left_id] != roots[right_id] and 100 * overlap >= 85 * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return Counter(
        (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    )


@pytest.mark.parametrize(
    "block", [512, 12], ids=["whole groups", "groups in many blocks"]
)
def test_clusters_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "_SIGNATURES_PER_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "_TEXTS_PER_BLOCK", block)
    actual = Counter(
        collect_tuples(
            find_near_duplicates(documents(spark, DOCS, "kept"), STRICT_SIMILARITY)
        )
    )
    assert actual == compute_expected_clusters(DOCS)
    cluster_by_doc = {doc_id: cluster_id for doc_id, _, cluster_id, _ in actual}
    assert [
        cluster_by_doc[doc_id] for doc_id in (2, 4, 6, 7, 9, 11, 400, 649, 1001, 1003)
    ] == [1, 4, 5, 7, 9, 11, 341, 500, 1001, 10]
    assert 5 < len({cluster_by_doc[doc_id] for doc_id in range(100, 220)}) < 100


def test_similarity_estimate_corrects_for_bit_collisions():
    for shift in (0, 20, 100, 300):
        errors = []
        for seed in range(40):
            words = generate_words(600, seed)
            texts = [text(words[:300]), text(words[shift : shift + 300])]
            (sketch,) = STRICT_SIMILARITY.sketch([pa.record_batch({"text": texts})])
            left, right = map(shingles, texts)
            errors.append(
                estimate_similarities(sketch["signature"])[0, 1]
                - len(left & right) / len(left | right)
            )
        assert (
            len(sketch["signature"][0].as_py()) == 64
            and abs(np.mean(errors)) < 0.02
            and np.std(errors) < 0.07
        )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (1, text(BASE)),
        (2, text(replace_words(BASE, 40))),
        (3, text(replace_words(BASE, 10, 30, 70))),
        (4, "z"),
        (4, "y"),
        (5, "z"),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows, "kept")
    deduplicated_df = drop_near_duplicates(docs_df)
    actual = collect_dicts(deduplicated_df)
    assert Counter(row["doc_id"] for row in actual) == Counter(
        [1, 3, 4, *range(1000, 1006), None, None]
    )
    assert deduplicated_df.columns == docs_df.columns and [
        row["text"] for row in actual if row["doc_id"] == 4
    ] == ["y"]
    assert_colliding_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(drop_near_duplicates(documents(spark, []))) == []
