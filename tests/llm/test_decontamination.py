"""Test benchmark contamination detection against a brute-force n-gram comparison."""

import numpy as np
import pytest

from cartage.llm import decontamination, tokens
from cartage.llm.columns import ALPHANUMERIC_PATTERN
from cartage.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_rows,
    tokenize_normalized,
    get_physical_plan,
    generate_words,
    find_consecutive_runs,
    text,
)
from tests.support import collect_dicts, create_df

QUESTION = generate_words(25, 1)
OTHER = generate_words(10, 2)
BENCHMARK_ITEMS = [
    (2, text(QUESTION)),
    (10, text(QUESTION[10:22], OTHER)),
    (3, "Short, ÉLAN item!"),
    (4, "solo"),
    (None, "nameless item"),
    (5, None),
    (6, "?!"),
]
DOCS = [
    (1, text(generate_words(20, 3), QUESTION, generate_words(5, 4))),
    (2, "-".join(QUESTION[:10]).encode().upper().decode()),
    (3, text(generate_words(5, 5), QUESTION[:9])),
    (4, text(QUESTION[9:18])),
    (5, "SHORT Élan item; short élan item. solo solo, solos"),
    (6, "before: nameless item, after"),
    (7, text(generate_words(70_000, 6), OTHER)),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)


def brute_force_contamination(doc_text: str | None) -> tuple:
    words = tokenize_normalized(doc_text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = tokenize_normalized(item_text)
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return (
        len(words),
        find_consecutive_runs(hit_positions),
        sorted(map(str, item_ids - {None})),
    )


@pytest.mark.parametrize(
    "benchmark_bytes", [2**20, 230], ids=["one block", "several blocks"]
)
def test_hits_match_brute_force(spark, benchmark, benchmark_bytes):
    rows = collect_dicts(
        find_contamination(
            documents(spark, DOCS, "n_words", "ITEM_IDS"),
            benchmark,
            benchmark_bytes=benchmark_bytes,
        )
    )
    assert len(rows) == len(DOCS)
    for row in rows:
        assert (
            row["n_words"],
            row["hit_words"],
            row["item_ids"],
        ) == brute_force_contamination(row["text"])
    assert {row["doc_id"] for row in rows if row["hit_words"]} == {1, 2, 5, 6, 7}
    assert_colliding_columns_preserved(rows)


def test_removes_contaminated_documents_or_spans_without_shuffle(spark, benchmark):
    docs_df = documents(spark, DOCS, "n_words")
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns and clean_df.count() == len(DOCS) - 5
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )
    clean_texts = {
        row["doc_id"]: row["text"]
        for row in collect_dicts(remove_contaminated_spans(docs_df, benchmark))
    }
    assert (clean_texts[2], clean_texts[3], clean_texts[6], clean_texts[1000]) == (
        "",
        DOCS[2][1],
        "before: , after",
        None,
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(tokens, "scrambled", np.zeros_like)
    hash_index = decontamination._build_hash_index(
        [("7", b"red fox"), ("8", b"blue jay")], 10
    )
    words = tokens.Words.of([b"a red jay and a blue jay"], ALPHANUMERIC_PATTERN)
    assert list(decontamination._iter_verified_hits(words, hash_index)) == [
        (5, 2, {"8"})
    ]


def test_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).count() == 0
    assert drop_contaminated(documents(spark, DOCS), benchmark.limit(0)).count() == len(
        DOCS
    )


def test_splitting_item_across_blocks_preserves_exact_ngram_set(spark):
    item_words = generate_words(60, 77)
    benchmark_df = create_df(
        spark, "item_id string, text string", [("long", text(item_words))]
    )
    excerpts = [
        (100 * width + start, text(item_words[start : start + width]))
        for width in (9, 10)
        for start in range(52)
    ]
    rows = collect_dicts(
        find_contamination(
            documents(spark, excerpts), benchmark_df, benchmark_bytes=250
        )
    )
    assert {row["doc_id"] for row in rows if row["item_ids"] == ["long"]} == set(
        range(1000, 1051)
    )


def test_ngram_exceeding_broadcast_limit_raises(spark, benchmark):
    with pytest.raises(ValueError, match="benchmark_bytes"):
        find_contamination(documents(spark, DOCS), benchmark, benchmark_bytes=20)
