"""Test every stage of the corpus pipeline end to end, including edge-case rows and colliding columns."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_words,
    split_on_whitespace,
    text,
)
from tests.support import collect_dicts, create_df

BENCHMARK_QUESTION = generate_words(15, 500)
CLEAN_DOCS = [
    (doc_id, text(generate_words(150, doc_id)), "abc"[doc_id % 3])
    for doc_id in range(60)
]
REJECTED_DOCS = [
    (100, "buy " * 80, "a"),
    (101, text(replace_words(generate_words(150, 7), 75)), "a"),
    (102, CLEAN_DOCS[8][1], "a"),
    (103, text(generate_words(80, 501), BENCHMARK_QUESTION[2:13]), "a"),
]


def write_corpus(spark, data_dir, rows) -> str:
    documents(spark, rows, "n_chars", "kept", "shard").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        *((doc_id, 1, 0) for doc_id in range(10)),
        (100, 0, None),
        (None, None, None),
    ]
    create_df(
        spark, "doc_id bigint, quality int, toxic int", labels if rows else []
    ).write.parquet(f"{data_dir}/labels.parquet")
    create_df(
        spark,
        "item_id bigint, text string",
        [(1, text(BENCHMARK_QUESTION))] if rows else [],
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_shards_contain_only_clean_documents_and_meet_source_targets(spark, tmp_path):
    rows = collect_dicts(
        corpus_pipeline.run(
            spark,
            write_corpus(
                spark,
                tmp_path,
                [*CLEAN_DOCS, *REJECTED_DOCS, *make_edge_case_rows(long_words=5000)],
            ),
        )
    )
    valid_edge_case_ids = {1003, 1004, None}
    assert (
        valid_edge_case_ids
        < {row["doc_id"] for row in rows}
        <= set(range(60)) | valid_edge_case_ids
    )
    word_counts = Counter()
    for row in rows:
        word_counts[row["source"]] += len(split_on_whitespace(row["text"]))
        assert (row["n_chars"], row["kept"]) == (len(row["text"]), "kept")
    # Weights are 5, 2, 1, 5, 2. Three sources hit the two-epoch cap; the others split the rest of the 150% budget 2:1.
    assert word_counts == {"a": 6000, "b": 5980, "books": 2990, "c": 6000, "web": 120}
    shard_sizes = Counter(row["shard"] for row in rows)
    assert (
        len(shard_sizes) == 24
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert_colliding_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_dicts(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])))
        == []
    )
