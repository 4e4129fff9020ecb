"""Test quality metrics against brute-force counts, and likelihood-ratio filtering on held-out documents."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartage.llm.quality import drop_low_quality, score_quality, load_trusted_ids
from cartage.llm.tables import read_corpus_table
from tests.llm.support import (
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    generate_words,
    split_on_whitespace,
    text,
)
from tests.support import collect_dicts, create_df

PHRASE = generate_words(5, 1)
DOCS = [
    (1, text(generate_words(9, 2))),
    (2, text(generate_words(10, 3))),
    (3, text(PHRASE, generate_words(40, 4), PHRASE)),
    (4, text(PHRASE, generate_words(39, 5), PHRASE)),
    (5, "a a a a a a"),
    (6, "one\n\n \none\r\none\n \n#two *&|<>$%\n#two *&|<>$%"),
    (7, text(PHRASE, generate_words(7, 6), PHRASE[:4], ["X"], PHRASE * 3)),
    *make_edge_case_rows(long_words=20_000),
]
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def ids(spark, *doc_ids):
    return create_df(spark, "doc_id bigint", [(doc_id,) for doc_id in doc_ids])


def compute_expected_metrics(doc_text: str | None) -> list:
    words = split_on_whitespace(doc_text)
    lines = [line for line in (doc_text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in doc_text or "")
    return [
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < max(10, 5 * num_repeated_words),
    ]


def test_metrics_match_brute_force_and_only_heuristics_apply_without_trusted_docs(
    spark,
):
    scored_df = score_quality(documents(spark, DOCS, "kept", "n_words"), ids(spark))
    rows = collect_dicts(scored_df)
    assert len(rows) == len(DOCS)
    for row in rows:
        assert [row[name] for name in METRIC_COLUMNS] == compute_expected_metrics(
            row["text"]
        )
        assert (row["log_ratio"], row["kept"]) == (0, not row["base_failed"])
    assert {row["doc_id"] for row in rows if row["kept"]} == {2, 3, 1003, 1004, None}
    assert_colliding_columns_preserved(rows)
    assert_no_python_udfs(scored_df)


def test_score_is_mean_log_ratio_of_two_multinomials(spark):
    texts = {1: "good words, " * 3000, 2: "BUY now!!! " * 5000, 3: "good now"}
    num_buckets = 4096

    def extract_ngrams(doc_text: str) -> list:
        tokens = re.findall(r"\w+|[,!]+", doc_text)
        return [*tokens, *zip(tokens, tokens[1:], strict=False)]

    raw_counts = Counter(
        ngram for doc_text in texts.values() for ngram in extract_ngrams(doc_text)
    )
    target_counts = Counter(extract_ngrams(texts[1]))

    def compute_log_ratio(ngram) -> float:
        raw_prob = raw_counts[ngram] / raw_counts.total()
        return math.log(
            (target_counts[ngram] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    for row in collect_dicts(
        score_quality(
            documents(spark, texts.items()),
            ids(spark, 1, 1, None, 99),
            buckets=num_buckets,
        )
    ):
        doc_ngrams = extract_ngrams(row["text"])
        assert row["log_ratio"] == pytest.approx(
            sum(map(compute_log_ratio, doc_ngrams)) / len(doc_ngrams), abs=1e-4
        )


def test_keeps_held_out_prose_and_rejects_low_quality_docs_that_pass_heuristics(
    spark, sample
):
    trusted_ids_df = load_trusted_ids(spark, sample).where("doc_id % 2 = 0")
    scored_df = score_quality(
        read_corpus_table(spark, sample, "documents"), trusted_ids_df
    )
    held_out_df = scored_df.join(
        read_corpus_table(spark, sample, "labels"), "doc_id"
    ).where("doc_id % 2 = 1 AND NOT base_failed")
    retention_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] >= 0.99 and retention_by_label[0] <= 0.1


def test_threshold_is_inclusive_and_rows_are_unchanged(spark):
    docs_df = documents(spark, DOCS[:2], "kept")
    assert collect_dicts(
        drop_low_quality(docs_df, ids(spark), min_log_ratio=0)
    ) == collect_dicts(docs_df.where("doc_id = 2"))


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(score_quality(documents(spark, []), ids(spark, 1))) == []
