"""Test exact phrase matching of license names and fuzzy matching of license notices."""

import pytest
from pyspark.sql import functions as F

from cartage.llm import licenses
from cartage.llm.license_texts import BASE_NAMES, TEMPLATES, Template
from cartage.llm.licenses import license_mentions, scan_licenses
from tests.llm.support import (
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    tokenize_normalized,
    generate_words,
    text,
)
from tests.support import collect_dicts

LICENSE_NOTICES = {
    template.label: tokenize_normalized(template.text)
    for template in TEMPLATES
    if not template.is_name
}
MIT_NOTICE = LICENSE_NOTICES["mit"]
DOCS = [
    (1, "MIT_License; cc-by CC BY cc cc by. The GNU\nGeneral Public License"),
    (
        2,
        "apache licensed, émit license, gnu general public, general public license, by cc",
    ),
    (3, text(generate_words(30, 1), MIT_NOTICE, generate_words(30, 2))),
    (
        4,
        text(
            generate_words(30, 3),
            MIT_NOTICE[:12],
            generate_words(3, 4),
            MIT_NOTICE[12:25],
            MIT_NOTICE[27:38],
            generate_words(1, 5),
            MIT_NOTICE[38:],
        ),
    ),
    (
        5,
        text(
            MIT_NOTICE[:15],
            generate_words(100, 6),
            MIT_NOTICE[15:30],
            generate_words(100, 7),
            MIT_NOTICE[30:],
        ),
    ),
    (6, text(LICENSE_NOTICES["lgpl"])),
    (7, text(generate_words(30_000, 8), ["Apache License"])),
    (8, "cc by " * 2000),
    *[(9, "All rights reserved. MIT license.")] * 2,
    (None, "mit license"),
    *make_edge_case_rows(long_words=100),
]


@pytest.fixture(scope="module")
def matches(spark) -> dict:
    scanned_df = scan_licenses(documents(spark, DOCS, "licenses", "candidates"))
    rows = collect_dicts(scanned_df)
    assert len(rows) == len(DOCS)
    assert_colliding_columns_preserved(rows)
    assert_no_python_udfs(scanned_df)
    return {
        row["doc_id"]: [
            (match["label"], match["start"], match["end"], match["score"])
            for match in row["licenses"]
        ]
        for row in rows
    }


def test_base_name_positions_match_brute_force(spark, tmp_path):
    indexed_docs = [(doc_id, doc_text) for doc_id, (_, doc_text, *_) in enumerate(DOCS)]
    documents(spark, indexed_docs, "base", "labels").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for row in collect_dicts(license_mentions(spark, str(tmp_path))):
        words, tokenized_names = tokenize_normalized(DOCS[row["doc_id"]][1]), [
            (name.label, tokenize_normalized(name.text)) for name in BASE_NAMES
        ]
        label_by_position = {
            start: label
            for label, name_tokens in tokenized_names
            for start in range(len(words))
            if words[start : start + len(name_tokens)] == name_tokens
        }
        expected = [
            len(words),
            len(label_by_position),
            min(label_by_position, default=None),
            max(label_by_position, default=None),
            ",".join(sorted(set(label_by_position.values()))),
        ]
        assert [
            row[name]
            for name in ("n_words", "n_base", "first_word", "last_word", "base_labels")
        ] == expected
        assert set(label_by_position.values()) <= set(row["labels"].split(",")) and (
            row["score"] > 0
        ) == bool(row["labels"])


def test_locates_verbatim_notice(matches):
    assert matches[3] == [("mit", 30, 30 + len(MIT_NOTICE), 1.0)]


def test_merges_only_nearby_alignment_diagonals(matches):
    ((label, start, end, score),) = matches[4]
    assert (label, start, end) == (
        "mit",
        30,
        32 + len(MIT_NOTICE),
    ) and 0.7 < score < 0.8
    assert matches[5] == matches[2] == matches[1000] == []


def test_overlapping_notices_resolve_to_best_match(matches):
    assert {label for label, *_ in matches[6]} == {"lgpl"}


def test_verification_rejects_candidates_from_hash_collisions(spark, monkeypatch):
    original_windows_of = licenses.windows_of
    monkeypatch.setattr(
        licenses,
        "windows_of",
        lambda words, width, _: original_windows_of(
            words, width, lambda *_: F.lit(width)
        ),
    )
    templates = [
        Template("name", "open terms", is_name=True),
        Template("notice", "anyone may copy this work freely"),
    ]
    (row,) = collect_dicts(
        scan_licenses(
            documents(spark, [(1, "no one may take these open terms away")]), templates
        )
    )
    assert [(match["label"], match["start"]) for match in row["licenses"]] == [
        ("name", 5)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(scan_licenses(documents(spark, []))) == []
