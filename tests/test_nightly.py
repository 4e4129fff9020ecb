"""Tests for the nightly job's counts of inserted, updated and deleted rows."""

from cartage.plans import nightly
from tests.support import create_df, collect_tuples


def test_change_counts_use_typed_values_and_detect_null_swapped_between_columns(
    spark, capsys
):
    schema = "key bigint, store string, channel string"
    before_df = create_df(
        spark,
        schema,
        [
            (1, "a", None),
            (2, "a", "b"),
            (3, None, None),
            (4, "a", "b"),
            (None, "a", None),
        ],
    )
    after_df = create_df(
        spark,
        schema,
        [
            (1, None, "a"),
            (2, "a", "b"),
            (3, "", None),
            (5, "a", "b"),
            (None, "a", None),
        ],
    )
    fingerprints_df = nightly._fingerprint_rows(before_df, ["key"], -1).union(
        nightly._fingerprint_rows(after_df, ["key"], 1)
    )
    assert collect_tuples(nightly._count_changes(fingerprints_df)) == [(1, 2, 1)]
    assert collect_tuples(nightly._count_changes(fingerprints_df.limit(0))) == [
        (0, 0, 0)
    ]
    fingerprints_df.explain(extended=True)
    assert "to_json" not in capsys.readouterr().out
