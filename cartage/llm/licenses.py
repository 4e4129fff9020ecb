"""Detect license names and notices in documents using diagonal voting.

Document k-grams are joined to template k-grams on their hash. Each match votes for its diagonal: the document position
minus the template position. A verbatim copy of a template puts all its votes on one diagonal, and each inserted or
deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are therefore merged into bands, and the
span of each band with enough votes is verified against the actual words.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartage.llm.columns import (
    ALPHANUMERIC_PATTERN,
    digest,
    let,
    windows_of,
    extract_words,
)
from cartage.llm.license_texts import BASE_NAMES, TEMPLATES, Template
from cartage.llm.rows import literal_table, pack_rows, unpack_rows
from cartage.llm.tables import read_corpus_table
from cartage.operators.frames import with_computed_once
from cartage.operators.joins import sparse_left_join
from cartage.runtime import materialize

GRAM_WORDS = 4
MIN_SCORE = 0.5
# Maximum gap between merged diagonals, i.e. how many words may be inserted or deleted at one position.
MAX_DRIFT = 12
# The templates are broadcast, so their total word count is capped.
MAX_TEMPLATE_WORDS = 1_000_000

_TEMPLATE_SCHEMA = (
    "template: int, label: string, is_name: boolean, width: int, wording: array<string>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of license matches.

    Each match has the word offsets ``start`` and ``end``, plus ``template``, ``label`` and ``score``. Matching ignores
    case and ASCII punctuation. The score is the fraction of the template's k-grams found in the span; a notice must
    reach ``min_score`` and a name must match word for word. Among overlapping notices, only the highest-scoring are
    kept, including ties.

    Each row is evaluated independently on its full text, so ids and duplicate rows need no special handling. Null and
    empty texts have no words and no matches. Empty input gives empty output.
    """
    template_rows = [
        _build_template_row(template_id, template)
        for template_id, template in enumerate(templates)
    ]
    if (
        not template_rows
        or sum(len(row["wording"]) for row in template_rows) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Give at least one template, and at most {MAX_TEMPLATE_WORDS} words in one scan."
        )
    templates_df = literal_table(docs.sparkSession, _TEMPLATE_SCHEMA, template_rows)
    gram_sizes = sorted({row["width"] for row in template_rows})
    rows = pack_rows(docs, text_key=digest("text"))
    words = extract_words(F.lower("row.text"), ALPHANUMERIC_PATTERN)

    hashes = let(
        words,
        lambda tokens: F.array(
            *(windows_of(tokens, size, F.xxhash64) for size in gram_sizes)
        ),
    )
    grams_by_size = rows.select("text_key", F.explode(hashes).alias("grams"))
    grams = grams_by_size.select(
        "text_key", F.posexplode("grams").alias("place", "gram")
    )
    spans = _find_candidate_spans(grams, templates_df, gram_sizes, min_score, max_drift)
    candidates = spans.groupBy("text_key").agg(
        F.collect_list(F.struct(spans.columns[1:])).alias("candidates")
    )

    joined_df = with_computed_once(
        sparse_left_join(rows, materialize(candidates), "text_key"), "words", words
    )
    matches = _verify_candidates(
        F.coalesce("candidates", F.array()), F.col("words"), min_score
    )
    output_columns = {"n_words": F.size("words").cast("bigint"), "licenses": matches}
    return unpack_rows(joined_df.withColumns(output_columns), *output_columns)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, where the four common licenses are named and the labels of all detected licenses."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned_df.withColumn(
        "base", F.filter("licenses", lambda match: match["template"] < len(BASE_NAMES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"),
        F.array_max("base.start").cast("bigint").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def _build_template_row(template_id: int, template: Template) -> dict:
    words = re.findall(ALPHANUMERIC_PATTERN, template.text.lower())
    if not words:
        raise ValueError(f"The template for {template.label} has no words.")
    # Each distinct k-gram size costs one hash per corpus word, so short templates share a size.
    gram_size = GRAM_WORDS if len(words) >= GRAM_WORDS else min(len(words), 2)
    return {
        "template": template_id,
        "label": template.label,
        "is_name": template.is_name,
        "width": gram_size,
        "wording": words,
    }


def _find_candidate_spans(
    grams: DataFrame,
    templates_df: DataFrame,
    gram_sizes: Sequence[int],
    min_score: float,
    max_drift: int,
) -> DataFrame:
    """Return the spans whose band of diagonals has enough votes for a template.

    Votes are sets of template positions, so duplicate texts count once and each set is bounded by the template length.
    """
    hashes = F.coalesce(
        *(
            F.when(
                F.col("width") == size, windows_of(F.col("wording"), size, F.xxhash64)
            )
            for size in gram_sizes
        )
    )
    gram_index = templates_df.select(
        "template", "is_name", F.posexplode(hashes).alias("vote", "gram")
    )
    diagonal = F.col("diagonal")
    diagonals = (
        grams.join(F.broadcast(gram_index), "gram")
        .groupBy(
            "text_key",
            "template",
            "is_name",
            (F.col("place") - F.col("vote")).alias("diagonal"),
        )
        .agg(F.collect_set("vote").alias("votes"))
    )
    window_spec = Window.partitionBy("text_key", "template").orderBy(diagonal)
    continues_band = ~F.col("is_name") & (
        diagonal - F.lag(diagonal).over(window_spec) <= max_drift
    )
    band = F.max(F.when(continues_band, None).otherwise(diagonal)).over(window_spec)
    bands = (
        diagonals.withColumn("band", band)
        .groupBy("text_key", "template", "band")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("votes")))).alias("votes"),
            F.min(diagonal + F.array_min("votes")).alias("start"),
            F.max(diagonal + F.array_max("votes")).alias("last"),
        )
    )
    min_votes = F.when(F.col("is_name"), 1.0).otherwise(min_score) * (
        F.size("wording") - F.col("width") + 1
    )
    candidates = bands.join(F.broadcast(templates_df), "template").where(
        F.col("votes") >= min_votes
    )
    return candidates.selectExpr(
        "text_key", "start", "last + width AS end", *templates_df.columns
    )


def _verify_candidates(candidates: Column, words: Column, min_score: float) -> Column:
    def extract_grams(tokens: Column, size: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(tokens) - size + 1)
        return F.array_distinct(
            F.transform(
                starts, lambda start: F.array_join(F.slice(tokens, start, size), " ")
            )
        )

    def add_score(match: Column) -> Column:
        span_words = F.slice(words, match["start"] + 1, match["end"] - match["start"])
        template_grams = extract_grams(match["wording"], match["width"])
        containment = F.size(
            F.array_intersect(
                template_grams,
                let(span_words, lambda tokens: extract_grams(tokens, match["width"])),
            )
        ) / F.size(template_grams)
        return match.withField(
            "score",
            F.when(~match["is_name"], containment).when(
                span_words == match["wording"], 1.0
            ),
        )

    def resolve_overlaps(matches: Column) -> Column:
        def is_best_match(match: Column, notices: Column) -> Column:
            def overlaps_with_higher_score(other: Column) -> Column:
                return (
                    (other["score"] > match["score"])
                    & (other["start"] < match["end"])
                    & (match["start"] < other["end"])
                )

            return (match["score"] == 1) | ~F.exists(
                notices, overlaps_with_higher_score
            )

        notices = F.filter(matches, lambda match: ~match["is_name"])
        return let(
            notices,
            lambda notices: F.filter(
                matches, lambda match: is_best_match(match, notices)
            ),
        )

    best_matches = let(
        F.filter(
            F.transform(candidates, add_score),
            lambda match: match["score"] >= min_score,
        ),
        resolve_overlaps,
    )
    return F.sort_array(
        F.transform(
            best_matches, lambda match: match.dropFields("is_name", "width", "wording")
        )
    )
