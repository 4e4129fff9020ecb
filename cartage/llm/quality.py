"""Filter low-quality text with two heuristic rules and a likelihood ratio against trusted documents.

The ratio follows Xie et al., "Data selection for language models via importance resampling" (2023). Unigrams and
bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is fitted to trusted documents and
another to the whole corpus. A document's score is the mean log ratio of the two over its n-grams.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.llm.columns import (
    NON_WHITESPACE_PATTERN,
    let,
    null_to_empty,
    total,
    extract_words,
)
from cartage.llm.rows import pack_rows, unpack_rows
from cartage.llm.tables import read_corpus_table
from cartage.operators.frames import with_computed_once

BUCKETS = 2**14
MAX_TRUSTED = 100_000
# Prose scores about 0, rising slightly with the amount of low-quality text in the corpus. A document is rejected when
# its average n-gram is over 1.4 times as likely in the raw corpus as in trusted text.
MIN_LOG_RATIO = -math.log(1.4)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_REPEAT_WIDTH = 5
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Tokenize punctuation separately and preserve case, since both are strong quality signals.
_TOKEN_PATTERN = r"[^\p{Punct}\s]+|\p{Punct}+"
# Log ratios are stored as fixed-point values so that their sums are exact.
_UNITS_PER_NAT = 10_000
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "log_ratio",
)


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    min_log_ratio: float = MIN_LOG_RATIO,
    max_trusted: int = MAX_TRUSTED,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Add full-text quality metrics, ``log_ratio``, and the ``base_failed`` and ``kept`` flags.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words covered by 5-grams that repeat within the text). A text fails the base
    rules if it has fewer than ten words or more than 20% of them are repeated. It is kept if it passes those rules and
    its log ratio is greater than or equal to ``min_log_ratio``.

    ``trusted_ids`` lists the ``doc_id`` of high-quality documents in ``docs``. Up to ``max_trusted`` ids are sampled by
    hash and broadcast to fit the trusted model; the raw model counts every row, including duplicates. Without trusted
    text, all log ratios are 0. Null and empty texts have zero metrics and fail. Null ids are never trusted. Empty input
    produces empty output.
    """
    weights = fit_log_ratios(docs, trusted_ids, max_trusted, buckets)
    text = null_to_empty("row.text")
    words = F.col("words")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    scored_docs = (
        with_computed_once(pack_rows(docs), "words", extract_words(text))
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .withColumn(
            "log_ratio", _mean_weight(extract_words(text, _TOKEN_PATTERN), weights)
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
        )
    )
    return unpack_rows(scored_docs, *_METRIC_COLUMNS)


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows kept by ``score_quality``, unchanged."""
    rows = pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return unpack_rows(score_quality(rows, trusted_ids, min_log_ratio).where("kept"))


def fit_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, max_trusted: int, buckets: int
) -> list[float]:
    """Return each bucket's log ratio of trusted to corpus probability, fitting both models in one pass.

    The trusted model is smoothed towards the raw model, with a total pseudocount equal to the number of buckets.
    """
    ids = trusted_ids.select("doc_id").dropna().distinct()
    sampled_ids = (
        ids.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
        .withColumn("trusted", F.lit(True))
    )
    flagged_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id", "left"
    )
    tokens = with_computed_once(
        flagged_docs, "tokens", extract_words("text", _TOKEN_PATTERN)
    )
    bigrams = tokens.select(
        "trusted",
        F.inline(F.arrays_zip("tokens", _drop_first(F.col("tokens"), 1))).alias(
            "token", "next"
        ),
    )
    bucket_ids = F.array(*_ngram_buckets(F.col("token"), F.col("next"), buckets))
    ngrams = bigrams.select("trusted", F.explode(bucket_ids).alias("bucket")).dropna(
        subset="bucket"
    )
    counts = (
        ngrams.groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
        .collect()
    )
    raw_total = sum(row.raw for row in counts)
    target_total = sum(row.target for row in counts)
    log_ratios = [0.0] * buckets
    for bucket, raw_count, target_count in counts:
        log_ratios[bucket] = math.log(
            (target_count * raw_total / raw_count + buckets) / (target_total + buckets)
        )
    return log_ratios


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids that ``labels`` marks as high quality, excluding any flagged as toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.where((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and score, and whether it is kept for training."""
    scored_docs = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        load_trusted_ids(spark, data_dir),
    )
    return scored_docs.select("doc_id", *_METRIC_COLUMNS)


def _drop_first(values: Column, n: int) -> Column:
    return F.slice(values, n + 1, F.size(values))


def _ngram_buckets(
    token: Column, next_token: Column, buckets: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram hash buckets. The bigram bucket is null for the last token."""
    return F.pmod(F.hash(token), buckets), F.when(
        next_token.isNotNull(), F.pmod(F.hash(token, next_token), buckets)
    )


def _mean_weight(tokens: Column, weights: list[float]) -> Column:
    # Pass one string that the optimizer constant-folds into an array; a list of literals would go to the JVM one by one.
    weights_csv = ",".join(str(round(weight * _UNITS_PER_NAT)) for weight in weights)
    weight_table = F.split(F.lit(weights_csv), ",").cast("array<double>")

    def lookup_weight(token: Column, next_token: Column) -> Column:
        unigram_bucket, bigram_bucket = _ngram_buckets(token, next_token, len(weights))
        return weight_table[unigram_bucket] + F.coalesce(
            weight_table[bigram_bucket], F.lit(0.0)
        )

    def compute_mean(doc_tokens: Column) -> Column:
        weight_sum = F.aggregate(
            F.zip_with(doc_tokens, _drop_first(doc_tokens, 1), lookup_weight),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        return (
            weight_sum
            / F.greatest(2 * F.size(doc_tokens) - 1, F.lit(1))
            / _UNITS_PER_NAT
        )

    return let(tokens, compute_mean)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. Sort by hash to find candidates, then sort those by text to verify them."""

    def decode_entry(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        window = F.array_join(F.slice(words, start + 1, _REPEAT_WIDTH), " ")
        return F.struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = F.zip_with(
            starts, _drop_first(starts, 1), lambda start, next_start: next_start - start
        )
        return total(F.transform(gaps, lambda gap: F.least(gap, F.lit(_REPEAT_WIDTH))))

    def count_from_hashes(hashes: Column) -> Column:
        entries = F.transform(
            hashes, lambda value, start: F.shiftleft(value.cast("bigint"), 32) + start
        )
        candidates = _find_duplicate_entries(
            entries, lambda entry: F.shiftright(entry, 32)
        )
        duplicates = _find_duplicate_entries(
            F.transform(candidates, decode_entry), lambda entry: entry["window"]
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(duplicates["start"]), count_covered_words)
        )

    def extend_hashes(hashes: Column, offset: int) -> Column:
        return let(
            hashes,
            lambda values: F.zip_with(
                values,
                _drop_first(values, offset),
                lambda left, right: left.bitwiseXOR(right),
            ),
        )

    # Combine bigram hashes into trigram and then 5-gram hashes, which is cheaper than hashing five words directly.
    bigram_hashes = F.zip_with(
        words, _drop_first(words, 1), lambda word, next_word: F.hash(word, next_word)
    )
    n_windows = F.greatest(F.size(words) - _REPEAT_WIDTH + 1, F.lit(0))
    return let(
        F.slice(extend_hashes(extend_hashes(bigram_hashes, 1), 2), 1, n_windows),
        count_from_hashes,
    )


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must also order them by key."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, index - 1)),
                key(F.get(sorted_entries, index + 1)),
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), filter_duplicates)
