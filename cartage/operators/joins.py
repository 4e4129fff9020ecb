"""Join operators for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartage.operators.frames import estimated_bytes
from cartage.runtime import get_shuffle_partitions

_SALT = "_salt"
# A key is hot if it has at least this fraction of the rows, so there are at most 500 hot keys.
_HOT_KEY_THRESHOLD = 0.002
_SAMPLE_FRACTION = 0.05
# Keys sampled fewer times than this may be sampling noise, and have too few rows to cause skew.
_MIN_HOT_KEY_SAMPLES = 8
# Maximum size of the pre-join Bloom filter in 64-bit words, regardless of the number of keys.
_BITMAP_WORDS = 2**19


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, so null keys match as they do in ``groupBy``. Keep the left key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def anti_join_large_table(
    rows: DataFrame, large_table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join ``rows`` against a much larger table with null-safe equality. ``rows`` is scanned twice.

    An anti join can broadcast only its right side, so ``large_table`` is first semi-joined to the keys of ``rows``.
    This avoids shuffling it as long as those keys are small enough for Spark to broadcast.
    """
    matched_keys = null_safe_join(
        large_table.select(*keys), rows.select(*keys), keys, "left_semi"
    )
    return null_safe_join(rows, matched_keys, keys, "left_anti")


def bloom_filter_matches(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in ``keys_df`` (null-safe), plus some false positives, without shuffling ``rows``."""
    return _with_bloom_filter_flag(rows, keys_df, key).where("_passes").drop("_passes")


def bloom_filter_non_matches(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows that ``bloom_filter_matches`` excludes."""
    return (
        _with_bloom_filter_flag(rows, keys_df, key)
        .where(~F.col("_passes"))
        .drop("_passes")
    )


def sparse_left_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join wide rows to a stored lookup table that has one row per key and covers a minority of their keys.

    Rows rejected by the Bloom filter are rescanned rather than shuffled. Adaptive query execution handles hot keys.
    """
    flagged = _with_bloom_filter_flag(rows, lookup, key)
    joined = flagged.where("_passes").join(lookup, key, "left")
    return joined.unionByName(
        flagged.where(~F.col("_passes")), allowMissingColumns=True
    ).drop("_passes")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table that has one row per key; ``how`` is left or inner.

    Spark broadcasts a lookup within ``spark.sql.autoBroadcastJoinThreshold``, so skew has no effect.
    A larger lookup is shuffled, with hot keys salted across all tasks. Hot keys are detected by sampling
    ``probe``, which defaults to ``facts``; pass a DataFrame with the same keys if one is cheaper to scan.
    """
    join_keys = list(keys)
    if not _is_broadcastable(lookup):
        facts, lookup = _salt_hot_keys(facts, lookup, keys, probe)
        join_keys.append(_SALT)
    joined = (
        null_safe_join(facts, lookup, join_keys, how)
        if nulls_match
        else facts.join(lookup, join_keys, how)
    )
    return joined.drop(_SALT)


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to the latest ``history`` row for its key at or before its timestamp.

    ``history`` has one row per key and timestamp; a null timestamp means valid from the beginning. Facts without
    a timestamp get nulls. Both sides are unioned and sorted, which avoids the O(facts * versions) cost of a
    range join. Hot keys are salted as in ``lookup_join``.
    """
    attributes = [name for name in history.columns if name not in (key, time_col)]
    versions = history.select(key, time_col, F.struct(*attributes).alias("_version"))
    salted_facts, versions = _salt_hot_keys(facts, versions, [key], probe)
    is_fact = F.col("_version").isNull()
    window = (
        Window.partitionBy(key, _SALT)
        .orderBy(time_col, is_fact)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted_facts.unionByName(versions, allowMissingColumns=True)
        .withColumn(
            "_valid",
            F.when(
                F.col(time_col).isNotNull(),
                F.last("_version", ignorenulls=True).over(window),
            ),
        )
        .where(is_fact)
        .select(*facts.columns, "_valid.*")
    )


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of up to 500 hot keys.

    Sampling is sufficient because the list affects only partitioning, never the join result.
    """
    sample = rows.sample(_SAMPLE_FRACTION, seed=0).select(
        F.xxhash64(*keys).alias("key")
    )
    counts = (
        sample.rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .limit(round(1 / _HOT_KEY_THRESHOLD) + 1)
        .collect()
    )
    return [
        key
        for key, count in counts[1:]
        if count >= max(_HOT_KEY_THRESHOLD * counts[0]["count"], _MIN_HOT_KEY_SAMPLES)
    ]


def _with_bloom_filter_flag(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Flag rows that may match ``keys_df``. False positives rise as the bitmap fills; there are no false negatives."""
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), _BITMAP_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(key), 64).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    joined = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    return joined.withColumn("_passes", might_contain).drop("_word", "_bits")


def _salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], probe: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys in ``facts``, and replicate the matching ``lookup`` rows for every salt value.

    The salt is a row hash rather than a random number, so partitioning is deterministic across task retries.
    Exact duplicate rows get the same salt, so they should be aggregated into counts before the join.
    """
    n_salts = 4 * get_shuffle_partitions(facts.sparkSession)
    is_hot = F.xxhash64(*keys).isin(
        _find_hot_key_hashes(facts if probe is None else probe, keys)
    )
    fact_salt = F.when(
        is_hot, F.pmod(F.xxhash64(*facts.columns), n_salts).cast("int")
    ).otherwise(0)
    lookup_salts = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    return facts.withColumn(_SALT, fact_salt), lookup.withColumn(
        _SALT, F.explode(lookup_salts)
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``rows`` is within the auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold
