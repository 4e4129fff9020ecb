"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartage.functions.draws import RandomColumns
from cartage.operators.joins import null_safe_join
from cartage.operators.ranking import with_row_number
from cartage.runtime import materialize

# Safety margin of the candidate threshold, in standard deviations above what a stratum needs on average.
SPARE_DEVIATIONS = 10


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], id_col: str, rows_per_sample: int, seed: int
) -> DataFrame:
    """Sample exactly k = ceiling(n / rows_per_sample) rows from each stratum of n rows, each with ``weight`` n / k.

    Each row gets a random sort key derived from its unique id, and the k lowest are selected. Only keys below a
    threshold need to be sorted (Meng, "Scalable simple random sampling and stratified sampling", 2013). The
    threshold is conservative; a stratum that still has fewer than k keys below it falls back to a full sort.
    """
    keyed_rows = materialize(rows).withColumn(
        "_lot", RandomColumns(id_col, seed).fraction("lot")
    )
    size, quota = F.col("_size"), F.col("_quota")
    is_below_threshold = F.col("_lot") * size < quota + SPARE_DEVIATIONS * (
        F.sqrt(quota) + SPARE_DEVIATIONS
    )
    quotas = (
        keyed_rows.groupBy(*strata)
        .agg(F.count("*").alias("_size"))
        .withColumn("_quota", F.ceil(size / rows_per_sample))
    )
    by_stratum = null_safe_join(keyed_rows, quotas, strata).groupBy(quotas.columns)
    stratum_stats = materialize(
        by_stratum.agg((F.count_if(is_below_threshold) < quota).alias("_is_short"))
    )
    candidates = null_safe_join(keyed_rows, stratum_stats, strata).where(
        is_below_threshold | F.col("_is_short")
    )
    sampled = with_row_number(candidates, strata, ["_lot", id_col], "_place").where(
        F.col("_place") <= quota
    )
    return sampled.select(*rows.columns, (size / quota).alias("weight"))
