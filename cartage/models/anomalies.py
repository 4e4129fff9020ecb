"""Anomaly scores for truck readings, measured as deviation from a baseline per truck, zone and state.

The baseline uses the median and interquartile range (IQR), so it is robust to the outliers being detected.
Estimates for trucks with few readings shrink toward their zone and state, which in turn shrink toward the whole fleet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.functions.fleet import MAX_SPEED_KMH
from cartage.models.evaluation import model_table
from cartage.operators.joins import lookup_join, null_safe_join
from cartage.plans.silver import load_readings
from cartage.runtime import materialize
from cartage.sources.lake import Lake

MODEL = "anomalies"
# Readings with a robust z-score at or above this value are anomalous.
ANOMALY_THRESHOLD = 3.5

# The range of values a working sensor can report.
_VALID_RANGES = {
    "velocidad": (0, MAX_SPEED_KMH),
    "toneladas": (0, 60),
    "capacidad_patio": (0, 100),
}
_CONTEXT_KEYS = ["zona", "estado"]
_TRUCK_CONTEXT_KEYS = ["id_camion", *_CONTEXT_KEYS]
# The sample size at which a group's own estimate has the same weight as its prior.
_PRIOR_SAMPLE_SIZE = 30
# The IQR of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349
_MIN_SPREAD = 0.5


def fit_baseline(readings_df: DataFrame) -> DataFrame:
    """Compute a ``normal_MEASURE`` struct of ``centre`` and ``spread`` for each measure, per truck, zone and state."""
    fleet_stats = readings_df.agg(*_summary_stats("own")).first()
    context_stats_df = readings_df.groupBy(_CONTEXT_KEYS).agg(*_summary_stats("own"))
    priors_df = context_stats_df.select(
        *_CONTEXT_KEYS,
        *(
            _shrink_to_prior(
                F.col(f"own_{name}"), _summary_literal(fleet_stats[f"own_{name}"])
            ).alias(f"wider_{name}")
            for name in _VALID_RANGES
        ),
    )
    truck_stats_df = null_safe_join(
        readings_df.groupBy(_TRUCK_CONTEXT_KEYS).agg(*_summary_stats("own")),
        priors_df,
        _CONTEXT_KEYS,
    )
    return truck_stats_df.select(
        *_TRUCK_CONTEXT_KEYS,
        *(
            _shrink_to_prior(F.col(f"own_{name}"), F.col(f"wider_{name}")).alias(
                f"normal_{name}"
            )
            for name in _VALID_RANGES
        ),
    )


def score_readings(readings_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Add each reading's ``score`` (largest absolute robust z-score), the ``measure`` it came from, and a ``finding``.

    The finding is ``faulty_sensor`` for an out-of-range value, ``odd`` for a valid value with a high score,
    ``incomplete`` if a value is missing, and ``normal`` otherwise.
    """

    def score_measure(name: str) -> Column:
        baseline = F.col(f"normal_{name}")
        z_score = F.abs(F.col(name) - baseline["centre"]) / F.greatest(
            baseline["spread"], F.lit(_MIN_SPREAD)
        )
        return F.when(
            z_score.isNotNull(),
            F.struct(z_score.alias("score"), F.lit(name).alias("measure")),
        )

    max_deviation = F.greatest(*map(score_measure, _VALID_RANGES))
    finding = (
        F.when(
            F.greatest(*(~_is_in_valid_range(name) for name in _VALID_RANGES)),
            "faulty_sensor",
        )
        .when(max_deviation["score"] >= ANOMALY_THRESHOLD, "odd")
        .when(
            F.greatest(*(F.col(name).isNull() for name in _VALID_RANGES)), "incomplete"
        )
        .otherwise("normal")
    )
    return lookup_join(
        readings_df, baseline_df, _TRUCK_CONTEXT_KEYS, nulls_match=True
    ).select(
        *readings_df.columns,
        F.coalesce(max_deviation["score"], F.lit(0.0)).alias("score"),
        max_deviation["measure"].alias("measure"),
        finding.alias("finding"),
    )


def telemetry_anomaly_scores(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fit and save a baseline for the telemetry in ``data_dir``, then score every reading against it."""
    readings_df = materialize(load_readings(spark, data_dir))
    return score_readings(
        readings_df,
        model_table(Lake(spark, lake_dir), MODEL, "normal").replace(
            fit_baseline(readings_df)
        ),
    )


def _is_in_valid_range(name: str) -> Column:
    return F.col(name).between(*_VALID_RANGES[name])


def _summary_stats(prefix: str) -> list[Column]:
    def summarize_measure(name: str) -> Column:
        valid_value = F.when(_is_in_valid_range(name), F.col(name).cast("double"))
        quartiles = F.percentile_approx(valid_value, [0.25, 0.5, 0.75])
        spread = (quartiles[2] - quartiles[0]) / _IQR_PER_SIGMA
        return F.struct(
            F.count(valid_value).alias("n"),
            quartiles[1].alias("centre"),
            spread.alias("spread"),
        )

    return [summarize_measure(name).alias(f"{prefix}_{name}") for name in _VALID_RANGES]


def _summary_literal(summary) -> Column:
    return F.struct(
        *(
            F.lit(summary[field]).cast("double").alias(field)
            for field in ("centre", "spread")
        )
    )


def _shrink_to_prior(group_stats: Column, prior: Column) -> Column:
    weight = group_stats["n"] / (group_stats["n"] + _PRIOR_SAMPLE_SIZE)
    return F.struct(
        *(
            F.coalesce(
                weight * group_stats[field] + (1 - weight) * prior[field], prior[field]
            ).alias(field)
            for field in ("centre", "spread")
        )
    )
