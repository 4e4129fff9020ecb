"""Churn model: the probability that a customer makes no purchase in the next 90 days.

Training features are computed as of 90 days ago, and each customer is labelled by whether they have purchased since.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.models.classifier import fit_risk, with_risk
from cartage.models.evaluation import (
    last_training_day,
    model_table,
    evaluate_risk,
    save_model,
)
from cartage.plans.silver import silver_sales_clean
from cartage.runtime import materialize, run_concurrently
from cartage.sources.lake import Lake

MODEL = "churn"
HORIZON_DAYS = 90
_RECENT_DAYS = (30, 90, 180)
# Lifetime features are rates, so they stay comparable between training and later scoring on a longer history.
_FEATURES = [
    "silence",
    "visits_per_month",
    "missed_visits",
    *(f"visits_{days}d" for days in _RECENT_DAYS),
]


def get_visit_days(sales_df: DataFrame) -> DataFrame:
    """Return the distinct purchase dates for each customer."""
    return sales_df.dropna(subset="fecha").select("id_cliente", "fecha").distinct()


def fit_churn(visits_df: DataFrame, as_of_date: Column) -> PipelineModel:
    """Train the churn model on visits up to and including ``as_of_date``."""
    train_df = _build_features(
        visits_df.where(F.col("fecha") <= as_of_date),
        F.date_sub(as_of_date, HORIZON_DAYS),
    )
    return fit_risk(
        train_df.withColumns({"label": F.col("churned"), "weight": F.lit(1)}), _FEATURES
    )


def score_churn(
    visits_df: DataFrame, as_of_date: Column, model: PipelineModel
) -> DataFrame:
    """Predict ``risk`` for customers with a purchase by ``as_of_date``; ``churned`` flags those with none after it."""
    return with_risk(_build_features(visits_df, as_of_date), model).select(
        "id_cliente", "churned", "risk"
    )


def train_and_test(sales_df: DataFrame, lake: Lake) -> DataFrame:
    """Train with the latest 90 days held out, save the model, scores and metrics, and return the scores."""
    visits_df = materialize(get_visit_days(sales_df))
    cutoff_date = last_training_day(visits_df, "fecha", HORIZON_DAYS)
    model = fit_churn(visits_df, cutoff_date)

    def score_and_evaluate() -> DataFrame:
        scored_df = model_table(lake, MODEL, "scores").replace(
            score_churn(visits_df, cutoff_date, model)
        )
        model_table(lake, MODEL, "quality").replace(evaluate_risk(scored_df, "churned"))
        return scored_df

    return run_concurrently(
        lake.spark, score_and_evaluate, lambda: save_model(lake, MODEL, model)
    )[0]


def customer_churn_model(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train the customer churn model and evaluate it on the latest 90 days."""
    return train_and_test(silver_sales_clean(spark, data_dir), Lake(spark, lake_dir))


def _build_features(visits_df: DataFrame, as_of_date: Column) -> DataFrame:
    """Build features from visits up to and including ``as_of_date``, and the ``churned`` label from later visits."""
    days_ago = F.when(F.col("fecha") <= as_of_date, F.datediff(as_of_date, "fecha"))
    recency, tenure = F.min(days_ago), F.max(days_ago)
    features_df = visits_df.groupBy("id_cliente").agg(
        F.count(days_ago).alias("n_visits"),
        F.bool_and(days_ago.isNotNull()).alias("churned"),
        F.log1p(recency).alias("silence"),
        F.log1p(30 * F.count(days_ago) / (tenure + 30)).alias("visits_per_month"),
        F.log1p(recency * F.count(days_ago) / (tenure - recency + 30)).alias(
            "missed_visits"
        ),
        *(
            F.log1p(F.count_if(days_ago < days)).alias(f"visits_{days}d")
            for days in _RECENT_DAYS
        ),
    )
    return features_df.where(F.col("n_visits") > 0)
