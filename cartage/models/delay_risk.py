"""Predict the probability of a truck delay from zone, hour of day, load and yard capacity."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.functions.bounds import clip
from cartage.functions.fleet import DELAYED
from cartage.functions.utc import hour_of_day, utc_date
from cartage.models.classifier import fit_risk, with_risk
from cartage.models.evaluation import (
    last_training_day,
    model_table,
    evaluate_risk,
    save_model,
)
from cartage.plans.silver import load_readings
from cartage.runtime import materialize, run_concurrently
from cartage.sources.lake import Lake

MODEL = "delay_risk"
HOLDOUT_DAYS = 7


def fit_delay_risk(readings: DataFrame) -> PipelineModel:
    """Fit on labelled readings, aggregating identical examples into weighted rows to keep the training set small."""
    features = _build_features()
    grouped = readings.withColumns(features).groupBy(
        *features, (F.col("estado") == DELAYED).alias("label")
    )
    return fit_risk(grouped.agg(F.count("*").alias("weight")), list(features))


def score_delay_risk(readings: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted ``risk`` column to the readings. The label source ``estado`` is not used."""
    return with_risk(readings.withColumns(_build_features()), model).select(
        *readings.columns, "risk"
    )


def train_and_test(readings: DataFrame, lake: Lake) -> DataFrame:
    """Train with the latest week held out, save the model and its metrics, and return the holdout scores."""
    valid_readings = materialize(readings.dropna(subset=["fecha_hora", "estado"]))
    is_train = utc_date("fecha_hora") <= last_training_day(
        valid_readings, utc_date("fecha_hora"), HOLDOUT_DAYS
    )
    model = fit_delay_risk(valid_readings.where(is_train))
    scored = score_delay_risk(valid_readings.where(~is_train), model).select(
        "id_evento",
        "id_camion",
        "fecha_hora",
        (F.col("estado") == DELAYED).alias("delayed"),
        "risk",
    )
    run_concurrently(
        lake.spark,
        lambda: save_model(lake, MODEL, model),
        lambda: model_table(lake, MODEL, "quality").replace(
            evaluate_risk(scored, "delayed")
        ),
    )
    return scored


def delay_risk_model(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train the delay risk model on zone, hour, load and yard features, and score the latest week's readings."""
    return train_and_test(load_readings(spark, data_dir), Lake(spark, lake_dir))


def _build_features() -> dict[str, Column]:
    """Return the feature columns. Hour is categorical as rush-hour effects are non-linear; load is in whole tonnes."""
    return {
        "zone": F.col("zona"),
        "hour": hour_of_day("fecha_hora").cast("string"),
        "load": (F.round(clip("toneladas", 0, 40)) - 13) / 7,
        "yard": (clip("capacidad_patio", 0, 100) - 70) / 15,
    }
