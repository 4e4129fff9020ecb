"""Shared model utilities: time-based splits, evaluation metrics and model persistence.

Under ``models/NAME``, the lake stores metrics in the ``quality`` table and every model version in ``fitted``.
"""

import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartage.sources.lake import Lake, Table
from cartage.sources.storage import Storage

_COMPLETE_MARKER = "_COMPLETE"
_RISK_BINS = 10_000


def last_training_day(
    rows: DataFrame, date_col: str | Column, holdout_days: int
) -> Column:
    """Return the training cutoff as a constant column: the latest date in ``rows`` minus ``holdout_days``."""
    (max_date,) = rows.agg(F.max(date_col)).first()
    return F.date_sub(F.lit(max_date or datetime.date(1970, 1, 1)), holdout_days)


def evaluate_risk(scored: DataFrame, label_col: str) -> DataFrame:
    """Compute the ROC AUC and Brier score of ``risk`` against a boolean label.

    Scores are grouped into 10,000 bins for the ROC curve, which bounds the number of rows to sort.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    bins = scored.groupBy(F.floor(F.col("risk") * _RISK_BINS).alias("step")).agg(
        F.count_if(F.col(label_col)).cast("double").alias("positives"),
        F.count_if(~F.col(label_col)).cast("double").alias("negatives"),
        F.sum((F.col("risk") - F.col(label_col).cast("int")) ** 2).alias(
            "squared_error"
        ),
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    total_count = F.sum(positives + negatives)
    return bins.withColumn("outranked", negatives_below).agg(
        total_count.cast("bigint").alias("n_held_out"),
        (F.sum(positives) / total_count).alias("positive_share"),
        F.try_divide(
            F.sum(positives * F.col("outranked")), F.sum(positives) * F.sum(negatives)
        ).alias("roc_auc"),
        (F.sum("squared_error") / total_count).alias("brier_score"),
    )


def model_table(lake: Lake, model_name: str, table_name: str) -> Table:
    """Return one of a model's tables, such as ``quality`` or ``scores``."""
    return lake.table(f"models/{model_name}/{table_name}")


def save_model(lake: Lake, model_name: str, model: PipelineModel) -> None:
    """Save a new model version without affecting jobs that are scoring with the previous one."""
    storage = Storage(lake.spark)
    model_dir = _fitted_folder(lake, model_name)
    version_dir = f"{model_dir}/{storage.next_version(model_dir)}"
    model.save(version_dir)
    storage.write_file(f"{version_dir}/{_COMPLETE_MARKER}", "")


def load_model(lake: Lake, model_name: str) -> PipelineModel:
    """Load the latest complete version of a model."""
    model_dir = _fitted_folder(lake, model_name)
    version = Storage(lake.spark).newest_version(model_dir, _COMPLETE_MARKER)
    if version is None:
        raise FileNotFoundError(f"There is no model at {model_dir}")
    return PipelineModel.load(f"{model_dir}/{version}")


def _fitted_folder(lake: Lake, model_name: str) -> str:
    return f"{lake.root}/models/{model_name}/fitted"
