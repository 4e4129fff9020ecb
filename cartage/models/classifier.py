"""Logistic regression on named feature columns, shared by the delay, churn and segment models.

Training takes a small, bounded number of passes over the data, and the fit does not depend on partitioning.
String columns use feature hashing, so categories unseen in training do not cause errors. Numeric columns should
be roughly unit scale. Null feature values are ignored.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartage.runtime import materialize

_NUM_HASH_FEATURES = 4096
_REG_PARAM = 0.001
_MAX_ITER = 40
_TOLERANCE = 1e-5


def fit_classifier(train_df: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
    """Fit a classifier for ``label``, a zero-based class index, using ``weight`` as the sample weight."""
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    classifier = LogisticRegression(
        weightCol="weight",
        regParam=_REG_PARAM,
        standardization=False,
        maxIter=_MAX_ITER,
        tol=_TOLERANCE,
    )
    return Pipeline(stages=[hasher, classifier]).fit(
        materialize(train_df.select(*feature_cols, "label", "weight"))
    )


def fit_risk(train_df: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
    """Fit a binary classifier that predicts the probability of a boolean ``label``.

    One example per class, with null features, is added as a prior. This keeps the risk defined even if the
    training set is small, single-class or empty.
    """
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("label"), F.lit(1).alias("weight")
    )
    encoded_df = train_df.withColumn("label", F.col("label").cast("bigint"))
    return fit_classifier(
        encoded_df.unionByName(prior_df, allowMissingColumns=True), feature_cols
    )


def with_risk(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``risk``, the positive-class probability predicted by a model from ``fit_risk``."""
    return model.transform(rows).select(
        *rows.columns, vector_to_array("probability")[1].alias("risk")
    )
