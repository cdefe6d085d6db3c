"""Logistic regression for large datasets with low-cardinality features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.storage.scratch import materialize

NUM_HASH_FEATURES = 2**13
REG_PARAM = 1e-4
TOLERANCE = 1e-4


@dataclass(frozen=True)
class ProbabilityModel:
    """Binary classifier. Predicts ``base_rate`` if ``pipeline`` is None, as with single-class data."""

    pipeline: PipelineModel | None
    base_rate: float

    def score(self, features_df: DataFrame, output_col: str) -> DataFrame:
        """Return ``features_df`` with the positive-class probability added as ``output_col``."""
        if self.pipeline is None:
            return features_df.withColumn(output_col, lit(self.base_rate))
        probability = vector_to_array(col("probability"))[1]
        return self.pipeline.transform(features_df).select(
            *features_df.columns, probability.alias(output_col)
        )


def fit_probability_model(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> ProbabilityModel:
    """Fit a logistic regression on the boolean ``label_col``.

    String features are categorical; null and unseen values contribute nothing. Duplicate examples
    are first aggregated into weighted rows. The fit is unchanged, but the input is scanned once and
    the solver iterates over a table that barely grows with the input size.
    """
    label = col(label_col).cast("double").alias("label")
    aggregated_df = train_df.groupBy(*feature_cols, label).agg(
        count("*").alias("weight")
    )
    weighted_df = materialize(aggregated_df, "examples")
    class_counts = dict(weighted_df.groupBy("label").agg(F.sum("weight")).collect())
    base_rate = (class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2)
    if len(class_counts) < 2:
        return ProbabilityModel(None, base_rate)
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        ),
        LogisticRegression(weightCol="weight", regParam=REG_PARAM, tol=TOLERANCE),
    ]
    return ProbabilityModel(Pipeline(stages=stages).fit(weighted_df), base_rate)
