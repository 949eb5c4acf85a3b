"""Logistic regression over numeric and hashed categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, least, lit

from clickgauge.workspace import materialize, staging_dir

_HASH_BUCKETS = 1024
_MIN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class Classifier:
    """A binary classifier defined by a boolean label, feature columns and hyperparameters."""

    label: str
    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    regularisation: float = 0.001
    iterations: int = 20

    def fit(self, examples: DataFrame) -> LogisticRegressionModel:
        """Fit the model, collapsing duplicates into weighted rows processed once per iteration.

        One neutral pseudo-example per class is added, as in Laplace smoothing, so that fitting
        succeeds even when the input is empty or contains only one class.
        """
        pseudo_examples = examples.sparkSession.range(0, 2, numPartitions=1).select(
            (col("id") == 1).alias(self.label),
            *(lit(0.0).alias(name) for name in self.numeric),
        )
        training_df = examples.select(
            self.label, *self.numeric, *self.categorical
        ).unionByName(pseudo_examples, allowMissingColumns=True)
        weighted_df = training_df.groupBy(*training_df.columns).agg(
            count("*").alias("weight"), col(self.label).cast("double").alias("label")
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=self.regularisation,
            maxIter=self.iterations,
            tol=1e-4,
        )
        model = estimator.fit(self._with_features(materialize(weighted_df)))
        return _without_summary(examples.sparkSession, model)

    def score(
        self, model: LogisticRegressionModel, examples: DataFrame, output_col: str
    ) -> DataFrame:
        """Add the predicted probability as ``output_col``, clipped to the open interval (0, 1)."""
        probability = vector_to_array(col("probability"))[1]
        clipped = least(
            greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
        )
        scored_df = model.transform(self._with_features(examples))
        return scored_df.select(*examples.columns, clipped.alias(output_col))

    def _with_features(self, examples: DataFrame) -> DataFrame:
        """Assemble the ``features`` vector.

        Feature hashing needs no vocabulary, so unseen and malformed categories add no overhead.
        """
        input_cols = list(self.numeric)
        if self.categorical:
            hasher = FeatureHasher(
                inputCols=list(self.categorical),
                outputCol="hashed",
                numFeatures=_HASH_BUCKETS,
            )
            examples = hasher.transform(examples)
            input_cols.append("hashed")
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(
            examples
        )


def _without_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Drop the model's training summary by saving and reloading the model.

    The summary references the SparkSession. Scoring would serialize it to the executors, which
    fails once the session has observed any metric.
    """
    with staging_dir(spark) as tmp_dir:
        model.save(f"{tmp_dir}/model")
        return LogisticRegressionModel.load(f"{tmp_dir}/model")
