"""Train and save a logistic regression model, and load it for scoring."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logspike.workspace import cached


def train(examples: DataFrame, features: Sequence[str], label: str, path: str) -> None:
    """Fit and save a model for the boolean ``label``. With no examples, it always scores 0.5.

    With few features, iteratively reweighted least squares (IRLS) needs far fewer passes over the
    data than gradient methods do.
    """
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, tol=1e-4, predictionCol="score"
    )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        regression,
    ]
    with cached(
        examples.select(*features, col(label).cast("double").alias("label"))
    ) as training:
        if training.count() == 0:
            stages = [SQLTransformer(statement="SELECT *, 0.5D AS score FROM __THIS__")]
        Pipeline(stages=stages).fit(training).save(path)


def score(examples: DataFrame, path: str) -> DataFrame:
    """Add ``score``, the probability of the label according to the model at ``path``."""
    return PipelineModel.load(path).transform(examples)
