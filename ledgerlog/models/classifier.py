"""Train, save and evaluate a logistic regression model using a time-based train/test split."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, zeroifnull

from ledgerlog.sinks.reports import write_report
from ledgerlog.workspace import checkpoint

# Scores are rounded to hide floating-point noise from distributed sums.
SCORE_DECIMAL_PLACES = 5

_HASHED_FEATURES = 2**12


@dataclass(frozen=True)
class Classifier:
    """Predicts the boolean column ``label`` from numeric, text and boolean ``features``.

    Feature hashing avoids building a vocabulary, and null or unseen values contribute nothing.
    Output is written to the ``model`` and ``quality`` subdirectories of ``model_dir``.
    """

    features: Sequence[str]
    label: str
    model_dir: str

    def _vectors(self, df: DataFrame) -> DataFrame:
        return FeatureHasher(
            inputCols=list(self.features),
            outputCol="features",
            numFeatures=_HASHED_FEATURES,
        ).transform(df)

    def train(self, df: DataFrame) -> None:
        """Fit and save the model, overwriting any existing one."""
        # Add one featureless row per label as a prior, so the fit is defined on single-class data.
        prior = df.sparkSession.range(0, 2, 1, 1).select(
            (col("id") == 1).alias(self.label)
        )
        training = df.select(self.label, *self.features).unionByName(prior, True)
        regression = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4)
        labelled = self._vectors(training).withColumn(
            "label", col(self.label).cast("double")
        )
        regression.fit(labelled).write().overwrite().save(f"{self.model_dir}/model")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the saved model's predicted probability of the positive class."""
        model = LogisticRegressionModel.load(f"{self.model_dir}/model")
        score = F.round(vector_to_array("probability")[1], SCORE_DECIMAL_PLACES)
        return model.transform(self._vectors(df)).select(
            *df.columns, score.alias("score")
        )

    def train_and_test(self, df: DataFrame, is_training: Column) -> DataFrame:
        """Train on the ``is_training`` rows, score the test rows, and write the test metrics."""
        df = checkpoint(df)
        self.train(df.filter(is_training))
        scored = self.score(df.filter(~is_training))
        write_report(evaluate_classifier(scored, self.label), self.model_dir, "quality")
        return scored


def evaluate_classifier(scored: DataFrame, label: str) -> DataFrame:
    """Return one row with the class counts, the area under the ROC curve and the Brier score."""
    score = col("score")
    positives = col("positives")
    negatives = col("negatives")
    # The unpartitioned window has one row per distinct score, bounded by ``SCORE_DECIMAL_PLACES``.
    negatives_below = F.sum(negatives).over(Window.orderBy(score)) - negatives / 2
    squared_error = positives * (1 - score) ** 2 + negatives * score**2
    return (
        scored.groupBy(score)
        .agg(
            count_if(label).alias("positives"), count_if(~col(label)).alias("negatives")
        )
        .withColumn("outranked", negatives_below)
        .agg(
            zeroifnull(F.sum(positives)).alias("positives"),
            zeroifnull(F.sum(negatives)).alias("negatives"),
            try_divide(
                F.sum(positives * col("outranked")),
                F.sum(positives).cast("double") * F.sum(negatives),
            ).alias("area_under_roc"),
            try_divide(F.sum(squared_error), F.sum(positives + negatives)).alias(
                "brier_score"
            ),
        )
    )
