"""Segment subscribers by payment behaviour using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, count_if, lit, log, stddev_pop

from ledgerlog.functions import money
from ledgerlog.session import run_concurrently
from ledgerlog.workspace import checkpoint

_SHARES = ("credit_share", "failed_share", "overdrawn_share")


def behaviour_features(history: DataFrame) -> DataFrame:
    """Compute each user's transaction count and credit, failure and overdraft rates."""
    conditions = (F.col("type") == money.CREDIT, F.col("failed"), money.is_overdrawn())
    return history.groupBy("user_id").agg(
        count("*").alias("transactions"),
        *(
            (count_if(cond) / count("*")).alias(name)
            for name, cond in zip(_SHARES, conditions)
        ),
    )


def segment_subscribers(
    history: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a zero-based ``segment`` id to each user's ``behaviour_features``.

    Users are clustered on the log transaction count and the three rates, each standardised to zero
    mean and unit variance. K-means can converge to a poor local optimum, so it is run with
    ``num_runs`` seeds and the model with the lowest training cost is used.
    """
    users = checkpoint(behaviour_features(history))
    features = [log("transactions"), *map(F.col, _SHARES)]
    stats = users.agg(*(array(avg(col), stddev_pop(col)) for col in features)).first()
    if stats[0][0] is None:
        return users.withColumn("segment", lit(0))
    scaled = [
        (col - mean) / (stddev or 1.0) for col, (mean, stddev) in zip(features, stats)
    ]
    vectors = users.withColumn("features", array_to_vector(array(*scaled)))
    estimators = (
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=1e-2, predictionCol="segment"
        )
        for seed in range(num_runs)
    )
    models = run_concurrently(
        users.sparkSession, *(partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")


def segment_profiles(segmented_users: DataFrame) -> DataFrame:
    """Return the user count and mean feature values for each segment."""
    return segmented_users.groupBy("segment").agg(
        count("*").alias("users"),
        *(avg(name).alias(f"mean_{name}") for name in ("transactions", *_SHARES)),
    )
