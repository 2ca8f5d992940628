"""Segment accounts by usage with k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.concurrency import map_concurrently
from ledgermart.functions.measures import ratio
from ledgermart.sources.scratch import checkpoint
from ledgermart.staging.ledger import has_counterparty, is_credit

_ACCOUNTS_PER_TASK = 20_000


def usage_profiles(postings: DataFrame) -> DataFrame:
    """Compute each account's posting count, mean absolute amount, and credit/transfer shares."""
    count = F.count("*")
    return postings.groupBy("account_id").agg(
        count.alias("transactions"),
        ratio(F.sum(F.abs("amount")), count).alias("mean_amount"),
        ratio(F.count_if(is_credit()), count).alias("credit_share"),
        ratio(F.count_if(has_counterparty()), count).alias("transfer_share"),
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 5, restarts: int = 3
) -> DataFrame:
    """Add a ``segment`` column from the best of several k-means fits on standardised profiles."""
    profiles = checkpoint(profiles)
    features = [
        F.log1p("transactions"),
        F.log1p("mean_amount"),
        F.col("credit_share"),
        F.col("transfer_share"),
    ]
    # Round to remove floating-point differences caused by summation order.
    moments = [
        F.array(F.round(F.avg(col), 9), F.round(F.stddev_pop(col), 9))
        for col in features
    ]
    num_accounts, *feature_stats = profiles.agg(F.count("*"), *moments).first()
    if not any(stddev for _, stddev in feature_stats):
        return profiles.withColumn("segment", F.lit(0))

    scaled_features = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(features, feature_stats)
    ]
    # K-means samples initial centroids per partition, so partitioning and row order must depend
    # only on the data.
    training_data = checkpoint(
        profiles.withColumn("features", array_to_vector(F.array(*scaled_features)))
        .repartition(1 + num_accounts // _ACCOUNTS_PER_TASK, "account_id")
        .sortWithinPartitions("account_id")
    )

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
        )
        return kmeans.fit(training_data)

    models = map_concurrently(profiles.sparkSession, fit, range(restarts)).values()
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_accounts, 6)
    )
    return best_model.transform(training_data).drop("features")
