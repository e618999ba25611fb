"""Cluster creators by audience size, engagement rate and click-through rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    isnotnull,
    lit,
    log,
    stddev_pop,
    when,
)

from sponsorlens.functions.arithmetic import unrounded_mean
from sponsorlens.sources.scratch import materialize

FEATURES = ("log_followers", "mean_engagement", "mean_ctr")

MAX_PASSES = 500

# Clustering stops once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def creator_segments(kpi: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return the features and k-means `segment` of each creator with metrics, clustering on z-scores."""
    creators = materialize(
        kpi.filter(
            (col("follower_count") > 0)
            & isnotnull("engagement_rate")
            & isnotnull("ctr")
        )
        .groupBy("creator_id")
        .agg(
            log(F.max("follower_count")).alias("log_followers"),
            unrounded_mean("engagement_rate").alias("mean_engagement"),
            unrounded_mean("ctr").alias("mean_ctr"),
        )
    )
    feature_stats = creators.agg(
        *[
            when(F.min(name) < F.max(name), array(avg(name), stddev_pop(name)))
            for name in FEATURES
        ]
    ).first()
    scaled_features = [
        (col(name) - stats[0]) / stats[1]
        for name, stats in zip(FEATURES, feature_stats)
        if stats
    ]
    if not scaled_features:
        return creators.withColumn("segment", lit(0))
    features_df = creators.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=MAX_PASSES,
        tol=CONVERGENCE_TOLERANCE,
        predictionCol="segment",
    )
    model = k_means.fit(features_df)
    if model.summary.numIter >= MAX_PASSES:
        raise ArithmeticError(f"The segments had not settled after {MAX_PASSES} passes")
    return model.transform(features_df).drop("features")


def segment_centres(segmented_creators: DataFrame) -> DataFrame:
    """Return the creator count and mean feature values of each segment."""
    return segmented_creators.groupBy("segment").agg(
        count("*").alias("creators"), *[avg(name).alias(name) for name in FEATURES]
    )
