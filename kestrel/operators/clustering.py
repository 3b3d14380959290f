"""Cold-start players: k-means over career features, and cluster-mean ratings.

Players with fewer than five matches have too little history for a rating of their
own.  They are grouped with ``pyspark.ml`` k-means (distributed Lloyd iterations,
k-means|| initialisation, fixed seed) on five unscaled career features, and each
gets the mean profile rating of its cluster.  Established players are untouched.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("goals", "foul", "owngoal", "passacc", "targetshots")
COLD_START_BELOW = 5
DEFAULT_K = 5
DEFAULT_MAX_ITER = 10
DEFAULT_SEED = 20201


def cold_start_features(profiles: DataFrame, below: int = COLD_START_BELOW) -> DataFrame:
    """(player_id, features) for profiles with fewer than ``below`` matches."""
    return profiles.filter(F.col("no_matches") < below).select(
        "player_id", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features")
    )


def cold_start_clusters(
    features: DataFrame, k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER, seed: int = DEFAULT_SEED
) -> DataFrame:
    """(player_id, cluster): k-means labels; fewer clusters when there are fewer distinct points."""
    vectors = features.select("player_id", array_to_vector("features").alias("v"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="v", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("player_id", F.col("cluster").cast("int").alias("cluster"))


def cluster_ratings(clusters: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per cluster: member count and mean profile rating."""
    return (
        clusters.join(profiles.select("player_id", "rating"), "player_id", "left")
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("players"), F.avg("rating").alias("mean_rating"))
    )


def impute_ratings(profiles: DataFrame, clusters: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every profile with its cluster (null if established) and its rating after imputation."""
    return (
        profiles.select("player_id", "no_matches", "rating")
        .join(clusters, "player_id", "left")
        .join(ratings.select("cluster", "mean_rating"), "cluster", "left")
        .select(
            "player_id",
            "no_matches",
            "cluster",
            F.when(F.col("cluster").isNotNull(), F.col("mean_rating")).otherwise(F.col("rating")).alias("rating"),
        )
    )


def imputed_profiles(profiles: DataFrame, imputed: DataFrame) -> DataFrame:
    """Full profiles with the imputed rating and cluster, ready to be written out."""
    return profiles.drop("rating").join(imputed.select("player_id", "cluster", "rating"), "player_id", "left")
