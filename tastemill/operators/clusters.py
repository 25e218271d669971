"""Taste groups: k-means over the user vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import dot
from tastemill.operators.als import SEED
from tastemill.operators.joins import join_dimension
from tastemill.sources.scratch import materialize

# The fewest tasks that the users are dealt into, and the most users in one.
MIN_TASKS, TASK_USERS = 4, 250_000


def cluster_users(
    user_factors: DataFrame,
    rank: int,
    k: int = 10,
    max_iter: int = 30,
    seed: int = SEED,
) -> DataFrame:
    """(user_id, cluster_id, sq_distance), where a cluster is named after its smallest user.

    There are ``k`` clusters unless there are fewer distinct vectors, and equal vectors share one.
    """
    # K-means seeds itself by position, so the arrangement must depend on the rows alone and not on the cluster.
    n_users = user_factors.count()
    arranged = user_factors.repartition(
        max(MIN_TASKS, -(-n_users // TASK_USERS)), "user_id"
    )
    points = arranged.sortWithinPartitions("user_id").withColumn(
        "point", array_to_vector(F.col("features"))
    )
    if not n_users:
        labelled = points.withColumn("label", F.lit(0))
    else:
        estimator = KMeans(
            k=k, maxIter=max_iter, seed=seed, featuresCol="point", predictionCol="label"
        )
        labelled = estimator.fit(points).transform(points)
    labelled = materialize(labelled.select("user_id", "features", "label"))

    while True:
        mean = F.array(
            *(F.avg(F.col("features")[index]) for index in range(rank))
        ).cast("array<double>")
        clusters = materialize(
            labelled.groupBy("label").agg(
                F.min("user_id").alias("cluster_id"),
                mean.alias("mean"),
                (F.min("features") != F.max("features")).alias("is_mixed"),
            )
        )
        members = (
            join_dimension(labelled, clusters, "label")
            .withColumn(
                "offset",
                F.zip_with("features", "mean", lambda own, centre: own - centre),
            )
            .withColumn("sq_distance", dot("offset", "offset", rank))
        )
        is_mixed = dict(clusters.select("label", "is_mixed").collect())
        if len(is_mixed) == k or not any(is_mixed.values()):
            return members.select("user_id", "cluster_id", "sq_distance")
        # K-means can leave a cluster empty. It goes to the vector that fits its present cluster worst.
        misfit = (
            members.filter("is_mixed")
            .orderBy(F.desc("sq_distance"), "user_id")
            .first()["features"]
        )
        label = F.when(F.col("features") == F.lit(misfit), max(is_mixed) + 1).otherwise(
            F.col("label")
        )
        labelled = labelled.withColumn("label", label)
