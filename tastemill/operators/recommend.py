"""Ranked recommendations from a factor model.

Recommendations are catalog items that the user has not rated, ordered by score descending and then
item id ascending. Scores are not clipped to the rating scale, and unknown users get no recommendations.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill import settings
from tastemill.model import FactorModel
from tastemill.operators.frames import repartition_small_input
from tastemill.operators.joins import (
    is_small,
    join_dimension,
    with_size_stats,
    filter_by_keys,
)
from tastemill.operators.ratings import get_rated_pairs, with_rater_counts
from tastemill.operators.search import (
    SearchSpec,
    explode_to_all_groups,
    hash_to_group,
    find_top_matches,
)
from tastemill.operators.windows import top_k_per_group
from tastemill.sources.scratch import materialize

# Number of recommendations kept per user, and number shown in reports.
LIST_LENGTH = 50
REPORT_LENGTH = 20


def recommend(
    model: FactorModel,
    ratings: DataFrame,
    catalog: DataFrame,
    users: DataFrame | None = None,
    k: int = LIST_LENGTH,
    rounded_ties: bool = False,
) -> DataFrame:
    """Return (user_id, rec_rank, item_id, score) for ``users``, defaulting to all users in the model.

    Set ``rounded_ties`` for freshly computed vectors, which carry floating-point noise.
    """
    if users is not None:
        model = model.for_users(users)
        ratings = get_rated_pairs(ratings, users)
    spec = SearchSpec("user_id", "item_id", "rec_rank", k, model.rank, rounded_ties)
    return find_top_matches(
        spec, model.users, filter_to_catalog(model.items, catalog), excluded=ratings
    )


def filter_to_catalog(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter a DataFrame with one row per item to the items in the catalog."""
    return items.join(catalog.select("item_id"), "item_id", "left_semi")


def with_catalog_details(recommendations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the title and genres from the catalog to each recommendation."""
    item_details = catalog.select("item_id", "title", "genres")
    # Materialize when the catalog is large so that hot key detection does not rerun the search.
    enriched = join_dimension(
        recommendations if is_small(item_details) else materialize(recommendations),
        item_details,
        "item_id",
    )
    return enriched.select("user_id", "rec_rank", "item_id", "title", "genres", "score")


def rank_pairs(model: FactorModel, pairs: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each user's top ``k`` candidates from ``pairs``, without excluding rated or non-catalog items."""
    scored = model.score(pairs.select("user_id", "item_id").distinct())
    top_k = top_k_per_group(
        scored, "user_id", [F.desc("score"), "item_id"], k, "rec_rank"
    )
    return top_k.select("user_id", "rec_rank", "item_id", "score")


def recommend_users_for_items(
    model: FactorModel, ratings: DataFrame, catalog: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return (item_id, user_rank, user_id, score) for each catalog item's top ``k`` users who have not rated it."""
    spec = SearchSpec(
        "item_id", "user_id", "user_rank", k, model.rank, few_queries=True
    )
    return find_top_matches(
        spec, filter_to_catalog(model.items, catalog), model.users, excluded=ratings
    )


def build_popularity_model(
    ratings: DataFrame, catalog: DataFrame, users: DataFrame
) -> FactorModel:
    """Build a rank-1 model for ``users`` that scores each catalog item by its number of distinct raters."""
    rater_counts = with_rater_counts(catalog.select("item_id"), ratings)
    return FactorModel(
        users.select("user_id", F.array(F.lit(1.0)).alias("features")),
        materialize(
            rater_counts.select(
                "item_id", F.array(F.col("n_raters").cast("double")).alias("features")
            )
        ),
        rank=1,
    )


def recommend_with_popularity_fallback(
    model: FactorModel,
    ratings: DataFrame,
    catalog: DataFrame,
    users: DataFrame,
    k: int = REPORT_LENGTH,
) -> DataFrame:
    """Recommend from the model for known users and by popularity for cold-start users, labelled by ``source``."""
    cold_start_users = (
        users.select("user_id")
        .dropna()
        .distinct()
        .join(model.users, "user_id", "left_anti")
    )
    models = {
        "model": model.for_users(users),
        "popular": build_popularity_model(ratings, catalog, cold_start_users),
    }
    rated_pairs = materialize(get_rated_pairs(ratings, users))
    personalized_recs, popular_recs = (
        recommend(source_model, rated_pairs, catalog, k=k).withColumn(
            "source", F.lit(source)
        )
        for source, source_model in models.items()
    )
    return personalized_recs.unionByName(popular_recs).select(
        "user_id", "rec_rank", "item_id", "source", "score"
    )


def get_unseen_items(
    users: DataFrame, catalog: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return (user_id, item_id) for every catalog item that each of ``users`` has not rated.

    The result is nearly the cross product of users and catalog, so it is never joined or shuffled. Each
    catalog shard is collected into one array, and the user's rated items are removed just before exploding it.
    """
    shard_size = settings.SEARCH_BLOCK_ROWS.get(users.sparkSession)
    n_shards = max(1, math.ceil(catalog.count() / shard_size))
    shard = hash_to_group(n_shards, "item_id").alias("shard")
    catalog_shards = catalog.groupBy(shard).agg(F.collect_set("item_id").alias("items"))
    rated_pairs = filter_by_keys(
        with_size_stats(get_rated_pairs(ratings, users)), catalog, "item_id"
    )
    rated_by_shard = rated_pairs.groupBy("user_id", shard).agg(
        F.collect_set("item_id").alias("seen")
    )
    user_shards = (
        users.select("user_id")
        .dropna()
        .distinct()
        .withColumn("shard", explode_to_all_groups(n_shards))
    )
    with_rated = repartition_small_input(
        user_shards.join(rated_by_shard, ["user_id", "shard"], "left"),
        "user_id",
        "shard",
    )
    candidates = join_dimension(
        with_rated,
        with_size_stats(catalog_shards),
        "shard",
        fan_out=shard_size,
        profile=user_shards,
    )
    return candidates.select(
        "user_id",
        F.explode(F.array_except("items", F.coalesce("seen", F.array()))).alias(
            "item_id"
        ),
    )
