"""Genre profiles, and recommendations filtered or grouped by genre.

A ``genres`` string is compared by exact match: 'Action|Comedy' does not match 'Action', and
null matches nothing. Only the operators documented as using individual genres split it into names.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tastemill.functions.genres import genre_names
from tastemill.functions.vectors import score_desc
from tastemill.model import FactorModel
from tastemill.operators.joins import (
    compute_grouping_task_count,
    repartition_with_salt,
    join_dimension,
)
from tastemill.operators.ratings import get_latest_ratings, get_rated_pairs
from tastemill.operators.recommend import REPORT_LENGTH, with_catalog_details, recommend
from tastemill.operators.search import SearchSpec, find_top_matches
from tastemill.operators.windows import top_k_per_group
from tastemill.sources.scratch import materialize


def build_genre_profile(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct (user_id, genres) of the catalog items each user rated, regardless of rating value."""
    return _get_rated_genres(ratings, catalog).distinct()


def recommend_with_genre_flag(
    model: FactorModel, ratings: DataFrame, catalog: DataFrame, users: DataFrame
) -> DataFrame:
    """Return recommendations for ``users`` with catalog details and ``in_user_genres``.

    The ratings are scanned once for both the recommendations and the genre profiles.
    """
    rated_pairs = materialize(get_rated_pairs(ratings, users))
    enriched_recs = with_catalog_details(
        recommend(model.for_users(users), rated_pairs, catalog), catalog
    )
    return flag_user_genres(enriched_recs, build_genre_profile(rated_pairs, catalog))


def flag_user_genres(enriched_recs: DataFrame, profile: DataFrame) -> DataFrame:
    """Add ``in_user_genres`` to recommendations enriched with catalog details."""
    flagged = enriched_recs.join(
        profile.withColumn("known", F.lit(True)), ["user_id", "genres"], "left"
    )
    return flagged.select(
        *enriched_recs.columns, F.isnotnull("known").alias("in_user_genres")
    )


def collect_labels_by_genre(enriched_recs: DataFrame) -> DataFrame:
    """Return the ``best_rank`` and the 'id title' ``labels`` in rank order, per user and genres string."""
    labels = _collect_in_rank_order(F.concat_ws(" ", "item_id", "title"))
    return _group_by_user_genres(enriched_recs).agg(
        F.min("rec_rank").alias("best_rank"), labels.alias("labels")
    )


def collect_titles_by_genre(enriched_recs: DataFrame) -> DataFrame:
    """Return the ``titles`` in rank order, per user and genres string."""
    return _group_by_user_genres(enriched_recs).agg(
        _collect_in_rank_order(F.col("title")).alias("titles")
    )


def recommend_in_genres(
    model: FactorModel,
    ratings: DataFrame,
    catalog: DataFrame,
    users: DataFrame,
    k: int = REPORT_LENGTH,
) -> DataFrame:
    """Return each user's top ``k`` unseen items in the genres they rated, filtering before ranking."""
    rated_pairs = materialize(get_rated_pairs(ratings, users))
    return find_top_matches(
        SearchSpec("user_id", "item_id", "rec_rank", k, model.rank),
        model.for_users(users).users,
        model.items.join(
            catalog.select("item_id", F.col("genres").alias("tag")).dropna(), "item_id"
        ),
        excluded=rated_pairs,
        allowed_tags=_get_rated_genres(rated_pairs, catalog).withColumnRenamed(
            "genres", "tag"
        ),
    )


def diversify(
    enriched_recs: DataFrame, k: int = REPORT_LENGTH, per_genre: int = 2
) -> DataFrame:
    """Rerank each user's recommendations round-robin by genres string and keep the top ``k``.

    In each round, every genres string, including null, contributes its next best ``per_genre`` items.
    Items are dropped only by the top-k limit. ``model_place`` is the original rank.
    """
    rank_in_genre = F.row_number().over(
        Window.partitionBy("user_id", "genres").orderBy("model_place")
    )
    with_rounds = (
        enriched_recs.withColumnRenamed("rec_rank", "model_place")
        .repartition("user_id")
        .withColumn("turn", F.ceil(rank_in_genre / per_genre))
    )
    reranked = top_k_per_group(
        with_rounds, "user_id", ["turn", "model_place"], k, "rec_rank"
    )
    return reranked.select(*enriched_recs.columns, "model_place")


def compute_genre_affinity(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each user's rating count, share and mean per individual genre, along with their overall mean."""
    item_genres = catalog.select("item_id", genre_names().alias("names"))
    # Also count every rating under a null genre to compute the user's totals in the same pass.
    with_overall = F.array_append(
        F.coalesce("names", F.array()), F.lit(None).cast("string")
    )
    # Repartition by user first, or partial aggregation would hold nearly every (user, genre) group in each task.
    n_tasks = compute_grouping_task_count(ratings)
    by_user = repartition_with_salt(
        ratings.select("user_id", "item_id", "rating"),
        "user_id",
        n_tasks,
        F.spark_partition_id(),
    )
    genre_stats = (
        join_dimension(by_user, item_genres, "item_id", "left", profile=ratings)
        .select("user_id", "share", "rating", F.explode(with_overall).alias("genre"))
        .groupBy("user_id", "share", "genre")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("rating").alias("n_values"),
            F.sum("rating").alias("total"),
        )
        .repartition(n_tasks, "user_id")
        .groupBy("user_id", "genre")
        .agg(
            F.sum("n_rows").alias("n_ratings"),
            F.try_divide(F.sum("total"), F.sum("n_values")).alias("mean_rating"),
        )
    )
    overall_first = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("genre"))
    return genre_stats.select(
        "*",
        F.first("mean_rating").over(overall_first).alias("user_mean"),
        (F.col("n_ratings") / F.first("n_ratings").over(overall_first)).alias(
            "rating_share"
        ),
    ).filter(F.isnotnull("genre"))


def rank_items_by_genre(
    ratings: DataFrame,
    catalog: DataFrame,
    k: int = REPORT_LENGTH,
    prior_votes: int = 20,
) -> DataFrame:
    """Return the top ``k`` items per individual genre by damped mean, using each user's latest rating.

    Every item gets ``prior_votes`` extra votes at the global mean (a Bayesian average), so that
    a few high ratings are not enough to rank it first.
    """
    votes = get_latest_ratings(ratings).groupBy("item_id")
    totals = materialize(
        votes.agg(F.count("*").alias("n_votes"), F.sum("rating").alias("total"))
    )
    global_mean = totals.agg(F.sum("total") / F.sum("n_votes")).scalar()
    damped_mean = (F.col("total") + prior_votes * global_mean) / (
        F.col("n_votes") + prior_votes
    )
    rated_items = totals.withColumn("damped_mean", damped_mean).join(catalog, "item_id")
    item_genres = rated_items.withColumn("genre", F.explode(genre_names()))
    top_items = top_k_per_group(
        item_genres, "genre", [score_desc("damped_mean"), "item_id"], k, "chart_rank"
    )
    return top_items.select(
        "genre", "chart_rank", "item_id", "title", "n_votes", "damped_mean"
    )


def _get_rated_genres(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    return join_dimension(
        ratings, catalog.select("item_id", "genres").dropna(), "item_id"
    ).select("user_id", "genres")


def _group_by_user_genres(enriched_recs: DataFrame) -> GroupedData:
    return enriched_recs.filter(F.isnotnull("genres")).groupBy("user_id", "genres")


def _collect_in_rank_order(value: Column) -> Column:
    """Collect ``value`` in rank order. The array size is bounded by the length of one user's recommendation list."""
    return F.sort_array(
        F.collect_list(F.struct("rec_rank", value.alias("value")))
    ).getField("value")
