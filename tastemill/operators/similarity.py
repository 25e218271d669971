"""User-user and item-item cosine similarity over a model's factor vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import TIE_DECIMALS, dot, length
from tastemill.model import FactorModel
from tastemill.operators.joins import join_dimension
from tastemill.operators.recommend import REPORT_LENGTH, filter_to_catalog
from tastemill.operators.search import SearchSpec, find_top_matches
from tastemill.sources.scratch import materialize


def normalize_factors(factors: DataFrame, id_column: str) -> DataFrame:
    """L2-normalize the vectors so that dot products are cosine similarities. Zero vectors are dropped."""
    with_norm = factors.withColumn("_length", length("features")).filter("_length > 0")
    return with_norm.select(
        id_column,
        F.transform("features", lambda element: element / F.col("_length")).alias(
            "features"
        ),
    )


def find_nearest_neighbors(
    queries: DataFrame,
    targets: DataFrame,
    id_column: str,
    rank: int,
    k: int,
    few_queries: bool = False,
) -> DataFrame:
    """Return (``id_column``, neighbor_rank, neighbor_id, similarity) for unit vectors, excluding self-matches."""
    matches = find_top_matches(
        SearchSpec(
            id_column,
            "neighbor_id",
            "neighbor_rank",
            k,
            rank,
            rounded_ties=True,
            few_queries=few_queries,
        ),
        queries,
        targets.withColumnRenamed(id_column, "neighbor_id"),
        excluded=queries.select(id_column, F.col(id_column).alias("neighbor_id")),
    )
    return matches.withColumnRenamed("score", "similarity")


def find_nearest_items(
    item_factors: DataFrame, catalog: DataFrame, rank: int, k: int = REPORT_LENGTH
) -> DataFrame:
    """Return each catalog item's ``k`` most similar catalog items with their titles, for 'more like this'."""
    item_vectors = normalize_factors(
        filter_to_catalog(item_factors, catalog), "item_id"
    )
    titles = catalog.select(
        F.col("item_id").alias("neighbor_id"), F.col("title").alias("neighbor_title")
    )
    with_titles = join_dimension(
        find_nearest_neighbors(item_vectors, item_vectors, "item_id", rank, k),
        titles,
        "neighbor_id",
    )
    return with_titles.select(
        "item_id", "neighbor_rank", "neighbor_id", "neighbor_title", "similarity"
    )


def explain(
    recommendations: DataFrame, model: FactorModel, likes: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add the user's most similar liked item to each recommendation, or nulls if there is none.

    ``likes`` holds distinct (user_id, item_id) pairs. Each is joined only to that user's recommendations,
    so the cost is linear in the number of likes.
    """
    item_vectors = normalize_factors(filter_to_catalog(model.items, catalog), "item_id")
    recommended_items = materialize(
        join_dimension(
            recommendations.select("user_id", "rec_rank", "item_id"),
            item_vectors,
            "item_id",
            "left",
        )
    )
    liked_items = join_dimension(
        likes.select("user_id", "item_id"), item_vectors, "item_id"
    ).toDF("because_item_id", "user_id", "liked")
    sort_key = -F.rint(F.col("similarity") * 10.0**TIE_DECIMALS)
    explanations = (
        join_dimension(
            liked_items,
            recommended_items.dropna(subset="features"),
            "user_id",
            fan_out=REPORT_LENGTH,
        )
        .withColumn("similarity", dot("features", "liked", model.rank))
        .groupBy("user_id", "rec_rank")
        .agg(F.min(F.struct(sort_key, "because_item_id", "similarity")).alias("best"))
    )
    explained = recommended_items.join(explanations, ["user_id", "rec_rank"], "left")
    return explained.select(
        "user_id", "rec_rank", "item_id", "best.because_item_id", "best.similarity"
    )
