"""Plans that find similar items and similar users."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.functions.ratings import is_liked
from tastemill.model import vector_length
from tastemill.operators.approximate import find_similar_users
from tastemill.operators.clusters import cluster_users
from tastemill.operators.co_likes import (
    find_co_liked_items,
    extract_likes,
    recommend_by_neighbours,
)
from tastemill.operators.ratings import get_rated_pairs
from tastemill.operators.recommend import REPORT_LENGTH, recommend
from tastemill.operators.similarity import explain, find_nearest_items
from tastemill.plans import sql
from tastemill.sources.dataset import Dataset
from tastemill.sources.scratch import materialize

_DIRECTED = """
directed AS (
    SELECT item_id, title, features, sqrt(list_dot_product(features, features)) AS norm
    FROM item_factors JOIN movies USING (item_id) WHERE norm > 0
)"""

_CO_LIKED = f"""{sql.VALID_RATINGS_CTE},
likes AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS likers
    FROM (SELECT DISTINCT user_id, item_id FROM valid SEMI JOIN movies USING (item_id) WHERE rating >= 4)
),
pairs AS (
    SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS n_common, count(*) / sqrt(a.likers * b.likers) AS similarity
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.likers, b.likers HAVING count(*) >= 3
),
neighbours AS (
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbor_id)::INT
               AS neighbor_rank,
           neighbor_id, n_common, similarity
    FROM pairs QUALIFY neighbor_rank <= 20
)"""


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each catalog item's 20 nearest neighbours by cosine similarity of the item factors."""
    data = Dataset(spark, data_dir)
    item_factors = data.table("item_factors")
    return find_nearest_items(item_factors, data.catalog, vector_length(item_factors))


SIMILAR_ITEMS_SQL = f"""
WITH {_DIRECTED},
pairs AS (
    SELECT a.item_id, b.item_id AS neighbor_id,
           list_dot_product(a.features, b.features) / a.norm / b.norm AS similarity,
           row_number() OVER (PARTITION BY a.item_id ORDER BY round(similarity, 9) DESC, b.item_id) AS place
    FROM directed a JOIN directed b ON a.item_id <> b.item_id
)
SELECT pairs.item_id, place::INT AS neighbor_rank, neighbor_id, title AS neighbor_title, similarity
FROM pairs JOIN movies ON movies.item_id = neighbor_id WHERE place <= 20
"""


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each requested user's top 20 recommendations by pairing each with the most similar item they liked."""
    data = Dataset(spark, data_dir)
    history = materialize(
        get_rated_pairs(data.ratings, data.requested_users, is_liked().alias("liked"))
    )
    recs = recommend(
        data.model.for_users(data.requested_users),
        history,
        data.catalog,
        k=REPORT_LENGTH,
    )
    return explain(recs, data.model, history.filter("liked"), data.catalog)


EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.build_ranked_cte(sql.REQUESTED_USERS_SUBQUERY)}, {_DIRECTED},
shown AS (SELECT user_id, rec_rank, item_id FROM ranked WHERE rec_rank <= 20),
liked AS (SELECT DISTINCT user_id, item_id, features, norm FROM valid JOIN directed USING (item_id) WHERE rating >= 4),
reasons AS (
    SELECT user_id, rec_rank, liked.item_id AS because_item_id,
           list_dot_product(d.features, liked.features) / d.norm / liked.norm AS similarity
    FROM shown JOIN directed d USING (item_id) JOIN liked USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, rec_rank ORDER BY round(similarity, 9) DESC, liked.item_id) = 1
)
SELECT * FROM shown LEFT JOIN reasons USING (user_id, rec_rank)
"""


def co_liked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 'people who liked this also liked' lists from the co-occurrence of likes."""
    data = Dataset(spark, data_dir)
    return find_co_liked_items(extract_likes(data.ratings, data.catalog))


CO_LIKED_ITEMS_SQL = f"WITH {_CO_LIKED} SELECT * FROM neighbours"


def recommend_from_co_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the neighbours of each requested user's liked items, without using model factors."""
    data = Dataset(spark, data_dir)
    return recommend_by_neighbours(data.ratings, data.catalog, data.requested_users)


RECOMMEND_FROM_CO_LIKES_SQL = f"""
WITH {_CO_LIKED},
candidates AS (
    SELECT user_id, neighbor_id AS item_id, sum(similarity) AS score
    FROM likes JOIN neighbours USING (item_id) SEMI JOIN rec_requests USING (user_id)
    GROUP BY user_id, neighbor_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT AS rec_rank,
       item_id, score
FROM candidates ANTI JOIN valid USING (user_id, item_id)
QUALIFY rec_rank <= 20
"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours for each user, avoiding an all-pairs comparison."""
    user_factors = Dataset(spark, data_dir).table("user_factors")
    return find_similar_users(user_factors, vector_length(user_factors))


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored model's users into 10 clusters by their latent factors."""
    user_factors = Dataset(spark, data_dir).table("user_factors")
    return cluster_users(user_factors, vector_length(user_factors))
