"""Plans that build user genre profiles and filter or group recommendations by genre."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import genres
from tastemill.operators.recommend import (
    LIST_LENGTH,
    REPORT_LENGTH,
    with_catalog_details,
    recommend,
)
from tastemill.plans import sql
from tastemill.sources.dataset import Dataset

_PROFILE = "profile AS (SELECT DISTINCT user_id, genres FROM valid JOIN movies USING (item_id) WHERE genres NOTNULL)"
_DESCRIBED = f"""{sql.VALID_RATINGS_CTE}, {_PROFILE}, {sql.build_ranked_cte(sql.REQUESTED_USERS_SUBQUERY)},
described AS (SELECT user_id, rec_rank, item_id, title, genres, score FROM ranked JOIN movies USING (item_id))"""


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ``genres`` values that each user has rated, for use in genre filtering."""
    data = Dataset(spark, data_dir)
    return genres.build_genre_profile(data.ratings, data.catalog)


USER_GENRE_PROFILE_SQL = (
    f"WITH {sql.VALID_RATINGS_CTE}, {_PROFILE} SELECT * FROM profile"
)


def recommendations_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each requested user's top 20 recommendations by ``genres`` value."""
    return genres.collect_labels_by_genre(
        _recommend_with_details(Dataset(spark, data_dir), REPORT_LENGTH)
    )


RECOMMENDATIONS_BY_GENRE_SQL = f"""
WITH {_DESCRIBED}
SELECT user_id, genres, min(rec_rank) AS best_rank, list(item_id || ' ' || title ORDER BY rec_rank) AS labels
FROM described WHERE rec_rank <= 20 AND genres NOTNULL GROUP BY ALL
"""


def recommendations_in_user_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each requested user's top 50 recommendations to genres that the user has rated."""
    data = Dataset(spark, data_dir)
    recs = genres.recommend_with_genre_flag(
        data.model, data.ratings, data.catalog, data.requested_users
    )
    return recs.filter("in_user_genres").drop("in_user_genres")


RECOMMENDATIONS_IN_USER_GENRES_SQL = f"""
WITH {_DESCRIBED}
SELECT * FROM described SEMI JOIN profile USING (user_id, genres) WHERE rec_rank <= 50
"""


def user_genre_title_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested user, list the recommended titles under each genre that the user has rated."""
    return genres.collect_titles_by_genre(
        recommendations_in_user_genres(spark, data_dir)
    )


USER_GENRE_TITLE_LISTS_SQL = f"""
SELECT user_id, genres, list(title ORDER BY rec_rank) AS titles
FROM ({RECOMMENDATIONS_IN_USER_GENRES_SQL}) GROUP BY ALL
"""


def recommend_within_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 unseen items to each requested user, restricting candidates to the user's genres."""
    data = Dataset(spark, data_dir)
    recs = genres.recommend_in_genres(
        data.model, data.ratings, data.catalog, data.requested_users
    )
    return with_catalog_details(recs, data.catalog)


RECOMMEND_WITHIN_GENRES_SQL = f"""
WITH {_DESCRIBED}
SELECT user_id, place AS rec_rank, item_id, title, genres, score
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rec_rank)::INT AS place
    FROM described SEMI JOIN profile USING (user_id, genres)
)
WHERE place <= 20
"""


def diverse_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 of each requested user's top 50 recommendations round-robin by genre, two items at a time."""
    return genres.diversify(
        _recommend_with_details(Dataset(spark, data_dir), LIST_LENGTH)
    )


DIVERSE_RECOMMENDATIONS_SQL = f"""
WITH {_DESCRIBED},
turns AS (
    SELECT * EXCLUDE (rec_rank), rec_rank AS model_place,
           ceil(row_number() OVER (PARTITION BY user_id, genres ORDER BY rec_rank) / 2) AS turn
    FROM described WHERE rec_rank <= 50
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY turn, model_place)::INT AS rec_rank,
       item_id, title, genres, score, model_place
FROM turns QUALIFY rec_rank <= 20
"""


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, mean rating and share of ratings per individual genre."""
    data = Dataset(spark, data_dir)
    return genres.compute_genre_affinity(data.ratings, data.catalog)


USER_GENRE_AFFINITY_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.GENRE_NAMES_CTE},
overall AS (SELECT user_id, count(*) AS n, avg(rating) AS user_mean FROM valid GROUP BY ALL)
SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS mean_rating, user_mean, count(*) / n AS rating_share
FROM valid JOIN genre_names USING (item_id) JOIN overall USING (user_id)
GROUP BY user_id, genre, user_mean, n
"""


def top_rated_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 items per individual genre by damped mean, using each user's latest rating per item."""
    data = Dataset(spark, data_dir)
    return genres.rank_items_by_genre(data.ratings, data.catalog)


TOP_RATED_BY_GENRE_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.GENRE_NAMES_CTE},
votes AS (FROM valid QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1),
damped AS (
    SELECT item_id, count(*) AS n_votes,
           (sum(rating) + 20 * (SELECT avg(rating) FROM votes)) / (count(*) + 20) AS damped_mean
    FROM votes GROUP BY item_id
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(damped_mean, 9) DESC, item_id)::INT AS chart_rank,
       item_id, title, n_votes, damped_mean
FROM damped JOIN movies USING (item_id) JOIN genre_names USING (item_id)
QUALIFY chart_rank <= 20
"""


def _recommend_with_details(data: Dataset, k: int) -> DataFrame:
    return with_catalog_details(
        recommend(data.model, data.ratings, data.catalog, data.requested_users, k),
        data.catalog,
    )
