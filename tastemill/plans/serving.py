"""Plans for scoring user-item pairs and generating movie recommendations."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tastemill.functions.ratings import in_split
from tastemill.jobs import serving
from tastemill.jobs.closing_report import read_closing_report, write_closing_report
from tastemill.jobs.full_run import run_recommender
from tastemill.operators.approximate import recommend_from_shortlists
from tastemill.operators.content import vectors_from_genres
from tastemill.operators.fold_in import fold_in_users
from tastemill.operators.ratings import filter_rating_events
from tastemill.operators.recommend import (
    REPORT_LENGTH,
    recommend_users_for_items,
    rank_pairs,
    recommend,
    recommend_with_popularity_fallback,
    get_unseen_items,
)
from tastemill.operators.reranking import Blend
from tastemill.plans import sql
from tastemill.sources.archive import restore_catalog_file, restore_rating_files
from tastemill.sources.dataset import Dataset
from tastemill.sources.models import save_model
from tastemill.sources.scratch import materialize, new_scratch_path
from tastemill.sources.table import Table


def recommender_full_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse both text inputs, tune, save and reload the model, and recommend 50 movies per requested user."""
    dataset = Dataset(spark, data_dir)
    return run_recommender(
        spark,
        restore_rating_files(dataset.table("rating_lines")),
        restore_catalog_file(dataset.table("movie_lines")),
        dataset.requested_users,
        output or new_scratch_path(spark, "full-run"),
    ).recommendations


def serve_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each requested user's top 20 unseen movies from the saved model, without retraining."""
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark, "serve")
    save_model(dataset.model, f"{output}/model")
    return serving.write_report(
        f"{output}/model",
        dataset.requested_users,
        dataset.ratings,
        dataset.catalog,
        f"{output}/report",
    )


SERVE_SAVED_MODEL_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.build_ranked_cte(sql.REQUESTED_USERS_SUBQUERY)}
SELECT user_id, rec_rank, item_id, title, genres, score FROM ranked JOIN movies USING (item_id) WHERE rec_rank <= 20
"""


def export_closing_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each requested user's full closing report as plain text and return the exported lines."""
    dataset = Dataset(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    output = output or new_scratch_path(spark, "report")
    save_model(dataset.model, model_path)
    write_closing_report(
        model_path, dataset.requested_users, dataset.ratings, dataset.catalog, output
    )
    return read_closing_report(spark, output)


EXPORT_CLOSING_REPORT_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.build_ranked_cte(sql.REQUESTED_USERS_SUBQUERY)},
listed AS (
    SELECT user_id, rec_rank, title, genres,
           concat(item_id, ' ', title, '::', genres, ' Rating:', round(score, 4)::DECIMAL(18, 4)) AS entry
    FROM ranked JOIN movies USING (item_id) WHERE rec_rank <= 50
),
own AS (
    SELECT *, min(rec_rank) OVER (PARTITION BY user_id, genres) AS group_rank
    FROM listed SEMI JOIN (FROM valid JOIN movies USING (item_id)) USING (user_id, genres)
),
lines AS (
    SELECT user_id, 'top' AS section, 0 AS major, rec_rank AS minor, entry AS line FROM listed WHERE rec_rank <= 20
    UNION ALL SELECT user_id, 'own_genres', 0, rec_rank, entry FROM own
    UNION ALL SELECT DISTINCT user_id, 'by_genre', group_rank, 0, 'Genre recommended :' || genres FROM own
    UNION ALL SELECT user_id, 'by_genre', group_rank, rec_rank, title FROM own
)
SELECT user_id, section, row_number() OVER (PARTITION BY user_id, section ORDER BY major, minor)::INT AS line_no,
       translate(line, chr(13) || chr(10), '  ') AS line
FROM lines
"""


def rerank_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select 20 of each requested user's top 50 movies using a learned blend of model score and current mean ratings.

    The fitted intercept and weights are written to the table at ``output``.
    """
    dataset = Dataset(spark, data_dir)
    blend = Blend.fit(
        dataset.model,
        *(dataset.ratings.filter(in_split(split)) for split in ("train", "validation")),
    )
    Table(spark, output or new_scratch_path(spark, "blend")).replace(blend.report())
    return blend.rerank(
        recommend(
            dataset.model, dataset.ratings, dataset.catalog, dataset.requested_users
        )
    )


def recommend_all_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Atomically publish every user's top 50 unseen movies to a serving table."""
    dataset = Dataset(spark, data_dir)
    return serving.publish_lists(
        dataset.model,
        dataset.ratings,
        dataset.catalog,
        output or new_scratch_path(spark, "lists"),
    ).read()


RECOMMEND_ALL_USERS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.build_ranked_cte()}
SELECT user_id, rec_rank, item_id, score FROM ranked WHERE rec_rank <= 50
"""


def refresh_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish recommendations, recompute those made stale by live ratings, and return the rank changes."""
    dataset = Dataset(spark, data_dir)
    serving_table = serving.publish_lists(
        dataset.model,
        dataset.ratings,
        dataset.catalog,
        output or new_scratch_path(spark, "lists"),
    )
    return serving.refresh_lists(
        serving_table,
        dataset.model,
        dataset.ratings,
        dataset.catalog,
        filter_rating_events(dataset.table("rating_feed")),
    )


REFRESH_RECOMMENDATIONS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.LIVE_RATINGS_CTE},
seen AS (SELECT user_id, item_id FROM valid UNION SELECT user_id, item_id FROM live),
{sql.build_ranked_cte(name="old_lists")}, {sql.build_ranked_cte(seen="seen", name="new_lists")}
SELECT user_id, item_id, o.rec_rank AS old_rank, n.rec_rank AS new_rank, coalesce(o.score, n.score) AS score
FROM (FROM old_lists WHERE rec_rank <= 50) o FULL JOIN (FROM new_lists WHERE rec_rank <= 50) n USING (user_id, item_id)
WHERE o.rec_rank IS DISTINCT FROM n.rec_rank
"""


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog movies each requested user has not rated, as candidates for scoring."""
    dataset = Dataset(spark, data_dir)
    return get_unseen_items(dataset.requested_users, dataset.catalog, dataset.ratings)


UNSEEN_CANDIDATES_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}
SELECT user_id, item_id FROM rec_requests, movies WHERE user_id IS NOT NULL
EXCEPT SELECT user_id, item_id FROM valid
"""


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every input pair whose user and item both have a factor vector."""
    dataset = Dataset(spark, data_dir)
    return dataset.model.score(dataset.table("score_pairs"))


PREDICT_PAIRS_SQL = """
SELECT user_id, item_id, list_dot_product(u.features, i.features) AS score
FROM score_pairs JOIN user_factors u USING (user_id) JOIN item_factors i USING (item_id)
"""


def top_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's input candidates by predicted rating and keep the top 50."""
    dataset = Dataset(spark, data_dir)
    return rank_pairs(dataset.model, dataset.table("score_pairs"))


TOP_SCORED_PAIRS_SQL = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rec_rank, item_id, score
FROM (SELECT DISTINCT * FROM ({PREDICT_PAIRS_SQL}))
QUALIFY rec_rank <= 50
"""


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unseen movies to every requested user, falling back to popularity for users missing from the model."""
    dataset = Dataset(spark, data_dir)
    return recommend_with_popularity_fallback(
        dataset.model, dataset.ratings, dataset.catalog, dataset.requested_users
    )


RECOMMEND_WITH_FALLBACK_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.RATER_COUNTS_CTE}, {sql.build_ranked_cte(sql.REQUESTED_USERS_SUBQUERY)},
strangers AS (SELECT DISTINCT user_id FROM rec_requests ANTI JOIN user_factors USING (user_id) WHERE user_id NOTNULL),
popular AS (
    SELECT user_id, item_id, coalesce(n_raters, 0)::DOUBLE AS score
    FROM strangers, (FROM movies LEFT JOIN raters USING (item_id))
)
SELECT user_id, rec_rank, item_id, 'model' AS source, score FROM ranked WHERE rec_rank <= 20
UNION ALL
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rec_rank,
       item_id, 'popular', score
FROM popular ANTI JOIN valid USING (user_id, item_id)
QUALIFY rec_rank <= 20
"""


def audience_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog movie's top 50 users by predicted rating, excluding users who already rated it."""
    dataset = Dataset(spark, data_dir)
    return recommend_users_for_items(dataset.model, dataset.ratings, dataset.catalog)


AUDIENCE_FOR_ITEMS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.build_ranked_cte()}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS user_rank, user_id, score
FROM ranked
QUALIFY user_rank <= 50
"""


def recommend_for_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in users who have ratings but no factor vector and recommend 20 movies to each, without retraining."""
    dataset = Dataset(spark, data_dir)
    new_user_factors = materialize(fold_in_users(dataset.model, dataset.ratings))
    model = replace(dataset.model, users=new_user_factors)
    return recommend(
        model,
        dataset.ratings,
        dataset.catalog,
        new_user_factors,
        REPORT_LENGTH,
        rounded_ties=True,
    )


def recommend_cold_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend cold-start catalog movies using factor vectors predicted from their genres."""
    dataset = Dataset(spark, data_dir)
    cold_item_factors = materialize(
        vectors_from_genres(dataset.model.items, dataset.catalog, dataset.model.rank)
    )
    model = replace(dataset.model, items=cold_item_factors)
    return recommend(
        model, dataset.ratings, dataset.catalog, k=REPORT_LENGTH, rounded_ties=True
    )


def approx_recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate every user's top 20 unseen movies from a candidate shortlist, which may miss some top items."""
    dataset = Dataset(spark, data_dir)
    return recommend_from_shortlists(dataset.model, dataset.ratings, dataset.catalog)
