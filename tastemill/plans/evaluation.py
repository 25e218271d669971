"""Plans that evaluate the stored model."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.functions.ratings import in_split
from tastemill.operators import evaluation
from tastemill.operators.recommend import REPORT_LENGTH, recommend
from tastemill.plans import sql
from tastemill.sources.dataset import Dataset


def predictions_vs_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ratings for the validation split."""
    data = Dataset(spark, data_dir)
    return data.model.score(
        data.ratings.filter(in_split("validation")).select(
            "user_id", "item_id", "ts", "rating"
        )
    )


PREDICTIONS_VS_ACTUALS_SQL = f"""
WITH {sql.SCORED_RATINGS_CTE}
SELECT user_id, item_id, ts, rating, score FROM scored WHERE split = 'validation' AND score NOTNULL
"""


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared error (RMSE) for each split."""
    data = Dataset(spark, data_dir)
    return evaluation.rmse_by_split(data.model, data.ratings)


MODEL_RMSE_SQL = f"""
WITH {sql.SCORED_RATINGS_CTE}
SELECT split, count(rating) AS n_ratings, count(score) AS n_scored, sqrt(avg((score - rating) ** 2)) AS rmse
FROM (VALUES ('train'), ('validation'), ('test')) s(split) LEFT JOIN scored USING (split) GROUP BY split
"""


def rmse_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each split's RMSE, to distinguish real improvements from noise."""
    data = Dataset(spark, data_dir)
    return evaluation.rmse_with_interval(data.model, data.ratings)


RMSE_CONFIDENCE_INTERVAL_SQL = f"""
WITH {sql.SCORED_RATINGS_CTE},
squares AS (
    SELECT split, user_id, (score - rating) ** 2 AS square, avg(square) OVER (PARTITION BY split) AS mse
    FROM scored WHERE score NOTNULL
),
per_user AS (SELECT split, mse, user_id, count(*) AS n, sum(square - mse) AS surplus FROM squares GROUP BY ALL)
SELECT split, count(*) AS n_users, sum(n)::BIGINT AS n_scored, sqrt(mse) AS rmse,
       sqrt(sum(surplus ** 2) * n_users / nullif(n_users - 1, 0)) / n_scored / nullif(2 * rmse, 0) AS standard_error,
       rmse - 1.96 * standard_error AS rmse_low, rmse + 1.96 * standard_error AS rmse_high
FROM per_user GROUP BY split, mse
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the absolute error for each split."""
    data = Dataset(spark, data_dir)
    return evaluation.error_quantiles(data.model, data.ratings)


def compare_with_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's test error with global, user and item mean baselines on the same ratings."""
    data = Dataset(spark, data_dir)
    return evaluation.compare_to_mean_baselines(data.model, data.ratings)


COMPARE_WITH_BASELINES_SQL = f"""
WITH {sql.SCORED_RATINGS_CTE},
train AS (FROM valid WHERE split = 'train'),
predicted AS (
    SELECT rating, score, (SELECT avg(rating) FROM train) AS overall, by_user, by_item
    FROM scored
    LEFT JOIN (SELECT user_id, avg(rating) AS by_user FROM train GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT item_id, avg(rating) AS by_item FROM train GROUP BY ALL) USING (item_id)
    WHERE split = 'test' AND score NOTNULL
),
errors AS (
    SELECT predictor, rating,
           CASE predictor WHEN 'model' THEN score WHEN 'global_mean' THEN overall
                WHEN 'user_mean' THEN coalesce(by_user, overall) ELSE coalesce(by_item, overall) END - rating AS miss
    FROM (VALUES ('model'), ('global_mean'), ('user_mean'), ('item_mean')) p(predictor) LEFT JOIN predicted ON true
)
SELECT predictor, count(rating) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM errors GROUP BY predictor
"""


def rmse_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the test error by genre, user activity and item popularity."""
    data = Dataset(spark, data_dir)
    return evaluation.errors_by_segment(data.model, data.ratings, data.catalog)


RMSE_BY_SEGMENT_SQL = f"""
WITH {sql.SCORED_RATINGS_CTE},
counted AS (
    SELECT item_id, score - rating AS miss, n_user, n_item
    FROM scored
    JOIN (SELECT user_id, count_if(split = 'train') AS n_user FROM valid GROUP BY ALL) USING (user_id)
    JOIN (SELECT item_id, count_if(split = 'train') AS n_item FROM valid GROUP BY ALL) USING (item_id)
    WHERE split = 'test' AND score NOTNULL
),
segmented AS (
    SELECT 'genres' AS dimension, genres AS segment, miss FROM counted JOIN movies USING (item_id) WHERE genres NOTNULL
    UNION ALL
    SELECT 'user_activity', if(n_user = 0, 0, 2 ** floor(log2(n_user)))::BIGINT::TEXT, miss FROM counted
    UNION ALL
    SELECT 'item_popularity', if(n_item = 0, 0, 2 ** floor(log2(n_item)))::BIGINT::TEXT, miss FROM counted
)
SELECT dimension, segment, count(*) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS mean_error
FROM segmented GROUP BY ALL
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check calibration on the test split by comparing mean predicted and actual ratings per score bin."""
    data = Dataset(spark, data_dir)
    return evaluation.calibration(data.model, data.ratings.filter(in_split("test")))


SCORE_CALIBRATION_SQL = f"""
WITH {sql.SCORED_RATINGS_CTE}
SELECT floor(2 * score)::BIGINT AS score_bin, count(*) AS n_scored, avg(score) AS mean_score,
       avg(rating) AS mean_rating, avg((rating >= 4)::INT) AS liked_share
FROM scored WHERE split = 'test' AND score NOTNULL GROUP BY ALL
"""


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics at k=20 and k=50, treating liked items in the test split as relevant."""
    data = Dataset(spark, data_dir)
    return evaluation.ranking_quality(data.model, data.ratings, data.catalog)


RANKING_METRICS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.build_ranked_cte(seen="(FROM valid WHERE split <> 'test')")},
cutoffs AS (FROM (VALUES (20), (50)) c(k)),
per_user AS (
    SELECT k, user_id, count(*) AS n_relevant, count(*) FILTER (rec_rank <= k) AS hits,
           sum(if(rec_rank <= k, 1 / log2(rec_rank + 1), 0)) AS gain
    FROM cutoffs, (FROM ranked SEMI JOIN (FROM valid WHERE split = 'test' AND rating >= 4) USING (user_id, item_id))
    GROUP BY ALL
)
SELECT k, count(user_id) AS n_users, avg(hits / k) AS precision_at_k, avg(hits / n_relevant) AS recall_at_k,
       avg((hits > 0)::INT) AS hit_rate,
       avg(gain / list_sum([1 / log2(place + 2) FOR place IN range(least(k, n_relevant))])) AS ndcg_at_k
FROM cutoffs LEFT JOIN per_user USING (k) GROUP BY k
"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each item's recommendation count and popularity, to show how concentrated exposure is."""
    data = Dataset(spark, data_dir)
    recs = recommend(data.model, data.ratings, data.catalog, k=REPORT_LENGTH)
    return evaluation.item_exposure(recs, data.ratings, data.catalog)


RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.RATER_COUNTS_CTE}, {sql.build_ranked_cte()}
SELECT item_id, count(rec_rank) AS n_lists, count(*) FILTER (rec_rank = 1) AS n_first, avg(rec_rank) AS mean_rank,
       coalesce(any_value(n_raters), 0) AS n_raters
FROM movies LEFT JOIN (FROM ranked WHERE rec_rank <= 20) USING (item_id) LEFT JOIN raters USING (item_id)
GROUP BY item_id
"""
