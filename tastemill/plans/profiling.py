"""Plans that profile the rating history."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import audit
from tastemill.operators.components import rating_components
from tastemill.operators.ratings import (
    count_splits,
    get_user_history,
    summarize_ratings,
)
from tastemill.plans import sql
from tastemill.sources.dataset import Dataset


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings, distinct users and distinct rated items."""
    return summarize_ratings(Dataset(spark, data_dir).ratings)


RATING_SUMMARY_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items FROM valid
"""


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings in the train, validation and test splits."""
    return count_splits(Dataset(spark, data_dir).ratings)


SPLIT_COUNTS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}
SELECT count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'validation') AS n_validation,
       count(*) FILTER (split = 'test') AS n_test
FROM valid
"""


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating history of the requested users."""
    data = Dataset(spark, data_dir)
    return get_user_history(data.ratings, data.requested_users).select(
        "user_id", "item_id", "rating"
    )


USER_HISTORY_SQL = f"WITH {sql.VALID_RATINGS_CTE} SELECT user_id, item_id, rating FROM valid SEMI JOIN rec_requests USING (user_id)"


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in the rating history that would break or bias training."""
    data = Dataset(spark, data_dir)
    return audit.quality_report(data.table("ratings"), data.catalog)


RATING_QUALITY_REPORT_SQL = f"""
WITH {sql.VALID_RATINGS_CTE},
complete AS (SELECT * FROM ratings WHERE COLUMNS(*) IS NOT NULL)
SELECT (SELECT count(*) FROM ratings) AS n_rows,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM complete) AS n_null,
       (SELECT count(*) FROM complete WHERE NOT isfinite(rating)) AS n_non_finite,
       count(*) AS n_valid,
       count(*) FILTER (rating < 0.5 OR rating > 5) AS n_off_scale,
       count(*) FILTER (ts NOT BETWEEN 1 AND 2147483647) AS n_bad_ts,
       count(*) FILTER (try_cast(user_id AS INT) IS NULL OR try_cast(item_id AS INT) IS NULL) AS n_wide_id,
       (SELECT count(*) FROM valid ANTI JOIN movies USING (item_id)) AS n_unknown_item,
       count(*) - count(DISTINCT (user_id, item_id, rating, ts)) AS n_copies,
       (SELECT count(*) FROM (SELECT 1 FROM valid GROUP BY user_id, item_id HAVING count(*) > 1)) AS n_repeated_pairs
FROM valid
"""


def model_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users and items missing from the ratings, catalog or model, to check whether retraining is needed."""
    data = Dataset(spark, data_dir)
    return audit.coverage_gaps(data.model, data.ratings, data.catalog)


MODEL_COVERAGE_AUDIT_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}
SELECT 'user' AS side, user_id AS id, coalesce(n, 0) AS n_ratings, features IS NOT NULL AS has_vector,
       NULL::BOOLEAN AS in_catalog
FROM (SELECT user_id, count(*) AS n FROM valid GROUP BY ALL) FULL JOIN user_factors USING (user_id)
WHERE n IS NULL OR features IS NULL
UNION ALL
SELECT 'item', item_id, coalesce(n, 0), features IS NOT NULL, title IS NOT NULL
FROM (SELECT item_id, count(*) AS n FROM valid GROUP BY ALL)
FULL JOIN item_factors USING (item_id) FULL JOIN movies USING (item_id)
WHERE n IS NULL OR features IS NULL OR title IS NULL
"""


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating counts and summary statistics for each item."""
    data = Dataset(spark, data_dir)
    return audit.item_statistics(data.ratings, data.catalog)


ITEM_RATING_STATS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}
SELECT item_id, title, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       stddev_pop(rating) AS stddev_rating, median(rating) AS median_rating
FROM valid FULL JOIN movies USING (item_id) GROUP BY ALL
"""


def shared_account_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that rate the same items repeatedly and are therefore overweighted in training."""
    return audit.account_influence(Dataset(spark, data_dir).ratings)


SHARED_ACCOUNT_REPORT_SQL = f"""
WITH {sql.VALID_RATINGS_CTE},
pairs AS (
    SELECT user_id, count(*) AS n, sum(count(*)) OVER (PARTITION BY item_id) AS item_total
    FROM valid GROUP BY user_id, item_id
)
SELECT user_id, sum(n)::BIGINT AS n_ratings, count(*) AS n_items, max(n) AS max_repeats,
       count(*) FILTER (2 * n > item_total AND n < item_total) AS n_dominated_items,
       sum(n) / (SELECT count(*) FROM valid) AS rating_share
FROM pairs GROUP BY user_id HAVING max(n) > 1
"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out ratings that cannot be scored because the user, item or both are missing from the train split."""
    return audit.cold_start(Dataset(spark, data_dir).ratings)


COLD_START_REPORT_SQL = f"""
WITH {sql.VALID_RATINGS_CTE},
flagged AS (
    SELECT *, user_id NOT IN (SELECT user_id FROM valid WHERE split = 'train') AS u,
              item_id NOT IN (SELECT item_id FROM valid WHERE split = 'train') AS i
    FROM valid
)
SELECT split, count(*) FILTER (NOT u AND NOT i) AS n_scorable, count(*) FILTER (u AND NOT i) AS n_user_cold,
       count(*) FILTER (NOT u AND i) AS n_item_cold, count(*) FILTER (u AND i) AS n_both_cold,
       count(DISTINCT user_id) FILTER (u) AS cold_users, count(DISTINCT item_id) FILTER (i) AS cold_items
FROM (VALUES ('validation'), ('test')) s(split) LEFT JOIN flagged USING (split) GROUP BY split
"""


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-item graph; scores across components are not meaningful."""
    return rating_components(Dataset(spark, data_dir).ratings)


def approx_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active users, rated items and cumulative users by month, using approximate distinct counts."""
    return audit.monthly_activity(Dataset(spark, data_dir).ratings)
