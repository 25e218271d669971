"""Plans that backfill the streaming jobs from archived streams.

The archive is replayed in arrival order as ``n_deliveries`` batches of files. The job is started
for each batch, resumes from its checkpoint and stops again, as it would under a scheduler.
``output`` must be a new path, since the checkpoint is specific to a single replay.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.model import explode_vectors
from tastemill.operators.frames import estimate_partition_count
from tastemill.operators.recommend import REPORT_LENGTH, recommend
from tastemill.plans import sql
from tastemill.sources import files
from tastemill.sources.archive import Replay, restore_rating_files
from tastemill.sources.dataset import Dataset
from tastemill.sources.models import ModelRegistry
from tastemill.sources.scratch import new_scratch_path
from tastemill.sources.text import stream_lines
from tastemill.streaming.base import LiveJob, wait_until_caught_up
from tastemill.streaming.hits import HitTracker, requests_and_ratings
from tastemill.streaming.ingest import RatingFileLoader
from tastemill.streaming.monitoring import ErrorMonitor
from tastemill.streaming.retraining import Retrainer
from tastemill.streaming.serving import (
    LiveRecommendationServer,
    RequestServer,
    union_requests_and_events,
)
from tastemill.streaming.trending import TrendingItems
from tastemill.streaming.user_vectors import IncrementalUserVectors
from tastemill.streaming.votes import CurrentRatings, ItemTotals

DELIVERIES = 2

_VOTES = """
votes AS (
    SELECT user_id, item_id, if(isfinite(rating), rating, NULL) AS rating, event_id FROM rating_feed
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, event_id DESC) = 1
)"""


def stream_ingest_rating_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Ingest rating files exactly once as they arrive, and return split and rejected line counts per file."""
    lines = Dataset(spark, data_dir).table("rating_lines")
    job = RatingFileLoader(spark, _prepare_output_folder(spark, output))
    landing_dir = new_scratch_path(spark, "inbox")
    for batch_index in range(n_deliveries):
        restore_rating_files(
            lines.filter(
                F.pmod(F.hash("file_name"), F.lit(n_deliveries)) == batch_index
            ),
            landing_dir,
        )
        job.catch_up(stream_lines(spark, landing_dir))
    return job.result()


STREAM_INGEST_RATING_FILES_SQL = f"""
WITH {sql.PARSED_RATINGS_CTE}
SELECT file_name, count(*) FILTER (reason ISNULL AND ts % 10 < 6) AS n_train,
       count(*) FILTER (reason ISNULL AND ts % 10 IN (6, 7)) AS n_validation,
       count(*) FILTER (reason ISNULL AND ts % 10 > 7) AS n_test, count(reason) AS n_rejected
FROM parsed_ratings GROUP BY file_name
"""


def stream_current_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain the current rating for each user-item pair, applying updates and deletes."""
    return _backfill(
        CurrentRatings(spark, _prepare_output_folder(spark, output)),
        Dataset(spark, data_dir),
        n_deliveries,
    )


STREAM_CURRENT_RATINGS_SQL = f"WITH {_VOTES} SELECT * FROM votes WHERE rating NOTNULL"


def stream_item_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain each item's rating count and mean as ratings are inserted, updated and deleted."""
    data = Dataset(spark, data_dir)
    return _backfill(
        ItemTotals(spark, _prepare_output_folder(spark, output), data.catalog),
        data,
        n_deliveries,
    )


STREAM_ITEM_TOTALS_SQL = f"""
WITH {_VOTES}
SELECT item_id, title, count(rating) AS n_votes, avg(rating) AS mean_rating
FROM votes LEFT JOIN movies USING (item_id) GROUP BY ALL
"""


def stream_trending_items(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Rank the top items by distinct rater count over sliding seven-day windows."""
    return _backfill(
        TrendingItems(spark, _prepare_output_folder(spark, output)),
        Dataset(spark, data_dir),
        n_deliveries,
    )


STREAM_TRENDING_ITEMS_SQL = f"""
WITH {sql.LIVE_RATINGS_CTE},
counts AS (
    SELECT rated_at::DATE - back::INT AS period_start, item_id, count(DISTINCT user_id) AS n_users
    FROM live, range(7) r(back) GROUP BY ALL
)
SELECT period_start, row_number() OVER (PARTITION BY period_start ORDER BY n_users DESC, item_id)::INT AS trend_rank,
       item_id, n_users
FROM counts QUALIFY trend_rank <= 20
"""


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Monitor the stored model's daily error and coverage on live ratings."""
    data = Dataset(spark, data_dir)
    return _backfill(
        ErrorMonitor(spark, _prepare_output_folder(spark, output), data.model),
        data,
        n_deliveries,
    )


STREAM_MODEL_ERROR_SQL = f"""
WITH {sql.LIVE_RATINGS_CTE},
errors AS (
    SELECT live.*, list_dot_product(u.features, i.features) - rating AS miss
    FROM live LEFT JOIN user_factors u USING (user_id) LEFT JOIN item_factors i USING (item_id)
)
SELECT rated_at::DATE AS rated_day, count(*) AS n_events,
       count(*) FILTER (received_at > rated_at + INTERVAL 24 HOUR) AS n_late,
       count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS mean_error
FROM errors GROUP BY ALL
"""


def stream_fold_in_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Update user factors incrementally as live ratings arrive, keeping the item factors fixed."""
    data = Dataset(spark, data_dir)
    job = IncrementalUserVectors(
        spark,
        _prepare_output_folder(spark, output),
        data.ratings,
        data.table("item_factors"),
    )
    return explode_vectors(
        _backfill(job, data, n_deliveries), "user_id", also=["n_ratings"]
    )


def stream_serve_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Serve each request exactly once, excluding items the user had rated as of the request time."""
    data = Dataset(spark, data_dir)
    server = RequestServer(spark, _prepare_output_folder(spark, output))
    server.publish(data.model, data.ratings, data.table("rating_feed"), data.catalog)
    for (requests,) in Replay(n_deliveries, requested_at=data.table("rec_requests")):
        server.catch_up(requests)
    return server.result().drop("model_version")


STREAM_SERVE_REQUESTS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.LIVE_RATINGS_CTE}, {sql.build_ranked_cte(sql.REQUESTED_USERS_SUBQUERY)}
SELECT request_id, place AS rec_rank, user_id, item_id, score
FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY rec_rank)::INT AS place
    FROM (FROM rec_requests JOIN ranked USING (user_id)) c
    ANTI JOIN live e ON e.user_id = c.user_id AND e.item_id = c.item_id AND e.received_at <= c.requested_at
)
WHERE place <= 20
"""


def stream_recommendation_hits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Measure whether users rate the items recommended to them within 24 hours of each request."""
    data = Dataset(spark, data_dir)
    output = _prepare_output_folder(spark, output)
    recs = recommend(data.model, data.ratings, data.catalog, k=REPORT_LENGTH)
    job = HitTracker(spark, output, recs, data.model.users)
    for requests, events in _replay_requests_and_ratings(data, n_deliveries):
        job.catch_up(requests_and_ratings(requests, events))
    return job.result()


STREAM_RECOMMENDATION_HITS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.LIVE_RATINGS_CTE}, {sql.build_ranked_cte(sql.REQUESTED_USERS_SUBQUERY)},
events AS (FROM live LEFT JOIN (FROM ranked WHERE rec_rank <= 20) USING (user_id, item_id))
SELECT request_id, r.user_id, count(DISTINCT item_id) AS n_rated,
       count(DISTINCT item_id) FILTER (rec_rank NOTNULL) AS n_hits,
       count(DISTINCT item_id) FILTER (rec_rank NOTNULL AND rating >= 4) AS n_liked_hits
FROM (FROM rec_requests SEMI JOIN user_factors USING (user_id)) r
LEFT JOIN events e ON e.user_id = r.user_id AND rated_at > requested_at AND rated_at <= requested_at + INTERVAL 24 HOUR
GROUP BY ALL
"""


def stream_retrain_and_swap(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_deliveries: int = DELIVERIES + 1,
) -> DataFrame:
    """Serve requests while retraining on live ratings, tagging each response with its model version.

    The server runs for the whole replay. Between batches, the retrainer trains on all ratings so far
    and may hot-swap in a better model. This avoids leaking future ratings into responses and ensures
    that every promoted model serves requests.
    """
    data = Dataset(spark, data_dir)
    output = _prepare_output_folder(spark, output)
    registry = ModelRegistry(spark, f"{output}/registry").bootstrap(data.model)
    server = LiveRecommendationServer(
        spark, f"{output}/server", registry, data.ratings, data.catalog
    )
    retrainer = Retrainer(spark, f"{output}/retrainer", server, data.ratings)
    replay = _replay_requests_and_ratings(data, n_deliveries)
    requests, events = replay.streams
    serving_query = server.start(
        union_requests_and_events(requests, events), interval="200 milliseconds"
    )
    try:
        for batch_index in range(n_deliveries):
            if batch_index:
                retrainer.catch_up(
                    events, estimate_partition_count(data.table("rating_feed"))
                )
            # Deliver ratings first so that, as in production, they reach the server before any later request.
            for arrival_col in ("received_at", "requested_at"):
                replay.land(batch_index, arrival_col)
                wait_until_caught_up(serving_query)
    finally:
        serving_query.stop()
    return server.result()


def _prepare_output_folder(spark: SparkSession, output: str | None) -> str:
    output = output or new_scratch_path(spark, "live")
    files.require_unused_path(spark, output, overwrite=False)
    return output


def _backfill(job: LiveJob, data: Dataset, n_deliveries: int) -> DataFrame:
    feed = data.table("rating_feed")
    for (events,) in Replay(n_deliveries, received_at=feed):
        job.catch_up(events, estimate_partition_count(feed))
    return job.result()


def _replay_requests_and_ratings(data: Dataset, n_deliveries: int) -> Replay:
    return Replay(
        n_deliveries,
        requested_at=data.table("rec_requests"),
        received_at=data.table("rating_feed"),
    )
