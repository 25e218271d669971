"""Track whether users rate recommended items within 24 hours of a request."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.ratings import is_liked
from tastemill.functions.times import DAY_MICROS, MINUTE_MICROS, epoch_micros
from tastemill.operators.joins import with_size_stats, filter_by_keys
from tastemill.operators.ratings import filter_rating_events
from tastemill.operators.windows import with_running_totals
from tastemill.sources.scratch import materialize
from tastemill.streaming.base import LiveJob

USER_DAY_KEYS = ["user_id", "day"]
MEASURES = ("n_rated", "n_hits", "n_liked_hits")


def requests_and_ratings(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Union both streams, adding ``day`` and ``time`` of day in microseconds. Only requests have a ``request_id``."""
    request_rows = requests.select(
        "user_id", epoch_micros("requested_at").alias("at"), "request_id"
    )
    rating_rows = filter_rating_events(events).select(
        "user_id",
        epoch_micros("rated_at").alias("at"),
        "item_id",
        is_liked().alias("liked"),
    )
    combined = request_rows.unionByName(
        rating_rows, allowMissingColumns=True
    ).withColumn("time", F.pmod("at", F.lit(DAY_MICROS)))
    return combined.withColumn("day", F.expr(f"(at - time) DIV {DAY_MICROS}")).drop(
        "at"
    )


class HitTracker(LiveJob):
    """Maintains (request_id, user_id, n_rated, n_hits, n_liked_hits) from ``requests_and_ratings``.

    A stream-stream join would pair every request of a very active user with each of their ratings.
    Instead, only the first and last rating times are stored per user, item and day. An item is
    attributed to a request if it was last rated later that day, or first rated by the same time
    on the next day. Each item therefore enters or leaves the attribution window at most three times
    a day, and a running sum over these transitions gives the counts for all of that day's requests.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        recommendations: DataFrame,
        served_users: DataFrame,
    ):
        super().__init__(spark, folder)
        self.lists = self.table("served", ["user_id"])
        self.switch_to(recommendations, served_users)
        self.requests = self.table("requests", bucket_by="user_id")
        self.activity = self.table("activity", bucket_by="user_id")
        self.outcomes = self.table("outcomes", ["request_id"])

    def switch_to(self, recommendations: DataFrame, served_users: DataFrame) -> None:
        """From the next batch on, track requests from ``served_users`` and match their ratings to ``recommendations``."""
        items_by_user = recommendations.groupBy("user_id").agg(
            F.collect_set("item_id").alias("items")
        )
        self.lists.replace(
            served_users.select("user_id").join(items_by_user, "user_id", "left")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        recommendations = materialize(
            self.lists.read(only=batch.select("user_id").distinct())
        )
        new_requests = filter_by_keys(
            batch.filter(F.isnotnull("request_id")), recommendations, "user_id"
        )
        self.requests.append(
            new_requests.select(*USER_DAY_KEYS, "time", "request_id"), batch_id
        )
        self.activity.append(
            _compute_daily_activity(
                batch.filter(F.isnull("request_id")), recommendations
            ),
            batch_id,
        )

        # A rating affects requests from the same day and the previous day. Older files are skipped.
        affected_user_days = _with_neighbouring_day(batch, -1, F.isnull("request_id"))
        is_recent = F.col("day") >= F.lit(batch.agg(F.min("day") - 1).first()[0])
        requests = materialize(
            self.requests.read(only=affected_user_days).filter(is_recent)
        )
        activity = self.activity.read(
            only=_with_neighbouring_day(requests, 1, F.lit(True))
        ).filter(is_recent)
        self.outcomes.upsert(_compute_request_outcomes(requests, activity), batch_id)

    def result(self) -> DataFrame:
        return self.outcomes.read()


def _compute_daily_activity(
    ratings: DataFrame, recommendations: DataFrame
) -> DataFrame:
    liked_time = F.when(F.col("liked"), F.col("time"))
    daily_activity = ratings.groupBy(*USER_DAY_KEYS, "item_id").agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        F.min(liked_time).alias("first_liked"),
        F.max(liked_time).alias("last_liked"),
    )
    recommended_items = recommendations.select(
        "user_id", F.explode("items").alias("item_id"), F.lit(True).alias("listed")
    )
    return daily_activity.join(
        recommended_items, ["user_id", "item_id"], "left"
    ).fillna({"listed": False})


def _with_neighbouring_day(df: DataFrame, offset: int, condition: Column) -> DataFrame:
    days = F.array("day", F.col("day") + F.when(condition, offset).otherwise(0))
    return with_size_stats(
        df.select("user_id", F.explode(days).alias("day")).distinct()
    )


def _compute_request_outcomes(requests: DataFrame, activity: DataFrame) -> DataFrame:
    same_day = activity.drop("first", "first_liked")
    next_day = activity.drop("last", "last_liked").withColumn("day", F.col("day") - 1)
    time_bounds = (
        same_day.unionByName(next_day, allowMissingColumns=True)
        .join(requests.select(*USER_DAY_KEYS).distinct(), USER_DAY_KEYS, "left_semi")
        .groupBy(*USER_DAY_KEYS, "item_id", "listed")
        .agg(
            *(F.max(name).alias(name) for name in ("last", "last_liked")),
            *(F.min(name).alias(name) for name in ("first", "first_liked")),
        )
    )
    transitions = F.array(
        *_build_measure_transitions(
            "n_rated", F.lit(True), F.col("last"), F.col("first")
        ),
        *_build_measure_transitions(
            "n_hits", F.col("listed"), F.col("last"), F.col("first")
        ),
        *_build_measure_transitions(
            "n_liked_hits", F.col("listed"), F.col("last_liked"), F.col("first_liked")
        ),
    )
    deltas = time_bounds.select(*USER_DAY_KEYS, F.inline(transitions)).filter(
        F.isnotnull("time")
    )
    timeline = materialize(deltas.unionByName(requests, allowMissingColumns=True))
    minute = F.floor(F.col("time") / MINUTE_MICROS)
    totals = with_running_totals(
        timeline, USER_DAY_KEYS, "time", minute, {name: name for name in MEASURES}
    )
    return (
        totals.filter(F.isnotnull("request_id"))
        .select("request_id", "user_id", *MEASURES)
        .fillna(0)
    )


def _build_measure_transitions(
    measure: str, condition: Column, same_day_last: Column, next_day_first: Column
) -> list[Column]:
    """Build +1/-1 deltas at the times of day when an item starts and stops counting towards ``measure``."""
    transitions = [
        (F.when(same_day_last.isNotNull(), 0), 1),
        (same_day_last, -1),
        (
            F.when(
                next_day_first.isNotNull(), F.greatest(next_day_first, same_day_last)
            ),
            1,
        ),
    ]
    return [
        F.struct(
            F.when(condition, time).cast("long").alias("time"),
            *(F.lit(delta if name == measure else 0).alias(name) for name in MEASURES),
        )
        for time, delta in transitions
    ]
