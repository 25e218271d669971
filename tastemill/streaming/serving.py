"""Serve recommendations for a stream of (request_id, user_id, requested_at) requests."""

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.functions.times import epoch_micros
from tastemill.model import FactorModel
from tastemill.operators.frames import create_local_dataframe, repartition_small_input
from tastemill.operators.joins import join_dimension, with_size_stats, filter_by_keys
from tastemill.operators.ratings import filter_rating_events, get_rated_pairs
from tastemill.operators.recommend import REPORT_LENGTH, recommend
from tastemill.operators.windows import top_k_per_group
from tastemill.sources.models import ModelRegistry
from tastemill.sources.scratch import materialize
from tastemill.streaming.base import LiveJob

USER_ITEM_KEYS = ["user_id", "item_id"]
EVENT_COLUMNS = [*USER_ITEM_KEYS, "rating", "received_at"]
RESPONSE_SCHEMA = "request_id BIGINT, rec_rank INT, user_id BIGINT, item_id BIGINT, score DOUBLE, model_version INT"


def build_candidates_with_expiry(
    model: FactorModel,
    ratings: DataFrame,
    events: DataFrame,
    catalog: DataFrame,
    k: int = REPORT_LENGTH,
) -> DataFrame:
    """Return (user_id, item_id, score, until) for every item that is in a user's top ``k`` at some point.

    Candidates are the top ``k`` items that the user never rates, which do not expire, plus any
    higher-scoring items that the user rates in ``events``, which expire when the rating is received.
    ``until`` is the expiry time in epoch microseconds.
    """
    expiry_times = (
        filter_rating_events(events)
        .groupBy(*USER_ITEM_KEYS)
        .agg(F.min(epoch_micros("received_at")).alias("until"))
    )
    expiry_times = materialize(filter_by_keys(expiry_times, catalog, "item_id"))
    non_expiring = materialize(
        recommend(
            model,
            ratings.select(*USER_ITEM_KEYS).unionByName(
                expiry_times.select(*USER_ITEM_KEYS)
            ),
            catalog,
            k=k,
        )
    )
    score_thresholds = non_expiring.filter(F.col("rec_rank") == k).select(
        "user_id", F.col("score").alias("bar")
    )
    already_rated = get_rated_pairs(ratings, expiry_times.select("user_id").distinct())
    expiring = (
        join_dimension(
            model.score(expiry_times),
            score_thresholds,
            "user_id",
            "left",
            profile=expiry_times,
        )
        .filter(F.isnull("bar") | (F.col("score") >= F.col("bar")))
        .join(already_rated, USER_ITEM_KEYS, "left_anti")
    )
    return non_expiring.unionByName(expiring, allowMissingColumns=True).select(
        *USER_ITEM_KEYS, "score", "until"
    )


def answer_requests(
    requests: DataFrame, candidates: DataFrame, k: int = REPORT_LENGTH
) -> DataFrame:
    """Return (request_id, rec_rank, user_id, item_id, score) for the top ``k`` candidates valid at request time.

    Each request is joined only to ``k`` candidates valid for the whole batch, plus higher-ranked ones that expire during it.
    """
    requested_at = epoch_micros("requested_at")
    batch_start, batch_end = requests.agg(
        F.min(requested_at), F.max(requested_at)
    ).first()
    order_by = [F.desc("score"), "item_id"]
    higher_ranked_window = (
        Window.partitionBy("user_id")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pruned_candidates = (
        candidates.filter(_is_valid_at(F.lit(batch_start)))
        .withColumn("outlasts", _is_valid_at(F.lit(batch_end)))
        .withColumn("n_ahead", F.count_if("outlasts").over(higher_ranked_window))
        .filter(F.col("n_ahead") < k)
    )
    joined = join_dimension(
        repartition_small_input(requests, "request_id"),
        with_size_stats(pruned_candidates),
        "user_id",
        fan_out=k,
        profile=requests,
    )
    valid_candidates = joined.filter(_is_valid_at(requested_at))
    top_k = top_k_per_group(valid_candidates, "request_id", order_by, k, "rec_rank")
    return top_k.select("request_id", "rec_rank", "user_id", "item_id", "score")


def union_requests_and_events(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Union the request and rating event streams. Only requests have a ``request_id``."""
    return requests.unionByName(
        filter_rating_events(events).select(*EVENT_COLUMNS), allowMissingColumns=True
    )


class RecommendationServer(LiveJob):
    """Appends each request's response, or records the request as unanswered, exactly once."""

    def __init__(self, spark: SparkSession, folder: str, k: int = REPORT_LENGTH):
        super().__init__(spark, folder)
        self.k = k
        self.answers = self.table("answers")
        self.unanswered = self.table("unanswered")

    @abstractmethod
    def offers_for(self, users: DataFrame) -> tuple[DataFrame, int]:
        """Return the candidates for ``users`` (see ``build_candidates_with_expiry``) and their model version."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.answers.last_batch() >= batch_id:
            # On replay, reuse the committed responses because the model may have changed since.
            responses = self.answers.read(only=batch.select("request_id"))
        else:
            candidates, model_version = self.offers_for(
                batch.select("user_id").distinct()
            )
            responses = materialize(
                answer_requests(batch, candidates, self.k).withColumn(
                    "model_version", F.lit(model_version)
                )
            )
            self.answers.append(responses, batch_id)
        reason = F.when(F.isnull("user_id"), "no_user").otherwise("nothing_to_offer")
        self.unanswered.append(
            batch.join(responses, "request_id", "left_anti").withColumn(
                "reason", reason
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return (
            self.answers.read()
            if self.answers.exists()
            else create_local_dataframe(self.spark, [], RESPONSE_SCHEMA)
        )


class RequestServer(RecommendationServer):
    """Serves a stream of requests from precomputed candidates.

    All scoring happens in ``publish``, so each batch reads only the candidate buckets for its users.
    Republishing switches the running server to the new candidates from its next batch on.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = REPORT_LENGTH):
        super().__init__(spark, folder, k)
        self.offers = self.table("offers", bucket_by="user_id")

    def publish(
        self,
        model: FactorModel,
        ratings: DataFrame,
        events: DataFrame,
        catalog: DataFrame,
        model_version: int = 1,
    ) -> "RequestServer":
        """Publish candidates from ``model``, excluding items rated in ``ratings`` and, once received, in ``events``."""
        self.offers.replace(
            build_candidates_with_expiry(model, ratings, events, catalog, self.k),
            model_version=model_version,
        )
        return self

    def offers_for(self, users: DataFrame) -> tuple[DataFrame, int]:
        table_version = self.offers.version()
        return (
            self.offers.read(table_version, only=users),
            self.offers.properties(table_version)["model_version"],
        )


class LiveRecommendationServer(RecommendationServer):
    """Serves a ``union_requests_and_events`` stream, scoring only the requesting users with the active model.

    The server maintains its own rating history, so a response excludes every item whose rating was
    received by request time, whether or not a model has been trained on it. Each batch reads only
    its users' buckets of that history and of the user vectors. The history is stored as one item
    set per user, so only the requesting users' sets are exploded.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: ModelRegistry,
        history: DataFrame,
        catalog: DataFrame,
        k: int = REPORT_LENGTH,
    ):
        super().__init__(spark, folder, k)
        self.registry = registry
        self.catalog = catalog
        self.history, self.events, self.vectors = (
            self.table(name, bucket_by="user_id")
            for name in ("rated_items", "events", "vectors")
        )
        if not self.history.exists():
            self.history.replace(
                history.groupBy("user_id").agg(
                    F.collect_set("item_id").alias("item_ids")
                )
            )
        self.follow_registry()

    def follow_registry(self) -> None:
        """Switch to the registry's active model version if it has changed. Takes effect from the next batch."""
        model_version = self.registry.version_in_service()
        if (
            not self.vectors.exists()
            or self.vectors.properties()["model_version"] != model_version
        ):
            self.vectors.replace(
                self.registry.load(model_version).users, model_version=model_version
            )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.events.append(
            batch.filter(F.isnull("request_id")).select(*EVENT_COLUMNS), batch_id
        )
        requests = batch.filter(F.isnotnull("request_id")).select(
            "request_id", "user_id", "requested_at"
        )
        if not requests.isEmpty():
            super().apply(requests, batch_id)

    def offers_for(self, users: DataFrame) -> tuple[DataFrame, int]:
        table_version = self.vectors.version()
        model_version = self.vectors.properties(table_version)["model_version"]
        model = replace(
            self.registry.load(model_version),
            users=materialize(self.vectors.read(table_version, only=users)),
        )
        history = materialize(
            self.history.read(only=users).select(
                "user_id", F.explode("item_ids").alias("item_id")
            )
        )
        return (
            build_candidates_with_expiry(
                model, history, self.events.read(only=users), self.catalog, self.k
            ),
            model_version,
        )


def _is_valid_at(timestamp_micros: Column) -> Column:
    return F.isnull("until") | (F.col("until") > timestamp_micros)
