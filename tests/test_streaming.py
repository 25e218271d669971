"""Check that streaming jobs match batch results regardless of arrival order or restarts."""

import datetime as dt
from collections import Counter

import pytest

from tastemill import settings
from tastemill.operators.als import AlsParams
from tastemill.operators.recommend import recommend
from tastemill.plans import live, sql
from tastemill.session import configured
from tastemill.sources.dataset import SCHEMAS
from tastemill.sources.models import ModelRegistry
from tastemill.sources.text import stream_lines
from tastemill.streaming.base import wait_until_caught_up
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
from tests import brute_force
from tests.support import (
    assert_same_rows,
    assert_same_vectors,
    crash_before,
    make_df,
    collect_sorted_tuples,
    vectors,
    vectors_from_elements,
)
from tests.world import START, run_duckdb_query


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends rows to a table's source directory and returns a stream over it."""

    def append_and_stream(table_name, rows):
        make_df(spark, SCHEMAS[table_name], rows).coalesce(1).write.parquet(
            str(tmp_path / table_name), "append"
        )
        return spark.readStream.schema(SCHEMAS[table_name]).parquet(
            str(tmp_path / table_name)
        )

    return append_and_stream


@pytest.fixture
def run_disturbed(world, deliver):
    """Run a job on three out-of-order batches, with duplicates far apart, and inject a failure in the second."""

    def run(
        job, crash_table, table_names=("rating_feed",), combine=lambda stream: stream
    ):
        for batch_index in range(3):
            stream = combine(
                *(
                    deliver(name, world.tables[name][batch_index::3])
                    for name in table_names
                )
            )
            if batch_index == 1:
                with crash_before(f"{crash_table}/versions"):
                    job.catch_up(stream)
            job.catch_up(stream)
        return job.result()

    return run


def test_current_ratings_and_item_totals_match_batch(
    spark, data, world, output, run_disturbed
):
    job = ItemTotals(spark, output, data.catalog)
    assert_same_rows(
        run_disturbed(job, "votes").toArrow(),
        run_duckdb_query(world.folder, live.STREAM_ITEM_TOTALS_SQL),
    )
    assert_same_rows(
        job.votes.read().toArrow(),
        run_duckdb_query(world.folder, live.STREAM_CURRENT_RATINGS_SQL),
    )


def test_late_events_do_not_overwrite_newer_ratings_or_undo_deletes(
    spark, output, deliver
):
    def make_event(event_id, item, rating, hour):
        return event_id, 1, item, rating, START + dt.timedelta(hours=hour), START

    job = CurrentRatings(spark, output)
    job.catch_up(
        deliver(
            "rating_feed",
            [
                make_event(1, 10, 4.0, 5),
                make_event(2, 20, None, 5),
                make_event(3, 30, 2.0, 5),
            ],
        )
    )
    assert collect_sorted_tuples(job.result()) == [(1, 10, 4.0, 1), (1, 30, 2.0, 3)]
    job.catch_up(
        deliver(
            "rating_feed",
            [
                make_event(4, 10, 1.0, -999),
                make_event(5, 20, 1.0, 4),
                make_event(6, 30, None, 5),
            ],
        )
    )
    assert collect_sorted_tuples(job.result()) == [(1, 10, 4.0, 1)]


@pytest.mark.parametrize("n_first", [2, 3])
def test_retracting_large_rating_preserves_precision(
    spark, data, output, deliver, n_first
):
    events = [
        (n, user, 1, rating, START, START)
        for n, (user, rating) in enumerate([(1, 4.0), (2, 1e17), (2, None)])
    ]
    job = ItemTotals(spark, output, data.catalog)
    for batch in filter(None, (events[:n_first], events[n_first:])):
        job.catch_up(deliver("rating_feed", batch))
    assert collect_sorted_tuples(job.result().drop("title")) == [(1, 1, 4.0)]


def test_trending_items(spark, world, output, run_disturbed):
    trending_items = run_disturbed(TrendingItems(spark, output), "charts")
    assert_same_rows(
        trending_items.toArrow(),
        run_duckdb_query(world.folder, live.STREAM_TRENDING_ITEMS_SQL),
    )


def test_error_monitor(spark, data, world, output, run_disturbed):
    daily_metrics = run_disturbed(ErrorMonitor(spark, output, data.model), "days")
    assert_same_rows(
        daily_metrics.toArrow(),
        run_duckdb_query(world.folder, live.STREAM_MODEL_ERROR_SQL),
    )


def get_active_user_ratings(world):
    active_users = {user for user, item, _ in world.live if item in world.items}
    return [
        row
        for row in world.ratings + world.live
        if row[0] in active_users and row[1] in world.items
    ]


def test_incremental_user_vectors_match_brute_force(
    spark, data, world, output, run_disturbed
):
    actual = run_disturbed(
        IncrementalUserVectors(spark, output, data.ratings, data.model.items), "moments"
    )
    expected = brute_force.solve_side(
        get_active_user_ratings(world), brute_force.USER, world.items
    )
    assert_same_vectors(vectors(actual, "user_id"), expected)


def test_fold_in_backfill_matches_brute_force(spark, world, strategy):
    actual = live.stream_fold_in_users(spark, world.folder).toPandas()
    observations = get_active_user_ratings(world)
    expected = brute_force.solve_side(observations, brute_force.USER, world.items)
    assert_same_vectors(vectors_from_elements(actual, "user_id"), expected)
    assert dict(zip(actual.user_id, actual.n_ratings)) == Counter(
        row[0] for row in observations
    )


def test_every_request_is_answered_or_recorded_exactly_once(
    spark, data, world, output, run_disturbed
):
    server = RequestServer(spark, output).publish(
        data.model, data.ratings, data.table("rating_feed"), data.catalog
    )
    responses = run_disturbed(server, "unanswered", ["rec_requests"])
    assert_same_rows(
        responses.drop("model_version").toArrow(),
        run_duckdb_query(world.folder, live.STREAM_SERVE_REQUESTS_SQL),
    )
    processed_ids = (
        responses.where("rec_rank = 1")
        .select("request_id")
        .union(server.unanswered.read().select("request_id"))
    )
    assert collect_sorted_tuples(processed_ids) == sorted(
        row[:1] for row in world.tables["rec_requests"]
    )


def test_single_request_scans_one_candidate_bucket(spark, data, output):
    with configured(spark, {settings.TABLE_BUCKET_BYTES.name: 1000}):
        server = RequestServer(spark, output).publish(
            data.model, data.ratings, data.table("rating_feed"), data.catalog
        )
    candidates, _ = server.offers_for(make_df(spark, "user_id INT", [(2,)]))
    assert (
        len(candidates.inputFiles()) == 1 < len(server.offers.read().inputFiles())
        and candidates.count() >= 20
    )


def test_recommendation_hits_match_batch(spark, data, world, output, run_disturbed):
    job = HitTracker(
        spark,
        output,
        recommend(data.model, data.ratings, data.catalog, k=20),
        data.model.users,
    )
    outcomes = run_disturbed(
        job, "outcomes", ["rec_requests", "rating_feed"], requests_and_ratings
    )
    expected = run_duckdb_query(world.folder, live.STREAM_RECOMMENDATION_HITS_SQL)
    assert any(expected["n_liked_hits"].to_pylist())
    assert_same_rows(outcomes.toArrow(), expected)


def test_each_file_is_loaded_once(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = RatingFileLoader(spark, output)
    stream = stream_lines(spark, str(input_dir))
    # The malformed lines are synthetic test data.
    (input_dir / "one.dat").write_text("1::2::3::10\n1::2::3::10\n\n")
    job.catch_up(stream)
    (input_dir / "two.dat").write_text(
        "1::3::4::17\n oops \n1::4::5::-19\n1::5::5::19\n"
    )
    with crash_before("ratings/versions"):
        job.catch_up(stream)
    for _ in range(2):
        job.catch_up(stream)
    assert collect_sorted_tuples(job.result()) == [
        ("one.dat", 2, 0, 0, 1),
        ("two.dat", 1, 1, 1, 1),
    ]
    assert collect_sorted_tuples(job.rejected.read().select("line")) == [
        ("",),
        (" oops ",),
    ]


def test_running_server_switches_to_promoted_model(spark, data, world, output, deliver):
    registry = ModelRegistry(spark, f"{output}/registry").bootstrap(data.model)
    server = LiveRecommendationServer(
        spark, f"{output}/server", registry, data.ratings, data.catalog
    )
    retrainer = Retrainer(
        spark, f"{output}/trainer", server, data.ratings, AlsParams(3, 0.05, 4)
    )
    streams = deliver("rec_requests", [(1, 2, START)]), deliver("rating_feed", [])
    serving_query = server.start(
        union_requests_and_events(*streams), interval="200 milliseconds"
    )
    try:
        wait_until_caught_up(serving_query)
        events = deliver("rating_feed", world.tables["rating_feed"])
        with crash_before("vectors/versions"):
            retrainer.catch_up(events)
        retrainer.catch_up(events)
        deliver("rec_requests", [(2, 2, START + dt.timedelta(days=30))])
        wait_until_caught_up(serving_query)
    finally:
        serving_query.stop()

    assert collect_sorted_tuples(
        registry.decisions().select("candidate_version", "promoted")
    ) == [(1, True), (2, True)]
    assert collect_sorted_tuples(
        server.result().select("request_id", "model_version").distinct()
    ) == [(1, 1), (2, 2)]
    model = registry.load(2)
    users = vectors(model.users.where("user_id = 2"), "user_id")
    items = vectors(model.items, "item_id")
    expected = brute_force.lists(
        users, items, world.ratings + world.live, world.catalog, 20
    )
    assert_same_rows(
        server.result()
        .where("request_id = 2")
        .select(*expected.column_names)
        .toArrow(),
        expected,
    )


def test_server_stores_one_history_row_per_user(spark, data, output):
    """Use a synthetic history with repeated ratings of one user's top two items, plus rows with nulls."""
    user = data.model.users.first().user_id
    users_df = make_df(spark, "user_id LONG", [(user,)])
    pair_schema = "user_id LONG, item_id LONG"
    top_items = [
        row[2]
        for row in collect_sorted_tuples(
            recommend(
                data.model, make_df(spark, pair_schema, []), data.catalog, users_df, k=5
            )
        )
    ]
    history = make_df(
        spark,
        pair_schema,
        [(user, item) for item in top_items[:2]] * 50
        + [(user, None), (None, top_items[2])],
    )
    registry = ModelRegistry(spark, f"{output}/registry").bootstrap(data.model)
    server = LiveRecommendationServer(
        spark, f"{output}/server", registry, history, data.catalog, k=3
    )
    assert server.history.read().count() == 2

    requests = make_df(spark, SCHEMAS["rec_requests"], [(1, user, START)])
    server.apply(
        union_requests_and_events(requests, make_df(spark, SCHEMAS["rating_feed"], [])),
        0,
    )
    assert collect_sorted_tuples(server.result().select("rec_rank", "item_id")) == list(
        enumerate(top_items[2:], 1)
    )


def test_small_batches_accumulate_to_trigger_retraining(spark, data, output, deliver):
    registry = ModelRegistry(spark, f"{output}/registry").bootstrap(data.model)
    server = LiveRecommendationServer(
        spark, f"{output}/server", registry, data.ratings, data.catalog
    )
    retrainer = Retrainer(
        spark,
        f"{output}/trainer",
        server,
        data.ratings,
        AlsParams(2, 10.0, 1),
        min_events=10,
    )
    for start_id, n_decisions in ((0, 1), (5, 2)):
        retrainer.catch_up(
            deliver(
                "rating_feed",
                [(n, 2, 1, 4.0, START, START) for n in range(start_id, start_id + 5)],
            )
        )
        assert registry.decisions().count() == n_decisions
    assert registry.version_in_service() == 1 and server.vectors.version() == 1


def test_retraining_backfill_responses_match_reported_model_version(
    spark, world, output
):
    responses = live.stream_retrain_and_swap(spark, world.folder, output)
    registry = ModelRegistry(spark, f"{output}/registry")
    promoted = collect_sorted_tuples(
        registry.decisions().where("promoted").select("candidate_version")
    )
    assert collect_sorted_tuples(
        responses.select("model_version").distinct()
    ) == promoted and promoted[:2] == [(1,), (2,)]
    assert (
        responses.count()
        == responses.select("request_id", "rec_rank").distinct().count()
    )
    for (version,) in promoted:
        version_responses = responses.where(f"model_version = {version}").drop(
            "model_version"
        )
        assert collect_sorted_tuples(
            registry.load(version).score(version_responses.drop("score"))
        ) == collect_sorted_tuples(version_responses)
    decisions = registry.decisions().where("candidate_version > 1").collect()
    assert len(decisions) == 2 and all(
        row.promoted == (row.new_rmse < row.stored_rmse) for row in decisions
    )

    requested_at = {
        request_id: timestamp
        for request_id, _, timestamp in world.tables["rec_requests"]
    }
    first_received = run_duckdb_query(
        world.folder,
        f"WITH {sql.LIVE_RATINGS_CTE} SELECT user_id, item_id, min(received_at) FROM live GROUP BY ALL",
    )
    first_rated_at = {
        (user, item): timestamp
        for user, item, timestamp in zip(*first_received.to_pydict().values())
    }
    first_rated_at |= dict.fromkeys((row[:2] for row in world.ratings), dt.datetime.min)
    for row in responses.collect():
        assert requested_at[row.request_id] < first_rated_at.get(
            (row.user_id, row.item_id), dt.datetime.max
        )
