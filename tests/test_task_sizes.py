"""Per-task memory, input and shuffle sizes stay bounded as the ratings grow. All ratings are synthetic."""

import numpy as np
import pytest

from tastemill import settings
from tastemill.functions import least_squares
from tastemill.jobs import training
from tastemill.operators import als, tuning
from tastemill.operators.als import AlsParams, broadcast_sweeps
from tastemill.operators.audit import find_shared_accounts
from tastemill.operators.evaluation import list_churn
from tastemill.operators.genres import compute_genre_affinity
from tastemill.operators.joins import prefer_hash_joins
from tastemill.operators.recommend import recommend
from tastemill.session import configured
from tastemill.sources.table import Table
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted_tuples,
    written_plans,
)

SINGLE_ITERATION_PARAMS = AlsParams(rank=2, max_iter=1)
RATINGS_SCHEMA = "user_id LONG, item_id LONG, rating DOUBLE, ts LONG"
SMALL_GROUPING_TASKS_CONF = {
    settings.GROUPING_TASK_ROWS.name: 100,
    settings.HOT_KEY_ROWS.name: 100,
}


def make_synthetic_ratings(spark, n_rows=2000):
    """Generate 50 ratings per user across 97 items, with timestamps in 2022 and 2023."""
    ts_expr = "1640995200 + id * 1000003 % 63072000 AS ts"
    return spark.range(n_rows).selectExpr(
        "id DIV 50 AS user_id", "id % 97 AS item_id", "id % 9 / 2 AS rating", ts_expr
    )


def make_synthetic_item_factors(spark):
    return spark.range(97).selectExpr("id AS item_id", "array(1D, id / 97) AS features")


@pytest.fixture
def blocks_come_singly(monkeypatch):
    """Fails any training task that is handed several blocks at once, although one fills a batch."""
    original_unpack = broadcast_sweeps._unpack

    def unpack_single_block_batches(batches):
        for batch in batches:
            if len(batch) > 1:
                raise AssertionError(f"{len(batch)} blocks at once")
            yield from original_unpack([batch])

    monkeypatch.setattr(broadcast_sweeps, "_unpack", unpack_single_block_batches)
    monkeypatch.setattr(broadcast_sweeps, "BLOCK_CELLS", 50)
    monkeypatch.setattr(broadcast_sweeps, "BATCH_BYTES", 100, raising=False)


def test_backtest_reads_one_block_per_batch(spark, blocks_come_singly):
    ratings = make_synthetic_ratings(spark)
    quarters = tuning.backtest(ratings, 2023, SINGLE_ITERATION_PARAMS).collect()
    assert (
        sum(quarter.n_held_out for quarter in quarters)
        == ratings.filter("ts >= 1672531200").count()
    )


@pytest.fixture
def cached_bytes(monkeypatch):
    """Record the size in bytes of each training run's cached blocks."""
    original_close = broadcast_sweeps.BroadcastSweeps.close
    sizes = []

    def measure_and_close(sweeps):
        sizes.append(sweeps._blocks.toArrow().nbytes)
        original_close(sweeps)

    monkeypatch.setattr(broadcast_sweeps.BroadcastSweeps, "close", measure_and_close)
    return sizes


def test_each_extra_fold_caches_under_one_byte_per_rating(spark, cached_bytes):
    for n_folds in (2, 10):
        folds = tuning.cross_validate(
            make_synthetic_ratings(spark, 50_000), SINGLE_ITERATION_PARAMS, n_folds
        )
        assert [fold.n_scored for fold in folds.collect()] == [
            50_000 // n_folds
        ] * n_folds
    assert cached_bytes[1] - cached_bytes[0] < 8 * 50_000


def test_cell_batches_are_limited_by_row_count_only(spark, monkeypatch):
    original_pack = broadcast_sweeps._pack

    def check_batch_sizes_and_pack(batches, item_ids):
        batches = list(batches)
        if list(map(len, batches)) != [10_000, 2_000]:
            raise AssertionError(f"{len(batches)} batches")
        return original_pack(batches, item_ids)

    monkeypatch.setattr(broadcast_sweeps, "_pack", check_batch_sizes_and_pack)
    monkeypatch.setattr(broadcast_sweeps, "MIN_TASK_RATINGS_PER_ITEM", 1_000_000)
    arrow_conf = {
        f"spark.sql.execution.arrow.max{unit}PerBatch": 50_000
        for unit in ("Bytes", "Records")
    }
    with configured(spark, arrow_conf):
        folds = tuning.cross_validate(
            make_synthetic_ratings(spark, 12_000), SINGLE_ITERATION_PARAMS
        )
    assert [fold.n_scored for fold in folds.collect()] == [2_400] * 5


def test_score_assigned_joins_only_the_assigned_model_without_sorting(spark):
    ratings = make_synthetic_ratings(spark)
    models = als.train_many(
        ratings, [SINGLE_ITERATION_PARAMS], [ratings.user_id < 30, ratings.item_id < 50]
    )
    expected = collect_sorted_tuples(models.score(ratings).filter("model = ts % 2"))
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), prefer_hash_joins(spark):
        scored = models.score_assigned(ratings.selectExpr("*", "int(ts % 2) AS model"))
        assert collect_sorted_tuples(scored) == expected and 0 < len(expected) < 2000
    plan = get_physical_plan(scored).partition("Initial Plan")[0]
    assert "ShuffledHashJoin" in plan and "Generate" not in plan and "Sort" not in plan


def test_held_out_sets_may_overlap(spark):
    ratings = make_synthetic_ratings(spark)
    models = als.train_many(
        ratings, [SINGLE_ITERATION_PARAMS, AlsParams(rank=3, max_iter=1)]
    )
    errors = tuning.compute_held_out_errors(
        models, ratings, [2.0, 2.0], [ratings.user_id < 30, ratings.user_id >= 20]
    )
    assert [error["n_scored"] for error in errors] == [1500, 1000]


def test_refit_reads_one_block_per_batch(spark, output, blocks_come_singly):
    summary = training.tune_on_sample(
        make_synthetic_ratings(spark), output, [SINGLE_ITERATION_PARAMS]
    ).first()
    assert (summary.n_sample_users, summary.n_scored) == (4, 400)


def test_train_and_publish_reads_one_block_per_batch(spark, output, blocks_come_singly):
    summary = training.train_and_publish(
        make_synthetic_ratings(spark), output, [SINGLE_ITERATION_PARAMS]
    ).first()
    assert (summary.n_users, summary.n_items, summary.n_scored) == (40, 97, 400)


def test_recommend_after_warm_start_reads_one_block_per_batch(
    spark, blocks_come_singly
):
    ratings = make_synthetic_ratings(spark)
    items = make_synthetic_item_factors(spark)
    recs = recommend(
        als.continue_training(ratings, items, max_iter=1), ratings, items, k=5
    )
    assert collect_sorted_tuples(list_churn(recs, recs)) == [
        (user, 5, 0, 0, True) for user in range(40)
    ]


def test_cache_size_per_rating_stays_small_with_overlapping_subsets(
    spark, cached_bytes
):
    curve = tuning.compute_learning_curve(
        make_synthetic_ratings(spark, 50_000), params=SINGLE_ITERATION_PARAMS
    )
    assert collect_sorted_tuples(curve.select("n_train")) == [
        (10_000,),
        (20_000,),
        (30_000,),
        (40_000,),
    ]
    assert cached_bytes[0] < 12 * 50_000


def test_find_shared_accounts_repartitions_before_aggregating(spark):
    timestamps_by_user = {
        1: range(20),
        2: [1, 2] * 10,
        3: range(3),
        4: [1, 1, 2],
        None: range(3),
    }
    rows = [
        (user, item, 3.0, ts)
        for user, times in timestamps_by_user.items()
        for item in range(10)
        for ts in times
    ]
    with configured(spark, SMALL_GROUPING_TASKS_CONF):
        accounts = find_shared_accounts(make_df(spark, RATINGS_SCHEMA, rows))
        _, repartition_marker, upstream_plan = get_physical_plan(accounts).rpartition(
            ", 5), REPARTITION_BY_NUM"
        )
        assert repartition_marker and "Aggregate" not in upstream_plan
        assert collect_sorted_tuples(accounts) == [(None,), (1,), (3,)]


def test_warm_start_bounds_batch_size_on_large_input(spark, monkeypatch):
    original_unpack = broadcast_sweeps._unpack

    def check_batch_bytes_and_unpack(batches):
        for batch in batches:
            if batch.nbytes > 4 << 20:
                raise AssertionError(f"{batch.nbytes} bytes at once")
            yield from original_unpack([batch])

    monkeypatch.setattr(broadcast_sweeps, "_unpack", check_batch_bytes_and_unpack)
    monkeypatch.setattr(broadcast_sweeps, "MIN_TASK_RATINGS_PER_ITEM", 1_000_000)
    model = als.continue_training(
        make_synthetic_ratings(spark, 1_500_000),
        make_synthetic_item_factors(spark),
        max_iter=1,
    )
    assert model.users.count() == 30_000


def test_only_hot_key_users_are_pre_aggregated_before_training(spark, monkeypatch):
    original_init = broadcast_sweeps.BroadcastSweeps.__init__
    cell_counts = []

    def count_cells_and_init(sweeps, cells, *args):
        cell_counts.append(collect_sorted_tuples(cells.groupBy("user_id").count()))
        original_init(sweeps, cells, *args)

    monkeypatch.setattr(
        broadcast_sweeps.BroadcastSweeps, "__init__", count_cells_and_init
    )
    rows = [
        (user, n % 3, n % 5 + 0.5, n)
        for user, n_rows in ((1, 90), (2, 6))
        for n in range(n_rows)
    ]
    user_factors = []
    for hot_key_threshold in (2_000, 1_000_000):
        with configured(spark, {settings.HOT_KEY_ROWS.name: hot_key_threshold}):
            user_factors.append(
                [
                    vector
                    for _, vector in collect_sorted_tuples(
                        als.train(
                            make_df(spark, RATINGS_SCHEMA, rows),
                            SINGLE_ITERATION_PARAMS,
                        ).users
                    )
                ]
            )
    assert cell_counts == [[(1, 3), (2, 6)], [(1, 90), (2, 6)]]
    np.testing.assert_allclose(*user_factors, rtol=0, atol=1e-9)


@pytest.mark.parametrize("rank", [1, 8, 12])
def test_vectorized_solver_matches_numpy(rank, monkeypatch):
    rng = np.random.default_rng(rank)
    vectors = rng.normal(size=(50, 4, rank))
    ratings = rng.normal(size=(50, 4, 1))
    expected = np.linalg.solve(
        vectors.mT @ vectors + 0.1 * 4 * np.eye(rank), vectors.mT @ ratings
    )[..., 0]
    group_ids = np.arange(50).repeat(4)
    _, moments = least_squares.sum_moments(
        group_ids, vectors.reshape(-1, rank), np.ones(200), ratings.ravel()
    )
    moments[3], expected[3] = 0, np.nan
    monkeypatch.delattr(np.linalg, "solve")
    monkeypatch.setattr(least_squares, "SYSTEMS_PER_STEP", 16, raising=False)
    np.testing.assert_allclose(
        least_squares.solve(moments, rank, 0.1), expected, rtol=0, atol=1e-12
    )


def test_genre_affinity_repartitions_before_aggregating(spark):
    catalog = make_df(
        spark, "item_id LONG, genres STRING", [(0, "A|B"), (1, "A"), (2, None)]
    )
    rows = [
        (user, n % 4, n % 4 + 1.0, n)
        for user, n_rows in ((1, 400), (2, 2))
        for n in range(n_rows)
    ]
    with configured(spark, SMALL_GROUPING_TASKS_CONF):
        affinity = compute_genre_affinity(make_df(spark, RATINGS_SCHEMA, rows), catalog)
        _, repartition_marker, upstream_plan = get_physical_plan(affinity).rpartition(
            ", 5), REPARTITION_BY_NUM"
        )
        assert (
            repartition_marker
            and "Aggregate" not in upstream_plan.partition("BroadcastExchange")[0]
        )
        assert collect_sorted_tuples(affinity) == [
            (1, "A", 200, 1.5, 2.5, 0.5),
            (1, "B", 100, 1.0, 2.5, 0.25),
            (2, "A", 2, 1.5, 1.5, 1.0),
            (2, "B", 1, 1.0, 1.5, 0.5),
        ]


@pytest.mark.parametrize("bucket_bytes", [20_000, 16 << 20])
def test_merge_shuffles_existing_rows_once(spark, output, bucket_bytes):
    table = Table(spark, output, keys=["key"]).replace(
        spark.range(2000).selectExpr("id AS key", "'old' AS value")
    )
    updates = spark.range(2000, 6000).selectExpr("id DIV 2 AS key", "'new' AS value")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        settings.TABLE_BUCKET_BYTES.name: bucket_bytes,
    }
    with configured(spark, conf), written_plans() as plans:
        table.merge(updates)
    assert "".join(plans).count("Exchange") == 1
    assert collect_sorted_tuples(table.read()) == [
        (key, "old") for key in range(1000)
    ] + collect_sorted_tuples(updates)
