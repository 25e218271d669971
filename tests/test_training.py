"""Tests for model training against brute-force fits with the same initial factors and Spark MLlib ALS."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml.recommendation import ALS

from tastemill import settings
from tastemill.functions.ratings import in_split
from tastemill.model import FactorModel
from tastemill.operators import als, tuning
from tastemill.operators.als import AlsParams, broadcast_sweeps
from tastemill.operators.biases import fit_biases
from tastemill.operators.ratings import sample_users
from tastemill.plans import modelling
from tastemill.session import configured
from tastemill.sources import files, scratch
from tastemill.sources.models import load_model
from tests import brute_force
from tests.brute_force import ITEM, USER
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    assert_same_vectors,
    collect_sorted_tuples,
    vectors,
    vectors_from_elements,
)
from tests.world import SHARED_ACCOUNT

FAST_ALS_PARAMS = AlsParams(rank=3, reg_param=0.1, max_iter=2)


def assert_model_factors(model, expected_user_factors, expected_item_factors):
    assert_same_vectors(vectors(model.users, "user_id"), expected_user_factors)
    assert_same_vectors(vectors(model.items, "item_id"), expected_item_factors)


def test_train_many_matches_brute_force(data, world, start, strategy):
    grid = [FAST_ALS_PARAMS, AlsParams(rank=2, reg_param=1.0, max_iter=1)]
    models = als.train_many(data.ratings, grid, [in_split("train"), in_split("test")])
    cases = [(split, params) for split in ("train", "test") for params in grid]
    for index, (split, params) in enumerate(cases):
        assert_model_factors(
            models.model(index), *brute_force.fit(world.split(split), start, params)
        )


def test_training_with_many_tasks_blocks_and_shards_matches_brute_force(
    spark, data, world, start, monkeypatch
):
    monkeypatch.setattr(broadcast_sweeps, "BLOCK_CELLS", 50)
    monkeypatch.setattr(broadcast_sweeps, "REDUCER_SUMS", (1, 4000))
    with configured(spark, {settings.TRAINING_TASK_RATINGS.name: 100}):
        assert_model_factors(
            als.train(data.ratings, FAST_ALS_PARAMS),
            *brute_force.fit(world.ratings, start, FAST_ALS_PARAMS),
        )


def test_small_model_is_solved_on_executors(data, world, start, monkeypatch):
    original_solve = broadcast_sweeps.solve

    def solve_in_task(*args):
        if TaskContext.get() is None:
            raise AssertionError("solved outside a task")
        return original_solve(*args)

    monkeypatch.setattr(broadcast_sweeps, "solve", solve_in_task)
    assert_model_factors(
        als.train(data.ratings, FAST_ALS_PARAMS),
        *brute_force.fit(world.ratings, start, FAST_ALS_PARAMS),
    )


def test_training_tolerates_cache_eviction(spark, data, world, start, monkeypatch):
    original_advance = broadcast_sweeps.BroadcastSweeps.advance

    def clear_cache_and_advance(sweeps, states):
        spark.catalog.clearCache()
        return original_advance(sweeps, states)

    monkeypatch.setattr(
        broadcast_sweeps.BroadcastSweeps, "advance", clear_cache_and_advance
    )
    assert_model_factors(
        als.train(data.ratings, FAST_ALS_PARAMS),
        *brute_force.fit(world.ratings, start, FAST_ALS_PARAMS),
    )


def test_empty_subset_does_not_affect_other_models(data, world, start):
    models = als.train_many(
        data.ratings,
        [FAST_ALS_PARAMS],
        [in_split("train") & in_split("test"), in_split("train")],
    )
    assert_model_factors(models.model(0), {}, {})
    assert_model_factors(
        models.model(1), *brute_force.fit(world.split("train"), start, FAST_ALS_PARAMS)
    )
    unfitted_metrics, fitted_metrics = tuning.compute_held_out_errors(
        models, data.ratings, [None, 3.0]
    )
    assert unfitted_metrics["rmse"] is None and fitted_metrics["rmse"] > 0


def test_train_als_is_deterministic_and_matches_brute_force(spark, world, start):
    first_run, second_run = (
        collect_sorted_tuples(modelling.train_als(spark, world.folder))
        for _ in range(2)
    )
    assert first_run == second_run
    train = world.split("train")
    for name, side, expected in zip(
        ("user", "item"), (USER, ITEM), brute_force.fit(train, start, AlsParams())
    ):
        assert_same_vectors(
            {row[1]: row[3] for row in first_run if row[0] == name}, expected
        )
        assert {row[1]: row[2] for row in first_run if row[0] == name} == Counter(
            row[side] for row in train
        )


def test_rank_one_converges_to_same_optimum_as_mllib(data):
    ratings = data.ratings.where(
        "user_id BETWEEN 0 AND 99 AND item_id BETWEEN 0 AND 99"
    )
    estimator = ALS(
        rank=1,
        regParam=1.0,
        maxIter=15,
        nonnegative=True,
        userCol="user_id",
        itemCol="item_id",
    )
    models = FactorModel.from_mllib(estimator.setNumBlocks(1).fit(ratings)), als.train(
        ratings, AlsParams(1, 1.0, 15)
    )
    mllib_scores, actual_scores = (
        [row[-1] for row in collect_sorted_tuples(model.score(ratings))]
        for model in models
    )
    assert actual_scores == pytest.approx(mllib_scores, abs=1e-3)


def test_implicit_training_matches_dense_normal_equations(data, world, start, strategy):
    users, items = (
        sorted({row[side] for row in world.ratings}) for side in (USER, ITEM)
    )
    rated_pairs = {row[:2] for row in world.ratings}
    preference = np.array(
        [[(user, item) in rated_pairs for item in items] for user in users], dtype=float
    )

    def solve(preferences, fixed_factors):
        weighted_factors = [fixed_factors.T * (1 + 2 * row) for row in preferences]
        normal_matrices = [
            weighted @ fixed_factors + 0.1 * row.sum() * np.eye(3)
            for weighted, row in zip(weighted_factors, preferences)
        ]
        return np.array(
            [
                np.linalg.solve(lhs, weighted @ row)
                for lhs, weighted, row in zip(
                    normal_matrices, weighted_factors, preferences
                )
            ]
        )

    item_vectors = np.array([start[item][:3] for item in items])
    for _ in range(FAST_ALS_PARAMS.max_iter):
        item_vectors = solve(preference.T, solve(preference, item_vectors))
    model = als.train_implicit(data.ratings, FAST_ALS_PARAMS, confidence=3.0)
    assert_model_factors(
        model,
        dict(zip(users, solve(preference, item_vectors))),
        dict(zip(items, item_vectors)),
    )


def test_warm_start_matches_brute_force_and_saves_model(spark, world, output):
    result = modelling.als_warm_start(spark, world.folder, output).toPandas()
    users, items = brute_force.warm_start(world.split("train"), world.items, 10)
    assert_same_vectors(
        vectors_from_elements(result[result.side == "user"], "id"), users
    )
    assert_same_vectors(
        vectors_from_elements(result[result.side == "item"], "id"), items
    )
    assert_model_factors(load_model(spark, output), users, items)


def test_train_and_recommend_excludes_items_rated_in_any_split(spark, world, start):
    users, items = brute_force.fit(world.split("train"), start, AlsParams())
    requested_users = {
        user: users[user]
        for _, user, _ in world.tables["rec_requests"]
        if user in users
    }
    result = modelling.train_and_recommend(spark, world.folder).drop("title", "genres")
    assert_same_rows(
        result.toArrow(),
        brute_force.lists(requested_users, items, world.ratings, world.catalog, 20),
    )


def test_list_churn_matches_brute_force(spark, world):
    refreshed_model = brute_force.warm_start(world.split("train"), world.items, 10)
    old_lists, new_lists = (
        brute_force.lists(*model, world.ratings, world.catalog, 20)
        .to_pandas()
        .groupby("user_id")
        .item_id.agg(list)
        for model in ((world.users, world.items), refreshed_model)
    )
    expected = [
        (
            user,
            len({*before} & {*after}),
            len({*after} - {*before}),
            len({*before} - {*after}),
            before[0] == after[0],
        )
        for user, before in old_lists.items()
        if (after := new_lists.get(user))
    ]
    assert (
        collect_sorted_tuples(modelling.warm_start_list_churn(spark, world.folder))
        == expected
    )


def test_warm_start_without_broadcasts(spark, data, world):
    with configured(spark, NO_BROADCAST_CONF):
        model = als.continue_training(data.ratings, data.model.items, max_iter=2)
    assert_model_factors(model, *brute_force.warm_start(world.ratings, world.items, 2))


def test_fold_in_adds_new_items_and_preserves_existing_factors(
    spark, world, output, strategy
):
    result = modelling.fold_in_new_items(spark, world.folder, output).toPandas()
    eligible_ratings = [
        row
        for row in world.ratings
        if row[ITEM] not in world.items and row[USER] in world.users
    ]
    new_items = brute_force.solve_side(eligible_ratings, ITEM, world.users)
    assert_same_vectors(vectors_from_elements(result, "item_id"), new_items)
    assert dict(zip(result.item_id, result.n_ratings)) == Counter(
        row[ITEM] for row in eligible_ratings
    )
    assert_model_factors(
        load_model(spark, output), world.users, world.items | new_items
    )


def brute_force_biases(train, n_iterations):
    mean = np.mean([row[2] for row in train])
    biases = [Counter(), Counter()]
    for side in [ITEM, USER] * n_iterations:
        for entity_id, rows in brute_force.group_ratings(train, side).items():
            residual_sum = sum(
                row[2] - mean - biases[1 - side][row[1 - side]] for row in rows
            )
            biases[side][entity_id] = residual_sum / (len(rows) + 10)
    return sorted(
        (
            name,
            entity_id,
            len(rows),
            pytest.approx(biases[side][entity_id], abs=1e-9),
            pytest.approx(mean, abs=1e-9),
        )
        for name, side in (("user", USER), ("item", ITEM))
        for entity_id, rows in brute_force.group_ratings(train, side).items()
    )


def test_biases_match_brute_force(spark, world):
    assert collect_sorted_tuples(
        modelling.bias_baseline(spark, world.folder)
    ) == brute_force_biases(world.split("train"), 10)


def test_biases_without_broadcasts(spark, data, world):
    with configured(spark, NO_BROADCAST_CONF):
        assert collect_sorted_tuples(
            fit_biases(data.ratings, max_iter=2)
        ) == brute_force_biases(world.ratings, 2)


def expected_trial(train, held_out, initial_factors):
    metrics = brute_force.compute_held_out_metrics(
        train, held_out, *brute_force.fit(train, initial_factors, AlsParams())
    )
    return pytest.approx((len(train), len(held_out), *metrics), abs=1e-8)


def test_cross_validation_matches_separate_fits(spark, world, start):
    result = collect_sorted_tuples(modelling.als_cross_validation(spark, world.folder))
    assert [row[0] for row in result] == [0, 1, 2, 3, 4]
    for fold, *metrics in result:
        train, held_out = (
            [r for r in world.ratings if (abs(r[3]) % 10 // 2 == fold) == in_fold]
            for in_fold in (False, True)
        )
        assert tuple(metrics) == expected_trial(train, held_out, start)


def test_backtest_trains_only_on_ratings_before_cutoff(spark, world, start):
    result = collect_sorted_tuples(modelling.als_time_backtest(spark, world.folder))
    assert [row[0] for row in result] == [
        dt.date(2023, month, 1) for month in (1, 4, 7, 10)
    ]
    cutoffs = [
        1_672_531_200,
        1_680_307_200,
        1_688_169_600,
        1_696_118_400,
        1_704_067_200,
    ]
    for (_, *metrics), begin, end in zip(result, cutoffs, cutoffs[1:]):
        train, held_out = (
            [row for row in world.ratings if lower <= row[3] < upper]
            for lower, upper in ((1, begin), (begin, end))
        )
        assert tuple(metrics) == expected_trial(train, held_out, start)


def test_grid_search_matches_separate_fits(spark, world, start):
    result = collect_sorted_tuples(modelling.als_grid_search(spark, world.folder))
    assert [row[1:4] for row in result] == [
        (r, reg, n) for r in (8, 12) for reg in (0.1, 10.0) for n in (10, 20)
    ]
    train = world.split("train")
    validation = world.split("validation")
    for row in result:
        expected = brute_force.compute_held_out_metrics(
            train, validation, *brute_force.fit(train, start, AlsParams(*row[1:4]))
        )
        assert row[4:7] == pytest.approx(expected, abs=1e-8)
    assert [row[0] for row in result if row[7]] == [
        np.argmin([row[5] for row in result])
    ]


def test_find_best_index_selects_first_lowest_valid_rmse():
    assert (
        tuning.find_best_index(
            [{"rmse": value} for value in (None, float("nan"), 0.9, 0.5, 0.5)]
        )
        == 3
    )
    assert tuning.find_best_index([{"rmse": None}]) is None


def test_convergence_curve_tracks_single_training_run(spark, world, start):
    curve = (
        modelling.als_convergence_curve(spark, world.folder)
        .toPandas()
        .set_index("iteration")
        .sort_index()
    )
    assert list(curve.index) == list(range(1, 21))
    assert curve.objective.is_monotonic_decreasing
    train = world.split("train")
    for iteration in (1, 7, 20):
        users, items = brute_force.fit(train, start, AlsParams(max_iter=iteration))
        train_rmse = brute_force.rmse(brute_force.errors(train, users, items))
        penalty = 0.1 * np.mean(
            [users[u] @ users[u] + items[i] @ items[i] for u, i, *_ in train]
        )
        held_out_metrics = brute_force.compute_held_out_metrics(
            train, world.split("validation"), users, items
        )
        expected = (len(train), train_rmse**2 + penalty, train_rmse, *held_out_metrics)
        assert tuple(curve.loc[iteration]) == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize(
    ("n_users", "expected"), [(0, 0), (1, 1), (100, 10), (101, 11)]
)
def test_user_sample_is_ten_percent_rounded_up_and_independent_of_partitioning(
    spark, n_users, expected
):
    ratings = spark.range(3 * n_users).selectExpr("id DIV 3 AS user_id")
    sample = collect_sorted_tuples(sample_users(ratings, 10, seed=1))
    assert len(set(sample)) == len(sample) == expected
    assert (
        collect_sorted_tuples(sample_users(ratings.repartition(5), 10, seed=1))
        == sample
    )


@pytest.mark.parametrize(
    "bad",
    [{"rank": 0}, {"reg_param": 0.0}, {"reg_param": float("nan")}, {"max_iter": 0}],
)
def test_als_params_rejects_invalid_values(bad):
    with pytest.raises(ValueError):
        AlsParams(**bad)


def test_learning_curve_evaluates_all_models_on_same_held_out_ratings(
    spark, world, start
):
    def get_scorable_held_out(train):
        users, items = ({row[side] for row in train} for side in (USER, ITEM))
        return [
            row
            for row in world.ratings
            if math.fmod(row[3], 100) >= 80 and row[0] in users and row[1] in items
        ]

    train_sets = {
        cutoff: [row for row in world.ratings if math.fmod(row[3], 100) < cutoff]
        for cutoff in (20, 40, 60, 80)
    }
    curve = collect_sorted_tuples(modelling.als_learning_curve(spark, world.folder))
    for row, (cutoff, train) in zip(curve, train_sets.items(), strict=True):
        metrics = brute_force.compute_held_out_metrics(
            train,
            get_scorable_held_out(train_sets[20]),
            *brute_force.fit(train, start, AlsParams()),
        )
        assert row == pytest.approx(
            (cutoff, len(train), len(get_scorable_held_out(train)), *metrics)
        )


def test_training_without_shared_accounts_matches_brute_force(spark, world, start):
    train = world.split("train")
    test = [row for row in world.split("test") if row[0] != SHARED_ACCOUNT]
    filtered_train = [row for row in train if row[0] != SHARED_ACCOUNT]
    full_model, (users, items) = (
        brute_force.fit(rows, start, AlsParams()) for rows in (train, filtered_train)
    )
    n_scored, filtered_rmse, baseline_rmse = brute_force.compute_held_out_metrics(
        filtered_train, test, users, items
    )
    full_rmse = brute_force.rmse(
        brute_force.errors(
            [row for row in test if row[0] in users and row[1] in items], *full_model
        )
    )
    n_lost = len(brute_force.errors(test, *full_model)) - n_scored
    expected = (
        1,
        len(train) - len(filtered_train),
        n_scored,
        n_lost,
        full_rmse,
        filtered_rmse,
        baseline_rmse,
        full_rmse - filtered_rmse,
    )
    assert collect_sorted_tuples(
        modelling.train_without_shared_accounts(spark, world.folder)
    ) == [pytest.approx(expected)]


def test_shuffle_strategy_does_not_accumulate_scratch_tables(spark, data):
    def count_scratch_tables_after_training(max_iter):
        with configured(spark, {settings.MAX_BROADCAST_VALUES.name: 0}), scratch.scope(
            spark
        ):
            als.train(data.ratings, AlsParams(1, 0.1, max_iter))
            return len(
                files.list_children(
                    spark, scratch.new_scratch_path(spark, "any").rpartition("/")[0]
                )
            )

    assert count_scratch_tables_after_training(
        4
    ) == count_scratch_tables_after_training(2)
