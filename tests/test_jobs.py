"""Tests for batch job outputs, input validation and failure recovery."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tastemill.jobs import serving, training
from tastemill.jobs.full_run import run_recommender
from tastemill.jobs.promotion import evaluate_challenger
from tastemill.operators import als, tuning
from tastemill.operators.als import AlsParams
from tastemill.operators.ratings import filter_rating_events
from tastemill.plans import loading, modelling
from tastemill.plans.serving import recommender_full_run
from tastemill.sources.models import (
    ModelRegistry,
    load_model,
    read_item_export,
    save_model,
)
from tastemill.sources.table import Table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    assert_same_vectors,
    crash_before,
    make_df,
    collect_sorted_tuples,
    vectors,
)
from tests.world import run_duckdb_query

SMALL_GRID = tuning.build_parameter_grid([2], [0.1, 10.0], [1, 2])


@pytest.fixture
def fitted(monkeypatch):
    """Record the parameter grids that are actually fitted during the test."""
    grids, train_in_waves = [], als.train_in_waves

    def train_spy(ratings, grid):
        grids.append(grid)
        return train_in_waves(ratings, grid)

    monkeypatch.setattr(als, "train_in_waves", train_spy)
    return grids


def test_training_publishes_best_model_without_refitting(spark, world, start, output):
    (summary,) = modelling.train_and_publish_model(
        spark, world.folder, output
    ).collect()
    grid = (
        Table(spark, f"{output}/grid")
        .read()
        .orderBy("validation_rmse", "grid_index")
        .collect()
    )
    assert len(grid) == 8 and grid[0].is_best
    assert summary[:4] == (*grid[0][1:4], grid[0].validation_rmse)

    train = world.split("train")
    users, items = brute_force.fit(train, start, AlsParams(*summary[:3]))
    expected = brute_force.compute_held_out_metrics(
        train, world.split("test"), users, items
    )
    assert (
        summary.n_scored,
        summary.test_rmse,
        summary.baseline_rmse,
    ) == pytest.approx(expected)
    assert (summary.n_users, summary.n_items) == (len(users), len(items))
    assert_same_vectors(
        vectors(load_model(spark, f"{output}/model").users, "user_id"), users
    )
    assert_same_vectors(
        vectors(read_item_export(spark, f"{output}/item_vectors"), "item_id"), items
    )


def test_training_resumes_without_refitting_completed_grid_points(
    spark, data, output, fitted
):
    with crash_before("cells/versions/00000002"):
        training.train_and_publish(data.ratings, output, SMALL_GRID)
    with crash_before("summary"):
        training.train_and_publish(data.ratings, output, SMALL_GRID)
    training.train_and_publish(data.ratings, output, SMALL_GRID)
    assert fitted == [
        list(SMALL_GRID),
        [params for params in SMALL_GRID if params.max_iter == 2],
    ]
    expected_df = tuning.grid_search(data.ratings, SMALL_GRID)
    assert_same_rows(
        Table(spark, f"{output}/grid").read().toArrow(), expected_df.toArrow()
    )

    with pytest.raises(FileExistsError):
        training.train_and_publish(data.ratings, output, SMALL_GRID)
    training.train_and_publish(
        data.ratings.filter("user_id != 2"), output, SMALL_GRID, overwrite=True
    )
    assert fitted[-1] == list(SMALL_GRID)


def test_training_rejects_output_directory_with_unrelated_files(data, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        training.train_and_publish(data.ratings, str(tmp_path), SMALL_GRID)


def test_training_fails_without_validation_data(spark, data, output):
    with pytest.raises(training.NoUsableModelError):
        training.train_and_publish(
            data.ratings.filter("ts % 10 < 6"), output, SMALL_GRID[:1]
        )
    assert not Table(spark, f"{output}/model").exists()


def test_tuning_on_a_sample_refits_on_all_users(spark, world, start, output):
    (summary,) = modelling.tune_on_sample_and_refit(
        spark, world.folder, output
    ).collect()
    assert summary.n_sample_users == -(-len({row[0] for row in world.ratings}) // 10)
    grid = Table(spark, f"{output}/grid").read().collect()
    assert len(grid) == 8 and [row[1:4] for row in grid if row.is_best] == [
        summary[1:4]
    ]
    train = world.split("train")
    users, items = brute_force.fit(train, start, AlsParams(*summary[1:4]))
    assert summary[4:] == pytest.approx(
        brute_force.compute_held_out_metrics(train, world.split("test"), users, items)
    )
    assert_same_vectors(
        vectors(load_model(spark, f"{output}/model").items, "item_id"), items
    )


def test_full_run_recommends_from_saved_model(spark, world, output):
    result = recommender_full_run(spark, world.folder, output)
    ratings = [
        tuple(row.values())
        for row in run_duckdb_query(
            world.folder, loading.INGEST_RATING_FILES_SQL
        ).to_pylist()
    ]
    catalog = {
        row["item_id"]: row
        for row in run_duckdb_query(
            world.folder, loading.INGEST_CATALOG_FILE_SQL
        ).to_pylist()
    }
    model = load_model(spark, f"{output}/training/model")
    requested_users = {row[1] for row in world.tables["rec_requests"]}
    users = {
        user: vector
        for user, vector in vectors(model.users, "user_id").items()
        if user in requested_users
    }
    expected = brute_force.lists(
        users, vectors(model.items, "item_id"), ratings, catalog, 50
    )
    assert_same_rows(result.select(*expected.column_names).toArrow(), expected)

    profile = {
        (user, catalog[item]["genres"]) for user, item, *_ in ratings if item in catalog
    }
    rows = result.collect()
    for row in rows:
        assert (row.title, row.genres) == (
            catalog[row.item_id]["title"],
            catalog[row.item_id]["genres"],
        )
        assert (row.in_top_20, row.in_user_genres) == (
            row.rec_rank <= 20,
            (row.user_id, row.genres) in profile,
        )
    assert Table(spark, f"{output}/rating_counts").read().first().n_ratings == len(
        ratings
    )
    assert sum(Table(spark, f"{output}/split_counts").read().first()) == len(ratings)
    for name, column, flag in (
        ("by_genre", "labels", "in_top_20"),
        ("in_user_genres", "titles", "in_user_genres"),
    ):
        groups = Table(spark, f"{output}/{name}").read().collect()
        assert sum(len(group[column]) for group in groups) == sum(
            row[flag] for row in rows
        )


@pytest.mark.parametrize(
    ("mistake", "error"),
    [
        ({"rating_files": "/no/such/*.dat"}, FileNotFoundError),
        ({"catalog_file": "/no/such/file"}, FileNotFoundError),
        ({"users": []}, ValueError),
        ({"users": "12"}, ValueError),
        ({"users": 2**63}, ValueError),
        ({"grid": []}, ValueError),
        ({"output": str(Path(__file__).parent)}, FileExistsError),
    ],
)
def test_full_run_validates_arguments_before_processing(spark, output, mistake, error):
    valid_kwargs = {
        "rating_files": __file__,
        "catalog_file": __file__,
        "users": 1,
        "output": output,
    }
    with pytest.raises(error):
        run_recommender(spark, **valid_kwargs | mistake)
    assert not Path(output).exists()


def test_write_report_accepts_single_user_id(data, world, output):
    save_model(data.model, f"{output}/model")
    report = serving.write_report(
        f"{output}/model", 2**40, data.ratings, data.catalog, f"{output}/report"
    )
    expected = brute_force.lists(
        {2**40: world.users[2**40]}, world.items, world.ratings, world.catalog, 20
    )
    assert_same_rows(report.drop("title", "genres").toArrow(), expected)


def test_publish_lists_is_atomic_and_idempotent(data, output):
    table = serving.publish_lists(data.model, data.ratings, data.catalog, output, k=5)
    published = collect_sorted_tuples(table.read())
    with crash_before("versions"):
        serving.publish_lists(data.model, data.ratings, data.catalog, output, k=1)
    assert collect_sorted_tuples(table.read()) == published
    assert (
        collect_sorted_tuples(
            serving.publish_lists(
                data.model, data.ratings, data.catalog, output, k=5
            ).read()
        )
        == published
    )


def test_refresh_rewrites_only_affected_users_and_is_idempotent(
    spark, data, world, output
):
    table = serving.publish_lists(data.model, data.ratings, data.catalog, output, k=5)
    new_pairs = [(2, item) for item in world.items] + [
        (5, table.read().filter("user_id = 5").first().item_id),
        (6, 999),
    ]
    args = (
        table,
        data.model,
        data.ratings,
        data.catalog,
        make_df(spark, "user_id LONG, item_id LONG", new_pairs),
    )

    assert {row.user_id for row in serving.refresh_lists(*args).collect()} == {2, 5}
    expected = brute_force.lists(
        world.users, world.items, world.ratings + new_pairs, world.catalog, 5
    )
    assert_same_rows(table.read().toArrow(), expected)
    assert {
        row.user_id for row in spark.read.parquet(table.folders()[-1]).collect()
    } == {2, 5}
    assert serving.refresh_lists(*args).isEmpty() and table.version() == 2


def test_better_model_is_promoted(spark, world, start, output):
    (decision,) = modelling.retrain_and_promote(spark, world.folder, output).collect()
    users, items = brute_force.fit(world.ratings, start, AlsParams())
    known_users = users.keys() & world.users
    known_items = items.keys() & world.items
    scorable_ratings = [
        row for row in world.live if row[0] in known_users and row[1] in known_items
    ]
    models = (world.users, world.items), (users, items)
    rmses = [
        brute_force.rmse(brute_force.errors(scorable_ratings, *model))
        for model in models
    ]
    assert (
        decision[:3] == pytest.approx((len(scorable_ratings), *rmses))
        and decision.promoted
    )
    assert ModelRegistry(spark, output).version_in_service() == 2


def test_worse_unscored_or_partially_saved_model_is_not_promoted(spark, data, output):
    registry = ModelRegistry(spark, output).bootstrap(data.model)
    recent_ratings = filter_rating_events(data.table("rating_feed"))
    assert not evaluate_challenger(
        registry, data.ratings, recent_ratings, AlsParams(2, 10.0, 2)
    )["promoted"]
    unscored = evaluate_challenger(
        registry, data.ratings, recent_ratings.limit(0), AlsParams(3, 0.1, 1)
    )
    assert (unscored["n_scored"], unscored["new_rmse"], unscored["promoted"]) == (
        0,
        None,
        False,
    )
    with crash_before("models/versions"):
        evaluate_challenger(
            registry, data.ratings, recent_ratings, AlsParams(3, 0.1, 3)
        )
    registry.bootstrap(replace(data.model, users=data.model.users.filter(F.lit(False))))
    assert registry.version_in_service() == 1 and registry.decisions().count() == 3
