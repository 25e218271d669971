"""Tests that approximate and heuristic results stay within their stated bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from tastemill.model import FactorModel
from tastemill.operators.approximate import (
    RecallNotReachedError,
    find_similar_users,
    recommend_from_shortlists,
)
from tastemill.operators.clusters import cluster_users
from tastemill.operators.recommend import recommend
from tastemill.plans import evaluation, modelling, neighbours, profiling, serving, sql
from tastemill.session import configured
from tastemill.sources.dataset import Dataset
from tests import brute_force
from tests.support import make_df, collect_sorted_tuples, vectors
from tests.world import run_duckdb_query

USER_FACTORS_SCHEMA = "user_id LONG, features ARRAY<DOUBLE>"
ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": 7,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
}


@pytest.fixture(params=["odd rows", "sample"])
def folder(request, world):
    return (
        world.folder
        if request.param == "odd rows"
        else request.getfixturevalue("sample_dir")
    )


def assert_recommendation_recall(actual, model, ratings, catalog):
    exact = recommend(model, ratings, catalog, k=20).toPandas()
    assert (
        actual.join(ratings, ["user_id", "item_id"]).isEmpty()
        and actual.join(catalog, "item_id", "anti").isEmpty()
    )
    assert collect_sorted_tuples(
        model.score(actual.drop("score"))
    ) == collect_sorted_tuples(actual)
    actual = actual.toPandas().sort_values(
        ["score", "item_id"], ascending=[False, True]
    )
    assert (actual.groupby("user_id").cumcount() + 1 == actual.rec_rank).all()
    assert (
        actual.groupby("user_id").item_id.nunique().to_dict()
        == exact.groupby("user_id").size().to_dict()
    )
    assert (
        actual.score >= actual.user_id.map(exact.groupby("user_id").score.min())
    ).mean() >= 0.9


def assert_neighbor_recall(actual, user_vectors):
    user_ids = sorted(user for user in user_vectors if user_vectors[user].any())
    unit_vectors = np.array(
        [user_vectors[user] / np.linalg.norm(user_vectors[user]) for user in user_ids]
    )
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    k = min(10, len(user_ids) - 1)
    actual = actual.toPandas()
    actual = actual.assign(key=-np.rint(actual.similarity * 1e9)).sort_values(
        ["key", "neighbor_id"]
    )
    assert actual.groupby("user_id").neighbor_id.nunique().to_dict() == dict.fromkeys(
        user_ids, k
    )
    assert (
        actual.groupby("user_id").cumcount() + 1 == actual.neighbor_rank
    ).all() and len(actual) == k * len(user_ids)
    user_idx = np.searchsorted(user_ids, actual.user_id)
    neighbor_idx = np.searchsorted(user_ids, actual.neighbor_id)
    np.testing.assert_allclose(
        actual.similarity, similarities[user_idx, neighbor_idx], atol=1e-12
    )
    assert (
        actual.similarity >= np.partition(similarities, -k)[user_idx, -k] - 1e-9
    ).mean() >= 0.8


def test_approx_recommendations_meet_recall_target(spark, folder):
    dataset = Dataset(spark, folder)
    assert_recommendation_recall(
        serving.approx_recommend_all_users(spark, folder),
        dataset.model,
        dataset.ratings,
        dataset.catalog,
    )


def test_recall_holds_with_diverse_users_and_exhausted_shortlist(spark):
    rng = np.random.default_rng(0)
    item_vectors = np.vstack(
        [rng.normal(size=(400, 6)), 1e-3 * rng.normal(size=(30, 6))]
    )
    model = FactorModel.of(
        make_df(spark, USER_FACTORS_SCHEMA, enumerate(rng.normal(size=(600, 6)))),
        make_df(spark, "item_id LONG, features ARRAY<DOUBLE>", enumerate(item_vectors)),
    )
    seen_df = make_df(
        spark, "user_id LONG, item_id LONG", [(0, item) for item in range(400)]
    )
    assert_recommendation_recall(
        recommend_from_shortlists(model, seen_df, model.items),
        model,
        seen_df,
        model.items,
    )


def test_niche_users_get_niche_items_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    user_vectors = rng.normal([3, 0, 0, 0], 0.3, (2000, 4))
    item_vectors = rng.normal([1, 0, 0, 0], 0.3, (3000, 4))
    user_vectors[:20], item_vectors[:30] = rng.normal(
        [0, 0, 0, 3], 0.3, (20, 4)
    ), rng.normal([-1, 0, 0, 3], 0.1, (30, 4))
    model = FactorModel.of(
        make_df(spark, USER_FACTORS_SCHEMA, enumerate(user_vectors)),
        make_df(spark, "item_id LONG, features ARRAY<DOUBLE>", enumerate(item_vectors)),
    )
    seen_df = make_df(spark, "user_id LONG, item_id LONG", [])
    recommendations = collect_sorted_tuples(
        recommend_from_shortlists(model, seen_df, model.items)
    )
    assert [item < 30 for _, _, item, _ in recommendations] == [True] * 20 * 20 + [
        False
    ] * 1980 * 20
    with configured(spark, ALTERNATE_PARTITIONING_CONF):
        assert (
            collect_sorted_tuples(
                recommend_from_shortlists(model, seen_df, model.items)
            )
            == recommendations
        )


def test_similar_users_and_clusters_do_not_depend_on_partitioning(spark):
    users_df = make_df(
        spark,
        USER_FACTORS_SCHEMA,
        enumerate(np.random.default_rng(1).normal(size=(2000, 4))),
    )
    expected = collect_sorted_tuples(
        find_similar_users(users_df, 4, reach=16)
    ), collect_sorted_tuples(cluster_users(users_df, 4).drop("sq_distance"))
    with configured(spark, ALTERNATE_PARTITIONING_CONF):
        users_df = users_df.repartition(3)
        assert (
            collect_sorted_tuples(find_similar_users(users_df, 4, reach=16))
            == expected[0]
        )
        assert (
            collect_sorted_tuples(cluster_users(users_df, 4).drop("sq_distance"))
            == expected[1]
        )


def test_high_dimensional_search_meets_recall_target_or_raises(spark):
    user_vectors = dict(enumerate(np.random.default_rng(2).normal(size=(1500, 40))))
    users_df = make_df(spark, USER_FACTORS_SCHEMA, user_vectors.items())
    with pytest.raises(RecallNotReachedError):
        find_similar_users(users_df, 40, reach=16, max_reach=16)
    assert_neighbor_recall(find_similar_users(users_df, 40, reach=64), user_vectors)


def test_similar_users_meet_recall_target(spark, folder):
    user_vectors = vectors(Dataset(spark, folder).table("user_factors"), "user_id")
    assert_neighbor_recall(neighbours.approx_similar_users(spark, folder), user_vectors)


def test_similar_users_with_narrow_search_and_many_duplicate_vectors(spark):
    user_vectors = dict(enumerate(np.random.default_rng(0).normal(size=(3000, 8))))
    user_vectors |= dict.fromkeys(range(1000), user_vectors[0])
    assert_neighbor_recall(
        find_similar_users(
            make_df(spark, USER_FACTORS_SCHEMA, user_vectors.items()), 8, reach=32
        ),
        user_vectors,
    )


def test_fewer_users_than_requested_neighbors(spark):
    user_vectors = {
        1: np.array([1.0, 0.0]),
        2: np.array([-1.0, 0.0]),
        3: np.array([0.0, 0.0]),
        4: np.array([1.0, 1.0]),
    }
    assert_neighbor_recall(
        find_similar_users(
            make_df(spark, USER_FACTORS_SCHEMA, user_vectors.items()), 2
        ),
        user_vectors,
    )
    assert find_similar_users(
        make_df(spark, USER_FACTORS_SCHEMA, [(1, [1.0, 0.0])]), 2
    ).isEmpty()


def test_user_clusters_are_compact_and_deterministic(spark, folder):
    assignments = (
        neighbours.user_taste_clusters(spark, folder)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    user_vectors = vectors(Dataset(spark, folder).table("user_factors"), "user_id")
    assert list(assignments.index) == sorted(user_vectors)
    points = pd.DataFrame(
        [user_vectors[user] for user in assignments.index], assignments.index
    )
    centroids = points.groupby(assignments.cluster_id).mean()
    assert (
        list(centroids.index)
        == sorted(assignments.reset_index().groupby("cluster_id").user_id.min())
        and len(centroids) == 10
    )
    sq_distances = np.square(points.to_numpy()[:, None] - centroids.to_numpy()).sum(
        axis=2
    )
    cluster_idx = centroids.index.get_indexer(assignments.cluster_id)
    np.testing.assert_allclose(
        assignments.sq_distance,
        sq_distances[np.arange(len(cluster_idx)), cluster_idx],
        atol=1e-9,
    )
    assert (sq_distances.argmin(axis=1) == cluster_idx).mean() >= 0.95
    assert (
        assignments.sq_distance.sum()
        <= np.square(points - points.mean()).to_numpy().sum() / 2
    )
    assert (
        dict(
            collect_sorted_tuples(
                neighbours.user_taste_clusters(spark, folder).drop("sq_distance")
            )
        )
        == assignments.cluster_id.to_dict()
    )


@pytest.mark.parametrize("n_distinct", [1, 4, 10])
def test_duplicate_vectors_do_not_produce_empty_clusters(spark, n_distinct):
    rows = [(user, [10.0**-user if user < n_distinct else 1.0]) for user in range(300)]
    assignments = collect_sorted_tuples(
        cluster_users(make_df(spark, USER_FACTORS_SCHEMA, rows), 1).drop("sq_distance")
    )
    assert assignments == [
        (user, user if user < n_distinct else 0) for user in range(300)
    ]


def test_approx_error_quantiles_are_within_rank_tolerance(spark, world):
    quantiles = collect_sorted_tuples(
        evaluation.approx_error_quantiles(spark, world.folder)
    )
    assert [row[:2] for row in quantiles] == [
        (s, p) for s in ("test", "train", "validation") for p in (50, 90, 95, 99)
    ]
    for split, percentile, n_scored, estimate in quantiles:
        errors = np.sort(
            np.abs(brute_force.errors(world.split(split), world.users, world.items))
        )
        min_rank = math.floor((percentile / 100 - 0.001) * n_scored)
        max_rank = math.ceil((percentile / 100 + 0.001) * n_scored) + 1
        assert n_scored == len(errors)
        assert (
            errors[max(min_rank, 1) - 1] - 1e-12
            <= estimate
            <= errors[min(max_rank, n_scored) - 1] + 1e-12
        )


def test_approx_monthly_summary_is_within_tolerance(spark, folder):
    exact = run_duckdb_query(
        folder,
        f"""WITH {sql.VALID_RATINGS_CTE},
        dated AS (
            SELECT *, date_trunc('month', make_timestamp(ts * 1000000))::DATE AS month
            FROM valid WHERE ts BETWEEN 1 AND 2147483647
        )
        SELECT month, count(*), count(DISTINCT user_id), count(DISTINCT item_id),
               (SELECT count(DISTINCT user_id) FROM dated earlier WHERE earlier.month <= dated.month)
        FROM dated GROUP BY month ORDER BY month""",
    )
    for actual, exact_row in zip(
        collect_sorted_tuples(profiling.approx_monthly_summary(spark, folder)),
        exact.to_pylist(),
        strict=True,
    ):
        expected = tuple(exact_row.values())
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.05, abs=2
        )


def test_training_rmse_is_well_below_rating_stddev(spark, sample_dir):
    model = FactorModel.from_sides(modelling.train_als(spark, sample_dir), 8)
    predictions = model.score(
        Dataset(spark, sample_dir).ratings.where("ts % 10 < 6")
    ).toPandas()
    assert brute_force.rmse(
        predictions.score - predictions.rating
    ) <= 0.75 * predictions.rating.std(ddof=0)


def test_rmse_improves_with_more_training_data(spark, sample_dir):
    smallest_run, *_, largest_run = (
        modelling.als_learning_curve(spark, sample_dir).orderBy("train_cut").collect()
    )
    assert (
        largest_run.rmse < 0.9 * largest_run.baseline_rmse
        and largest_run.rmse < 0.95 * smallest_run.rmse
    )


def test_every_fold_beats_baseline_rmse_by_ten_percent(spark, sample_dir):
    folds = modelling.als_cross_validation(spark, sample_dir).collect()
    assert all(row.rmse < 0.9 * row.baseline_rmse for row in folds)


def test_implicit_recommendations_beat_popularity_baseline_hit_rate(spark, sample_dir):
    candidates = run_duckdb_query(
        sample_dir,
        f"""WITH {sql.VALID_RATINGS_CTE},
        train AS (SELECT DISTINCT user_id, item_id FROM valid WHERE split = 'train'),
        later AS (SELECT DISTINCT user_id, item_id, true AS taken FROM valid WHERE split <> 'train'),
        items AS (SELECT item_id, count(*) AS n FROM train SEMI JOIN movies USING (item_id) GROUP BY ALL)
        SELECT user_id, item_id, taken NOTNULL AS taken,
               row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id) <= 20 AS popular
        FROM (FROM (SELECT DISTINCT user_id FROM train), items)
        ANTI JOIN train USING (user_id, item_id) LEFT JOIN later USING (user_id, item_id)""",
    ).to_pandas()
    recommendations = modelling.implicit_recommendations(spark, sample_dir).toPandas()
    joined = recommendations.merge(candidates)
    assert len(joined) == len(
        recommendations
    ) == candidates.popular.sum() and joined.is_hit.equals(joined.taken)
    assert recommendations.is_hit.sum() > (candidates.popular & candidates.taken).sum()
