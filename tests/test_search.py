"""Tests for exact top-k search and recommendations from vectors computed on the fly."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.functions.selection import top_k_dot_products
from tastemill.model import FactorModel
from tastemill.operators import search
from tastemill.operators.content import vectors_from_genres
from tastemill.operators.recommend import recommend_users_for_items, recommend
from tastemill.plans import serving
from tastemill.session import configured
from tastemill.sources.table import Table
from tests import brute_force
from tests.support import assert_same_rows, make_df, collect_sorted_tuples
from tests.world import RANK, run_duckdb_query


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 9),
    st.integers(1, 150),
    st.integers(1, 12),
    st.floats(0, 1),
)
def test_top_k_dot_products_matches_full_sort(seed, rank, n_targets, k, exclusion_rate):
    rng = np.random.default_rng(seed)
    pool = np.vstack([rng.normal(size=(12, rank)), np.zeros(rank)])
    queries = rng.choice(pool, 7)
    targets = rng.choice(pool, n_targets)
    exclusion_mask = rng.random((7, n_targets)) < exclusion_rate
    expected = []
    for row, query in enumerate(queries):
        scores = {
            column: np.cumsum(query * targets[column])[-1]
            for column in np.flatnonzero(~exclusion_mask[row])
        }
        top_columns = sorted(scores, key=lambda column: (-scores[column], column))[:k]
        expected += [
            (row, position, column, scores[column])
            for position, column in enumerate(top_columns, 1)
        ]
    assert (
        list(zip(*top_k_dot_products(queries, targets, exclusion_mask, k))) == expected
    )


def test_rounded_ties_are_broken_by_lowest_target_index():
    args = (
        np.array([[1.0]]),
        np.array([[0.5], [0.5 + 1e-12], [0.4]]),
        np.zeros((1, 3), dtype=bool),
        1,
    )
    assert list(top_k_dot_products(*args)[2]) == [1]
    assert list(top_k_dot_products(*args, decimals=9)[2]) == [0]


def test_recommendation_scores_exactly_match_batch_scores(data):
    recommendations = recommend(data.model, data.ratings, data.catalog)
    assert collect_sorted_tuples(
        data.model.score(recommendations.drop("score"))
    ) == collect_sorted_tuples(recommendations)


def test_supports_high_rank_vectors_and_int32_ids(spark, strategy):
    users, items = (
        dict(enumerate(np.random.default_rng(n).normal(size=(n, 40)))) for n in (30, 60)
    )
    model = FactorModel.of(
        make_df(spark, "user_id INT, features ARRAY<DOUBLE>", users.items()),
        make_df(spark, "item_id INT, features ARRAY<DOUBLE>", items.items()),
    )
    seen = [(user, item) for user in users for item in items if (user + item) % 3 == 0]
    recommendations = recommend(
        model, make_df(spark, "user_id LONG, item_id LONG", seen), model.items, k=4
    )
    expected = brute_force.lists(users, items, seen, items, 4)
    assert_same_rows(recommendations.toArrow(), expected)
    assert_same_rows(model.score(recommendations.drop("score")).toArrow(), expected)


def test_top_k_breaks_ties_by_item_id_after_exclusions(spark, strategy):
    users = {user: np.array([1.0, user - 3.0]) for user in range(8)}
    items = {
        item: np.array([0.7, 0.1] if item % 10 else [item / 100, 0.1])
        for item in range(120)
    }
    model = FactorModel.of(
        make_df(spark, "user_id LONG, features ARRAY<DOUBLE>", users.items()),
        make_df(spark, "item_id LONG, features ARRAY<DOUBLE>", items.items()),
    )
    seen = [(user, item) for user in users for item in range(user * 16)]
    recommendations = recommend(
        model, make_df(spark, "user_id LONG, item_id LONG", seen), model.items, k=7
    )
    assert_same_rows(
        recommendations.toArrow(), brute_force.lists(users, items, seen, items, 7)
    )


def test_k_must_be_positive(data):
    with pytest.raises(ValueError):
        recommend(data.model, data.ratings, data.catalog, k=0)


def test_new_users_match_brute_force(spark, world, strategy):
    new_user_ratings = [row for row in world.ratings if row[0] not in world.users]
    users = brute_force.solve_side(new_user_ratings, brute_force.USER, world.items)
    expected = brute_force.lists(users, world.items, world.ratings, world.catalog, 20)
    assert expected.num_rows > 0
    assert_same_rows(
        serving.recommend_for_new_users(spark, world.folder).toArrow(), expected
    )


def test_cold_items_match_brute_force(spark, world, strategy):
    item_genres = {
        item: set((genres or "").split("|")) - {""}
        for item, (_, genres) in world.catalog.items()
    }
    known_items = [item for item in item_genres if item in world.items]
    vocabulary = sorted(set().union(*(item_genres[item] for item in known_items)))
    features = {
        item: np.array([1.0, *(genre in item_genres[item] for genre in vocabulary)])
        for item in item_genres
    }
    weights = np.linalg.lstsq(
        np.vstack(
            [[features[item] for item in known_items], np.eye(len(vocabulary) + 1)[1:]]
        ),
        np.vstack(
            [
                [world.items[item] for item in known_items],
                np.zeros((len(vocabulary), RANK)),
            ]
        ),
    )[0]
    cold_item_vectors = {
        item: features[item] @ weights
        for item in item_genres
        if item not in world.items
    }
    expected = brute_force.lists(
        world.users, cold_item_vectors, world.ratings, world.catalog, 20
    )
    assert_same_rows(
        serving.recommend_cold_items(spark, world.folder).toArrow(), expected
    )


def test_unseen_genre_has_zero_weight(spark):
    catalog = make_df(
        spark,
        "item_id LONG, genres STRING",
        [(1, "A"), (2, "B"), (3, "New"), (4, None), (5, "A|New")],
    )
    factors = make_df(
        spark, "item_id LONG, features ARRAY<DOUBLE>", [(1, [1.0]), (2, [3.0])]
    )
    predicted = dict(
        collect_sorted_tuples(vectors_from_genres(factors, catalog, rank=1))
    )
    assert predicted == {
        3: [pytest.approx(2.0)],
        4: [pytest.approx(2.0)],
        5: [pytest.approx(1.5)],
    }


def test_audience_search_collects_only_items_and_merges_arrow_batches(
    spark, data, world, monkeypatch
):
    fetched = []
    original_fetch = search.fetch_if_at_most
    monkeypatch.setattr(
        search,
        "fetch_if_at_most",
        lambda *args: fetched.append(original_fetch(*args)) or fetched[-1],
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        actual = recommend_users_for_items(
            data.model, data.ratings, data.catalog, k=6
        ).toArrow()
    assert_same_rows(
        actual,
        run_duckdb_query(
            world.folder,
            f"FROM ({serving.AUDIENCE_FOR_ITEMS_SQL}) WHERE user_rank <= 6",
        ),
    )
    assert [set(rows[0].to_pylist()) for rows in fetched] == [
        world.items.keys() & world.catalog
    ]


def test_reranking_matches_reference_ridge_regression(spark, world, output, strategy):
    train = world.split("train")
    global_mean = np.mean([row[2] for row in train])
    grouped_ratings = [brute_force.group_ratings(train, side) for side in (0, 1)]

    def build_features(*pair):
        rating_lists = (
            [row[2] for row in ratings_by_id.get(key, [])]
            for ratings_by_id, key in zip(grouped_ratings, pair)
        )
        return [
            1,
            world.users[pair[0]] @ world.items[pair[1]],
            *(np.mean(ratings + [global_mean] * 20) for ratings in rating_lists),
        ]

    validation_rows = [
        row
        for row in world.split("validation")
        if row[0] in world.users and row[1] in world.items
    ]
    design_matrix = np.vstack(
        [[build_features(*row[:2]) for row in validation_rows], np.eye(4)[1:]]
    )
    weights = np.linalg.lstsq(
        design_matrix, [row[2] for row in validation_rows] + [0] * 3
    )[0]
    expected = []
    for user in sorted(
        {row[1] for row in world.tables["rec_requests"]} & world.users.keys()
    ):
        candidates = brute_force.lists(
            {user: world.users[user]}, world.items, world.ratings, world.catalog, 50
        )
        scores = {
            item: build_features(user, item) @ weights
            for item in candidates["item_id"].to_pylist()
        }
        top_items = sorted(scores, key=lambda item: (-round(scores[item], 9), item))[
            :20
        ]
        expected += [
            (user, position, item, scores[item])
            for position, item in enumerate(top_items, 1)
        ]

    actual = collect_sorted_tuples(
        serving.rerank_recommendations(spark, world.folder, output)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=1e-9
    )
    assert list(Table(spark, output).read().first()) == pytest.approx(
        [len(validation_rows), *weights]
    )
