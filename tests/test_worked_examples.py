"""Test cases small enough to verify by hand. All movies and users are synthetic."""

import datetime as dt
import math

import pytest

from tastemill.operators.pruning import compute_k_core
from tastemill.plans import evaluation, genres, live, loading, neighbours, serving
from tastemill.sources.dataset import SCHEMAS
from tests.support import make_df, collect_sorted_tuples
from tests.world import START, write_tables

TRAIN, VALIDATION, TEST = 100, 106, 108
DAY = dt.timedelta(days=1)
TICK = dt.timedelta(microseconds=1)


@pytest.fixture(scope="module")
def cinema(tmp_path_factory):
    """Write a dataset where item n scores (100 - n) / 32 and ranks n - 2 for user 1, who has rated items 1 and 2."""
    item_genres = {
        1: "Drama",
        2: "Action|Comedy",
        3: "Action",
        4: "Drama",
        5: "Action|Comedy",
        6: "drama",
        22: "Drama",
    }
    item_genres |= {23: "Action", 52: "Action|Comedy", 53: "Drama"}
    titles = {4: "Two\r\nlines", 5: "", 22: "User 1: top"}
    follow_ups = [
        (3, 5.0, START),
        (4, 3.5, START + TICK),
        (22, 4.0, START + DAY),
        (23, 5.0, START + DAY),
    ]
    follow_ups += [(5, 5.0, START + DAY + TICK), (6, None, START + TICK)]
    tables = {
        "movies": [
            (n, titles.get(n, f"Film {n}"), item_genres.get(n)) for n in range(1, 61)
        ],
        "item_factors": [(n, [(100 - n) / 32]) for n in range(1, 61)],
        "user_factors": [(1, [1.0])],
        "ratings": [
            (1, 1, 0.5, TRAIN),
            (1, 2, 5.0, TEST),
            (1, 3, math.nan, TRAIN),
            (2, 3, 4.0, TRAIN),
        ],
        "rec_requests": [(10, 1, START), (11, 1, START + TICK), (12, 2, START)],
        "rating_feed": [
            (n, 1, item, rating, ts, ts)
            for n, (item, rating, ts) in enumerate(follow_ups)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("cinema"), tables)


def test_user_genre_filter_matches_exact_strings_within_top_50(spark, cinema):
    recs = genres.recommendations_in_user_genres(spark, cinema)
    assert collect_sorted_tuples(recs.select("rec_rank", "item_id")) == [
        (2, 4),
        (3, 5),
        (20, 22),
        (50, 52),
    ]
    assert collect_sorted_tuples(genres.user_genre_title_lists(spark, cinema)) == [
        (1, "Action|Comedy", ["", "Film 52"]),
        (1, "Drama", ["Two\r\nlines", "User 1: top"]),
    ]


def test_top_20_recommendations_are_grouped_by_genre(spark, cinema):
    assert collect_sorted_tuples(genres.recommendations_by_genre(spark, cinema)) == [
        (1, "Action", 1, ["3 Film 3"]),
        (1, "Action|Comedy", 3, ["5 "]),
        (1, "Drama", 2, ["4 Two\r\nlines", "22 User 1: top"]),
        (1, "drama", 4, ["6 Film 6"]),
    ]


def test_filtering_before_ranking_includes_items_outside_top_50(spark, cinema):
    recs = genres.recommend_within_genres(spark, cinema)
    assert collect_sorted_tuples(recs.select("rec_rank", "item_id")) == [
        (1, 4),
        (2, 5),
        (3, 22),
        (4, 52),
        (5, 53),
    ]


def test_closing_report_rounds_half_up_and_handles_edge_case_titles(spark, cinema):
    lines = collect_sorted_tuples(serving.export_closing_report(spark, cinema))
    assert [line for _, section, _, line in lines if section == "by_genre"] == [
        *("Genre recommended :Drama", "Two  lines", "User 1: top"),
        *("Genre recommended :Action|Comedy", "", "Film 52"),
    ]
    assert (1, "top", 1, "3 Film 3::Action Rating:3.0313") in lines
    assert (1, "top", 5, "7 Film 7:: Rating:2.9063") in lines
    assert (
        1,
        "own_genres",
        4,
        "52 Film 52::Action|Comedy Rating:1.5000",
    ) in lines and len(lines) == 20 + 4 + 6


def test_one_day_attribution_window_excludes_start_and_includes_end(spark, cinema):
    """Items 4, 22 and 23 fall in the window of request 10, and 22, 23 and 5 in that of 11. Item 23 has rank 21."""
    assert collect_sorted_tuples(live.stream_recommendation_hits(spark, cinema)) == [
        (10, 1, 3, 2, 1),
        (11, 1, 3, 2, 2),
    ]


def test_ranking_metrics(spark, tmp_path):
    """The relevant items are at ranks 1, 3 and 29 for user 1, and at rank 60 for user 2. User 3 has none."""
    non_relevant_ratings = [
        (1, 1, 2.0, VALIDATION),
        (1, 1, 5.0, TEST),
        (1, 3, 3.5, TEST),
        (3, 1, 1.0, TEST),
    ]
    tables = {
        "movies": [(n, "", None) for n in range(1, 61)],
        "item_factors": [(n, [-float(n)]) for n in range(1, 61)],
        "user_factors": [(user, [1.0]) for user in (1, 2, 3)],
        "ratings": [
            *non_relevant_ratings,
            (1, 2, 4.0, TEST),
            (1, 4, 5.0, TEST),
            (1, 30, 4.5, TEST),
            (2, 60, 4.0, TEST),
        ],
    }
    ideal_dcg = 1 + 1 / math.log2(3) + 1 / 2
    assert collect_sorted_tuples(
        evaluation.ranking_metrics(spark, write_tables(tmp_path, tables))
    ) == [
        pytest.approx(
            (20, 2, 2 / 20 / 2, 2 / 3 / 2, 1 / 2, (1 + 1 / 2) / ideal_dcg / 2)
        ),
        pytest.approx(
            (
                50,
                2,
                3 / 50 / 2,
                1 / 2,
                1 / 2,
                (1 + 1 / 2 + 1 / math.log2(30)) / ideal_dcg / 2,
            )
        ),
    ]


def test_rmse_by_segment(spark, tmp_path):
    """Every prediction is 3, so the errors on the three test ratings are 2, -1 and 0."""
    train = [(user, 1, 5.0, TRAIN) for user in (1, 1, 1, 3)]
    tables = {
        "movies": [(1, "", "Drama"), (2, "", None)],
        "item_factors": [(1, [3.0]), (2, [3.0])],
        "user_factors": [(1, [1.0]), (2, [1.0])],
        "ratings": [*train, (1, 1, 1.0, TEST), (1, 2, 4.0, TEST), (2, 1, 3.0, TEST)],
    }
    assert collect_sorted_tuples(
        evaluation.rmse_by_segment(spark, write_tables(tmp_path, tables))
    ) == [
        ("genres", "Drama", 2, math.sqrt(2), 1.0),
        ("item_popularity", "0", 1, 1.0, -1.0),
        ("item_popularity", "4", 2, math.sqrt(2), 1.0),
        ("user_activity", "0", 1, 0.0, 0.0),
        ("user_activity", "2", 2, math.sqrt(2.5), 0.5),
    ]


def test_co_liked_items(spark, tmp_path):
    """Nine users like item 1; four of them like item 2. Two of those like item 3; a third's 3.5 does not count."""
    users_by_item = {1: range(9), 2: (0, 1, 2, 3, 3), 3: (0, 1, 20)}
    likes = [(user, item) for item in users_by_item for user in users_by_item[item]]
    tables = {
        "movies": [(n, "", None) for n in (1, 2, 3)],
        "ratings": [(*pair, 4.0, TRAIN) for pair in likes] + [(2, 3, 3.5, TRAIN)],
    }
    actual = collect_sorted_tuples(
        neighbours.co_liked_items(spark, write_tables(tmp_path, tables))
    )
    assert actual == [(1, 1, 2, 4, 4 / 6), (2, 1, 1, 4, 4 / 6)]


def test_k_core_prunes_iteratively_and_preserves_duplicates(spark, strategy):
    """Users 1 and 2 both rated items 1 and 2. A chain from item 2 ends at a user who rated one item twice."""
    core_edges = [(1, 1), (1, 1), (1, 2), (2, 1), (2, 2)]
    chain_edges = [(3, 2), (3, 3), (4, 3), (4, 3)]
    ratings = make_df(
        spark,
        SCHEMAS["ratings"],
        [(*pair, 4.0, TRAIN) for pair in core_edges + chain_edges],
    )
    assert collect_sorted_tuples(compute_k_core(ratings, 2, 2)) == [
        (*pair, 4.0, TRAIN) for pair in core_edges
    ]


def test_pruned_ratings_are_written_as_plain_parquet(spark, tmp_path, output):
    dense_ratings = [
        (user, item, 3.0, TRAIN) for user in range(10) for item in range(10)
    ]
    data_dir = write_tables(
        tmp_path,
        {"ratings": dense_ratings + [(10, item, 3.0, TRAIN) for item in range(1, 11)]},
    )
    assert (
        collect_sorted_tuples(loading.prune_sparse_ratings(spark, data_dir, output))
        == collect_sorted_tuples(spark.read.parquet(output))
        == dense_ratings
    )
