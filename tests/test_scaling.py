"""Tests for operator scalability: balanced partitions, pruned scans and no pairwise row explosion."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill import settings
from tastemill.operators.joins import find_hot_keys, join_dimension
from tastemill.operators.windows import with_global_row_number, with_running_totals
from tastemill.plans import genres, neighbours, profiling, serving
from tastemill.session import configured
from tastemill.streaming.base import deduplicate_stream
from tests.support import (
    NO_BROADCAST_CONF,
    make_df,
    get_physical_plan,
    collect_sorted_tuples,
    written_plans,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with key 0 and another third have a null key."""
    return spark.range(0, 6000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    dimension = spark.range(3000).selectExpr("id DIV 2 AS key", "id AS value")
    with configured(spark, NO_BROADCAST_CONF):
        assert collect_sorted_tuples(
            join_dimension(skewed, dimension, "key", how)
        ) == collect_sorted_tuples(skewed.join(dimension, "key", how))


def test_hot_and_null_keys_are_distributed_across_partitions(spark, skewed):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.adaptive.enabled": False,
    }
    with configured(spark, NO_BROADCAST_CONF | shuffle_conf):
        assert collect_sorted_tuples(find_hot_keys(skewed, "key")) == [(None,), (0,)]
        joined_df = join_dimension(
            skewed,
            spark.range(6000).toDF("key").withColumn("value", F.col("key") * 2),
            "key",
            "left",
        )
        partition_sizes = (
            joined_df.withColumn("task", F.spark_partition_id())
            .toPandas()
            .groupby("task")
            .size()
        )
    assert partition_sizes.max() < 1.2 * 6000 / 8


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_hot_keys_are_salted_regardless_of_broadcast_limit(spark, max_broadcast):
    facts = spark.range(0, 600 * 40, 1, 4).selectExpr("id % 600 AS key")
    join_conf = {
        "spark.sql.shuffle.partitions": 4,
        settings.MAX_BROADCAST_VALUES.name: max_broadcast,
    }
    with configured(spark, NO_BROADCAST_CONF | join_conf):
        joined_df = join_dimension(
            facts, spark.range(600).selectExpr("id AS key", "-id AS value"), "key"
        )
        joined_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(joined_pdf) == 600 * 40 and (joined_pdf.value == -joined_pdf.key).all()
    assert joined_pdf.groupby("key").task.nunique().tolist() == [4] * 600


def test_deduplication_partially_aggregates_before_shuffle(skewed):
    deduplicated_df = deduplicate_stream(skewed)
    plan = get_physical_plan(deduplicated_df)
    assert (
        plan.index("Exchange") < plan.rindex("HashAggregate")
        and plan.count("Exchange") == 1
        and "Arrow" not in plan
    )
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        skewed.distinct()
    )


@pytest.mark.parametrize(
    ("plan", "n_scans"),
    [
        (genres.recommendations_in_user_genres, 1),
        (genres.recommendations_by_genre, 1),
        (genres.recommend_within_genres, 1),
        (neighbours.explain_recommendations, 1),
        (serving.recommend_with_fallback, 2),
    ],
)
def test_ratings_are_scanned_once_and_aggregated_before_shuffle(
    spark, world, plan, n_scans
):
    """The fallback plan needs a second scan to count the users who rated each item."""
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        with written_plans() as plans:
            plans.append(get_physical_plan(plan(spark, world.folder)))
    *scan_prefixes, _ = "".join(plans).split("/ratings.parquet")
    assert len(scan_prefixes) == n_scans
    assert all(
        "Aggregate" in prefix[prefix.rindex("Exchange") :] for prefix in scan_prefixes
    )


def test_global_row_numbers_span_range_partitions(spark):
    with configured(
        spark, {"spark.sql.shuffle.partitions": 5, "spark.sql.adaptive.enabled": False}
    ):
        assert collect_sorted_tuples(
            with_global_row_number(spark.range(500), [F.desc("id")], "n")
        ) == [(n, 499 - n) for n in range(500)]


def test_running_totals_span_buckets_and_include_ties(spark):
    rows = [
        tuple(map(int, row))
        for row in np.random.default_rng(0).integers([0, -40, -5], [3, 40, 9], (200, 3))
    ]
    input_df = make_df(spark, "owner LONG, at LONG, value LONG", rows)
    totals = with_running_totals(
        input_df, ["owner"], "at", F.floor(F.col("at") / 7), {"total": "value"}
    )
    assert collect_sorted_tuples(totals) == sorted(
        (*row, sum(v for o, at, v in rows if o == row[0] and at <= row[1]))
        for row in rows
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, world):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(genres.user_genre_profile(spark, world.folder))
        assert "ReadSchema: struct<item_id:bigint,genres:string>" in plan
        assert "IsNotNull(user_id)" in get_physical_plan(
            profiling.split_counts(spark, world.folder)
        )


def test_top_k_applies_partial_limit_before_shuffle(spark, world):
    plan = get_physical_plan(serving.top_scored_pairs(spark, world.folder))
    assert (
        plan.index("50, Final")
        < plan.index("Exchange hashpartitioning")
        < plan.index("50, Partial")
    )
