"""End-to-end pipeline, from text files to recommendations for the requested users."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.ratings import DEFAULT_SPLIT, SplitRule
from tastemill.jobs.ingest import LineFormat, load_catalog, load_ratings
from tastemill.jobs.serving import Users, to_users_df
from tastemill.jobs.training import require_unfinished_output, train_and_publish
from tastemill.operators.als import AlsParams
from tastemill.operators.frames import create_local_dataframe
from tastemill.operators.genres import (
    collect_labels_by_genre,
    recommend_with_genre_flag,
    collect_titles_by_genre,
)
from tastemill.operators.ratings import compute_training_stats
from tastemill.operators.recommend import REPORT_LENGTH
from tastemill.operators.tuning import DEFAULT_GRID
from tastemill.sources import files
from tastemill.sources.models import load_model
from tastemill.sources.table import Table

# Subdirectories of a run's output directory, in write order.
OUTPUTS = (
    "quarantine",
    "catalog",
    "ratings",
    "rating_counts",
    "split_counts",
    "training",
    "recommendations",
    "by_genre",
    "in_user_genres",
)


@dataclass(frozen=True)
class RunReport:
    """The results of a run, each read back from its output table."""

    rating_counts: DataFrame
    split_counts: DataFrame
    grid: DataFrame
    winner: DataFrame
    recommendations: DataFrame
    by_genre: DataFrame
    in_user_genres: DataFrame


def run_recommender(
    spark: SparkSession,
    rating_files: str,
    catalog_file: str,
    users: Users,
    output: str,
    line_format: LineFormat = LineFormat(),
    grid: Sequence[AlsParams] = DEFAULT_GRID,
    overwrite: bool = False,
    split: SplitRule = DEFAULT_SPLIT,
) -> RunReport:
    """Ingest the data, tune, test and publish a model, then generate recommendations and group them by genre.

    Paths and user ids are validated first, so bad arguments fail before training starts. Rerunning an
    interrupted run reuses its completed grid search results; rerunning a completed one requires ``overwrite``.
    """
    users = to_users_df(spark, users)
    if not grid:
        raise ValueError("the grid is empty")
    files.require_input(spark, rating_files)
    files.require_input(spark, catalog_file)
    require_unfinished_output(spark, output, OUTPUTS, overwrite)

    def publish(name: str, df: DataFrame) -> DataFrame:
        return Table(spark, f"{output}/{name}").replace(df).read()

    def publish_counts(name: str, *columns: str) -> DataFrame:
        return publish(
            name,
            create_local_dataframe(
                spark, [stats], ", ".join(f"{column} BIGINT" for column in columns)
            ),
        )

    catalog = load_catalog(spark, catalog_file, output, line_format, overwrite=True)
    ratings = load_ratings(spark, rating_files, output, line_format, overwrite=True)
    stats = compute_training_stats(ratings, split)
    rating_counts = publish_counts("rating_counts", "n_ratings", "n_users", "n_items")
    split_counts = publish_counts("split_counts", "n_train", "n_validation", "n_test")
    best_model_summary = train_and_publish(
        ratings, f"{output}/training", grid, overwrite=True, split=split, inputs=stats
    )

    flagged = recommend_with_genre_flag(
        load_model(spark, f"{output}/training/model"), ratings, catalog, users
    )
    in_top_20 = (F.col("rec_rank") <= REPORT_LENGTH).alias("in_top_20")
    recommendations = publish(
        "recommendations",
        flagged.select(*flagged.columns[:-1], in_top_20, "in_user_genres"),
    )
    return RunReport(
        rating_counts=rating_counts,
        split_counts=split_counts,
        grid=Table(spark, f"{output}/training/grid").read(),
        winner=best_model_summary,
        recommendations=recommendations,
        by_genre=publish(
            "by_genre", collect_labels_by_genre(recommendations.filter("in_top_20"))
        ),
        in_user_genres=publish(
            "in_user_genres",
            collect_titles_by_genre(recommendations.filter("in_user_genres")),
        ),
    )
