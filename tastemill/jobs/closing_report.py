"""Write and read each user's full closing report as untruncated plain text.

    User 7: top
      50 The Film (1999)::Drama Rating:4.8125

    User 7: by_genre
      Genre recommended :Drama
      The Film (1999)

The sections are 'top', 'own_genres' and 'by_genre'. Lines are indented under their heading, so a
title cannot be mistaken for a heading or for the blank line that ends a section.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.jobs.serving import Users, to_users_df
from tastemill.operators.genres import recommend_with_genre_flag
from tastemill.operators.recommend import REPORT_LENGTH
from tastemill.sources.exports import read_export, require_no_export, write_export
from tastemill.sources.models import load_model

LINE_START, SECTION_END = "\n  ", "\n\n"
HEADING_PATTERN = r"\AUser (-?\d+): (\w+)"


def write_closing_report(
    model_path: str,
    users: Users,
    ratings: DataFrame,
    catalog: DataFrame,
    output: str,
    overwrite: bool = False,
) -> None:
    """Load a saved model and write the reports for ``users`` as text files directly under ``output``."""
    spark = ratings.sparkSession
    users = to_users_df(spark, users)
    require_no_export(spark, output, overwrite)
    reports = build_report_texts(
        recommend_with_genre_flag(
            load_model(spark, model_path), ratings, catalog, users
        )
    )
    write_export(
        reports.sortWithinPartitions("user_id").select("text"),
        output,
        "text",
        overwrite,
        lineSep=SECTION_END,
    )


def build_report_texts(recommendations: DataFrame) -> DataFrame:
    """Format recommendations as (user_id, text), with one row per user so each report stays contiguous.

    The input must include the catalog columns and ``in_user_genres``.
    """
    title, genres = (
        F.translate(F.coalesce(name, F.lit("")), "\r\n", "  ")
        for name in ("title", "genres")
    )
    entry = F.format_string(
        "%d %s::%s Rating:%.4f", "item_id", title, genres, F.round("score", 4)
    )
    group_rank = F.min("rec_rank").over(Window.partitionBy("user_id", "genres"))
    group_heading = F.when(
        F.col("rec_rank") == F.col("group_rank"),
        F.concat(F.lit("Genre recommended :"), genres),
    )
    sections = (
        _format_section("top", F.col("rec_rank") <= REPORT_LENGTH, entry, "rec_rank"),
        _format_section("own_genres", F.col("in_user_genres"), entry, "rec_rank"),
        _format_section(
            "by_genre",
            F.col("in_user_genres"),
            F.concat_ws(LINE_START, group_heading, title),
            "group_rank",
        ),
    )
    per_user = (
        recommendations.repartition("user_id")
        .withColumn("group_rank", group_rank)
        .groupBy("user_id")
    )
    return per_user.agg(F.concat_ws(SECTION_END, *sections).alias("text"))


def read_closing_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse an export into one (user_id, section, line_no, line) row per line under a heading, numbered from 1."""
    sections = read_export(spark, path, "text", lineSep=SECTION_END).select(
        F.regexp_extract("value", HEADING_PATTERN, 1).cast("long").alias("user_id"),
        F.regexp_extract("value", HEADING_PATTERN, 2).alias("section"),
        F.split("value", LINE_START).alias("lines"),
    )
    return sections.select(
        "user_id", "section", F.posexplode("lines").alias("line_no", "line")
    ).filter("line_no > 0")


def read_user_sections(spark: SparkSession, path: str, user_id: int) -> list[str]:
    """Return the three sections of a user's report verbatim, or an empty list if the user has no report."""
    user_sections = read_export(spark, path, "text", lineSep=SECTION_END).filter(
        F.col("value").startswith(f"User {user_id}: ")
    )
    return [section for (section,) in user_sections.collect()]


def _format_section(
    name: str, condition: Column, line: Column, order_by: str
) -> Column:
    """Aggregate a user's recommendations into a heading followed by the lines for rows matching ``condition``."""
    entry = F.struct(F.col(order_by).alias("order"), "rec_rank", line.alias("line"))
    lines = F.sort_array(F.collect_list(F.when(condition, entry)))["line"]
    return F.concat_ws(
        LINE_START, F.format_string(f"User %d: {name}", "user_id"), lines
    )
