"""Plans that load, validate, split and merge the inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.jobs import ingest
from tastemill.operators.pruning import compute_k_core
from tastemill.operators.ratings import split_ratings, with_rater_counts
from tastemill.plans import sql
from tastemill.sources import text
from tastemill.sources.archive import restore_catalog_file, restore_rating_files
from tastemill.sources.dataset import Dataset
from tastemill.sources.exports import read_export, require_no_export, write_export
from tastemill.sources.scratch import new_scratch_path
from tastemill.sources.table import Table


def ingest_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw rating files into a typed table and quarantine malformed lines."""
    source = restore_rating_files(Dataset(spark, data_dir).table("rating_lines"))
    return ingest.load_ratings(
        spark, source, output or new_scratch_path(spark, "ingest")
    )


INGEST_RATING_FILES_SQL = f"""
WITH {sql.PARSED_RATINGS_CTE}
SELECT user_id, item_id, rating, ts FROM parsed_ratings WHERE reason IS NULL
"""


def ingest_catalog_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw catalog file into a table, deduplicating to the last valid line per item."""
    source = restore_catalog_file(Dataset(spark, data_dir).table("movie_lines"))
    return ingest.load_catalog(
        spark, source, output or new_scratch_path(spark, "ingest")
    )


INGEST_CATALOG_FILE_SQL = f"WITH {sql.PARSED_CATALOG_CTE} SELECT * FROM entries"


def validate_input_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every rating or catalog line that would fail in strict mode, with its first validation error."""
    data = Dataset(spark, data_dir)
    rating_errors, catalog_errors = (
        text.filter_malformed(parse(data.table(name))).select(
            F.lit(name).alias("source"), "line_id", "reason", "line"
        )
        for name, parse in (
            ("rating_lines", text.parse_rating_lines),
            ("movie_lines", text.parse_catalog_lines),
        )
    )
    return (
        Table(spark, output or new_scratch_path(spark, "rejected"))
        .replace(rating_errors.unionByName(catalog_errors))
        .read()
    )


VALIDATE_INPUT_FILES_SQL = f"""
WITH {sql.PARSED_RATINGS_CTE}, {sql.PARSED_CATALOG_CTE}
SELECT 'rating_lines' AS source, line_id, reason, line FROM parsed_ratings WHERE reason IS NOT NULL
UNION ALL
SELECT 'movie_lines', line_id, reason, line FROM parsed_catalog WHERE reason IS NOT NULL
"""


def write_rating_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ratings as Parquet partitioned by split, so train, validation and test can be read independently."""
    splits = split_ratings(Dataset(spark, data_dir).ratings)
    output = output or new_scratch_path(spark, "splits")
    write_export(splits, output, "parquet", partitionBy="split")
    return read_export(spark, output, "parquet", schema=splits.schema)


WRITE_RATING_SPLITS_SQL = f"WITH {sql.VALID_RATINGS_CTE} SELECT user_id, item_id, rating, ts, bucket, split FROM valid"


def prune_sparse_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 10-core of the rating graph, iteratively dropping users and items with degree below 10."""
    output = output or new_scratch_path(spark, "pruned")
    require_no_export(spark, output, overwrite=False)
    write_export(compute_k_core(Dataset(spark, data_dir).ratings), output, "parquet")
    return read_export(spark, output, "parquet")


def merge_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the incoming files into the stored ratings, keeping the latest rating per user-item pair."""
    data = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark, "merge")
    ingest.latest_ratings_table(spark, output, initial=data.ratings)
    return ingest.merge_ratings(
        spark, restore_rating_files(data.table("rating_lines")), output
    )


MERGE_RATING_FILES_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.PARSED_RATINGS_CTE}
SELECT * FROM (
    SELECT user_id, item_id, rating, ts, 'stored' AS origin FROM valid
    UNION ALL
    SELECT user_id, item_id, rating, ts, 'file' FROM parsed_ratings WHERE reason IS NULL
)
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, origin = 'file' DESC, rating DESC) = 1
"""


def merge_catalog_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the incoming catalog file into the catalog and report each item's change status and rater count."""
    data = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark, "merge")
    ingest.catalog_table(spark, output, initial=data.catalog)
    merged = ingest.merge_catalog(
        spark, restore_catalog_file(data.table("movie_lines")), output
    )
    return with_rater_counts(merged, data.ratings)


MERGE_CATALOG_FILE_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.RATER_COUNTS_CTE}, {sql.PARSED_CATALOG_CTE}
SELECT item_id, coalesce(e.title, m.title) AS title, coalesce(e.genres, m.genres) AS genres,
       CASE WHEN m.item_id IS NULL THEN 'inserted' WHEN e.item_id IS NULL THEN 'absent'
            WHEN e.title = m.title AND e.genres = m.genres THEN 'unchanged' ELSE 'updated' END AS status,
       coalesce(n_raters, 0) AS n_raters
FROM movies m FULL JOIN entries e USING (item_id) LEFT JOIN raters USING (item_id)
"""
