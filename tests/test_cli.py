"""End-to-end CLI tests, from text file ingestion to printed recommendations."""

import math
import re
import shutil
from pathlib import Path

import pytest

from tastemill.cli import main
from tastemill.plans.live import STREAM_TRENDING_ITEMS_SQL
from tastemill.sources.table import Table
from tests.support import assert_same_rows, collect_sorted_tuples
from tests.world import run_duckdb_query

SMALL_GRID_ARGS = "--ranks 2 --reg-params 0.1 --max-iters 2"


@pytest.fixture
def inputs(spark, world, tmp_path):
    (tmp_path / "ratings.dat").write_text(
        "".join("::".join(map(str, row)) + "\n" for row in world.ratings)
    )
    (tmp_path / "movies.dat").write_text(
        "".join(f"{item}::Film {item}::Drama\n" for item in world.catalog)
    )
    return tmp_path


def test_individual_commands_match_full_run(spark, inputs, output, capsys):
    ratings_path = inputs / "ratings.dat"
    catalog_path = inputs / "movies.dat"
    main(
        f"run --ratings {ratings_path} --catalog {catalog_path} --user 2 5 --output {output}/run {SMALL_GRID_ARGS}".split()
    )
    assert "Film " in capsys.readouterr().out

    main(f"load ratings --source {ratings_path} --output {output}".split())
    main(f"load catalog --source {catalog_path} --output {output}".split())
    main(f"merge catalog --source {catalog_path} --output {output}".split())
    main(
        f"train --ratings {output}/ratings --output {output}/training {SMALL_GRID_ARGS}".split()
    )
    table_args = f"--model {output}/training/model --ratings {output}/ratings --catalog {output}/catalog"
    main(f"serve {table_args} --user 2 5 --output {output}/report".split())

    report_df = Table(spark, f"{output}/report").read()
    full_run_df = (
        Table(spark, f"{output}/run/recommendations")
        .read()
        .filter("in_top_20")
        .select(*report_df.columns)
    )
    assert (
        collect_sorted_tuples(report_df) == collect_sorted_tuples(full_run_df)
        and report_df.count() == 40
    )

    main(f"export {table_args} --user 2 5 --output {output}/text".split())
    main(f"export {table_args} --user 5 --output {output}/text --overwrite".split())
    capsys.readouterr()
    main(f"show --report {output}/text --user 5".split())
    stdout = capsys.readouterr().out
    assert stdout + "\n" == "".join(
        part.read_text() for part in Path(output, "text").glob("*.txt")
    )
    assert re.findall("^User.*", stdout, re.M) == [
        "User 5: top",
        "User 5: own_genres",
        "User 5: by_genre",
    ]


def test_data_split_is_configurable(spark, world, inputs, output):
    source_args = f"--ratings {inputs}/ratings.dat --catalog {inputs}/movies.dat"
    main(
        f"run {source_args} --user 2 --output {output} {SMALL_GRID_ARGS} --modulus 7 --cuts 3 6".split()
    )
    buckets = [math.fmod(row[3], 7) for row in world.ratings]
    split_sizes = [
        sum(low <= bucket < high for bucket in buckets)
        for low, high in ((-7, 3), (3, 6), (6, 7))
    ]
    assert list(Table(spark, f"{output}/split_counts").read().first()) == split_sizes
    for table, size in (("grid", split_sizes[1]), ("summary", split_sizes[2])):
        assert (
            size - 5
            <= Table(spark, f"{output}/training/{table}").read().first().n_scored
            <= size
        )


def test_plan_command_writes_result(spark, world, output):
    main(["plan", "rating_summary", "--data", world.folder, "--output", output])
    assert spark.read.parquet(f"{output}/result").first().n_ratings == len(
        world.ratings
    )


def test_live_command_processes_all_available_input(spark, world, tmp_path, output):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{world.folder}/rating_feed.parquet", tmp_path / "inbox")
    main(
        f"live trending --inbox {tmp_path}/inbox --data {world.folder} --output {output}".split()
    )
    assert_same_rows(
        Table(spark, f"{output}/charts").read().toArrow(),
        run_duckdb_query(world.folder, STREAM_TRENDING_ITEMS_SQL),
    )


def test_missing_input_exits_with_error_message(spark, output, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(f"load ratings --source /no/such/file --output {output}".split())
    assert (
        exc_info.value.code == 1
        and "no input at /no/such/file" in capsys.readouterr().err
    )
