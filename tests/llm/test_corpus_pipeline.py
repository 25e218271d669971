import re
from collections import Counter

import pytest

import corpus_pipeline
from tastemill.llm import cli, plans
from tastemill.llm.training_order import read_sequences
from tastemill.session import configured
from tests.llm.samples import make_documents, generate_prose, split_words
from tests.support import get_physical_plan, written_plans


@pytest.mark.parametrize(
    "plan",
    [*plans.all_plans().values(), corpus_pipeline.run],
    ids=lambda plan: plan.__name__,
)
def test_empty_input_returns_empty_result(spark, empty_folder, plan):
    assert plan(spark, empty_folder).collect() == []


@pytest.mark.parametrize(
    "plan", [plans.delete_repeated_lines, plans.find_exact_duplicates]
)
def test_line_and_document_deduplication_use_no_python_udfs(spark, folder, plan):
    with written_plans() as captured:
        result = plan(spark, folder)
    assert captured and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian",
        "".join([*captured, get_physical_plan(result)]),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:4])
def test_stage_shuffles_text_only_once(spark, docs, folder, name, stage):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan_above_scan = get_physical_plan(stage(spark, docs, folder)).partition(
            "FileScan"
        )[0]
    assert (
        "WindowGroupLimit" in plan_above_scan and plan_above_scan.count("Exchange") == 1
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, docs, folder, name, stage):
    result = stage(spark, docs, folder)
    assert -(2**62) in {row.doc_id for row in result.collect()}
    assert name == "packing" or result.dtypes == docs.dtypes


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean = [
        (n, generate_prose(n, 1500 if n == 2 else 100), "en", f"src{n % 2}")
        for n in range(30)
    ]
    low_quality = (100, generate_prose(100, 100).replace(" ", " $$$ "), "en", "src0")
    duplicate = (101, clean[1][1].lower(), "en", "src1")
    near_duplicate = (102, clean[2][1] + " more", "en", "src0")
    make_documents(
        spark, [*clean, low_quality, duplicate, near_duplicate]
    ).write.parquet(f"{tmp_path}/documents.parquet")

    docs, ids_by_stage = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage[:3] == [
        [*range(30), 101, 102],
        [0, *range(2, 30), 101, 102],
        [0, *range(2, 30), 101],
    ]
    word_counts = Counter(
        row.source for row in docs.collect() for _ in split_words(row.text)
    )
    assert word_counts == {"src0": round(4400 * 5 / 7), "src1": round(4400 * 2 / 7)}

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert (
        sorted(piece.doc_id for piece in pieces if piece.start == 0) == ids_by_stage[3]
    )


def test_cli_runs_plan_and_rejects_existing_output(spark, folder, output):
    arguments = ["write_training_shards", "--data", folder, "--output", output]
    cli.main(arguments)
    assert (
        spark.read.parquet(f"{output}/result").count()
        == len(list(read_sequences(f"{output}/job")))
        > 0
    )
    with pytest.raises(SystemExit):
        cli.main(arguments)
