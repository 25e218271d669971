"""Tests for versioned tables, model persistence and scratch storage."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tastemill import settings
from tastemill.plans import loading, modelling
from tastemill.session import configured
from tastemill.sources import files, models, scratch, table
from tastemill.sources.table import IncompleteTableError, Table
from tests.support import (
    assert_same_vectors,
    crash_before,
    make_df,
    get_physical_plan,
    collect_sorted_tuples,
    vectors,
)

SCHEMA = "key LONG, value STRING"


def test_failed_write_preserves_previous_version(spark, output):
    target_table = Table(spark, output).replace(make_df(spark, SCHEMA, [(1, "old")]))
    with pytest.raises(Exception, match="halfway"):
        target_table.replace(
            spark.range(100).selectExpr(
                "id AS key", "if(id = 50, raise_error('halfway'), 'new') AS value"
            )
        )
    assert collect_sorted_tuples(target_table.read()) == [(1, "old")]


def test_readers_keep_snapshot_when_table_is_replaced(spark, tmp_path):
    target_table = Table(spark, str(tmp_path / "odd [name] {1}")).replace(
        make_df(spark, SCHEMA, [(1, "old")])
    )
    snapshot_df = target_table.read()
    target_table.replace(make_df(spark, SCHEMA, []))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(target_table.read()),
        target_table.version(),
    ) == ([(1, "old")], [], 2)


def test_upserts_replace_and_delete_by_key_across_merges(spark, output, monkeypatch):
    monkeypatch.setattr(table, "CHANGES_PER_MERGE", 2)
    expected = {key: ["base"] for key in range(6)}
    target_table = Table(spark, output, keys=["key"]).replace(
        make_df(spark, SCHEMA, [(key, "base") for key in expected])
    )
    changes = [
        {0: ["a", "b"], 1: []},
        {0: ["c"]},
        {2: [], 9: []},
        {7: ["d"]},
        {1: ["e", "e"]},
        {7: []},
        {3: ["f"]},
    ]
    for change in changes:
        rows = [
            (key, value) for key, values in change.items() for value in values or [None]
        ]
        target_table.upsert(make_df(spark, SCHEMA, rows), delete=F.isnull("value"))
        expected |= change
        assert collect_sorted_tuples(target_table.read()) == sorted(
            (key, value) for key in expected for value in expected[key]
        )
    assert len(target_table.folders()) == 4
    assert collect_sorted_tuples(
        target_table.read(only=make_df(spark, "key LONG", [(0,), (2,), (4,)]))
    ) == [(0, "c"), (4, "base")]
    assert (
        collect_sorted_tuples(target_table.read())
        == collect_sorted_tuples(target_table.compact().read())
        and len(target_table.folders()) == 1
    )


def get_scanned_buckets(df):
    return {path.split("/")[-2] for path in df.inputFiles()}


def test_bucket_count_grows_with_table_and_key_lookup_scans_one_bucket(
    spark, output, strategy
):
    target_table = Table(spark, output, keys=["key"])
    with configured(spark, {settings.TABLE_BUCKET_BYTES.name: 20_000}):
        target_table.upsert(make_df(spark, SCHEMA, [(7, "old")]), batch_id=0)
        target_table.upsert(
            spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS value"),
            batch_id=1,
        )
        target_table.upsert(make_df(spark, SCHEMA, [(7, "new")]), batch_id=2)
    lookup_df = target_table.read(only=make_df(spark, "key LONG", [(7,)]))
    assert (
        collect_sorted_tuples(lookup_df) == [(7, "new")]
        and len(get_scanned_buckets(lookup_df)) == 1
    )
    assert (
        len(get_scanned_buckets(target_table.read())) > 4
        and target_table.read().count() == 5000
        and target_table.last_batch() == 2
    )

    files_before_merge = set(target_table.read().inputFiles())
    merged_df = target_table.merge(make_df(spark, SCHEMA, [(7, "merged")])).read()
    assert (
        collect_sorted_tuples(merged_df.filter("key = 7")) == [(7, "merged")]
        and merged_df.count() == 5000
    )
    assert len(
        set(merged_df.inputFiles()) - files_before_merge
    ) == 1 and "Exchange" not in get_physical_plan(merged_df)


def test_read_after_rating_merge_has_no_shuffle_or_join(spark, world):
    plan = get_physical_plan(loading.merge_rating_files(spark, world.folder))
    assert "Exchange" not in plan and "Join" not in plan


def test_replayed_batch_is_ignored(spark, output, monkeypatch):
    monkeypatch.setattr(table, "CHANGES_PER_MERGE", 2)
    target_table = Table(spark, output, partition_by=["value"])
    for batch_id in (0, 0, 1, 2, 2):
        target_table.append(make_df(spark, SCHEMA, [(batch_id, "x")]), batch_id)
    assert collect_sorted_tuples(target_table.read()) == [(0, "x"), (1, "x"), (2, "x")]


def test_version_cannot_be_written_twice(spark, output):
    files.create_text(spark, output, "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, output, "second")
    assert files.read_text(spark, output) == "first"


def test_each_split_can_be_read_independently(spark, world, output):
    loading.write_rating_splits(spark, world.folder, output)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/split=test").drop("bucket")
    ) == sorted(world.split("test"))


def test_replacing_saved_model_requires_overwrite(spark, data, world, output):
    models.save_model(data.model, output)
    with pytest.raises(FileExistsError):
        models.save_model(data.model, output)
    assert models.save_model(data.model, output, overwrite=True) == 2
    assert_same_vectors(
        vectors(models.load_model(spark, output).users, "user_id"),
        world.users,
        tolerance=0,
    )


def test_uncommitted_model_fails_to_load_and_save_can_be_retried(spark, data, output):
    with crash_before("versions"):
        models.save_model(data.model, output)
    with pytest.raises(IncompleteTableError):
        models.load_model(spark, output)
    assert models.save_model(data.model, output) == 1


def test_model_with_missing_file_fails_to_load(spark, data, output):
    models.save_model(data.model, output)
    next(Path(output).glob("data/*/side=item/*.parquet")).unlink()
    with pytest.raises(IncompleteTableError):
        models.load_model(spark, output)


def test_item_export_is_lossless_and_readable_without_spark(spark, world, output):
    assert_same_vectors(
        vectors(modelling.export_item_factors(spark, world.folder, output), "item_id"),
        world.items,
        0,
    )
    records = [
        json.loads(line)
        for part in Path(output).glob("*.txt")
        for line in part.read_text().splitlines()
    ]
    assert_same_vectors(
        {record["item_id"]: record["features"] for record in records}, world.items, 0
    )
    with pytest.raises(FileExistsError):
        modelling.export_item_factors(spark, world.folder, output)


def test_export_supports_retry_and_overwrite_without_losing_files(
    spark, data, world, output
):
    with crash_before("_SUCCESS"):
        models.export_item_vectors(data.model.items, output)
    with pytest.raises(IncompleteTableError):
        models.read_item_export(spark, output)
    models.export_item_vectors(data.model.items, output)
    assert spark.read.text(output).count() == len(world.items)

    Path(output, "notes").touch()
    previous_files = {part.name for part in Path(output).rglob("*.txt")}
    models.export_item_vectors(
        data.model.items.filter("item_id = 1"), output, overwrite=True
    )
    assert spark.read.text(output).count() == 1 and Path(output, "notes").exists()
    assert {
        part.name for part in Path(output, "_superseded").rglob("*.txt")
    } == previous_files


def test_only_scratch_tables_can_be_released(spark, data):
    scratch_df = scratch.materialize(spark.range(3))
    for df, should_exist in (
        (data.catalog, True),
        (scratch_df.select("id"), True),
        (scratch_df, False),
    ):
        scratch.release(df)
        assert files.exists(spark, df.inputFiles()[0]) == should_exist


def test_scratch_uses_shared_folder_and_scope_deletes_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scope(spark):
        inner_files = scratch.materialize(spark.range(3)).inputFiles()
    assert all(
        scratch.get_shared_folder(spark).removeprefix("file:") in path
        for path in inner_files
    )
    assert not any(files.exists(spark, path) for path in inner_files)
    assert outer_df.count() == 3
