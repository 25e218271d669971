import re

import duckdb
import pyarrow.parquet as pq
import pytest

from tastemill.llm import plans
from tastemill.llm.digest_index import DigestIndex
from tests.llm.samples import ASCII_LOWER, as_multiset, make_documents
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples


def add_and_collect_results(index, docs):
    return collect_sorted_tuples(
        index.add(docs).select("doc_id", "keep_id", "group_size", "kept")
    )


def test_exact_duplicates_match_reference_sql(spark, folder, strategy):
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{folder}/documents.parquet"))
    expected = connection.sql(plans.FIND_EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(plans.find_exact_duplicates(spark, folder).toArrow(), expected)


def test_add_deduplicates_across_batches_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    first_batch = make_documents(spark, [(1, "Abc"), (2, "aBC"), (3, "É"), (4, None)])
    second_batch = make_documents(
        spark, [(9, "abc"), (8, "é"), (7, ""), (6, "new"), (6, "new"), (None, "NEW")]
    )
    assert add_and_collect_results(DigestIndex(spark, path, 3), first_batch) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
    ]
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")
    reopened = DigestIndex(spark, path)
    for _ in range(2):
        assert add_and_collect_results(reopened, second_batch) == [
            (None, 6, 3, False),
            (6, 6, 3, False),
            (6, 6, 3, True),
            (7, 4, 1, False),
            (8, 8, 1, True),
            (9, 2, 1, False),
        ]
        assert reopened.entries().count() == 5
    compacted = reopened.compacted(str(tmp_path / "copy"), 1)
    assert add_and_collect_results(compacted, second_batch) == add_and_collect_results(
        reopened, second_batch
    )
    assert len(list(tmp_path.glob("copy/entries/*.parquet"))) == 1
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, path, 4)


def test_lookup_uses_sort_merge_join_without_shuffling_index(spark, docs, tmp_path):
    index = DigestIndex(spark, str(tmp_path), 5)
    batch_digests = index.add(docs).select("digest").toArrow()
    plan = get_physical_plan(index.unknown(spark.createDataFrame(batch_digests)))
    assert (
        re.search("SortMergeJoin.*LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    buckets = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.glob("entries/*.parquet")
    ]
    assert len(buckets) == 5 and all(digests == sorted(digests) for digests in buckets)


def test_drop_duplicates_keeps_one_unchanged_row_per_text(spark, docs, rows, output):
    deduplicated = DigestIndex(spark, output).drop_duplicates(docs)
    result = deduplicated.collect()
    assert deduplicated.columns == docs.columns and as_multiset(result) <= as_multiset(
        docs.collect()
    )
    normalised = {(text or "").translate(ASCII_LOWER) for _, text, *_ in rows}
    assert sorted((row.text or "").translate(ASCII_LOWER) for row in result) == sorted(
        normalised
    )
    assert {3, 36, 37} & {row.doc_id for row in result} == {37}
