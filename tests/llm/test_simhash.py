import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tastemill.llm import plans, simhash
from tastemill.llm.components import EDGE_SCHEMA, component_roots
from tastemill.session import configured
from tests.llm.samples import ASCII_LOWER, as_multiset, split_words
from tests.support import make_df, collect_sorted_tuples

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 7,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def reference_simhash(text):
    words = split_words((text or "").translate(ASCII_LOWER))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance):
    """Map each fingerprint to its connected component by checking the Hamming distance of every pair."""
    components = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def assert_plan_matches_brute_force(spark, data_dir, rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    components = find_connected_components([fp for _, fp in fingerprints], 3)
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                (
                    n
                    for n, other_fp in fingerprints
                    if other_fp in components[fp] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert as_multiset(
        plans.find_near_duplicates(spark, data_dir).collect()
    ) == as_multiset(expected)


def test_plan_matches_brute_force_on_edge_cases(spark, folder, rows, strategy):
    assert_plan_matches_brute_force(spark, folder, rows)


def test_plan_matches_brute_force_on_sample_corpus(spark, sample_dir, sample_rows):
    assert_plan_matches_brute_force(spark, sample_dir, sample_rows)


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(1, 2048), (3, 2048), (3, 8), (4, 2048)]
)
def test_edges_connect_dense_clusters_and_chains_across_tiles(
    spark, max_distance, tile_rows
):
    rng = random.Random(max_distance)

    def flip_random_bits(fp, n_bits):
        return fp ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(150)]
    fingerprints += [
        flip_random_bits(fp, max_distance + n % 2) for n, fp in enumerate(fingerprints)
    ]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(1, 4)) for _ in range(150)
    ]
    for _ in range(12):
        fingerprints.append(flip_random_bits(fingerprints[-1], max_distance))
    fingerprints = np.array(fingerprints, dtype=np.uint64).view(np.int64).tolist()
    with configured(
        spark,
        {
            simhash.TILE_ROWS.name: tile_rows,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
        },
    ):
        fingerprints_df = make_df(
            spark, "fingerprint LONG", [(fp,) for fp in fingerprints]
        )
        roots = collect_sorted_tuples(
            component_roots(simhash.near_duplicate_edges(fingerprints_df, max_distance))
        )
    components = find_connected_components(fingerprints, max_distance)
    assert roots == sorted(
        (fp, min(component))
        for fp, component in components.items()
        if fp != min(component)
    )


def test_anchors_form_perfect_covering(spark):
    fingerprints_df = spark.range(300).select(F.xxhash64("id").alias("fingerprint"))
    home_flags = (
        simhash.assign_anchors(fingerprints_df, 3)
        .toPandas()
        .groupby("fingerprint")
        .is_home
    )
    assert set(home_flags.sum()) == {2} and set(home_flags.size()) <= {2, 17, 32}


def test_components_of_path_and_star_graphs_across_partitions(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (2000, leaf) for leaf in range(1000, 1300)
    ]
    with configured(spark, MANY_PARTITIONS_CONF):
        roots = collect_sorted_tuples(
            component_roots(make_df(spark, EDGE_SCHEMA, edges))
        )
    assert roots == [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in (*range(1001, 1300), 2000)
    ]


def test_deduplication_keeps_one_unchanged_row_per_component(docs, rows):
    deduped_df = simhash.drop_near_duplicates(docs)
    deduped_rows = deduped_df.collect()
    components = find_connected_components(
        [reference_simhash(text) for _, text, *_ in rows], 3
    )
    assert sorted(
        min(components[reference_simhash(row.text)]) for row in deduped_rows
    ) == sorted(set(map(min, components.values())))
    assert deduped_df.columns == docs.columns and as_multiset(
        deduped_rows
    ) <= as_multiset(docs.collect())
    assert {3, 36, 37, 30, 31, 32} & {row.doc_id for row in deduped_rows} == {3, 30}
