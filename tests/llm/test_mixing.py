import re
from collections import Counter

import numpy as np
import pytest

from tastemill.llm import mixing, plans
from tastemill.session import configured
from tests.llm.samples import as_multiset, make_documents, generate_prose, split_words
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted_tuples,
    written_plans,
)

SMALL_BLOCK_RECIPE = mixing.MixConfig(block_words=16, shard_blocks=8)


def compute_source_sizes(rows):
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(split_words(text))
    return sizes


def compute_source_targets(sizes):
    """Compute target word counts, capping sources and redistributing the excess until none exceeds its limit."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 3 * size
            for s, size in sizes.items()
            if s not in capped and weights[s] * rate > 3 * size
        }
        if not newly_capped:
            return {
                source: capped.get(source, weights[source] * rate) for source in sizes
            }
        capped |= newly_capped


def assert_sources_meet_targets(spark, folder, rows):
    usage = plans.mix_sources(spark, folder).collect()
    sizes = compute_source_sizes(rows)
    targets = compute_source_targets(sizes)
    sampled_words = Counter()
    assert as_multiset(row[:3] for row in usage) == as_multiset(
        (r[0], len(split_words(r[1])), sizes[r[3]]) for r in rows
    )
    for row in usage:
        assert row.target == pytest.approx(targets[row.source])
        epochs = round(row.target) / (row.source_size or 1)
        assert (
            np.floor(epochs) * row.size
            <= row.taken
            <= np.ceil(epochs) * row.size
            <= 3 * row.size
        )
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == {
        source: round(target) for source, target in targets.items()
    }


def test_each_source_meets_target(spark, folder, rows, strategy):
    assert_sources_meet_targets(spark, folder, rows)


def test_sample_corpus_meets_targets(spark, sample_dir, sample_rows):
    assert_sources_meet_targets(spark, sample_dir, sample_rows)


def test_shards_are_multinomial_with_full_blocks_unique_per_epoch(spark):
    docs = make_documents(
        spark,
        [
            (n, generate_prose(n, 100 + n % 50), "en", "big" if n % 6 else "small")
            for n in range(240)
        ],
    )
    weights = make_df(
        spark,
        "source STRING, weight DOUBLE",
        [("big", 3.0), ("small", 1.0), ("absent", 9.0)],
    )
    plan = mixing.plan_mix(docs, weights, SMALL_BLOCK_RECIPE)
    small_source_id = plan.sources.where("source = 'small'").first().source_id
    pieces = plan.pieces.drop("doc_key").toPandas()
    slots = pieces.groupby(
        ["shard", "slot", "source_id", "epoch", "block"], as_index=False
    ).length.sum()
    assert (
        not slots.duplicated(["shard", "slot"]).any()
        and not slots.duplicated(["source_id", "epoch", "block"]).any()
    )
    assert (
        slots.length != 16
    ).sum() <= 3 and slots.shard.nunique() > 3 * mixing.SHARDS_PER_VOLUME
    by_shard = slots.assign(is_small=slots.source_id == small_source_id).groupby(
        "shard"
    )
    assert (
        set(by_shard.size()) <= {7, 8}
        and (by_shard.slot.max() + 1 == by_shard.size()).all()
    )
    assert by_shard.is_small.sum().mean() == pytest.approx(8 / 4, rel=0.05)
    assert by_shard.is_small.sum().var() == pytest.approx(8 / 4 * 3 / 4, rel=0.3)
    big_source_slots = slots[slots.source_id != small_source_id]
    assert abs(np.corrcoef(big_source_slots.shard, big_source_slots.block)[0, 1]) < 0.1


def test_mix_depends_on_seed_but_not_partitioning(spark, docs):
    def collect_pieces(docs, config):
        return collect_sorted_tuples(
            mixing.plan_mix(
                docs, mixing.cyclic_weights(docs, [1, 2]), config
            ).pieces.drop("row_id", "doc_key")
        )

    expected = collect_pieces(docs, SMALL_BLOCK_RECIPE)
    with configured(spark, {"spark.sql.shuffle.partitions": 9}):
        assert collect_pieces(docs.repartition(5), SMALL_BLOCK_RECIPE) == expected
    assert (
        collect_pieces(docs, mixing.MixConfig(block_words=16, shard_blocks=8, seed=1))
        != expected
    )


def test_mixed_documents_contain_exactly_the_sampled_words(docs, rows):
    mixed = mixing.mixed_documents(
        docs, mixing.cyclic_weights(docs, plans.SOURCE_WEIGHTS), SMALL_BLOCK_RECIPE
    )
    result = mixed.collect()
    assert mixed.columns == docs.columns and all(
        row.n_chars == len(row.text) for row in result
    )
    targets = compute_source_targets(compute_source_sizes(rows))
    assert compute_source_sizes(result) == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    partial_docs = [
        row
        for row in result
        if (row.doc_id, row.text) not in {original[:2] for original in rows}
    ]
    assert partial_docs
    for row in partial_docs:
        originals = (
            iter(split_words(text)) for doc_id, text, *_ in rows if doc_id == row.doc_id
        )
        assert any(
            all(word in original for word in split_words(row.text))
            for original in originals
        )


def test_source_without_weight_is_not_sampled(spark):
    docs = make_documents(
        spark,
        [
            (1, "a b c d", "en", "wanted"),
            (2, "e f", "en", "unwanted"),
            (3, "", "en", None),
        ],
    )
    weights = make_df(
        spark, "source STRING, weight DOUBLE", [("wanted", 1.0), (None, 4.0)]
    )
    usage = mixing.plan_mix(docs, weights).usage().select("doc_id", "target", "taken")
    assert collect_sorted_tuples(usage) == [(1, 6.0, 6), (2, 0.0, 0), (3, 0.0, 0)]


def test_thousands_of_sources_meet_capped_targets_without_global_window(
    spark, tmp_path
):
    rows = [
        (n, "word " * (1 + 40_000 // (n + 1) ** 2), "en", f"host{n}")
        for n in range(3000)
    ]
    make_documents(spark, rows, clashing=False).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with written_plans() as captured:
        assert_sources_meet_targets(spark, str(tmp_path), rows)
    assert not re.search(r"Window \[.*(source|source_size|weight)#", "".join(captured))


def test_all_sources_are_capped_when_mix_exceeds_capacity(spark):
    docs = make_documents(spark, [(1, "a b c d", "en", "x"), (2, "e f", "en", "y")])
    plan = mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, [0.1, 0.7]), mixing.MixConfig(share=5)
    )
    assert collect_sorted_tuples(plan.usage().select("doc_id", "target", "taken")) == [
        (1, 12.0, 12),
        (2, 6.0, 6),
    ]
    assert "Window" not in get_physical_plan(plan.sources)


@pytest.mark.parametrize("n_volumes", [1, 7, 50])
def test_volume_slot_allocation_matches_brute_force(spark, n_volumes):
    sources = [
        (source_id, n_slots)
        for source_id in (-(2**63), -3, 0, 48)
        for n_slots in (1, 2, 7, 49, 50, 51, 999)
    ]
    expected = [
        (
            source_id,
            n_slots,
            volume,
            *(
                (n_slots * (volume + offset) + source_id % n_volumes) // n_volumes
                for offset in (0, 1)
            ),
        )
        for source_id, n_slots in sources
        for volume in range(n_volumes)
    ]
    allocations = mixing.allocate_volume_slots(
        make_df(spark, "source_id LONG, n_slots LONG", sources), n_volumes
    )
    assert collect_sorted_tuples(allocations) == [
        row for row in expected if row[4] > row[3]
    ]


def test_small_source_allocation_does_not_enumerate_all_volumes(spark):
    assert (
        mixing.allocate_volume_slots(
            make_df(spark, "source_id LONG, n_slots LONG", [(5, 3)]), 10**12
        ).count()
        == 3
    )
