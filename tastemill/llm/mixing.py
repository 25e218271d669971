"""Mix data sources according to target weights, sampling fixed-length blocks of words.

1. Each source's documents are concatenated in pseudorandom order and split into numbered blocks.
2. Each output shard samples its per-source slot counts from a multinomial. Probabilities are
   proportional to each source's remaining block quota, so the totals always match the targets.
3. A source's k-th slot is assigned block p(k), where p is a keyed permutation that changes each
   epoch. Blocks are therefore sampled without replacement within an epoch.
4. Slots are joined to blocks on source and block index.

Planning uses only document sizes. A large source has one join key per block, which avoids skew,
and sources are never gathered in a single task, so this scales to one source per web host.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import expand_ranges, to_numpy
from tastemill.llm.corpus import (
    WORD_PATTERN,
    evaluate_once,
    doc_key,
    deduplicate_by_key,
    repartition_small_corpus,
    text_or_empty,
)
from tastemill.llm.permutation import permute
from tastemill.operators.frames import shuffle_partitions
from tastemill.operators.joins import join_dimension
from tastemill.operators.windows import with_global_row_number, with_running_totals
from tastemill.sources.scratch import materialize

# Shards are grouped into volumes. Each gets an equal share of every source, so one task can sample it independently.
SHARDS_PER_VOLUME = 64
# Sum weights as decimals, since a floating-point sum would depend on partitioning.
WEIGHT_DECIMAL_TYPE = "DECIMAL(38, 18)"
SLOT_SCHEMA = (
    "shard LONG, slot LONG, source_id LONG, epoch LONG, block LONG, n_words LONG"
)


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target ``share`` times the corpus word count, with at most ``max_epochs`` epochs per source."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self):
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(f"a recipe needs positive sizes: {self}")


DEFAULT_MIX_CONFIG = MixConfig()


@dataclass(frozen=True)
class MixPlan:
    """The DataFrames that describe a mix.

    sizes:   one row per input row, with row_id, doc_key, source_id and size
    sources: one row per source, with source, source_id, source_size, weight, target and quota (the rounded target)
    pieces:  one row per document segment in a slot, with shard, slot, offset (in the slot), source_id, epoch,
             block, row_id, doc_key, start (in the document) and length
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (sampled word count) and source for each input row."""
        sampled_counts = self.pieces.groupBy("row_id").agg(
            F.sum("length").alias("taken")
        )
        joined = (
            join_dimension(self.sizes, self.sources, "source_id")
            .join(sampled_counts, "row_id", "left")
            .fillna({"taken": 0})
        )
        return joined.select(
            "doc_key.doc_id", "size", "source_size", "target", "taken", "source"
        )


def cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, assigning ``weight_cycle`` round-robin to sources in code point order, nulls last."""
    sources = with_global_row_number(
        docs.select(F.col("source").cast("string")).distinct(),
        [F.asc_nulls_last("source")],
        "place",
    )
    weight = F.lit([float(value) for value in weight_cycle])[
        F.col("place") % len(weight_cycle)
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG
) -> MixPlan:
    """Plan a mix of ``docs`` using ``weights`` (source, weight). Deterministic for the same rows and seed.

    Each source contributes its target rounded to the nearest word; its last block is truncated to fit.
    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    Null or empty texts have size 0 and are never sampled; long texts span multiple blocks. Duplicate
    rows are treated as separate documents. Other columns are ignored.
    """
    sizes = materialize(
        repartition_small_corpus(docs.select("doc_id", "text", "source")).select(
            F.monotonically_increasing_id().alias("row_id"),
            doc_key("source").alias("doc_key"),
            F.col("source").cast("string"),
            _source_id().alias("source_id"),
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    sources = _compute_source_targets(sizes, weights, config)
    sizes = sizes.drop("source")
    # Force a sort-merge join: the planner underestimates the slots from their small input and would broadcast them.
    slot_blocks = (
        _assign_slots(sources, config)
        .hint("merge")
        .join(_blocks(sizes, config), ["source_id", "block"])
    )
    pieces = slot_blocks.withColumn(
        "length", F.least("length", F.col("n_words") - F.col("offset"))
    ).filter("length > 0")
    return MixPlan(sizes, sources, pieces.drop("n_words"))


def mixed_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Apply ``plan_mix`` and return one row per sampled document per epoch, with all columns of ``docs``.

    A document that is only partially sampled in an epoch is reduced to the sampled words, and its
    n_chars column, if present, is updated. Fully sampled documents are unchanged.
    """
    plan = plan_mix(docs, weights, config)
    epoch_samples = plan.pieces.groupBy("row_id", "doc_key", "size", "epoch").agg(
        F.sum("length").alias("taken"),
        F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"),
    )

    def build_sampled_text(words: Column) -> Column:
        segments = F.transform(
            "spans", lambda span: F.slice(words, span["start"] + 1, span["length"])
        )
        return F.array_join(F.flatten(segments), "")

    is_fully_sampled = F.col("taken") == F.col("size")
    words_with_whitespace = F.regexp_extract_all(
        "row.text", F.lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
    )
    rows = deduplicate_by_key(docs, "source").join(epoch_samples, "doc_key")
    rows = rows.select(
        "row",
        F.when(
            ~is_fully_sampled, evaluate_once(words_with_whitespace, build_sampled_text)
        ).alias("cut"),
    )
    row = F.col("row").withField("text", F.coalesce("cut", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.coalesce(
                F.length("cut").cast(docs.schema["n_chars"].dataType), "row.n_chars"
            ),
        )
    return rows.select(row.alias("row")).select("row.*")


def _source_id() -> Column:
    return F.xxhash64(F.col("source").cast("string"))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return the size, weight and target word count of each source."""
    weight = F.col("weight")
    max_words = F.col("source_size") * config.max_epochs
    positive_weights = weights.filter(weight.cast(WEIGHT_DECIMAL_TYPE) > 0).groupBy(
        _source_id().alias("source_id")
    )
    sources = materialize(
        sizes.groupBy("source_id", "source")
        .agg(F.sum("size").alias("source_size"))
        .join(
            positive_weights.agg(F.max(weight).cast("double").alias("weight")),
            "source_id",
            "left",
        )
    )
    uncapped_target = F.coalesce(
        weight * _words_per_weight(sources, max_words, config.share), F.lit(0.0)
    )
    target = F.least(max_words.cast("double"), uncapped_target)
    return sources.withColumns({"target": target, "quota": F.rint(target).cast("long")})


def _words_per_weight(sources: DataFrame, max_words: Column, share: float) -> float:
    """Compute words per unit of weight by water-filling, redistributing any excess over a source's ``max_words``.

    The rate increases monotonically and is infinite if all sources are capped. Each iteration runs one
    aggregation and halves the uncapped weight or the unallocated words, so it converges quickly.
    """
    rate = 0.0
    while rate < math.inf:
        is_capped = max_words <= F.col("weight") * rate
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast(WEIGHT_DECIMAL_TYPE))),
        ).first()
        next_rate = (
            (share * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else math.inf
        )
        if next_rate <= rate:
            break
        rate = next_rate
    return rate


def _blocks(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return the document segments that make up each source's blocks."""
    block_size = config.block_words
    sort_key = F.struct(
        F.xxhash64("doc_key", F.lit(config.seed)).alias("hash"), "row_id"
    )
    bucket = F.shiftright(
        "order.hash", 62 - shuffle_partitions(sizes.sparkSession).bit_length()
    )
    with_sort_key = sizes.filter("size > 0").withColumn("order", sort_key)
    with_offsets = with_running_totals(
        with_sort_key, ["source_id"], "order", bucket, {"stop": "size"}
    )
    blocks = F.explode(
        F.expr(f"sequence((stop - size) DIV {block_size}, (stop - 1) DIV {block_size})")
    )
    doc_begin = F.col("stop") - F.col("size")
    begin = F.greatest(doc_begin, F.col("block") * block_size)
    end = F.least("stop", (F.col("block") + 1) * block_size)
    span_columns = {
        "offset": begin % block_size,
        "start": begin - doc_begin,
        "length": end - begin,
    }
    return (
        with_offsets.withColumn("block", blocks)
        .withColumns(span_columns)
        .drop("order", "stop")
    )


def _assign_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per shard slot, with its assigned block and the number of words to use from that block."""
    block_size = config.block_words
    epoch_words = "greatest(source_size, 1)"
    epoch_blocks = f"(source_size + {block_size - 1}) DIV {block_size}"
    n_slots = F.expr(
        f"quota DIV {epoch_words} * ({epoch_blocks}) + (quota % {epoch_words} + {block_size - 1}) DIV {block_size}"
    )
    active_sources = sources.filter("quota > 0").select(
        "source_id", "source_size", "quota", n_slots.alias("n_slots")
    )
    n_shards = max(
        1,
        math.ceil(
            (active_sources.agg(F.sum("n_slots")).first()[0] or 0) / config.shard_blocks
        ),
    )
    n_volumes = math.ceil(n_shards / SHARDS_PER_VOLUME)
    volume_shards = math.ceil(n_shards / n_volumes)

    def sample_slots(volume_allocations: pa.Table) -> pa.Table:
        return _sample_volume(
            volume_allocations.sort_by("source_id"), volume_shards, config
        )

    # Set the partition count explicitly: a few rows fan out to many slots, so input size would mislead the planner.
    n_partitions = min(n_volumes, shuffle_partitions(sources.sparkSession))
    allocations = allocate_volume_slots(
        active_sources.repartition(n_partitions, "source_id"), n_volumes
    )
    return (
        allocations.repartition(n_partitions, "volume")
        .groupBy("volume")
        .applyInArrow(sample_slots, SLOT_SCHEMA)
    )


def allocate_volume_slots(sources: DataFrame, n_volumes: int) -> DataFrame:
    """Distribute each source's n_slots evenly across volumes, as rows with a volume and a slot range [first, stop).

    A source with fewer slots than volumes produces rows only for the volumes that receive a slot,
    so the cost scales with the output size rather than with sources times volumes.
    """
    offset = f"pmod(source_id, {n_volumes})"
    allocation_index = F.explode(
        F.expr(f"sequence(0, least(n_slots, {n_volumes}) - 1)")
    )
    volume = F.expr(
        f"if(n_slots < {n_volumes}, ((turn + 1) * {n_volumes} - {offset} - 1) DIV n_slots, turn)"
    )
    first, stop = (
        F.expr(f"(n_slots * (volume + {delta}) + {offset}) DIV {n_volumes}")
        for delta in (0, 1)
    )
    source_volumes = (
        sources.withColumn("turn", allocation_index)
        .withColumn("volume", volume)
        .drop("turn")
    )
    return source_volumes.withColumns({"first": first, "stop": stop})


def _sample_volume(allocations: pa.Table, n_shards: int, config: MixConfig) -> pa.Table:
    volume = allocations["volume"][0].as_py()
    rng = np.random.default_rng([config.seed % 2**64, volume])
    next_slot = to_numpy(allocations["first"])
    stop = to_numpy(allocations["stop"])
    shards = []
    for shard in range(n_shards):
        counts = _capped_multinomial(
            rng, stop - next_slot, -(-(stop - next_slot).sum() // (n_shards - shard))
        )
        slot_sources = allocations.take(np.repeat(np.arange(len(allocations)), counts))
        slot_columns = {
            "shard": np.full(len(slot_sources), volume * n_shards + shard),
            "slot": rng.permutation(len(slot_sources)),
        }
        shards.append(
            pa.table(
                slot_columns
                | _select_blocks(slot_sources, expand_ranges(next_slot, counts), config)
            )
        )
        next_slot = next_slot + counts
    return pa.concat_tables(shards)


def _capped_multinomial(
    rng: np.random.Generator, quotas: np.ndarray, n_slots: int
) -> np.ndarray:
    """Sample counts summing to ``n_slots`` in proportion to ``quotas``, resampling any excess over a quota."""
    counts = np.zeros_like(quotas)
    while n_unassigned := n_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_unassigned, remaining / remaining.sum()), remaining
        )
    return counts


def _select_blocks(
    sources: pa.Table, slot_indices: np.ndarray, config: MixConfig
) -> dict[str, np.ndarray]:
    """Map per-source ``slot_indices`` to an epoch, block and word count. A partial block comes last in each epoch."""
    source_ids, sizes, quotas = (
        to_numpy(sources[name]) for name in ("source_id", "source_size", "quota")
    )
    epochs, blocks = np.divmod(slot_indices, -(-sizes // config.block_words))
    n_words = np.minimum(
        np.minimum(sizes, quotas - epochs * sizes) - blocks * config.block_words,
        config.block_words,
    )
    n_full = sizes // config.block_words
    is_full = blocks < n_full
    keys = (source_ids ^ config.seed) + (epochs << 40)
    blocks[is_full] = permute(blocks[is_full], n_full[is_full], keys[is_full])
    return {
        "source_id": source_ids,
        "epoch": epochs,
        "block": blocks,
        "n_words": n_words,
    }
