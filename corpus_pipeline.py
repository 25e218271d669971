"""Turn raw documents into packed training sequences: quality filter, exact and near dedup, mix and pack.

Each stage is a function of (spark, docs, sf_dir). All but the last preserve the input columns,
regardless of their names. Every stage accepts null, empty and very long texts, null and duplicate
ids, and an empty table; see the operators for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemill.llm import cli, mixing, plans, quality, simhash
from tastemill.llm.corpus import read_documents
from tastemill.llm.digest_index import DigestIndex
from tastemill.sources import scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules. Null and empty texts are dropped; duplicates pass or fail together."""
    return quality.drop_low_quality(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest doc_id. Every run starts with an empty index."""
    return DigestIndex(
        spark, scratch.new_scratch_path(spark, "digests")
    ).drop_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id in each group of near-duplicates."""
    return simhash.drop_near_duplicates(
        docs, plans.SHINGLE_WORDS, plans.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Texts with no words are dropped."""
    return mixing.mixed_documents(
        docs, mixing.cyclic_weights(docs, plans.SOURCE_WEIGHTS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including duplicates, and return each piece with its boundary record and ids."""
    return plans.packed_pieces(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch.new_scratch_path(spark, name)
        with scratch.scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    cli.main(job=run)
