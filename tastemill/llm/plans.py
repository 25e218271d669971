"""Predefined plans over the ``documents`` table in a data directory, using production settings.

Vocabulary files are loaded from ``tokenizer_dir``, which defaults to TOKENIZER_DIR. Plans that
write data accept an ``output`` path and default to scratch space. Where a result can be expressed
in SQL, a ``*_SQL`` constant holds the equivalent DuckDB query, and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm import (
    line_dedup,
    mixing,
    packing,
    pii,
    quality,
    secret_scan,
    simhash,
    spans,
    token_counts,
)
from tastemill.llm.corpus import read_documents
from tastemill.llm.digest_index import DigestIndex
from tastemill.llm.tokenizing import Vocabulary, vocabulary_path
from tastemill.llm.training_order import write_shards
from tastemill.sources import scratch

SOURCE_WEIGHTS = (5, 2, 1)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIN_REPEATED_LINES, MIN_REPEATED_WORDS = 3, 51
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_LAYOUT = packing.Layout(end_id=1, length=2048, id_bytes=4)
SHARD_VOCABULARY = "byte_bpe_50k.tiktoken"
SHARD_LAYOUT = packing.Layout(end_id=50256, length=2048, id_bytes=2)
SECRET_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 5, 2, 1, and return the number of words sampled from each document."""
    docs = read_documents(spark, data_dir)
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def scan_secrets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report secret assignments, access keys, hex strings and other random-looking strings in each document."""
    efficiency_test = secret_scan.EfficiencyTest(
        Vocabulary.read(vocabulary_path(SECRET_VOCABULARY, tokenizer_dir))
    )
    return spans.report(
        secret_scan.find_secrets(read_documents(spark, data_dir), efficiency_test),
        secret_scan.BASE_KINDS,
    )


def tag_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the PII tagger on the corpus, and report each document's emails, IP addresses, and card and phone numbers."""
    docs = read_documents(spark, data_dir)
    detections = pii.find_personal_data(docs, pii.train_tagger(docs))
    kinds = [*pii.BASE_KINDS, *(pii.TAGGED_PREFIX + kind for kind in pii.BASE_KINDS)]
    return spans.report(
        detections.withColumn("spans", spans.group_by_kind(F.col("spans"), kinds)),
        pii.BASE_KINDS,
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's quality metrics against the base rules and the outlier bounds for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "outliers"
    )


def write_training_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary shards of 2,048-token sequences in training order, and return their index."""
    vocabulary = Vocabulary.read(vocabulary_path(SHARD_VOCABULARY, tokenizer_dir))
    path = output or scratch.new_scratch_path(spark, "shards")
    return write_shards(read_documents(spark, data_dir), vocabulary, SHARD_LAYOUT, path)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component (Hamming distance <= 3)."""
    components = simhash.near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def delete_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of at least three lines or more than 50 words, keeping the first occurrence."""
    cleaned = line_dedup.delete_repeated_runs(
        read_documents(spark, data_dir), MIN_REPEATED_LINES, MIN_REPEATED_WORDS
    )
    ranges = F.transform(
        "runs", lambda run: F.concat_ws("-", run["first_line"], run["last_line"])
    )
    return cleaned.withColumn("runs", F.array_join(ranges, ","))


def find_exact_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add all documents to the digest index at ``output``, and report which duplicate is retained for each."""
    dedup_results = DigestIndex(
        spark, output or scratch.new_scratch_path(spark, "digests")
    ).add(read_documents(spark, data_dir))
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


FIND_EXACT_DUPLICATES_SQL = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, digest AS text_sha256
FROM digests WINDOW copies AS (PARTITION BY digest)
"""


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return one boundary record per document segment."""
    return packed_pieces(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def count_unigram_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely unigram segmentation."""
    model = token_counts.Unigrams.read(
        vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return token_counts.count_tokens(read_documents(spark, data_dir), model)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` with production settings, returning each segment's boundary record, token ids and their checksum."""
    pieces = packing.tokenize_and_pack(
        docs,
        Vocabulary.read(vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)),
        PACKING_LAYOUT,
    )
    boundary_columns = (
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return pieces.select(*boundary_columns, "doc_offset", "ids")


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans keyed by name. A plan is any function in this module with a ``data_dir`` parameter."""
    module_functions = (
        value
        for value in globals().values()
        if inspect.isfunction(value) and value.__module__ == __name__
    )
    return {
        function.__name__: function
        for function in module_functions
        if "data_dir" in inspect.signature(function).parameters
    }
