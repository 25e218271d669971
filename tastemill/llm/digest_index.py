"""Exact deduplication against a persistent digest index, using only DataFrame functions.

The index is a Parquet table that is bucketed and sorted by digest. Each batch of documents is
reduced to its distinct digests and partitioned to match the buckets. A sort-merge anti-join finds
the new digests, which are appended. The index is never shuffled or rewritten, regardless of its size.
"""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.corpus import (
    doc_key,
    lower_ascii,
    filter_documents_by_key,
    repartition_small_corpus,
    text_or_empty,
)
from tastemill.operators.frames import shuffle_partitions
from tastemill.operators.joins import join_dimension
from tastemill.sources import files
from tastemill.sources.scratch import materialize


class DigestIndex:
    """A digest index stored at ``path``, created if it does not exist. Concurrent writers are not supported.

    ``n_buckets`` is fixed at creation and defaults to the session's number of shuffle partitions.
    Use about one bucket per ten million texts that the index is expected to hold. Metadata is stored
    alongside the data, so any later application can open the index without a metastore.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        layout_path = f"{path}/layout.json"
        if not files.exists(spark, layout_path):
            files.create_text(
                spark,
                layout_path,
                json.dumps({"n_buckets": n_buckets or shuffle_partitions(spark)}),
            )
        self.spark = spark
        self.n_buckets = int(
            json.loads(files.read_text(spark, layout_path))["n_buckets"]
        )
        if n_buckets not in (None, self.n_buckets):
            raise ValueError(
                f"the index at {path} has {self.n_buckets} buckets, not {n_buckets}"
            )
        fs, entries_path = files.resolve_hadoop_path(spark, f"{path}/entries")
        fs.mkdirs(entries_path)
        location = (
            fs.makeQualified(entries_path)
            .toString()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self._table = f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}_{self.n_buckets}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keeper STRUCT<doc_id: LONG, hash: LONG>) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS "
            f"LOCATION '{location}'"
        )

    def entries(self) -> DataFrame:
        """Return one row per indexed text, with its digest and the doc_key of the retained row (``keeper``)."""
        self.spark.catalog.refreshTable(self._table)
        return self.spark.table(self._table)

    def unknown(self, digests: DataFrame) -> DataFrame:
        """Return the rows of ``digests`` (assumed distinct) that are not in the index, one partition per bucket."""
        return self._merge(digests, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return doc_id, keep_id, group_size, kept, digest and doc_key for each input row.

        Texts are duplicates if they match after ASCII lowercasing. The digest is the SHA-256 of the
        full normalized text, with null treated as empty. A document from an earlier batch takes
        precedence. Otherwise the largest doc_id is kept (nulls sort lowest), with exactly one row kept
        on ties. ``group_size`` counts the rows in this batch with the same digest. The operation is
        idempotent: retrying a batch, e.g. after a crash, returns the same result. An empty batch
        adds nothing. Other columns are ignored.
        """
        digest = F.unhex(F.sha2(lower_ascii(text_or_empty()), 256))
        hashed = materialize(
            repartition_small_corpus(docs.select("doc_id", "text")).select(
                digest.alias("digest"),
                doc_key().alias("doc_key"),
                F.monotonically_increasing_id().alias("row_id"),
            )
        )
        groups = materialize(
            hashed.groupBy("digest").agg(
                F.max(F.struct("doc_key", "row_id")).alias("best"),
                F.count("*").alias("group_size"),
            )
        )
        self.unknown(groups.select("digest", "best.doc_key")).write.insertInto(
            self._table
        )

        kept_row_id = F.when(
            F.col("best.doc_key") == F.col("keeper"), F.col("best.row_id")
        ).alias("kept_row")
        keep_id = F.col("keeper.doc_id").alias("keep_id")
        digest_lookup = materialize(
            self._merge(groups, "inner").select(
                "digest", keep_id, "group_size", kept_row_id
            )
        )
        is_kept = F.col("row_id").eqNullSafe(F.col("kept_row")).alias("kept")
        joined = join_dimension(hashed, digest_lookup, "digest")
        return joined.select(
            "doc_key.doc_id", "keep_id", "group_size", is_kept, "digest", "doc_key"
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Index a batch with ``add`` and return the retained rows with all columns unchanged."""
        return filter_documents_by_key(docs, self.add(docs).filter("kept"))

    def compacted(self, path: str, n_buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy to a new ``path``, with a single sorted file per bucket instead of one per batch."""
        files.require_unused_path(self.spark, path, overwrite=False)
        new_index = DigestIndex(self.spark, path, n_buckets or self.n_buckets)
        self.entries().repartition(new_index.n_buckets, "digest").write.insertInto(
            new_index._table
        )
        return new_index

    def _merge(self, digests: DataFrame, how: str) -> DataFrame:
        return digests.repartition(self.n_buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )
