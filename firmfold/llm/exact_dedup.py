"""Incremental exact deduplication of incoming batches against immutable snapshots of earlier batches.

Texts are duplicates if they are identical after removing ASCII whitespace. A snapshot stores each distinct
text once, bucketed by digest, with one binary fuse filter per bucket. Stored texts are read only for digests
that pass a filter, and only candidate duplicates are shuffled for byte-by-byte comparison.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.errors import InputError
from firmfold.functions.literals import create_literal_df
from firmfold.llm.frames import (
    IDENTITY_COLUMNS,
    LookupTable,
    identity_exprs,
    dedup_priority,
    filter_kept_documents,
)
from firmfold.llm.fuse_filter import FuseFilter
from firmfold.llm.text import WHITESPACE_PATTERN, null_to_empty
from firmfold.operators.grouping import skew_safe_join, filter_with_key_pushdown
from firmfold.runtime import new_scratch_path, stage_as_parquet

# Target bucket size in texts and in characters; whichever limit is reached first applies.
TEXTS_PER_BUCKET = 100_000
CHARACTERS_PER_BUCKET = 32 << 20
# Maximum number of buckets listed for partition pruning when reading stored texts. Above this, all are scanned.
MAX_LISTED_BUCKETS = 10_000

_PRIORITY_TYPE = "struct<nameless boolean, doc_id bigint, text_hash bigint>"
_ENTRY_SCHEMA = f"digest binary, body string, original {_PRIORITY_TYPE}, bucket int"
_FILTER_SCHEMA = "bucket int, seed bigint, segment_length bigint, cells binary"


def _digest(body: Column) -> Column:
    return F.unhex(F.sha2(body, 256))


def _select_identity_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        *(column.alias(name) for name, column in identity_exprs().items()),
        null_to_empty("text").alias("text"),
    )


def _with_body_and_digest(df: DataFrame) -> DataFrame:
    """Add ``body``, the whitespace-free text used for comparison, and its ``digest``."""
    with_body_df = df.withColumn(
        "body", F.regexp_replace("text", WHITESPACE_PATTERN, "")
    )
    return with_body_df.withColumn("digest", _digest(F.col("body")))


def _assign_buckets(digests_df: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("digest")
    return digests_df.withColumns(
        {"key": key, "bucket": F.pmod(key, F.lit(buckets)).cast("int")}
    )


def _keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["key"].to_numpy().view(np.uint64)


def _build_filter(bucket: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(_keys(bucket))
    columns = {
        "seed": [fuse_filter.seed],
        "segment_length": [fuse_filter.segment_length],
        "cells": [fuse_filter.cells.tobytes()],
    }
    return pa.table({"bucket": bucket["bucket"][:1], **columns})


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the digests that pass their bucket's filter. Rows must be sorted by bucket, with the filter row first."""
    filters = {}
    for batch in batches:
        is_filter = batch["cells"].is_valid()
        for row in batch.filter(is_filter).to_pylist():
            filters[row["bucket"]] = FuseFilter(
                row["seed"], row["segment_length"], np.frombuffer(row["cells"], "<u2")
            )
        digests = batch.filter(batch["cells"].is_null())
        buckets = digests["bucket"].to_numpy()
        keys = _keys(digests)
        is_hit = np.zeros(len(digests), bool)
        for bucket, fuse_filter in filters.items():
            bucket_slice = slice(*np.searchsorted(buckets, [bucket, bucket + 1]))
            is_hit[bucket_slice] = fuse_filter.may_contain(keys[bucket_slice])
        yield digests.select(["bucket", "digest"]).filter(is_hit)
        filters = dict(list(filters.items())[-1:])


@dataclass(frozen=True)
class Snapshot:
    """A directory of the distinct texts added by one batch. Immutable once its manifest is written."""

    spark: SparkSession
    path: str
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Snapshot":
        """Open a fully written snapshot."""
        return cls(
            spark, path, spark.read.parquet(f"{path}/manifest").first()["buckets"]
        )

    @classmethod
    def write(cls, batch: DataFrame, matches: DataFrame, path: str) -> "Snapshot":
        """Write the texts that ``match_batch`` identified as new to a new snapshot directory."""
        decisions_df = matches.withColumn(
            "kept", ~F.col("known") & (F.col("original") == dedup_priority())
        )
        n_texts, n_chars = (
            decisions_df.filter("kept").agg(F.count("*"), F.sum("n_chars")).first()
        )
        buckets = math.ceil(
            max(n_texts / TEXTS_PER_BUCKET, (n_chars or 0) / CHARACTERS_PER_BUCKET, 1)
        )
        snapshot = cls(batch.sparkSession, path, buckets)
        new_docs_df = _assign_buckets(
            _with_body_and_digest(
                _select_identity_and_text(
                    filter_kept_documents(batch.select("doc_id", "text"), decisions_df)
                )
            ),
            buckets,
        )
        entries_df = new_docs_df.select(
            "digest", "body", dedup_priority().alias("original"), "bucket"
        )
        sorted_df = entries_df.repartitionById(buckets, "bucket").sortWithinPartitions(
            "bucket", "digest"
        )
        sorted_df.write.partitionBy("bucket").option("compression", "zstd").parquet(
            f"{path}/entries"
        )
        keys_df = _assign_buckets(snapshot.entries().select("digest"), buckets).drop(
            "digest"
        )
        keys_df.groupBy("bucket").applyInArrow(
            _build_filter, _FILTER_SCHEMA
        ).write.parquet(f"{path}/filters")
        create_literal_df(
            snapshot.spark, [{"buckets": buckets}], "buckets int"
        ).write.parquet(f"{path}/manifest")
        return snapshot

    def entries(self) -> DataFrame:
        """Read each stored ``body`` with its ``digest``, ``bucket`` and the ``original`` row it came from."""
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(f"{self.path}/entries")

    def screen(self, digests_df: DataFrame) -> DataFrame:
        """Return (``bucket``, ``digest``) for every input digest stored in this snapshot, plus rare false positives.

        Filters are co-partitioned with the digests by bucket rather than broadcast, and digests are streamed through them.
        """
        filters_df = self.spark.read.schema(_FILTER_SCHEMA).parquet(
            f"{self.path}/filters"
        )
        combined_df = filters_df.unionByName(
            _assign_buckets(digests_df, self.buckets), allowMissingColumns=True
        )
        sorted_df = combined_df.repartitionById(
            self.buckets, "bucket"
        ).sortWithinPartitions("bucket", F.col("cells").isNull())
        return sorted_df.mapInArrow(_probe_filters, "bucket int, digest binary")


def match_batch(batch: DataFrame, snapshots: Sequence[Snapshot] = ()) -> DataFrame:
    """Return each row's ``IDENTITY_COLUMNS``, ``n_chars``, ``digest`` and the ``original`` row with an equal text.

    If a snapshot contains the text, ``known`` is true and ``original`` is the stored row. Otherwise ``original``
    is the batch's first row with that text by ``dedup_priority``, often the row itself. Texts are compared
    in full, so a digest collision never produces a match.
    """
    return _resolve_matches(batch, _compute_digests(batch), snapshots)


def _compute_digests(docs: DataFrame) -> DataFrame:
    return stage_as_parquet(
        _with_body_and_digest(_select_identity_and_text(docs)).select(
            *IDENTITY_COLUMNS, F.length("text").alias("n_chars"), "digest"
        )
    )


def _resolve_matches(
    batch: DataFrame, rows: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    digest_counts_df = rows.groupBy("digest").count()
    filter_hits = [
        LookupTable(
            snapshot.screen(digest_counts_df.select("digest")), ["bucket", "digest"]
        )
        for snapshot in snapshots
    ]

    candidate_dfs = [
        digest_counts_df.filter("count > 1"),
        *(hits.rows for hits in filter_hits),
    ]
    candidate_digests_df = reduce(
        DataFrame.union, (df.select("digest") for df in candidate_dfs)
    ).distinct()
    candidate_lookup = LookupTable(
        skew_safe_join(rows, candidate_digests_df, ["digest"], "left_semi")
        .select(*IDENTITY_COLUMNS)
        .distinct(),
        IDENTITY_COLUMNS,
    )
    candidates_df = stage_as_parquet(
        _with_body_and_digest(
            candidate_lookup.join_to(_select_identity_and_text(batch), "left_semi")
        ).drop("text")
    )

    join_keys = ["digest", "body"]
    groups_df = (
        candidates_df.groupBy(*join_keys)
        .agg(F.min(dedup_priority()).alias("original"))
        .withColumn("known", F.lit(False))
    )
    for snapshot, hits in reversed(list(zip(snapshots, filter_hits, strict=True))):
        stored_df = hits.join_to(
            filter_with_key_pushdown(
                snapshot.entries(), hits.rows, "bucket", MAX_LISTED_BUCKETS
            ),
            "left_semi",
        )
        groups_df = groups_df.join(
            stored_df.select(*join_keys, F.col("original").alias("stored")),
            join_keys,
            "left",
        ).select(
            *join_keys,
            F.coalesce("stored", "original").alias("original"),
            (F.col("known") | F.col("stored").isNotNull()).alias("known"),
        )

    matched_df = (
        skew_safe_join(candidates_df, groups_df, join_keys)
        .select(*IDENTITY_COLUMNS, "original", "known")
        .distinct()
    )
    fill_exprs = {
        "original": F.coalesce("original", dedup_priority()),
        "known": F.coalesce("known", F.lit(False)),
    }
    return (
        LookupTable(matched_df, IDENTITY_COLUMNS).join_to(rows).withColumns(fill_exprs)
    )


def find_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return each row's ``IDENTITY_COLUMNS``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its body.

    The corpus is split into ``batches``, each checked against snapshots of the earlier ones, which are written
    to the shared scratch directory. The number of batches does not affect the result. Each duplicate group
    keeps the text with the most code points, breaking ties by smallest id. Null, empty and blank texts are
    treated as equal. Rows with the same id and text each count towards ``group_size`` and share one ``kept``
    value; ``drop_exact_duplicates`` keeps only one of them.
    """
    if batches < 1:
        raise InputError("at least one batch is needed")
    docs = docs.select("doc_id", "text")
    digests_df = _compute_digests(docs)
    snapshots = []
    match_dfs = []
    for batch_index in range(batches):
        in_batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_index
        match_dfs.append(
            _resolve_matches(
                batch := docs.filter(in_batch), digests_df.filter(in_batch), snapshots
            )
        )
        if batch_index < batches - 1:
            snapshots.append(
                Snapshot.write(
                    batch,
                    match_dfs[-1],
                    new_scratch_path(docs.sparkSession, "snapshot"),
                )
            )

    all_matches_df = reduce(DataFrame.unionByName, match_dfs)
    best_row = F.min(F.struct(-F.col("n_chars"), dedup_priority().alias("row")))["row"]
    groups_df = all_matches_df.groupBy("digest", "original").agg(
        best_row.alias("best"), F.count("*").alias("group_size")
    )
    return skew_safe_join(all_matches_df, groups_df, ["digest", "original"]).select(
        *IDENTITY_COLUMNS,
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("best") == dedup_priority()).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return one unmodified document from each group of exact duplicates."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, batches))
