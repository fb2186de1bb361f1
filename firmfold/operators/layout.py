"""Bucket candidate rows by slot once, so that validating and patching them needs no further shuffle."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.text import parse_id
from firmfold.model import DELIVERY_KEYS, SLOT_KEYS
from firmfold.operators.grouping import MAX_BROADCAST_KEYS
from firmfold.operators.validation import summarize_deliveries
from firmfold.runtime import stage_as_bucketed_table, checkpoint, stage_as_parquet

# Sentinel sr_no for rows with a non-numeric id. Unlike null, it works as a join key.
NO_ID = -1

# Target rows per bucket. A larger delivery counts as oversized, since all of its rows could be in one slot.
ROWS_PER_BUCKET = 1 << 21

# Slots are bucketed in bands of 256 sr_no values. This co-locates a delivery's rows, which compresses far better.
BAND_KEYS = (*DELIVERY_KEYS, "_band")
_BAND_BITS = 8


def _bucket_by_band(df: DataFrame, num_buckets: int) -> DataFrame:
    return stage_as_bucketed_table(
        df.withColumn("_band", F.shiftright("sr_no", _BAND_BITS)),
        BAND_KEYS,
        num_buckets,
    )


@dataclass(frozen=True)
class SlotLayout:
    """Candidate rows with ``sr_no``, bucketed by ``BAND_KEYS``: run, company, provider and attribute band.

    The bucketed rows in ``filed`` can be grouped by band and slot, or joined to a table with the same ``buckets``,
    without a shuffle. Rows of ``oversized`` deliveries, if any, would skew a bucket. They are stored
    separately so that partial aggregation and skew joins can split them.
    """

    filed: DataFrame
    oversized: DataFrame | None
    buckets: int
    outline: DataFrame

    @classmethod
    def of(
        cls,
        candidates: DataFrame,
        catalog: Catalog,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> "SlotLayout":
        """Stage bucketed candidates in the shared directory, for reuse by any job with the same attributes."""
        spark = catalog.spark
        rows_df = candidates.withColumn(
            "sr_no", F.coalesce(parse_id("id"), F.lit(NO_ID))
        )
        summary_df = checkpoint(summarize_deliveries(rows_df, catalog))
        is_oversized = F.col("size") > rows_per_bucket
        num_rows, num_oversized = summary_df.agg(
            F.sum("size"), F.count_if(is_oversized)
        ).first()
        target_buckets = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            math.ceil((num_rows or 0) / rows_per_bucket),
        )
        num_buckets = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        oversized_df = None
        if num_oversized:
            hashes_df = summary_df.filter(is_oversized).select(
                F.xxhash64(*DELIVERY_KEYS).alias("_oversized")
            )
            hashes_df = (
                F.broadcast(hashes_df)
                if num_oversized <= MAX_BROADCAST_KEYS
                else hashes_df
            )
            join_condition = F.xxhash64(*DELIVERY_KEYS) == F.col("_oversized")
            oversized_df = stage_as_parquet(
                rows_df.join(hashes_df, join_condition, "left_semi")
            )
            rows_df = rows_df.join(hashes_df, join_condition, "left_anti")
        return cls(
            _bucket_by_band(rows_df, num_buckets), oversized_df, num_buckets, summary_df
        )

    def apply(
        self, transform: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> DataFrame:
        """Apply a per-slot ``transform`` to all rows. It is called with a DataFrame and its grouping keys."""
        bucketed_result_df = transform(self.filed, (*BAND_KEYS, "sr_no"))
        return (
            bucketed_result_df
            if self.oversized is None
            else bucketed_result_df.unionByName(transform(self.oversized, SLOT_KEYS))
        )

    def without(self, slots: DataFrame) -> DataFrame:
        """Remove the rows of the given slots, except any row whose row_id is in its slot's ``spared`` column."""
        key_conditions = {
            name: F.col(f"row.{name}") == F.col(f"slot.{name}")
            for name in (*BAND_KEYS, "sr_no")
        }
        # Match sr_no with a range predicate, since Spark would shuffle both sides by every equi-join key.
        should_drop = F.expr(
            "`row`.sr_no >= slot.sr_no AND `row`.sr_no <= slot.sr_no AND NOT row_id <=> spared"
        )

        def anti_join_slots(
            df: DataFrame, slots_to_drop: DataFrame, keys: Sequence[str]
        ) -> DataFrame:
            return (
                df.alias("row")
                .join(
                    slots_to_drop.alias("slot"),
                    [*map(key_conditions.get, keys), should_drop],
                    "left_anti",
                )
                .drop("_band")
            )

        bucketed_slots_df = _bucket_by_band(slots, self.buckets)
        # A bucket has fewer slots than rows, so a shuffle hash join is safe and avoids sorting the rows.
        bucketed_result_df = anti_join_slots(
            self.filed, bucketed_slots_df.hint("shuffle_hash"), BAND_KEYS
        )
        if self.oversized is None:
            return bucketed_result_df
        return bucketed_result_df.unionByName(
            anti_join_slots(
                self.oversized, stage_as_parquet(bucketed_slots_df), SLOT_KEYS
            )
        )
