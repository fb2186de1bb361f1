"""Shard rows along a Hilbert curve so that filters on any of several columns can skip most shards.

All row-level processing uses built-in DataFrame functions.
"""

from collections.abc import Sequence
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmfold.errors import InputError
from firmfold.functions.literals import typed_literal, sql_name
from firmfold.llm.frames import nest_columns, unnest_columns
from firmfold.operators.grouping import with_columns_evaluated_once
from firmfold.runtime import checkpoint, stage_as_parquet

# The state transition table has d * 4**d entries for d dimensions.
MAX_DIMENSIONS = 6
MAX_BITS = 10

# monotonically_increasing_id() stores the row offset in these low bits and the partition ID above them.
_POSITION_BITS = 33


def _build_hilbert_transitions(n_dimensions: int) -> list[int]:
    """Build the Hilbert curve's state transition table, following Hamilton, "Compact Hilbert Indices" (2006).

    A state encodes the corner where the curve enters a hypercube and the axis along which it exits. The entry
    at ``state * 2**n_dimensions + corner`` is ``next state * 2**n_dimensions + the corner's rank on the curve``.
    """
    n_corners = 1 << n_dimensions
    rank_by_gray_code = {rank ^ (rank >> 1): rank for rank in range(n_corners)}

    def rotate_left(value: int, shift: int) -> int:
        shift %= n_dimensions
        return ((value << shift) | (value >> (n_dimensions - shift))) % n_corners

    transitions = []
    for entry, axis, corner in product(
        range(n_corners), range(n_dimensions), range(n_corners)
    ):
        rank = rank_by_gray_code[rotate_left(corner ^ entry, -axis - 1)]
        even_rank = max(rank - 1, 0) // 2 * 2
        subcube_entry = even_rank ^ (even_rank >> 1)
        subcube_axis = (
            ((even_rank + 2) & -(even_rank + 2)).bit_length() - 1 if rank else 0
        )
        next_state = (entry ^ rotate_left(subcube_entry, axis + 1)) * n_dimensions + (
            axis + subcube_axis + 1
        ) % n_dimensions
        transitions.append(next_state * n_corners + rank)
    return transitions


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a grid cell whose coordinates have ``bits`` bits each."""
    n_corners = 1 << len(coordinates)
    transitions = typed_literal(
        _build_hilbert_transitions(len(coordinates)), "array<int>"
    )

    def apply_transition(acc: Column, level: Column) -> Column:
        corner = sum(
            F.getbit(coordinate, level).cast("int") * (1 << axis)
            for axis, coordinate in enumerate(coordinates)
        )
        transition = transitions[acc["state"] * n_corners + corner]
        index = acc["index"] * n_corners + transition % n_corners
        return F.struct(
            F.shiftright(transition, len(coordinates)).alias("state"),
            index.alias("index"),
        )

    initial = F.struct(F.lit(0).alias("state"), F.lit(0).cast("bigint").alias("index"))
    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), initial, apply_transition
    )["index"]


def _sort_with_cumulative_weight(
    df: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Sort rows and add a global ``position`` and ``before``, the exclusive prefix sum of ``weight``.

    Also returns the total weight. The sorted rows are staged as Parquet, and only a row count and a
    weight sum per partition are collected to the driver.
    """
    sorted_df = stage_as_parquet(
        df.orderBy(*order).withColumn("place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("place", _POSITION_BITS).cast("int")
    totals_by_partition = {
        row[0]: row[1:]
        for row in sorted_df.groupBy(partition_id)
        .agg(F.count("*"), F.sum("weight"))
        .collect()
    }
    ordered_totals = [
        totals_by_partition.get(index, (0, 0))
        for index in range(max(totals_by_partition, default=0) + 1)
    ]
    row_offsets, weight_offsets = (
        list(accumulate(column, initial=0))
        for column in zip(*ordered_totals, strict=True)
    )
    running_weight = F.sum("weight").over(
        Window.partitionBy(partition_id)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = sorted_df.withColumns(
        {
            "position": typed_literal(row_offsets, "array<bigint>")[partition_id]
            + F.col("place") % (1 << _POSITION_BITS),
            "before": typed_literal(weight_offsets, "array<bigint>")[partition_id]
            + running_weight
            - F.col("weight"),
        }
    )
    return cumulative_df.drop("place"), weight_offsets[-1]


def _quantise_by_rank(df: DataFrame, name: str, bits: int) -> Column:
    """Map a column's values to ``2**bits`` buckets by the exact fraction of rows with lower values.

    Supports any orderable type, with nulls first. At most one boundary per bucket is collected to the driver.
    """
    counts_df = df.groupBy(F.col(name).alias("value")).agg(F.count("*").alias("weight"))
    cumulative_df, total_rows = _sort_with_cumulative_weight(counts_df, ["value"])
    bucket_expr = F.expr(f"before * {1 << bits} div {max(total_rows, 1)}")
    bucket_mins = sorted(
        cumulative_df.filter("value IS NOT NULL")
        .groupBy(bucket_expr)
        .agg(F.min("value"))
        .collect(),
        key=lambda row: row[0],
    )
    if not bucket_mins:
        return F.lit(0)
    lower_bounds = F.array(*(F.lit(min_value) for _, min_value in bucket_mins))

    def binary_search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(lower_bounds, index + stride) <= F.col(name),
            index + stride,
        ).otherwise(index)

    strides = typed_literal(
        [1 << bit for bit in reversed(range(len(bucket_mins).bit_length()))],
        "array<int>",
    )
    return typed_literal([0, *(bucket for bucket, _ in bucket_mins)], "array<int>")[
        F.aggregate(strides, F.lit(0), binary_search_step)
    ]


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tie_breakers: Sequence[str] = ("doc_id",),
    size: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add each row's ``curve_index``, ``shard`` and ``slot`` (its contiguous, zero-based position in the shard).

    The ``dimensions`` are quantised by rank, and the rows are sorted by Hilbert index and split into contiguous
    ranges. Shard row counts differ by at most one; if ``size`` names a column, shard sizes are instead within
    one row's size of the mean (a null size counts as 0). Some shards are empty if there are too few rows.

    Rows in the same grid cell are ordered by ``tie_breakers``, nulls first, which also spreads a skewed cell
    across tasks. Rows that still tie, such as duplicates, get adjacent slots in arbitrary order.
    """
    if not (
        1 <= len(dimensions) <= MAX_DIMENSIONS
        and 1 <= bits <= MAX_BITS
        and n_shards >= 1
    ):
        raise InputError(
            f"sharding needs 1 to {MAX_DIMENSIONS} dimensions, 1 to {MAX_BITS} bits and a shard"
        )
    axis_cols = {
        f"axis_{index}": F.col(sql_name(name)) for index, name in enumerate(dimensions)
    }
    tie_breaker_cols = {
        f"tie_{index}": F.col(sql_name(name)) for index, name in enumerate(tie_breakers)
    }
    weight = F.greatest(F.col(sql_name(size)), F.lit(0)) if size else F.lit(1)
    nested_df = nest_columns(
        df, **axis_cols, **tie_breaker_cols, weight=weight.cast("bigint")
    )

    axes_df = checkpoint(nested_df.select(*axis_cols))
    bucket_cols = {
        f"cell_{axis}": _quantise_by_rank(axes_df, axis, bits) for axis in axis_cols
    }
    curve_index = hilbert_index([F.col(name) for name in bucket_cols], bits)
    indexed_df = with_columns_evaluated_once(nested_df, **bucket_cols).select(
        "row", *tie_breaker_cols, "weight", curve_index.alias("curve_index")
    )
    sorted_df, total_weight = _sort_with_cumulative_weight(
        indexed_df, ["curve_index", *tie_breaker_cols]
    )

    offset_sql = "before + weight div 2" if size else "position"
    shard_expr = F.expr(
        f"CAST({offset_sql} AS DECIMAL(20)) * {n_shards} div {max(total_weight, 1)}"
    )
    sharded_df = sorted_df.withColumn(
        "shard", F.least(shard_expr, F.lit(n_shards - 1)).cast("int")
    )
    start_by_shard = dict(sharded_df.groupBy("shard").agg(F.min("position")).collect())
    shard_start = typed_literal(
        [start_by_shard.get(shard, 0) for shard in range(n_shards)], "array<bigint>"
    )[F.col("shard")]
    return unnest_columns(
        sharded_df.withColumn("slot", F.col("position") - shard_start),
        "curve_index",
        "shard",
        "slot",
    )


def compute_shard_ranges(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for data skipping: the ``rows`` count and each dimension's ``min`` and ``max``."""
    range_cols = (
        F.struct(
            F.min(sql_name(name)).alias("min"), F.max(sql_name(name)).alias("max")
        ).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(F.count("*").alias("rows"), *range_cols)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot. Large shards are written by multiple tasks."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
