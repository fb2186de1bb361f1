"""Skew-tolerant helpers for selecting, joining and numbering rows."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmfold.functions.literals import typed_literal, sql_name, sql_string_literal
from firmfold.runtime import checkpoint

# Unique ids are split into blocks of 2**22, so a block holds at most about four million rows.
ID_BLOCK_BITS = 22

# Keys are broadcast as 8-byte hashes, so this limit keeps the hash table under 100 MB.
MAX_BROADCAST_KEYS = 1_000_000

# Maximum number of keys to inline in an IN filter.
MAX_PUSHDOWN_KEYS = 20_000

# monotonically_increasing_id() stores the row position in these low bits and the partition id above them.
_POSITION_BITS = 33


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed documents, so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter and lambda that references it. Generator
    output is not inlined, so the columns are wrapped in a generator that yields exactly one row.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def collect_sorted(
    df: DataFrame, keys: Sequence[str], entry: Column, name: str
) -> DataFrame:
    """Collect ``entry`` into a sorted array per key. Use only for groups the size of a single document.

    The entry is computed before aggregating so it uses codegen; inside ``collect_list`` it would be interpreted.
    """
    entries = with_columns_evaluated_once(df, _entry=entry)
    return entries.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_entry")).alias(name)
    )


def latest(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Return the last row per key by ``order``. Rows are partially aggregated before the shuffle."""
    value_columns_sql = ", ".join(
        sql_name(name) for name in df.columns if name not in keys
    )
    latest_row = F.max_by(F.expr(f"struct({value_columns_sql})"), order)
    return df.groupBy(*keys).agg(latest_row.alias("_last")).select(*keys, "_last.*")


def skew_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``table`` that has one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    which is not true of a table just aggregated by the same keys. Adding the key hash to the join keys
    forces that shuffle, and lets the join sort by an integer rather than by long, similar strings.
    """
    key_hash = F.xxhash64(*keys)
    joined = rows.withColumn("_route", key_hash).join(
        table.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def narrowed(
    rows: DataFrame,
    key_df: DataFrame,
    keys: Sequence[str],
    limit: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Prefilter ``rows`` to the keys in ``key_df`` ahead of a join. The result may include non-matching rows.

    If ``key_df`` has at most ``limit`` rows, its key hashes are broadcast and ``rows`` is filtered without a
    shuffle. Otherwise ``rows`` is returned unchanged. ``key_df`` is counted first, so it should be cheap to compute.
    """
    if key_df.count() > limit:
        return rows
    key_hashes = F.broadcast(key_df.select(F.xxhash64(*keys).alias("_wanted")))
    return rows.join(key_hashes, F.xxhash64(*keys) == F.col("_wanted"), "left_semi")


def filter_with_key_pushdown(
    df: DataFrame, key_df: DataFrame, key: str, limit: int = MAX_PUSHDOWN_KEYS
) -> DataFrame:
    """Prefilter a Parquet table like ``narrowed``, pushing up to ``limit`` keys down to the scan as a predicate.

    The scan then skips every row group whose statistics, dictionary or Bloom filter rule those keys out.
    """
    distinct_keys = key_df.select(key).dropna().distinct()
    key_rows = (
        distinct_keys.select(F.col(key).cast("string")).limit(limit + 1).collect()
    )
    if len(key_rows) > limit:
        return narrowed(df, distinct_keys, [key])
    key_type = df.schema[key].dataType.simpleString()
    values_sql = ", ".join(
        f"CAST({sql_string_literal(value)} AS {key_type})" for (value,) in key_rows
    )
    return df.filter(f"{sql_name(key)} IN ({values_sql or 'NULL'})")


def id_block(unique_id: Column | str, bits: int = ID_BLOCK_BITS) -> Column:
    """Return an id's block number. Blocks preserve id order, so a large group can be processed block by block."""
    return F.coalesce(F.shiftright(unique_id, bits), F.lit(0))


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    name: str,
    bits: int = ID_BLOCK_BITS,
) -> DataFrame:
    """Add a 1-based row number per key, ordered by an integer that is unique within the key.

    Rows are numbered within each ``id_block`` and then offset by the sizes of the key's earlier blocks.
    ``df`` is read twice, so checkpoint it if it is expensive to compute.
    """
    block_keys = [*keys, "_block"]
    with_blocks = df.withColumn("_block", id_block(order, bits))
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_block"))
    offsets = (
        with_blocks.groupBy(*block_keys)
        .count()
        .select(*block_keys, (running_count - F.col("count")).alias("_before"))
    )
    row_number = F.col("_before") + F.row_number().over(
        Window.partitionBy(*block_keys).orderBy(order)
    )
    return (
        with_blocks.join(offsets, block_keys)
        .withColumn(name, row_number)
        .drop("_block", "_before")
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers beginning at ``start``. ``order`` must not have ties.

    Rows are range-partitioned, sorted and numbered within each partition; only one count per partition
    is collected to the driver. The sorted rows are checkpointed, so the numbers are stable across reads.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=start,
        )
    )
    row_number = typed_literal(offsets, "array<bigint>")[partition_id] + F.col(
        "_place"
    ) % (1 << _POSITION_BITS)
    return sorted_df.withColumn(name, row_number).drop("_place")
