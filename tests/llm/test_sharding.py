"""Tests for Hilbert curve indexing and shard assignment."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from firmfold.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_ranges,
    write_shards,
)
from tests.support import frame, get_physical_plan, collect_sorted_rows

SCHEMA = "doc_id bigint, source string, score double, size int"


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice([*"abcdé", None]),
            rng.choice([None, rng.random()]),
            rng.randrange(500),
        )
        for n in range(700)
    ]
    return (
        rows
        + [(n, "a", 0.5, 100) for n in range(700, 1000)]
        + [(5, "b", float("nan"), None)] * 2
        + [(None,) * 4]
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2), (6, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    names = [f"axis_{axis}" for axis in range(dimensions)]
    cells_df = frame(
        spark,
        ", ".join(f"{name} int" for name in names),
        list(product(range(2**bits), repeat=dimensions)),
    )
    curve = collect_sorted_rows(
        cells_df.repartition(2).select(
            hilbert_index([F.col(name) for name in names], bits), *names
        )
    )
    assert [point[0] for point in curve] == list(range(2 ** (bits * dimensions)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:], strict=True)) == 1
        for prev, curr in pairwise(curve)
    )


@pytest.mark.parametrize("n_rows", [1, 39, 1003])
def test_shards_are_contiguous_curve_ranges_with_balanced_row_counts(spark, n_rows):
    df = frame(spark, SCHEMA, make_skewed_rows()[-n_rows:]).repartition(5)
    assignments = collect_sorted_rows(
        assign_shards(df, ["source", "score", "size"], 40),
        "shard",
        "slot",
        "curve_index",
    )
    counts = Counter(shard for shard, _, _ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(40) for slot in range(counts[shard])
    ]
    assert len(assignments) == n_rows and {counts[shard] for shard in range(40)} <= {
        n_rows // 40,
        n_rows // 40 + 1,
    }
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)


def test_shard_sizes_are_balanced_and_layout_is_independent_of_input_order(spark):
    df = frame(spark, SCHEMA, make_skewed_rows())
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            assign_shards(
                df.repartition(n_partitions), ["source", "size"], 7, size="size"
            ),
            "shard",
            "slot",
            "doc_id",
            "size",
        )
        for n_partitions in (1, 6)
    )
    sizes = defaultdict(int)
    for shard, _, _, size in single_partition_rows:
        sizes[shard] += size or 0
    assert single_partition_rows == multi_partition_rows and len(sizes) == 7
    assert all(abs(size - sum(sizes.values()) / 7) <= 500 for size in sizes.values())


def test_filter_on_either_dimension_prunes_three_quarters_of_shards(spark, output):
    rows = [(32 * x + y, f"s{x:02}", y**3) for x in range(32) for y in range(32)]
    sharded_df = assign_shards(
        frame(spark, "doc_id bigint, source string, size int", rows),
        ["source", "size"],
        16,
    )
    assert "Python" not in get_physical_plan(sharded_df)
    ranges_df = compute_shard_ranges(sharded_df, ["source", "size"])
    assert ranges_df.filter("'s13' BETWEEN source.min AND source.max").count() == 4
    assert ranges_df.filter("1000 BETWEEN size.min AND size.max").count() == 4
    write_shards(sharded_df, output)
    assert collect_sorted_rows(
        spark.read.parquet(output), *sharded_df.columns
    ) == collect_sorted_rows(sharded_df)


def test_supports_date_timestamp_and_all_null_dimensions(spark):
    rows = [(n, date(2020, 1, 1 + n), datetime(2020, 3, 8, n), None) for n in range(8)]
    df = frame(
        spark, "doc_id bigint, day date, seen timestamp_ntz, nothing string", rows
    )
    assignments = collect_sorted_rows(
        assign_shards(df, ["day", "seen", "nothing"], 2), "doc_id", "shard"
    )
    assert assignments == [(n, n // 4) for n in range(8)]
