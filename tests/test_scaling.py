"""Test scalability: skewed keys are split, and plans avoid unnecessary reads and shuffles."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from firmfold import Catalog, InputError
from firmfold.catalog import MAX_ATTRIBUTES
from firmfold.operators.grouping import (
    ID_BLOCK_BITS,
    latest,
    skew_safe_join,
    narrowed,
    number_rows,
    with_group_row_number,
)
from firmfold.operators.validation import (
    count_delivery_issues,
    row_issues,
    find_sequenced_issues,
)
from firmfold.plans.company_files import write_company_files
from firmfold.queries import consolidation, rules, validation
from firmfold.runtime import checkpoint, get_shared_folder, stage_as_parquet
from tests.support import (
    make_candidate,
    get_data_dir,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


def test_reading_company_files_after_second_write_splits_skewed_company(spark, output):
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 'Acme', string(id)) AS company_name",
        "sha2(string(id), 256) AS load",
    )
    write_company_files(skewed_df, output, buckets=2)
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        stored_df = write_company_files(
            skewed_df.filter("company_name = '1'"), output
        ).table("company_rows")
        assert len(stored_df.collect()) == 30_000
        assert "skew=true" in get_physical_plan(stored_df)


def test_stock_answer_sketches_use_two_stage_aggregation(spark):
    plan = get_physical_plan(
        consolidation.approx_stock_answers(spark, get_data_dir("sf0.001"))
    )
    assert [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ] == [["provider"], ["provider", "lot"]]


def test_skew_safe_join_splits_skewed_key_against_aggregated_lookup(spark):
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS load"
        )
        lookup_df = latest(
            spark.range(100).selectExpr("id % 50 AS key", "id AS version"),
            ["key"],
            "version",
        )
        joined_df = skew_safe_join(skewed_df, lookup_df, ["key"])
        assert sum(row.version == 50 for row in joined_df.collect()) == 20_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_rows_are_prefiltered_only_when_keys_fit_broadcast_limit(spark):
    df, keys_df = spark.range(100), spark.range(3)
    assert collect_sorted_rows(narrowed(df, keys_df, ["id"], limit=3)) == [
        (0,),
        (1,),
        (2,),
    ]
    assert narrowed(df, keys_df, ["id"], limit=2) is df


def test_duplicate_rows_in_large_delivery_are_validated_across_partitions(
    spark, catalog
):
    duplicate_rows = [
        make_candidate((i - 150) << (ID_BLOCK_BITS - 2), "1", "Acme")
        for i in range(300)
    ]
    candidates_df = frame(spark, "candidate_rows", duplicate_rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_counts = (
            row_issues(candidates_df, catalog)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(count for _, count in partition_counts) < 100
    duplicate_issues = [
        (1, seq, seq + 1, "duplicate row for ID") for seq in range(1, 300)
    ]
    missing_issues = [(sr_no, 1, None, "missing row") for sr_no in (2, 10)]
    assert (
        collect_sorted_rows(
            find_sequenced_issues(candidates_df, catalog),
            "sr_no",
            "seq",
            "row_pos",
            "issue",
        )
        == duplicate_issues + missing_issues
    )
    assert collect_sorted_rows(
        count_delivery_issues(candidates_df, catalog), "row_count", "issue_count"
    ) == [(300, 301)]


def test_row_numbers_are_contiguous_across_partitions_and_blocks(spark):
    df = spark.range(500).selectExpr("id % 2 AS key", "id * 1000003 - 77 AS place")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(df, [F.desc("place")], "number", start=10)
        assert numbered_df.rdd.getNumPartitions() == 8
    assert [
        number for _, number in collect_sorted_rows(numbered_df, "place", "number")
    ] == list(range(509, 9, -1))
    group_numbered_rows = collect_sorted_rows(
        with_group_row_number(df, ["key"], F.col("place"), "number"),
        "key",
        "place",
        "number",
    )
    assert [number for *_, number in group_numbered_rows] == list(range(1, 251)) * 2


@pytest.mark.parametrize(
    "query",
    [rules.year_rules, rules.list_format_rules, validation.composite_item_bounds],
)
def test_cell_level_checks_do_not_shuffle(spark, query):
    assert not re.search(
        r"\bExchange", get_physical_plan(query(spark, get_data_dir("sf0.001")))
    )


def test_rule_queries_prune_unused_columns(spark):
    [scanned_columns] = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(rules.rate_bands(spark, get_data_dir("sf0.001"))),
    )
    assert set(re.findall(r"(\w+)#", scanned_columns)) == {
        "row_no",
        "churn_rate",
        "employee_turnover",
        "customer_concentration_risk",
    }


def test_golden_record_is_partially_aggregated_in_jvm_before_shuffle(spark):
    plan = get_physical_plan(
        consolidation.golden_record(spark, get_data_dir("sf0.001"))
    )
    assert "partial_min" in plan
    assert not re.search(
        "Window|Python|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_catalog_rejects_attribute_sheet_too_large_to_broadcast(spark):
    with pytest.raises(InputError, match="more than"):
        Catalog.of(
            spark.range(MAX_ATTRIBUTES + 1).selectExpr(
                "id AS sr_no", "string(id) AS column_name"
            )
        )


def test_checkpoints_and_staged_files_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints
    assert all(
        str(checkpoint_dir) in file
        for file in stage_as_parquet(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
