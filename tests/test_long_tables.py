"""Tests that tasks ranking long-format rows read input splits of bounded size."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmfold import Catalog
from firmfold.queries import consolidation, exports, jobs, learning
from firmfold.runtime import stage_as_parquet
from firmfold.sources.tables import SCHEMAS, read_table, table_path
from tests.support import SPECS, make_candidate, settings

# Simulate a cluster with no idle cores, where only the split size limits a task's input.
MIN_PARTITIONS_CONF = {"spark.sql.files.minPartitionNum": "1"}

RANKING_QUERIES = [
    jobs.consolidate_profiles,
    jobs.consolidate_reviewed,
    consolidation.consolidation_summary,
    consolidation.golden_record,
    consolidation.golden_strict_errors,
    exports.nested_json_export,
    jobs.publish_profiles,
    jobs.refresh_published_profiles,
    learning.learned_candidate_choice,
    jobs.published_tables_audit,
]


class RankingReached(Exception):
    """Raised to abort a query when candidate ranking starts. Carries the candidates' partition count."""


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Write input tables with 20 MB of synthetic candidates and return their directory."""
    data_dir = str(tmp_path_factory.mktemp("long"))
    rng = Random(1)
    candidates = [
        make_candidate(i, "1", rng.randbytes(5000).hex()) for i in range(2000)
    ]
    for name, schema in SCHEMAS.items():
        rows = {"attribute_specs": SPECS, "candidate_rows": candidates}.get(name, [])
        table = pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
        pq.write_table(
            table, table_path(data_dir, name), row_group_size=100, compression="none"
        )
    return data_dir


def test_small_splits_preserve_rows_and_leave_session_unchanged(spark, tables):
    with settings(spark, MIN_PARTITIONS_CONF):
        candidates_df = read_table(spark, tables, "candidate_rows")
        baseline_df = spark.read.parquet(table_path(tables, "candidate_rows"))
        assert (
            candidates_df.rdd.getNumPartitions(),
            baseline_df.rdd.getNumPartitions(),
        ) == (3, 1)
        assert sorted(candidates_df.collect()) == sorted(baseline_df.collect())
    assert candidates_df.sparkSession is spark
    assert not [
        view
        for view in spark.catalog.listTables("global_temp")
        if view.namespace == ["global_temp"]
    ]


def test_smaller_session_split_size_takes_precedence(spark, tables):
    with settings(
        spark, MIN_PARTITIONS_CONF | {"spark.sql.files.maxPartitionBytes": "2m"}
    ):
        assert read_table(spark, tables, "candidate_rows").rdd.getNumPartitions() == 10


def test_staged_rows_can_be_read_back_in_small_splits(spark):
    with settings(spark, MIN_PARTITIONS_CONF):
        df = spark.range(0, 400, 1, 4)
        assert [
            stage_as_parquet(df, split_bytes=size).rdd.getNumPartitions()
            for size in (None, 2**20)
        ] == [1, 4]


@pytest.mark.parametrize("query", RANKING_QUERIES)
def test_candidates_are_ranked_in_small_splits(spark, tables, monkeypatch, query):
    def raise_partition_count(catalog, df, *args):
        raise RankingReached(df.rdd.getNumPartitions())

    monkeypatch.setattr(Catalog, "known_rows", raise_partition_count)
    with settings(spark, MIN_PARTITIONS_CONF), pytest.raises(
        RankingReached, match="^3$"
    ):
        query(spark, tables)
