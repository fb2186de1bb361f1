"""Tests that tasks publishing profiles sort partitions of bounded size. The companies are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq

from firmfold.plans import consolidate, refresh
from tests.support import make_candidate, frame, settings
from tests.test_long_tables import MIN_PARTITIONS_CONF


def test_profiles_are_stored_in_small_row_groups_and_published_in_small_splits(
    spark, specs, output, monkeypatch
):
    rows = [
        make_candidate(i, "1", "Acme") | {"company_name": f"Company {i}"}
        for i in range(2500)
    ]
    candidates_df = frame(spark, "candidate_rows", rows)
    published_dfs = []
    monkeypatch.setattr(
        refresh, "publish", lambda profiles_df, *args: published_dfs.append(profiles_df)
    )
    monkeypatch.setattr(consolidate, "LONG_SPLIT_BYTES", 4096, raising=False)
    with settings(spark, MIN_PARTITIONS_CONF | {"spark.sql.shuffle.partitions": "1"}):
        folder = refresh.refresh_published(
            specs, candidates_df, output, f"{output}-published", exports=()
        )
        [profiles_df] = published_dfs
        partition_sizes = (
            profiles_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    [parquet_file] = Path(folder.path("profiles")).glob("*.parquet")
    assert pq.read_metadata(parquet_file).num_row_groups == 3
    assert sorted(size for _, size in partition_sizes) == [500, 1000, 1000]
    assert profiles_df.schema == folder.table("profiles").schema
    assert sorted(profiles_df.collect()) == sorted(folder.table("profiles").collect())
