"""Tests that document tables are read in small splits, bounding the input of each deduplication task."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmfold.plans.incremental import iter_monthly_batches
from firmfold.queries import jobs
from firmfold.sources.calls import request_profiles
from firmfold.sources.journal import Recording
from firmfold.sources.tables import (
    SCHEMAS,
    read_catalog,
    read_table,
    read_tables,
    table_path,
)
from tests.support import NOON, SPECS, settings
from tests.test_long_tables import MIN_PARTITIONS_CONF


class DeduplicationReached(Exception):
    """Raised to abort a job at its deduplication step, with the input partition count as the message."""


def stop(documents, keys, order):
    raise DeduplicationReached(documents.rdd.getNumPartitions())


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Write input tables with 20 MB each of synthetic responses, reviews and payload files; return their directory."""
    data_dir = str(tmp_path_factory.mktemp("documents"))
    rng = Random(1)
    texts = list(enumerate(rng.randbytes(5000).hex() for _ in range(2000)))
    rows_by_table = {
        "attribute_specs": SPECS,
        "provider_responses": [
            {"response_id": i, "company_name": f"{i}", "body": text}
            for i, text in texts
        ],
        "review_responses": [
            {"review_id": i, "company_name": f"{i}", "body": text} for i, text in texts
        ],
        "payload_files": [
            {"file_id": i, "path": f"{i}", "written_at": NOON, "content": text}
            for i, text in texts
        ],
    }
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(
            table, table_path(data_dir, name), row_group_size=100, compression="none"
        )
    return data_dir


def test_recorded_responses_are_deduplicated_in_small_splits(
    spark, tables, monkeypatch
):
    monkeypatch.setattr("firmfold.sources.journal.latest", stop)
    with settings(spark, MIN_PARTITIONS_CONF), pytest.raises(
        DeduplicationReached, match="^3$"
    ):
        replay_client = Recording(
            *read_tables(spark, tables, "provider_responses", "refill_answers")
        )
        request_profiles(
            replay_client,
            read_table(spark, tables, "company_list"),
            read_catalog(spark, tables),
            "vexlo",
        )


def test_reviews_are_deduplicated_in_small_splits(spark, tables, monkeypatch):
    monkeypatch.setattr("firmfold.operators.review.latest", stop)
    with settings(spark, MIN_PARTITIONS_CONF), pytest.raises(
        DeduplicationReached, match="^3$"
    ):
        jobs.consolidate_reviewed(spark, tables)


def test_payload_files_are_deduplicated_in_small_splits(spark, tables, monkeypatch):
    monkeypatch.setattr("firmfold.sources.payloads.latest", stop)
    with settings(spark, MIN_PARTITIONS_CONF), pytest.raises(
        DeduplicationReached, match="^3$"
    ):
        jobs.publish_profiles(spark, tables)


def test_monthly_payload_batch_reads_all_rows_in_small_splits(spark, tables):
    with settings(spark, MIN_PARTITIONS_CONF):
        [batch] = iter_monthly_batches(
            read_table(spark, tables, "payload_files"), "written_at"
        )
        assert (batch.rows.rdd.getNumPartitions(), batch.rows.count()) == (3, 2000)
