"""Tests for published tables: upsert cost as they grow, and SQL reads through their registered names."""

import json
import uuid
from datetime import date, datetime

import pytest

from firmfold import InputError, OutputFolder
from firmfold.operators.grouping import filter_with_key_pushdown
from firmfold.plans import incremental
from firmfold.plans.audit import publish_and_audit
from firmfold.plans.publish import PAYLOAD_TABLE, WIDE_TABLE, register_published_tables
from firmfold.sinks import folder as folder_module
from firmfold.sinks.named import NamedTable
from tests.support import (
    NOON,
    get_bytes_read,
    make_candidate,
    frame,
    collect_sorted_rows,
    settings,
)

JANUARY, FEBRUARY, MARCH = (datetime(2026, month, 1) for month in (1, 2, 3))

# Hadoop doesn't count the bytes of vectored reads.
NO_VECTORED_IO_CONF = {"parquet.hadoop.vectored.io.enabled": "false"}


@pytest.fixture
def name():
    return f"table_{uuid.uuid4().hex}"


def upsert_stamped_rows(spark, output, rows, timestamp, is_late=False, known_as=None):
    with OutputFolder(spark, output).commit() as txn:
        txn.upsert_stamped(
            "pairs",
            frame(spark, "key string, value int", rows),
            ["key"],
            timestamp,
            is_late,
        )
        if known_as:
            txn.expose("pairs", known_as)


def measure_incremental_bytes_read(spark, apply_batches, history_df, batch_df) -> int:
    """Load the history into a table, then return the bytes read to apply the batch. Neither input is file-backed."""
    apply_batches(
        [incremental.Batch(date(2026, 1, 1), history_df, history_df.columns[0], 0, 0)]
    )
    with settings(spark, NO_VECTORED_IO_CONF):
        bytes_before = get_bytes_read(spark)
        apply_batches(
            [incremental.Batch(date(2026, 2, 1), batch_df, batch_df.columns[0], 0, 0)]
        )
        return get_bytes_read(spark) - bytes_before


@pytest.mark.parametrize("table", [PAYLOAD_TABLE, WIDE_TABLE])
def test_upsert_of_scattered_keys_reads_few_bytes_regardless_of_table_size(
    spark, tmp_path, table
):
    payload_columns = [
        "id AS file_id",
        "string(id) AS path",
        "to_json(struct(string(id) AS company_name)) AS content",
    ]
    upsert, columns = {
        PAYLOAD_TABLE: (incremental.upsert_payload_batches, payload_columns),
        WIDE_TABLE: (
            incremental.upsert_sheet_batches,
            ["id AS row_no", "id AS company_id", "md5(string(id)) AS name"],
        ),
    }[table]
    for size in (6000, 60_000):
        target_dir, batch_df = str(tmp_path / str(size)), spark.range(
            0, size, size // 3000
        ).selectExpr(*columns)
        history_df = spark.range(size).selectExpr(*columns)
        assert (
            measure_incremental_bytes_read(
                spark,
                lambda batches: upsert(spark, batches, target_dir),
                history_df,
                batch_df,
            )
            < 4000
        )
        timestamp_counts_df = (
            OutputFolder(spark, target_dir)
            .table(table)
            .groupBy("created_at", "updated_at")
            .count()
        )
        assert collect_sorted_rows(timestamp_counts_df) == [
            (JANUARY, JANUARY, size - 3000),
            (JANUARY, FEBRUARY, 3000),
        ]


def test_merge_reads_only_matching_row_groups_as_table_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_module, "SMALL_TABLE_BYTES", 0)
    schema = "company string, attribute bigint, value string"
    keys = ["company", "attribute"]
    bytes_read = []

    def make_attributes_df(companies_df):
        return companies_df.selectExpr(
            "string(id) AS company", "explode(sequence(1L, 163L)) AS attribute"
        ).selectExpr("*", "md5(concat(company, attribute)) AS value")

    for size in (1000, 10_000):
        folder = OutputFolder(spark, str(tmp_path / str(size)))
        with folder.commit() as txn:
            txn.create("best", schema, keys, searchable=True)
            txn.upsert(
                "best", make_attributes_df(spark.range(0, size, 1, size // 1000)), keys
            )
        with settings(spark, NO_VECTORED_IO_CONF), folder.commit() as txn:
            bytes_before, batch_df = get_bytes_read(spark), make_attributes_df(
                spark.range(size // 8, size, size // 4)
            )
            txn.merge(
                "best",
                batch_df,
                lambda joined_df: joined_df.selectExpr(
                    *keys, "stored.value || '!' AS value"
                ),
                "value",
            )
            bytes_read.append(get_bytes_read(spark) - bytes_before)
            assert (
                txn.last_added("best").filter("length(value) = 33").count() == 4 * 163
            )
    assert 100_000 < bytes_read[1] < 1.5 * bytes_read[0]


def test_merge_of_many_recent_keys_skips_historical_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder_module, "SMALL_TABLE_BYTES", 0)
    keys, bytes_read = ["company", "attribute"], []

    def make_attributes_df(companies_df):
        # Hashed names span the whole key range, so min/max statistics can't prune any row group.
        keys_df = companies_df.selectExpr(
            "md5(string(id)) AS company", "explode(sequence(1L, 163L)) AS attribute"
        )
        return keys_df.selectExpr("*", "xxhash64(company, attribute) AS value")

    recent_df = make_attributes_df(spark.range(-2000, 0, 1, 2))
    for size in (1000, 10_000):
        folder = OutputFolder(spark, str(tmp_path / str(size)))
        with folder.commit() as txn:
            txn.create("best", recent_df.schema, keys, searchable=True)
            for part_df in (
                make_attributes_df(spark.range(0, size, 1, size // 1000)),
                recent_df,
            ):
                txn.upsert("best", part_df, keys)
        with settings(spark, NO_VECTORED_IO_CONF), folder.commit() as txn:
            bytes_before = get_bytes_read(spark)
            txn.merge(
                "best",
                recent_df,
                lambda joined_df: joined_df.filter("stored.value = value").drop(
                    "stored"
                ),
                "value",
            )
            bytes_read.append(get_bytes_read(spark) - bytes_before)
            assert txn.last_added("best").count() == 2000 * 163
    assert 2000 * 163 * 8 < bytes_read[1] < 1.2 * bytes_read[0]


def test_merge_matches_rows_in_parts_with_and_without_key_index_and_after_compaction(
    spark, output, monkeypatch
):
    monkeypatch.setattr(folder_module, "MAX_PARTS", 3)
    for small_table_bytes, batch_keys in [
        (2**40, "ab"),
        (0, "bc"),
        (0, ""),
        (0, "acd"),
        (0, "abde"),
    ]:
        monkeypatch.setattr(folder_module, "SMALL_TABLE_BYTES", small_table_bytes)
        with OutputFolder(spark, output).commit() as txn:
            txn.create("seen", "key string, n int", ["key"], searchable=True)
            batch_df = frame(spark, "key string", [(key,) for key in batch_keys])
            txn.merge(
                "seen",
                batch_df,
                lambda joined_df: joined_df.selectExpr(
                    "key", "coalesce(stored.n, 0) + 1 AS n"
                ),
                "n",
            )
    assert collect_sorted_rows(OutputFolder(spark, output).table("seen")) == [
        ("a", 3),
        ("b", 3),
        ("c", 2),
        ("d", 2),
        ("e", 1),
    ]


def test_key_lookup_bytes_read_do_not_scale_with_table_size(spark, tmp_path, name):
    bytes_read = []
    for size in (50_000, 500_000):
        records_df = spark.range(0, size, 1, 2).selectExpr(
            "id AS company_id", "md5(string(id)) AS name"
        )
        folder = OutputFolder(spark, str(tmp_path / str(size)))
        for batch_df, timestamp in [
            (records_df, JANUARY),
            (records_df.filter("company_id < 9"), MARCH),
        ]:
            with folder.commit() as txn:
                txn.upsert_stamped(WIDE_TABLE, batch_df, ["company_id"], timestamp)
                txn.expose(WIDE_TABLE, f"{name}_{size}")
        with settings(spark, NO_VECTORED_IO_CONF):
            bytes_before = get_bytes_read(spark)
            matched_rows = collect_sorted_rows(
                spark.sql(
                    f"SELECT * FROM {name}_{size} WHERE company_id IN (7, {size // 2})"
                )
            )
            bytes_read.append(get_bytes_read(spark) - bytes_before)
        assert [row[2:] for row in matched_rows] == [
            (JANUARY, MARCH),
            (JANUARY, JANUARY),
        ]
    assert bytes_read[1] < 1.5 * bytes_read[0]


def test_key_filter_returns_all_matches_when_keys_exceed_pushdown_limit(spark):
    stored_df = spark.range(100)
    keys_df = spark.range(0, 100, 20)
    for limit in (4, 5):
        assert collect_sorted_rows(
            filter_with_key_pushdown(stored_df, keys_df, "id", limit)
        ) == collect_sorted_rows(keys_df)
    assert filter_with_key_pushdown(stored_df, keys_df.limit(0), "id").isEmpty()


def test_sql_view_returns_current_rows_after_each_batch_and_after_compaction(
    spark, output, name, monkeypatch
):
    monkeypatch.setattr(folder_module, "MAX_PARTS", 3)
    row_b = ("b", 2, FEBRUARY, FEBRUARY)
    row_c = ("c", 4, MARCH, MARCH)
    steps = [
        ([("a", 1), ("b", 2)], FEBRUARY, False, [("a", 1, FEBRUARY, FEBRUARY), row_b]),
        (
            [("a", None), ("c", 4)],
            MARCH,
            False,
            [("a", None, FEBRUARY, MARCH), row_b, row_c],
        ),
        ([("a", 5)], JANUARY, True, [("a", None, JANUARY, MARCH), row_b, row_c]),
        ([], MARCH, False, [("a", None, JANUARY, MARCH), row_b, row_c]),
        ([("a", 6)], FEBRUARY, False, [("a", 6, JANUARY, MARCH), row_b, row_c]),
    ]
    reader_session = spark.newSession()
    for rows, timestamp, is_late, expected in steps:
        upsert_stamped_rows(spark, output, rows, timestamp, is_late, name)
        assert (
            collect_sorted_rows(reader_session.sql(f"SELECT * FROM {name}")) == expected
        )
        assert (
            collect_sorted_rows(OutputFolder(spark, output).table("pairs")) == expected
        )
    assert len(OutputFolder(spark, output).paths("pairs")) == 2


def test_interrupted_commit_keeps_previous_rows_and_attach_restores_view_without_republishing(
    spark, tmp_path, name
):
    output = str(tmp_path / "it's here")
    expected = [("a", 1, JANUARY, JANUARY)]
    upsert_stamped_rows(spark, output, [("a", 1)], JANUARY, known_as=f"default.{name}")
    with pytest.raises(KeyboardInterrupt), OutputFolder(spark, output).commit() as txn:
        txn.upsert_stamped(
            "pairs", frame(spark, "key string, value int", [("a", 2)]), ["key"], MARCH
        )
        raise KeyboardInterrupt
    assert collect_sorted_rows(spark.table(name)) == expected

    spark.sql(f"DROP VIEW {name}")
    spark.sql(f"DROP TABLE {name}_parts")
    reopened_folder = OutputFolder(spark.newSession(), output)
    reopened_folder.attach()
    assert (
        reopened_folder.version,
        collect_sorted_rows(reopened_folder.spark.table(name)),
    ) == (1, expected)


def test_replaced_table_keeps_registered_name_and_schema(spark, output, name):
    folder = OutputFolder(spark, output)
    with folder.commit() as txn:
        txn.replace("numbers", spark.range(3))
        txn.expose("numbers", name)
    with folder.commit() as txn:
        txn.replace("numbers", spark.range(7, 8))
    with pytest.raises(InputError, match="can't change"), folder.commit() as txn:
        txn.replace("numbers", spark.range(1).selectExpr("string(id)"))
    assert collect_sorted_rows(spark.table(name)) == [(7,)]


def test_subsequent_commits_refresh_views_of_changed_tables_only(
    spark, output, name, monkeypatch
):
    folder = OutputFolder(spark, output)
    refreshed_views = []
    original_show = NamedTable.show
    with folder.commit() as txn:
        for table in ("still", "busy"):
            txn.replace(table, spark.range(1))
            txn.expose(table, f"{name}_{table}")
    monkeypatch.setattr(
        NamedTable,
        "show",
        lambda table, *args: refreshed_views.append(table.name)
        or original_show(table, *args),
    )
    with folder.commit() as txn:
        txn.append("busy", spark.range(1, 2))
    assert refreshed_views == [f"{name}_busy"]
    assert [
        collect_sorted_rows(spark.table(f"{name}_{table}"))
        for table in ("still", "busy")
    ] == [[(0,)], [(0,), (1,)]]
    spark.sql(f"DROP VIEW {name}_still")
    folder.attach()
    assert collect_sorted_rows(spark.table(f"{name}_still")) == [(0,)]


def test_registration_creates_empty_typed_tables_and_rejects_name_conflicts(
    spark, catalog, tmp_path, name
):
    register_published_tables(catalog, str(tmp_path / "ours"), f"{name}_payloads", name)
    assert spark.table(name).isEmpty() and spark.table(name).dtypes[::10] == [
        ("company_id", "bigint"),
        ("updated_at", "timestamp_ntz"),
    ]
    spark.range(1).createTempView(f"{name}_own")
    for existing_name in (name, f"{name}_own"):
        with pytest.raises(InputError, match="is taken"):
            register_published_tables(
                catalog, str(tmp_path / "theirs"), f"{name}_free", existing_name
            )
    assert not (tmp_path / "theirs").exists()


def test_audit_counts_each_attribute_once_using_latest_payloads_joined_on_trimmed_name(
    spark, specs, tmp_path, name
):
    def make_payload(company, provider, *id_value_pairs):
        rows = [
            {"ID": raw_id, "Research Output / Data": value}
            for raw_id, value in id_value_pairs
        ]
        return json.dumps(
            {"company_name": company, "provider": provider, "rows": rows or None}
        )

    payload_files = [
        (1, "a", JANUARY, make_payload("Acme", "vexlo", ("2", "1999"))),
        (
            2,
            "a",
            NOON,
            make_payload(
                "Acme ",
                "vexlo",
                ("01", " Acme Ltd"),
                ("1", "Other"),
                ("2", "2000"),
                ("7", "x"),
            ),
        ),
        (3, "b", NOON, make_payload("Acme", "Morqa", ("10", "Peru"), ("2", "n/a"))),
        (4, "c", NOON, make_payload("acme", "dunik", ("2", "1999"))),
        (5, "d", NOON, make_payload("Old", "dunik")),
        (6, "e", NOON, "{"),
    ]
    export_rows = [{"line_no": 1, "company_name": "Old", "id": "2", "value": "1900"}]
    candidate_values = [
        ("1", "Acme Ltd", " Acme"),
        ("2", "1999", " Acme"),
        ("1", "N/A", "Lone"),
    ]
    candidate_rows = [
        make_candidate(i, raw_id, value, company_name=company)
        for i, (raw_id, value, company) in enumerate(candidate_values)
    ]
    tables = {
        "payload_files": payload_files,
        "export_rows": export_rows,
        "candidate_rows": candidate_rows,
    }
    target_dir = str(tmp_path / "published")
    input_dfs = [frame(spark, *table) for table in tables.items()]
    folder = publish_and_audit(
        specs,
        *input_dfs,
        None,
        target_dir,
        f"{name}_payloads",
        name,
        str(tmp_path / "audit"),
    )
    assert collect_sorted_rows(folder.table("audit")) == [
        (1, "Old", ["dunik"], 0, 0, 2, 0, 1),
        (2, " Acme", ["Morqa", "vexlo"], 1, 1, 0, 1, 0),
        (3, "Lone", [], 0, 0, 0, 0, 3),
    ]
    assert folder.report["audited_values"]["unfilled"] == 4
    assert collect_sorted_rows(
        OutputFolder(spark, target_dir).table("unreadable_files")
    ) == [("e", "{")]
