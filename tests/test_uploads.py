"""Test uploaded file ingestion against reference implementations built on the csv and json modules."""

import csv
import io
import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmfold import Catalog
from firmfold.model import CORE_COLUMNS
from firmfold.plans import intake
from firmfold.queries import exports, ingest
from firmfold.sources.uploads import parse_spec_files, read_uploads, spec_records
from tests.support import get_data_dir, collect_sorted_rows, read_table_rows

# Synthetic test data; several files are intentionally malformed.
EDGE_CASE_FILES = [
    (
        "spec",
        "a.csv",
        '\ufeff ID ;Parameter;Min;max;A/C\r\n 2 ;"x;\n""y""";-2.9;1e1;list\r\n\r\n;skipped;many\r\n+2;;5;4',
    ),
    (
        "spec",
        "b.tsv",
        "sr_no\tid\tcolumn_name\tparameter\tgranularity\n\t0\t \tLabel\tONE TO MANY\n3\t9\t\t\t\tsurplus\n",
    ),
    ("spec", "c.csv", "id,min\n1,many\n"),
    ("spec", "d.csv", "id|id\n1.0|4\n"),
    ("spec", "e.csv", ""),
    ("spec", "f.csv", b"id\n\xff"),
    (
        "spec",
        "a.json",
        '\ufeff{"parameters": [{"ID": 1, " Parameter": "A", "min": 0, "max": null, "Nullability": "Not NULL"}]}',
    ),
    (
        "spec",
        "b.json",
        '[{"id": 1, "column_name": "a"}, {"id": "", "min": "x"}, {"id": -1, "column_name": "A"}]',
    ),
    ("spec", "c.json", '[{"id": 1}, 2]'),
    ("spec", "d.json", '[{"id": 1}] trailing'),
    ("spec", "e.json", '{"other": []}'),
    ("spec", "f.json", '[{"id": 1.5}]'),
    (
        "list",
        "l1.json",
        '[{"company_name": " "}, 3, null, {"company_name": 7}, {"name": "x"}, {"company_name": "\\u00e9"}]',
    ),
    (
        "list",
        "l2.json",
        '{"companies": ["{\\"company_name\\": \\"text\\"}", {"company_name": "A", "x": 1}]}',
    ),
    ("list", "l3.json", '{"companies": null}'),
    ("list", "l4.json", '{"company_name": "alone"}'),
    ("list", "l5.json", '[{"company_name": "cut'),
    ("sheet", "s1.csv", ""),
    (
        "sheet",
        "s2.csv",
        '\ufeff"name",x\r\n\r\n" a\r\nb ","""q""",surplus\r\nshort\r\n \r\n""\r\n',
    ),
    ("sheet", "s3.csv", ",".join(CORE_COLUMNS).encode() + b"\n\x80\x93\xe9\xa0,2"),
    ("sheet", "s4.csv", b"name\n\x80\x81x"),
    ("sheet", "s5.csv", "\nname\n"),
    ("sheet", "s6.csv", "h," * 200 + "\n" + "v," * 200),
]


@pytest.fixture(scope="module")
def odd_uploads(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("uploads")
    rows = [
        {
            "upload_id": 100 - index,
            "kind": kind,
            "path": path,
            "content": content if isinstance(content, bytes) else content.encode(),
        }
        for index, (kind, path, content) in enumerate(EDGE_CASE_FILES)
    ]
    pq.write_table(pa.Table.from_pylist(rows), data_dir / "input_files.parquet")
    pq.write_table(
        pq.read_table(f"{get_data_dir('sf0.001')}/attribute_specs.parquet"),
        data_dir / "attribute_specs.parquet",
    )
    return str(data_dir)


@pytest.fixture(params=["given", "odd"])
def tables(request, odd_uploads):
    return get_data_dir("sf0.1") if request.param == "given" else odd_uploads


def get_input_files(data_dir, kind):
    return sorted(
        (f for f in read_table_rows(data_dir, "input_files") if f["kind"] == kind),
        key=lambda f: f["upload_id"],
    )


def parse_json_list(text, key):
    document = json.loads(text)
    entries = document.get(key, []) if isinstance(document, dict) else document
    if not isinstance(entries, list):
        raise ValueError("not a list")
    return entries


def parse_spec_records(file):
    """Parse a spec file into one dict per record, mapping normalized headers to non-empty values as trimmed strings."""
    text = file["content"].decode("utf-8-sig")
    if file["path"].endswith(".json"):
        records = [entry.items() for entry in parse_json_list(text, "parameters")]
    else:
        csv_rows = list(
            csv.reader(
                io.StringIO(text, newline=""),
                delimiter=max(",\t;|", key=text.split("\n")[0].count),
            )
        )
        records = [zip(csv_rows[0], row) for row in csv_rows[1:]]
    return [
        {
            key.strip().lower(): str(value).strip()
            for key, value in pairs
            if value not in ("", None)
        }
        for pairs in records
    ]


def to_spec_row(record):
    bounds = []
    for bound in ("minimum", "maximum"):
        raw_value = record.get(
            f"{bound}_element",
            record.get(f"composite elements - {bound}", record.get(bound[:3], "")),
        )
        bounds.append(
            None
            if re.fullmatch("(?i)|as needed|n/?a", raw_value)
            else int(float(raw_value))
        )
    inferred_kind = (
        "Composite"
        if re.search("(?i)one to many", record.get("granularity", ""))
        else "Atomic"
    )
    return (
        int(record.get("sr_no") or record["id"]),
        record.get("column_name", record.get("parameter", "")),
        record.get("category", ""),
        record.get("a/c", record.get("ac")) or inferred_kind,
        *bounds,
        record.get("data_type", ""),
        record.get("regex_pattern", ""),
        bool(re.search("(?i)not null", record.get("nullability", ""))),
    )


def compute_expected_specs(data_dir):
    for file in get_input_files(data_dir, "spec"):
        try:
            rows = [
                to_spec_row(record)
                for record in parse_spec_records(file)
                if record.get("sr_no", record.get("id"))
            ]
        except (ValueError, AttributeError):
            continue
        yield from (
            (file["upload_id"], row_no, *row) for row_no, row in enumerate(rows, 1)
        )


def test_load_spec_files_matches_reference(spark, tables):
    assert collect_sorted_rows(ingest.load_spec_files(spark, tables)) == list(
        compute_expected_specs(tables)
    )


def test_check_spec_files_reports_validation_issues(spark, tables):
    expected, seen_keys = [], set()
    for (
        upload_id,
        row_no,
        sr_no,
        name,
        _,
        kind,
        min_elements,
        max_elements,
        *_,
    ) in compute_expected_specs(tables):
        violations = {
            "sr_no must be > 0": sr_no < 1,
            "column_name is required": not name,
            "ac must be Atomic or Composite": kind.title()
            not in ("Atomic", "Composite"),
            "minimum_element cannot exceed maximum_element": None
            not in (min_elements, max_elements)
            and min_elements > max_elements,
        }
        unique_keys = {
            (upload_id, "duplicate sr_no", sr_no),
            (upload_id, "duplicate column_name", name.lower()),
        }
        issues = [message for message, failed in violations.items() if failed][:1] + [
            key[1] for key in unique_keys & seen_keys
        ]
        expected += [(upload_id, row_no, issue, sr_no, name) for issue in issues]
        seen_keys |= unique_keys
    assert expected
    assert collect_sorted_rows(ingest.check_spec_files(spark, tables)) == sorted(
        expected
    )


def test_load_company_lists_matches_reference(spark, tables):
    expected = []
    for file in get_input_files(tables, "list"):
        try:
            entries = parse_json_list(file["content"].decode(), "companies")
        except ValueError:
            continue
        for entry_no, entry in enumerate(entries, 1):
            match entry:
                case {"company_name": str(name)}:
                    expected.append((file["upload_id"], entry_no, name))
    assert collect_sorted_rows(ingest.load_company_lists(spark, tables)) == expected


def read_sheets(data_dir):
    for file in get_input_files(data_dir, "sheet"):
        content = file["content"]
        encoding = next(
            e
            for e in ("utf-8", "cp1252", "latin-1")
            if content.decode(e, "ignore").encode(e) == content
        )
        header, *rows = list(
            csv.reader(
                io.StringIO(content.decode(encoding).removeprefix("\ufeff"), newline="")
            )
        ) or [[]]
        yield file["upload_id"], encoding, header, [row for row in rows if row]


def test_sheet_file_contract_requires_core_columns_and_data_rows(spark, tables):
    expected = [
        (
            upload_id,
            encoding,
            len(header),
            len(rows),
            missing_columns,
            bool(rows) and not missing_columns,
        )
        for upload_id, encoding, header, rows in read_sheets(tables)
        for missing_columns in [sorted(set(CORE_COLUMNS) - set(header))]
    ]
    assert collect_sorted_rows(ingest.sheet_file_contract(spark, tables)) == expected


def test_wide_csv_import_maps_columns_by_position(spark, tables):
    records = [
        (upload_id, ([cell.strip() for cell in row[: len(header)]] + [""] * 163)[:163])
        for upload_id, _, header, rows in read_sheets(tables)
        for row in rows
    ]
    assert collect_sorted_rows(exports.wide_csv_import(spark, tables)) == [
        (row_no, *record) for row_no, record in enumerate(records, 1)
    ]


def test_rejected_files_and_entries_are_reported(spark, odd_uploads, tmp_path):
    spec_result = intake.load_attribute_sheets(
        ingest.read_uploads_by_kind(spark, odd_uploads, "spec"), str(tmp_path / "specs")
    )
    rejected_paths = [
        path for (path,) in collect_sorted_rows(spec_result.table("rejected"), "path")
    ]
    assert rejected_paths == ["c.csv", "c.json", "d.json", "f.csv", "f.json"]
    list_result = intake.load_company_lists(
        ingest.read_uploads_by_kind(spark, odd_uploads, "list"), str(tmp_path / "lists")
    )
    expected_rejected = [("l1.json", entry_no) for entry_no in (2, 3, 4, 5)] + [
        ("l2.json", 1),
        ("l3.json", None),
        ("l5.json", None),
    ]
    assert (
        collect_sorted_rows(list_result.table("rejected"), "path", "entry_no")
        == expected_rejected
    )


def test_catalog_loads_from_spec_file_on_disk(spark, tmp_path):
    (tmp_path / "attributes.csv").write_text(
        "ID;Parameter;nullability\n2;Founded;\n1;Name;Not Null\n"
    )
    catalog = Catalog.checked(
        spec_records(parse_spec_files(read_uploads(spark, str(tmp_path))))
    )
    actual = [(a.sr_no, a.column_name, a.required) for a in catalog.attributes]
    assert actual == [(1, "Name", True), (2, "Founded", False)]
