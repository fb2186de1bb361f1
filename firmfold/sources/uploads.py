"""Parse uploaded files: attribute sheets, company lists and wide CSV sheets.

The parsers take rows with ``upload_id``, ``path`` and binary ``content``, and parse each file
within the task that reads it. An invalid file is reported and does not affect the others.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.delimited import (
    BYTE_ORDER_MARK,
    decode_bytes,
    detect_encoding,
    fields,
    records,
    decode_utf8,
)
from firmfold.functions.json_text import (
    extract_json_container,
    extract_json_fields,
    parse_json_objects,
    is_key_absent,
    parse_document,
)
from firmfold.functions.literals import typed_literal, sql_name
from firmfold.functions.text import trim_sql, trim_whitespace
from firmfold.model import CORE_COLUMNS, OPTIONAL_COLUMNS
from firmfold.operators.grouping import with_columns_evaluated_once, number_rows
from firmfold.sources.files import read_whole_files

# Candidate delimiters for attribute sheets. Detection breaks ties in this order.
DELIMITERS = (",", "\t", ";", "|")

# Lowercase header aliases for attribute sheet fields, in order of precedence.
SPEC_ALIASES = {
    "sr_no": ("sr_no", "id"),
    "column_name": ("column_name", "parameter"),
    "parameter": ("parameter", "column_name"),
    "ac": ("a/c", "ac"),
    "content_type": ("content_type", "content type to generate"),
    "minimum_element": ("minimum_element", "composite elements - minimum", "min"),
    "maximum_element": ("maximum_element", "composite elements - maximum", "max"),
    "is_derived_from": ("is_dervied_from", "is_derived_from"),
}

# Attribute sheet fields without aliases: the header is the field name.
SPEC_PLAIN_FIELDS = (
    "category",
    "description",
    "granularity",
    "data_owner",
    "confidence_level",
    "criticality",
    "data_volatility",
    "update_frequency",
    "data_type",
    "format_constraints",
    "regex_pattern",
    "nullability",
    "business_rules",
    "data_rules",
    "data_source",
    "validation_mode",
    "test_cases",
    "derivation_method",
)

# Lowercase placeholder values that mean "no bound".
UNBOUNDED_VALUES = ("", "as needed", "na", "n/a")

_BOUND_FIELDS = ("minimum_element", "maximum_element")


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read files as uploads, assigning ``upload_id`` in path order. ``path`` may be a file, a directory or a glob."""
    return number_rows(read_whole_files(spark, path), ["path"], "upload_id")


def _parse_json_entries(texts: DataFrame, key: str, element_type: str) -> DataFrame:
    """Parse each file's ``text`` into ``entries``, from a top-level JSON array or the array under ``key``.

    An object without that key yields an empty array. Any other content yields null.
    """
    document = F.col("document")
    parsed = with_columns_evaluated_once(
        texts, document=parse_document(F.col("text"))
    ).drop("text")
    parsed = with_columns_evaluated_once(
        parsed, member=extract_json_fields(document, [key])[key]
    )
    array_json = F.when(document.startswith("["), document).otherwise(
        extract_json_container(document, key, F.col("member"))
    )
    entries = F.coalesce(
        parse_json_objects(F.col("listed"), element_type),
        F.when(is_key_absent(document, key), F.array()),
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(parsed, listed=array_json), entries=entries
    ).select("upload_id", "path", "entries")


def parse_company_lists(uploads: DataFrame) -> DataFrame:
    """Return one row per JSON company list entry or rejected file, with any error message in ``problem``."""
    texts = uploads.select(
        "upload_id",
        "path",
        F.try_validate_utf8(F.col("content").cast("string")).alias("text"),
    )
    company_lists = _parse_json_entries(
        texts, "companies", "struct<company_name: variant>"
    )
    entries = company_lists.withColumn("rejected", F.isnull("entries")).selectExpr(
        "upload_id",
        "path",
        "rejected",
        "posexplode_outer(entries.company_name) AS (place, name)",
    )
    company_name = F.when(
        F.schema_of_variant("name") == "STRING", F.col("name").cast("string")
    )
    problem = F.when(F.col("rejected"), "not a list of companies").when(
        company_name.isNull(), "no company_name"
    )
    return entries.filter("rejected OR place IS NOT NULL").select(
        "upload_id",
        "path",
        (F.col("place") + 1).alias("entry_no"),
        company_name.alias("company_name"),
        problem.alias("problem"),
    )


def _split_by_delimiter(
    split_fn: Callable[[Column, str], Column], text: Column
) -> Column:
    """Apply ``records`` or ``fields`` using each row's ``delimiter`` column."""
    return F.coalesce(
        *(F.when(F.col("delimiter") == sep, split_fn(text, sep)) for sep in DELIMITERS)
    )


def _parse_delimited_specs(texts: DataFrame) -> DataFrame:
    """Return ``headers`` and ``cells`` per record. An undecodable file yields one row with null cells."""
    first_line = F.regexp_extract("text", r"\A[^\r\n]*", 0)
    delimiter_counts = F.array(
        *(F.regexp_count(first_line, F.lit(re.escape(sep))) for sep in DELIMITERS)
    )
    detected_delimiter = F.element_at(
        F.lit(list(DELIMITERS)),
        F.array_position(delimiter_counts, F.array_max(delimiter_counts)).cast("int"),
    )
    with_lines = with_columns_evaluated_once(
        texts, delimiter=detected_delimiter
    ).withColumn("lines", _split_by_delimiter(records, F.col("text")))
    lines = with_columns_evaluated_once(
        with_lines, headers=_split_by_delimiter(fields, F.get("lines", 0))
    ).select(
        "upload_id",
        "path",
        "delimiter",
        "headers",
        F.posexplode_outer("lines").alias("place", "line"),
    )
    cells = _split_by_delimiter(fields, F.col("line"))
    return lines.filter("NOT place <=> 0").select(
        "upload_id", "path", "place", "headers", cells.alias("cells")
    )


def _parse_json_specs(texts: DataFrame) -> DataFrame:
    """Return ``headers`` and ``cells`` per entry. Anything but an array of objects yields a row with null cells."""
    entries = F.coalesce("entries", F.array(F.lit(None)))
    exploded = _parse_json_entries(texts, "parameters", "map<string,string>").select(
        "*", F.posexplode(entries)
    )
    return exploded.selectExpr(
        "upload_id",
        "path",
        "pos AS place",
        "map_keys(col) AS headers",
        "map_values(col) AS cells",
    )


def _extract_spec_fields(raw_records: DataFrame) -> DataFrame:
    """Extract each record's fields as trimmed strings. For duplicate headers, the last occurrence is used."""
    normalized = raw_records.withColumn(
        "headers",
        F.expr(f"reverse(transform(headers, name -> lower({trim_sql('name')})))"),
    )
    record_map_sql = """map_from_entries(transform(array_distinct(headers),
        name -> struct(name, get(cells, int(size(headers) - array_position(headers, name))))))"""

    def first_non_empty_sql(headers: tuple[str, ...]) -> str:
        return (
            "coalesce("
            + "".join(f"nullif(record['{header}'], ''), " for header in headers)
            + "'')"
        )

    aliases = SPEC_ALIASES | {name: (name,) for name in SPEC_PLAIN_FIELDS}
    values_sql = f"transform(array({', '.join(map(first_non_empty_sql, aliases.values()))}), cell -> {trim_sql('cell')})"
    extracted = with_columns_evaluated_once(
        with_columns_evaluated_once(normalized, record=F.expr(record_map_sql)),
        texts=F.expr(values_sql),
    )
    field_exprs = (f"texts[{index}] AS {name}" for index, name in enumerate(aliases))
    return extracted.selectExpr(
        "upload_id", "path", "place", "cells IS NULL AS malformed", *field_exprs
    )


def _parse_bound(name: str) -> Column:
    text = F.col(name)
    is_number = text.rlike(r"\A[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z")
    return F.when(
        is_number,
        F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint")),
    )


def parse_spec_files(uploads: DataFrame) -> DataFrame:
    """Parse JSON or delimited attribute sheets into records. An invalid record sets ``problem`` for its whole file."""
    text = F.ltrim(decode_utf8(F.col("content")), F.lit(BYTE_ORDER_MARK))
    texts = uploads.select("upload_id", "path", text.alias("text"))
    is_json = F.lower("path").endswith(".json")
    raw_records = _parse_json_specs(texts.filter(is_json)).unionByName(
        _parse_delimited_specs(texts.filter(~is_json))
    )

    sr_no = F.regexp_substr("sr_no", F.lit(r"\A[-+]?[0-9]+\z")).try_cast("bigint")
    problem = F.when(F.col("malformed"), "malformed file").when(
        sr_no.isNull(), "an id is not an integer"
    )
    for name in _BOUND_FIELDS:
        problem = problem.when(
            _parse_bound(name).isNull() & ~F.lower(name).isin(*UNBOUNDED_VALUES),
            "a bound is not a number",
        )
    default_ac = F.when(
        F.lower("granularity").contains("one to many"), "Composite"
    ).otherwise("Atomic")
    file_window = Window.partitionBy("upload_id")
    derived_columns = {
        "sr_no": sr_no,
        **{name: _parse_bound(name) for name in _BOUND_FIELDS},
        "ac": F.when(F.col("ac") == "", default_ac).otherwise(F.col("ac")),
        "required": F.lower("nullability").contains("not null"),
        "record_no": F.row_number().over(file_window.orderBy("place")),
        "problem": F.max(problem).over(file_window),
    }
    return (
        _extract_spec_fields(raw_records)
        .filter("malformed OR sr_no != ''")
        .withColumns(derived_columns)
        .drop("place", "malformed")
    )


def spec_records(parsed: DataFrame) -> DataFrame:
    """Filter the output of ``parse_spec_files`` to records from valid files."""
    return parsed.filter("problem IS NULL").drop("path", "problem")


def parse_sheet_files(uploads: DataFrame) -> DataFrame:
    """Return one row per wide CSV file, with its ``encoding``, ``header`` fields and unparsed data ``records``."""
    content = F.col("content")
    with_encoding = uploads.withColumn("encoding", detect_encoding(content))
    with_lines = with_columns_evaluated_once(
        with_encoding, lines=records(decode_bytes(content, F.col("encoding")), ",")
    )
    header_line = F.get("lines", 0)
    return with_lines.select(
        "upload_id",
        "encoding",
        F.when(header_line != "", fields(header_line, ","))
        .otherwise(F.array())
        .alias("header"),
        F.filter("lines", lambda line, index: (index > 0) & (line != "")).alias(
            "records"
        ),
    )


def validate_sheet_files(sheet_files: DataFrame) -> DataFrame:
    """Report each parsed sheet file's column and record counts, missing core columns and validation result."""
    missing_columns = F.array_except(F.lit(sorted(CORE_COLUMNS)), "header")
    summary = sheet_files.select(
        "upload_id",
        "encoding",
        F.size("header").alias("column_count"),
        F.size("records").cast("bigint").alias("record_count"),
        missing_columns.alias("missing_columns"),
    )
    return summary.withColumn(
        "passed", F.expr("size(missing_columns) = 0 AND record_count > 0")
    )


def parse_records_by_position(sheet_files: DataFrame, num_columns: int) -> DataFrame:
    """Parse each record by position into ``num_columns`` trimmed values, ignoring fields beyond the header."""
    exploded = sheet_files.select(
        "upload_id",
        F.least(F.size("header"), F.lit(num_columns)).alias("used"),
        "records",
    ).select(
        "upload_id", "used", F.posexplode_outer("records").alias("record_no", "record")
    )
    with_cells = exploded.filter("record IS NOT NULL").withColumn(
        "cells", F.slice(fields(F.col("record"), ","), 1, "used")
    )
    values_sql = f"concat(transform(cells, cell -> {trim_sql('cell')}), array_repeat('', {num_columns} - size(cells)))"
    return with_cells.selectExpr(
        "upload_id", "record_no", f"{values_sql} AS attribute_values"
    )


def map_headers_to_columns(sheet_files: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``named``: the sheet column that each header field matches by name or label, or null if unmatched."""
    header_to_column = typed_literal(catalog.column_of_header, "map<string, string>")
    return with_columns_evaluated_once(
        sheet_files,
        named=F.transform(
            "header", lambda field: header_to_column[F.lower(trim_whitespace(field))]
        ),
    )


def parse_records_by_header(mapped_files: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse the output of ``map_headers_to_columns`` into one wide sheet. Cells are untrimmed, or null if missing.

    ``row_no`` is a struct of ``upload_id`` and the 1-based ``record_no``. If two fields map to the same
    column, the first is used.
    """
    columns = [
        *catalog.columns,
        *(name for name in OPTIONAL_COLUMNS if name not in catalog.columns),
    ]
    positions = F.transform(
        typed_literal(columns, "array<string>"),
        lambda name: F.array_position("named", name).cast("int"),
    )
    exploded = with_columns_evaluated_once(mapped_files, places=positions).select(
        "upload_id", "places", F.posexplode("records")
    )
    with_fields = with_columns_evaluated_once(exploded, given=fields(F.col("col"), ","))
    reordered = with_columns_evaluated_once(
        with_fields, cells=F.expr("transform(places, place -> get(given, place - 1))")
    )
    cell_exprs = (
        f"cells[{index}] AS {sql_name(name)}" for index, name in enumerate(columns)
    )
    return reordered.selectExpr(
        "struct(upload_id, pos + 1L AS record_no) AS row_no", *cell_exprs
    )


def summarize_header_issues(mapped_files: DataFrame) -> DataFrame:
    """Report the record count, unmapped headers and missing core columns per file from ``map_headers_to_columns``."""
    summary = mapped_files.select(
        "upload_id",
        F.size("records").cast("bigint").alias("record_count"),
        F.filter("header", lambda _, index: F.col("named")[index].isNull()).alias(
            "unmapped_headers"
        ),
        F.array_except(F.lit(list(CORE_COLUMNS)), "named").alias("missing_columns"),
    )
    return summary.withColumn(
        "usable", F.expr("record_count > 0 AND size(missing_columns) = 0")
    )
