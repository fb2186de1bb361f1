"""Parse raw responses into rows: markdown tables from providers and JSON selections from reviews.

Parsing does not require a shuffle. Deduplicate replayed responses beforehand.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.delimited import fields
from firmfold.functions.json_text import (
    extract_json_container,
    extract_json_fields,
    parse_json_objects,
    parse_document,
    string_struct_type,
)
from firmfold.functions.text import (
    parse_id,
    null_to_empty,
    trim_whitespace,
    strip_code_fence,
)
from firmfold.model import CELL_COLUMNS, CONTENT_COLUMNS, HEADERS
from firmfold.operators.grouping import with_columns_evaluated_once

# Matches a line starting with '|' and captures it without the leading pipes. Trailing pipes only add empty cells.
_TABLE_LINE_PATTERN = r"(?Udm)^[^\S\n]*+\|++(.*+)"


def _is_data_line(line: Column) -> Column:
    """Return false for a separator row such as '| :-- | --- |'. The cheap first check short-circuits for most lines."""
    has_text = F.exists(
        fields(line, "|"), lambda cell: ~cell.rlike(r"(?U)\A\s*+[-:]*+\s*+\z")
    )
    return line.rlike(r'(?U)[^\s|:"-]') | has_text


def extract_table_lines(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with its table's ``lines``, the ``data`` lines, and each cell column's index (-1 if absent)."""
    tables = with_columns_evaluated_once(
        responses, lines=F.regexp_extract_all("body", F.lit(_TABLE_LINE_PATTERN), 1)
    )
    raw_header = fields(F.lower(F.get("lines", 0)), "|")
    header = F.transform(
        raw_header,
        lambda cell: F.replace(trim_whitespace(cell), F.lit("  "), F.lit(" ")),
    )
    cell_indexes = [
        (F.array_position("header", HEADERS[name].lower()) - 1).cast("int").alias(name)
        for name in CELL_COLUMNS
    ]
    indexed = tables.withColumn("header", header).select(
        *responses.drop("body").columns, *cell_indexes, "lines"
    )
    return indexed.withColumn(
        "data", F.filter("lines", lambda line, index: (index > 0) & _is_data_line(line))
    )


def parse_markdown_rows(responses: DataFrame) -> DataFrame:
    """Return one row per data line of the table in ``body``, with the other columns, ``row_pos`` and the six cells.

    Cells are matched by header name, so columns may appear in any order. A missing column yields ''.
    """
    passthrough_columns = [name for name in responses.columns if name != "body"]
    lines = (
        extract_table_lines(responses)
        .select(
            *passthrough_columns,
            *CELL_COLUMNS,
            F.posexplode_outer("data").alias("index", "line"),
        )
        .filter("line IS NOT NULL")
        .withColumn("cells", fields(F.col("line"), "|"))
    )
    # Most cells are padded with plain spaces. Removing those first lets ``trim_whitespace`` use its fast path.
    cell_exprs = [f"trim(get(cells, {name})) AS {name}" for name in CELL_COLUMNS]
    rows = lines.selectExpr(*passthrough_columns, "index + 1 AS row_pos", *cell_exprs)
    return rows.withColumns(
        {name: null_to_empty(trim_whitespace(name)) for name in CELL_COLUMNS}
    )


def parse_reviews(reviews: DataFrame, catalog: Catalog) -> DataFrame:
    """Replace ``body`` with ``picks``: the elements that have a known ID, or null if the review cannot be parsed."""
    parsed = with_columns_evaluated_once(
        reviews, document=parse_document(strip_code_fence("body", "json"))
    )
    parsed = with_columns_evaluated_once(
        parsed, member=extract_json_fields(F.col("document"), ["rows"])["rows"]
    )
    parsed = with_columns_evaluated_once(
        parsed,
        listed=extract_json_container(F.col("document"), "rows", F.col("member")),
    )
    elements = parse_json_objects(F.col("listed"), string_struct_type(HEADERS.values()))

    def to_pick_struct(element: Column, index: Column) -> Column:
        cells = (element[HEADERS[name]].alias(name) for name in CONTENT_COLUMNS)
        return F.struct(
            (index + 1).alias("row_pos"), parse_id(element["ID"]).alias("sr_no"), *cells
        )

    known_picks = F.expr(f"filter(elements, pick -> {catalog.knows_sql('pick.sr_no')})")
    with_picks = with_columns_evaluated_once(
        parsed.withColumn("elements", F.transform(elements, to_pick_struct)),
        picks=known_picks,
    )
    return with_picks.drop("body", "document", "member", "listed", "elements")


def picked_rows(parsed_reviews: DataFrame) -> DataFrame:
    """Explode the ``picks`` array from ``parse_reviews`` into one row per element."""
    return parsed_reviews.select("*", F.inline("picks")).drop("picks")
