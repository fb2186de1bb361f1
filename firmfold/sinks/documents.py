"""Render rows as documents for human readers and language models.

Each document is a single value, so all of its rows are aggregated in one task. Groups are scoped to a
single run, so their size does not grow with a company's history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.functions.providers import provider_rank
from firmfold.functions.text import null_to_empty, trim_whitespace
from firmfold.model import (
    CELL_COLUMNS,
    CONTENT_COLUMNS,
    DELIVERY_KEYS,
    HEADERS,
    PROVIDERS,
)
from firmfold.operators.grouping import collect_sorted


def file_rows(rows_col: str) -> Column:
    """Convert an array of row structs to the file schema, naming the six fields after the file headers."""
    ids = F.col(f"{rows_col}.sr_no").cast("array<string>").alias(HEADERS["id"])
    return F.arrays_zip(
        ids,
        *(F.col(f"{rows_col}.{name}").alias(HEADERS[name]) for name in CONTENT_COLUMNS),
    )


def build_validation_struct(phase: str, issues: Column | str) -> Column:
    """Build a document's validation struct: the phase, issue count and list of issues."""
    issues_col = F.col(issues) if isinstance(issues, str) else issues
    return F.struct(
        F.lit(phase).alias("phase"),
        F.size(issues_col).alias("issue_count"),
        issues_col.alias("issues"),
    )


def build_markdown_tables(df: DataFrame) -> DataFrame:
    """Render each delivery as a Markdown table with one line per row."""
    header = "".join(
        f"| {' | '.join(cells)} |\n"
        for cells in (HEADERS.values(), ["---"] * len(HEADERS))
    )
    joined_cells = F.concat_ws(
        " | ", *(null_to_empty(trim_whitespace(name)) for name in CELL_COLUMNS)
    )
    line = F.concat(
        F.lit("| "), F.replace(joined_cells, F.lit("\n"), F.lit(" ")), F.lit(" |")
    )
    grouped_df = collect_sorted(
        df, DELIVERY_KEYS, F.struct("row_id", line.alias("line")), "entries"
    )
    markdown = F.concat(F.lit(header), F.array_join("entries.line", "\n"))
    return grouped_df.select(
        *DELIVERY_KEYS,
        F.size("entries").cast("bigint").alias("row_count"),
        markdown.alias("markdown"),
    )


def build_review_requests(
    df: DataFrame, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Build one JSON review request per run and company, listing all candidates in provider order."""
    element = F.struct(
        *(null_to_empty(name).alias(header) for name, header in HEADERS.items())
    )
    entry = F.struct(
        provider_rank(providers).alias("rank"), "row_id", element.alias("element")
    )
    grouped_df = collect_sorted(df, ["run_id", "company_name"], entry, "entries")
    return grouped_df.selectExpr(
        "run_id",
        "company_name",
        "CAST(size(entries) AS BIGINT) AS row_count",
        "element_at(entries, 1).row_id AS first_row_id",
        "element_at(entries, -1).row_id AS last_row_id",
        "to_json(named_struct('rows', entries.element)) AS request",
    )
