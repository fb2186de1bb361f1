"""Validate raw replies against the requested format. The parser tolerates all of these violations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.delimited import fields
from firmfold.functions.text import WHITE_SPACE, parse_id, null_to_empty
from firmfold.model import CELL_COLUMNS
from firmfold.operators.grouping import with_columns_evaluated_once
from firmfold.sources.replies import extract_table_lines

_NON_TABLE_LINE_PATTERN = r"(?Udm)^[^\S\n]*+[^\s|]"
_FENCE_OR_LINK_PATTERN = r"```|\[[^\[\]]*+\]\([^()]*+\)"


def _split_cells(line: Column) -> Column:
    return fields(F.rtrim(F.rtrim(line, F.lit(WHITE_SPACE)), F.lit("|")), "|")


def check_reply_format(replies: DataFrame, catalog: Catalog) -> DataFrame:
    """Replace each reply's ``body`` with its ``row_count``, format checks, and a ``conforms`` flag set if all pass.

    The checks are ``stray_lines`` (text outside the table), ``absent_columns``, ``ragged_rows`` (more or
    fewer cells than the header), ``blank_values``, ``markup_values`` (containing a code fence or a link) and
    ``ids_complete`` (exactly one row per attribute). Replies are validated without a shuffle.
    """
    passthrough_columns = [name for name in replies.columns if name != "body"]
    non_table_line_count = F.regexp_count(
        null_to_empty("body"), F.lit(_NON_TABLE_LINE_PATTERN)
    ).cast("bigint")
    tables_df = extract_table_lines(
        replies.withColumns(
            {"stray_lines": non_table_line_count, "body": null_to_empty("body")}
        )
    )
    parsed_df = with_columns_evaluated_once(
        tables_df,
        rows=F.transform("data", _split_cells),
        width=F.array_size(_split_cells(F.get("lines", 0))),
    )

    def count_rows_where(predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("rows", predicate)).cast("bigint")

    missing_columns = (
        F.when((F.size("lines") < 2) | (F.col(name) < 0), name) for name in CELL_COLUMNS
    )
    sorted_ids = F.sort_array(
        F.transform("rows", lambda cells: parse_id(F.get(cells, "id")))
    )
    checks = {
        "absent_columns": F.array_compact(F.array(*missing_columns)),
        "ragged_rows": count_rows_where(lambda cells: F.size(cells) != F.col("width")),
        "blank_values": count_rows_where(
            lambda cells: ~null_to_empty(F.get(cells, "value")).rlike(r"(?U)\S")
        ),
        "markup_values": count_rows_where(
            lambda cells: F.get(cells, "value").rlike(_FENCE_OR_LINK_PATTERN)
        ),
        "ids_complete": sorted_ids == catalog.all_sr_nos(),
    }
    no_violations_sql = "size(absent_columns) + stray_lines + ragged_rows + blank_values + markup_values = 0"
    return with_columns_evaluated_once(parsed_df, **checks).selectExpr(
        *passthrough_columns,
        "bigint(size(rows)) AS row_count",
        "stray_lines",
        *checks,
        f"ids_complete AND {no_violations_sql} AS conforms",
    )
