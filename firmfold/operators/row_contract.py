"""The row contract: every delivery must contain exactly one valid row per attribute.

A row is *valid* if its id is numeric, its kind is Atomic or Composite, and its parameter, value and source
are not blank. The first valid row per delivery and attribute is *accepted*. Every other row with a numeric
id is an issue, and so is an attribute without an accepted row or with a missing required value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog, with_sr_no
from firmfold.functions.text import is_blank, is_missing, null_to_empty, trim_whitespace
from firmfold.model import SLOT_KEYS
from firmfold.operators.grouping import with_columns_evaluated_once, skew_safe_join
from firmfold.operators.specs import has_valid_kind

BAD_ID = "ID must be numeric"
BAD_KIND = "A/C must be Atomic or Composite"
EMPTY_FIELD = "field cannot be empty"
UNKNOWN_ID = "unknown ID"
DUPLICATE = "duplicate row for ID"
MISSING_ROW = "missing row"
REQUIRED_MISSING = "required value missing"


def first_cell_fault() -> Column:
    """Return the first validation error in a row's kind, parameter, value and source, or null if there is none."""
    has_blank_field = is_blank("parameter") | is_blank("value") | is_blank("source")
    return F.when(~has_valid_kind(), BAD_KIND).when(has_blank_field, EMPTY_FIELD)


def is_required_value_missing() -> Column:
    """Return whether a row lacks a required value. Expects the attribute's ``required`` column to be joined."""
    return F.col("required") & is_missing(trim_whitespace("value"))


def single_row_issue_count(fault: Column, required_missing: Column) -> Column:
    """Count the issues of an attribute with only this row. An invalid row also counts as a missing row."""
    return F.when(fault.isNotNull(), 2).when(required_missing, 1).otherwise(0)


def format_issue_message(sr_no: Column, row_pos: Column, issue: Column) -> Column:
    """Format an issue as a human-readable message. Cell-level errors include the row number."""
    row_label = F.when(
        issue.isin(BAD_KIND, EMPTY_FIELD, UNKNOWN_ID), F.concat(F.lit("row#"), row_pos)
    )
    return F.concat_ws(": ", F.concat(F.lit("ID "), sr_no), row_label, issue)


def check_rows(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Run row-level checks, adding ``fault``, ``gap`` (required value missing) and the attribute's ``position``."""
    joined = catalog.join(with_sr_no(rows), "position", "required", how="left")
    fault = F.coalesce(
        F.when(F.isnull("sr_no"), BAD_ID),
        first_cell_fault(),
        F.when(F.isnull("position"), UNKNOWN_ID),
    )
    return joined.withColumns(
        {"fault": fault, "gap": F.coalesce(is_required_value_missing(), F.lit(False))}
    )


def evaluate_accepted_rows(rows: DataFrame, check_expr: Column) -> DataFrame:
    """Evaluate ``check_expr`` as ``finding`` for each accepted row.

    Expects rows of known attributes. The check runs before the shuffle, so cell contents need not be shuffled.
    """
    return (
        rows.filter(first_cell_fault().isNull())
        .select(*SLOT_KEYS, "row_id", check_expr.alias("finding"))
        .groupBy(*SLOT_KEYS)
        .agg(
            F.min("row_id").alias("row_id"),
            F.min_by("finding", "row_id").alias("finding"),
        )
    )


def with_rejection_reason(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Add a rejection ``reason`` to every row. Accepted rows get a null reason and are normalized."""
    checked = check_rows(rows, catalog)
    valid_row_id = F.when(F.isnull("fault"), F.col("row_id"))
    duplicate_slots = (
        checked.select(*SLOT_KEYS, valid_row_id.alias("sound_id"))
        .groupBy(*SLOT_KEYS)
        .agg(
            F.min("sound_id").alias("accepted_id"),
            F.count("sound_id").alias("sound_rows"),
        )
        .filter("sound_rows > 1")
        .drop("sound_rows")
    )
    reason = F.coalesce(
        "fault", F.when(F.col("row_id") > F.col("accepted_id"), DUPLICATE)
    )
    normalized_cols = {
        "category": null_to_empty("category"),
        "ac": F.when(F.lower(trim_whitespace("ac")) == "atomic", "Atomic").otherwise(
            "Composite"
        ),
        **{name: trim_whitespace(name) for name in ("parameter", "value", "source")},
    }
    output_cols = [
        F.when(F.isnull("reason"), normalized).otherwise(F.col(name)).alias(name)
        for name, normalized in normalized_cols.items()
    ]
    validated = with_columns_evaluated_once(
        skew_safe_join(
            checked.drop("position", "required", "gap"), duplicate_slots, SLOT_KEYS
        ),
        reason=reason,
    )
    return validated.select("row_id", *SLOT_KEYS, "id", *output_cols, "reason")


def nested_issue_messages(rows: Column, catalog: Catalog) -> Column:
    """Return the issue messages for an array of at most one row per attribute, each with ``fault`` and ``gap``."""

    def build_entry(sr_no: Column, seq: int, row_pos: Column, issue: Column) -> Column:
        message = format_issue_message(sr_no, row_pos, issue)
        return F.struct(
            sr_no.alias("sr_no"), F.lit(seq).alias("seq"), message.alias("message")
        )

    def build_row_entry(row: Column, index: Column) -> Column:
        issue = F.coalesce(row["fault"], F.lit(REQUIRED_MISSING))
        return F.when(
            row["fault"].isNotNull() | row["gap"],
            build_entry(row["sr_no"], 1, index + 1, issue),
        )

    missing_sr_nos = F.array_except(
        catalog.all_sr_nos(), F.filter(rows, lambda row: row["fault"].isNull())["sr_no"]
    )
    missing_entries = F.transform(
        missing_sr_nos,
        lambda sr_no: build_entry(sr_no, 2, F.lit(None), F.lit(MISSING_ROW)),
    )
    return F.sort_array(
        F.concat(F.array_compact(F.transform(rows, build_row_entry)), missing_entries)
    )["message"]
