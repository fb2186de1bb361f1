"""Validate whole deliveries against the row contract.

Issues are reported at three levels of granularity, because coarser levels need far less shuffling:
``row_issues``, ``count_attribute_issues`` and ``count_delivery_issues``.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmfold.catalog import Catalog, with_sr_no
from firmfold.functions.text import null_to_empty
from firmfold.model import DELIVERY_KEYS, SLOT_KEYS
from firmfold.operators.grouping import id_block, with_group_row_number
from firmfold.operators.row_contract import (
    DUPLICATE,
    MISSING_ROW,
    REQUIRED_MISSING,
    check_rows,
    format_issue_message,
    single_row_issue_count,
)
from firmfold.runtime import checkpoint

MAX_SUMMARY_MESSAGES = 20

_BLOCK_KEYS = [*DELIVERY_KEYS, "block"]
_END_ROW_POSITION = 2**62

# Positions are dense 32-bit integers, so this bounds both the rows per block and the number of blocks.
_POSITION_BLOCK_BITS = 16


def issue_order() -> Column:
    """Return the sort key for an attribute's issues: row-level issues by position, then the attribute-level issue."""
    return F.coalesce("row_pos", F.lit(_END_ROW_POSITION))


def _attribute_bitmasks(catalog: Catalog, condition: str = "true") -> dict[str, Column]:
    """Encode a row's attribute as one bit across 64-bit words, which ``bit_or`` aggregates into a bitset."""
    return {
        f"word{word}": F.expr(
            f"IF({condition} AND position DIV 64 = {word}, shiftleft(1L, position % 64), 0L)"
        )
        for word in range((len(catalog) + 63) // 64)
    }


def _missing_attribute_ids(bitset_col: str, catalog: Catalog) -> Column:
    """Return the ids of attributes whose bit is unset in the word array ``bitset_col``. Full words are skipped."""
    parts = []
    for word, start in enumerate(range(0, len(catalog), 64)):
        sr_nos = catalog.sr_nos[start : start + 64]
        unset_ids = f"filter(array({', '.join(f'{n}L' for n in sr_nos)}), (n, at) -> getbit({bitset_col}[{word}], at) = 0)"
        parts.append(
            f"IF(bit_count({bitset_col}[{word}]) = {len(sr_nos)}, array(), {unset_ids})"
        )
    return F.expr(f"concat({', '.join(parts)})")


def _compute_block_prefix_state(
    checked: DataFrame, bitmasks: dict[str, Column]
) -> DataFrame:
    """Compute the row count and accepted attributes before each block, and all accepted attributes of its delivery."""
    delivery_window = Window.partitionBy(*DELIVERY_KEYS)
    preceding_blocks = delivery_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    words = (F.bit_or(mask).alias(word) for word, mask in bitmasks.items())
    return (
        checked.groupBy(*_BLOCK_KEYS)
        .agg(F.count("*").alias("size"), *words)
        .select(
            *_BLOCK_KEYS,
            F.coalesce(F.sum("size").over(preceding_blocks), F.lit(0)).alias(
                "rows_before"
            ),
            F.array(
                *(F.bit_or(word).over(preceding_blocks) for word in bitmasks)
            ).alias("settled_before"),
            F.array(*(F.bit_or(word).over(delivery_window) for word in bitmasks)).alias(
                "settled_ever"
            ),
        )
    )


def _with_block_positions(checked: DataFrame, bitmasks: dict[str, Column]) -> DataFrame:
    """Add each row's position within its block and a bitset of the attributes accepted earlier in that block."""
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("row_id")
    preceding_rows = block_window.rowsBetween(Window.unboundedPreceding, -1)
    accepted_bitset = F.array(
        *(F.bit_or(mask).over(preceding_rows) for mask in bitmasks.values())
    )
    return checked.repartition(*_BLOCK_KEYS).withColumns(
        {"place": F.row_number().over(block_window), "settled_here": accepted_bitset}
    )


def row_issues(
    rows: DataFrame, catalog: Catalog, list_deliveries: bool = False
) -> DataFrame:
    """Return one row per issue, with its delivery keys, ``block``, ``sr_no``, ``row_pos`` and ``issue``.

    A row's result depends on how many rows precede it and which attributes already have an accepted
    row. Both are running aggregates, computed within a block of row ids and combined with a summary
    of the preceding blocks, so that no single task sorts an entire oversized delivery.
    With ``list_deliveries``, every delivery also gets one row with a null ``sr_no``.
    """
    bitmasks = _attribute_bitmasks(catalog, "fault IS NULL")
    checked = check_rows(rows, catalog).select(
        *DELIVERY_KEYS,
        id_block("row_id").alias("block"),
        "row_id",
        "sr_no",
        "position",
        "fault",
        "gap",
    )
    positioned = _with_block_positions(checked, bitmasks).join(
        _compute_block_prefix_state(checked, bitmasks).hint("merge"), _BLOCK_KEYS
    )

    row_pos = (F.col("rows_before") + F.col("place")).cast("int")
    already_accepted = F.expr(
        "getbit(coalesce(settled_before[shiftright(position, 6)], 0L)"
        " | coalesce(settled_here[shiftright(position, 6)], 0L), position % 64) = 1"
    )

    def build_issue(sr_no: Column, position: Column, message: Column) -> Column:
        return F.struct(
            sr_no.alias("sr_no"), position.alias("row_pos"), message.alias("issue")
        )

    row_sr_no = F.col("sr_no")
    null_pos = F.lit(None).cast("int")
    row_issues = (
        F.when(F.isnull("sr_no"), F.array())
        .when(
            F.isnotnull("fault") | already_accepted,
            F.array(
                build_issue(row_sr_no, row_pos, F.coalesce("fault", F.lit(DUPLICATE)))
            ),
        )
        .when(
            F.col("gap"),
            F.array(build_issue(row_sr_no, null_pos, F.lit(REQUIRED_MISSING))),
        )
        .otherwise(F.array())
    )
    missing_issues = F.transform(
        _missing_attribute_ids("settled_ever", catalog),
        lambda n: build_issue(n, null_pos, F.lit(MISSING_ROW)),
    )
    if list_deliveries:
        missing_issues = F.concat(missing_issues, F.array(F.lit(None)))
    delivery_issues = F.when(row_pos == 1, missing_issues).otherwise(F.array())
    reportable_rows = positioned.filter(
        F.isnotnull("fault") | F.col("gap") | (row_pos == 1) | already_accepted
    )
    return reportable_rows.select(
        *_BLOCK_KEYS, F.inline(F.concat(row_issues, delivery_issues))
    )


def find_sequenced_issues(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``row_issues`` with ``seq``, which numbers a delivery's issues per sr_no in ``issue_order``."""
    issues = checkpoint(row_issues(rows, catalog).drop("block"))
    numbered = with_group_row_number(
        issues, SLOT_KEYS, issue_order(), "seq", _POSITION_BLOCK_BITS
    )
    return numbered.select(*SLOT_KEYS, F.col("seq").cast("int"), "row_pos", "issue")


def summarize_issues(
    rows: DataFrame, catalog: Catalog, shown: int = MAX_SUMMARY_MESSAGES
) -> DataFrame:
    """Return the issue count, failing ids and first ``shown`` messages for each failing delivery."""
    rank = F.row_number().over(
        Window.partitionBy(*_BLOCK_KEYS).orderBy("sr_no", issue_order())
    )
    message = format_issue_message(F.col("sr_no"), F.col("row_pos"), F.col("issue"))
    entry = F.when(
        rank <= shown,
        F.struct("sr_no", issue_order().alias("place"), message.alias("message")),
    )
    return (
        row_issues(rows, catalog)
        .withColumn("entry", entry)
        .groupBy(*DELIVERY_KEYS)
        .agg(
            F.count("*").alias("issue_count"),
            F.sort_array(F.collect_set("sr_no")).alias("failing_ids"),
            F.slice(F.sort_array(F.collect_list("entry")), 1, shown)["message"].alias(
                "messages"
            ),
        )
    )


def summarize_deliveries(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each delivery's row count (``size``) and ``absent`` attributes. Only the id cell of each row is read."""
    bitmasks = _attribute_bitmasks(catalog)
    joined = catalog.join(with_sr_no(rows), "position", how="left")
    bitset = F.array(*map(F.bit_or, bitmasks.values()))
    deliveries = joined.groupBy(*DELIVERY_KEYS).agg(
        F.count("*").alias("size"), bitset.alias("seen")
    )
    return deliveries.select(
        *DELIVERY_KEYS, "size", _missing_attribute_ids("seen", catalog).alias("absent")
    )


def count_attribute_issues(
    rows: DataFrame, catalog: Catalog, keys: Sequence[str] = SLOT_KEYS
) -> DataFrame:
    """Count issues per delivery and sr_no, where there are any. For attributes without rows, see ``summarize_deliveries``.

    ``issues`` is the count. ``issues_if_kept`` is the count that would remain if the attribute kept only
    its last row and unknown ids were dropped, as in a refill. ``last_row_id`` identifies that row when
    there are several. ``keys`` may include extra columns that are functionally dependent on the slot keys.
    """
    valid_row_id = F.when(F.isnull("fault"), F.col("row_id"))
    slot_stats = (
        check_rows(rows, catalog)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("size"),
            F.when(F.count("*") > 1, F.max("row_id")).alias("last_row_id"),
            F.min_by("gap", valid_row_id).alias("accepted_gap"),
            F.max_by(
                single_row_issue_count(F.col("fault"), F.col("gap")), "row_id"
            ).alias("of_last_row"),
        )
    )
    is_known = catalog.knows()
    row_count = F.col("size")
    issue_count = (
        F.when(F.isnull("sr_no"), 0)
        .when(~is_known, row_count)
        .when(F.isnull("accepted_gap"), row_count + 1)
        .otherwise(row_count - 1 + F.col("accepted_gap").cast("int"))
    )
    remaining_count = F.when(is_known, F.col("of_last_row")).otherwise(0)
    counts = slot_stats.select(
        *SLOT_KEYS,
        issue_count.alias("issues"),
        remaining_count.alias("issues_if_kept"),
        "last_row_id",
    )
    return counts.filter("issues > 0")


def count_delivery_issues(
    rows: DataFrame, catalog: Catalog, keys: Sequence[str] = DELIVERY_KEYS
) -> DataFrame:
    """Return the ``row_count`` and ``issue_count`` of each delivery, identified by ``keys``.

    Each accepted row subtracts two issues: it is not a surplus row, and its attribute is not missing.
    Which of several rows was accepted matters only for required attributes, so all others are
    aggregated into a bitset before the shuffle.
    """
    accepted_counts = [
        F.bit_count(F.bit_or(mask))
        for mask in _attribute_bitmasks(catalog, "fault IS NULL").values()
    ]
    required_missing = F.min_by(
        F.col("gap").cast("int"), F.when(F.isnull("fault"), F.col("row_id"))
    )
    return (
        check_rows(rows, catalog)
        .groupBy(*keys, F.when(F.col("required"), F.col("sr_no")))
        .agg(
            F.count("*").alias("size"),
            (
                F.count("sr_no")
                - 2 * reduce(add, accepted_counts)
                + F.coalesce(required_missing, F.lit(0))
            ).alias("balance"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("size").alias("row_count"),
            (F.sum("balance") + len(catalog)).alias("issue_count"),
        )
    )


def compute_issue_totals(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Roll up row and issue counts, with a ``passed`` flag, per delivery, per company within a run, and per run."""
    grouping_sets = [DELIVERY_KEYS, DELIVERY_KEYS[:2], DELIVERY_KEYS[:1]]
    level = F.when(F.grouping("company_name") == 1, "run").when(
        F.grouping("provider") == 1, "company"
    )
    totals = (
        count_delivery_issues(rows, catalog)
        .groupingSets(grouping_sets, *DELIVERY_KEYS)
        .agg(
            level.otherwise("delivery").alias("level"),
            F.sum("row_count").alias("row_count"),
            F.sum("issue_count").alias("issue_count"),
        )
    )
    return totals.select(
        "level",
        "run_id",
        null_to_empty("company_name").alias("company_name"),
        null_to_empty("provider").alias("provider"),
        "row_count",
        "issue_count",
        (F.col("issue_count") == 0).alias("passed"),
    )
