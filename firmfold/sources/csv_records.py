"""Split CSV files into records in parallel, even when quoted fields contain line breaks.

Spark reads a multiline CSV file in one task, because a task that starts mid-file can't know whether it is inside
quotes. However, each line either preserves, toggles or resets the quote state, and so does any sequence of lines.
The files are therefore read as plain text in blocks. Each block is reduced to its end state for both possible
start states, and a prefix scan over a file's blocks then gives each block's actual start state.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from firmfold.functions.delimited import has_unclosed_quote, records
from firmfold.operators.grouping import collect_sorted
from firmfold.runtime import stage_as_parquet

_BLOCK_KEY = ["file", "block"]


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its order in the block (``place``) and whether it ends inside quotes, per start state."""
    line = F.col("value")
    has_quote = F.col("value").contains('"')
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        line.alias("line"),
        (F.ltrim(line, F.lit("\r")) != "").alias("filled"),
        (has_quote & has_unclosed_quote(line, ",")).alias("from_outside"),
        (~has_quote | has_unclosed_quote(F.concat(F.lit('"'), line), ",")).alias(
            "from_inside"
        ),
    )


def _scan_quote_state(transitions: DataFrame, order: WindowSpec) -> DataFrame:
    """Replace the per-row ``from_outside`` and ``from_inside`` with their cumulative values over the window.

    The cumulative state is the one set by the last reset (or the start state), flipped once per toggle since then.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    parity = F.col("swapped")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != parity), ignorenulls=True
    ).over(order)
    with_parity = transitions.withColumn(
        "swapped", F.count_if(from_outside & ~from_inside).over(order) % 2 == 1
    )
    end_states = {
        "from_outside": "coalesce(settled, false) != swapped",
        "from_inside": "coalesce(settled, true) != swapped",
    }
    return with_parity.withColumn("settled", last_reset).withColumns(
        {name: F.expr(expr) for name, expr in end_states.items()}
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy("file").orderBy("block")


def _block_window() -> WindowSpec:
    return Window.partitionBy(*_BLOCK_KEY).orderBy("place")


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute whether each block starts inside quotes (``starts_inside``) and follows the header (``after_header``).

    Most lines preserve the quote state, so they are aggregated into one row per block before the shuffle.
    """
    position = (
        F.when(F.col("from_outside") | ~F.col("from_inside"), F.col("place"))
        .otherwise(-1)
        .alias("place")
    )
    transitions = lines.groupBy(
        *_BLOCK_KEY, position, "from_outside", "from_inside"
    ).agg(F.bool_or("filled").alias("filled"))
    blocks = (
        _scan_quote_state(transitions, _block_window())
        .groupBy(*_BLOCK_KEY)
        .agg(
            *(
                F.max_by(name, "place").alias(name)
                for name in ("from_outside", "from_inside")
            ),
            F.bool_or("filled").alias("filled"),
        )
    )
    return _scan_quote_state(blocks, _file_window()).select(
        *_BLOCK_KEY,
        F.lag("from_outside", 1, False).over(_file_window()).alias("starts_inside"),
        (F.count_if("filled").over(_file_window()) > F.col("filled").cast("int")).alias(
            "after_header"
        ),
    )


def _assign_lines_to_records(lines: DataFrame) -> DataFrame:
    """Tag each line with its ``record`` key and whether it is a complete record (``whole``).

    The key is null if the record began in an earlier block.
    """
    scanned = _scan_quote_state(
        lines.join(_compute_block_start_states(lines).hint("merge"), _BLOCK_KEY),
        _block_window(),
    )
    with_end_state = scanned.withColumn(
        "ends_inside", F.expr("IF(starts_inside, from_inside, from_outside)")
    )
    with_start_state = with_end_state.withColumn(
        "goes_on",
        F.coalesce(F.lag("ends_inside").over(_block_window()), "starts_inside"),
    )
    numbered = with_start_state.withColumn(
        "number", F.count_if(F.expr("filled AND NOT goes_on")).over(_block_window())
    )
    return numbered.filter("filled OR goes_on").selectExpr(
        *_BLOCK_KEY,
        "place",
        "line",
        "IF(number > 0, struct(block, number, number = 1 AND NOT after_header AS is_first), NULL) AS record",
        "NOT (goes_on OR ends_inside) AS whole",
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record, forward-filling record keys across block boundaries."""
    preceding_blocks = _file_window().rowsBetween(Window.unboundedPreceding, -1)
    last_records = lines.groupBy(*_BLOCK_KEY).agg(F.max("record").alias("last"))
    carryover = last_records.select(
        *_BLOCK_KEY, F.max("last").over(preceding_blocks).alias("carried")
    )
    keyed_lines = lines.join(carryover, _BLOCK_KEY).withColumn(
        "record", F.coalesce("record", "carried")
    )
    grouped = collect_sorted(
        keyed_lines, ["file", "record"], F.struct("block", "place", "line"), "lines"
    )
    return grouped.select(
        "file", "record", F.array_join("lines.line", "\n").alias("line")
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's raw ``text`` with its ``line_no`` sort key and an ``is_header`` flag.

    ``line_no`` orders records by file and then by position in the file. Shorter paths sort first, so that
    part 99999 precedes part 100000. Empty lines are skipped, and a quote is special only at the start of a
    field. Lines are shuffled once and staged in the shared folder; each record must fit in one row.
    """
    lines = stage_as_parquet(_assign_lines_to_records(_read_lines(spark, path)))
    records_df = (
        lines.filter("whole")
        .select("file", "record", "line")
        .union(_merge_multiline_records(lines.filter("NOT whole")))
    )
    # An unquoted carriage return also terminates a record.
    split_records = F.when(
        F.col("line").contains("\r"), F.array_remove(records(F.col("line"), ","), "")
    )
    return records_df.select(
        "*",
        F.posexplode(split_records.otherwise(F.array("line"))).alias("part", "text"),
    ).selectExpr(
        "text",
        "struct(octet_length(file) AS length, file, record.block, record.number, part) AS line_no",
        "record.is_first AND part = 0 AS is_header",
    )
