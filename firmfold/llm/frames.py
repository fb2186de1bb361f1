"""DataFrame helpers shared by the operators. They handle skewed keys, null keys and arbitrary extra columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.llm.text import null_to_empty
from firmfold.operators.grouping import skew_safe_join
from firmfold.runtime import checkpoint

MAX_BROADCAST_BYTES = 16 << 20
_ROW_OVERHEAD_BYTES = 32

# Composite key that identifies a document even if ids are null or not unique. Rows matching on both are duplicates.
IDENTITY_COLUMNS = ("doc_id", "text_hash")


def identity_exprs() -> dict[str, Column]:
    """Return the expressions that compute a document's ``IDENTITY_COLUMNS``."""
    return {
        "doc_id": F.col("doc_id").cast("bigint"),
        "text_hash": F.xxhash64(null_to_empty("text")),
    }


def dedup_priority() -> Column:
    """Return a sort key that orders rows by ``IDENTITY_COLUMNS`` ascending, with null ids last."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), *IDENTITY_COLUMNS)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def nest_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``working_columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items())
    )


def unnest_columns(df: DataFrame, *added_columns: str) -> DataFrame:
    """Reverse ``nest_columns``, keeping ``added_columns``, which replace any input columns of the same name."""
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in input_columns),
        *added_columns
    )


def with_struct_fields(df: DataFrame, computed: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    expanded_df = nest_columns(df, computed=computed).select("row", "computed.*")
    return unnest_columns(expanded_df, *expanded_df.columns[1:])


class LookupTable:
    """A table with one row per key, checkpointed to the shared directory for use in joins.

    The table is broadcast if its measured size is small enough, which avoids shuffling document text. Otherwise
    both sides are shuffled and skewed keys are split. Joins are null-safe: null key columns match each other.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.rows = checkpoint(table)
        row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
        self.size_bytes = self.rows.agg(F.sum(row_bytes)).first()[0] or 0

    def join_to(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` (the left side) to this table on its keys."""
        join_key = F.struct(*self.keys)
        left_df = rows.withColumn("_key", join_key)
        right_df = self.rows.withColumn("_key", join_key).drop(*self.keys)
        if self.size_bytes <= MAX_BROADCAST_BYTES:
            return left_df.join(F.broadcast(right_df), "_key", how).drop("_key")
        return skew_safe_join(left_df, right_df, ["_key"], how).drop("_key")


def filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``, deduplicated on ``IDENTITY_COLUMNS``.

    ``decisions_df`` must contain the ``IDENTITY_COLUMNS`` of every row. Only the keys of dropped or
    duplicated rows are joined to the documents.
    """
    summary_df = decisions_df.groupBy(*IDENTITY_COLUMNS).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    dropped_or_duplicated = LookupTable(
        summary_df.filter("NOT kept OR rows > 1").drop("rows"), IDENTITY_COLUMNS
    )
    flagged_df = dropped_or_duplicated.join_to(nest_columns(docs, **identity_exprs()))
    kept_df = flagged_df.filter("kept IS NULL")
    if not dropped_or_duplicated.rows.filter("kept").isEmpty():
        kept_df = kept_df.unionByName(
            flagged_df.filter("kept").dropDuplicates(list(IDENTITY_COLUMNS))
        )
    return unnest_columns(kept_df)
