"""Store candidate rows as JSON for lookup by company file name.

One file per company would produce billions of small files and one very large one. Instead, each row
stores its file name and is bucketed by the hash of that name, so a lookup reads a single bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.functions.text import file_name
from firmfold.operators.grouping import skew_safe_join
from firmfold.runtime import checkpoint
from firmfold.sinks.folder import OutputFolder, Snapshot

# Default bucket size for a new folder. Scaling the bucket count with the row count keeps lookup cost constant.
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 16

# Salt a skewed company across this many tasks; Spark splits the partitions further if they are still large.
_WRITERS_PER_BUCKET = 4

_TABLE_NAME = "company_rows"


def _bucket_id(name: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(buckets)).cast("int")


def write_company_files(
    df: DataFrame, output: str, buckets: int | None = None
) -> OutputFolder:
    """Replace the stored rows of the companies in ``df``. Other companies are unchanged, even if they share a file name.

    The number of ``buckets`` is fixed by the first write to a folder.
    """
    folder = OutputFolder(df.sparkSession, output)
    with folder.commit() as txn:
        buckets = (
            txn.report.get("buckets")
            or buckets
            or max(MIN_BUCKETS, df.count() // ROWS_PER_BUCKET)
        )
        txn.report["buckets"] = buckets
        bucketed_df = df.withColumn("file_name", file_name("company_name"))
        bucketed_df = bucketed_df.withColumn(
            "bucket", _bucket_id(F.col("file_name"), buckets)
        )
        txn.create(
            _TABLE_NAME, bucketed_df.schema, ["company_name"], ["bucket"], "json"
        )
        salted_df = bucketed_df.withColumn(
            "salt", F.pmod(F.xxhash64(*df.columns), F.lit(_WRITERS_PER_BUCKET))
        )
        txn.upsert(
            _TABLE_NAME,
            salted_df.hint("rebalance", "bucket", "salt").drop("salt"),
            ["company_name"],
        )
    return folder


def read_company_file(snapshot: Snapshot, name: str) -> DataFrame:
    """Return the stored rows of all companies with the given file name."""
    predicate = (
        F.col("bucket") == _bucket_id(F.lit(name), snapshot.report["buckets"])
    ) & (F.col("file_name") == name)
    return snapshot.table(_TABLE_NAME).filter(predicate).drop("bucket", "file_name")


def list_company_files(snapshot: Snapshot) -> DataFrame:
    """Return each stored company's file name, row count, and the number of other companies with that file name."""
    row_counts_df = checkpoint(
        snapshot.table(_TABLE_NAME)
        .groupBy("company_name", "file_name")
        .agg(F.count("*").alias("row_count"))
    )
    collisions_df = row_counts_df.groupBy("file_name").agg(
        (F.count("*") - 1).alias("sharers")
    )
    return skew_safe_join(row_counts_df, collisions_df, ["file_name"], "inner").select(
        *row_counts_df.columns, "sharers"
    )
