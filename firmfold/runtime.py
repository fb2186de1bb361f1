"""Session-level helpers: shared scratch space, lineage truncation and size checks."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from firmfold.errors import InputError

# These tables are mostly repetitive text, which zstd compresses far better than Spark's default codec.
PARQUET_CODEC = "zstd"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="firmfold-")
    if (
        checkpoint_dir is None
        or urlsplit(folder).path.rstrip("/") not in checkpoint_dir
    ):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if missing and return its path, so it can be read before the first write."""
    folder = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(
    df: DataFrame, partition_by: Iterable[str] = (), split_bytes: int | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet. Prefer this to ``checkpoint`` for wide rows that benefit from column pruning.

    If ``split_bytes`` is set, the data is read back with ``read_with_split_size``.
    """
    path = new_scratch_path(df.sparkSession, "staged")
    df.write.partitionBy(*partition_by).parquet(path)
    if split_bytes:
        return read_with_split_size(df.sparkSession, path, df.schema, split_bytes)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_as_bucketed_table(
    df: DataFrame, keys: Sequence[str], num_buckets: int, path: str | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet bucketed by ``keys``, so aggregations and joins on them avoid a shuffle.

    Spark reads bucketing metadata only from its catalog, so a table is registered and immediately dropped.
    The files remain in the shared folder, or at ``path``, which must be unused.
    """
    spark = df.sparkSession
    table_name = f"firmfold_{uuid.uuid4().hex}"
    writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=path or new_scratch_path(spark, "bucketed"),
        compression=PARQUET_CODEC,
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def read_with_split_size(
    spark: SparkSession, path: str, schema: StructType | str, split_bytes: int
) -> DataFrame:
    """Read a Parquet table with at most ``split_bytes`` per task, or one row group if that is larger.

    Spark takes the split size from the session that opened the files. They are therefore opened in a new session
    with otherwise identical settings and shared through a global temp view, leaving the caller's other reads unaffected.
    """
    reader_session = spark.newSession()
    view_name = f"firmfold_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items() - reader_session.conf.getAll.items():
        reader_session.conf.set(key, value)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader_session.conf.set(
        "spark.sql.files.maxPartitionBytes", min(split_bytes, max_partition_bytes)
    )
    reader_session.read.schema(schema).parquet(path).createGlobalTempView(view_name)
    df = spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}")
    spark.catalog.dropGlobalTempView(view_name)
    return df


def repartition_if_small(table: DataFrame, id_column: str) -> DataFrame:
    """Repartition a newly read table across all cores if it has too few input partitions. Large tables are unchanged."""
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table
        if 2 * table.select(id_column).rdd.getNumPartitions() > num_cores
        else table.repartition(num_cores, id_column)
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Spread distinct rows over all shuffle partitions. Use for small, compute-heavy rows that Spark would coalesce."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *df.columns
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small configuration table, raising ``InputError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InputError(f"more than {limit} {description}")
    return rows


def require_columns(
    actual: Iterable[str], expected: Iterable[str], description: str
) -> None:
    """Raise ``InputError`` listing any expected columns that are missing."""
    actual_columns = set(actual)
    missing_columns = [name for name in expected if name not in actual_columns]
    if missing_columns:
        raise InputError(
            f"{description} lacks the columns: {', '.join(missing_columns)}"
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
