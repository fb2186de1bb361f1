"""Read whole files into a DataFrame, one row per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _uri_to_path(uri: Column) -> Column:
    """Normalize a URI from the file listing to the format of the file source's ``path`` column."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), r"\A(\w+:)///", "$1/"
    )


def read_whole_files(
    spark: SparkSession, path: str, glob_pattern: str = "*"
) -> DataFrame:
    """Read the ``path`` and binary ``content`` of each file whose name matches ``glob_pattern``.

    Spark lists zero-byte files but returns no rows for them. To include them, its file listing, which stays
    in the JVM, is anti-joined against the paths that were read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob_pattern)
        .load(path)
    )
    jvm = spark.sparkContext._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    listing = DataFrame(uri_dataset.toDF(), spark)
    empty_files = listing.select(_uri_to_path(F.col("value")).alias("path")).join(
        files.select("path"), "path", "left_anti"
    )
    return files.select("path", "content").unionByName(
        empty_files.withColumn("content", F.lit(b""))
    )
