"""Queries that run each operator on a full table with production settings, given a session and a table directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.llm import (
    bpe,
    exact_dedup,
    html_extraction,
    mixing,
    packing,
    periodic_runs,
    quality,
    sharding,
    simhash,
    substring_dedup,
    url_filter,
    warc,
)
from firmfold.llm.text import to_utf8_bytes
from firmfold.llm.url_filter import ALLOW, BLOCK, UrlRule
from firmfold.runtime import new_scratch_path, stage_as_parquet
from firmfold.sources.tables import table_path

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "size")
ROW_OVERHEAD_BYTES = 16


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and any other columns."""
    return spark.read.parquet(table_path(sf_dir, "documents"))


def read_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the crawled pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(sf_dir, "pages"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by the longest matching rule, falling back to keyword scoring."""
    verdicts_df = url_filter.judge_urls(read_pages(spark, sf_dir), URL_RULES)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "host_words", "score"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as deduplicated WARC files to shared scratch storage and return the records read back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.deduplicate(warc.build_response_records(read_pages(spark, sf_dir))),
        archive_dir,
        rename=False,
    )
    records_df = warc.resolve_revisits(
        stage_as_parquet(warc.read_archives(spark, archive_dir, payloads=False))
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count metrics, ``kept`` flag and distances from its language profile."""
    return quality.judge_quality(
        read_documents(spark, sf_dir).select("doc_id", "text", "lang")
    ).drop("text", "lang")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token IDs and decoded text."""
    return bpe.round_trip(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to shards of equal row count, clustered along a Hilbert curve by language, source and size."""
    metadata_df = read_documents(spark, sf_dir).select(
        "doc_id",
        "lang",
        "source",
        (
            F.octet_length(to_utf8_bytes("text")).cast("bigint") + ROW_OVERHEAD_BYTES
        ).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
    )
    sharded_df = sharding.assign_shards(
        stage_as_parquet(metadata_df),
        SHARD_DIMENSIONS,
        SHARDS,
        ("text_crc32", "doc_id"),
    )
    strategy_col = F.lit("rows").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy_col,
        "shard",
        "slot",
        grown_shard_col,
        "curve_index",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix the same size as the corpus."""
    mix_plan_df = mixing.plan_mix(
        read_documents(spark, sf_dir), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier documents, and a digest of the rest."""
    deduped_df = substring_dedup.remove_repeated_passages(read_documents(spark, sf_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return html_extraction.extract_text(read_pages(spark, sf_dir)).select(
        "page_id", "url", "text", "n_chars"
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the ID of the document retained from it."""
    groups_df = exact_dedup.find_exact_duplicates(read_documents(spark, sf_dir))
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its connected component of near-duplicates."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return simhash.find_near_duplicates(read_documents(spark, sf_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token IDs."""
    pieces_df = packing.split_into_pieces(
        read_documents(spark, sf_dir).select("doc_id", "text")
    )
    return packing.assign_pieces(
        pieces_df.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        ),
        order=("doc_id", "start", "ids_crc32"),
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its longest run, and digests of its runs and collapsed text."""
    longest_run_sql = "array_min(transform(runs, run -> struct(-run.length, run.start, run.period, run))).run"
    run_lines_sql = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, char(10)))"
    runs_df = periodic_runs.find_runs(docs.select("doc_id", "text")).withColumn(
        "longest", F.expr(longest_run_sql)
    )
    return runs_df.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
