"""Pipeline that turns raw documents into the token ids of a weighted training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages but the
last preserve their input columns, including any extra ones. Empty input produces empty output.

All stages share the same executors, and one stage's joins leave the heap full for the next. Stages that
process text in Python therefore configure the session to use small batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.llm import bpe, exact_dedup, mixing, quality, simhash
from firmfold.llm.queries import SOURCE_WEIGHTS, read_documents
from firmfold.llm.tasks import configure_small_batches
from firmfold.runtime import stage_as_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, very short, repetitive or match no language. Duplicate rows are treated the same."""
    configure_small_batches(spark)
    return quality.drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row: the longest text, then the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of SimHash near-duplicates: the one with the smallest id, nulls last."""
    configure_small_batches(spark)
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source by its weight. Copies keep their ``doc_id``; null counts as one source."""
    return mixing.mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row into ``ids`` (little-endian 32-bit integers), with digests of the ids and the decoded text.

    Null and empty texts have no ids and decode to empty text. Duplicate rows, such as upsampled copies, each
    produce an output row.
    """
    configure_small_batches(spark)
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return bpe.round_trip(docs).select("doc_id", "n_tokens", *digests, "ids")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on a folder's documents, materializing each result as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
    return docs
