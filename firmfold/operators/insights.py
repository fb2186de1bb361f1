"""Provider and attribute statistics over candidate rows: conflicts, frequent values and distributions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.text import is_missing, items, trim_whitespace
from firmfold.operators.golden import COMPANY_ATTRIBUTE_KEYS, with_merit_score

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# Bounds the error of the estimated counts to about 0.02% of a provider's rows.
MAX_TRACKED_VALUES = 10_000

# Number of intermediate groups that per-task sketches are merged into before the final merge per provider.
SKETCH_GROUPS = 512

PERCENTILES = (50, 90, 99)


def filter_stated_values(
    candidates: DataFrame, catalog: Catalog, *catalog_columns: str
) -> DataFrame:
    """Return candidates with a non-missing value for a known attribute, adding the trimmed value as ``text``."""
    return (
        catalog.known_rows(candidates, *catalog_columns)
        .withColumn("text", trim_whitespace("value"))
        .filter(~is_missing("text"))
    )


def build_provider_scorecard(candidates: DataFrame, catalog: Catalog) -> DataFrame:
    """Count how often each provider has a missing value, the best value or the only value, per attribute category."""
    provider_stats_df = (
        with_merit_score(candidates, catalog)
        .groupBy(*COMPANY_ATTRIBUTE_KEYS, "provider")
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col("merit") < 0).alias("missing"),
            F.min(F.struct(-F.col("merit"), "row_id")).alias("best"),
        )
    )
    attribute_window = Window.partitionBy(*COMPANY_ATTRIBUTE_KEYS)
    has_value = F.col("missing") < F.col("size")
    flagged_df = provider_stats_df.withColumns(
        {
            "wins": has_value & (F.col("best") == F.min("best").over(attribute_window)),
            "alone": has_value & (F.count_if(has_value).over(attribute_window) == 1),
        }
    )
    return (
        catalog.join(flagged_df, "spec_category")
        .groupBy("provider", F.col("spec_category").alias("category"))
        .agg(
            F.sum("size").alias("row_count"),
            F.sum("missing").alias("missing_count"),
            (F.sum("missing") / F.sum("size")).alias("missing_share"),
            F.count_if("wins").alias("wins"),
            F.count_if("alone").alias("sole_answers"),
        )
    )


def find_attribute_conflicts(candidates: DataFrame, catalog: Catalog) -> DataFrame:
    """Return company attributes with conflicting values, along with the value reported by the most providers."""
    value_providers_df = (
        filter_stated_values(candidates, catalog)
        .groupBy(*COMPANY_ATTRIBUTE_KEYS, F.lower("text").alias("claim"))
        .agg(F.collect_set("provider").alias("backers"))
        .select(
            *COMPANY_ATTRIBUTE_KEYS,
            "claim",
            F.size("backers").alias("backing"),
            F.posexplode("backers").alias("nth", "provider"),
        )
    )
    attribute_stats_df = value_providers_df.groupBy(*COMPANY_ATTRIBUTE_KEYS).agg(
        F.count_if(F.col("nth") == 0).alias("value_count"),
        F.size(F.collect_set("provider")).cast("bigint").alias("provider_count"),
        F.min_by("claim", F.struct(-F.col("backing"), "claim")).alias("top_value"),
        F.max("backing").cast("bigint").alias("top_providers"),
    )
    return attribute_stats_df.filter("value_count > 1")


def get_top_items(
    candidates: DataFrame, catalog: Catalog, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` items of each list attribute, ranked by distinct company count."""
    list_values_df = filter_stated_values(candidates, catalog, "composite").filter(
        "composite"
    )
    items_df = list_values_df.select(
        *COMPANY_ATTRIBUTE_KEYS, F.explode(items("text")).alias("item")
    ).filter(~is_missing("item"))
    item_counts_df = items_df.groupBy("sr_no", F.lower("item").alias("item")).agg(
        F.count_distinct("company_name").alias("companies")
    )
    rank = F.row_number().over(
        Window.partitionBy("sr_no").orderBy(F.desc("companies"), "item")
    )
    return item_counts_df.select(
        "sr_no", rank.alias("place"), "item", "companies"
    ).filter(F.col("place") <= top_n)


def estimate_attribute_cardinality(
    candidates: DataFrame, catalog: Catalog
) -> DataFrame:
    """Count each attribute's non-missing values and estimate its distinct values and companies with HyperLogLog."""
    hashed_df = filter_stated_values(candidates, catalog).select(
        "sr_no",
        F.xxhash64(F.lower("text")).alias("values"),
        F.xxhash64("company_name").alias("companies"),
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_sketch_agg(name, SKETCH_BITS)).alias(
            f"distinct_{name}"
        )
        for name in ("values", "companies")
    )
    cardinality_df = hashed_df.groupBy("sr_no").agg(
        F.count("*").alias("row_count"), *estimates
    )
    return catalog.frame("sr_no").join(cardinality_df, "sr_no", "left").fillna(0)


def compute_length_quantiles(candidates: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute percentiles of value length per provider and attribute.

    Lengths have low cardinality, so a histogram is as small as a sketch and gives exact results.
    """
    keys = ["provider", "sr_no"]
    histogram_df = (
        filter_stated_values(candidates, catalog)
        .groupBy(*keys, F.length("text").alias("length"))
        .count()
    )
    window = Window.partitionBy(*keys)
    cumulative_df = histogram_df.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy("length")),
            "size": F.sum("count").over(window),
        }
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("row_count"),
        F.max("length").alias("max_length"),
        *(
            F.expr(f"min(IF(so_far * 100 >= size * {p}, length, NULL)) AS p{p}")
            for p in PERCENTILES
        ),
    )


def find_frequent_values(candidates: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the values whose estimated share of a provider's non-missing values is at least ``min_share``.

    Each task builds a fixed-size frequent-items sketch per provider, and the sketches are merged
    in two stages, so the raw values are never shuffled.
    """
    values_df = candidates.select(
        "provider", trim_whitespace("value").alias("text")
    ).filter(~is_missing("text"))
    top_k = int(1 / min_share) + 1
    max_tracked = max(MAX_TRACKED_VALUES, top_k)
    partial_sketches_df = (
        values_df.withColumn("lot", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("provider", "lot")
        .agg(
            F.expr(f"approx_top_k_accumulate(lower(text), {max_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("size"),
        )
    )
    frequent_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    estimates_df = partial_sketches_df.groupBy("provider").agg(
        frequent_items.alias("frequent"), F.sum("size").alias("provider_rows")
    )
    return estimates_df.select(
        "provider",
        F.inline("frequent").alias("value", "estimated_count"),
        "provider_rows",
    ).filter(F.col("estimated_count") >= min_share * F.col("provider_rows"))
