"""Estimate provider reliability by truth discovery: a provider is trusted if trusted providers agree with it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.operators.golden import COMPANY_ATTRIBUTE_KEYS
from firmfold.operators.grouping import skew_safe_join
from firmfold.operators.insights import filter_stated_values
from firmfold.runtime import checkpoint


def _build_agreement_patterns(candidates: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per attribute, agreement pattern and participating provider.

    An agreement pattern (``line_up``) records which providers made a claim and which agree (same ``camp``).
    Trust depends on nothing else, so all ``companies`` with the same pattern are aggregated into a count.
    With a handful of providers, this leaves a few hundred rows per attribute regardless of input size.
    """
    claims = (
        filter_stated_values(candidates, catalog)
        .groupBy(*COMPANY_ATTRIBUTE_KEYS, "provider")
        .agg(F.lower(F.max_by("text", "row_id")).alias("claim"))
        .groupBy(*COMPANY_ATTRIBUTE_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("provider", "claim"))).alias("claims")
        )
        .filter("size(claims) > 1")
    )
    members = F.expr(
        "transform(claims, c -> struct(c.provider, array_position(claims.claim, c.claim) AS camp))"
    )
    pattern_counts = claims.groupBy("sr_no", members.alias("members")).agg(
        F.count("*").alias("companies")
    )
    return pattern_counts.select(
        "sr_no",
        F.sha2(F.to_json("members"), 256).alias("line_up"),
        "companies",
        F.inline("members"),
    )


def compute_provider_trust(
    candidates: DataFrame, catalog: Catalog, steps: int = 10
) -> DataFrame:
    """Compute a ``trust`` score from 0 to 1 and a count of ``claims`` per provider and attribute.

    A claim is a provider's latest stated value, and counts only if another provider also made one.
    In each iteration, a claim's support is the trust-weighted share of providers that state its value,
    and a provider's trust is updated to the mean support of its claims.
    """
    keys = ["provider", "sr_no"]
    patterns = checkpoint(_build_agreement_patterns(candidates, catalog))
    trust = patterns.groupBy(*keys).agg(
        F.sum("companies").alias("claims"), F.lit(1.0).alias("trust")
    )
    agreeing_trust = F.sum("trust").over(Window.partitionBy("sr_no", "line_up", "camp"))
    total_trust = F.sum("trust").over(Window.partitionBy("sr_no", "line_up"))
    for _ in range(steps):
        members = skew_safe_join(patterns, trust, keys).repartition("sr_no", "line_up")
        scored = members.withColumn("support", agreeing_trust / total_trust)
        mean_support = F.expr("sum(support * companies) / sum(companies)")
        trust = checkpoint(
            scored.groupBy(*keys).agg(
                F.sum("companies").alias("claims"), mean_support.alias("trust")
            )
        )
    return trust
