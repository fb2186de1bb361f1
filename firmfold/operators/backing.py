"""Reconcile the values in published records against provider payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.literals import sql_array
from firmfold.functions.text import parse_id, is_missing, trim_whitespace
from firmfold.operators.grouping import with_columns_evaluated_once, skew_safe_join
from firmfold.sources.payloads import parse_payloads


def _extract_payload_values(payloads: DataFrame) -> DataFrame:
    """Return each payload's ``company`` and its (``sr_no``, ``offered``) pairs, skipping rows that lack either."""

    def to_value_struct(row: Column) -> Column:
        return F.struct(
            parse_id(row["id"]).alias("sr_no"),
            trim_whitespace(row["value"]).alias("offered"),
        )

    parsed = parse_payloads(
        payloads.select("company", F.col("payload").alias("content"))
    )
    values = F.filter(
        F.transform("rows", to_value_struct),
        lambda row: row["sr_no"].isNotNull() & ~is_missing(row["offered"]),
    )
    return with_columns_evaluated_once(parsed, offers=values).select(
        "company", "offers"
    )


def count_payload_support(
    wide: DataFrame, payloads: DataFrame, catalog: Catalog
) -> DataFrame:
    """Count each wide record's attributes by how well provider payloads support them.

    ``providers`` lists the providers with a payload for the record's trimmed company name. A value is
    ``backed`` if a payload matches it exactly, ``contradicted`` if payloads contain only other values, and
    ``unsourced`` if they contain none. A missing value is ``fillable`` if a payload has one, else ``unfilled``.
    Records and payloads are joined before exploding, so only a few flags per attribute are shuffled afterwards.
    """
    company = trim_whitespace("company_name").alias("company")
    records = wide.select(
        "company_id",
        "company_name",
        company,
        F.expr(sql_array(catalog.columns)).alias("cells"),
    )
    records = with_columns_evaluated_once(
        records,
        gaps=F.transform("cells", lambda cell: is_missing(trim_whitespace(cell))),
    )
    payloads = payloads.select(company, "provider", "payload")

    payload_values = records.join(_extract_payload_values(payloads), "company").select(
        "company_id", "cells", "gaps", F.inline("offers")
    )
    attribute_flags = (
        catalog.join(payload_values, "position")
        .groupBy("company_id", "position")
        .agg(
            F.expr("bool_or(cells[position] <=> offered) AS agrees"),
            F.expr("bool_or(gaps[position]) AS gap"),
        )
    )
    counts = attribute_flags.groupBy("company_id").agg(
        F.count_if("agrees").alias("backed"),
        F.expr("count_if(NOT agrees AND NOT gap) AS contradicted"),
        F.count_if("gap").alias("fillable"),
    )
    providers = payloads.groupBy("company").agg(
        F.sort_array(F.collect_list("provider")).alias("providers")
    )
    missing_counts = records.selectExpr(
        "company_id",
        "company_name",
        "company",
        "size(array_remove(gaps, false)) AS gaps",
    )
    return (
        skew_safe_join(missing_counts, providers, ["company"])
        .join(counts, "company_id", "left")
        .fillna(0)
        .selectExpr(
            "company_id",
            "company_name",
            "coalesce(providers, array()) AS providers",
            "int(backed) AS backed",
            "int(contradicted) AS contradicted",
            f"int({len(catalog)} - gaps - backed - contradicted) AS unsourced",
            "int(fillable) AS fillable",
            "int(gaps - fillable) AS unfilled",
        )
    )
