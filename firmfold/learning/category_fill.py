"""Predict a company's category from its other attributes using weighted naive Bayes.

The features are each word in a cell, the decade of each year and the order of magnitude of every other
number. Training counts features per class. Most columns carry little signal about the category and would
add noise, so each column's word features and number features are weighted by separate chi-squared scores.
"""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.functions.literals import typed_literal, timestamp_ntz_literal
from firmfold.functions.numbers import extract_numbers, extract_unit_multiplier
from firmfold.functions.text import is_missing, trim_whitespace
from firmfold.operators.grouping import with_columns_evaluated_once, skew_safe_join
from firmfold.operators.reshape import get_attribute_columns, explode_populated_cells
from firmfold.runtime import checkpoint
from firmfold.sinks.folder import OutputFolder

CATEGORIES = ("Startup", "SMB", "Enterprise", "Investor", "Conglomerate")

# Features get half weight when they deviate from chance by this many standard deviations.
HALF_WEIGHT_SCORE = 4.0

# Pseudo-count that smooths each feature's class distribution toward the class priors.
SMOOTHING = 3.0

# The informative columns are correlated (most measure company size), so their evidence is discounted.
EVIDENCE_WEIGHT = 0.5

_CLASS_INDICES = range(len(CATEGORIES))


def _label() -> Column:
    return F.when(
        trim_whitespace("category").isin(*CATEGORIES), trim_whitespace("category")
    ).alias("label")


def _extract_features(sheet: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per record, column and distinct feature (``clue``).

    ``share`` is 1 divided by the number of features of the same kind in the cell.
    """

    def bucketize_number(number: Column) -> Column:
        magnitude = F.signum(number) * F.least(
            F.log10(1 + F.abs(number) * F.col("unit")), F.lit(30)
        )
        is_year = F.col("column_name").endswith("year") & number.between(1800, 2199)
        return (
            F.when(is_year, F.floor(number / 10))
            .otherwise(F.floor(magnitude * 1.5))
            .cast("string")
        )

    cells_df = explode_populated_cells(sheet, columns, "company_id", _label()).filter(
        ~is_missing("text")
    )
    parsed_df = with_columns_evaluated_once(
        cells_df, unit=extract_unit_multiplier("text"), numbers=extract_numbers("text")
    )
    features_by_kind = {
        "number": F.transform("numbers", bucketize_number),
        "word": F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0),
    }
    feature_structs = (
        F.struct(F.lit(kind).alias("kind"), F.array_distinct(features).alias("clues"))
        for kind, features in features_by_kind.items()
    )
    features_df = parsed_df.select(
        "row_no", "company_id", "label", "position", F.inline(F.array(*feature_structs))
    )
    return features_df.selectExpr(
        "* EXCEPT (clues)",
        "try_divide(1, size(clues)) AS share",
        "explode(clues) AS clue",
    )


def _count_per_class() -> Column:
    return F.array(
        *(F.count_if(F.col("label") == category) for category in CATEGORIES)
    ).alias("seen")


def _compute_feature_weights(
    counts_df: DataFrame, priors: Sequence[float]
) -> DataFrame:
    """Compute a ``weight`` per column and feature kind that increases with deviation from the class priors."""
    dof = max(sum(prior > 0 for prior in priors) - 1, 1)
    chi_squared = " + ".join(
        f"pow(seen[{k}] - size * {p}D, 2) / (size * {p}D)"
        for k, p in enumerate(priors)
        if p > 0
    )
    z_score = F.expr(f"sum({chi_squared} - {dof}) / sqrt({2 * dof} * count(*))")
    weight = EVIDENCE_WEIGHT / (
        1 + F.exp(2 * (HALF_WEIGHT_SCORE - F.round(z_score, 6)))
    )
    return counts_df.groupBy("position", "kind").agg(weight.alias("weight"))


def predict_categories(sheet: DataFrame, training_df: DataFrame) -> DataFrame:
    """Return each record of ``sheet`` with its actual ``label``, ``predicted`` label and ``confidence``."""
    labelled_df = training_df.filter(_label().isNotNull())
    class_counts = (
        labelled_df.select("company_id", _label())
        .distinct()
        .select(_count_per_class())
        .first()
        .seen
    )
    if not any(class_counts):
        return sheet.select("row_no", "company_id", "exported_at", _label()).selectExpr(
            "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
        )
    priors = [count / sum(class_counts) for count in class_counts]

    input_cols = [name for name in get_attribute_columns(sheet) if name != "category"]
    feature_keys = ["position", "kind", "clue"]
    features_df = (
        _extract_features(labelled_df, input_cols)
        .select("company_id", "label", *feature_keys)
        .distinct()
    )
    counts_df = checkpoint(
        features_df.groupBy(*feature_keys).agg(
            _count_per_class(), F.count("*").alias("size")
        )
    )

    observed_classes = [k for k in _CLASS_INDICES if priors[k] > 0]
    lift_exprs = [
        f"weight * ln((seen[{k}] / {priors[k]}D + {SMOOTHING}) / (size + {SMOOTHING})) AS lift{k}"
        for k in observed_classes
    ]
    # Safe to broadcast: there are at most two weights per sheet column.
    model_df = counts_df.join(
        F.broadcast(_compute_feature_weights(counts_df, priors)), feature_keys[:2]
    ).selectExpr(*feature_keys, *lift_exprs)
    lift_aggs = (
        F.sum(F.col("share") * F.col(f"lift{k}")).alias(f"lift{k}")
        for k in observed_classes
    )
    lifts_df = (
        skew_safe_join(
            _extract_features(sheet, input_cols), model_df, feature_keys, "inner"
        )
        .groupBy("row_no")
        .agg(*lift_aggs)
    )
    log_odds = F.array(
        *(
            math.log(priors[k]) + F.coalesce(f"lift{k}", F.lit(0.0))
            for k in observed_classes
        )
    )
    records_df = sheet.select("row_no", "company_id", "exported_at", _label())
    scored_df = records_df.join(lifts_df, "row_no", "left").select(
        *records_df.columns,
        F.transform(log_odds, lambda x: F.exp(x - F.array_max(log_odds))).alias("odds"),
    )
    max_odds = F.array_max("odds")
    class_names = typed_literal(
        [CATEGORIES[k] for k in observed_classes], "array<string>"
    )
    return scored_df.withColumns(
        {
            "predicted": F.element_at(
                class_names, F.array_position("odds", max_odds).cast("int")
            ),
            "confidence": max_odds
            / F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x),
        }
    ).drop("odds")


def train_category_classifier(
    sheet: DataFrame, output_path: str, cutoff: datetime
) -> OutputFolder:
    """Train on the records exported before ``cutoff`` and write the 'suggestions' table. The sheet is not modified.

    The report gives accuracy on a holdout set: later labelled records of companies with no record before the cutoff.
    """
    before_cutoff = F.col("exported_at") < timestamp_ntz_literal(cutoff)
    folder = OutputFolder(sheet.sparkSession, output_path)
    with folder.commit() as txn:
        txn.replace(
            "suggestions", predict_categories(sheet, sheet.filter(before_cutoff))
        )
        suggestions_df = txn.table("suggestions")
        training_df = suggestions_df.filter(before_cutoff)
        majority_label = training_df.select(
            F.mode("label", deterministic=True)
        ).first()[0]
        holdout_df = skew_safe_join(
            suggestions_df.filter("label IS NOT NULL"),
            training_df.select("company_id").distinct(),
            ["company_id"],
            "left_anti",
        )
        metrics_df = holdout_df.select(
            F.count("*").alias("test_cases"),
            F.avg((F.col("label") == F.col("predicted")).cast("int")).alias("accuracy"),
            F.avg((F.col("label") == F.lit(majority_label)).cast("int")).alias(
                "baseline_accuracy"
            ),
        )
        txn.report.update(metrics_df.first().asDict())
    return folder
