"""Train a model on past reviews to rank a company's candidate values.

The model is a linear score over a value's support (which providers returned it, and how often) and
its size. It is fitted by least squares on the difference between the picked value's features and the
mean of the other candidates, which takes one pass and avoids a pairwise self-join within each company.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.literals import create_literal_df, timestamp_ntz_literal
from firmfold.functions.providers import provider_key
from firmfold.functions.text import trim_whitespace
from firmfold.model import PROVIDERS
from firmfold.operators.golden import (
    COMPANY_ATTRIBUTE_KEYS,
    best_candidate_agg,
    with_merit_score,
)
from firmfold.operators.grouping import latest, skew_safe_join
from firmfold.runtime import checkpoint, run_concurrently, stage_as_parquet
from firmfold.sinks.folder import OutputFolder, Snapshot
from firmfold.sources.replies import parse_reviews, picked_rows
from firmfold.sources.tables import LONG_SPLIT_BYTES

REGULARISATION = 1e-3

_VALUE_KEY = (*COMPANY_ATTRIBUTE_KEYS, "text")


def _feature_names(providers: Sequence[str]) -> list[str]:
    provider_features = [
        f"{metric}:{provider}"
        for provider in providers
        for metric in ("given_by", "log_rows")
    ]
    return [*provider_features, "log_rows", "log_length", "log_items"]


def build_value_features(
    candidates: DataFrame, catalog: Catalog, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Return the best row and ``features`` for each distinct non-missing value of a company's attribute."""
    scored_df = with_merit_score(candidates, catalog).withColumns(
        {"text": trim_whitespace("value"), "giver": provider_key()}
    )
    provider_counts = [F.count_if(F.col("giver") == provider) for provider in providers]
    provider_features = [
        feature
        for count in provider_counts
        for feature in ((count > 0).cast("double"), F.log1p(count))
    ]
    size_features = [
        F.log(F.count("*")),
        F.log1p(F.length("text")),
        F.log1p(F.shiftright(F.max("merit"), 32)),
    ]
    features_df = scored_df.groupBy(*_VALUE_KEY).agg(
        best_candidate_agg(["merit", "row_id", "value", "source"]),
        F.array(*provider_features, *size_features).alias("features"),
    )
    return features_df.select(*_VALUE_KEY, "winner.*", "features").filter("merit >= 0")


def fit(
    values_df: DataFrame, picks_df: DataFrame, providers: Sequence[str] = PROVIDERS
) -> dict[str, float]:
    """Fit one weight per feature, using only the latest pick per company and attribute so no company dominates."""
    feature_names = _feature_names(providers)
    indices = range(len(feature_names))
    latest_picks_df = latest(
        picks_df.select(*_VALUE_KEY, "review_id", "row_pos"),
        COMPANY_ATTRIBUTE_KEYS,
        F.struct("review_id", -F.col("row_pos")),
    )
    labelled_df = skew_safe_join(
        values_df,
        latest_picks_df.select(*COMPANY_ATTRIBUTE_KEYS, F.col("text").alias("picked")),
        COMPANY_ATTRIBUTE_KEYS,
        "inner",
    )
    diff_template = "avg(IF(text = picked, features[{0}], NULL)) - avg(IF(text != picked, features[{0}], NULL)) AS f{0}"
    diffs_df = labelled_df.groupBy(*COMPANY_ATTRIBUTE_KEYS).agg(
        *(F.expr(diff_template.format(i)) for i in indices)
    )
    symmetric_df = diffs_df.filter("f0 IS NOT NULL").selectExpr(
        "*", "explode(array(1D, -1D)) AS label"
    )
    training_df = checkpoint(
        symmetric_df.selectExpr("label", *(f"label * f{i} AS f{i}" for i in indices))
    )
    if training_df.isEmpty():
        return dict.fromkeys(feature_names, 0.0)
    assembled_df = VectorAssembler(
        inputCols=[f"f{i}" for i in indices], outputCol="features"
    ).transform(training_df)
    model = LinearRegression(
        solver="normal", fitIntercept=False, regParam=REGULARISATION
    ).fit(assembled_df)
    return dict(zip(feature_names, map(float, model.coefficients)))


def load_weights(snapshot: Snapshot) -> dict[str, float]:
    """Load the feature weights written by ``train_candidate_ranker``."""
    return dict(snapshot.table("model").collect())


def select_best_values(
    values_df: DataFrame,
    weights: Mapping[str, float],
    providers: Sequence[str] = PROVIDERS,
) -> DataFrame:
    """Return the top-scoring value's row per company and attribute, with the golden record value as ``by_rule``."""
    weighted_terms = (
        F.col("features")[i] * weights[name]
        for i, name in enumerate(_feature_names(providers))
    )
    rule_order = [-F.col("merit"), F.col("row_id")]
    best_df = (
        values_df.withColumn("score", sum(weighted_terms))
        .groupBy(*COMPANY_ATTRIBUTE_KEYS)
        .agg(
            F.min_by(
                F.struct("row_id", "value", "source"),
                F.struct(-F.col("score"), *rule_order),
            ).alias("best"),
            F.min_by("text", F.struct(*rule_order)).alias("by_rule"),
            F.count("*").alias("options"),
        )
    )
    return best_df.select(*COMPANY_ATTRIBUTE_KEYS, "best.*", "by_rule", "options")


def compute_agreement(
    choices_df: DataFrame, values_df: DataFrame, picks_df: DataFrame
) -> dict[str, float | None]:
    """Compute how often the model and the rule agree with picks made among multiple candidate values."""
    pick_counts_df = (
        picks_df.groupBy(*_VALUE_KEY)
        .count()
        .join(values_df, list(_VALUE_KEY), "left_semi")
    )
    comparison_df = skew_safe_join(
        pick_counts_df,
        choices_df.filter("options > 1").withColumn(
            "by_model", trim_whitespace("value")
        ),
        COMPANY_ATTRIBUTE_KEYS,
        "inner",
    )
    return (
        comparison_df.selectExpr(
            "coalesce(sum(count), 0) AS test_cases",
            "sum(IF(text = by_model, count, 0)) / sum(count) AS model_agreement",
            "sum(IF(text = by_rule, count, 0)) / sum(count) AS rule_agreement",
        )
        .first()
        .asDict()
    )


def train_candidate_ranker(
    candidates: DataFrame,
    reviews: DataFrame,
    catalog: Catalog,
    output_path: str,
    cutoff: datetime,
    providers: Sequence[str] = PROVIDERS,
) -> OutputFolder:
    """Train on the reviews received before ``cutoff`` and write the 'model' and 'choices' tables.

    The report gives agreement on a holdout set: later reviews of companies with no review before the cutoff.
    """
    spark = candidates.sparkSession
    before_cutoff = F.col("received_at") < timestamp_ntz_literal(cutoff)
    parsed_df = picked_rows(
        parse_reviews(reviews.dropDuplicates(["review_id"]), catalog)
    )
    trimmed_picks_df = parsed_df.select(
        *COMPANY_ATTRIBUTE_KEYS,
        trim_whitespace("value").alias("text"),
        "review_id",
        "row_pos",
        "received_at",
    )
    values_df, picks_df = run_concurrently(
        spark,
        lambda: stage_as_parquet(
            build_value_features(candidates, catalog, providers),
            split_bytes=LONG_SPLIT_BYTES,
        ),
        lambda: stage_as_parquet(trimmed_picks_df, split_bytes=LONG_SPLIT_BYTES),
    )
    training_companies_df = (
        reviews.filter(before_cutoff).select("company_name").distinct()
    )
    holdout_df = skew_safe_join(
        picks_df.filter(~before_cutoff),
        training_companies_df,
        ["company_name"],
        "left_anti",
    )

    folder = OutputFolder(spark, output_path)
    with folder.commit() as txn:
        weight_rows = [
            {"feature": name, "weight": w}
            for name, w in fit(
                values_df, picks_df.filter(before_cutoff), providers
            ).items()
        ]
        txn.replace(
            "model",
            create_literal_df(spark, weight_rows, "feature: string, weight: double"),
        )
        txn.replace(
            "choices", select_best_values(values_df, load_weights(txn), providers)
        )
        txn.report.update(
            compute_agreement(txn.table("choices"), values_df, holdout_df)
        )
    return folder
