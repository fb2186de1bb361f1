"""Model prediction queries. Each model is trained on data before a cutoff and evaluated on the rest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from firmfold.learning.candidate_choice import train_candidate_ranker
from firmfold.learning.category_fill import train_category_classifier
from firmfold.learning.refill_yield import train_yield_model
from firmfold.runtime import new_scratch_path
from firmfold.sources.tables import (
    read_catalog,
    read_table,
    read_tables,
    read_repartitioned_sheet,
)

TRAINING_CUTOFF = datetime(2026, 5, 1)


def learned_candidate_choice(
    spark: SparkSession, tables: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the candidate that a review would most likely select for each company and attribute."""
    candidates, reviews = read_tables(
        spark, tables, "candidate_rows", "review_responses"
    )
    folder = train_candidate_ranker(
        candidates,
        reviews,
        read_catalog(spark, tables),
        new_scratch_path(spark, "choice"),
        cutoff,
    )
    return folder.table("choices").select(
        "company_name", "sr_no", "row_id", "value", "source"
    )


def learned_category_fill(
    spark: SparkSession, tables: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return each sheet record's predicted category alongside its existing category, if valid."""
    folder = train_category_classifier(
        read_repartitioned_sheet(spark, tables),
        new_scratch_path(spark, "categories"),
        cutoff,
    )
    return folder.table("suggestions").select(
        "row_no", "label", "predicted", "confidence"
    )


def learned_refill_yield(
    spark: SparkSession, tables: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that a refill request returns a usable value, per provider and attribute."""
    answers = read_table(spark, tables, "refill_answers")
    folder = train_yield_model(
        answers, read_catalog(spark, tables), new_scratch_path(spark, "yield"), cutoff
    )
    return folder.table("yields").select("provider", "sr_no", "probability")
