"""Tests that the models beat their baselines on held-out data and that this data never leaks into training."""

import pytest
from pyspark.sql import functions as F

from firmfold.functions.literals import timestamp_ntz_literal
from firmfold.learning.candidate_choice import train_candidate_ranker, load_weights
from firmfold.learning.category_fill import (
    CATEGORIES,
    train_category_classifier,
    predict_categories,
)
from firmfold.learning.refill_yield import train_yield_model
from firmfold.queries.learning import TRAINING_CUTOFF
from firmfold.sources.tables import (
    read_candidates,
    read_catalog,
    read_sheet,
    read_table,
)
from tests.support import (
    NOON,
    make_answer,
    make_candidate,
    get_data_dir,
    frame,
    collect_sorted_rows,
)


@pytest.fixture
def tables():
    return get_data_dir("sf0.01")


def is_before_training_cutoff(time_column):
    return F.col(time_column) < timestamp_ntz_literal(TRAINING_CUTOFF)


def test_ranker_beats_rule_baseline_on_review_agreement(spark, tables, output):
    (candidates_df, catalog), reviews_df = read_candidates(spark, tables), read_table(
        spark, tables, "review_responses"
    )
    result = train_candidate_ranker(
        candidates_df, reviews_df, catalog, output, TRAINING_CUTOFF
    )
    assert result.report["test_cases"] >= 200
    assert result.report["model_agreement"] >= result.report["rule_agreement"] + 0.15
    columns = ["row_id", "company_name", "value", "source"]
    assert (
        result.table("choices")
        .select(*columns)
        .subtract(candidates_df.select(*columns))
        .isEmpty()
    )
    train_only_result = train_candidate_ranker(
        candidates_df,
        reviews_df.filter(is_before_training_cutoff("received_at")),
        catalog,
        output + "2",
        TRAINING_CUTOFF,
    )
    assert load_weights(train_only_result) == pytest.approx(load_weights(result))


def test_ranker_falls_back_to_rule_without_reviews(spark, catalog, output):
    rows = [
        make_candidate(1, "1", "a"),
        make_candidate(2, "1", " longer ", source=None),
        make_candidate(3, "2", "n/a"),
        make_candidate(4, None, "x"),
    ]
    candidates_df = frame(spark, "candidate_rows", rows)
    reviews_df = frame(spark, "review_responses", [])
    result = train_candidate_ranker(
        candidates_df, reviews_df, catalog, output, TRAINING_CUTOFF
    )
    assert collect_sorted_rows(result.table("choices"), "sr_no", "value", "source") == [
        (1, " longer ", None)
    ]


def test_category_classifier_beats_majority_baseline_and_ignores_labels_after_cutoff(
    spark, tables, output
):
    sheet_df = read_sheet(spark, tables)
    result = train_category_classifier(sheet_df, output, TRAINING_CUTOFF)
    assert result.report["test_cases"] >= 40
    assert result.report["accuracy"] >= result.report["baseline_accuracy"] + 0.2
    predictions = collect_sorted_rows(
        result.table("suggestions"), "row_no", "predicted", "confidence"
    )
    assert len(predictions) == sheet_df.count()
    assert all(
        category in CATEGORIES and 0.2 <= confidence <= 1
        for _, category, confidence in predictions
    )
    relabelled_df = sheet_df.withColumn(
        "category",
        F.when(is_before_training_cutoff("exported_at"), F.col("category")).otherwise(
            "Investor"
        ),
    )
    relabelled_result = train_category_classifier(
        relabelled_df, output + "2", TRAINING_CUTOFF
    )
    assert collect_sorted_rows(
        relabelled_result.table("suggestions"), "row_no", "predicted"
    ) == [row[:2] for row in predictions]


def test_category_prediction_requires_training_rows_but_not_feature_values(spark):
    schema = "row_no long, company_id long, exported_at timestamp_ntz, category string, size string"
    sheet_df = frame(
        spark, schema, [(1, 1, NOON, " SMB ", None), (2, 2, NOON, "smb", "9" * 400)]
    )
    columns = ("row_no", "label", "predicted", "confidence")
    assert collect_sorted_rows(predict_categories(sheet_df, sheet_df), *columns) == [
        (1, "SMB", "SMB", 1),
        (2, None, "SMB", 1),
    ]
    predictions = collect_sorted_rows(
        predict_categories(sheet_df, sheet_df.limit(0)), *columns
    )
    assert predictions == [(1, "SMB", None, None), (2, None, None, None)]


def test_yield_model_beats_overall_rate_baseline_and_ignores_answers_after_cutoff(
    spark, tables, output
):
    answers_df = read_table(spark, tables, "refill_answers")
    catalog = read_catalog(spark, tables)
    result = train_yield_model(answers_df, catalog, output, TRAINING_CUTOFF)
    assert result.report["test_cases"] >= 500
    assert result.report["error"] <= 0.85 * result.report["baseline_error"]
    train_only_result = train_yield_model(
        answers_df.filter(is_before_training_cutoff("answered_at")),
        catalog,
        output + "2",
        TRAINING_CUTOFF,
    )
    columns = ("provider", "sr_no", "probability")
    assert collect_sorted_rows(
        train_only_result.table("yields"), *columns
    ) == collect_sorted_rows(result.table("yields"), *columns)


def test_yield_model_scores_attributes_unseen_in_training(spark, catalog, output):
    answers = [make_answer(1, 1, "collect", "```\nN/A```")] * 5 + [
        make_answer(2, 2, "collect", "1999"),
        make_answer(3, 99, "collect", ""),
    ]
    result = train_yield_model(
        frame(spark, "refill_answers", answers), catalog, output, TRAINING_CUTOFF
    )
    (_, request_count, failed_prob), (_, _, succeeded_prob), (_, _, unseen_prob) = (
        collect_sorted_rows(result.table("yields"), "sr_no", "asked", "probability")
    )
    assert request_count == 1
    assert 0 < failed_prob < unseen_prob == 0.5 < succeeded_prob < 1
