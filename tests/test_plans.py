"""Tests that compare every deterministic query with its DuckDB reference SQL."""

import pytest

from gradewood.plans import (
    evaluation,
    ingestion,
    predictions,
    profiles,
    streams,
    submissions,
)
from tests.support import assert_matches_sql

STATEMENTS = {
    ingestion.ingest_uploads: ingestion.UPLOADED_SAMPLES_SQL,
    ingestion.quarantine_bad_lines: ingestion.BAD_LINES_SQL,
    ingestion.upload_intake_check: ingestion.INTAKE_CHECK_SQL,
    ingestion.numeric_coercion_report: ingestion.COERCION_REPORT_SQL,
    ingestion.upload_column_info: ingestion.COLUMN_INFO_SQL,
    ingestion.assemble_feature_vectors: ingestion.FEATURE_VECTORS_SQL,
    profiles.numeric_profile: profiles.TRAINING_PROFILE_SQL,
    profiles.profile_by_grade: profiles.PROFILE_BY_GRADE_SQL,
    profiles.profile_any_numeric_table: profiles.ORDER_LINE_PROFILE_SQL,
    profiles.profile_per_upload: profiles.PROFILE_PER_UPLOAD_SQL,
    profiles.compare_dataset_profiles: profiles.DATASET_PROFILES_SQL,
    profiles.upload_drift_report: profiles.UPLOAD_DRIFT_SQL,
    profiles.column_completeness: profiles.COMPLETENESS_SQL,
    profiles.grade_distribution: profiles.GRADE_DISTRIBUTION_SQL,
    predictions.predict_class_probabilities: predictions.CLASS_PROBABILITIES_SQL,
    predictions.preview_scored_rows: predictions.SCORED_PREVIEW_SQL,
    predictions.score_ungraded_samples: predictions.UNGRADED_PREDICTIONS_SQL,
    predictions.export_scored_csv: predictions.SCORED_ARCHIVE_SQL,
    predictions.score_test_files: predictions.SCORED_TEST_LINES_SQL,
    predictions.score_unlabelled_files: predictions.SCORED_UNLABELLED_LINES_SQL,
    evaluation.validate_published_model: evaluation.VALIDATION_METRICS_SQL,
    evaluation.evaluate_test_files: evaluation.FILE_RESULTS_SQL,
    evaluation.per_grade_f1: evaluation.GRADE_SCORES_SQL,
    evaluation.accuracy_by_confidence: evaluation.CONFIDENCE_CURVE_SQL,
    evaluation.select_best_stored_model: evaluation.MODEL_RANKING_SQL,
    evaluation.accuracy_by_tree_count: evaluation.TREE_COUNT_CURVE_SQL,
    evaluation.accuracy_by_depth: evaluation.DEPTH_CURVE_SQL,
    evaluation.copy_and_describe_models: evaluation.MODEL_DESCRIPTIONS_SQL,
    submissions.score_uploads: submissions.SCORED_UPLOADS_SQL,
    submissions.answer_uploads_in_full: submissions.FULL_RESPONSES_SQL,
    submissions.upload_f1_report: submissions.UPLOAD_RESULTS_SQL,
    submissions.replace_reuploaded_files: submissions.LATEST_SCORED_FILES_SQL,
    submissions.confusion_matrix: submissions.CONFUSION_SQL,
    submissions.score_uploads_with_model_at_arrival: submissions.SCORES_AT_ARRIVAL_SQL,
    streams.stream_score_uploads: streams.LINES_WITH_UPLOAD_F1_SQL,
    streams.stream_upload_f1: streams.UPLOAD_F1_SQL,
    streams.stream_daily_accuracy: streams.DAILY_ACCURACY_SQL,
    streams.stream_running_profile: streams.MEASUREMENT_PROFILE_SQL,
    streams.stream_score_ungraded: streams.LATEST_PREDICTIONS_SQL,
}
SIZE_DEPENDENT = [
    ingestion.ingest_uploads,
    profiles.numeric_profile,
    profiles.profile_per_upload,
    evaluation.evaluate_test_files,
    submissions.score_uploads,
    submissions.replace_reuploaded_files,
    submissions.score_uploads_with_model_at_arrival,
    streams.stream_daily_accuracy,
]


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql(spark, query, any_data):
    assert_matches_sql(query(spark, any_data), STATEMENTS[query], any_data)


@pytest.mark.parametrize("query", SIZE_DEPENDENT)
def test_large_input_code_paths_match_sql(spark, query, odd_data, as_if_huge):
    assert_matches_sql(query(spark, odd_data), STATEMENTS[query], odd_data)


@pytest.mark.parametrize(
    "query",
    [
        evaluation.select_best_stored_model,
        evaluation.copy_and_describe_models,
        submissions.score_uploads_with_model_at_arrival,
    ],
)
def test_models_are_batched_when_total_nodes_exceed_limit(
    spark, query, odd_data, monkeypatch
):
    monkeypatch.setattr("gradewood.forest.MAX_NODES", 6)
    monkeypatch.setattr("gradewood.sources.registry.NODES_PER_GROUP", 2)
    assert_matches_sql(query(spark, odd_data), STATEMENTS[query], odd_data)
