"""Tests for the query plan properties needed to scale to large inputs."""

import re

import pytest

from gradewood import SampleSchema, session
from gradewood.operators import features, joins, parsing, ranges, scoring, uploads
from gradewood.plans import ingestion, profiles, samples, submissions
from gradewood.sources.catalog import read_table, read_uploads
from gradewood.sources.model_store import load_forest
from tests.support import assert_matches_sql, physical_plan, collect_sorted_rows


def get_shuffle_keys(df):
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", physical_plan(df))
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_filters_do_not_duplicate_line_splitting_or_scoring(spark, sample_data):
    valid_df = parsing.valid_samples(
        parsing.parse_lines(read_table(spark, sample_data, "test_lines"))
    )
    scored_df = scoring.predict(valid_df, load_forest(spark, sample_data))
    plan = physical_plan(scored_df.filter("prediction > 5"))
    assert (plan.count("split("), plan.count("ArrowEvalPython")) == (1, 1)
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "query", [samples.exact_sample, samples.oversample_training_set]
)
def test_exact_sampling_avoids_sort_and_shuffle(spark, sample_data, query):
    plan = physical_plan(query(spark, sample_data))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan and "Sort" not in plan


@pytest.mark.parametrize(
    "query",
    [
        submissions.upload_f1_report,
        submissions.confusion_matrix,
        submissions.score_uploads_with_model_at_arrival,
        ingestion.upload_column_info,
    ],
)
def test_upload_reports_shuffle_bitmasks_not_line_text(spark, sample_data, query):
    keys = get_shuffle_keys(query(spark, sample_data))
    assert any("word" in key for key in keys)
    assert not any("line_text" in key for key in keys)


@pytest.mark.parametrize(("most_per_core", "is_spread"), [(2**30, True), (1, False)])
def test_scan_is_repartitioned_only_within_size_limit(
    spark, sample_data, monkeypatch, most_per_core, is_spread
):
    monkeypatch.setattr(session, "MIN_SPREAD_BYTES", 1)
    monkeypatch.setattr(session, "MAX_SPREAD_BYTES", most_per_core)
    report_df = submissions.upload_f1_report(spark, sample_data)
    assert any("line_text" in key for key in get_shuffle_keys(report_df)) == is_spread
    assert_matches_sql(report_df, submissions.UPLOAD_RESULTS_SQL, sample_data)


def test_large_uploads_table_uses_salted_join(spark, sample_data, as_if_huge):
    uploads_df, lines_df = read_uploads(spark, sample_data)
    joined_df = joins.join_lines(lines_df, uploads_df, "upload_id")
    assert "Broadcast" not in physical_plan(joined_df)
    assert get_shuffle_keys(joined_df)[0] == "upload_id, _salt"


def test_deduplication_and_join_share_one_text_shuffle(spark, sample_data, as_if_huge):
    def count_text_shuffles(node):
        has_text = re.search("string|binary", node.schemaString()) is not None
        children = (node.children().apply(n) for n in range(node.children().size()))
        return (has_text and node.nodeName() == "Exchange") + sum(
            map(count_text_shuffles, children)
        )

    parsed_df = uploads.parse_accepted_lines(*read_uploads(spark, sample_data))
    assert (
        count_text_shuffles(
            parsed_df._jdf.queryExecution().executedPlan().initialPlan()
        )
        == 1
    )
    assert "ReadSchema: struct<upload_id:bigint,line_no:bigint>" in physical_plan(
        parsed_df
    )
    assert "Broadcast" not in physical_plan(parsed_df)


def test_broadcast_enforces_row_limit_for_compressed_files(
    spark, sample_data, monkeypatch
):
    uploads_df = read_table(spark, sample_data, "uploads")
    assert session.can_broadcast(uploads_df)
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", uploads_df.count() - 1)
    assert not session.can_broadcast(uploads_df)


@pytest.mark.parametrize("max_buckets", [3, 1000])
def test_narrow_id_ranges_are_pushed_down_to_scan(
    spark, sample_data, monkeypatch, max_buckets
):
    monkeypatch.setattr(ranges, "MAX_RANGES", 3)
    monkeypatch.setattr(ranges, "MAX_BUCKETS", max_buckets)
    ids_df = spark.range(-9, 1000).toDF("upload_id")
    range_filter = ranges.build_range_filter(
        ids_df.filter("upload_id IN (-5, 3, 5, 900, 901)"), "upload_id"
    )
    assert collect_sorted_rows(ids_df.filter(range_filter)) == [
        (n,) for n in (-5, 3, 4, 5, 900, 901)
    ]
    _, lines_df = read_uploads(spark, sample_data)
    assert "Or(And(GreaterThanOrEqual(upload_id" in physical_plan(
        lines_df.filter(range_filter)
    )


def test_validating_many_derived_columns_avoids_constraint_explosion(spark):
    def count_constraints(df):
        return df._jdf.queryExecution().optimizedPlan().constraints().size()

    schema = SampleSchema([f"f{n}" for n in range(12)], "id")
    derived_df = spark.range(5).selectExpr(
        "id", *(f"sqrt(id + {n}) AS f{n}" for n in range(12))
    )
    for row_filter in (features.usable_rows, features.unusable_rows):
        assert count_constraints(row_filter(derived_df, schema)) < 100


def test_grade_distribution_reads_only_label_column(spark, sample_data):
    plan = physical_plan(profiles.grade_distribution(spark, sample_data))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {"struct<quality:int>"}
