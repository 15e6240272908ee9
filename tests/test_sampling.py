"""Tests for exact, keyless and approximate sampling."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from gradewood.functions.draws import assign_fold, seeded_hash
from gradewood.operators import sampling
from gradewood.plans import duckdb_sql, evaluation, profiles, samples
from gradewood.session import create_local_df
from gradewood.sources.catalog import read_table
from tests.support import NAN, collect_sorted_rows, run_sql


def is_within_tolerance(count, size, fraction):
    return abs(count - fraction * size) <= 3 * math.sqrt(size) + 1


@pytest.mark.parametrize(("size", "drawn"), [(0, 0), (1, 0), (2, 1), (4, 2), (160, 64)])
def test_sample_size_is_exact(spark, size, drawn):
    result = sampling.draw_exact_sample(spark.range(size), ["id"])
    assert (result.n_rows, result.n_drawn, result.sample().count()) == (
        size,
        drawn,
        drawn,
    )


@pytest.mark.parametrize("fraction", [0.001, 0.4, 1.0])
def test_hash_prefix_narrowing_matches_full_sort(spark, as_if_huge, fraction):
    df = spark.range(1000)
    expected_df = df.orderBy(seeded_hash(["id"], 7, "draw")).limit(
        round(1000 * fraction)
    )
    assert collect_sorted_rows(
        sampling.draw_exact_sample(df, ["id"], fraction, seed=7).sample()
    ) == collect_sorted_rows(expected_df)


def test_sample_is_uniform_and_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(20_000)
    baseline = collect_sorted_rows(sampling.draw_exact_sample(df, ["id"]).sample())
    assert baseline == collect_sorted_rows(
        sampling.draw_exact_sample(df.repartition(7), ["id"]).sample()
    )
    assert all(
        is_within_tolerance(n, 2000, 0.4)
        for n in Counter(key // 2000 for (key,) in baseline).values()
    )
    reseeded = collect_sorted_rows(
        sampling.draw_exact_sample(df, ["id"], seed=43).sample()
    )
    assert is_within_tolerance(len(set(baseline) & set(reseeded)), len(baseline), 0.4)


def test_sample_is_independent_of_folds_with_same_seed(spark):
    sample_df = sampling.draw_exact_sample(spark.range(30_000), ["id"], seed=1).sample()
    fold_counts = collect_sorted_rows(
        sample_df.groupBy(assign_fold(["id"], 3, seed=1).alias("fold")).count()
    )
    assert [fold for fold, _ in fold_counts] == [0, 1, 2]
    assert all(is_within_tolerance(count, 12_000, 1 / 3) for _, count in fold_counts)


def test_rejects_invalid_fraction_and_duplicate_keys(spark):
    with pytest.raises(ValueError, match="fraction"):
        sampling.draw_exact_sample(spark.range(5), ["id"], fraction=1.5)
    with pytest.raises(ValueError, match="unique key"):
        sampling.draw_exact_sample(spark.range(5).withColumn("id", lit(1)), ["id"])


def test_duplicates_are_numbered_from_zero_even_when_split_into_runs(spark, as_if_huge):
    rows = [(None, 1.0)] * 10 + [(1.0, None)] * 3 + [(NAN, NAN)] * 6
    actual = collect_sorted_rows(
        sampling.number_duplicates(create_local_df(spark, rows, "a double, b double"))
    )
    assert [number for *_, number in actual] == [*range(10), *range(3), *range(6)]


def test_keyless_oversampling_preserves_negative_zero(spark):
    df = create_local_df(spark, [(0.0,), (-0.0,), (-0.0,), (None,)], "x double")
    doubled_rows = sampling.oversample_keyless(df, fraction=1).collect()
    assert (
        sorted(str(row.x) for row in doubled_rows)
        == ["-0.0"] * 4 + ["0.0"] * 2 + ["None"] * 2
    )
    assert sampling.oversample_keyless(df, fraction=0.5).count() == 6


def test_keyless_duplicates_are_sampled_independently(spark):
    skewed_df = spark.range(9000).selectExpr("if(id < 6000, id DIV 2, -1) AS value")
    oversampled_df = sampling.oversample_keyless(skewed_df)
    counts = dict(oversampled_df.groupBy("value").count().collect())
    assert sum(counts.values()) == 12_600
    assert is_within_tolerance(counts.pop(-1), 3000, 1.4)
    count_histogram = Counter(counts.values())
    assert set(count_histogram) == {2, 3, 4}
    assert is_within_tolerance(count_histogram[3], 3000, 0.48)


def test_bernoulli_sample_is_stable_as_input_grows(spark):
    small, large = (
        collect_sorted_rows(sampling.bernoulli_sample(spark.range(n), ["id"]))
        for n in (900, 5000)
    )
    assert small == [row for row in large if row[0] < 900]


def test_oversampling_appends_exact_sample_unchanged(spark, any_data):
    training_df = read_table(spark, any_data, "training_samples")
    oversampled_df = samples.oversample_training_set(spark, any_data)
    originals, copies = (
        collect_sorted_rows(oversampled_df.filter(f"copy_no = {n}").drop("copy_no"))
        for n in (0, 1)
    )
    assert repr(originals) == repr(collect_sorted_rows(training_df))
    assert repr(copies) == repr(
        collect_sorted_rows(samples.exact_sample(spark, any_data))
    )
    assert len({row[0] for row in copies}) == round(0.4 * len(originals))
    assert set(map(repr, copies)) <= set(map(repr, originals))


def test_oversampled_archive_contains_each_row_once_or_twice(spark, any_data):
    before = Counter(
        map(repr, collect_sorted_rows(read_table(spark, any_data, "archive_samples")))
    )
    after = Counter(
        map(
            repr, collect_sorted_rows(samples.oversample_keyless_table(spark, any_data))
        )
    )
    assert after.total() == before.total() + round(0.4 * before.total())
    assert after.keys() == before.keys()
    assert all(count <= after[row] <= 2 * count for row, count in before.items())


def test_approx_sample_returns_fraction_of_distinct_data_lines(spark, any_data):
    statement = f"FROM {duckdb_sql.UPLOAD_LINES} WHERE {duckdb_sql.IS_DATA_LINE}"
    lines = {tuple(row.values()) for row in run_sql(statement, any_data).to_pylist()}
    sampled_rows = collect_sorted_rows(samples.approx_sample(spark, any_data))
    assert len(sampled_rows) == len(lines.intersection(sampled_rows))
    assert is_within_tolerance(len(sampled_rows), len(lines), 0.4)


def test_oversampled_profile_is_close_to_original_profile(spark, sample_data):
    original_profile = {
        row.column_name: row
        for row in profiles.numeric_profile(spark, sample_data).collect()
    }
    oversampled_profile = samples.oversampled_profile(spark, sample_data).collect()
    assert len(oversampled_profile) == 12
    for row in oversampled_profile:
        baseline = original_profile[row.column_name]
        assert row.n_rows == 1400
        assert (row.min_value, row.max_value) == (
            baseline.min_value,
            baseline.max_value,
        )
        assert abs(row.mean - baseline.mean) <= 3 * baseline.std / math.sqrt(
            baseline.n_values
        )
        assert row.std == pytest.approx(baseline.std, rel=0.25)


def test_sampled_accuracy_is_close_to_full_accuracy(spark, sample_data, empty_data):
    exact = max(evaluation.accuracy_by_depth(spark, sample_data).collect())
    estimate = samples.sampled_accuracy_estimate(spark, sample_data).first()
    assert (estimate.n_rows, estimate.n_sampled) == (
        exact.n_rows,
        round(0.4 * exact.n_rows),
    )
    assert abs(estimate.accuracy_estimate - exact.accuracy) <= 2 / math.sqrt(
        estimate.n_sampled
    )
    assert collect_sorted_rows(
        samples.sampled_accuracy_estimate(spark, empty_data)
    ) == [(0, 0, 0, None)]
