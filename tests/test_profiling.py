"""Tests that compare column profiles with pandas."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from gradewood import WINE
from gradewood.operators import profiling
from gradewood.plans import duckdb_sql, profiles
from gradewood.session import create_local_df
from tests.support import collect_sorted_rows, run_sql

COLUMNS = ["distinct values", "one.hot.value", "gappy", "offset", "nothing"]


@pytest.fixture(scope="module")
def awkward():
    rng, size = np.random.default_rng(5), 9002
    values = rng.lognormal(size=size)
    non_finite = rng.choice([np.nan, np.inf, -np.inf], size)
    return pd.DataFrame(
        {
            "distinct values": values - 1,
            "one.hot.value": np.where(rng.random(size) < 0.4, 0.7, values),
            "gappy": np.where(values > 1, non_finite, values),
            "offset": 1e9 + rng.integers(0, 5, size),
            "nothing": np.nan,
            "file": np.where(np.arange(size) % 3, np.arange(size) // 3 % 1500, -1),
            "line_no": np.arange(size),
        }
    )


def assert_profile_matches(row, values):
    expected = values.replace([np.inf, -np.inf], np.nan).describe().tolist()
    actual = [
        np.nan if row[name] is None else row[name] for name in profiling.STATISTICS
    ]
    assert actual[:3] == pytest.approx(expected[:3], rel=1e-6, nan_ok=True)
    assert actual[3:] == pytest.approx(expected[3:], rel=1e-14, nan_ok=True)


def test_quartiles_are_interpolated(spark):
    df = create_local_df(spark, [(1,), (2,), (3,), (10,)], "x int")
    profile_df = profiling.exact_profile(df, ["x"])
    assert collect_sorted_rows(profile_df, *profiling.QUARTILES) == [(1.75, 2.5, 4.75)]


@pytest.mark.parametrize(
    "profile",
    [profiling.exact_profile, profiling.approx_profile, profiling.moment_profile],
)
def test_std_is_zero_for_constant_column_and_null_for_single_value(spark, profile):
    df = spark.range(1001, numPartitions=7).selectExpr(
        "0.1D same", "if(id = 3, 2, NULL) single"
    )
    assert collect_sorted_rows(
        profile(df, df.columns), "column_name", "mean", "std"
    ) == [
        ("same", 0.1, 0.0),
        ("single", 2.0, None),
    ]


@pytest.mark.parametrize(
    "profile", [profiling.exact_profile, profiling.continuous_profile]
)
@pytest.mark.parametrize("sliced", [False, True])
def test_exact_profiles_match_pandas(spark, request, awkward, profile, sliced):
    if sliced:
        request.getfixturevalue("as_if_huge")
    rows = profile(spark.createDataFrame(pa.table(awkward)), COLUMNS).collect()
    assert sorted(row.column_name for row in rows) == sorted(COLUMNS)
    for row in rows:
        assert_profile_matches(row, awkward[row.column_name])


def test_continuous_profile_is_exact_when_sampled_brackets_miss(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(profiling, "BRACKET_ERRORS", 0)
    for row in profiling.continuous_profile(
        spark.createDataFrame(awkward), COLUMNS
    ).collect():
        assert_profile_matches(row, awkward[row.column_name])


def test_slicing_preserves_null_group_key(spark, as_if_huge):
    df = spark.range(21).selectExpr("if(id < 11, NULL, 'b') AS part", "id")
    profile_df = profiling.exact_profile(df, ["id"], by=["part"])
    assert collect_sorted_rows(profile_df, "part", "n_values", "q50") == [
        (None, 11, 5.0),
        ("b", 10, 15.5),
    ]


def test_profile_per_file_handles_skewed_file_sizes(spark, awkward, as_if_huge):
    samples_df = spark.createDataFrame(pa.table(awkward))
    rows = profiling.profile_per_file(samples_df, COLUMNS, "file").collect()
    assert len(rows) == len(COLUMNS) * awkward.file.nunique()
    for row in rows:
        if row.file < 30:
            assert_profile_matches(
                row, awkward[awkward.file == row.file][row.column_name]
            )


def test_merged_sketches_of_sorted_distinct_values_stay_within_rank_error(
    spark, monkeypatch
):
    monkeypatch.setattr(profiling, "MERGE_GROUPS", 3)
    size = 1_000_000
    (row,) = profiling.approx_profile(
        spark.range(size, numPartitions=20), ["id"]
    ).collect()
    assert (row.mean, row.std) == pytest.approx(
        ((size - 1) / 2, np.arange(size).std(ddof=1))
    )
    assert all(
        abs(row[name] / size - p) <= 0.001 for name, p in profiling.QUARTILES.items()
    )


def test_approximate_quartiles_stay_within_rank_error(spark, any_data):
    parsable_sql = duckdb_sql.parsed(duckdb_sql.UPLOAD_LINES, duckdb_sql.IS_PARSABLE)
    samples_pdf = run_sql(
        f"SELECT {', '.join(WINE.columns)} FROM {parsable_sql}", any_data
    ).to_pandas()
    rows = profiles.approx_numeric_profile(spark, any_data).collect()
    assert len(rows) == 12
    for row in rows:
        values = samples_pdf[row.column_name].dropna()
        if values.empty:
            assert row[1:] == (0, *[None] * 7)
            continue
        expected = len(values), values.mean(), values.std(), values.min(), values.max()
        assert (*row[1:5], row.max_value) == pytest.approx(expected)
        tolerance = 0.001 + 1 / len(values)
        for name, p in profiling.QUARTILES.items():
            assert (
                (values < row[name]).mean() - tolerance
                <= p
                <= (values <= row[name]).mean() + tolerance
            )
