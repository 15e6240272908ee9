"""Summary statistics for the sample tables and uploaded files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gradewood.functions.values import is_valid_grade
from gradewood.operators import audits, drift, parsing, profiling, uploads
from gradewood.plans import duckdb_sql as sql
from gradewood.schema import WINE
from gradewood.session import create_local_df
from gradewood.sources.catalog import read_table, read_uploads
from gradewood.sources.scratch import ScratchDir, materialize

ORDER_LINE_AMOUNTS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
DATASETS = ("training", "validation", "test")


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per training column."""
    return profiling.exact_profile(
        read_table(spark, data_dir, "training_samples"), WINE.columns
    )


TRAINING_PROFILE_SQL = f"FROM {sql.profile_columns('training_samples', WINE.columns)}"


def profile_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature by grade to show which features separate the grades."""
    labelled_samples = read_table(spark, data_dir, "training_samples").filter(
        is_valid_grade(WINE.label)
    )
    return profiling.exact_profile(labelled_samples, WINE.features, by=[WINE.label])


PROFILE_BY_GRADE_SQL = f"""
FROM {sql.profile_columns("training_samples WHERE quality BETWEEN 0 AND 99", WINE.features, "quality")}
"""


def profile_any_numeric_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "lineitem",
    columns: Sequence[str] = ORDER_LINE_AMOUNTS,
) -> DataFrame:
    """Compute an exact profile of any table's numeric columns, including high-cardinality ones."""
    return profiling.continuous_profile(read_table(spark, data_dir, table), columns)


ORDER_LINE_PROFILE_SQL = f"FROM {sql.profile_columns('lineitem', ORDER_LINE_AMOUNTS)}"


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all parsable uploaded lines together, with a quartile rank error of at most 0.1%."""
    parsed = uploads.parse_distinct_lines(read_table(spark, data_dir, "upload_lines"))
    return profiling.approx_profile(parsing.parsable_samples(parsed), WINE.columns)


def profile_per_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of each accepted upload, even when upload sizes are skewed."""
    parsed = uploads.parse_accepted_lines(*read_uploads(spark, data_dir))
    with ScratchDir(spark) as scratch:
        samples = scratch.keep(parsing.parsable_samples(parsed))
        return materialize(
            profiling.profile_per_file(samples, WINE.columns, uploads.UPLOAD_ID)
        )


PROFILE_PER_UPLOAD_SQL = f"""
FROM {sql.profile_columns(sql.parsed(sql.ACCEPTED_LINES, sql.IS_PARSABLE), WINE.columns, "upload_id")}
"""


def compare_dataset_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training, validation and test files, with mean shifts relative to training."""
    parsed = parsing.parse_lines(_read_datasets(spark, data_dir, DATASETS, "lines"))
    # A null placeholder row keeps an empty dataset in the output without affecting any statistic.
    placeholders = create_local_df(
        spark, [(name,) for name in DATASETS], "dataset string"
    )
    samples = parsing.parsable_samples(parsed).unionByName(
        placeholders, allowMissingColumns=True
    )
    profiles = profiling.exact_profile(samples, WINE.columns, by=["dataset"])
    return drift.with_mean_shift(profiles, "dataset", baseline="training")


_DATASET_SAMPLES = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS dataset, * FROM {sql.parsed(f'{name}_lines', sql.IS_PARSABLE)} "
    f"UNION ALL BY NAME SELECT '{name}' AS dataset"
    for name in DATASETS
)
DATASET_PROFILES_SQL = f"""
WITH profiles AS {sql.profile_columns(f"({_DATASET_SAMPLES})", WINE.columns, "dataset")}
SELECT p.*, (p.mean - t.mean) / nullif(t.std, 0) AS mean_shift
FROM profiles p JOIN profiles t ON t.column_name = p.column_name AND t.dataset = 'training'
"""


def upload_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feature with the largest mean shift from training for each accepted upload.

    Uses valid lines only. This exposes wrong units and swapped columns, which parse without error.
    """
    upload_samples = parsing.valid_samples(
        uploads.parse_accepted_lines(*read_uploads(spark, data_dir))
    )
    parsed_training = parsing.parse_lines(read_table(spark, data_dir, "training_lines"))
    baseline = parsing.valid_samples(parsed_training)
    return drift.largest_mean_shift(
        upload_samples, baseline, WINE.features, uploads.UPLOAD_ID
    )


UPLOAD_DRIFT_SQL = f"""
SELECT DISTINCT ON (upload_id) upload_id, u.n_values AS n_rows,
    if(t.std > 0, column_name, NULL) AS column_name, (u.mean - t.mean) / nullif(t.std, 0) mean_shift
FROM {sql.profile_columns(sql.parsed(sql.ACCEPTED_LINES, "fault IS NULL"), WINE.features, "upload_id")} u
JOIN {sql.profile_columns(sql.parsed("training_lines", "fault IS NULL"), WINE.features)} t
    USING (column_name)
ORDER BY upload_id, abs(mean_shift) DESC NULLS LAST,
    list_position({sql.COLUMN_NAMES}, t.column_name)
"""


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive column's type, row count, and counts of present and missing values."""
    return audits.completeness_report(read_table(spark, data_dir, "archive_samples"))


COMPLETENESS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no,
            '{"int" if name == WINE.label else "double"}' AS data_type, count(*) AS n_rows,
            count(*) FILTER ({name} IS NULL) AS n_null,
            count(*) FILTER (NOT isfinite({name}::DOUBLE)) AS n_not_finite,
            count(*) FILTER (isfinite({name}::DOUBLE)) AS n_present
        FROM archive_samples""" for position, name in enumerate(WINE.columns)
)


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class counts, invalid labels and the majority-class baseline accuracy."""
    samples = _read_datasets(spark, data_dir, ("training", "validation"), "samples")
    return audits.label_distribution(samples, WINE.label, by=["dataset"])


GRADE_DISTRIBUTION_SQL = """
SELECT *, if(is_grade, n_rows / sum(n_rows) OVER (PARTITION BY dataset, is_grade), NULL) AS share,
    is_grade AND row_number() OVER (PARTITION BY dataset, is_grade ORDER BY -n_rows, quality) = 1
        AS is_majority
FROM (
    SELECT dataset, quality, count(*) AS n_rows, quality BETWEEN 0 AND 99 AS is_grade
    FROM (
        SELECT 'training' AS dataset, quality FROM training_samples
        UNION ALL SELECT 'validation', quality FROM validation_samples
    ) WHERE quality IS NOT NULL GROUP BY ALL
)
"""


def _read_datasets(
    spark: SparkSession, data_dir: str, datasets: Sequence[str], kind: str
) -> DataFrame:
    """Union the `<dataset>_<kind>` tables, adding a `dataset` column to identify the source."""
    tables = (
        read_table(spark, data_dir, f"{name}_{kind}").withColumn("dataset", lit(name))
        for name in datasets
    )
    return reduce(DataFrame.unionByName, tables)
