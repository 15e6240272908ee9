"""Shared SQL fragments for the DuckDB reference queries: line parsing, soft voting and profiling.

They are deliberately simple, working field by field and node by node, and share no logic with the
Spark code they verify.
"""

from __future__ import annotations

from collections.abc import Sequence

from gradewood.schema import WINE

FEATURES = ", ".join(WINE.features)
COLUMN_NAMES = str(list(WINE.columns))
IS_COMPLETE = (
    f"coalesce({' AND '.join(f'isfinite({name})' for name in WINE.features)}, false)"
)
IS_USABLE = f"{IS_COMPLETE} AND quality BETWEEN 0 AND 99"
IS_PARSABLE = "coalesce(fault, '') NOT IN ('wrong_width', 'bad_number')"
IS_DATA_LINE = r"line_no <> 1 AND NOT regexp_full_match(line_text, '[ \t\r]*')"

UPLOAD_LINES = "(SELECT DISTINCT * FROM upload_lines)"
ACCEPTED_LINES = """(
    SELECT DISTINCT upload_id, line_no, line_text
    FROM upload_lines JOIN uploads USING (upload_id) WHERE ends_with(file_name, '.csv')
)"""
USABLE_VALIDATION = f"(SELECT * FROM validation_samples WHERE {IS_USABLE})"
CURRENT_MODEL = (
    "(SELECT model_id FROM forest_models ORDER BY saved_at DESC, model_id DESC LIMIT 1)"
)


def classify_lines(lines: str) -> str:
    """Build a subquery adding trimmed `fields`, their `kinds`, the 12 columns and `fault`."""
    columns = ", ".join(
        f"numbers[{i}] AS {name}" for i, name in enumerate(WINE.columns, 1)
    )
    return rf"""(
        SELECT *, {columns},
            CASE WHEN len(fields) <> 12 THEN 'wrong_width'
                 WHEN list_contains(kinds, 'bad') THEN 'bad_number'
                 WHEN list_contains(kinds[1:11], 'missing') THEN 'missing_feature'
                 WHEN numbers[12] IS NULL OR numbers[12] NOT BETWEEN 0 AND 99
                      OR numbers[12] <> floor(numbers[12]) THEN 'bad_grade' END AS fault
        FROM (
            SELECT *, [TRY_CAST(f AS DOUBLE) FOR f IN fields] AS numbers,
                [CASE WHEN lower(f) IN ('', 'nan') THEN 'missing'
                      WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                           AND isfinite(TRY_CAST(f AS DOUBLE)) THEN 'number'
                      ELSE 'bad' END FOR f IN fields] AS kinds
            FROM (
                SELECT *,
                    [trim(f, ' "' || chr(9) || chr(13)) FOR f IN split(line_text, ';')] AS fields
                FROM {lines}
            )
        )
    )"""


def parsed(lines: str, condition: str = "true") -> str:
    """Build a subquery of classified data lines matching `condition`, replacing NaN with null."""
    cleaned_columns = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in WINE.columns
    )
    data_lines = classify_lines(f"(SELECT * FROM {lines} WHERE {IS_DATA_LINE})")
    return f"(SELECT * REPLACE ({cleaned_columns}) FROM {data_lines} WHERE {condition})"


def traverse_trees(relation: str, model_id: str = CURRENT_MODEL) -> str:
    """Build CTEs: `samples` numbers the rows; `shares` has class probabilities per visited node."""
    return f"""
        WITH RECURSIVE samples AS MATERIALIZED (
            SELECT *, row_number() OVER () AS row_id, {model_id} AS voter FROM {relation}
        ), walk AS (
            SELECT row_id, [{FEATURES}] AS x, 0 AS depth, n.*
            FROM samples JOIN forest_nodes n ON n.model_id = voter AND n.node_no = 0
            WHERE {IS_COMPLETE}
            UNION ALL
            SELECT row_id, x, depth + 1, n.*
            FROM walk w JOIN forest_nodes n ON n.model_id = w.model_id AND n.tree_no = w.tree_no
             AND n.node_no = if(x[w.feature_index + 1] <= w.threshold, w.left_child, w.right_child)
        ), shares AS (
            SELECT row_id, tree_no, depth, left_child < 0 AS is_leaf,
                generate_subscripts(class_counts, 1)::INT - 1 AS grade,
                unnest(class_counts) / list_sum(class_counts) AS share
            FROM walk
        )"""


def scored(relation: str, model_id: str = CURRENT_MODEL) -> str:
    """Build a subquery adding vote `totals` and `prediction`, both null if a feature is missing."""
    return f"""(
        {traverse_trees(relation, model_id)}, votes AS (
            SELECT row_id, list(total ORDER BY grade) AS totals, max(total) AS best
            FROM (SELECT row_id, grade, sum(share) AS total FROM shares WHERE is_leaf GROUP BY ALL)
            GROUP BY ALL
        )
        SELECT *, list_position([t >= best - 1e-9 FOR t IN totals], true) - 1 AS prediction
        FROM samples LEFT JOIN votes USING (row_id)
    )"""


def aggregate_line_counts(scored_lines: str, by: str) -> str:
    """Build a subquery counting valid, rejected and correctly predicted lines per group."""
    return f"""(
        SELECT {by}, count(*) FILTER (fault IS NULL) AS n_rows, count(fault) AS n_rejected,
            count(*) FILTER (fault IS NULL AND prediction = quality) AS n_correct,
            min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line
        FROM {scored_lines} GROUP BY ALL
    )"""


def profile_columns(relation: str, columns: Sequence[str], by: str = "") -> str:
    """Build a subquery of exact summary statistics for `columns`, optionally grouped by `by`."""
    group_key, group_by_clause = (f"{by},", f"GROUP BY {by}") if by else ("", "")
    per_column = " UNION ALL ".join(
        f"""SELECT {group_key} '{name}' AS column_name, count(v) AS n_values, avg(v) AS mean,
                stddev_samp(v) AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS q25,
                quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value
            FROM (SELECT {group_key} if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS v FROM input)
            {group_by_clause}"""
        for name in columns
    )
    return f"(WITH input AS MATERIALIZED (SELECT * FROM {relation}) {per_column})"
