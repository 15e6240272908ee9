"""Test data builders, pure-Python reference implementations, and result comparison helpers."""

from __future__ import annotations

import json
import math
import random
import re
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradewood import WINE, ForestParams
from gradewood.forest import NODE_COLUMNS
from gradewood.sources.catalog import SCHEMAS

HEADER = ";".join(WINE.columns)
EDGE_CASE_FILE_NAMES = (
    ".csv",
    ".old/a:b/d.csv",
    "_b.csv",
    "_lab/c.csv",
    "a.csv",
    "lot 12:30.csv",
)
NAN, INF = math.nan, math.inf
SMALL_FOREST = ForestParams(num_trees=3, max_depth=3, feature_subset="all")
OTHER_SCHEMAS = {
    "lineitem": "l_quantity double, l_extendedprice double, l_discount double, l_tax double"
}


def make_timestamp(day: int, hours: float = 0) -> datetime:
    return datetime(2025, 3, day, tzinfo=timezone.utc) + timedelta(hours=hours)


def features(alcohol: float | None = 9.0, acidity: float | None = 7.0) -> list:
    return [acidity, 0.5, 0.0, 2.0, 0.1, 12.0, 40.0, 0.997, 3.3, 0.6, alcohol]


def make_line(quality: object = 5, alcohol: object = 9.0, acidity: object = 7.0) -> str:
    return ";".join(map(str, [*features(alcohol, acidity), quality]))


def learnable_samples(count: int, seed: int = 0) -> list[list]:
    """Generate 12-column samples whose grade is determined by their alcohol value."""
    rng = random.Random(seed)
    pairs = [(rng.uniform(8, 14), rng.uniform(5, 9)) for _ in range(count)]
    return [
        [*features(alcohol, acidity), int(alcohol / 2) + 1]
        for alcohol, acidity in pairs
    ]


def learnable_lines(count: int, seed: int = 0) -> list[str]:
    return [";".join(map(str, sample)) for sample in learnable_samples(count, seed)]


def number_lines(key: object, *lines: str) -> list[tuple]:
    return [(key, line_no, line) for line_no, line in enumerate(lines, 1)]


def write_file(path: Path, *lines: str, end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())


def add_rows(data_dir: Path | str, table_name: str, rows: list) -> None:
    """Append rows to a table in `data_dir` as a new Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL((SCHEMAS | OTHER_SCHEMAS)[table_name]))
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def make_stump(
    feature_index: int, threshold: float, left: dict, right: dict, num_classes: int = 8
) -> list[tuple]:
    """Build a decision stump with the given per-grade leaf weights and non-contiguous node IDs."""
    left_counts, right_counts = (
        [float(leaf.get(g, 0)) for g in range(num_classes)] for leaf in (left, right)
    )
    root_counts = [a + b for a, b in zip(left_counts, right_counts)]
    return [
        (0, 7, 3, feature_index, threshold, root_counts, 9, 0.5, 0.1),
        (7, -1, -1, -1, 0.0, left_counts, 4, 0.0, -1.0),
        (3, -1, -1, -1, 0.0, right_counts, 5, 0.0, -1.0),
    ]


def make_model_rows(
    model_id: int, saved_at: datetime, *trees: list[tuple]
) -> tuple[tuple, list[tuple]]:
    """Build the `forest_models` row and the `forest_nodes` rows for a model."""
    metadata = {
        "uid": "same-for-all",
        "timestamp": 0,
        "numFeatures": 11,
        "numClasses": len(trees[0][0][5]),
        "numTrees": len(trees),
        "paramMap": {"maxDepth": 2} if model_id % 2 else {"impurity": "entropy"},
        "defaultParamMap": {"numTrees": 20, "maxDepth": 5, "impurity": "gini"},
    }
    nodes = [
        (model_id, tree_no, *node)
        for tree_no, tree in enumerate(trees)
        for node in tree
    ]
    return (model_id, saved_at, json.dumps(metadata)), nodes


def make_node_table(*trees: list[tuple]) -> pa.Table:
    rows = [(tree_no, *node) for tree_no, tree in enumerate(trees) for node in tree]
    return pa.Table.from_pylist([dict(zip(NODE_COLUMNS, row)) for row in rows])


def reference_soft_vote(
    nodes: list[dict], sample: list[float]
) -> tuple[int, list[float]]:
    """Traverse each tree node by node and return the soft-vote prediction and class scores."""
    nodes_by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}
    scores = [0.0] * len(nodes[0]["class_counts"])
    for node in (node for node in nodes if node["node_no"] == 0):
        while node["left_child"] >= 0:
            goes_left = sample[node["feature_index"]] <= node["threshold"]
            node = nodes_by_key[
                node["tree_no"], node["left_child" if goes_left else "right_child"]
            ]
        counts = node["class_counts"]
        scores = [score + count / sum(counts) for score, count in zip(scores, counts)]
    return (
        next(g for g, score in enumerate(scores) if score >= max(scores) - 1e-9),
        scores,
    )


def reference_parse(line: str) -> tuple[str | None, list | None]:
    """Parse a line field by field and return its fault code and, if parsable, its values."""
    fields = [field.strip(' \t\r"') for field in line.split(";")]
    if len(fields) != 12:
        return "wrong_width", None
    values = []
    for field in fields:
        is_number = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", field
        )
        if field.lower() in ("", "nan"):
            values.append(None)
        elif is_number and math.isfinite(float(field)):
            values.append(float(field))
        else:
            return "bad_number", None
    if None in values[:11]:
        return "missing_feature", values
    return (None if values[11] in range(100) else "bad_grade"), values


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*(columns or "*")).collect()), key=_sort_key)


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == tuple(map(_approx, expected_row))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    """Return a sort key that orders nulls first and NaN last."""
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _approx(value: object) -> object:
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True)
    return value


def accuracy_gain_over_majority(pairs: list[tuple]) -> float:
    """Return the accuracy of (grade, prediction) pairs minus the majority-class baseline."""
    grades = [grade for grade, _ in pairs]
    n_correct = sum(grade == prediction for grade, prediction in pairs)
    return (n_correct - max(map(grades.count, set(grades)))) / len(pairs)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
