"""Evaluate stored models without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradewood.functions.draws import DEFAULT_SEED
from gradewood.jobs import evaluate, history
from gradewood.operators import metrics
from gradewood.operators.features import usable_rows
from gradewood.operators.scoring import predict
from gradewood.plans import duckdb_sql as sql
from gradewood.schema import WINE
from gradewood.session import repartition_small_scan
from gradewood.sources.catalog import SAMPLE_KEY, read_table
from gradewood.sources.model_store import load_forest
from gradewood.sources.registry import ModelRegistry
from gradewood.sources.scratch import temporary_location


def validate_published_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the current model's accuracy and micro-F1 over all validation files."""
    lines = read_table(spark, data_dir, "validation_lines")
    output = output or temporary_location(spark)
    return evaluate.validate_model(spark, lines, data_dir, output)["metrics"]


VALIDATION_METRICS_SQL = f"""
SELECT count(*) FILTER (fault IS NULL) AS n_rows, count(fault) AS n_rejected,
    count(*) FILTER (fault IS NULL AND prediction = quality) AS n_correct,
    n_correct / nullif(n_rows, 0) AS accuracy, accuracy AS micro_f1
FROM {sql.scored(sql.parsed("validation_lines"))}
"""


def evaluate_test_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each test file's accuracy and micro-F1, or the reason it was not scored."""
    lines = read_table(spark, data_dir, "test_lines")
    output = output or temporary_location(spark)
    return evaluate.evaluate_files(spark, lines, data_dir, output)["files"]


FILE_RESULTS_SQL = f"""
SELECT object_key, status, if(status = 'faulty', first_bad_line, NULL) AS first_bad_line,
    if(status = 'scored', n_rows, NULL) AS n_rows,
    if(status = 'scored', n_correct, NULL) AS n_correct,
    if(status = 'scored', n_correct / n_rows, NULL) AS accuracy, accuracy AS micro_f1
FROM (
    SELECT *, CASE WHEN NOT ends_with(object_key, '.csv') THEN 'not_csv'
                   WHEN n_rows IS NULL THEN 'empty'
                   WHEN n_rejected > 0 THEN 'faulty' ELSE 'scored' END AS status
    FROM (SELECT DISTINCT object_key FROM test_lines)
    LEFT JOIN {sql.aggregate_line_counts(sql.scored(sql.parsed("test_lines")), "object_key")} USING (object_key)
)
"""


def per_grade_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-grade F1 alongside micro-F1 to show performance on rare grades."""
    scored = predict(_validation_samples(spark, data_dir), load_forest(spark, data_dir))
    return metrics.grade_scores(scored, WINE.label)


GRADE_SCORES_SQL = f"""
WITH pairs AS (SELECT quality, prediction FROM {sql.scored(sql.USABLE_VALIDATION)}),
counts AS (
    SELECT grade,
        (SELECT count(*) FROM pairs WHERE quality = grade AND prediction = grade) AS tp,
        (SELECT count(*) FROM pairs WHERE quality <> grade AND prediction = grade) AS fp,
        (SELECT count(*) FROM pairs WHERE quality = grade AND prediction <> grade) AS fn
    FROM (SELECT quality AS grade FROM pairs UNION SELECT prediction FROM pairs)
)
SELECT *, tp / nullif(tp + fp, 0) AS grade_precision, tp / nullif(tp + fn, 0) AS grade_recall,
    2 * tp / (2 * tp + fp + fn) AS grade_f1,
    sum(2 * tp) OVER () / sum(2 * tp + fp + fn) OVER () AS micro_f1
FROM counts
"""


def accuracy_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation accuracy per 0.1-wide top-class probability bin to assess calibration."""
    samples = _validation_samples(spark, data_dir)
    return metrics.confidence_curve(samples, load_forest(spark, data_dir))


CONFIDENCE_CURVE_SQL = f"""
SELECT least(floor(probability * 10 + 1e-9), 9)::INT AS band, count(*) AS n_rows,
    count(*) FILTER (prediction = quality) AS n_correct, avg(probability) AS mean_probability,
    n_correct / n_rows AS accuracy
FROM (
    SELECT *, totals[prediction + 1] / round(list_sum(totals)) AS probability
    FROM {sql.scored(sql.USABLE_VALIDATION)}
) GROUP BY band
"""


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute feature importance for `model`, which defaults to the current model."""
    samples = read_table(spark, data_dir, "validation_samples")
    return evaluate.compute_feature_importance(
        samples, SAMPLE_KEY, model or data_dir, seed=seed
    )


def select_best_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored forests on the same validation rows, breaking ties by oldest first."""
    return history.rank_models(
        _validation_samples(spark, data_dir), ModelRegistry(spark, data_dir)
    )


_SAMPLES_PER_MODEL = f"""(
    SELECT *, unnest((SELECT list(model_id) FROM forest_models)) AS rival
    FROM {sql.USABLE_VALIDATION}
)"""
MODEL_RANKING_SQL = f"""
SELECT model_id, (metadata_json->>'numTrees')::INT AS num_trees, count(quality) AS n_rows,
    count(*) FILTER (prediction = quality) AS n_correct, n_correct / nullif(n_rows, 0) AS micro_f1,
    row_number() OVER (ORDER BY n_correct DESC, saved_at, model_id)::INT AS place
FROM forest_models LEFT JOIN {sql.scored(_SAMPLES_PER_MODEL, "rival")} ON rival = model_id
GROUP BY model_id, saved_at, metadata_json
"""


def accuracy_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation accuracy using the current forest's first n trees, for each n."""
    samples = _validation_samples(spark, data_dir)
    return metrics.tree_count_curve(samples, load_forest(spark, data_dir))


def accuracy_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation accuracy of the current forest truncated at each depth."""
    return metrics.depth_curve(
        _validation_samples(spark, data_dir), load_forest(spark, data_dir)
    )


_NODE_DEPTHS = """(
    WITH RECURSIVE levels AS (
        SELECT *, 0 AS depth FROM forest_nodes WHERE node_no = 0
        UNION ALL
        SELECT n.*, depth + 1
        FROM (
            SELECT model_id, tree_no, unnest([left_child, right_child]) AS node_no, depth
            FROM levels
        )
        JOIN forest_nodes n USING (model_id, tree_no, node_no)
    ) FROM levels
)"""
_ACCURACY_BY_STAGE = """
winners AS (
    SELECT row_id, stage, min(grade) AS prediction
    FROM (FROM totals QUALIFY total >= max(total) OVER (PARTITION BY row_id, stage) - 1e-9)
    GROUP BY ALL
)
SELECT stage::INT AS {name}, count(row_id) AS n_rows,
    count(*) FILTER (prediction = quality) AS n_correct, n_correct / nullif(n_rows, 0) AS accuracy
FROM stages LEFT JOIN (FROM winners JOIN samples USING (row_id)) USING (stage) GROUP BY stage
"""
TREE_COUNT_CURVE_SQL = f"""
{sql.traverse_trees(sql.USABLE_VALIDATION)},
stages AS (
    SELECT DISTINCT tree_no + 1 AS stage FROM forest_nodes WHERE model_id = {sql.CURRENT_MODEL}
),
totals AS (
    SELECT row_id, grade, tree_no + 1 AS stage,
        sum(share) OVER (PARTITION BY row_id, grade ORDER BY tree_no) AS total
    FROM shares WHERE is_leaf
), {_ACCURACY_BY_STAGE.format(name="num_trees")}
"""
DEPTH_CURVE_SQL = f"""
{sql.traverse_trees(sql.USABLE_VALIDATION)},
stages AS (SELECT DISTINCT depth AS stage FROM {_NODE_DEPTHS} WHERE model_id = {sql.CURRENT_MODEL}),
totals AS (
    SELECT row_id, grade, stage, sum(share) AS total
    FROM shares JOIN stages ON depth = stage OR is_leaf AND depth < stage GROUP BY ALL
), {_ACCURACY_BY_STAGE.format(name="depth")}
"""


def copy_and_describe_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each registered forest at `<output>/<model_id>` and describe the loaded copy."""
    return history.copy_models(
        ModelRegistry(spark, data_dir), output or temporary_location(spark)
    )


MODEL_DESCRIPTIONS_SQL = f"""
SELECT model_id, (m->>'numTrees')::INT AS num_trees, (m->>'numFeatures')::INT AS num_features,
    (m->>'numClasses')::INT AS num_classes,
    coalesce(m->>'$.paramMap.maxDepth', m->>'$.defaultParamMap.maxDepth')::INT AS max_depth,
    coalesce(m->>'$.paramMap.impurity', m->>'$.defaultParamMap.impurity') AS impurity,
    count(*) AS n_nodes, count(*) FILTER (left_child < 0) AS n_leaves, max(depth) AS depth,
    model_id = {sql.CURRENT_MODEL} AS is_current
FROM (SELECT model_id, metadata_json AS m FROM forest_models) JOIN {_NODE_DEPTHS} USING (model_id)
GROUP BY model_id, m
"""


def _validation_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_rows(
        repartition_small_scan(read_table(spark, data_dir, "validation_samples"))
    )
