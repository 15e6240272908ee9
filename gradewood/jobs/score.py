"""Score typed tables with a stored model, and keep stored predictions in sync with the model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from gradewood.forest import Forest
from gradewood.functions.values import quoted
from gradewood.jobs.inputs import Source, parse_source, fail_if_rejected
from gradewood.operators import parsing
from gradewood.operators.features import unusable_rows, usable_rows
from gradewood.operators.metrics import is_correct, with_rates
from gradewood.operators.scoring import predict, predict_with_scores
from gradewood.operators.uploads import UPLOAD_ID
from gradewood.session import run_together, repartition_small_scan
from gradewood.sources.delimited import FILE_LINE_KEY, write_delimited
from gradewood.sources.filesystem import Location
from gradewood.sources.model_store import load_forest
from gradewood.sources.scratch import ScratchDir
from gradewood.sources.tables import Table, Tables, write_tables


def score_table(rows: DataFrame, model: str, output: str) -> Tables:
    """Write `scored`: each row's non-feature columns, `prediction` and its `probability`.

    No label is required. Rows with a missing feature are kept, with null results.
    """
    spark = rows.sparkSession
    forest = load_forest(spark, model)
    scored = predict_with_scores(repartition_small_scan(rows), forest).drop(
        "raw_scores", *forest.schema.features
    )
    return write_tables(spark, output, scored=scored)


def export_scored(rows: DataFrame, model: str, output: str) -> Tables:
    """Write the complete rows and their `prediction` to `export` as delimited files.

    A rerun overwrites the export. Rows with a missing feature are written to `quarantine`.
    """
    forest = load_forest(rows.sparkSession, model)
    feature_schema = forest.schema.without_label()
    samples = usable_rows(repartition_small_scan(rows), feature_schema)
    return _export_predictions(
        samples, unusable_rows(rows, feature_schema), forest, output
    )


def score_files(
    spark: SparkSession,
    source: Source,
    model: str,
    output: str,
    *,
    labelled: bool = True,
    strict: bool = False,
) -> Tables:
    """Export the valid lines of `.csv` files with their `prediction`, like `export_scored`.

    Set `labelled=False` for files that contain only the features.
    """
    forest = load_forest(spark, model)
    schema = forest.schema if labelled else forest.schema.without_label()
    with ScratchDir(spark) as scratch:
        parsed = parse_source(scratch, source, schema, csv_only=True)
        rejected = parsing.rejected_lines(parsed, schema)
        if strict:
            fail_if_rejected(rejected, output)
        columns = map(quoted, (*FILE_LINE_KEY, *schema.columns))
        samples = parsing.valid_samples(parsed, schema).select(*columns)
        return _export_predictions(samples, rejected, forest, output)


def _export_predictions(
    samples: DataFrame, rejected: DataFrame, forest: Forest, output: str
) -> Tables:
    spark = samples.sparkSession
    scored = predict(samples, forest)
    export, tables = run_together(
        spark,
        [
            partial(
                write_delimited, scored, f"{output}/export", forest.schema.delimiter
            ),
            partial(write_tables, spark, output, quarantine=rejected),
        ],
    )
    return tables | {"export": export}


class StoredPredictions:
    """A table of samples and predictions that records which model produced them."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = Table(spark, location)

    def fill(self, samples: DataFrame, forest: Forest) -> None:
        """Overwrite the table with `samples` scored by `forest`."""
        self._store(samples.withColumn("old_prediction", lit(None).cast("int")), forest)

    def rescore(self, forest: Forest) -> DataFrame:
        """Rescore the table with `forest` and return the rows whose prediction changed.

        Features are read from the table itself, so nothing is parsed or joined again. The update
        is a single commit: an interrupted run starts over, and rerunning a completed one is a
        no-op. If the upload job wrote the table, its report is refreshed as well.
        """
        head = self.table.head()
        if head.properties.get("model") != forest.fingerprint:
            rows = self.table.read(head).withColumn("old_prediction", col("prediction"))
            self._store(rows, forest, **head.properties)
        if "report" in head.properties:
            self._refresh_report(head.properties["report"], forest)
        return self.table.read().filter(col("prediction") != col("old_prediction"))

    def _store(self, rows: DataFrame, forest: Forest, **properties: str) -> None:
        self.table.replace(
            predict(rows, forest), properties | {"model": forest.fingerprint}
        )

    def _refresh_report(self, name: str, forest: Forest) -> None:
        spark = self.table.spark
        report = Table(spark, (Location(spark, self.table.location).parent / name).uri)
        if report.head().properties.get("model") != forest.fingerprint:
            n_correct = count_if(is_correct(forest.schema.label)).alias("n_correct")
            old_report = report.read()
            new_counts = self.table.read().groupBy(UPLOAD_ID).agg(n_correct)
            updated = with_rates(
                old_report.drop("n_correct").join(new_counts, UPLOAD_ID, "left")
            )
            report.replace(
                updated.select(*old_report.columns), {"model": forest.fingerprint}
            )
