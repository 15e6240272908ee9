"""Compute predictions and micro-F1 for user-uploaded files."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from gradewood.forest import Forest
from gradewood.functions.values import quoted
from gradewood.operators import parsing, verdicts
from gradewood.operators.audits import infer_column_types
from gradewood.operators.joins import join_lines
from gradewood.operators.ranges import build_range_filter
from gradewood.operators.sampling import preview_per_file
from gradewood.operators.scoring import predict
from gradewood.operators.uploads import (
    LINE_KEY,
    UPLOAD_ID,
    filter_accepted_uploads,
    parse_accepted_lines,
    rejection_reason,
    score_valid_uploads,
)
from gradewood.sources.catalog import read_uploads
from gradewood.sources.model_store import load_forest
from gradewood.sources.scratch import ScratchDir
from gradewood.sources.tables import KeyedTable, Tables, write_tables

_CLAIMS_SCHEMA = (
    "file_name string, received_at timestamp, upload_id bigint, load_id string"
)


def validate_and_score_uploads(
    spark: SparkSession,
    data_dir: str,
    model: str,
    output: str,
    *,
    describe: bool = True,
) -> Tables:
    """Validate and score every upload in `data_dir`. One invalid line fails its whole upload.

    Writes `scored` (the samples of valid uploads with their predictions) and `report` (each
    upload's micro-F1, or the reason it has none). With `describe`, also writes the first lines of
    each accepted upload, valid or not, to `preview` and its column types to `columns`. Each line
    is parsed and scored only once across all outputs.
    """
    forest = load_forest(spark, model)
    schema = forest.schema
    properties = {"model": forest.fingerprint}
    uploads, lines = read_uploads(spark, data_dir)
    with ScratchDir(spark) as scratch:
        scored = predict(parse_accepted_lines(uploads, lines, schema), forest)
        scored = scratch.keep(scored if describe else scored.drop("line_text"))
        line_counts = verdicts.aggregate_line_counts(scored, schema.label, [UPLOAD_ID])
        report = verdicts.judge_files(
            uploads, line_counts, UPLOAD_ID, rejection_reason()
        )
        tables = write_tables(spark, output, properties, report=report)

        # Anti-join on failed uploads: as the smaller set, they stay broadcastable at larger scale.
        failed_ids = (
            tables["report"].filter(col("status") == verdicts.FAULTY).select(UPLOAD_ID)
        )
        samples = parsing.valid_samples(scored, schema)
        output_dfs = {
            "scored": join_lines(
                samples, scratch.keep(failed_ids), UPLOAD_ID, "left_anti"
            )
        }
        if describe:
            output_dfs["preview"] = preview_per_file(
                scored.select(*LINE_KEY, "line_text"), UPLOAD_ID
            )
            output_dfs["columns"] = infer_column_types(scored, UPLOAD_ID, schema)
        return tables | write_tables(
            spark, output, properties | {"report": "report"}, **output_dfs
        )


class ScoredFiles:
    """Scored lines keyed by file name, where a re-uploaded file replaces the earlier version.

    The latest accepted upload for a file name is current, regardless of its contents. The `claims`
    table records it in one row per file name, so an older, late-arriving upload cannot replace it
    even if it is empty or invalid. Stored lines are visible only while a claim matches their
    `upload_id` and `load_id`. Claims are committed last, which makes each load atomic.
    """

    def __init__(self, spark: SparkSession, location: str, forest: Forest) -> None:
        self._spark = spark
        self._location = location
        self._forest = forest
        self._label = quoted(forest.schema.label)
        self.claims = KeyedTable(
            spark, f"{location}/claims", _CLAIMS_SCHEMA, _get_latest_claims
        )

    def merge(self, uploads: DataFrame, lines: DataFrame) -> None:
        """Upsert a batch of uploads. Batches may arrive out of order or be replayed.

        Only uploads that become the latest version of a file are parsed and scored.
        """
        schema = self._forest.schema
        existing_claims = self.claims.read()
        # An already stored upload keeps its claim, because null sorts below its `load_id`.
        incoming_claims = (
            filter_accepted_uploads(uploads)
            .withColumn("load_id", lit(None))
            .select(*existing_claims.columns)
        )
        new_claims = _get_latest_claims(incoming_claims.union(existing_claims)).filter(
            isnull("load_id")
        )
        load_id = lit(uuid.uuid4().hex[:12])
        with ScratchDir(self._spark) as scratch:
            new_claims = scratch.keep(new_claims.withColumn("load_id", load_id))
            parsed = parse_accepted_lines(
                new_claims,
                lines.filter(build_range_filter(new_claims, UPLOAD_ID)),
                schema,
            )
            rows, _ = score_valid_uploads(
                scratch, new_claims, parsed, self._forest, [schema.label]
            )
            rows = rows.drop("upload_f1").withColumn("load_id", load_id)
            self._lines(
                partial(_filter_current_rows, existing_claims.union(new_claims))
            ).upsert(rows)
            self.claims.upsert(new_claims)

    def read(self) -> DataFrame:
        """Return one row per data line of each file's current upload, if that upload is valid."""
        current_lines = _join_file_names(
            self.claims.read(), self._lines(lambda rows: rows).read()
        )
        return current_lines.select(
            "file_name", "line_no", UPLOAD_ID, self._label, "prediction"
        )

    def _lines(self, merge: Callable[[DataFrame], DataFrame]) -> KeyedTable:
        ddl = f"upload_id bigint, line_no bigint, {self._label} int, prediction int, load_id string"
        return KeyedTable(self._spark, f"{self._location}/lines", ddl, merge)


def _get_latest_claims(claims: DataFrame) -> DataFrame:
    """Return the latest claim for each file name.

    Uses `max` instead of a window so that hot keys are partially aggregated map-side.
    """
    latest = F.max(struct("received_at", UPLOAD_ID, "load_id")).alias("winner")
    return claims.groupBy("file_name").agg(latest).select("file_name", "winner.*")


def _join_file_names(claims: DataFrame, rows: DataFrame) -> DataFrame:
    file_names = claims.select(
        UPLOAD_ID, "file_name", col("load_id").alias("claimed_in")
    )
    return join_lines(rows, file_names, UPLOAD_ID).filter("load_id = claimed_in")


def _filter_current_rows(claims: DataFrame, rows: DataFrame) -> DataFrame:
    return _join_file_names(claims, rows).select(*map(quoted, rows.columns))
