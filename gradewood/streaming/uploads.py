"""Streaming jobs over the `uploads` and `upload_lines` tables of a data directory.

The static table's files are relisted for each micro-batch, so it may grow while a job runs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from gradewood.functions.values import quoted, utc_date
from gradewood.operators import parsing, uploads
from gradewood.operators.metrics import with_rates
from gradewood.operators.ranges import build_range_filter
from gradewood.operators.redelivery import (
    count_lines_from_bitmasks,
    build_line_bitmasks,
    merge_masks,
    new_masks,
)
from gradewood.operators.scoring import predict
from gradewood.operators.uploads import UPLOAD_ID
from gradewood.operators.verdicts import COUNT_COLUMNS, is_scored, line_count_conditions
from gradewood.sources.catalog import SCHEMAS, read_table, stream_table
from gradewood.sources.model_store import ModelStore, load_forest
from gradewood.sources.scratch import ScratchDir
from gradewood.sources.tables import KeyedTable, Table
from gradewood.streaming.base import StreamJob

_COUNTS_DDL = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
_REPORT_DDL = (
    f"{SCHEMAS['uploads']}, {_COUNTS_DDL}, first_bad_line bigint, status string, "
    "accuracy double, micro_f1 double, model_version int"
)
_MASK_KEY = [UPLOAD_ID, "word"]
_DAILY_COUNTS = ("n_uploads", "n_scored", "n_rows", "n_correct")


class UploadStreamJob(StreamJob):
    """Base class for jobs that stream uploads whose lines are fully written before they arrive.

    `inbox` is the data directory whose `uploads` table is streamed. It defaults to `data_dir`.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output: str, inbox: str | None = None
    ) -> None:
        super().__init__(spark, output)
        self.data_dir = data_dir
        self.inbox = inbox or data_dir

    def source(self, files_per_batch: int) -> DataFrame:
        return stream_table(self.spark, self.inbox, "uploads", files_per_batch)

    def lines_for(self, batch_df: DataFrame) -> DataFrame:
        """Read `upload_lines` with a range filter on the batch's upload IDs."""
        lines_df = read_table(self.spark, self.data_dir, "upload_lines")
        return lines_df.filter(build_range_filter(batch_df, UPLOAD_ID))


class UploadScoring(UploadStreamJob):
    """Score each upload as it arrives.

    `scored` holds the lines of valid uploads, with their prediction and their upload's micro-F1.
    `report` holds every upload, with its metrics or the reason it was rejected or failed.

    If `model` is a model store, each batch uses the latest version at the start of the batch and
    records it as `model_version`. Any other model is loaded once and treated as version 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        model: str,
        output: str,
        inbox: str | None = None,
    ) -> None:
        super().__init__(spark, data_dir, output, inbox)
        self._store = ModelStore(spark, model)
        version = self._store.version()
        forest = self._store.load(version) if version else load_forest(spark, model)
        self._loaded = {version: forest}
        label = quoted(forest.schema.label)
        ddl = f"upload_id bigint, line_no bigint, {label} int, prediction int, upload_f1 double"
        self.scored = Table(spark, f"{output}/scored", ddl)
        self.report = Table(spark, f"{output}/report", _REPORT_DDL)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self._model_version(batch_id)
        if version not in self._loaded:
            self._loaded = {version: self._store.load(version)}
        forest = self._loaded[version]
        parsed_df = uploads.parse_accepted_lines(
            batch_df, self.lines_for(batch_df), forest.schema
        )
        with ScratchDir(self.spark) as scratch:
            scored_df, report_df = uploads.score_valid_uploads(
                scratch, batch_df, parsed_df, forest, [forest.schema.label]
            )
            report_df = report_df.withColumn("model_version", lit(version))
            self.report.append(report_df, batch_id, {"model_version": version})
            self.scored.append(scored_df, batch_id)

    def _model_version(self, batch_id: int) -> int:
        """Return the model version recorded in `report` for a replayed batch, else the latest."""
        report_commit = self.report.head()
        if report_commit.last_batch == batch_id:
            return report_commit.properties["model_version"]
        return self._store.version()


class DailyAccuracy(UploadStreamJob):
    """Maintain total uploads, scored uploads and accuracy per UTC arrival date in `days`.

    Each batch increments the counts for the dates it contains, no matter how late the data is.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        model: str,
        output: str,
        inbox: str | None = None,
    ) -> None:
        super().__init__(spark, data_dir, output, inbox)
        self._forest = load_forest(spark, model)
        counts = ", ".join(f"{name} bigint" for name in _DAILY_COUNTS)
        ddl = f"received_day date, {counts}, accuracy double"
        self.days = KeyedTable(spark, f"{output}/days", ddl, _merge_daily_counts)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        upload_counts = uploads.evaluate_upload_batch(
            batch_df, self.lines_for(batch_df), self._forest
        ).select(
            utc_date("received_at").alias("received_day"),
            lit(1).alias("n_uploads"),
            is_scored().cast("int").alias("n_scored"),
            "n_rows",
            "n_correct",
        )
        self.days.upsert(_merge_daily_counts(upload_counts), batch_id)


def _merge_daily_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (coalesce(F.sum(name), lit(0)).alias(name) for name in _DAILY_COUNTS)
    daily_totals = counts.groupBy("received_day").agg(*sum_exprs)
    return daily_totals.withColumn("accuracy", try_divide("n_correct", "n_rows"))


class RunningUploadF1(StreamJob):
    """Maintain each accepted upload's running micro-F1 in `results` as its lines arrive.

    Lines can be redelivered at any time, so deduplication state must be retained indefinitely.
    Spark's streaming deduplication would store one state row per line, whereas `seen` stores three
    bits per line. Each batch reads only the bitmasks in its key ranges and adds previously unseen
    lines to the counts.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, model: str, output: str
    ) -> None:
        super().__init__(spark, output)
        self.data_dir = data_dir
        self._forest = load_forest(spark, model)
        self.seen = KeyedTable(
            spark,
            f"{output}/seen",
            f"upload_id bigint, word bigint, {_COUNTS_DDL}",
            partial(merge_masks, kinds=COUNT_COLUMNS),
            order=_MASK_KEY,
        )
        ddl = f"upload_id bigint, {_COUNTS_DDL}, micro_f1 double"
        self.results = KeyedTable(spark, f"{output}/results", ddl, _merge_upload_counts)

    def source(self, files_per_batch: int) -> DataFrame:
        return stream_table(self.spark, self.data_dir, "upload_lines", files_per_batch)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        schema = self._forest.schema
        scored_df = predict(parsing.parse_lines(batch_df, schema), self._forest)
        accepted_df = uploads.filter_accepted_uploads(
            read_table(self.spark, self.data_dir, "uploads")
        )
        with ScratchDir(self.spark) as scratch:
            batch_masks = scratch.keep(
                build_line_bitmasks(
                    scored_df, [UPLOAD_ID], line_count_conditions(schema.label)
                )
            )
            upload_filter = build_range_filter(batch_masks, UPLOAD_ID)
            seen_masks = self.seen.read().filter(
                upload_filter & build_range_filter(batch_masks, "word")
            )
            new_counts = count_lines_from_bitmasks(
                new_masks(batch_masks, seen_masks, COUNT_COLUMNS),
                [UPLOAD_ID],
                COUNT_COLUMNS,
            )
            new_counts = new_counts.join(
                accepted_df.filter(upload_filter), UPLOAD_ID, "left_semi"
            )
            # Commit `results` before `seen`, so a replay never drops uncounted lines as duplicates.
            self.results.upsert(_merge_upload_counts(new_counts), batch_id)
            self.seen.upsert(batch_masks, batch_id)


def _merge_upload_counts(tallies: DataFrame) -> DataFrame:
    totals = tallies.groupBy(UPLOAD_ID).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    return with_rates(totals).drop("accuracy")
