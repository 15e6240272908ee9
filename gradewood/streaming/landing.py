"""Score files as they arrive in a landing directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gradewood.functions.fields import has_csv_suffix
from gradewood.jobs.inputs import parse_and_materialize
from gradewood.operators import parsing
from gradewood.operators.metrics import with_rates
from gradewood.operators.scoring import predict
from gradewood.operators.verdicts import COUNT_COLUMNS, aggregate_line_counts
from gradewood.session import run_together
from gradewood.sources.catalog import DEFAULT_FILES_PER_BATCH, create_stream_reader
from gradewood.sources.delimited import LISTING_DDL, OBJECT_KEY, DelimitedFiles
from gradewood.sources.filesystem import Location, escape_glob
from gradewood.sources.model_store import load_forest
from gradewood.sources.scratch import ScratchDir
from gradewood.sources.tables import Table
from gradewood.streaming.base import StreamJob

_RESULTS_DDL = "object_key string, n_rows bigint, n_rejected bigint, n_correct bigint, micro_f1 double"


class LandingFolder(StreamJob):
    """Compute predictions and micro-F1 exactly once for each `.csv` file under a directory.

    Files must arrive atomically, for example via a rename. Invalid lines go to `quarantine` and do
    not fail the file. `scored` holds the valid lines, and `results` has one row per file with at
    least one data line.

    Spark's file source ignores some file names, so `discover` lists new files in manifests under
    `<output>/arrivals`, and the stream reads those manifests instead.
    """

    def __init__(
        self, spark: SparkSession, landing_dir: str, model: str, output: str
    ) -> None:
        super().__init__(spark, output)
        self._files = DelimitedFiles(spark, landing_dir)
        self._forest = load_forest(spark, model)
        self._arrivals = Location(spark, f"{output}/arrivals")
        self.scored = Table(spark, f"{output}/scored")
        self.quarantine = Table(spark, f"{output}/quarantine")
        self.results = Table(spark, f"{output}/results", _RESULTS_DDL)

    def discover(self, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> None:
        self._arrivals.make_folder()
        known_files = self.spark.read.schema(LISTING_DDL).parquet(
            escape_glob(self._arrivals.uri)
        )
        with ScratchDir(self.spark) as scratch:
            csv_files = self._files.listing(scratch).filter(has_csv_suffix(OBJECT_KEY))
            new_files = csv_files.join(known_files, OBJECT_KEY, "left_anti")
            if not new_files.isEmpty():
                manifest_writer = new_files.write.option(
                    "maxRecordsPerFile", files_per_batch
                )
                manifest_writer.parquet(self._arrivals.uri, mode="append")

    def source(self, files_per_batch: int) -> DataFrame:
        return (
            create_stream_reader(self.spark, 1)
            .schema(LISTING_DDL)
            .parquet(escape_glob(self._arrivals.uri))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        schema = self._forest.schema
        with ScratchDir(self.spark) as scratch:
            parsed_df = parse_and_materialize(
                scratch, self._files.lines(batch_df), schema
            )
            # Two tables need the predictions, but recomputing them is cheaper than materializing.
            scored_df = predict(parsed_df, self._forest)
            metrics_df = with_rates(
                aggregate_line_counts(scored_df, schema.label, [OBJECT_KEY])
            )
            outputs = {
                self.scored: parsing.valid_samples(scored_df, schema),
                self.quarantine: parsing.rejected_lines(parsed_df, schema),
                self.results: metrics_df.select(OBJECT_KEY, *COUNT_COLUMNS, "micro_f1"),
            }
            appends = [
                partial(table.append, df, batch_id) for table, df in outputs.items()
            ]
            run_together(self.spark, appends)
