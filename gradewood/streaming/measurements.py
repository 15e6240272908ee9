"""Streaming jobs over the unlabeled measurements in `ungraded_samples`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from gradewood.functions.values import is_complete
from gradewood.operators.profiling import moment_profile
from gradewood.operators.scoring import predict
from gradewood.schema import WINE
from gradewood.session import repartition_small_scan
from gradewood.sources.catalog import stream_table
from gradewood.sources.model_store import load_forest
from gradewood.sources.tables import KeyedTable, Table
from gradewood.streaming.base import StreamJob

_PROFILE_DDL = (
    "column_name string, n_values bigint, n_missing bigint, "
    "mean double, std double, min_value double, max_value double"
)
_PREDICTIONS_DDL = "sample_id bigint, measured_at timestamp, prediction int"


class RunningProfileJob(StreamJob):
    """Maintain each feature's running counts, mean, standard deviation, min and max in `profile`.

    The streaming state is a single row of mergeable aggregates, regardless of input size.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, data_dir: str, output: str) -> None:
        super().__init__(spark, output)
        self.data_dir = data_dir
        self.profile = Table(spark, f"{output}/profile", _PROFILE_DDL)

    def source(self, files_per_batch: int) -> DataFrame:
        samples_df = stream_table(
            self.spark, self.data_dir, "ungraded_samples", files_per_batch
        )
        return moment_profile(samples_df, WINE.features).filter(
            "n_values + n_missing > 0"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.profile.replace(batch_df)


class LatestPredictions(StreamJob):
    """Score complete measurements and upsert the latest result per sample into `predictions`.

    Records are compared by event time rather than arrival order, so a late-arriving older
    measurement never overwrites a newer one and the query can be stateless.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, model: str, output: str
    ) -> None:
        super().__init__(spark, output)
        self.data_dir = data_dir
        self._forest = load_forest(spark, model)
        self.predictions = KeyedTable(
            spark, f"{output}/predictions", _PREDICTIONS_DDL, _get_latest_predictions
        )

    def source(self, files_per_batch: int) -> DataFrame:
        return stream_table(
            self.spark, self.data_dir, "ungraded_samples", files_per_batch
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        complete_df = repartition_small_scan(batch_df).filter(
            is_complete(self._forest.schema.features)
        )
        self.predictions.upsert(
            _get_latest_predictions(predict(complete_df, self._forest)), batch_id
        )


def _get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each sample.

    Null timestamps are treated as oldest, and ties resolve to the lowest predicted grade.
    """
    sort_key = struct("measured_at", (-col("prediction")).alias("negated"))
    return (
        predictions.groupBy("sample_id")
        .agg(F.max(sort_key).alias("winner"))
        .selectExpr("sample_id", "winner.measured_at", "-winner.negated AS prediction")
    )
