"""Base class and runner for streaming jobs.

Each job stores its tables and checkpoint under a single output directory.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gradewood.session import bounded_listing
from gradewood.sources.catalog import DEFAULT_FILES_PER_BATCH


class StreamJob(ABC):
    """A streaming job that applies each micro-batch to its output tables exactly once.

    On restart, Spark replays the unfinished batch with the same ID, and each table tracks its
    last committed batch. Jobs do not set watermarks because late data must never be dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = str(output)

    @abstractmethod
    def source(self, files_per_batch: int) -> DataFrame:
        """Return the streaming DataFrame to consume."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent under both full and partial replays."""

    def discover(self, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> None:
        """Register new input for sources that do not discover it automatically.

        Called once by `start`, then at every interval by `run_streams`.
        """

    def start(
        self,
        interval: str | None = None,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` such as "30 seconds".

        Without an interval, the query processes all available data and stops.
        """
        self.discover(files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source(files_per_batch)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self.output}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> None:
        """Process all input received since the last run, blocking until done."""
        run_streams([self], files_per_batch=files_per_batch)


def run_streams(
    jobs: Sequence[StreamJob],
    interval: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> None:
    """Run jobs concurrently until all terminate. If one fails, stop the others."""
    spark = jobs[0].spark
    poll_seconds = _parse_interval_seconds(spark, interval) if interval else 1
    with bounded_listing(spark), ExitStack() as cleanup:
        queries = []
        for job in jobs:
            queries.append(job.start(interval, files_per_batch))
            cleanup.callback(queries[-1].stop)
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(poll_seconds)
            ]
            if interval and queries:
                for job in jobs:
                    job.discover(files_per_batch)


def _parse_interval_seconds(spark: SparkSession, interval: str) -> float:
    trigger = getattr(
        spark._jvm, "org.apache.spark.sql.streaming.Trigger"
    ).ProcessingTime(interval)
    return max(1, trigger.intervalMs() / 1000)
