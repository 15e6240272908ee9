"""Intermediate tables stored in the cluster's shared checkpoint directory.

A materialized table survives executor loss, supports column pruning, and provides size statistics
that Spark can use to plan subsequent joins.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from gradewood.errors import GradewoodError
from gradewood.sources.filesystem import Location, escape_glob


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise GradewoodError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


class ScratchDir:
    """A unique temporary directory, deleted when its `with` block or the application exits."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = Location(
            spark, f"{get_checkpoint_dir(spark)}/gradewood-{uuid.uuid4().hex}"
        )
        self._folder.make_folder()
        self._folder.file_system.deleteOnExit(self._folder.path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.file_system.cancelDeleteOnExit(self._folder.path)
        self._folder.file_system.delete(self._folder.path, True)

    def new_location(self) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex[:12]}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back."""
        path = self.new_location()
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and read it back. The files are deleted on application exit."""
    return ScratchDir(df.sparkSession).keep(df)


def temporary_location(spark: SparkSession) -> str:
    """Return a unique path for temporary output that is deleted on application exit."""
    return ScratchDir(spark).new_location()
