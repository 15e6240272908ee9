"""Schemas and batch and streaming readers for the laboratory's Parquet tables.

Each table is stored at `<data_dir>/<name>.parquet`, as a single file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from gradewood.schema import WINE
from gradewood.sources.filesystem import escape_glob

DEFAULT_FILES_PER_BATCH = 10_000
SAMPLE_KEY = ("sample_id",)

_FEATURES_DDL = ", ".join(f"{name} double" for name in WINE.features)
_STORED_LINES_DDL = "object_key string, line_no bigint, line_text string"
_LABELED_SAMPLES_DDL = f"sample_id bigint, {_FEATURES_DDL}, quality int"

SCHEMAS = {
    "training_lines": _STORED_LINES_DDL,
    "validation_lines": _STORED_LINES_DDL,
    "test_lines": _STORED_LINES_DDL,
    "ungraded_lines": _STORED_LINES_DDL,
    "uploads": "upload_id bigint, received_at timestamp, file_name string",
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
    "training_samples": _LABELED_SAMPLES_DDL,
    "validation_samples": _LABELED_SAMPLES_DDL,
    "archive_samples": f"{_FEATURES_DDL}, quality int",
    "ungraded_samples": f"sample_id bigint, measured_at timestamp, {_FEATURES_DDL}",
    "forest_models": "model_id bigint, saved_at timestamp, metadata_json string",
    "forest_nodes": (
        "model_id bigint, tree_no int, node_no int, left_child int, right_child int, "
        "feature_index int, threshold double, class_counts array<double>, raw_count bigint, "
        "impurity double, gain double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, inferring its schema if it is not declared in `SCHEMAS`."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def read_uploads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the `uploads` and `upload_lines` tables."""
    return read_table(spark, data_dir, "uploads"), read_table(
        spark, data_dir, "upload_lines"
    )


def create_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Create a file stream reader limited to `files_per_batch` files per micro-batch."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream, processing existing files and then new files as they arrive."""
    # A streaming source path must be a directory or glob; the braces let it match a single file.
    pattern = f"{escape_glob(str(data_dir))}/{{{name}.parquet}}"
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(pattern)
    )
