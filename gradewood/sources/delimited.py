"""Read delimited sample files in parallel from any file system, preserving line numbers.

Spark's built-in file sources silently skip names starting with `.` or `_`, fail on names containing
a colon, and hold the entire listing on the driver. Input file names are arbitrary, so this module
lists and reads files on the executors. Files are read as plain text because a CSV reader would
interpret stray quotes in a malformed header and validate only the columns that a query uses.
"""

from __future__ import annotations

import math
import uuid
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, sequence

from gradewood.errors import InputNotFoundError
from gradewood.functions.fields import has_csv_suffix
from gradewood.session import MIN_SPREAD_BYTES, create_local_df
from gradewood.sources import file_tasks
from gradewood.sources.filesystem import Location, escape_glob
from gradewood.sources.scratch import ScratchDir

OBJECT_KEY = "object_key"
FILE_LINE_KEY = (OBJECT_KEY, "line_no")
LISTING_DDL = "object_key string, size bigint"

BLOCK_BYTES = 16 * 1024**2
TASK_BYTES = 128 * 1024**2
# Estimated cost of opening a file, as the bytes that could be read and parsed in the same time.
OPEN_COST_BYTES = 64 * 1024


class DelimitedFiles:
    """Reader for a file or all files under a directory or bucket prefix, keyed by relative path."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        root = Location(spark, location)
        if not root.exists():
            raise InputNotFoundError(f"the input {location} does not exist")
        self._spark = spark
        self._folder = root.qualified()
        self._only_file = None
        if not root.is_folder():
            self._folder, _, file_name = self._folder.rpartition("/")
            self._only_file = file_name, root.size()

    def listing(self, scratch: ScratchDir) -> DataFrame:
        """List the `object_key` and `size` of every file, including hidden and empty files."""
        if self._only_file:
            return create_local_df(self._spark, [self._only_file], LISTING_DDL)
        list_fn = partial(file_tasks.list_folders, self._folder)
        pending_df = create_local_df(self._spark, [("", None)], LISTING_DDL)
        listings = []
        while not pending_df.isEmpty():
            partitioned_df = (
                pending_df.repartition(self._cores) if listings else pending_df
            )
            listings.append(
                scratch.keep(partitioned_df.mapInArrow(list_fn, LISTING_DDL))
            )
            pending_df = listings[-1].filter(isnull("size"))
        return reduce(DataFrame.union, listings).filter(isnotnull("size"))

    def lines(self, files_df: DataFrame) -> DataFrame:
        """Read the files listed in `files_df` as (`object_key`, `line_no`, `line_text`) rows.

        Lines are never shuffled, and large uncompressed files are split across tasks. A first pass
        counts the line feeds per block to determine each block's starting line number.
        """
        n_files, n_bytes, max_size = files_df.selectExpr(
            "count(*)", "sum(size)", "max(size)"
        ).first()
        cost_bytes = (n_bytes or 0) + n_files * OPEN_COST_BYTES
        n_partitions = max(
            1,
            min(self._cores, cost_bytes // MIN_SPREAD_BYTES),
            math.ceil(cost_bytes / TASK_BYTES),
        )
        blocks_df = files_df.filter("size > 0").selectExpr(
            OBJECT_KEY, "0L AS start", "0L AS line_feeds"
        )
        if n_files and max_size > BLOCK_BYTES:
            blocks_df = blocks_df.union(self._later_blocks(files_df, n_partitions))
        read_fn = partial(file_tasks.read_blocks, self._folder, BLOCK_BYTES)
        return (
            blocks_df.repartition(n_partitions)
            .mapInArrow(read_fn, "object_key string, line_no bigint, line_text binary")
            .withColumn("line_text", col("line_text").cast("string"))
        )

    @property
    def _cores(self) -> int:
        return self._spark.sparkContext.defaultParallelism

    def _later_blocks(self, files_df: DataFrame, n_partitions: int) -> DataFrame:
        for suffix in file_tasks.COMPRESSED_SUFFIXES:
            files_df = files_df.filter(~col(OBJECT_KEY).endswith(suffix))
        offsets = sequence(lit(BLOCK_BYTES), col("size") - 1, lit(BLOCK_BYTES))
        count_fn = partial(file_tasks.count_line_feeds, self._folder, BLOCK_BYTES)
        running_total = F.sum("line_feeds").over(
            Window.partitionBy(OBJECT_KEY).orderBy("start")
        )
        return (
            files_df.filter(col("size") > BLOCK_BYTES)
            .select(OBJECT_KEY, explode(offsets).alias("start"))
            .repartition(n_partitions)
            .mapInArrow(count_fn, "object_key string, start bigint, line_feeds bigint")
            .withColumn("line_feeds", running_total)
        )


def is_metadata_file() -> Column:
    """Return a predicate for hidden or metadata files such as `_SUCCESS`, excluding `.csv` files."""
    return col(OBJECT_KEY).rlike("(^|/)[._]") & ~has_csv_suffix(OBJECT_KEY)


def write_delimited(rows: DataFrame, location: str, delimiter: str = ";") -> DataFrame:
    """Overwrite `location` with `rows` as delimited files with headers, and read the result back.

    Files are written to a sibling staging directory, which is renamed into place once complete.
    Any previous export is archived in the `_superseded` directory next to `location`.
    """
    spark = rows.sparkSession
    export_dir = Location(spark, location)
    version = f"{export_dir.name}-{uuid.uuid4().hex[:12]}"
    options = {
        "sep": delimiter,
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    staging_dir = export_dir.parent / f"draft-{version}"
    rows.write.csv(staging_dir.uri, **options)
    if export_dir.exists():
        export_dir.move_to(export_dir.parent / "_superseded" / version)
    staging_dir.move_to(export_dir)
    has_strings = "string" in dict(rows.dtypes).values()
    return spark.read.csv(
        escape_glob(export_dir.uri), rows.schema, multiLine=has_strings, **options
    )
