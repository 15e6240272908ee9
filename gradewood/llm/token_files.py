"""Store a tokenized corpus as seekable Zstandard files, one frame per document.

Each frame holds a document's token ids as little-endian unsigned 32-bit integers::

    <location>/frames/<part>-<number>-<attempt>.zst
    <location>/manifest/    a table with one row per file, in which `doc_ids` lists its frames

Executors read and write the files directly through PyArrow file systems. Each task attempt uses
unique file names, and only files in the committed manifest belong to the corpus. A lost executor or
an interrupted run can therefore leave orphaned files, but cannot corrupt the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from gradewood.llm.batches import small_batches
from gradewood.llm.seekable import FrameReader, FrameWriter
from gradewood.llm.tokenizing import ID_TYPE, DocumentEncoder
from gradewood.sources.filesystem import Location, open_in_task
from gradewood.sources.tables import Table

TOKENS_PER_FILE = 128 * 1024**2
MAX_DOCS_PER_FILE = 250_000

_BYTES_PER_BATCH = 4 * 1024**2
_MANIFEST_SCHEMA = (
    "part int, number int, file string, n_tokens long, doc_ids array<long>"
)

Document = tuple[int | None, np.ndarray]


class TokenFiles:
    """A tokenized corpus stored at a location accessible to all executors."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        frames_dir = Location(spark, location) / "frames"
        self._folder = frames_dir.file_system.makeQualified(frames_dir.path).toString()
        self.manifest = Table(spark, f"{location}/manifest")

    def write(
        self,
        documents: DataFrame,
        encoder: DocumentEncoder,
        tokens_per_file: int = TOKENS_PER_FILE,
    ) -> None:
        """Overwrite the corpus with `documents`, sorted by ascending `doc_id`.

        Each row becomes one frame. Null ids sort first, and duplicate ids are ordered by text. Null
        or empty text encodes to just the end token. Documents are never split across files. Other
        columns are ignored, and empty input produces a corpus with no files.
        """
        folder = self._folder
        encode = encoder.for_tasks(documents.sparkSession)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            encoded_docs = chain.from_iterable(
                zip(batch["doc_id"].to_pylist(), encode(batch["text"]))
                for batch in batches
            )
            for file_index, first_doc in enumerate(encoded_docs):
                file_name = (
                    f"{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex[:12]}.zst"
                )
                doc_ids, n_tokens = _write_token_file(
                    folder, file_name, chain([first_doc], encoded_docs), tokens_per_file
                )
                yield pa.record_batch(
                    {
                        "part": pa.array([partition_id], pa.int32()),
                        "number": pa.array([file_index], pa.int32()),
                        "file": [file_name],
                        "n_tokens": [n_tokens],
                        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    }
                )

        files = (
            documents.select(col("doc_id").cast("long"), "text")
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
            .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        )
        with small_batches(documents.sparkSession):
            self.manifest.replace(files)

    def read(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Read documents as `doc_id`, `start` (token offset in the corpus) and `ids` (bytes).

        If `doc_ids` is given, only the frames matching its `doc_id` column are fetched and
        decompressed. Unknown and null ids produce no rows. A corrupt frame fails the read.
        """
        manifest = self.manifest.read()
        folder = self._folder
        frames = manifest.select("file", posexplode("doc_ids").alias("frame", "doc_id"))
        if doc_ids is not None:
            frames = frames.join(
                doc_ids.select("doc_id").distinct(), "doc_id", "left_semi"
            )
        sorted_frames = sort_array(collect_list(struct("frame", "doc_id"))).alias(
            "frames"
        )
        # Each row represents a whole file, so AQE must not coalesce partitions by size.
        n_tasks = max(1, manifest.count())
        requests = (
            frames.repartition(n_tasks, "file").groupBy("file").agg(sorted_frames)
        )
        # This unpartitioned window processes only one narrow row per file.
        end = F.sum("n_tokens").over(Window.orderBy("part", "number"))
        file_offsets = manifest.select("file", (end - col("n_tokens")).alias("start"))

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from _read_frames(
                        folder, **batch.slice(row, 1).to_pylist()[0]
                    )

        requests_with_offsets = requests.join(file_offsets.hint("shuffle_hash"), "file")
        return requests_with_offsets.mapInArrow(
            read_files, "doc_id long, start long, ids binary"
        )


def _write_token_file(
    folder: str, file_name: str, documents: Iterator[Document], max_tokens: int
) -> tuple[list[int | None], int]:
    """Write documents to a new file until it is full. Return their ids and total token count."""
    file_system, path = open_in_task(folder)
    file_system.create_dir(path)
    doc_ids, n_tokens = [], 0
    with file_system.open_output_stream(
        f"{path}/{file_name}", None, _BYTES_PER_BATCH
    ) as stream:
        writer = FrameWriter(stream)
        for doc_id, token_ids in documents:
            writer.add(token_ids.tobytes())
            doc_ids.append(doc_id)
            n_tokens += len(token_ids)
            if n_tokens >= max_tokens or len(doc_ids) >= MAX_DOCS_PER_FILE:
                break
        writer.finish()
    return doc_ids, n_tokens


def _read_frames(
    folder: str, file: str, frames: list[dict], start: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()})
    file_system, path = open_in_task(folder)
    with file_system.open_input_file(f"{path}/{file}") as stream:
        reader = FrameReader(stream, file)
        rows, batch_bytes = [], 0
        for request in frames:
            token_ids = reader.frame(request["frame"])
            offset = reader.plain_starts[request["frame"]] // ID_TYPE.itemsize
            rows.append(
                {"doc_id": request["doc_id"], "start": start + offset, "ids": token_ids}
            )
            batch_bytes += len(token_ids)
            if batch_bytes >= _BYTES_PER_BATCH or request is frames[-1]:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
