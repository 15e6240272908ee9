"""Executor-side `mapInArrow` functions for listing and reading text files.

Each file is identified by its `object_key`, the path relative to `folder`. Large files are read in
blocks, and each line is assigned to the block containing the preceding line feed.
"""

from __future__ import annotations

import io
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from gradewood.sources.filesystem import open_in_task

# After listing this many directories, a task returns the remainder for redistribution.
FOLDERS_PER_TASK = 256
# These formats are decompressed on read and cannot be split into blocks.
COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst")

Batches = Iterator[pa.RecordBatch]


def list_folders(folder: str, batches: Batches) -> Batches:
    """Recursively list files as (`object_key`, `size`). Unvisited directories have a null size."""
    file_system, root = open_in_task(folder)
    schema = pa.schema({"object_key": pa.string(), "size": pa.int64()})
    for batch in batches:
        pending = deque(batch["object_key"].to_pylist())
        budget = max(len(pending), FOLDERS_PER_TASK)
        while pending and budget:
            prefix, budget = pending.popleft(), budget - 1
            selector = fs.FileSelector(f"{root}/{prefix}", allow_not_found=True)
            entries = file_system.get_file_info(selector)
            subdirs = (
                entry for entry in entries if entry.type == fs.FileType.Directory
            )
            pending += [f"{prefix}{entry.base_name}/" for entry in subdirs]
            sizes = {
                prefix + entry.base_name: entry.size
                for entry in entries
                if entry.is_file
            }
            yield pa.record_batch([list(sizes), list(sizes.values())], schema=schema)
        yield pa.record_batch([list(pending), [None] * len(pending)], schema=schema)


def count_line_feeds(folder: str, block_bytes: int, batches: Batches) -> Batches:
    """Append the previous block's `line_feeds` count to each (`object_key`, `start`) block."""
    file_system, root = open_in_task(folder)

    def count_in_previous_block(object_key: str, start: int) -> int:
        with file_system.open_input_file(f"{root}/{object_key}") as file:
            return file.read_at(block_bytes, start - block_bytes).count(b"\n")

    for batch in batches:
        counts = pa.array(
            [count_in_previous_block(**block) for block in batch.to_pylist()],
            pa.int64(),
        )
        yield batch.append_column("line_feeds", counts)


def read_blocks(folder: str, block_bytes: int, batches: Batches) -> Batches:
    """Read each block into numbered lines of raw bytes.

    Input rows contain `object_key`, `start` and the total `line_feeds` before that offset.
    """
    file_system, root = open_in_task(folder)

    def iter_chunks(path: str, start: int) -> Iterator[bytes]:
        if path.endswith(COMPRESSED_SUFFIXES):
            with io.BufferedReader(file_system.open_input_stream(path)) as stream:
                yield from iter(
                    lambda: stream.read(block_bytes) + stream.readline(), b""
                )
        else:
            with io.BufferedReader(file_system.open_input_file(path)) as file:
                file.seek(start)
                yield file.read(block_bytes) + file.readline()

    def read_block(object_key: str, start: int, line_feeds: int) -> Batches:
        for chunk in iter_chunks(f"{root}/{object_key}", start):
            lines = pc.split_pattern(
                pa.array([chunk.removesuffix(b"\n")]), "\n"
            ).flatten()
            line_numbers = line_feeds + 1 + np.arange(len(lines))
            columns = [pa.repeat(object_key, len(lines)), line_numbers, lines]
            line_batch = pa.record_batch(
                columns, ["object_key", "line_no", "line_text"]
            )
            yield line_batch.slice(1) if start else line_batch
            line_feeds += len(lines)

    for batch in batches:
        for block in batch.to_pylist():
            yield from read_block(**block)
