"""A Spark data source that reads lines from log files that are still being written.

The stream offset records each file's size. A line belongs to the byte range that contains its trailing newline.
As a result, a partial line is not read until it is complete, the driver only lists the folder and never reads a log,
and a file can be split into tasks or size-limited batches at any byte.

Files must be append-only. To rotate a log, start a file with a new name; the old one can be deleted once consumed.
Files are opened through Arrow, so they can be stored on a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

#: Approximate maximum number of bytes read per task. Override with the ``taskBytes`` option.
TASK_BYTES = 16 << 20
_LOOK_BACK_BYTES = 1 << 16


def list_file_sizes(folder_uri: str) -> dict[str, int]:
    """Return the size of each file in a folder, excluding files that Spark treats as hidden."""
    filesystem, root = fs.FileSystem.from_uri(folder_uri)
    entries = filesystem.get_file_info(fs.FileSelector(root))
    return {
        entry.base_name: entry.size
        for entry in entries
        if entry.is_file and entry.base_name[0] not in "._"
    }


def get_backlog_bytes(offset: Mapping) -> int:
    """Return the number of bytes in the logs beyond the given stream offset."""
    return sum(
        max(0, size - offset["sizes"].get(name, 0))
        for name, size in list_file_sizes(offset["folder"]).items()
    )


def read_checkpoint_offsets(folder_uri: str, checkpoint_uri: str) -> dict[str, int]:
    """Return each log's end offset for the latest batch recorded in a stream's checkpoint."""
    filesystem, root = fs.FileSystem.from_uri(checkpoint_uri)
    if not (
        batch_ids := list(
            filter(str.isdigit, list_file_sizes(f"{checkpoint_uri}/offsets"))
        )
    ):
        return {}
    with filesystem.open_input_stream(
        f"{root}/offsets/{max(batch_ids, key=int)}"
    ) as offset_file:
        offsets = [
            json.loads(line)
            for line in offset_file.read().splitlines()
            if line.startswith(b"{")
        ]
    return next(
        (offset["sizes"] for offset in offsets if offset.get("folder") == folder_uri),
        {},
    )


def _advance_offsets(
    offsets: Mapping[str, int], sizes: Mapping[str, int], byte_budget: int
) -> dict[str, int]:
    """Advance each log's offset by an equal share of ``byte_budget``, redistributing any unused bytes.

    This keeps a hub's backlog from starving the logs of low-volume stations.
    """
    backlogs = sorted(
        (size - offsets.get(name, 0), name) for name, size in sizes.items()
    )
    end_offsets = {}
    for index, (backlog, name) in enumerate(backlogs):
        allocated = min(backlog, -(-byte_budget // (len(backlogs) - index)))
        end_offsets[name], byte_budget = (
            offsets.get(name, 0) + allocated,
            byte_budget - allocated,
        )
    return end_offsets


def _find_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the start offset of the line containing the byte at ``position``."""
    while position:
        chunk_start = max(0, position - _LOOK_BACK_BYTES)
        if (
            newline_index := file.read_at(position - chunk_start, chunk_start).rfind(
                b"\n"
            )
        ) >= 0:
            return chunk_start + newline_index + 1
        position = chunk_start
    return 0


class _ByteRangeReader:
    """Plans and reads the byte ranges appended to a folder's files between two listings."""

    def __init__(self, options: Mapping[str, str]):
        self.folder = options["path"]
        self._task_bytes = int(options.get("taskBytes", TASK_BYTES))
        if self._task_bytes < 1:
            raise ValueError("a task must read at least one byte")

    def plan(
        self, start_offsets: Mapping[str, int], end_offsets: Mapping[str, int]
    ) -> list[InputPartition]:
        """Plan input partitions of roughly equal size by splitting large byte ranges and combining small ones."""
        tasks, remaining_bytes = [[]], self._task_bytes
        for name, size in sorted(end_offsets.items()):
            if (start := start_offsets.get(name, 0)) > size:
                raise OSError(
                    f"{name} shrank from {start} to {size} bytes; a log may only grow"
                )
            while start < size:
                if not remaining_bytes:
                    tasks.append([])
                    remaining_bytes = self._task_bytes
                end = min(size, start + remaining_bytes)
                tasks[-1].append((name, start, end))
                start, remaining_bytes = end, remaining_bytes - (end - start)
        return [InputPartition(byte_ranges) for byte_ranges in tasks]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(self.folder)
        for name, start, end in partition.value:
            with filesystem.open_input_file(f"{root}/{name}") as file:
                if file.size() < end:
                    raise OSError(
                        f"{name} shrank below {end} bytes; a log may only grow"
                    )
                line_start = _find_line_start(file, start)
                *lines, _ = file.read_at(end - line_start, line_start).split(b"\n")
            if lines:
                sizes = np.fromiter(map(len, lines), np.int64) + 1
                columns = [
                    pa.repeat(name, len(lines)),
                    line_start + np.cumsum(sizes) - sizes,
                    pa.array(lines, pa.binary()),
                ]
                yield pa.record_batch(
                    columns, names=["log_file", "byte_offset", "line"]
                )


class _LogStreamReader(_ByteRangeReader, DataSourceStreamReader):
    """Stream reader that limits each micro-batch to ``maxBytes``, if that option is set.

    Spark does not pass the start offset when it asks a Python source for the latest offset. A rate-limited stream
    therefore also needs the ``checkpoint`` option to look it up.
    """

    def __init__(self, options: Mapping[str, str]):
        super().__init__(options)
        self._max_bytes = int(options.get("maxBytes", 0))
        self._checkpoint = options.get("checkpoint")
        if "maxBytes" in options and (self._max_bytes < 1 or not self._checkpoint):
            raise ValueError(
                "bounded batches need at least one byte each, and the stream's checkpoint"
            )

    def initialOffset(self) -> dict:
        return {"folder": self.folder, "sizes": {}}

    def latestOffset(self) -> dict:
        sizes = list_file_sizes(self.folder)
        if self._max_bytes:
            sizes = _advance_offsets(
                read_checkpoint_offsets(self.folder, self._checkpoint),
                sizes,
                self._max_bytes,
            )
        return {"folder": self.folder, "sizes": dict(sorted(sizes.items()))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.plan(start["sizes"], end["sizes"])


class _LogBatchReader(_ByteRangeReader, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self.plan({}, list_file_sizes(self.folder))


class LogFilesDataSource(DataSource):
    """Reads each complete ``line`` of a folder's files as bytes, with its ``log_file`` and ``byte_offset``."""

    @classmethod
    def name(cls) -> str:
        return "wattyard_log_files"

    def schema(self) -> str:
        return "log_file string, byte_offset bigint, line binary"

    def reader(self, schema: object) -> DataSourceReader:
        return _LogBatchReader(self.options)

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _LogStreamReader(self.options)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
