"""Read and write binary file formats that Spark has no writer for, on any storage it supports.

I/O goes through Spark's built-in text and binary data sources, so it uses the Hadoop file systems
and Spark's commit protocol. Output from failed task attempts is never committed.
"""

import io
import re
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tastegrid.llm.batches import to_python_list, run_starts
from tastegrid.session import create_local_dataframe
from tastegrid.sources.folders import Folder

PART_FILE_PATTERN = re.compile(r"part-([0-9]+)-.*c([0-9]+)\.txt")
GLOB_CHARACTER = re.compile(r"[\\*?{}\[\]]")
# Files are split into chunks on this byte when read. Any byte works, but a rare one performs best.
CHUNK_DELIMITER = b"\r"
# Maps Hadoop URI schemes to their PyArrow equivalents, where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_chunk_batch(data: bytes | bytearray) -> pa.RecordBatch:
    """Build a one-row ``piece BINARY`` batch, dropping the last byte (``write_files`` restores it)."""
    return pa.record_batch({"piece": pa.array([memoryview(data)[:-1]], pa.binary())})


def write_files(
    chunks_df: DataFrame,
    folder: Folder,
    suffix: str,
    last_byte: bytes,
    chunks_per_file: int,
) -> list[str]:
    """Concatenate each partition's ``to_chunk_batch`` rows into files; return the names in order.

    The text writer appends a line separator to every row, so all chunks must end in ``last_byte``,
    which is used as that separator.
    """
    text_df = chunks_df.selectExpr("string(piece)")
    writer = text_df.write.options(
        encoding="ISO-8859-1", maxRecordsPerFile=chunks_per_file
    )
    writer.text(folder.path, compression="none", lineSep=last_byte.decode("latin-1"))

    matches = filter(None, map(PART_FILE_PATTERN.fullmatch, folder.names()))
    part_files = [m[0] for m in sorted(matches, key=lambda m: (int(m[1]), int(m[2])))]
    # Spark writes a file for the first partition even if it is empty.
    if part_files and not (folder / part_files[0]).size():
        del part_files[0]
    file_names = [f"{i:09d}{suffix}" for i in range(len(part_files))]
    for old_name, new_name in zip(part_files, file_names):
        folder.rename(old_name, new_name)
    return file_names


def read_file_chunks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files as chunks for ``iter_file_streams`` to reassemble. The rows must not be shuffled.

    Gzipped files are decompressed as a stream. Others are read whole so Spark does not split them.
    """
    chunks_df = create_local_dataframe(spark, [], "file BIGINT, piece BINARY")
    paths = [GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]
    for whole_text in (False, True):
        if selected_paths := [
            path for path in paths if path.endswith(".gz") != whole_text
        ]:
            text_df = spark.read.text(
                selected_paths, wholetext=whole_text, lineSep=CHUNK_DELIMITER.decode()
            )
            chunks_df = chunks_df.union(
                text_df.selectExpr("xxhash64(_metadata.file_path)", "binary(value)")
            )
    return chunks_df


def iter_file_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[io.BufferedReader]:
    """Yield a binary stream for each file in a task's ``read_file_chunks`` rows.

    Consume each stream before advancing to the next.
    """

    def iter_file_segments() -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            file_ids = batch["file"].to_numpy()
            for start, stop in pairwise(
                [*np.flatnonzero(run_starts(file_ids)), len(file_ids)]
            ):
                yield file_ids[start], CHUNK_DELIMITER.join(
                    to_python_list(batch["piece"][start:stop])
                )

    for _, segments in groupby(iter_file_segments(), itemgetter(0)):
        parts = (
            CHUNK_DELIMITER * bool(i) + data for i, (_, data) in enumerate(segments)
        )
        yield io.BufferedReader(_ChainedStream(parts))


def resolve_arrow_uri(folder: Folder) -> str | None:
    """Return the folder's PyArrow URI for random access, or None if PyArrow cannot access it."""
    scheme, _, rest = folder.uri().partition(":")
    uri = f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
    try:
        file_system, path = fs.FileSystem.from_uri(uri)
        return (
            uri
            if file_system.get_file_info(path).type == fs.FileType.Directory
            else None
        )
    except (pa.ArrowException, OSError):
        return None


def open_seekable(uri: str) -> pa.NativeFile:
    """Open a file under a ``resolve_arrow_uri`` location for random access."""
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


class _ChainedStream(io.RawIOBase):
    """A read-only stream that concatenates an iterator of byte strings."""

    def __init__(self, parts: Iterator[bytes]):
        self._parts = filter(None, parts)
        self._present = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if n_read := self._present.readinto(buffer):
            return n_read
        self._present = io.BytesIO(next(self._parts, b""))
        return self._present.readinto(buffer)
