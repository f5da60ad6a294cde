"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A shard is a series of records with TFRecord framing. All numbers are little-endian::

    length u64 | masked CRC-32C of the length u32 | sequence | masked CRC-32C of the sequence u32
    sequence = has_id u8 | doc_id i64 | bytes per token u8 (2 or 4) | tokens

Each batch of a few megabytes is terminated by a record with an empty sequence. The index is a
separate Parquet table with one row per non-empty record.
"""

import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.llm.batches import (
    SLICE_BYTES,
    release_memory,
    run_starts,
    slice_by_bytes,
)
from tastegrid.llm.crc32c import MASK_DELTA, Checksummer
from tastegrid.llm.task_files import (
    to_chunk_batch,
    resolve_arrow_uri,
    open_seekable,
    write_files,
)
from tastegrid.llm.token_ids import Encoder
from tastegrid.operators.lookup import lookup
from tastegrid.session import shuffle_partitions
from tastegrid.sources.folders import Folder

LENGTH, CHECKSUM, HEADING = "<Q", "<I", "<?qB"
SEQUENCE_IN_RECORD = slice(8 + 4, -4)
FRAME_BYTES = 8 + 4 + 4
# The last byte of an empty record, whose masked checksum equals MASK_DELTA.
BATCH_END = struct.pack(CHECKSUM, MASK_DELTA)[-1:]
# A shard holds the tokens for at most 16 MB of text, so that it fits in a task's memory.
BATCH_TEXT_BYTES, BATCHES_PER_SHARD = 4 << 20, 4
INDEX_SCHEMA = (
    "doc_id BIGINT, shard BIGINT, file STRING, offset BIGINT, size BIGINT, start BIGINT,"
    " n_tokens BIGINT"
)

Batches = Iterator[pa.RecordBatch]


class TokenRecords:
    """A folder of record ``shards``, their ``index``, and each shard's token offset in ``totals``."""

    def __init__(self, folder: Folder):
        self.folder = folder

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        encoder: Encoder,
        end_id: int,
        folder: Folder,
        n_shards: int | None = None,
    ) -> "TokenRecords":
        """Encode each text, append ``end_id``, and write the records in ascending ``doc_id`` order.

        Every row produces one record, regardless of length. Null or empty text produces only the
        end id. Null ids sort last, and duplicate ids are ordered by a hash of the text.
        ``n_shards`` defaults to the number of shuffle partitions, and oversized shards are split.
        Empty input produces no shards.
        """
        tiebreakers = {"hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        sort_keys = (F.asc_nulls_last("doc_id"), *tiebreakers)
        df = docs_df.select(F.col("doc_id").cast("long"), "text").withColumns(
            tiebreakers
        )
        df = df.repartitionByRange(
            n_shards or shuffle_partitions(docs_df.sparkSession), *sort_keys
        )
        df = df.sortWithinPartitions(*sort_keys).drop(*tiebreakers)
        chunks_df = df.mapInArrow(
            partial(_encode_record_batches, encoder, end_id), "piece BINARY"
        )
        write_files(
            chunks_df, folder / "shards", ".records", BATCH_END, BATCHES_PER_SHARD
        )
        index_df = folder.write("index", cls(folder)._scanned_index())

        shard_sizes_df = index_df.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
        tokens_before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
        folder.write(
            "totals",
            shard_sizes_df.select("shard", tokens_before.alias("tokens_before")),
        )
        return cls(folder)

    @property
    def index(self) -> DataFrame:
        """Each record's ``doc_id, file, offset, size, n_tokens`` and global token offset, ``start``."""
        index_df = lookup(
            self.folder.read("index"), self.folder.read("totals"), "shard"
        )
        return index_df.withColumn("start", F.expr("start + tokens_before")).drop(
            "tokens_before"
        )

    def read(
        self, index_df: DataFrame | None = None, packed: bool = False
    ) -> DataFrame:
        """Read ``doc_id, start, token_ids`` in order, for all records or only those in ``index_df``.

        ``packed`` returns the ids as little-endian unsigned 32-bit integers in one binary value.
        A truncated record or checksum mismatch fails the job.
        """
        return self._fetch(
            self.index if index_df is None else index_df, F.col("start"), packed
        )

    def read_shuffled(self, seed: int, packed: bool = False) -> DataFrame:
        """Read all records in a pseudorandom order determined by ``seed``.

        If PyArrow can access the storage, only the index is shuffled. Otherwise the records are
        extracted from whole shards and then shuffled, since Spark cannot read a file at an offset.
        """
        return self._fetch(self.index, F.xxhash64("start", F.lit(seed)), packed)

    def _fetch(self, index_df: DataFrame, sort_key: Column, packed: bool) -> DataFrame:
        n_partitions = max(self.folder.read("totals").count(), 1)
        schema = f"doc_id BIGINT, start BIGINT, token_ids {'BINARY' if packed else 'ARRAY<INT>'}"
        entries_df = index_df.select("file", "offset", "size", "start")

        def repartition_and_sort(df: DataFrame) -> DataFrame:
            return df.repartitionByRange(n_partitions, sort_key).sortWithinPartitions(
                sort_key
            )

        if root := resolve_arrow_uri(self.folder):
            return repartition_and_sort(entries_df).mapInArrow(
                partial(_fetch_entries, root, packed), schema
            )
        shard_entries_df = entries_df.groupBy("file").agg(
            F.collect_list(F.struct("*")).alias("entries")
        )
        shards_df = self._shards().hint("merge").join(shard_entries_df, "file")
        return repartition_and_sort(
            shards_df.mapInArrow(partial(_extract_entries, packed), schema)
        )

    def _scanned_index(self) -> DataFrame:
        """Build the index by scanning the shards, bypassing the JVM if tasks can open them directly."""
        root = resolve_arrow_uri(self.folder)
        shards_df = self._shards()
        shards_df = shards_df.drop("content") if root else shards_df
        return shards_df.mapInArrow(partial(_index_shards, root), INDEX_SCHEMA)

    def _shards(self) -> DataFrame:
        reader = self.folder.spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.records"
        )
        files_df = reader.load((self.folder / "shards").path)
        return files_df.selectExpr(
            "'shards/' || _metadata.file_name AS file", "content"
        )


def _encode_record_batches(encoder: Encoder, end_id: int, batches: Batches) -> Batches:
    checksummer = Checksummer()
    sub_batches = (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], BATCH_TEXT_BYTES)
    )
    for sub_batch in sub_batches:
        id_lists = encoder(sub_batch["text"])
        end_offsets = id_lists.offsets.to_numpy()[1:]
        tokens = np.insert(id_lists.values.to_numpy(), end_offsets, end_id)
        tokens_per_doc = np.split(
            tokens, end_offsets[:-1] + np.arange(1, len(end_offsets))
        )
        sequences = [
            *map(_serialize, sub_batch["doc_id"].to_pylist(), tokens_per_doc),
            b"",
        ]
        yield to_chunk_batch(b"".join(_frame_records(sequences, checksummer)))
    release_memory()


def _index_shards(root: str | None, batches: Batches) -> Batches:
    def read_shard(file_name: pa.Scalar) -> pa.Buffer:
        with open_seekable(f"{root}/{file_name}") as file:
            return file.read_buffer()

    for file_name, *content in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        shard = content[0].as_buffer() if content else read_shard(file_name)
        doc_ids, offsets, sizes, n_tokens = zip(*_read_record_headers(shard))
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "shard": pa.repeat(
                    int(PurePosixPath(file_name.as_py()).stem), len(sizes)
                ),
                "file": pa.repeat(file_name, len(sizes)),
                "offset": offsets,
                "size": sizes,
                "start": np.cumsum(n_tokens) - n_tokens,
                "n_tokens": n_tokens,
            }
        )
    release_memory()


def _read_record_headers(
    shard: pa.Buffer,
) -> Iterator[tuple[int | None, int, int, int]]:
    """Yield the document id, offset, size and token count of each non-empty record."""
    offset = 0
    while offset < len(shard):
        (length,) = struct.unpack_from(LENGTH, shard, offset)
        if length:
            start = offset + SEQUENCE_IN_RECORD.start
            has_id, doc_id, token_width = struct.unpack_from(HEADING, shard, start)
            n_tokens = (length - struct.calcsize(HEADING)) // token_width
            yield doc_id if has_id else None, offset, length + FRAME_BYTES, n_tokens
        offset += length + FRAME_BYTES


def _serialize(doc_id: int | None, tokens: np.ndarray) -> bytes:
    token_width = 2 if tokens.max() < 1 << 16 else 4
    header = struct.pack(HEADING, doc_id is not None, doc_id or 0, token_width)
    return header + tokens.astype(f"<u{token_width}").tobytes()


def _deserialize(sequence: bytes) -> tuple[int | None, np.ndarray]:
    has_id, doc_id, token_width = struct.unpack_from(HEADING, sequence)
    tokens = np.frombuffer(
        sequence, f"<u{token_width}", offset=struct.calcsize(HEADING)
    )
    return doc_id if has_id else None, tokens.astype("<i4")


def _frame_records(sequences: list[bytes], checksummer: Checksummer) -> list[bytes]:
    lengths = [struct.pack(LENGTH, len(sequence)) for sequence in sequences]
    length_checksums, sequence_checksums = (
        [struct.pack(CHECKSUM, checksum) for checksum in checksummer.masked(messages)]
        for messages in (lengths, sequences)
    )
    return list(
        map(b"".join, zip(lengths, length_checksums, sequences, sequence_checksums))
    )


def _fetch_entries(root: str, packed: bool, batches: Batches) -> Batches:
    for batch in batches:
        yield from _decode_records(batch, partial(_read_ranges, root), packed)


def _extract_entries(packed: bool, batches: Batches) -> Batches:
    def slice_records(shard: pa.Buffer, entries: list[dict]) -> list[bytes]:
        return [
            shard[entry["offset"] :][: entry["size"]].to_pybytes() for entry in entries
        ]

    for batch in batches:
        for content, entries in zip(batch["content"], batch["entries"]):
            shard_index = pa.RecordBatch.from_struct_array(entries.values)
            yield from _decode_records(
                shard_index, partial(slice_records, content.as_buffer()), packed
            )


def _decode_records(
    index: pa.RecordBatch, read_records: Callable[[list], list[bytes]], packed: bool
) -> Batches:
    """Read, verify and decode the records for the given index entries, about a megabyte at a time."""
    checksummer = Checksummer()
    slice_starts = np.flatnonzero(run_starts(np.cumsum(index["size"]) // SLICE_BYTES))
    for start, stop in zip(slice_starts, [*slice_starts[1:], len(index)]):
        entries = index[start:stop].to_pylist()
        records = read_records(entries)
        sequences = [record[SEQUENCE_IN_RECORD] for record in records]
        for entry, record, expected in zip(
            entries, records, _frame_records(sequences, checksummer)
        ):
            if record != expected:
                raise ValueError(
                    "Damaged record in {file} at offset {offset}".format(**entry)
                )
        doc_ids, tokens = zip(*map(_deserialize, sequences))
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": index["start"][start:stop],
                "token_ids": (
                    [ids.tobytes() for ids in tokens] if packed else list(tokens)
                ),
            }
        )


def _read_ranges(root: str, entries: list[dict]) -> list[bytes]:
    """Read each entry's byte range, opening each file once and coalescing adjacent ranges."""
    records, sorted_entries = {}, sorted(entries, key=itemgetter("file", "offset"))
    for file_name, file_entries in groupby(sorted_entries, itemgetter("file")):
        range_groups = []
        for entry in file_entries:
            if not range_groups or sum(range_groups[-1][-1]) != entry["offset"]:
                range_groups.append([])
            range_groups[-1].append((entry["offset"], entry["size"]))
        with open_seekable(f"{root}/{file_name}") as shard:
            for ranges in range_groups:
                base = ranges[0][0]
                data = shard.read_at(sum(ranges[-1]) - base, base)
                records |= {
                    (file_name, offset): data[offset - base : offset - base + size]
                    for offset, size in ranges
                }
    return [records[entry["file"], entry["offset"]] for entry in entries]
