"""Write web pages as WARC archives, deduplicating payloads.

Only digests are shuffled to find duplicates. Each task then streams its pages into its own
archives, one gzip member per record.
"""

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.batches import SLICE_BYTES, slice_by_bytes
from tastegrid.llm.task_files import to_chunk_batch, write_files
from tastegrid.llm.warc_format import (
    RESPONSE_HEAD,
    frame_record,
    build_http_response,
    split_bytes,
)
from tastegrid.operators.lookup import lookup
from tastegrid.session import create_local_dataframe
from tastegrid.sources.folders import Folder
from tastegrid.sources.scratch import materialize, scratch_scope

MANIFEST = "manifest"
# Standard WARC profile for a revisit whose payload digest matches an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC requires a target URI, so null URLs are written as this placeholder.
PLACEHOLDER_URL = "urn:tastegrid:no-url"
UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
# A gzip member ends with the most significant byte of its uncompressed size (zero below 16 MiB).
MEMBER_END = b"\0"


class WarcLayout(NamedTuple):
    """Size and compression settings for writing pages as WARC records.

    A response longer than ``segment_bytes`` is split into continuation records, which may be in the
    next archive: a task rolls over to a new archive after writing about ``archive_bytes``.
    """

    min_revisit_bytes: int = 100
    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    archive_bytes: int = 1 << 30
    compression_level: int = 1


def write_pages(
    pages: DataFrame, folder: Folder, layout: WarcLayout = WarcLayout()
) -> DataFrame:
    """Archive ``page_id, url, html`` in a new folder, and return the ``path`` of each archive.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id is
    written as a response and the others as revisits. Every row gets a record. Null html becomes an
    empty payload. Null ids sort last, and rows that tie for the smallest id are all responses.
    Spaces and control characters in a URL are percent-encoded. Empty input produces no archives.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    digest_groups = pages.filter(
        F.length("payload") >= layout.min_revisit_bytes
    ).groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    piece_bytes = min(layout.archive_bytes, SLICE_BYTES)
    serialize = partial(_pieces, layout, date, piece_bytes)
    with scratch_scope():
        with_first_id = lookup(
            pages, materialize(digest_groups.filter("n > 1").drop("n")), "digest"
        )
        chunks = with_first_id.drop("digest").mapInArrow(serialize, "piece BINARY")
        file_names = write_files(
            chunks,
            folder / "archives",
            ".warc.gz",
            MEMBER_END,
            layout.archive_bytes // piece_bytes,
        )
    manifest = create_local_dataframe(
        folder.spark, ([f"archives/{name}"] for name in file_names), "name STRING"
    )
    folder.write(MANIFEST, manifest.coalesce(1))
    return list_archives(folder)


def list_archives(folder: Folder) -> DataFrame:
    """Return the ``path`` of each committed archive in the folder's manifest."""
    return folder.read(MANIFEST).select(
        F.concat(F.lit(f"{folder.path}/"), "name").alias("path")
    )


def _pieces(
    layout: WarcLayout, date: str, piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize pages into chunks of concatenated gzip members.

    If a chunk's last record is 16 MiB or more, an empty member is appended so that the chunk still
    ends with ``MEMBER_END``.
    """
    sub_batches = (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["payload"])
    )
    pages = (page for sub_batch in sub_batches for page in sub_batch.to_pylist())
    records = (
        record for page in pages for record in _build_records(layout, date, **page)
    )
    compress = partial(gzip.compress, compresslevel=layout.compression_level, mtime=0)
    for first_record in records:
        chunk = bytearray(compress(first_record))
        while len(chunk) < piece_bytes and (record := next(records, None)):
            chunk += compress(record)
        if not chunk.endswith(MEMBER_END):
            chunk += compress(b"")
        yield to_chunk_batch(chunk)


def _build_records(
    layout: WarcLayout,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    first_id: int | None,
) -> Iterator[bytes]:
    target_uri = (
        PLACEHOLDER_URL
        if url is None
        else UNSAFE_IN_HEADER.sub(lambda m: f"%{ord(m[0]):02X}", url)
    )

    def build_base_fields(record_type: str) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
        }

    page_fields = {
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Page-ID": page_id,
    }
    if first_id not in (None, page_id):
        revisit_fields = {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To-Date": date}
        yield frame_record(
            build_base_fields("revisit") | page_fields | revisit_fields, RESPONSE_HEAD
        )
        return

    block = build_http_response(payload, layout.chunk_bytes)
    origin_fields = build_base_fields("response")
    first, *rest = split_bytes(block, layout.segment_bytes)
    yield frame_record(
        origin_fields | page_fields | {"WARC-Segment-Number": 1 if rest else None},
        first,
    )
    for number, segment in enumerate(rest, start=2):
        segment_fields = {
            "WARC-Segment-Origin-ID": origin_fields["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number > len(rest) else None,
        }
        yield frame_record(build_base_fields("continuation") | segment_fields, segment)
