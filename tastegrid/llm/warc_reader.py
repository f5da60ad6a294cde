"""Read pages from WARC archives: reassemble segments, decode bodies and resolve revisits.

Tasks stream whole gzipped archives. Nearly all responses fit in one record; these are decoded by
the reading task and never shuffled. Segments are grouped by origin id across archives, sorted by
segment number and validated against the total length before they are decoded.
"""

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.llm.batches import SLICE_BYTES, SLICE_ROWS
from tastegrid.llm.task_files import read_file_chunks, iter_file_streams
from tastegrid.llm.warc_format import parse_http_payload, parse_records
from tastegrid.llm.warc_writer import PLACEHOLDER_URL
from tastegrid.operators.lookup import lookup
from tastegrid.sources.scratch import Scratch, materialize

METADATA_COLUMNS = ("page_id", "url", "record_type", "declared_digest")
METADATA_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, declared_digest STRING"
)
RESPONSE_SCHEMA = f"{METADATA_SCHEMA}, payload BINARY, error STRING"
SEGMENT_SCHEMA = (
    f"{METADATA_SCHEMA}, origin STRING, number INT, total_length BIGINT, block BINARY"
)
HEX_SHA256 = re.compile("sha256:([0-9a-f]{64})")

Rows = Iterator[dict]
Batches = Iterator[pa.RecordBatch]


def read_pages(archives: DataFrame) -> DataFrame:
    """Read one row per response or revisit from the archives at ``path``, which may be gzipped.

    The columns are ``page_id, url, record_type, payload, error`` and ``refers_to``. A revisit gets
    the payload and the smallest page id of the responses matching its digest. A record that cannot
    be restored has a null payload and the reason in ``error``. Missing fields are null, segments
    are deduplicated, and other record types are skipped. An archive with malformed WARC framing
    fails the job, since the records after the corruption cannot be located.
    """
    spark = archives.sparkSession
    paths = archives.select("path").dropna().collect()
    files = read_file_chunks(spark, sorted({path for (path,) in paths}))
    is_revisit = F.col("record_type") == "revisit"
    dependent_records, totals = Scratch(spark).write_with_totals(
        "parts",
        _map_rows(files, _parts, SEGMENT_SCHEMA),
        {"n_revisits": F.count_if(is_revisit)},
    )
    unsegmented = _map_rows(files, _read_unsegmented_responses, RESPONSE_SCHEMA)
    responses = unsegmented.union(
        _reassemble_segments(dependent_records.where(~is_revisit))
    )
    if not totals["n_revisits"]:
        return responses.withColumn("refers_to", F.lit(None).cast("long")).drop(
            "declared_digest"
        )
    # Materialize the responses to avoid decoding them again and give joins accurate size statistics.
    responses = Scratch(spark).write("responses", responses, compression="zstd")
    revisits = _resolve_revisits(
        dependent_records.where(is_revisit).select(*METADATA_COLUMNS), responses
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop(
        "declared_digest"
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    deduplicated = segments.dropDuplicates(["origin", "number"])
    n_segments = F.count("*")
    n_bytes = F.sum(F.length("block"))
    is_complete = (F.min("number") == 1) & (F.max("number") == n_segments)
    error = F.when(~is_complete | F.max("total_length").isNull(), "missing segment")
    records = deduplicated.groupBy("origin").agg(
        *(F.min_by(name, "number").alias(name) for name in METADATA_COLUMNS),
        F.sort_array(F.collect_list(F.struct("number", "block")))["block"].alias(
            "blocks"
        ),
        error.when(n_bytes != F.max("total_length"), "wrong total length").alias(
            "error"
        ),
    )
    return _map_rows(records, _decode_reassembled_responses, RESPONSE_SCHEMA)


def _resolve_revisits(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    digests = materialize(revisits.select("declared_digest").distinct())
    targets = lookup(
        responses.where(F.col("error").isNull()), digests, "declared_digest", "inner"
    )
    targets = targets.groupBy("declared_digest").agg(
        F.any_value("payload").alias("payload"), F.min("page_id").alias("refers_to")
    )
    resolved = lookup(revisits, materialize(targets), "declared_digest")
    return resolved.withColumn(
        "error", F.when(F.col("payload").isNull(), "missing response")
    )


def _read_records(files: Batches) -> Rows:
    for stream in iter_file_streams(files):
        for fields, block in parse_records(stream):
            url = fields.get("warc-target-uri")
            yield {
                "page_id": _parse_optional_int(fields.get("page-id")),
                "url": None if url == PLACEHOLDER_URL else url,
                "record_type": fields.get("warc-type"),
                "declared_digest": fields.get("warc-payload-digest"),
                "origin": fields.get("warc-segment-origin-id")
                or fields.get("warc-record-id"),
                "number": _parse_optional_int(fields.get("warc-segment-number")),
                "total_length": _parse_optional_int(
                    fields.get("warc-segment-total-length")
                ),
                "block": block,
            }


def _parts(files: Batches) -> Rows:
    """Yield the records that depend on other records: revisits and response segments."""
    for record in _read_records(files):
        record_type = record["record_type"]
        if record_type == "revisit" or (
            record_type in ("response", "continuation") and record["number"]
        ):
            yield record


def _read_unsegmented_responses(files: Batches) -> Rows:
    for record in _read_records(files):
        if record["record_type"] == "response" and not record["number"]:
            yield _decode_response(record, record.pop("block"))


def _decode_reassembled_responses(batches: Batches) -> Rows:
    for record in (row for batch in batches for row in batch.to_pylist()):
        blocks = record.pop("blocks")
        yield record if record["error"] else _decode_response(record, b"".join(blocks))


def _decode_response(record: dict, block: bytes) -> dict:
    payload = parse_http_payload(block)
    declared_digest = record["declared_digest"] or ""
    if payload is None:
        return record | {"error": "broken transfer framing"}
    digest_match = HEX_SHA256.fullmatch(declared_digest)
    if digest_match and digest_match[1] != hashlib.sha256(payload).hexdigest():
        return record | {"error": "wrong digest"}
    return record | {"payload": payload}


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)


def _map_rows(
    df: DataFrame, function: Callable[[Batches], Rows], schema: str
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    return df.mapInArrow(
        partial(_apply_and_batch_rows, function, to_arrow_schema(spark_schema)),
        spark_schema,
    )


def _apply_and_batch_rows(
    function: Callable, schema: pa.Schema, batches: Batches
) -> Batches:
    buffer, n_bytes = [], 0
    for row in function(batches):
        buffer.append(row)
        n_bytes += len(row.get("payload") or row.get("block") or b"")
        if n_bytes >= SLICE_BYTES or len(buffer) >= SLICE_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
