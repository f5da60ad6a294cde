"""Parse and fingerprint formatted conversations to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.llm.chat import ChatTemplate

FINGERPRINT_SCHEMA = (
    "n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,"
    " formatted_chars BIGINT, n_out_of_order BIGINT"
)
COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_out_of_order")
DIGEST_FIELDS = ("turns", "loss")
TURNS_PER_PART = 1024


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests per conversation from the segments output by ``format_turns``.

    ``turns_sha256`` covers each parsed turn's role and text, both newline-terminated, and
    ``loss_sha256`` covers the unescaped text included in the loss. A single-part conversation is
    hashed in the partition where it was formatted. SHA-256 is sequential, so the parts of a longer
    one are streamed through a single task in constant memory.
    """
    key_type = formatted.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"conv_id {key_type}, {FINGERPRINT_SCHEMA}")
    parts = _parse_formatted_turns(formatted, template).repartition("conv_id")
    sorted_parts = parts.sortWithinPartitions("conv_id", "position")
    return sorted_parts.mapInArrow(
        partial(_audit_batches, to_arrow_schema(schema)), schema
    )


def _parse_formatted_turns(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse turns in parts. Return digests for whole conversations, otherwise the bytes to hash."""
    turns = F.sort_array(F.collect_list(F.struct("position", "segments")))
    parts = formatted.groupBy(
        "conv_id", "block", F.floor(F.col("position") / TURNS_PER_PART)
    ).agg(
        F.min("position").alias("position"),
        ((F.min("position") == 0) & F.bool_or("is_last")).alias("is_whole"),
        F.count_if(~F.col("in_order")).alias("n_out_of_order"),
        F.flatten(turns["segments"]).alias("segments"),
    )
    text = F.array_join("segments.text", "")
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment["loss"])["text"], ""
    )
    parts = parts.withColumns(
        {"parsed": template.parse(text), "loss": template.unescape(loss_text)}
    )
    lines = F.transform(
        "parsed", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    hash_inputs = {"turns": F.array_join(lines, ""), "loss": F.col("loss")}
    is_whole = F.col("is_whole")
    return parts.select(
        "conv_id",
        "position",
        "n_out_of_order",
        F.size("parsed").alias("n_turns"),
        F.length("loss").alias("loss_chars"),
        F.length(text).alias("formatted_chars"),
        *(
            F.when(is_whole, F.sha2(hash_inputs[field], 256)).alias(f"{field}_sha256")
            for field in DIGEST_FIELDS
        ),
        *(
            F.when(~is_whole, hash_inputs[field].cast("binary")).alias(field)
            for field in DIGEST_FIELDS
        ),
    )


def _audit_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    fingerprints = (
        _compute_fingerprint(group)
        for _, group in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(fingerprints, 4096)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _compute_fingerprint(parts: Iterator[dict]) -> dict:
    hashers, counts = {
        field: hashlib.sha256() for field in DIGEST_FIELDS
    }, dict.fromkeys(COUNT_COLUMNS, 0)
    for part in parts:
        if part["turns_sha256"]:
            return part
        for field, hasher in hashers.items():
            hasher.update(part[field])
        counts = {name: total + part[name] for name, total in counts.items()}
    return (
        part
        | counts
        | {f"{field}_sha256": hasher.hexdigest() for field, hasher in hashers.items()}
    )
