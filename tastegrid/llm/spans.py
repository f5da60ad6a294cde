"""Column expressions for spans within a text. All are subquadratic in the number of spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Inside a lambda, Spark would otherwise re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column) -> Column:
    """Build a span struct from start and end offsets."""
    return F.struct(start.alias("start"), end.alias("end"))


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def prefix_sums(sizes: Column) -> Column:
    """Compute inclusive prefix sums of a non-empty integer array with a Hillis-Steele scan."""

    def add_shifted(totals: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        shifted = F.slice(
            F.concat(F.array_repeat(F.lit(0), stride), totals), 1, F.size(totals)
        )
        return F.zip_with(totals, shifted, lambda current, previous: current + previous)

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, add_shifted
        )

    return bind(sizes, scan)


def merge_spans(spans: Column, touching: bool = False) -> Column:
    """Sort non-empty spans and merge overlapping ones. ``touching`` also merges adjacent spans.

    With starts and ends sorted separately, there is a gap wherever the n-th end precedes the next
    start.
    """
    min_gap = int(touching)

    def merge_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: (i == 0) | (pos - F.get(ends, i - 1) >= min_gap)
        )
        merged_ends = F.filter(
            ends,
            lambda pos, i: (i == F.size(ends) - 1)
            | (F.get(starts, i + 1) - pos >= min_gap),
        )
        return F.zip_with(merged_starts, merged_ends, span)

    def sort_bounds(input_spans: Column) -> Column:
        starts = F.sort_array(input_spans["start"])
        ends = F.sort_array(input_spans["end"])
        return F.struct(starts.alias("starts"), ends.alias("ends"))

    return bind(bind(spans, sort_bounds), merge_bounds)


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace sorted, disjoint byte spans of a text. A null text stays null."""

    def rebuild_text(inputs: Column) -> Column:
        data, byte_spans = inputs["data"], inputs["cuts"]
        retained_parts = F.zip_with(
            F.array_prepend(byte_spans["end"], 0),
            F.array_append(byte_spans["start"], F.length(data)),
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.when(data.isNotNull(), F.array_join(retained_parts, replacement))

    return bind(
        F.struct(text.cast("binary").alias("data"), spans.alias("cuts")), rebuild_text
    )
