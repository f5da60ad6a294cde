"""Ingest rating export files as they arrive in the landing directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastegrid.operators.summaries import merge_totals
from tastegrid.session import create_local_dataframe
from tastegrid.sources import text_files
from tastegrid.sources.folders import Folder
from tastegrid.sources.landing import refuse_unreadable_files
from tastegrid.sources.outputs import VersionedOutput
from tastegrid.streaming.feeds import FILES_PER_BATCH, landing_reader, start_batches

SCHEME_AND_HOST = "^[^/]*(//[^/]*)?/"
LOAD_LOG_SCHEMA = (
    "file_name STRING, n_valid BIGINT, n_bad BIGINT, n_blank BIGINT, rating_sum DOUBLE"
)


def start_ingest(
    spark: SparkSession,
    rating_files: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new file's lines to ``ratings`` or ``quarantine``, and log the file.

    An export is a file or a directory of part files, identified by its name in the landing
    directory. A name that Spark would skip fails the stream until the export is renamed. With a
    trigger interval (``every``), names are checked in each batch. Without one, files arriving after
    startup are not processed, so the check runs only once, regardless of backlog size.
    """
    target = VersionedOutput(spark, output)
    raw_df = landing_reader(spark, rating_files, files_per_batch).text(
        str(rating_files)
    )
    file_name = _path_segment(Folder(spark, str(rating_files)).depth())
    lines_df = raw_df.select(file_name.alias("file_name"), F.col("value").alias("line"))

    def process_batch(parsed_df: DataFrame, label: str) -> None:
        if every:
            refuse_unreadable_files(spark, rating_files)
        target.once(label, lambda folder: _write_batch(parsed_df, folder))

    return start_batches(
        text_files.parse_rating_lines(lines_df), output, process_batch, every
    )


def read_load_log(spark: SparkSession, output: str) -> DataFrame:
    """Return the valid, bad and blank line counts and the rating sum for each ingested file."""
    target = VersionedOutput(spark, output)
    if not target.versions:
        return create_local_dataframe(spark, [], LOAD_LOG_SCHEMA)
    return merge_totals(target.read_appended("load_log"), key="file_name")


def _path_segment(depth: int) -> Column:
    """Extract the segment at ``depth`` from each row's source file path."""
    segments = F.split(
        F.regexp_replace("_metadata.file_path", SCHEME_AND_HOST, ""), "/"
    )
    # A plus sign is literal in a URI path; escape it so that it is not decoded as a space.
    return F.url_decode(F.replace(segments[depth], F.lit("+"), F.lit("%2B")))


def _write_batch(parsed_df: DataFrame, folder: Folder) -> None:
    statuses = (text_files.VALID, text_files.BAD, text_files.BLANK)
    load_log = parsed_df.groupBy("file_name").agg(
        *(
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in statuses
        ),
        F.zeroifnull(F.sum("rating")).alias("rating_sum"),
    )
    folder.write_all(
        ratings=text_files.valid_ratings(parsed_df, "file_name"),
        quarantine=text_files.bad_rating_lines(parsed_df),
        load_log=load_log,
    )
