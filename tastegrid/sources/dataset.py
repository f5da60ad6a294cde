"""Input tables and schemas of the movie ratings dataset."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RATING_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"
MOVIE_SCHEMA = "item_id BIGINT, title STRING, genres STRING"
EVENT_SCHEMA = f"event_id BIGINT, {RATING_SCHEMA}, received_at TIMESTAMP"
REQUEST_SCHEMA = (
    "request_id BIGINT, user_id BIGINT, item_id BIGINT, requested_at TIMESTAMP"
)
RATING_LINE_SCHEMA = "line_no BIGINT, file_name STRING, line STRING"
MOVIE_LINE_SCHEMA = "line_no BIGINT, line STRING"

PAIR_KEYS = ("user_id", "item_id")
RATING_COLUMNS = (*PAIR_KEYS, "rating", "ts")
MOVIE_COLUMNS = ("item_id", "title", "genres")


@dataclass(frozen=True)
class Dataset:
    """Reader for a directory that stores each table as ``NAME.parquet``."""

    spark: SparkSession
    path: str

    @property
    def ratings(self) -> DataFrame:
        """The rating history used to train models."""
        return self._read("ratings", RATING_SCHEMA)

    @property
    def movies(self) -> DataFrame:
        """The catalogue, one row per movie."""
        return self._read("movies", MOVIE_SCHEMA)

    @property
    def probe_ratings(self) -> DataFrame:
        """Held-out ratings used to evaluate predictions."""
        return self._read("probe_ratings", RATING_SCHEMA)

    @property
    def rating_events(self) -> DataFrame:
        """Unvalidated rating inserts and updates, with at-least-once delivery."""
        return self._read("rating_events", EVENT_SCHEMA)

    @property
    def score_requests(self) -> DataFrame:
        """User-movie pairs that need a predicted rating."""
        return self._read("score_requests", REQUEST_SCHEMA)

    @property
    def rating_lines(self) -> DataFrame:
        """The lines of a raw rating export."""
        return self._read("rating_lines", RATING_LINE_SCHEMA)

    @property
    def movie_lines(self) -> DataFrame:
        """The lines of a raw catalogue update."""
        return self._read("movie_lines", MOVIE_LINE_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")
