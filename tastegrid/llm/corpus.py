"""Readers for the tables of a text corpus, and helpers for document DataFrames."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.session import use_small_arrow_batches

# A hash table of this many ids takes about 32 MB.
MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class Corpus:
    """A folder of ``NAME.parquet`` tables. The constructor calls ``use_small_arrow_batches``."""

    spark: SparkSession
    path: str

    def __post_init__(self):
        use_small_arrow_batches(self.spark)

    @property
    def documents(self) -> DataFrame:
        """Text documents: ``doc_id, text, lang, source, n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of the documents: ``doc_id, quality, toxic``."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from training data: ``item_id, text``."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: ``page_id, url, html``."""
        return self._read("pages")

    @property
    def conversations(self) -> DataFrame:
        """Chat turns: ``conv_id, turn, role, text``."""
        return self._read("conversations")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors: ``vec_id, embedding``."""
        return self._read("embeddings")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_if_small(ids: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is small enough, to avoid shuffling texts in a join."""
    return F.broadcast(ids) if n_rows <= MAX_BROADCAST_IDS else ids


def text_digest() -> Column:
    """Return the binary SHA-256 digest of ``text``, treating null as an empty string."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
