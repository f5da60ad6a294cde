"""Pipeline stages that turn raw documents into training tokens.

Each stage takes a session, the previous stage's output, and the corpus directory for side tables.
All stages process texts without truncation, pass through extra columns regardless of name, and
return an empty DataFrame for empty input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.corpus import Corpus, get_tokenizer_path
from tastegrid.llm.decontamination import Decontaminator
from tastegrid.llm.near_duplicates import NearDuplicateDetector
from tastegrid.llm.secret_scan import SecretScanner
from tastegrid.llm.sentence_pieces import SentencePieceTokenizer
from tastegrid.llm.toxicity import ToxicityModel
from tastegrid.sources.scratch import Scratch, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

PIECE_MODEL = "piece_bpe_32k.model"


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], corpus_dir: str
) -> DataFrame:
    """Run the named stages in order on a corpus's documents and return the final output.

    Each output is written as Parquet to the shared scratch directory and read by the next stage.
    A stage's intermediate tables and input are released as soon as its output is written.
    """
    docs = Corpus(spark, corpus_dir).documents
    previous_scratch = None
    for name, stage in stages:
        scratch = Scratch(spark)
        with scratch_scope():
            docs = scratch.write(name, stage(spark, docs, corpus_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs


def is_held_out() -> Column:
    """Return whether a document is in the evaluation split (one third, selected by id hash)."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_toxicity_model(corpus: Corpus) -> ToxicityModel:
    """Fit a model on the labelled documents of a corpus that are not held out."""
    return ToxicityModel.fit(corpus.documents, corpus.labels.filter(~is_held_out()))


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents flagged by the corpus's toxicity model.

    Rows are classified independently, including duplicates and rows with null ids. Null and empty
    texts are kept. If the model learns no toxicity features from the labels, all rows are kept.
    """
    return fit_toxicity_model(Corpus(spark, corpus_dir)).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and empty texts form a single cluster. Rows sharing an id are deduplicated to one, and
    rows with null ids are all kept.
    """
    return NearDuplicateDetector().keep_one_per_class(docs)


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages.

    Rows are checked independently. Null, empty and wordless texts are kept. If the benchmark is
    empty, all rows are kept.
    """
    return Decontaminator(Corpus(spark, corpus_dir).benchmark).drop_contaminated(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return SecretScanner().redact(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, overwriting any existing columns with those names.

    All rows are kept, including duplicates. Null and empty texts have no tokens.
    """
    tokenizer = SentencePieceTokenizer(spark, get_tokenizer_path(PIECE_MODEL))
    encoded = docs.withColumn("token_ids", tokenizer.encode("text"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))
