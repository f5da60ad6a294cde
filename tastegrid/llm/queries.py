"""Predefined queries over a corpus directory. Each applies one operator to a full table."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.batches import to_python_list, sliced_udf, build_struct_array
from tastegrid.llm.clustering import CentroidClustering
from tastegrid.llm.corpus import Corpus, get_tokenizer_path
from tastegrid.llm.decontamination import Decontaminator
from tastegrid.llm.near_duplicates import NearDuplicateDetector
from tastegrid.llm.neighbours import NeighbourSearch
from tastegrid.llm.secret_scan import ENTROPY_KIND, RULES, SecretScanner
from tastegrid.llm.sentence_pieces import SentencePieceTokenizer
from tastegrid.llm.spans import total_length
from tastegrid.llm.stages import PIECE_MODEL, is_held_out, fit_toxicity_model
from tastegrid.llm.substring_dedup import SubstringDedup
from tastegrid.llm.token_alignment import (
    LINKS_TYPE,
    TokenAligner,
    format_alignment_groups,
    with_link_scores,
)
from tastegrid.llm.token_ids import load_encoder
from tastegrid.llm.token_records import TokenRecords
from tastegrid.llm.top_k import ExactTopK
from tastegrid.llm.toxicity import DEFAULT_THRESHOLD
from tastegrid.llm.warc_reader import read_pages
from tastegrid.llm.warc_writer import write_pages
from tastegrid.operators.lookup import lookup
from tastegrid.sources.scratch import Scratch

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
ONE_QUERY_IN, ONE_EXACT_QUERY_IN = 20, 100

FIXED_POINTS_SQL = """
SELECT vec_id, [TRY_CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS point
FROM embeddings
WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
"""


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    pages = read_pages(write_pages(Corpus(spark, corpus_dir).pages, Scratch(spark)))
    return pages.select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
        "error",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
origins AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
    refers_to, CAST(NULL AS VARCHAR) AS error
FROM origins
"""


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and its duplicate flag."""
    return NearDuplicateDetector().duplicates(Corpus(spark, corpus_dir).documents)


def sentence_piece_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    tokenizer = SentencePieceTokenizer(spark, get_tokenizer_path(PIECE_MODEL))
    return tokenizer.tokenize(Corpus(spark, corpus_dir).documents)


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's match counts, a digest of its rule matches, and all secret spans."""

    def format_spans(secrets: Column) -> Column:
        entries = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    rule_matches = F.filter("secrets", lambda s: s["kind"] != ENTROPY_KIND)
    findings = SecretScanner(whole_matches=True).scan(
        Corpus(spark, corpus_dir).documents
    )
    return findings.select(
        "doc_id",
        *(count_matches(rule.kind) for rule in RULES),
        F.sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_matches(ENTROPY_KIND),
    )


def token_record_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write documents as token records, read them back, and return their offsets and checksums."""
    encoder = load_encoder(spark, get_tokenizer_path(WORD_TOKENIZER), word_by_word=True)
    docs = Corpus(spark, corpus_dir).documents
    records = TokenRecords.write(docs, encoder, END_ID, Scratch(spark))
    return records.read(packed=True).select(
        "doc_id",
        "start",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return toxicity scores and toxic passages from a model trained without held-out labels."""
    corpus = Corpus(spark, corpus_dir)
    scores = fit_toxicity_model(corpus).score(corpus.documents)
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and spans."""
    corpus = Corpus(spark, corpus_dir)
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    overlaps = Decontaminator(corpus.benchmark).scan(corpus.documents)
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and count repeated and removed bytes."""
    deduplicated = SubstringDedup().apply(Corpus(spark, corpus_dir).documents)
    sizes = (
        total_length(F.col(name)).alias(f"{name}_bytes")
        for name in ("repeated", "removed")
    )
    return deduplicated.select(
        "doc_id", *sizes, F.col("removed").alias("removed_spans"), "text"
    )


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = Corpus(spark, corpus_dir).embeddings
    return NeighbourSearch().search(
        vectors, vectors.filter(F.col("vec_id") % ONE_QUERY_IN == 0)
    )


def token_alignments(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score the alignment links by frequency."""
    aligner = TokenAligner(
        spark, get_tokenizer_path(BYTE_TOKENIZER), get_tokenizer_path(PIECE_MODEL)
    )
    count_fields = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_cuts"}

    def summarize(alignments: pa.StructArray) -> pa.StructArray:
        formatted_groups = to_python_list(format_alignment_groups(alignments))
        return build_struct_array(
            **{
                name: alignments.field(source).value_lengths()
                for name, source in count_fields.items()
            },
            digest=[
                hashlib.sha256(text).hexdigest() if text else ""
                for text in formatted_groups
            ],
            links=alignments.field("links"),
        )

    summary_udf = sliced_udf(
        summarize, f"n_a INT, n_b INT, n_groups INT, digest STRING, links {LINKS_TYPE}"
    )
    docs = Corpus(spark, corpus_dir).documents
    aligned = docs.select(
        "doc_id", summary_udf(aligner.alignment("text")).alias("summary")
    )
    return with_link_scores(aligned.select("doc_id", "summary.*")).select(
        *(F.col(name).cast("long") for name in ("doc_id", *count_fields)),
        "n_links",
        "n_best",
        "count_sum",
        F.col("digest").alias("groups_sha256"),
    )


def highest_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the exact top 10 by integer inner product for each ``vec_id`` divisible by 100."""
    vectors = Corpus(spark, corpus_dir).embeddings
    return ExactTopK().search(
        vectors, vectors.filter(F.col("vec_id") % ONE_EXACT_QUERY_IN == 0)
    )


HIGHEST_SCORES_SQL = f"""
WITH points AS ({FIXED_POINTS_SQL}),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.point, v.point)]), 0) AS score
    FROM points q JOIN points v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
    vec_id, CAST(score AS BIGINT) AS score
FROM scores
QUALIFY rank <= 10
"""


def centroid_clusters(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fit 8 clusters and return each vector's cluster, distance, inertias and centroid digest."""
    assignments, centroids = CentroidClustering().fit(
        Corpus(spark, corpus_dir).embeddings
    )
    coordinates = F.array_join(F.col("centroid").cast("array<string>"), ",")
    cluster_stats = centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        centroids.agg(F.sum("inertia")).scalar().alias("inertia"),
        F.sha2(coordinates, 256).alias("centroid_sha256"),
    )
    return lookup(assignments, cluster_stats, "cluster")


NEAREST_CENTROIDS_SQL = """
SELECT vec_id, point, cluster, centroid,
    list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2]) FOR pair IN list_zip(point, centroid)])
        AS distance
FROM points, {centroids}
QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
"""

CENTROID_CLUSTERS_SQL = f"""
WITH RECURSIVE points AS (SELECT * FROM ({FIXED_POINTS_SQL}) WHERE len(point) = 64),
rounds AS (
    SELECT 0 AS n_done, row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1 AS cluster,
        point AS centroid
    FROM points
    QUALIFY cluster < 8
    UNION ALL
    SELECT n_done + 1, cluster, coalesce(moved, centroid)
    FROM rounds LEFT JOIN (
        SELECT cluster,
            list(CAST((total - (total % n + n) % n) // n AS BIGINT) ORDER BY axis) AS moved
        FROM (
            SELECT cluster, axis, sum(point[axis]) AS total, count(*) AS n
            FROM ({NEAREST_CENTROIDS_SQL.format(centroids="rounds")}), range(1, 65) axes(axis)
            GROUP BY cluster, axis
        )
        GROUP BY cluster
    ) USING (cluster)
    WHERE n_done < 10
),
members AS ({NEAREST_CENTROIDS_SQL.format(centroids="(FROM rounds WHERE n_done = 10)")})
SELECT vec_id, CAST(cluster AS INT) AS cluster, CAST(distance AS BIGINT) AS distance,
    CAST(sum(distance) OVER (PARTITION BY cluster) AS BIGINT) AS cluster_inertia,
    CAST(sum(distance) OVER () AS BIGINT) AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members
"""
