"""The operators of this package applied to whole stored tables, with their usual parameters.

Every function takes a session and the folder that holds the tables, and returns one row per document,
page, query vector or chat.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from revlens.llm import (
    chat_format, common_lines, lexical_search, packing, pieces, quality_classifier, quality_rules, repeated_text, resampling, secret_scan, simhash, url_filter, vector_search,
)
from revlens.session import share_package
from revlens.sources import tables

# Hosts with the path prefix that each rule covers.
URL_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""
# One stored vector in this many is also a query.
QUERY_STEP = 50
NEIGHBOURS = 5
# Documents found for each benchmark item.
HITS = 10
# Vector components are compared as whole multiples of 1 / VECTOR_SCALE.
VECTOR_SCALE = 256
# Passages of this many words are removed wherever they occur more than once.
PASSAGE_WORDS = 51
# The folder named by this variable holds tokenizer files.
TOKENIZERS, PIECE_MODEL = "TOKENIZER_DIR", "piece_bpe_32k.model"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table, in a session whose Python workers can import this package."""
    share_package(spark)
    return tables.read_table(spark, root, name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near copies."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), "doc_id")
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The stored vectors with the highest inner product for every query vector."""
    table = read_table(spark, root, "embeddings").filter(vector_search.usable(F.col("embedding")))
    vectors = table.select(F.col("vec_id").alias("id"), vector_search.scaled(F.col("embedding"), VECTOR_SCALE).alias("vector"))
    best = vector_search.exact_top_k(vectors, vectors.filter(F.col("id") % QUERY_STEP == 0), NEIGHBOURS)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), spark.sql(URL_RULES), "page_id")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where all of them lie."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents"), "doc_id")
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == secret_scan.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secret_scan.span_text(F.col("base")), 256).alias("base_sha256"),
        secret_scan.span_text(F.concat("base", "added")).alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality measures and whether the rules keep it."""
    return quality_rules.judge_quality(read_table(spark, root, "documents"), "doc_id")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats elsewhere, and what is left without it.

    ``n_removed``, ``n_spans`` and ``kept_sha256`` tell of repeated strings alone. ``n_repeated`` also counts the bytes of
    shorter passages of over 50 words that occur again, and ``text`` is what is left without both.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = repeated_text.remove_repeats(documents, words=PASSAGE_WORDS, strings="strings")
    digest = (f"strings.{name}" for name in ("n_bytes", "n_removed", "n_spans", "kept_sha256"))
    return found.select("doc_id", *digest, F.col("repeats.n_removed").alias("n_repeated"), F.col("repeats.kept").alias("text"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence and the place in it for each piece of every document."""
    documents = read_table(spark, root, "documents").withColumn("size", F.octet_length("text"))
    clusters = simhash.near_duplicates(documents, "doc_id", keep=["source", "size"])
    return packing.pack(clusters, "doc_id", "size", "source", "component_id")


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every stored dialogue, rendered for each of its speakers."""
    return chat_format.perspectives(read_table(spark, root, "conversations"), "conv_id")


def classified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score and whether the classifier keeps it."""
    return quality_classifier.classify_quality(read_table(spark, root, "documents"), "doc_id")


def encoded_documents(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The SentencePiece pieces of every document, and whether they decode to its text."""
    path = model_path or os.path.join(os.environ[TOKENIZERS], PIECE_MODEL)
    return pieces.encode_documents(read_table(spark, root, "documents"), path, "doc_id")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents that match each benchmark item's terms best."""
    documents, items = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    best = lexical_search.ranked_search(documents.withColumnRenamed("doc_id", "id"), items.withColumnRenamed("item_id", "id"), HITS)
    return best.select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much each document looks like the benchmark texts, and the rank of those drawn for it."""
    return resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), "doc_id")


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because others have them, and a digest of what is left."""
    found = common_lines.drop_common_lines(read_table(spark, root, "documents").select("doc_id", "text"), "doc_id")
    return found.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
