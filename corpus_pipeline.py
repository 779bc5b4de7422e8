"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns documents with the same columns; the last one
returns where every document lies in the training sequences. Results are written after each stage, so a lost executor
or a failed stage never repeats earlier ones.

Rows are matched by their text where a stage judges texts, so null and repeated ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from revlens.llm import packing, quality_rules, repeated_text, secret_scan, simhash
from revlens.llm.queries import PASSAGE_WORDS, read_table
from revlens.session import share_package
from revlens.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules accept; null and empty texts are not, and repeated rows go or stay together."""
    share_package(spark)
    key = F.xxhash64("lang", "text")
    judged = quality_rules.judge_quality(docs.select(key.alias("key"), "lang", "text"), "key")
    good = stored(judged.filter("kept").select("key"), "good-texts")
    return docs.join(good, key == good["key"], "left_semi")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; rows that repeat its id and text count once."""
    share_package(spark)
    text_key = F.xxhash64("text").alias("text_key")
    groups = simhash.near_duplicates(docs.select("doc_id", "text", text_key), "doc_id", keep=["text_key"]).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = stored(groups.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct(), "first-copies")
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", text_key)
    kept = keyed.join(first, keyed["doc_id"].eqNullSafe(first["kept_id"]) & (keyed["text_key"] == first["kept_key"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text_key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of over 50 words that they share; a document may end up empty."""
    share_package(spark)
    cut = repeated_text.remove_repeats(docs.select(F.struct("*").alias("row")), "row.text", words=PASSAGE_WORDS)
    return _with_text(docs, cut, F.when(F.col("row.text").isNotNull(), F.col("repeats.kept")))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with every secret replaced by a mask. A null text stays null, and repeated rows are masked alike."""
    key, text = F.xxhash64("text").alias("key"), F.col("row.text")
    found = secret_scan.find_secrets(docs.select(key, "text"), "key")
    spans = found.select("key", F.concat("base", "added").alias("spans")).filter(F.size("spans") > 0).dropDuplicates(["key"])
    joined = docs.select(F.struct("*").alias("row"), key).join(stored(spans, "masked-spans"), "key", "left")
    masked = F.when(F.col("spans").isNull(), text).otherwise(secret_scan.mask_spans(text, F.col("spans")))
    return _with_text(docs, joined, masked)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training sequence, and the place in it, of each piece of every document; those without text take no place."""
    share_package(spark)
    sized = docs.select("doc_id", "source", F.octet_length("text").alias("size"), F.xxhash64("text").alias("cluster"))
    return packing.pack(sized, "doc_id", "size", "source", "cluster")


def _with_text(docs: DataFrame, changed: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs``, held by ``changed`` as the struct ``row``, with a new text, and its length where that is a column."""
    fresh = {"text": text}
    if "n_chars" in docs.columns:
        fresh["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return changed.select(*(fresh.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, one after another, over the stored documents."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
