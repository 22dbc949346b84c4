"""Corpus jobs ``(spark, tables_dir) -> DataFrame`` with production parameters.

Each applies one operator to its whole table and reduces the operator's output
to figures that can be compared: counts, digests and decisions per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.llm.clusters import cluster_vectors
from pageflow.llm.lattice import score_documents
from pageflow.llm.near_duplicates import near_duplicates
from pageflow.llm.packing import pack_documents
from pageflow.llm.passages import remove_repeated_passages
from pageflow.llm.quality import judge_quality
from pageflow.llm.secret_scan import KINDS, scan_secrets
from pageflow.llm.shipping import ship_library
from pageflow.llm.token_files import read_token_files, write_token_files
from pageflow.llm.topk import nearest
from pageflow.llm.toxicity import judge_toxicity
from pageflow.llm.tokens import decode_documents, encode_documents, load_tokenizer
from pageflow.session import new_run_dir


def read_documents(spark: SparkSession, root: str, table: str = "documents") -> DataFrame:
    ship_library(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder named by the TOKENIZER_DIR variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_decode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text
    decoded from them."""
    tokenizer = load_tokenizer(spark, tokenizer_file("byte_bpe_50k.json"))
    decoded = decode_documents(encode_documents(read_documents(spark, root), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in sequences of 2,048 tokens, with a checksum of its ids."""
    tokenizer = load_tokenizer(spark, tokenizer_file("word_bpe_49k.json"))
    pieces = pack_documents(read_documents(spark, root), tokenizer, length=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def corpus_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as flat token files and describe each document as read back."""
    tokenizer = load_tokenizer(spark, tokenizer_file("byte_bpe_50k.json"))
    folder = f"{new_run_dir(spark, 'token-files')}/corpus"
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    write_token_files(read_documents(spark, root), tokenizer, folder, end_id=0)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the measures behind the quality rules and whether it is kept."""
    judged = judge_quality(read_documents(spark, root).select("doc_id", "text"))
    return judged.select(
        "doc_id", *(f"measures.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                              "n_repeat_words")), "base_failed", "kept", "quality")


def toxicity_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labelled categories in the order of the chain: junk text, then toxic text."""
    return read_documents(spark, root, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("junk"), F.col("toxic"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the probability of each category and whether it is toxic."""
    judged = judge_toxicity(read_documents(spark, root).select("doc_id", "text"),
                            toxicity_labels(spark, root), ["junk", "toxic"])
    return judged.select("doc_id", F.col("probabilities.junk").alias("junk_probability"),
                         F.col("probabilities.toxic").alias("toxic_probability"), "toxic")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the highest inner product."""
    return nearest(read_documents(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh, picked by a checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    tokenizer = load_tokenizer(spark, tokenizer_file("word_bpe_49k.json"))
    return score_documents(read_documents(spark, root), held_out, tokenizer)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its text without passages found earlier in the corpus."""
    return remove_repeated_passages(read_documents(spark, root).select("doc_id", "text"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the size of its set of 4-word sequences and its group of near copies."""
    found = near_duplicates(read_documents(spark, root).select("doc_id", "text"), words=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding: its cluster of 16, its squared distance to the centroid, the sums of
    these distances over the cluster and over all, and a digest of the centroid."""
    members, clusters = cluster_vectors(read_documents(spark, root, "embeddings"), k=16, rounds=3, size=64, scale=64)
    described = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"),
        F.lit(clusters.agg(F.sum("inertia")).first()[0]).cast("bigint").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256).alias("centroid_sha256"))
    return members.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the number of secrets of each known form, a digest of their places, and
    the places of all, those found by novelty included."""
    found = scan_secrets(read_documents(spark, root).select("doc_id", "text"))

    def listed(kinds: list[str]) -> Column:
        return F.filter("secrets", lambda s: s.kind.isin(kinds))

    def places(kinds: list[str]) -> Column:
        return F.array_join(F.transform(listed(kinds), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    known = KINDS[:3]
    return found.select("doc_id", *(F.size(listed([k])).cast("bigint").alias(f"n_{k}") for k in known),
                        F.sha2(places(known).cast("binary"), 256).alias("base_sha256"), places(KINDS).alias("spans"))
