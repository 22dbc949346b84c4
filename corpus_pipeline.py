"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the one before it
left, written as Parquet and read again, and all but the last return documents with
their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.llm import jobs
from pageflow.llm.near_duplicates import near_duplicates
from pageflow.llm.packing import pack_documents
from pageflow.llm.passages import remove_repeated_passages
from pageflow.llm.quality import judge_quality
from pageflow.llm.shipping import ship_library
from pageflow.llm.tokens import load_tokenizer
from pageflow.llm.toxicity import judge_toxicity
from pageflow.session import new_run_dir


def _wrapped(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns out of the operators' way."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("none"), *others).alias("others"))


def _unwrapped(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*(F.col(c) if c in ("doc_id", "text") else F.col("others")[c].alias(c)
                          for c in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    ship_library(spark)
    return _unwrapped(judge_quality(_wrapped(docs)).where("kept"), docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain, trained on the labelled ones, finds toxic."""
    ship_library(spark)
    judged = judge_toxicity(_wrapped(docs), jobs.toxicity_labels(spark, sf_dir), ["junk", "toxic"])
    return _unwrapped(judged.where("not toxic"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its 5-word sequences."""
    ship_library(spark)
    return _unwrapped(near_duplicates(_wrapped(docs), words=5, percent=80).where("leads"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document may become empty."""
    ship_library(spark)
    return _unwrapped(remove_repeated_passages(_wrapped(docs)), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents, similar ones side by side, into sequences of 2,048 tokens."""
    ship_library(spark)
    tokenizer = load_tokenizer(spark, jobs.tokenizer_file("word_bpe_49k.json"))
    return pack_documents(docs, tokenizer, length=2048, end_id=1)


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = jobs.read_documents(spark, sf_dir)
    folder = new_run_dir(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
