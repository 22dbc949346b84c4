"""Encoding documents to token ids and back with a public byte-pair vocabulary."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pageflow.llm import bpe
from pageflow.llm.arrowtext import list_array, slices, texts_of


def load_tokenizer(spark: SparkSession, path: str):
    """Broadcast a tokenizer file (a megabyte or two) read where the job starts."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, tokenizer, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Token ids of every whole text: columns ``key`` and ``ids`` (array of int).

    One row comes out for each row that goes in, repeated rows included; other
    columns are dropped, and a NULL or empty text has no ids.
    """
    def run(batches):
        v = bpe.vocabulary(tokenizer.value)
        for batch in slices(batches, text):
            ids, offsets = bpe.encode(v, texts_of(batch, text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), list_array(offsets, pa.array(ids.astype(np.int32)))], [key, "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer, key: str = "doc_id") -> DataFrame:
    """Text of every list of ids, special tokens included: columns ``key``, ``ids``
    and ``text``. NULL ids give an empty text."""
    def run(batches):
        v = bpe.vocabulary(tokenizer.value)
        for batch in batches:
            lists = batch.column("ids")
            sizes = np.array([0 if n is None else n for n in lists.value_lengths().to_pylist()], np.int64)
            texts = bpe.decode(v, lists.flatten().to_numpy(zero_copy_only=False),
                               np.concatenate([[0], np.cumsum(sizes)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), lists, pa.array(texts, pa.string())], [key, "ids", "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "ids").mapInArrow(run, f"`{key}` {kind}, ids array<int>, text string")
