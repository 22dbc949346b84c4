"""Packing documents into full training sequences, similar documents side by side.

Each document's token counts are hashed and projected to a few dimensions; its
place on a Hilbert curve through them orders the corpus, and the documents along
the curve are laid end to end and cut into sequences. Prefix sums over the whole
order leave no padding except in the very last sequence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageflow.llm import bpe
from pageflow.llm.arrowtext import binary_array, mix, offsets_of, owners, slices, texts_of
from pageflow.session import new_run_dir

DIMENSIONS = 3
BITS = 16
PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of points with ``bits``-bit coordinates
    (one column for each dimension). Neighbours on the curve are neighbours in space."""
    x = [c.astype(np.int64) for c in cells.T]
    for level in range(bits - 1, 0, -1):  # turn each sub-cube into the curve's base position
        low = (1 << level) - 1
        for d in range(len(x)):
            upper = (x[d] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[d]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swap)
            if d:
                x[d] = x[d] ^ swap
    for d in range(1, len(x)):
        x[d] = x[d] ^ x[d - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            key = (key << 1) | (((c ^ flip) >> level) & 1)
    return key


def project(ids: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Mean over each document's tokens of pseudo-random directions, as grid cells."""
    out = np.zeros((len(offsets) - 1, DIMENSIONS), np.int64)
    full = np.diff(offsets) > 0
    for d in range(DIMENSIONS):
        direction = mix(np.arange(size, dtype=np.uint64) + np.uint64(size * d + 1)) / 2.0 ** 64
        sums = np.add.reduceat(direction[ids], offsets[:-1][full]) if full.any() else np.zeros(0)
        out[full, d] = sums / np.diff(offsets)[full] * ((1 << BITS) - 1)
    return out


def pack_documents(docs: DataFrame, tokenizer, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Lay every whole text, closed by ``end_id``, into sequences of ``length`` tokens.

    Returns one row for each piece of a document that lies in one sequence:
    ``doc_id``, ``start`` (the document's ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.
    A NULL or empty text consists of the end id alone; repeated rows are packed as
    often as they occur. The order along the curve breaks ties by ``doc_id``.
    """
    spark = docs.sparkSession

    def encode(batches):
        v = bpe.vocabulary(tokenizer.value)
        for batch in slices(batches):
            ids, offsets = bpe.encode(v, texts_of(batch))
            closed = np.insert(ids, offsets[1:], end_id)
            ends = offsets + np.arange(len(offsets))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(hilbert_key(project(ids, offsets, v.size))),
                 pa.array(np.diff(ends)), binary_array(ends, closed)],
                ["doc_id", "curve", "tokens", "ids"])

    stored = new_run_dir(spark, "packing")
    (docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
     .mapInArrow(encode, "doc_id bigint, curve bigint, tokens bigint, ids binary")
     .withColumn("row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(f"{stored}/encoded"))
    encoded = spark.read.parquet(f"{stored}/encoded")
    placed = encoded.join(starts_along(encoded.select("row", "curve", "doc_id", "tokens"),
                                       ["curve", "doc_id", "row"], f"{stored}/order"), "row")
    width = bpe.vocabulary(tokenizer.value).width().itemsize

    def cut(batches):
        for batch in slices(batches, "ids"):
            ids, ends = bytes_and_ends(batch.column("ids"), width)
            begin = batch.column("position").to_numpy()
            size = np.diff(ends)
            first, last = begin // length, (begin + size - 1) // length
            bounds = offsets_of(last - first + 1)
            doc = owners(bounds)
            sequence = first[doc] + np.arange(len(doc)) - bounds[:-1][doc]
            low = np.maximum(begin[doc], sequence * length)
            high = np.minimum((begin + size)[doc], (sequence + 1) * length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(low - begin[doc]), pa.array(high - low),
                 binary_array(offsets_of(high - low), ids.astype("<u4")), pa.array(size[doc]),
                 pa.array(sequence), pa.array(low - sequence * length)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return placed.select("doc_id", "position", "ids").mapInArrow(cut, PIECES)


def bytes_and_ends(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned integers packed in binary values, flat, and the values' offsets."""
    _, bounds, data = column.buffers()
    ends = np.frombuffer(bounds, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]].view(f"<u{width}"), (ends - ends[0]) // width


def starts_along(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``row`` and ``position``: the tokens of all rows before it in the given order.

    Ranges of the order are summed side by side; only one total for each range
    is gathered, and each range adds the totals before it.
    """
    spark = rows.sparkSession
    (rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
     .write.parquet(folder))
    ranged = spark.read.parquet(folder)
    totals = ranged.groupBy("part").agg(F.sum("tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("inside", F.sum("tokens").over(inside) - F.col("tokens"))
            .join(F.broadcast(bases), "part")
            .select("row", (F.col("base") + F.col("inside")).alias("position")))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and the ``ids`` of its pieces in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return (pieces.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.unhex(F.concat_ws("", F.col("parts.ids"))).alias("ids")))
