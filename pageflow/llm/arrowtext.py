"""Vectorised text handling inside Spark tasks: whole texts arrive as Arrow
batches, and words, hashes and per-document lists are NumPy arrays.

Lists of values per document are kept flat, with ``offsets`` of length
``documents + 1`` marking where each document's values begin and end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8_000_000
SLICE_ROWS = 50_000


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or one text, and
    few enough rows for their numbers to fit in 16 bits."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0)
                         .to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            before = size[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(size, before + max_bytes, side="right")))
            end = min(end, begin + SLICE_ROWS)
            yield batch.slice(begin, end - begin)
            begin = end


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The texts of a batch with NULL read as empty."""
    return pc.fill_null(batch.column(column).cast(pa.string()), "")


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the values in the given ranges, range after range."""
    ends = np.cumsum(lengths, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each value the number of its document."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """One binary value per document, cut from ``data`` at item ``offsets``."""
    width = data.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer((offsets * width).astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, and the documents' offsets into them."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    real = pc.not_equal(pc.binary_length(flat), 0)
    kept = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)])
    bounds = parts.offsets.to_numpy().astype(np.int64)
    return flat.filter(real), kept[bounds - bounds[0]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the strings and the strings' offsets into them."""
    _, bounds, data = strings.buffers()
    ends = np.frombuffer(bounds, np.int32)[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string: its bytes weighted by pseudo-random numbers
    of their positions, so that equal strings agree on every machine."""
    if len(strings) == 0:
        return np.zeros(0, np.uint64)
    coded = strings.dictionary_encode()
    raw, ends = bytes_of(coded.dictionary)
    lengths = np.diff(ends)
    weights = mix(np.arange(1, int(lengths.max(initial=0)) + 1, dtype=np.uint64)
                  * np.uint64(0x9E3779B97F4A7C15))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(
        (raw.astype(np.uint64) + np.uint64(1)) * weights[positions(np.zeros_like(lengths), lengths)],
        dtype=np.uint64)])
    hashed = mix(sums[ends[1:]] - sums[ends[:-1]] + lengths.astype(np.uint64))
    return hashed[coded.indices.to_numpy(zero_copy_only=False)]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values; runs may cross documents."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + count]
    return mix(total)


def windows_inside(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of the runs that stay within one document, and offsets into them."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return positions(offsets[:-1], counts), offsets_of(counts)
