"""A tokenised corpus as flat files that training jobs can map into memory.

``tokens-NNNNN.bin`` holds the ids of one range of documents as unsigned 16-bit
integers (32-bit for vocabularies above 65,536 ids), without any header;
``documents-NNNNN.bin`` their ids (64-bit); ``offsets-NNNNN.bin`` the 64-bit
position after each document within its file. ``manifest.json`` lists the files
in order with the number of tokens and documents before each, so the global
position of a document is its file's base plus its offset.
"""

from __future__ import annotations

import json
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from pageflow.llm import bpe
from pageflow.llm.arrowtext import binary_array, slices, texts_of

PARTS = ("tokens", "documents", "offsets")
READ_TOKENS = 4_000_000
#: Stands for a NULL document id in the files.
NO_ID = np.iinfo(np.int64).min
SHARDS = "file int, path string, width int, documents bigint, tokens bigint"


def write_token_files(docs: DataFrame, tokenizer, folder: str, end_id: int) -> list[dict]:
    """Write every whole text, closed by ``end_id``, in ascending order of ``doc_id``.

    ``folder`` must be reachable by all executors. A file appears under its name
    only when complete, so a task that runs twice replaces its own file with an
    equal one. Documents without an id come first; rows with the same id are
    ordered by text. Returns the manifest's entries, one for each file.
    """
    def write(batches):
        v = bpe.vocabulary(tokenizer.value)
        number = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        draft = {p: f"{root}/.{p}-{number:05d}-{uuid.uuid4().hex}" for p in PARTS}
        out = {p: store.open_output_stream(draft[p]) for p in PARTS}
        documents = tokens = 0
        for batch in slices(batches):
            ids, offsets = bpe.encode(v, texts_of(batch))
            closed = np.insert(ids, offsets[1:], end_id)
            out["tokens"].write(closed.tobytes())
            out["documents"].write(batch.column("doc_id").fill_null(NO_ID).to_numpy().astype(np.int64).tobytes())
            out["offsets"].write((tokens + offsets[1:] + np.arange(1, len(offsets))).tobytes())
            documents += batch.num_rows
            tokens += len(closed)
        for p in PARTS:
            out[p].close()
            store.move(draft[p], f"{root}/{p}-{number:05d}.bin")
        yield pa.RecordBatch.from_pylist(
            [{"file": number, "path": folder, "width": v.width().itemsize, "documents": documents,
              "tokens": tokens}] if documents else [],
            schema=pa.schema([("file", pa.int32()), ("path", pa.string()), ("width", pa.int32()),
                              ("documents", pa.int64()), ("tokens", pa.int64())]))

    ordered = (docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = sorted((r.asDict() for r in ordered.mapInArrow(write, SHARDS).collect()), key=lambda r: r["file"])
    documents = tokens = 0
    for f in files:  # prefix sums over files
        f["first_document"], f["first_token"] = documents, tokens
        documents, tokens = documents + f["documents"], tokens + f["tokens"]
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/manifest.json") as out:
        out.write(json.dumps(files).encode())
    return files


def map_file(store: fs.FileSystem, path: str, kind) -> np.ndarray:
    """A flat file as an array: mapped into memory where the store allows it."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_stream(path) as f:
        return np.frombuffer(f.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/manifest.json") as f:
        files = json.loads(f.read())

    def read(batches):
        for f in (row for batch in batches for row in batch.to_pylist()):
            store, root = fs.FileSystem.from_uri(folder)
            name = f"{f['file']:05d}.bin"
            tokens = map_file(store, f"{root}/tokens-{name}", f"<u{f['width']}")
            keys = map_file(store, f"{root}/documents-{name}", "<i8")
            ends = np.concatenate([[0], map_file(store, f"{root}/offsets-{name}", "<i8")])
            begin = 0
            while begin < len(keys):
                end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + READ_TOKENS, side="right")) - 1)
                part = ends[begin:end + 1]
                ids = binary_array(part - part[0], tokens[part[0]:part[-1]].astype("<u4"))
                own = keys[begin:end]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == NO_ID), pa.array(f["first_token"] + part[:-1]),
                     pa.array(np.diff(part)), ids], ["doc_id", "start", "n_tokens", "ids"])
                begin = end

    rows = [(f["file"], f["width"], f["first_token"]) for f in files]
    listed = spark.createDataFrame(rows, "file int, width int, first_token bigint")
    return listed.repartition(max(1, len(rows)), "file").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
