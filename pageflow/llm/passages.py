"""Removal of passages that documents share, by hashing runs of consecutive sentences."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageflow.llm.arrowtext import bytes_of, hash_strings, mix, owners, slices, split_words, texts_of
from pageflow.llm.rows import store_numbered
from pageflow.session import new_run_dir

#: A run has at least two sentences and this many words.
RUN_WORDS = 20
CLOSING = np.frombuffer(b".!?,;:", np.uint8)
#: Of so many words without such a mark, the one with the smallest hash closes a sentence.
#: A passage of 50 words then holds a sufficient run that is cut alike in every document.
LONGEST = 8
BASE = 0x9E3779B97F4A7C15
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: ``words`` holds a run's first word in its upper half, then its end and, in the last bit,
#: whether the run came earlier in the same batch; one number costs less to shuffle than three.
SPANS = "span bigint, doc_id bigint, row bigint, words bigint"


def sentence_ends(words: pa.Array, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each word closes a sentence; among any ``LONGEST`` words in a row one does."""
    raw, ends = bytes_of(words)
    closes = np.isin(raw[ends[1:] - 1], CLOSING)
    closes[bounds[1:][np.diff(bounds) > 0] - 1] = True
    # Windows that hold a closing word have the minimum 0, which no other word equals.
    ranks = np.where(closes, np.uint64(0), np.maximum(hashes, np.uint64(1)))
    count = len(ranks) - LONGEST + 1
    if count > 0:
        least = np.minimum.reduce([ranks[k:k + count] for k in range(LONGEST)])
        for k in range(LONGEST):
            closes[k:k + count] |= ranks[k:k + count] == least
    return closes


def sentence_runs(words: pa.Array, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end (exclusive) of the shortest sufficient run from and up to each sentence."""
    end = np.flatnonzero(sentence_ends(words, hashes, bounds)) + 1
    begin = np.concatenate([[0], end[:-1]])[:len(end)]
    document, n = owners(bounds)[begin], len(end)
    each = np.arange(n)
    last = np.maximum(np.searchsorted(end, begin + RUN_WORDS), each + 1)
    first = np.minimum(np.searchsorted(begin, end - RUN_WORDS, side="right") - 1, each - 1)
    runs = np.concatenate([(each * n + last)[last < n], (first * n + each)[first >= 0]])
    runs = np.sort(runs)
    runs = runs[np.concatenate([[True], runs[1:] != runs[:-1]])] if len(runs) else runs
    first, last = np.divmod(runs, max(1, n))
    same = document[first] == document[last]
    return begin[first[same]], end[last[same]]


def run_hashes(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each run of words, whatever its place: prefix sums over powers of an odd base."""
    def powers(base):
        out = np.full(len(hashes) + 1, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers(BASE)[:-1], dtype=np.uint64)])
    inverse = powers(pow(BASE, -1, 1 << 64))
    return mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))


def _spans(batches):
    for batch in slices(batches):
        words, bounds = split_words(texts_of(batch))
        if len(words) == 0:
            continue
        hashes = hash_strings(words)
        begin, end = sentence_runs(words, hashes, bounds)
        key = run_hashes(hashes, begin, end)
        document = owners(bounds)[begin]
        ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
        rank = np.empty(len(ids), np.int64)
        rank[np.argsort(ids, kind="stable")] = np.arange(len(ids))
        order = np.argsort(rank[document], kind="stable")
        order = order[np.argsort(key[order], kind="stable")]
        later = np.zeros(len(key), bool)
        later[order[1:]] = key[order[1:]] == key[order[:-1]]
        # Repeats within the batch are settled here and get keys of their own, so a
        # passage that everybody shares sends one row for each batch.
        row = batch.column("row").to_numpy()[document]
        key = np.where(later, mix(row.astype(np.uint64) * np.uint64(BASE) + begin.astype(np.uint64)), key)
        start = bounds[:-1][document]
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(ids[document]), pa.array(row),
             pa.array((begin - start << 32) + (end - start << 1) + later)], ["span", "doc_id", "row", "words"])


def _without(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    out, removed = [], []
    for text, runs in zip(texts.to_pylist(), repeated.to_pylist(), strict=True):
        if not runs:
            out.append(text)
            removed.append(0)
            continue
        words = [m.start() for m in WORD.finditer(text)] + [len(text)]
        kept, at, gone = [], 0, 0
        for b, e in sorted((run >> 32, (run & 0xFFFFFFFF) >> 1) for run in runs):
            if e > at:
                b = max(b, at)
                kept.append(text[words[at] if at else 0:words[b]])
                gone += e - b
                at = e
        kept.append(text[words[at]:])
        out.append("".join(kept))
        removed.append(gone)
    return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(removed, pa.int64())],
                                      ["text", "removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every sentence that lies in a run of sentences found earlier in the corpus.

    The first occurrence, by ``doc_id``, row and place, stays whole. ``text`` becomes
    what is left and ``removed_words`` counts the words cut; all rows and other columns
    stay. Sentences end at punctuation and, where it is sparse, at words picked by their
    hashes; only runs of two or more with at least 20 words count, so short common phrases
    are left alone, and passages of 50 words are always found. A later copy of a whole document
    becomes empty, and NULL and short texts stay as they are.
    """
    numbered, number = store_numbered(docs, f"{new_run_dir(docs.sparkSession, 'passages')}/rows")
    spans = (numbered.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(number).alias("row"), "text")
             .mapInArrow(_spans, SPANS))
    place = Window.partitionBy("span").orderBy("doc_id", "row", "words")
    repeated = (spans.withColumn("place", F.row_number().over(place))
                .where("place > 1 or words % 2 = 1").groupBy(F.col("row").alias(number))
                .agg(F.collect_list("words").alias("repeated")))
    left = F.arrow_udf(_without, "struct<text: string, removed: bigint>")(numbered["text"], repeated["repeated"])
    kept = [c for c in docs.columns if c != "removed_words"]
    found = numbered.join(repeated, number, "left").select(*(numbered[c] for c in kept if c != "text"), left.alias(number))
    return found.select(*(F.col(number)["text"].alias("text") if c == "text" else c for c in kept),
                        F.col(number)["removed"].alias("removed_words"))
