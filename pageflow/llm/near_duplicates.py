"""Documents that share most of their word n-grams, joined through prefix trees.

Documents with equal n-gram sets are joined first. The others are dealt into groups
by several minimum hashes of their sets, so that similar sets meet; within a group
the ordered sets form a trie, which all its documents walk together: overlaps with a
shared beginning are counted once, and a subtree is left as soon as its remaining
length cannot make up a link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm.arrowtext import (hash_strings, list_array, mix, offsets_of, owners, positions, slices,
                                    split_words, texts_of, window_hashes)
from pageflow.llm.components import connected_components
from pageflow.llm.rows import store_numbered
from pageflow.session import new_run_dir

#: Groups agree in ``ROWS`` minimum hashes. Sets with a similarity of 0.8 share none of the
#: ``BANDS`` kinds of groups once in ten million times, of 0.85 once in four billion.
BANDS = 30
ROWS = 4
#: Kinds of groups in the first round, which joins most similar documents.
FIRST = 3
BLOCK = 1_000
SHIFT = np.uint64(16)


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams (48-bit hashes, ascending) of each text and the texts' offsets.
    A text with fewer words has its whole sequence of words as its only member."""
    words, bounds = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words)
    lengths = np.diff(bounds)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    starts = positions(bounds[:-1], np.maximum(lengths - size + 1, 0))
    documents = np.repeat(np.arange(len(lengths)), np.maximum(lengths - size + 1, 0))
    grams = window_hashes(hashes, size)[starts] if len(starts) else np.zeros(0, np.uint64)
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        more = lengths[short] > k
        whole[more] = mix(whole[more] + hashes[bounds[short[more]] + k] + np.uint64(k + 1))
    keys = np.concatenate([grams, whole]) >> SHIFT
    keys |= np.concatenate([documents, short]).astype(np.uint64) << np.uint64(48)
    keys = np.sort(keys)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    counts = np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(lengths))
    return keys & np.uint64((1 << 48) - 1), offsets_of(counts)


def group_keys(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each non-empty set one key for each band: the hash of its minimum hashes there."""
    full = offsets[:-1][np.diff(offsets) > 0]
    spread = mix(sets)
    keys = np.zeros((BANDS, len(full)), np.uint64)
    for k in range(BANDS * ROWS):
        factor = mix(np.array([k + 1], np.uint64)) | np.uint64(1)
        least = np.minimum.reduceat(spread * factor, full)
        keys[k // ROWS] = mix(keys[k // ROWS] + least + np.uint64(k))
    return keys.T


def trie_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For ascending sets the number of the first set that each is linked with, directly
    or through others. Two sets link when they share ``percent`` of their union."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].tolist())
    ranked = [sets[i] for i in order]
    n, size = len(ranked), np.array([len(s) for s in ranked])
    tokens, token = np.unique(np.concatenate(ranked), return_inverse=True)
    holder = np.repeat(np.arange(n), size)
    held = holder[np.argsort(token, kind="stable")]
    posting = offsets_of(np.bincount(token, minlength=len(tokens)))
    own = offsets_of(size)
    common = np.zeros(n + 1, np.int64)  # length of the beginning shared with the set before
    for i in range(1, n):
        m = min(size[i - 1], size[i])
        differ = np.flatnonzero(ranked[i - 1][:m] != ranked[i][:m])
        common[i] = differ[0] if len(differ) else m
    root = np.arange(n)
    todo = [(0, n, 0, np.zeros(n, np.int64))]  # a subtree's sets, the length read, every set's overlap with it
    while todo:
        lo, hi, depth, overlap = todo.pop()
        inside = common[lo + 1:hi]
        reach = int(size[lo]) if hi - lo == 1 else int(min(inside.min(), size[lo:hi].min()))
        read = token[own[lo] + depth:own[lo] + reach]
        found = held[positions(posting[read], posting[read + 1] - posting[read])]
        overlap = overlap + np.bincount(found, minlength=n)
        best = np.minimum(overlap + size[lo:hi].max() - reach, size)
        possible = (100 + percent) * best >= percent * (size + size[lo:hi].min())
        first = root[lo]
        if (root[lo:hi] == first).all():
            possible &= root != first  # what is already connected need not be compared
        if not possible.any():
            continue
        if hi - lo == 1:
            joined = np.unique(np.append(root[possible], first))
            root[np.isin(root, joined)] = joined[0]
            continue
        cuts = [lo, *(lo + 1 + np.flatnonzero(inside == reach)).tolist(), hi]
        todo += [(a, b, reach, overlap) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    out = np.empty(n, np.int64)
    for members in np.split(np.argsort(root, kind="stable"), np.flatnonzero(np.diff(np.sort(root))) + 1):
        mine = np.array(order)[members]
        out[mine] = mine.min()
    return out


def _links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links found in groups (``key``, ``row``, ``n`` the group's size), as a star for each
    connected part. A large group is dealt into blocks, and every two blocks meet."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = groups.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("key", "row", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        rows = table.column("row").to_numpy()
        lists = table.column("ngrams").combine_chunks()
        ends = lists.offsets.to_numpy()
        values = lists.values.to_numpy()
        first = trie_components([values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], percent)
        linked = np.flatnonzero(first != np.arange(len(rows)))
        return pa.table({"a": rows[first[linked]], "b": rows[linked]})

    return met.join(sets, "row").groupBy("key", "low", "high").applyInArrow(join, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``leads`` to every row.

    Two documents link when their sets of distinct ``words``-word sequences (A-Z
    lower-cased) share at least ``percent`` of their union; ``component_id`` is the
    smallest ``doc_id`` reachable by links, and ``leads`` is true for exactly one row of
    each such group. A text without words has no n-grams and
    links with nothing. Repeated rows link like any equal texts; rows without an id
    are members, and name a component only if no member has an id.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates")
    numbered, number = store_numbered(docs, f"{folder}/rows")

    def sign(batches):
        for batch in slices(batches):
            sets, offsets = ngram_sets(texts_of(batch), words)
            counts = np.diff(offsets)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets + np.uint64(1)), dtype=np.uint64)])
            whole = mix(sums[offsets[1:]] - sums[offsets[:-1]] + counts.astype(np.uint64))
            keys = group_keys(sets, offsets)
            bands = list_array(offsets_of((counts > 0) * BANDS), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(counts), pa.array(whole.view(np.int64)), bands],
                ["row", "doc_id", "n_shingles", "whole", "bands"])

    (numbered.select(F.col(number).alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
     .mapInArrow(sign, "row bigint, doc_id bigint, n_shingles bigint, whole bigint, bands array<bigint>")
     .write.parquet(f"{folder}/signatures"))
    signatures = spark.read.parquet(f"{folder}/signatures")
    texts = (signatures.where("n_shingles > 0").groupBy("whole", "n_shingles")
             .agg(F.min("row").alias("row"), F.min("doc_id").alias("smallest"), F.first("bands").alias("bands")))
    (texts.select("row", F.posexplode("bands").alias("band", "key")).write.parquet(f"{folder}/groups"))
    groups = spark.read.parquet(f"{folder}/groups")
    shared = groups.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    groups = groups.join(shared, "key").checkpoint()

    def collect_sets(batches):
        for batch in slices(batches):
            sets, offsets = ngram_sets(texts_of(batch), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), list_array(offsets, pa.array(sets.view(np.int64)))], ["row", "ngrams"])

    (numbered.select(F.col(number).alias("row"), "text").join(groups.select("row").distinct(), "row")
     .mapInArrow(collect_sets, "row bigint, ngrams array<bigint>").write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")
    links = _links(groups.where(F.col("band") < FIRST), sets, percent).checkpoint()
    parts = connected_components(links)
    labelled = (groups.where(F.col("band") >= FIRST).join(parts.withColumnRenamed("node", "row"), "row", "left")
                .withColumn("component", F.coalesce("component", "row")))
    apart = (labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("key"))
    more = _links(groups.where(F.col("band") >= FIRST).join(apart, "key"), sets, percent)
    parts = connected_components(links.union(more))
    named = (texts.select("whole", "n_shingles", "row", "smallest").join(parts.withColumnRenamed("node", "row"), "row", "left")
             .withColumn("component", F.coalesce("component", "row")))
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = (signatures.select("row", "doc_id", "whole", "n_shingles")
             .join(named.join(smallest, "component").select("whole", "n_shingles", "component", "component_id"),
                   ["whole", "n_shingles"], "left")
             .select(F.col("row").alias(number), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce(F.col("row") == F.col("component"), F.lit(True)).alias("leads")))
    kept = [c for c in docs.columns if c not in ("n_shingles", "component_id", "leads")]
    return numbered.select(number, *kept).join(found, number).drop(number)
