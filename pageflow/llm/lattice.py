"""Language-model scores of documents from a subword lattice.

A word can be spelt with the pieces of an existing vocabulary in many ways. Its probability
is the sum over all of them, found by a forward recursion in log space. How likely each
piece is depends on the language and is learnt from the training documents, as is one more
arc for each word seen there, which spans the whole word. A document's probability is the
sum over the languages.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm import bpe
from pageflow.llm.arrowtext import (bytes_of, hash_strings, list_array, offsets_of, owners, slices,
                                    split_words, texts_of)
from pageflow.session import new_run_dir

#: A word is frequent from one in so many tokens, so there are never more of them.
FREQUENT = 50_000
#: What a word's own arc gives up for each language, so that pieces can spell new words.
DISCOUNT = 0.75
#: Part of that which goes to words known from other languages, such as names.
SHARED = 0.1
#: Languages with scores of their own, the most common ones; all others are scored as one more.
LANGUAGES = 5
#: Text handled at once; a slice's words are held several times over.
TEXT_BYTES = 8_000_000
STEP = np.uint64(0x9E3779B97F4A7C15)
DOCUMENT = ("row bigint, doc_id bigint, held_out boolean, n_tokens bigint, known bigint, base double, "
            "scores array<double>, words array<bigint>, counts array<int>")


class Pieces:
    """Log probabilities of the pieces in each language (a column of ``counts``, which has a
    row for each piece); a word's last piece ends in a space."""

    def __init__(self, v: bpe.Vocabulary, counts: np.ndarray):
        self.logs = np.log((counts + 0.1) / (counts + 0.1).sum(axis=0))
        by_length: dict[int, dict[int, int]] = {}
        for i, piece in enumerate(v.token_bytes):
            if piece and piece.decode("latin-1") not in v.special:
                key = 0
                for b in piece:
                    key = (key * int(STEP) + b + 1) & 0xFFFFFFFFFFFFFFFF
                by_length.setdefault(len(piece), {})[key] = i
        self.tables = {n: (np.array(sorted(t), np.uint64), np.array([t[k] for k in sorted(t)]))
                       for n, t in by_length.items()}

    def arcs(self, raw: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, end and piece of every piece in ``raw``, whose words have ``left`` bytes to go."""
        key, inside, found = np.zeros(len(raw), np.uint64), np.arange(len(raw)), []
        for n in range(1, max(self.tables) + 1):
            inside = inside[left[inside] >= n]
            key[inside] = key[inside] * STEP + raw[inside + n - 1] + np.uint64(1)
            if n in self.tables:
                keys, pieces = self.tables[n]
                at = np.minimum(np.searchsorted(keys, key[inside]), len(keys) - 1)
                real = keys[at] == key[inside]
                found.append((inside[real], inside[real] + n, pieces[at[real]]))
        begin, end, piece = (np.concatenate(c) for c in zip(*found, strict=True))
        return begin, end, piece

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Natural log of each word's probability in each language, over all its segmentations."""
        raw, ends = bytes_of(pc.binary_join_element_wise(words, "", " "))
        ends = ends.astype(np.int64)
        word = np.repeat(np.arange(len(words)), np.diff(ends))
        begin, end, piece = self.arcs(raw, ends[1:][word] - np.arange(len(raw)))
        # A word has one more place than it has bytes. Arcs are followed for all words side by
        # side, in the order of the places at which they end.
        owner = word[begin]
        place, source, target = end - ends[owner], begin + owner, end + owner
        order = np.argsort(place * (len(raw) + len(words)) + target)
        place, source, target, piece = place[order], source[order], target[order], piece[order]
        forward = np.full((len(raw) + len(words), self.logs.shape[1]), -np.inf)
        forward[ends[:-1] + np.arange(len(words))] = 0
        first = np.flatnonzero(np.diff(target, prepend=-1))  # of the arcs to each place
        steps = np.append(np.flatnonzero(np.diff(place, prepend=-1)), len(place))
        for a, b, i, j in zip(steps, steps[1:], np.searchsorted(first, steps), np.searchsorted(first, steps[1:]), strict=False):
            ways = forward[source[a:b]] + self.logs[piece[a:b]]
            forward[target[first[i:j]]] = np.logaddexp.reduceat(ways, first[i:j] - a, axis=0)
        return forward[ends[1:] + np.arange(len(words))]


def _lower_words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts_of(batch)))


def _by_language(language: int) -> str:
    return f"l{language}"


def count_words(docs: DataFrame, sets: int) -> DataFrame:
    """``word``, its hash ``key``, its count ``n`` in documents that aren't held out (0 for
    words that only held-out ones have), and that count by language (``l0``, ``l1``, ...)."""
    columns = [_by_language(z) for z in range(sets)]

    def count(batches):
        for batch in slices(batches, max_bytes=TEXT_BYTES):
            words, bounds = _lower_words(batch)
            coded = words.dictionary_encode()
            size, owner = len(coded.dictionary), owners(bounds)
            learned = ~batch.column("held_out").to_numpy(zero_copy_only=False)[owner]
            code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) * sets
            code += batch.column("language").to_numpy()[owner]
            n = np.bincount(code, learned, size * sets).astype(np.int64).reshape(size, sets)
            yield pa.RecordBatch.from_arrays(
                [coded.dictionary, pa.array(hash_strings(coded.dictionary).view(np.int64)), *map(pa.array, n.T.copy())],
                ["word", "key", *columns])

    kinds = "word string, key bigint, " + ", ".join(f"{c} bigint" for c in columns)
    return (docs.select("held_out", "language", "text").mapInArrow(count, kinds)
            .groupBy("key").agg(F.first("word").alias("word"), *(F.sum(c).alias(c) for c in columns))
            .withColumn("n", sum((F.col(c) for c in columns), F.lit(0))))


def score_documents(docs: DataFrame, held_out, tokenizer) -> DataFrame:
    """Log10 probability of every whole text under a model learnt from the rows where
    ``held_out`` is not true.

    Tokens are words between ASCII white space, A-Z lower-cased, and one end for each
    document. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (word frequencies with one added to each)
    and ``score``. Languages are told apart by the column ``lang``; without it, or where it
    is NULL, documents count as one more language. A NULL or empty text is an end alone; repeated rows are scored, and
    learnt from, as often as they occur; a NULL id belongs to training.
    """
    spark = docs.sparkSession
    named = docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None).cast("string"))
    common = named.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES + 1).collect()
    sets = max(1, len(common))
    language = F.lit(sets - 1)
    for z, r in enumerate(common[:LANGUAGES]):
        language = F.when(F.col("lang").eqNullSafe(r["lang"]), z).otherwise(language)
    marked = named.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", language.alias("language"),
                          F.coalesce(held_out, F.lit(False)).alias("held_out"))
    folder = new_run_dir(spark, "lattice")
    count_words(marked, sets).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    columns = ["n", *map(_by_language, range(sets))]
    seen = words.agg(*(F.sum(c).alias(c) for c in columns),
                     *(F.count_if(F.col(c) > 0).alias(f"{c}_distinct") for c in columns)).first()
    texts = {r["language"]: r["count"] for r in marked.where(~F.col("held_out")).groupBy("language").count().collect()}
    endings = sum(texts.values())
    tokens, distinct = (seen["n"] or 0) + endings, seen["n_distinct"] + (endings > 0)
    own_texts = np.array([texts.get(z, 0) for z in range(sets)])
    own_tokens = np.array([seen[c] or 0 for c in columns[1:]]) + own_texts
    own_distinct = np.array([seen[f"{c}_distinct"] for c in columns[1:]]) + (own_texts > 0)
    prior = np.log10((own_texts + 1) / (endings + sets))

    def spell(batches):
        v = bpe.vocabulary(tokenizer.value)
        total = np.zeros((sets, v.size))
        for batch in batches:
            ids, ends = bpe.merge_words(v, batch.column("word"))
            for z, name in enumerate(columns[1:]):  # each word once: new words resemble rare ones
                used = batch.column(name).to_numpy() > 0
                total[z] += np.bincount(ids, np.repeat(used, np.diff(ends)), v.size)
        z, used = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(z), pa.array(used), pa.array(total[z, used])], ["language", "piece", "n"])

    spelled = (words.where("n > 0").select("word", *columns[1:]).mapInArrow(spell, "language bigint, piece bigint, n double")
               .groupBy("language", "piece").agg(F.sum("n").alias("n")).collect())  # a row for each piece and language at most
    v = bpe.vocabulary(tokenizer.value)
    counts = np.zeros((v.size, sets))
    for r in spelled:
        counts[r["piece"], r["language"]] = r["n"]
    pieces = spark.sparkContext.broadcast(Pieces(v, counts))
    floor = math.log10(tokens + distinct + 1)

    def by_language(n, own, spelt):
        """Log10 probability in each language of words counted ``n`` times, ``own`` times there,
        that pieces spell with the log probability ``spelt``."""
        backed = np.logaddexp(math.log(1 - SHARED) + spelt, np.log(SHARED * np.maximum(n, 1e-300) / (tokens + 1))[:, None])
        backed += np.log((DISCOUNT * own_distinct + 1) / (own_tokens + 1))
        return np.logaddexp(np.log(np.maximum(own - DISCOUNT, 1e-300) / (own_tokens + 1)), backed) / math.log(10)

    def weigh(batches):
        for batch in batches:
            n = batch.column("n").to_numpy()
            own = np.stack([batch.column(c).to_numpy() for c in columns[1:]], axis=1)
            score = by_language(n, own, pieces.value.log_probabilities(batch.column("word")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("n"), pa.array(np.log10(n + 1) - floor),
                 list_array(np.arange(len(n) + 1) * sets, pa.array(score.ravel().astype(np.float32)))],
                ["key", "n", "base", "scores"])

    (words.select("word", "key", *columns).mapInArrow(weigh, "key bigint, n bigint, base double, scores array<float>")
     .write.parquet(f"{folder}/scores"))
    scores = spark.read.parquet(f"{folder}/scores")
    common = scores.where(F.col("n") * FREQUENT >= max(tokens, 1)).orderBy("key").collect()
    table = spark.sparkContext.broadcast((
        np.array([r["key"] for r in common], np.int64), np.array([r["base"] for r in common], float),
        np.array([r["scores"] for r in common], float).reshape(-1, sets)))
    end_base = math.log10(endings + 1) - floor
    end_score = by_language(np.array([endings]), own_texts[None], np.full((1, sets), -math.log(distinct + 1)))[0]

    def look_up(batches):
        keys, base, scores = table.value
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches, max_bytes=TEXT_BYTES):
            found, bounds = _lower_words(batch)
            coded = found.dictionary_encode()
            own = hash_strings(coded.dictionary).view(np.int64)
            at = np.minimum(np.searchsorted(keys, own), max(0, len(keys) - 1))
            known = keys[at] == own if len(keys) else np.zeros(len(own), bool)
            code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            owner = owners(bounds)

            def total(values):
                each = np.zeros(len(own))
                each[known] = values[at[known]]
                return np.bincount(owner, each[code], batch.num_rows)

            frequent = np.stack([total(scores[:, z]) for z in range(sets)], axis=1) + end_score + prior
            rare = ~known[code]
            pairs = np.sort(owner[rare] * max(1, len(own)) + code[rare])
            first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else pairs
            times = np.diff(np.append(first, len(pairs)))
            doc, word = np.divmod(pairs[first], max(1, len(own)))
            lists = offsets_of(np.bincount(doc, minlength=batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(batch.num_rows)), batch.column("doc_id"), batch.column("held_out"),
                 pa.array(np.diff(bounds) + 1),
                 pa.array(total(np.ones(len(keys))).astype(np.int64) + int(endings > 0)),
                 pa.array(total(base) + end_base),
                 list_array(np.arange(batch.num_rows + 1) * sets, pa.array(frequent.ravel())), list_array(lists, pa.array(own[word])),
                 list_array(lists, pa.array(times.astype(np.int32)))],
                ["row", "doc_id", "held_out", "n_tokens", "known", "base", "scores", "words", "counts"])
            row += batch.num_rows

    marked.mapInArrow(look_up, DOCUMENT).write.option("compression", "zstd").parquet(f"{folder}/documents")
    scored = spark.read.parquet(f"{folder}/documents")
    more = [f"more_{z}" for z in range(sets)]
    rare = (scored.select("row", F.explode(F.arrays_zip("words", "counts")).alias("w"))
            .select("row", F.col("w.words").alias("key"), F.col("w.counts").alias("times"))
            .join(scores.where(F.col("n") * FREQUENT < max(tokens, 1)), "key")
            .groupBy("row").agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
                                F.sum(F.col("times") * F.col("base")).alias("more_base"),
                                *(F.sum(F.col("times") * F.col("scores")[z]).alias(m) for z, m in enumerate(more))))
    add = lambda a, b: a + F.coalesce(b, F.lit(0))
    total = scored.drop("words", "counts").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", add(F.col("known"), "more_known").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"), add(F.col("base"), "more_base").alias("base_score"),
        F.array(*(add(F.col("scores")[z], m) for z, m in enumerate(more))).alias("scores"))
    best = F.array_max("scores")
    shares = F.aggregate("scores", F.lit(0.0), lambda so_far, x: so_far + F.pow(F.lit(10.0), x - best))
    return total.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score",
                        (best + F.log10(shares)).alias("score"))
