"""Toxicity categories predicted by a chain of linear classifiers.

Categories are predicted one after another; each later model also sees the
probabilities of the categories before it. While training, those are
out-of-fold predictions, so that a later model meets them as unreliable as they
are on new documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.llm.arrowtext import hash_strings, owners, slices, split_words, texts_of

#: Labels, and rows with them, that training may use at most, and words that each category may weigh.
SAMPLE = 20_000
WORDS = 400
#: Standard deviations by which a word's share of a category must differ from chance.
SURPRISE = 2.8
FOLDS = 5
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word without case or outer punctuation, and the word's document."""
    words, bounds = split_words(texts)
    coded = words.dictionary_encode()
    keys = hash_strings(pc.utf8_lower(pc.utf8_trim(coded.dictionary, characters=EDGES)))
    return keys[coded.indices.to_numpy(zero_copy_only=False)].view(np.int64), owners(bounds)


def _distinct_words(texts: pa.Array) -> pa.Array:
    lists = []
    for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
        keys, document = _word_keys(texts_of(part))
        cuts = np.searchsorted(document, np.arange(1, part.num_rows))
        lists += [np.unique(x) for x in np.split(keys, cuts)]
    return pa.array(lists[:len(texts)], pa.list_(pa.int64()))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 25) -> np.ndarray:
    """Ridge-regularised logistic regression by Newton's method; the last weight is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def labelled_rows(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, the categories and the distinct ``words`` of at most ``sample`` labelled rows.

    Rows of one id with the same words count once. Labels, and then rows if an id has
    many, are picked by hash.
    """
    agreed = (labels.groupBy("doc_id").agg(*(F.min(c).alias(c) for c in categories),
                                           *(F.max(c).alias(f"{c}_most") for c in categories)))
    for c in categories:
        agreed = agreed.where(F.col(c) == F.col(f"{c}_most"))
    chosen = agreed.select("doc_id", *categories).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    words = F.arrow_udf(_distinct_words, "array<bigint>")
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", *categories, words("text").alias("words")).distinct()
            .withColumn("pick", F.xxhash64("doc_id", "words")).checkpoint())
    last = rows.select("pick").orderBy("pick").offset(sample).limit(1).collect()
    return (rows.where(F.col("pick") < last[0]["pick"]) if last else rows).drop("pick")


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str],
              sample: int = SAMPLE) -> dict:
    """Learn the chain from labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column for each category. At most ``sample``
    labels and rows are used, picked by hash (``labelled_rows``); NULL labels, labels without a
    document and ids labelled in contradictory ways do not count. Without any
    usable label every document is predicted clean.
    """
    labelled = labelled_rows(docs, labels, categories, sample)
    found = labelled.select("doc_id", *categories, F.explode("words").alias("word"))
    counts = found.groupBy("word").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories))
    totals = labelled.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    picked: set[int] = set()
    for c in categories:  # words whose documents differ most from the rest, in standard deviations
        share = F.lit(float((totals[c] or 0) / max(1, totals["n"])))
        surprise = F.abs(F.col(c) - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
        picked |= {r.word for r in counts.where(surprise >= SURPRISE).orderBy(surprise.desc(), "word")
                   .limit(WORDS).select("word").collect()}
    chosen_words = np.array(sorted(picked), np.int64)
    seen = F.array_intersect("words", F.lit(chosen_words.tolist()).cast("array<bigint>"))
    rows = labelled.select("doc_id", *categories, seen.alias("words")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["words"]))
    x = np.zeros((len(rows), len(chosen_words)), np.float32)
    for i, r in enumerate(rows):
        x[i, np.searchsorted(chosen_words, r["words"])] = 1
    fold = np.array([r["doc_id"] for r in rows], np.int64) % 1_000_003 % FOLDS
    weights = []
    for c in categories:
        y = np.array([r[c] for r in rows], float)
        outside = np.zeros(len(rows))
        for k in range(FOLDS):
            held = fold == k
            if held.any() and not held.all():
                outside[held] = _predict(x[held], _logistic(x[~held], y[~held]))
        weights.append((_logistic(x, y) if len(rows) else np.array([*np.zeros(x.shape[1]), -30.0])).tolist())
        x = np.hstack([x, outside[:, None].astype(np.float32)])
    return {"words": chosen_words.tolist(), "weights": weights, "categories": list(categories)}


def category_probabilities(model: dict, text: str = "text") -> Column:
    """Struct with the probability of each category for a whole text."""
    known = np.array(model["words"], np.int64)
    weights = [np.array(w) for w in model["weights"]]

    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros((0, len(weights)))]
        for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            keys, document = _word_keys(texts_of(part))
            at = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
            hit = known[at] == keys if len(known) else np.zeros(len(keys), bool)
            pairs = np.unique(document[hit] * max(1, len(known)) + at[hit])
            document, word = np.divmod(pairs, max(1, len(known)))
            chain = np.zeros((part.num_rows, len(weights)))
            for k, w in enumerate(weights):
                total = np.bincount(document, w[word], part.num_rows) + w[-1]
                total += chain[:, :k] @ w[len(known):len(known) + k]
                chain[:, k] = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            out.append(chain)
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(out).T], model["categories"])

    kind = "struct<" + ",".join(f"`{c}`: double" for c in model["categories"]) + ">"
    return F.arrow_udf(score, kind)(text)


def judge_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str],
                   threshold: float = 0.5) -> DataFrame:
    """Add ``probabilities`` (one field for each category) and ``toxic``, true where
    the last category's probability reaches ``threshold``.

    All rows and columns stay, except that input columns with these names are
    replaced. NULL and empty texts are scored as texts without words.
    """
    model = fit_chain(docs, labels, categories)
    return (docs.withColumn("probabilities", category_probabilities(model))
            .withColumn("toxic", F.col("probabilities")[categories[-1]] >= threshold))
