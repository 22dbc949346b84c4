"""Document quality by weak supervision: simple rules vote good, bad or abstain;
expectation-maximisation learns how often each rule is right from the votes of
all documents, and the posterior probability of good quality decides."""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.llm.arrowtext import (hash_strings, mix, offsets_of, owners, slices, split_words, texts_of,
                                    window_hashes, windows_inside)

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_upper", "n_unlettered", "n_echoes")
MEASURES_TYPE = "struct<" + ",".join(f"{m}: bigint" for m in MEASURES) + ">"

#: Rules that vote bad or abstain: a measure, what it is divided by, and the share
#: above which the rule votes bad.
RULES = (
    ("n_symbols", "n_words", 0.3),
    ("n_dup_lines", "n_lines", 0.6),
    ("n_repeat_words", "n_words", 0.3),
    ("n_upper", "n_words", 0.3),
    ("n_unlettered", "n_words", 0.25),
    ("n_echoes", "n_words", 0.2),
    ("word_chars", "n_words", 15.0),
)
#: One more rule votes good on plain prose, where every share stays below this part
#: of its limit, and abstains otherwise. That abstention is no evidence: between the two
#: limits a document is neither plain prose nor bad.
PROSE = 0.6
VOTES = len(RULES) + 1


def _per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of values in each document."""
    return np.diff(offsets_of(flags)[offsets])


def _measure_slice(texts: pa.Array) -> list[np.ndarray]:
    words, bounds = split_words(texts)
    coded = words.dictionary_encode()
    distinct, code = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
    of_word = lambda values: values.to_numpy(zero_copy_only=False)[code].astype(np.int64)
    hashes = hash_strings(distinct)[code]
    document = owners(bounds)

    symbols = np.zeros(256, np.int64)
    symbols[list(SYMBOLS.encode())] = 1
    _, ends, data = distinct.buffers()
    ends = np.frombuffer(ends, np.int32)[:len(distinct) + 1]
    marks = offsets_of(symbols[np.frombuffer(data, np.uint8)] if data is not None else np.zeros(0))

    starts, _ = windows_inside(bounds, WINDOW)
    keys = window_hashes(hashes, WINDOW)[starts] ^ mix(document[starts]) if len(starts) else np.zeros(0, np.uint64)
    repeated = starts[_occur_again(keys, first=True)]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + WINDOW, -1)

    lines = pc.split_pattern(texts, "\n")
    line_bounds = lines.offsets.to_numpy().astype(np.int64)
    line_bounds = line_bounds - line_bounds[0]
    flat = lines.flatten()
    worded = pc.match_substring_regex(flat, r"[^\t-\r ]").to_numpy(zero_copy_only=False)
    line_keys = hash_strings(flat) ^ mix(owners(line_bounds))
    again = np.zeros(len(flat), bool)
    real = np.flatnonzero(worded)
    again[real[_occur_again(line_keys[real], first=False)]] = True

    echo = np.zeros(len(words), np.int64)
    if len(words):
        echo[1:] = (hashes[1:] == hashes[:-1]) & (document[1:] == document[:-1])
    return [np.diff(bounds), _per_document(of_word(pc.utf8_length(distinct)), bounds),
            _per_document(np.diff(marks[ends])[code], bounds), _per_document(again, line_bounds),
            _per_document(np.cumsum(cover[:-1]) > 0, bounds), _per_document(worded, line_bounds),
            _per_document(of_word(pc.and_(pc.utf8_is_upper(distinct), pc.greater(pc.utf8_length(distinct), 1))), bounds),
            _per_document(1 - of_word(pc.match_substring_regex(distinct, r"\p{L}")), bounds),
            _per_document(echo, bounds)]


def _occur_again(keys: np.ndarray, first: bool) -> np.ndarray:
    """Indices of values that occur more than once, with or without the first occurrence."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.concatenate([[False], same])
    return order[later | np.concatenate([same, [False]])] if first else order[later]


def _measure(texts: pa.Array) -> pa.Array:
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    parts = [_measure_slice(texts_of(part)) for part in slices(iter([batch]))]
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], list(MEASURES))


def measure(text: str = "text") -> Column:
    """Measures of a whole text (``MEASURES``), NULL read as a text without words.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts the
    words inside 8-word windows that the text holds at least twice; ``n_echoes``
    words equal to the one before; ``n_unlettered`` words without any letter.
    """
    return F.arrow_udf(_measure, MEASURES_TYPE)(text)


def votes(measures: str = "measures") -> Column:
    """One vote for each rule: 1 good, -1 bad, 0 abstains (always without words)."""
    def above(part, whole, limit):
        total = F.col(f"{measures}.{whole}")
        return (total > 0) & (F.col(f"{measures}.{part}") > limit * total)

    marked = reduce(or_, (above(p, w, PROSE * limit) for p, w, limit in RULES))
    prose = ~marked & (F.col(f"{measures}.n_words") > 0)
    return F.array(*(F.when(above(*rule), -1).otherwise(0) for rule in RULES),
                   F.when(prose, 1).otherwise(0))


def base_failed(measures: str = "measures") -> Column:
    """Too short, or more than three tenths of the words lie in repeated windows."""
    m = lambda name: F.col(f"{measures}.{name}")
    return (m("n_words") < 20) | (100 * m("n_repeat_words") > 30 * m("n_words"))


def fit_rules(voted: DataFrame, column: str = "votes", rounds: int = 50) -> dict:
    """Learn the share of good documents and, for each rule, how often it casts each
    vote on good and on bad documents.

    Documents count by their combination of votes, of which there are at most three
    to the power of the number of rules, however large the table. Those on which all
    rules abstain teach nothing and are left out. Every count gets one made-up document
    for each class and vote, so rare votes stay possible.
    """
    table = [r for r in voted.groupBy(column).count().collect() if any(r[column])]
    cast = np.array([r[column] for r in table], int).reshape(len(table), VOTES)
    weight = np.array([r["count"] for r in table], float)
    good = np.where((cast < 0).any(axis=1), 0.1, 0.9)
    rates = np.full((2, VOTES, 3), 1 / 3)
    prior = 0.5
    for _ in range(rounds if len(table) else 0):
        for c, share in enumerate((1 - good, good)):
            seen = np.stack([(weight * share) @ (cast == v) for v in (-1, 0, 1)], axis=1) + 1
            rates[c] = seen / seen.sum(axis=1, keepdims=True)
        prior = (weight @ good + 1) / (weight.sum() + 2)
        log = [math.log(p) + sum(np.log(rates[c][j, cast[:, j] + 1]) for j in range(VOTES))
               for c, p in enumerate((1 - prior, prior))]
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
    return {"prior": float(prior), "rates": rates.tolist()}


def posterior(model: dict, column: str = "votes") -> Column:
    """Probability of good quality given the rules' votes."""
    bad, good = model["rates"]
    odds = F.lit(math.log(model["prior"] / (1 - model["prior"])))
    for j in range(VOTES):
        weights = [math.log(g / b) for b, g in zip(bad[j], good[j], strict=True)]
        if j == VOTES - 1:
            weights[1] = 0.0  # the prose rule abstains
        odds = odds + F.element_at(F.array(*map(F.lit, weights)), F.col(column)[j] + 2)
    return 1 / (1 + F.exp(-odds))


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``measures``, ``votes``, ``base_failed``, ``quality`` (posterior) and ``kept``.

    All rows and columns stay, except that input columns with these names are
    replaced. Repeated rows are judged alike, and an empty table stays empty.
    """
    voted = docs.withColumn("measures", measure()).withColumn("votes", votes())
    model = fit_rules(voted)
    return (voted.withColumn("base_failed", base_failed()).withColumn("quality", posterior(model))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))
