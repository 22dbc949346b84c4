"""Licences of source files: from their own text, else from the nearest directory above
that holds a licence file."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm.arrowtext import hash_strings, owners, slices, split_words, texts_of

_GNU = [("GPL-1.0", "General", "1"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.0", "Lesser General", "2"),
        ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
            ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]

#: Telling passages of each licence, by its SPDX identifier: how its full text opens, or the
#: words that set it apart, then file headers, one-line notices and titles. A full GNU text
#: ends with a sample header, so the openings come first.
TEMPLATES = [
    ("GPL-1.0-only", "GNU General Public License Version 1, February 1989"),
    ("LGPL-2.0-only", "GNU Library General Public License Version 2, June 1991"),
    ("GPL-2.0-only", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0-only", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1-only", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0-only", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0-only", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy "
                "of the software and accompanying documentation covered by this license"),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the "
                     "following acknowledgement"),
    ("BSD-3-Clause", "contributors may be used to endorse or promote products derived from this software without "
                     "specific prior written permission"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted. THE SOFTWARE IS PROVIDED AS IS"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *((f"{name}-or-later", f"GNU {kind} Public License as published by the Free Software Foundation; either version "
       f"{version} of the License, or (at your option) any later version") for name, kind, version in _GNU),
    *((f"{name}-only", f"GNU {kind} Public License as published by the Free Software Foundation, version {version}")
      for name, kind, version in _GNU),
    *((f"{name}-only", f"This work is licensed under the GNU {kind} Public License, version {version}")
      for name, kind, version in _GNU),
    *((f"CC-{name}-4.0", f"Licensed under CC {name} 4.0") for name, _ in _COMMONS),
    *((f"CC-{name}-4.0", f"licensed under a Creative Commons {kind} 4.0 International License")
      for name, kind in _COMMONS),
    *((f"CC-{name}-4.0", f"Creative Commons {kind} 4.0 International Public License") for name, kind in _COMMONS),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("MIT", "MIT License"), ("MIT", "The MIT License"), ("MIT", "The MIT License (MIT)"), ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("Apache-2.0", "Apache License 2.0"),
]
#: A file's own statement of its licence, an identifier or an expression of several.
DECLARED = (r"SPDX-License-Identifier:[ \t]*(?P<license>\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
            r"(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*)*)")
SIMILAR = 0.8
#: Passages within longer text must fit more closely than whole lines. Templates of fewer
#: than ``TITLE`` words are titles, which must be a line of their own, word for word.
CLOSE = 0.9
TITLE = 5
#: Words of candidate passages compared at once.
COMPARED = 1_000_000
LICENSE_FILE = r"(?i)^(licen[cs]e|copying)(\.[^/]*)?$"
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def _words(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word without case or outer punctuation, and the string it is in.
    Words of punctuation alone, such as comment signs, are left out."""
    words, bounds = split_words(strings)
    coded = words.dictionary_encode()
    bare = pc.utf8_lower(pc.utf8_trim(coded.dictionary, characters=EDGES))
    code = coded.indices.to_numpy(zero_copy_only=False)
    real = pc.not_equal(bare, "").to_numpy(zero_copy_only=False)[code]
    return hash_strings(bare)[code[real]], owners(bounds)[real]


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  similar: float = SIMILAR) -> DataFrame:
    """Add ``license``, ``similarity`` and ``inherited`` to files with a ``path`` and a ``text``.

    An SPDX identifier in the text names the licence. Otherwise each line, and each passage
    as long as a template wherever its lines break, is compared with the templates by the
    cosine of their TF-IDF vectors, whose document frequencies come from all files. The best
    match of at least ``similar`` (``CLOSE`` for passages) names the file's licence, ties
    going to the earlier template. Other files inherit from the nearest directory above them
    (their own first) with a licence file, the first recognised one by path if it has several.
    A licence file whose text is not recognised gives none, and ends the search. NULL texts
    match nothing, and a NULL path neither gives nor inherits a licence. All rows and columns
    stay, but columns named like those added are replaced.
    """
    keys, owner = _words(pa.array([t for _, t in templates]))
    known = np.unique(keys)

    def holders(batches):
        for batch in slices(batches):
            found, document = _words(texts_of(batch))
            pairs = np.unique(np.stack([found[np.isin(found, known)].view(np.int64),
                                        document[np.isin(found, known)]]), axis=1)
            words, n = np.unique(pairs[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    total = files.count()
    seen = {r["word"]: r["n"] for r in files.select("text").mapInArrow(holders, "word bigint, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).collect()}  # a row for each template word at most
    idf = np.array([math.log((total + 1) / (seen.get(int(k), 0) + 1)) + 1 for k in known.view(np.int64)])
    rarest = math.log(total + 1) + 1
    vectors = np.zeros((len(templates), len(known)))
    np.add.at(vectors, (owner, np.searchsorted(known, keys)), 1)
    vectors *= idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    lengths = np.bincount(owner, minlength=len(templates))
    titles = lengths < TITLE

    def cosines(at: np.ndarray, keys: np.ndarray, weights: np.ndarray, segment: np.ndarray, count: int,
                which: np.ndarray) -> np.ndarray:
        """Similarity of segments, given as words with their segment, to some templates."""
        order = np.lexsort((keys, segment))
        keys, segment = keys[order], segment[order]
        new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (segment[1:] != segment[:-1])])
                             if len(keys) else np.zeros(0, bool))
        weight = np.diff(np.append(new, len(keys))) * weights[order[new]]
        at, segment = at[order[new]], segment[new]
        norm = np.maximum(np.sqrt(np.bincount(segment, weight ** 2, count)), 1e-9)
        hit = at >= 0
        return np.stack([np.bincount(segment[hit], weight[hit] * v[at[hit]], count) / norm for v in vectors[which]])

    def match(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            whole = texts_of(part)
            lines = pc.split_pattern(whole, "\n")
            document = owners(lines.offsets.to_numpy().astype(np.int64) - lines.offsets[0].as_py())
            found, line = _words(lines.flatten())
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            at = np.where(known[at] == found, at, -1)
            weights = np.where(at >= 0, idf[at], rarest)
            best = np.zeros((part.num_rows, len(templates)))
            near = cosines(at, found, weights, line, len(document), np.arange(len(templates)))
            near[titles[:, None] & (near < 1 - 1e-9)] = 0
            np.maximum.at(best, document, near.T)

            inside = document[line]
            squares = np.concatenate([[0], np.cumsum(weights ** 2)])
            for t in np.flatnonzero(~titles).tolist():
                size = int(lengths[t])
                # Repeated words only lengthen a passage's vector, so this is an upper bound.
                dots = np.concatenate([[0], np.cumsum(np.where(at >= 0, weights * vectors[t][at], 0))])
                bound = (dots[size:] - dots[:-size]) / np.sqrt(np.maximum(squares[size:] - squares[:-size], 1e-9))
                starts = np.flatnonzero(bound >= CLOSE - 1e-6)
                starts = starts[inside[starts] == inside[starts + size - 1]]
                for k in range(0, len(starts), COMPARED // size):
                    some = starts[k:k + COMPARED // size]
                    words = (some[:, None] + np.arange(size)).ravel()
                    near = cosines(at[words], found[words], weights[words], np.repeat(np.arange(len(some)), size),
                                   len(some), np.array([t]))[0]
                    np.maximum.at(best[:, t], inside[some], np.where(near >= CLOSE, near, 0))
            best = best.round(9)
            top = best.argmax(axis=1)
            score = best[np.arange(len(top)), top]
            declared = pc.struct_field(pc.extract_regex(whole, DECLARED), "license").to_pylist()
            names += [d or (templates[t][0] if s >= similar else None)
                      for d, t, s in zip(declared, top.tolist(), score.tolist(), strict=True)]
            scores += [1.0 if d else s for d, s in zip(declared, score.tolist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["license", "similarity"])

    parents = lambda path: F.regexp_replace(path, r"/?[^/]*$", "")
    # Input columns travel in a struct of their own, so none clashes with those added here.
    kept = [F.col(f"`{c}`") for c in files.columns if c.lower() not in ("license", "similarity", "inherited")]
    own = (files.select(F.struct(*kept).alias("file"), "path", F.col("text").rlike(r"\S").alias("worded"),
                        F.arrow_udf(match, "struct<license: string, similarity: double>")("text").alias("own"))
           .withColumn("directory", parents("path")))
    recognised = F.when(F.col("own.license").isNotNull(), F.struct("path", "own.license"))
    given = (own.where(F.col("worded") & F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE))
             .groupBy(F.col("directory").alias("above")).agg(F.min(recognised)["license"].alias("given")))
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (own.select("directory").where("directory is not null").distinct()
               .select("directory", F.explode(F.array_distinct(above)).alias("above")).join(given, "above")
               .groupBy("directory").agg(F.max_by("given", F.length("above")).alias("given")))
    return (own.join(nearest, "directory", "left")
            .select("file.*", F.coalesce("own.license", "given").alias("license"), F.col("own.similarity").alias("similarity"),
                    (F.col("own.license").isNull() & F.col("given").isNotNull()).alias("inherited")))
