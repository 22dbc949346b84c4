"""Secrets in texts: known forms by pattern, others by how badly they compress.

A string near a word such as ``token`` or ``login`` may be a name, a path or a secret.
Names share most of their bytes with the text around them and with the identifiers of
the whole corpus; a secret shares none. So each such string is compressed together with
both, and reported if it adds nearly its whole length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm.arrowtext import slices, split_words, texts_of
from pageflow.session import ensure_checkpoint_dir

#: The kinds of spans in the order in which those with equal starts are listed.
KINDS = ["assign", "access", "hex", "novel"]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Words that make the strings after them worth a closer look, and how far they reach.
SENSITIVE = ["passw", "pwd", "secret", "token", "key", "auth", "credential", "bearer", "private", "login", "signature"]
NEAR = re.compile("|".join(SENSITIVE), re.IGNORECASE | re.ASCII)
REACH = 40
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=~-]{16,}")

AROUND = 200
#: A secret adds at least this many compressed bytes for each of its characters.
NOVEL = 0.75
#: Words that make up at least this share of all words prime the compressor: 10,000 at most.
FREQUENT = 1 / 10_000

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def identifiers(docs: DataFrame) -> bytes:
    """The frequent words of 4 to 40 bytes in all ``docs``, the most frequent one last,
    where a compressor refers to it most cheaply. Words with digits are left out, so that
    no secret passes for a name because it was copied often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, _ = split_words(texts_of(batch))
            length = pc.binary_length(words)
            named = pc.and_(pc.and_(pc.greater_equal(length, 4), pc.less_equal(length, 40)),
                            pc.invert(pc.match_substring_regex(words, "[0-9]")))
            found = pc.value_counts(words.filter(named))
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    ensure_checkpoint_dir(docs.sparkSession)
    counts = (docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word")
              .agg(F.sum("n").alias("n")).checkpoint())
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") >= FREQUENT * total).collect()
    return " ".join(r.word for r in sorted(frequent, key=lambda r: (r.n, r.word))).encode()


@lru_cache(maxsize=2)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)


def novelty(text: str, start: int, end: int, packer: zstandard.ZstdCompressor) -> float:
    """Compressed bytes that ``text[start:end]`` adds to what surrounds it, for each of its
    characters. Other copies of the string nearby do not count as surroundings."""
    found = text[start:end]
    before = text[max(start - AROUND, 0):start].replace(found, "")
    after = text[end:end + AROUND].replace(found, "")
    size = [len(packer.compress((before + part + after).encode())) for part in (found, "")]
    return (size[0] - size[1]) / len(found)


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Assigned passwords and tokens, access key ids and long hexadecimal strings."""
    lower = text.lower()
    spans = []
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def novel_spans(text: str, known: list[tuple[str, int, int]], packer: zstandard.ZstdCompressor
                ) -> list[tuple[str, int, int]]:
    """Strings shortly after a sensitive word, on its line, that hardly compress and touch no known span."""
    lower = text.lower()
    if not any(word in lower for word in SENSITIVE):
        return []
    found, done = [], 0
    for word in NEAR.finditer(text):
        line = text.find("\n", word.end())
        reach = min(word.end() + REACH, len(text) if line < 0 else line)
        for m in CANDIDATE.finditer(text, max(word.end(), done)):
            if m.start() > reach:
                break
            done = m.end()
            if (all(m.end() <= start or end <= m.start() for _, start, end in known)
                    and novelty(text, *m.span(), packer) >= NOVEL):
                found.append(("novel", *m.span()))
    return found


def scan(text: str, packer: zstandard.ZstdCompressor) -> list[dict]:
    known = known_spans(text)
    every = sorted(known + novel_spans(text, known, packer), key=lambda s: (s[1], KINDS.index(s[0])))
    return [dict(zip(("kind", "start", "end"), span, strict=True)) for span in every]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to every row of ``docs`` (``text``): an array of ``kind``, ``start`` and
    ``end`` (code points, the end exclusive), by start and then kind. NULL texts are empty;
    an input column named ``secrets`` is replaced."""
    dictionary = identifiers(docs)

    def spans(texts: pa.Array) -> pa.Array:
        packer = compressor(dictionary)
        return pa.array([scan(text.as_py() or "", packer) for text in texts], SPANS_TYPE)

    return docs.withColumn("secrets", F.arrow_udf(spans, SPANS)("text"))
