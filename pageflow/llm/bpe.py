"""Byte-pair encoding of whole batches through an index of pair occurrences.

The distinct words of a batch lie in one linked array of symbols. An index maps
every mergeable pair to all its positions; merges are applied in ascending rank,
each to all its positions at once, and only the neighbours' entries of the index
change. A pair made by a merge always has a later rank than that merge, so one
ascending pass leaves every word as if it had been merged alone.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from pageflow.llm.arrowtext import bytes_of, offsets_of, positions

#: Split patterns of the two supported kinds of tokenizer files.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LEADING_SPACE = " "
#: Text between ASCII white space. Python's own split also cuts at U+001C to U+001F.
SOLID = regex.compile(r"[^\t-\r ]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files: the
    byte's own character where it is printable, else the next one from 256 on."""
    own = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Ids, merges and special tokens of a ``tokenizers`` JSON file (model BPE over bytes)."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        data = json.loads(spec)
        model, ids = data["model"], data["model"]["vocab"]
        self.ending = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.size = max([*ids.values(), *self.special.values()]) + 1
        self.width = np.uint16 if self.size <= 1 << 16 else np.uint32
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int32)
        self.last = np.array([ids[c + self.ending] for c in letters], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        cut = len(self.ending)
        self.left = np.array([ids[a] for a, _ in pairs], np.int64)
        self.right = np.array([ids[b] for _, b in pairs], np.int64)
        self.merged = np.array([ids[(a[:-cut] if cut and a.endswith(self.ending) else a) + b]
                                for a, b in pairs], np.int32)
        keys = self.left * self.size + self.right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        whole = Tokenizer.from_str(spec)
        self.normalize = whole.normalizer.normalize_str if whole.normalizer else None
        splitter = data["pre_tokenizer"]
        inner = splitter.get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
        self.keeps_space = inner is None
        self.find = regex.compile(inner or BYTE_LEVEL).findall
        byte_of = {c: b for b, c in enumerate(letters)}
        self.token_bytes = [b""] * self.size
        for token, i in ids.items():
            body, end = (token[:-cut], b" ") if cut and token.endswith(self.ending) else (token, b"")
            self.token_bytes[i] = (bytes(byte_of[c] for c in body) + end if all(c in byte_of for c in body)
                                   else token.encode())
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 where they don't merge."""
        wanted = a.astype(np.int64) * self.size + b
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], -1)


@lru_cache(maxsize=4)
def vocabulary(spec: str) -> Vocabulary:
    return Vocabulary(spec)


class PairIndex:
    """All positions of every mergeable pair, by the rank of the pair's merge."""

    def __init__(self):
        self.found: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []

    def add(self, ranks: np.ndarray, at: np.ndarray) -> None:
        real = ranks >= 0
        ranks, at = ranks[real], at[real]
        if len(ranks) == 0:
            return
        order = np.argsort(ranks, kind="stable")
        ranks, at = ranks[order], at[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist(), len(ranks)]
        for k, rank in enumerate(ranks[starts[:-1]].tolist()):
            part = at[starts[k]:starts[k + 1]]
            if rank in self.found:
                self.found[rank].append(part)
            else:
                self.found[rank] = [part]
                heapq.heappush(self.active, rank)

    def pop(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.active)
        parts = self.found.pop(rank)
        at = np.sort(np.concatenate(parts))
        return rank, at[np.concatenate([[True], at[1:] != at[:-1]])]


def merge_words(v: Vocabulary, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of each word, flat, and the words' offsets into them."""
    raw, ends = bytes_of(words)
    n = len(raw)
    symbol = v.inner[raw]
    after = np.arange(1, n + 1, dtype=np.int64)
    before = np.arange(-1, n - 1, dtype=np.int64)
    full = np.diff(ends) > 0
    symbol[ends[1:][full] - 1] = v.last[raw[ends[1:][full] - 1]]
    after[ends[1:][full] - 1] = -1
    before[ends[:-1][full]] = -1
    index = PairIndex()
    at = np.flatnonzero(after >= 0)
    small = int(max(v.inner.max(), v.last.max())) + 1
    grid = v.ranks(np.repeat(np.arange(small), small), np.tile(np.arange(small), small)).astype(np.int32)
    index.add(grid[symbol[at].astype(np.int64) * small + symbol[at + 1]], at)
    while index.active:
        rank, at = index.pop()
        a, b, new = v.left[rank], v.right[rank], v.merged[rank]
        second = after[at]
        valid = (symbol[at] == a) & (second >= 0)
        valid &= symbol[second] == b
        at, second = at[valid], second[valid]
        if a == b and len(at) > 1:  # in a run of equal symbols, merge every other pair from the left
            starts = np.concatenate([[True], second[:-1] != at[1:]])
            run = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
            odd = (np.arange(len(at)) - run) % 2 == 0
            at, second = at[odd], second[odd]
        if len(at) == 0:
            continue
        follower = after[second]
        symbol[at] = new
        symbol[second] = -1
        after[at] = follower
        real = follower >= 0
        before[follower[real]] = at[real]
        first = before[at]
        left = first[first >= 0]
        changed = np.concatenate([left, at[real]])
        index.add(v.ranks(symbol[changed], symbol[after[changed]]), changed)
    live = symbol >= 0
    kept = offsets_of(live)
    return symbol[live], kept[ends]


#: Letters whose lower case is one letter and which never combine with a neighbour.
PLAIN_LETTERS = r"^[A-Za-zÀ-ÖØ-öø-įı-ſ]+$"


def _split(v: Vocabulary, units: pa.Array, spaced: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Words of stretches that are split independently of each other, flat, and
    the number of words in each. A stretch of letters is one word; the pattern
    splits the others."""
    if v.normalize:
        single = pc.match_substring_regex(units, PLAIN_LETTERS)
        plain = pc.utf8_lower(units.filter(single))
    else:
        single = pc.and_(pc.utf8_is_alpha(units), pa.array(spaced))
        plain = pc.binary_join_element_wise("", units.filter(single), LEADING_SPACE)
    single = single.to_numpy(zero_copy_only=False)
    rest = np.flatnonzero(~single)
    words: list[str] = []
    sizes = []
    find, normalize = v.find, v.normalize
    for unit, space in zip(units.take(pa.array(rest)).to_pylist(), spaced[rest].tolist(), strict=True):
        if not space and unit in v.special:
            found = [unit]
        elif normalize:
            found = find(unit.lower() if unit.isascii() else normalize(unit))
        else:
            found = find(LEADING_SPACE + unit if space else unit)
        words += found
        sizes.append(len(found))
    counts = np.ones(len(units), np.int64)
    counts[rest] = sizes
    starts = np.cumsum(single) - 1
    starts[rest] = len(plain) + offsets_of(np.array(sizes, np.int64))[:-1]
    return pa.concat_arrays([plain, pa.array(words, pa.string())]).take(
        pa.array(positions(starts, counts))), counts


def _stretches(v: Vocabulary, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts where no word can cross: the stretches, which of them follow a
    space that belongs to them, and the documents' offsets.

    Texts that hold a special token, or white space before a space (its run is
    then one word), are split exactly by the pattern instead."""
    hard = pc.match_substring(texts, "<|") if v.special else pa.array(np.zeros(len(texts), bool))
    if v.keeps_space:
        hard = pc.or_(hard, pc.match_substring_regex(
            texts, r"[\t-\r \x1c-\x1f\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}] "))
        parts = pc.split_pattern(texts, " ")
    else:
        parts = pc.ascii_split_whitespace(texts)
    flat, bounds = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    spaced = np.full(len(flat), v.keeps_space)
    spaced[bounds[:-1][np.diff(bounds) > 0]] = False
    slow = np.flatnonzero(hard.to_numpy(zero_copy_only=False))
    if len(slow) == 0:
        return flat, spaced, bounds
    marks = regex.compile("(" + "|".join(map(regex.escape, v.special)) + ")") if v.special else None
    exact: list[str] = []
    sizes = []
    for i in slow.tolist():
        text, had = texts[i].as_py(), len(exact)
        for part in marks.split(text) if marks else [text]:
            if part in v.special:
                exact.append(part)
            elif part:
                exact.extend(v.find(part) if v.keeps_space else SOLID.findall(part))
        sizes.append(len(exact) - had)
    starts, lengths = bounds[:-1].copy(), np.diff(bounds)
    starts[slow] = len(flat) + offsets_of(np.array(sizes))[:-1]
    lengths[slow] = sizes
    take = positions(starts, lengths)
    flat = pa.concat_arrays([flat, pa.array(exact, pa.string())]).take(pa.array(take))
    return flat, np.concatenate([spaced, np.zeros(len(exact), bool)])[take], offsets_of(lengths)


def encode(v: Vocabulary, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of whole texts without NULLs, flat, and the texts' offsets."""
    flat, spaced, bounds = _stretches(v, texts)
    if len(flat) == 0:
        return np.zeros(0, v.width), np.zeros(len(texts) + 1, np.int64)
    coded = flat.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) * 2 + spaced
    present = np.zeros(2 * len(coded.dictionary), bool)
    present[codes] = True
    distinct = np.flatnonzero(present)
    number = np.cumsum(present) - 1
    words, counts = _split(v, coded.dictionary.take(pa.array(distinct // 2)), distinct % 2 == 1)
    word = words.dictionary_encode()
    ids, ends = merge_words(v, word.dictionary)
    lengths, starts = np.diff(ends), ends[:-1].copy()
    for text, i in v.special.items():
        at = pc.index(word.dictionary, text).as_py()
        if at >= 0:
            lengths[at], starts[at] = 1, len(ids)
            ids = np.append(ids, i)
    which = word.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    lengths, starts = lengths[which], starts[which]
    by_unit = offsets_of(counts)
    ids = ids.astype(v.width)[positions(starts, lengths)]
    ends = offsets_of(lengths)[by_unit]
    unit = number[codes]
    size = np.diff(ends)[unit]
    return ids[positions(ends[:-1][unit], size)], offsets_of(size)[bounds]


def decode(v: Vocabulary, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Text of each list of ids; bytes that aren't UTF-8 become U+FFFD."""
    table = v.token_bytes
    return [b"".join([table[i] for i in ids[a:b].tolist()]).decode("utf-8", "replace")
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
