"""Benchmark decontamination: find texts that hold a passage of a benchmark item, edited or not.

A passage is ``length`` characters of an item (the whole item if it is shorter).
It leaks into a text that holds it with at most ``edits`` single-character
changes.  By the q-gram lemma such a place shares at least ``length + 1 - q *
(edits + 1)`` q-grams with the item, all on diagonals (position in the text minus
position in the item) within ``edits`` of each other.  So q-grams are counted in
diagonal bands that overlap by half, and places that reach the bound are kept.
From each the alignment goes on to both sides, so that every passage of the item
that holds the shared q-gram is verified, wherever it begins.

Items too short for that are found verbatim, as whole words.  A stretch that
repeats itself, such as a ruled line, counts only by its first few bytes: its
length says nothing, and each of its q-grams would meet all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.joins import spread_join, stored
from weatherloom.llm.textbytes import IS_SPACE, mix, slices, span_hashes, text_bytes

Q = 10
#: Stretches that repeat 1 to 8 bytes are shortened to about this many more.
LONGEST_PERIOD, REPEATS = 8, 16
FOUND = "array<struct<item_id: bigint, edits: int, short: boolean>>"
_TABLE_BITS = 22
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[IS_SPACE] = 0x20
_LETTER = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class Passage:
    """``length`` and ``edits`` count bytes of UTF-8.

    Items shorter than ``shortest`` must be found verbatim, and are searched for if they have ``least_words`` words.
    """

    length: int = 60
    edits: int = 4
    shortest: int = 24
    least_words: int = 1

    def budget(self, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For items of ``size`` bytes: passage length, edits allowed in it, and q-grams it must share."""
        length = np.minimum(size, self.length)
        edits = length * self.edits // self.length
        return length, edits, length + 1 - Q * (edits + 1)


def shortened(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts without most of the whole periods in stretches that repeat themselves, and their new offsets."""
    for period in range(1, LONGEST_PERIOD + 1):
        same = np.zeros(-(-len(data) // 8) * 8, bool)
        same[period : len(data)] = data[period:] == data[:-period]
        starts = (at[:-1, None] + np.arange(period)).ravel()
        same[starts[starts < len(data)]] = False
        if not (same.view(np.uint64) == 0x0101010101010101).any():  # no stretch of 15 or more
            continue
        begin, end = np.flatnonzero(np.diff(np.concatenate(([False], same, [False])))).reshape(-1, 2).T
        long = end - begin >= REPEATS + period
        begin, gone = begin[long] + REPEATS, (end - begin)[long] - REPEATS
        edges = np.zeros(len(data) + 1, np.int8)
        edges[begin] = 1
        edges[begin + gone // period * period] = -1
        drop = np.cumsum(edges, dtype=np.int8).astype(bool)
        data, at = data[~drop[:-1]], at - np.concatenate(([0], np.cumsum(drop)))[at]
    return data, at


def _plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes with every white-space character as one space and without long repeats, and offsets."""
    data, at = text_bytes(pc.utf8_lower(texts))
    return shortened(_PLAIN[data], at)


def _grams(data: np.ndarray) -> np.ndarray:
    """A number for the ``Q`` bytes from each position on."""
    n = max(0, len(data) - Q + 1)
    padded = np.append(data, np.zeros(8, np.uint8))
    low = np.ndarray((n,), "<u8", buffer=padded, strides=(1,))
    high = np.ndarray((n,), "<u8", buffer=padded, offset=Q - 8, strides=(1,))
    return low * np.uint64(0x9E3779B97F4A7C15) ^ mix(high)


class PassageIndex:
    """The q-grams of a block of benchmark items, with the places where each occurs."""

    def __init__(self, ids: list[int], texts: list[str], passage: Passage):
        self.ids, self.passage = np.array(ids, np.int64), passage
        self.data, self.at = _plain(pa.array(texts, pa.string()))
        self.length, self.edits, self.shared = passage.budget(np.diff(self.at))
        if self.shared.min(initial=1) < 1:
            raise ValueError("so many edits leave no q-gram to search for; allow fewer or take longer passages")
        grams = _grams(self.data)
        place = np.arange(len(grams))
        item = np.searchsorted(self.at, place, side="right") - 1
        own = place + Q <= self.at[item + 1]
        order = np.argsort(grams[own], kind="stable")
        self.places, self.items = place[own][order], item[own][order]
        self.grams, self.first = np.unique(grams[own][order], return_index=True)
        self.first = np.append(self.first, len(self.places))
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def hits(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text row, item, place in the text and place in the item of every shared q-gram."""
        grams = _grams(data)
        i = np.flatnonzero(self.table[self._slot(grams)])
        k = np.minimum(np.searchsorted(self.grams, grams[i]), len(self.grams) - 1)
        row = np.searchsorted(at, i, side="right") - 1
        real = (self.grams[k] == grams[i]) & (i + Q <= at[row + 1])
        i, k, row = i[real], k[real], row[real]
        n = self.first[k + 1] - self.first[k]
        each = np.repeat(self.first[k] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(row, n), self.items[each], np.repeat(i, n), self.places[each]

    def candidates(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """The hits that begin a stretch of one band holding as many q-grams as the lemma asks for."""
        row, item, i, j = self.hits(data, at)
        _, group, n = np.unique(row * len(self.ids) + item, return_inverse=True, return_counts=True)
        enough = n[group] >= self.shared[item]
        row, item, i, j, group = (x[enough] for x in (row, item, i, j, group))
        half = self.edits[item] + 1
        band = (i - j + len(self.data)) // half  # the band that begins here and the one half a width before
        row, item, i, j, group, band = (np.concatenate((x, y)) for x, y in zip((row, item, i, j, group, band), (row, item, i, j, group, band - 1)))
        order = np.lexsort((i, band, group))
        row, item, i, j, group, band = (x[order] for x in (row, item, i, j, group, band))
        here = np.arange(len(i))
        last = here + self.shared[item] - 1
        inside = last < len(i)
        last = np.where(inside, last, here)
        near = i[last] - i <= self.length[item] - Q + self.edits[item]
        begin = inside & near & (group[last] == group) & (band[last] == band)
        return row[begin], item[begin], i[begin], j[begin]

    def _reach(self, data: np.ndarray, at: np.ndarray, row, i, j, way: int) -> np.ndarray:
        """Fewest edits between the next 0, 1, 2 ... bytes of the item from ``j`` and the text from ``i``, going up (1) or down (-1)."""
        widest, steps = int(self.edits.max(initial=0)), int(self.length.max(initial=0))
        shift = np.arange(-widest, widest + 1)  # bytes of the text passed, less those of the item
        cost = np.tile(np.where(shift >= 0, shift, 99).astype(np.int32), (len(i), 1))
        low, high = at[row][:, None], at[row + 1][:, None]
        fewest = np.zeros((len(i), steps + 1), np.int32)
        for step in range(steps):
            place = i[:, None] + way * (step + shift)
            letter = data[np.clip(place, 0, len(data) - 1)]
            other = (letter != self.data[np.clip(j + way * step, 0, len(self.data) - 1)][:, None]) | (place < low) | (place >= high)
            new = cost + other
            new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)  # a character of the passage is missing
            cost = np.minimum.accumulate(new - shift, axis=1) + shift  # characters were put in
            fewest[:, step + 1] = cost.min(axis=1)
        return fewest

    def aligned(self, data: np.ndarray, at: np.ndarray, row, item, i, j) -> np.ndarray:
        """Fewest edits between the text and any passage of the item that holds the candidate's q-gram."""
        length = self.length[item][:, None]
        after, before = self._reach(data, at, row, i, j, 1), self._reach(data, at, row, i - 1, j - 1, -1)
        back = np.arange(after.shape[1])[None, :]  # how far before the q-gram the passage begins
        start = j[:, None] - back
        inside = (back <= length - Q) & (start >= self.at[item][:, None]) & (start + length <= self.at[item + 1][:, None])
        total = before + np.take_along_axis(after, np.maximum(length - back, 0), axis=1)
        return np.where(inside, total, 99).min(axis=1, initial=99)

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """For each text the items that leak into it, by position in the block, with the fewest edits found."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for offset, part in slices(texts):
            data, at = _plain(part)
            if len(data) < Q or not len(self.grams):
                continue
            row, item, i, j = self.candidates(data, at)
            best: dict[tuple[int, int], int] = {}
            for k in range(0, len(row), 20_000):
                s = slice(k, k + 20_000)
                edits = self.aligned(data, at, row[s], item[s], i[s], j[s])
                good = edits <= self.edits[item[s]]
                for r, b, e in zip(row[s][good].tolist(), item[s][good].tolist(), edits[good].tolist()):
                    best[r, b] = min(e, best.get((r, b), e))
            for (r, b), e in sorted(best.items()):
                out[offset + r].append({"item_id": int(self.ids[b]), "edits": e})
        return out


class ShortItems:
    """Items that are found verbatim, where no letter or digit goes on before or after them."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.data, self.at = _plain(pa.array(texts, pa.string()))
        size = np.diff(self.at)
        self.by_size: dict[int, tuple[np.ndarray, list[list[int]]]] = {}
        hashes = span_hashes(self.data, self.at[:-1], self.at[1:]) if texts else np.zeros(0, np.uint64)
        for n in np.unique(size).tolist():
            known, group = np.unique(hashes[size == n], return_inverse=True)
            own: list[list[int]] = [[] for _ in known]
            for k, item in zip(group.tolist(), np.array(ids)[size == n].tolist()):
                own[k].append(item)
            self.by_size[n] = known, own

    def search(self, texts: pa.Array) -> list[list[int]]:
        """The ids of the items in each text."""
        out: list[list[int]] = [[] for _ in range(len(texts))]
        for offset, part in slices(texts) if self.by_size else ():
            data, at = _plain(part)
            letter = _LETTER[data]
            edge = np.ones(len(data) + 1, bool)
            edge[1:-1] = ~(letter[1:] & letter[:-1])
            edge[at] = True
            for n, (known, own) in self.by_size.items():
                start = np.flatnonzero(edge[: max(0, len(edge) - n)] & edge[n:])
                row = np.searchsorted(at, start, side="right") - 1
                inside = start + n <= at[row + 1]
                start, row = start[inside], row[inside]
                if len(start):
                    hashes = span_hashes(data, start, start + n)
                    k = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    for r, i in np.unique(np.stack((row, k))[:, known[k] == hashes], axis=1).T.tolist():
                        out[offset + r] += own[i]
        return out


@dataclass(frozen=True)
class Block:
    """A part of the benchmark, ready to be held against texts."""

    passages: PassageIndex
    short: ShortItems

    def search(self, texts: pa.Array) -> list[list[dict]]:
        both = zip(self.passages.search(texts), self.short.search(texts))
        return [[x | {"short": False} for x in long] + [{"item_id": k, "edits": 0, "short": True} for k in short] for long, short in both]


def _blocks(benchmark: DataFrame, passage: Passage, most_bytes: int) -> Iterator[Block]:
    """The benchmark in blocks of at most ``most_bytes`` of text (or one longer item), read one partition at a time."""
    long, short, size = [], [], 0

    def block() -> Block:
        return Block(PassageIndex([k for k, _ in long], [t for _, t in long], passage), ShortItems([k for k, _ in short], [t for _, t in short]))

    for item in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        text = item.text.strip()
        data, _ = _plain(pa.array([item.text]))
        if len(data) < passage.shortest and (len(text.split()) < passage.least_words or not _LETTER[data].any()):
            continue
        if size and size + len(data) > most_bytes:
            yield block()
            long, short, size = [], [], 0
        (short if len(data) < passage.shortest else long).append((item.item_id, text if len(data) < passage.shortest else item.text))
        size += len(data)
    if size:
        yield block()


def _search_udf(block: Broadcast):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("short", pa.bool_())]))

    @F.arrow_udf(FOUND)
    def leaks(texts: pa.Array) -> pa.Array:
        return pa.array(block.value.search(texts), kind)

    return leaks(F.coalesce("text", F.lit("")))


def with_leaks(documents: DataFrame, benchmark: DataFrame, passage: Passage = Passage(), *, column: str = "leaks", block_bytes: int = 4 << 20) -> DataFrame:
    """``documents`` with the benchmark items that leak into each whole text, as ``array<struct<item_id, edits, short>>``.

    The benchmark is a query set, held against all documents in blocks of at most ``block_bytes``.  A benchmark of
    several blocks takes one pass over the documents for each; only the leaks found are stored between the passes, and
    executors hold one block at a time.  ``short`` marks items shorter than ``passage.shortest``, found verbatim as whole
    words.  Clean, null and empty texts get an empty array.  Items without id, or without a letter or digit, are ignored.
    Repeated items are all reported.  A column of that name is replaced.
    """
    share = documents.sparkSession.sparkContext.broadcast
    blocks = _blocks(benchmark, passage, block_bytes)
    block, further = next(blocks, None), next(blocks, None)
    if further is None:
        return documents.withColumn(column, _search_udf(share(block)) if block else F.array().cast(FOUND))
    passes = []
    while block:
        shared = share(block)
        found = documents.select(F.md5("text").alias("_key"), _search_udf(shared).alias("_found")).where(F.size("_found") > 0)
        passes.append(stored(found.dropDuplicates(["_key"])))
        shared.destroy()
        block, further = further, next(blocks, None)
    every = reduce(DataFrame.union, passes).groupBy("_key").agg(F.array_sort(F.flatten(F.collect_list("_found"))).alias("_found"))
    rows = documents.drop(column).select(F.struct("*").alias("_row"), F.md5("text").alias("_key"))
    joined = spread_join(rows, every, "_key", F.col("_row")).select("_row", F.coalesce("_found", F.array().cast(FOUND)).alias("_found"))
    columns = [F.col("_found" if c == column else f"_row.`{c}`").alias(c) for c in documents.columns]
    return joined.select(*columns, *([] if column in documents.columns else [F.col("_found").alias(column)]))
