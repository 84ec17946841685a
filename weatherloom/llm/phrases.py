"""Phrase collocations from a weighted de Bruijn graph of words.

Edges are the longest phrases of the text: from every word up to ``longest``
words on, or to the end of its piece.  Nodes are the shorter phrases in which
edges overlap.  A node's count is the flow that leaves it, the counts of all edges
that begin with it, plus the pieces that end there.  So only edges are counted in
the texts, and each level of shorter phrases follows from the one above.

A phrase of which any two neighbouring words are rare is rare itself.  A first
pass therefore counts words and pairs by a hash, and the text is cut where a word
or pair stays under ``least``.  Hashes that collide only let more through: the
counts of frequent phrases stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.llm.joins import spread_join, stored
from weatherloom.llm.textbytes import mix, slices, span_hashes, text_bytes

_SPACE, _BREAK = 0x20, 0x0A
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[[0x09]] = _SPACE
_PLAIN[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_BITS = 27  # of the table that tells frequent hashes: 16 MB, whatever the input's size
_HASHES = 1 << 22  # counted together in a task


class Words:
    """The words of some texts of one language: bytes joined by single spaces, and hashes of words and pairs."""

    def __init__(self, lang: str, texts: pa.Array):
        data, at = text_bytes(texts)
        raw = np.full(len(data) + len(at), _BREAK, np.uint8)  # a break ends each text
        raw[np.arange(len(data)) + np.repeat(np.arange(len(at) - 1), np.diff(at))] = _PLAIN[data]
        gap = (raw == _SPACE) | (raw == _BREAK)
        last = np.flatnonzero(~gap[:-1] & gap[1:])  # the last byte of each word
        kept = ~gap
        kept[last + 1] = True  # one space after each word
        breaks = np.cumsum(raw == _BREAK)[last]
        self.bytes = np.where(gap, _SPACE, raw).astype(np.uint8)[kept]
        self.ends = np.flatnonzero(self.bytes == _SPACE)
        self.starts = np.append(0, self.ends[:-1] + 1)[: len(self.ends)]
        self.joined = breaks[1:] == breaks[:-1]  # whether the next word stands in the same piece
        seed = mix(np.frombuffer(lang.encode().ljust(8)[:8], np.uint64))
        words = span_hashes(self.bytes, self.starts, self.ends) + seed
        self.word = mix(words)
        self.pair = mix(words[:-1] * np.uint64(3) + self.word[1:])

    def edges(self, frequent: np.ndarray, longest: int) -> pa.Array:
        """The longest phrase of frequent words and pairs from each word on."""
        known = _holds(frequent, self.word)
        goes_on = self.joined & known[:-1] & known[1:] & _holds(frequent, self.pair)
        stop = np.append(np.flatnonzero(~goes_on), len(known) - 1)
        first = np.flatnonzero(known)
        last = np.minimum(first + longest - 1, stop[np.searchsorted(stop, first)])
        begin, size = self.starts[first], self.ends[last] - self.starts[first]
        offsets = np.concatenate(([0], np.cumsum(size)))
        taken = np.repeat(begin - offsets[:-1], size) + np.arange(offsets[-1])
        return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.bytes[taken])])


def _holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = (hashes >> np.uint64(64 - _BITS)).astype(np.int64)
    return (table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of each batch, language by language, about a megabyte at a time."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch["text"].filter(pa.array(langs.indices.to_numpy() == code))
            for _, part in slices(texts):
                yield lang, Words(lang, part)


def _hash_counts(texts: DataFrame) -> DataFrame:
    """``(hash, n)``: occurrences of words and pairs by the upper 32 bits of their hash, summed in part."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for words in chain((words for _, words in _by_language(batches)), [None]):
            if words:
                found += [(x >> np.uint64(32)).astype(np.uint32) for x in (words.word, words.pair[words.joined])]
                size += len(found[-1]) + len(found[-2])
            if size > _HASHES or not words and size:
                values, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch([pa.array(values.view(np.int32)), pa.array(n.astype(np.int32))], ["hash", "n"])
                found, size = [], 0

    return texts.mapInArrow(of, "hash int, n int")


def _frequent(texts: DataFrame, least: int) -> np.ndarray:
    """A table of ``2**_BITS`` bits, set for each hash that occurs ``least`` times or more."""
    counts = _hash_counts(texts).groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.shiftrightunsigned("hash", 32 - _BITS).cast("long") + 1
    parts = counts.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros((1 << _BITS) >> 3, np.uint8)
    for part, bits in parts.toLocalIterator():
        table[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _edges(texts: DataFrame, frequent: np.ndarray, longest: int) -> DataFrame:
    """``(lang, phrase, words, n)`` of all edges; the empty phrase counts all words of the language."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            found = words.edges(shared.value, longest).value_counts() if len(words.word) else pa.array([], pa.struct([("values", pa.large_string()), ("counts", pa.int64())]))
            phrases = pa.concat_arrays([found.field("values").cast(pa.string()), pa.array([""])])
            n = pa.concat_arrays([found.field("counts"), pa.array([len(words.word)], pa.int64())])
            yield pa.record_batch([pa.array([lang] * len(n)), phrases, n], ["lang", "phrase", "n"])

    counted = texts.mapInArrow(of, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    spaces = F.length("phrase") - F.length(F.replace("phrase", F.lit(" ")))
    return counted.select("lang", "phrase", F.when(F.col("phrase") != "", spaces + 1).otherwise(0).alias("words"), "n")


def phrase_counts(edges: DataFrame, longest: int, least: int) -> DataFrame:
    """``(lang, phrase, words, n)`` of all phrases found at least ``least`` times, and of the empty phrase."""
    level = edges.where(F.col("words") == longest)
    found = edges.where("words = 0").union(level.where(F.col("n") >= least))
    for size in range(longest - 1, 0, -1):
        leaving = level.select("lang", F.substring_index("phrase", " ", size).alias("phrase"), "n")
        ending = edges.where(F.col("words") == size).select("lang", "phrase", "n")
        level = leaving.union(ending).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).select("lang", "phrase", F.lit(size).alias("words"), "n")
        found = found.union(level.where(F.col("n") >= least))
    return found


def _compacted(counts: DataFrame) -> DataFrame:
    """Phrases of two or more words that don't lie on a unary path: none continues, forwards or backwards, in one way only.

    A phrase lies in a longer one that is as frequent only if it does so with one word more, so paths are followed
    word by word.
    """
    longer = counts.where("words > 2")
    ends = F.expr("array(substring_index(phrase, ' ', words - 1), substring(phrase, instr(phrase, ' ') + 1))")
    unary = longer.select("lang", F.explode(ends).alias("phrase"), "n").distinct()
    return counts.where("words > 1").join(unary, ["lang", "phrase", "n"], "left_anti")


def ranked(counts: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` best phrases of each language by the score of their weakest cut."""
    words = F.split("phrase", " ")
    cuts = _compacted(counts).select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("*", F.expr("struct(lang, substring_index(phrase, ' ', cut) AS phrase)").alias("left"))
    cuts = cuts.withColumn("right", F.struct("lang", F.array_join(F.slice(words, F.col("cut") + 1, F.size(words)), " ").alias("phrase")))
    part = F.struct("lang", "phrase")
    cuts = spread_join(cuts, counts.select(part.alias("left"), F.col("n").alias("l")), "left", F.col("phrase"))
    cuts = spread_join(cuts, counts.select(part.alias("right"), F.col("n").alias("r")), "right", F.col("phrase"))
    totals = counts.where("words = 0").select("lang", "n")
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = spread_join(cuts, totals, "lang", F.col("phrase"))
    scored = cuts.withColumns({"above": whole("a") * whole("n") * 1000, "below": whole("l") * whole("r")}).withColumn("score", F.expr("above div below"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    placed = lowest.select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score").withColumn("rank", F.row_number().over(best))
    return placed.where(F.col("rank") <= keep).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(documents: DataFrame, *, longest: int = 5, least: int = 100, keep: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``keep`` phrases of each language whose words attract each other most.

    ``a`` counts a phrase of 2 to ``longest`` words, ``l`` and ``r`` its two parts at the cut where they attract each
    other least, ``n`` all words of the language; ``score`` is ``1000 * a * n / (l * r)``, rounded down.  Phrases found
    fewer than ``least`` times are left out, and so are those that only occur within one longer phrase.  Pieces end at
    punctuation and line ends; A-Z count as a-z.  Texts without a language count as ``und``; null and empty texts have
    no words; repeated documents count again.  Columns other than ``text`` and ``lang`` are ignored.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    edges = stored(_edges(texts, _frequent(texts, least), longest))
    return ranked(stored(phrase_counts(edges, longest, least)), keep)
