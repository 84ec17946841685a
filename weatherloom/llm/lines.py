"""Repeated passages across documents, found by winnowed line hashes and cut from all but their first place.

A window is a shortest stretch of consecutive lines with at least ``least_words``
words.  The smallest line hash in it is its fingerprint, so texts that share a
window share a fingerprint, and neighbouring windows mostly have the same one.
Windows whose fingerprint stands nowhere else are dropped at once.  The others are
known by the hash of all their lines and joined with their first place in the
corpus, which holds the same words.  From there the match is extended line by line
in both directions, and the later copy is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.joins import spread_join
from weatherloom.session import work_root

LEAST_WORDS = 50


def line_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each line with its outer white space removed, and its number of words."""
    lines = (text or "").encode().split(b"\n")
    hashes = np.array([xxhash.xxh64_intdigest(line.strip()) for line in lines], np.uint64).view(np.int64)
    return hashes, np.array([len(line.split()) for line in lines], np.int32)


def windows(words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end line of the shortest windows that begin or end with each line with words.

    Every line of a run with enough words lies in one of them that the run holds.
    """
    total = np.concatenate(([0], np.cumsum(words)))
    real = np.flatnonzero(words > 0)
    ends = np.searchsorted(total, total[real] + least_words)
    starts = np.searchsorted(total, total[real + 1] - least_words, side="right") - 1
    forth, back = ends <= len(words), total[real + 1] >= least_words
    both = np.concatenate((np.stack((real[forth], ends[forth]), axis=1), np.stack((starts[back], real[back] + 1), axis=1)))
    return tuple(np.unique(both, axis=0).T)


def fingerprints(hashes: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The line of each window that has its smallest hash, the first of equal ones; lines without words don't count."""
    order = np.lexsort((hashes, words == 0))
    rank = np.empty(len(hashes), np.int64)
    rank[order] = np.arange(len(hashes))
    level = np.frexp(np.maximum(1, ends - starts))[1] - 1  # two stretches of 2**level lines cover the window
    least = np.zeros(len(starts), np.int64)
    for k in range(int(level.max(initial=-1)) + 1):
        own = level == k
        least[own] = np.minimum(rank[starts[own]], rank[ends[own] - (1 << k)])
        rank = np.minimum(rank, np.append(rank[1 << k :], np.full(min(1 << k, len(rank)), len(rank))))
    return order[least]


def places(hashes: np.ndarray, words: np.ndarray, least_words: int) -> list[tuple[int, list[dict]]]:
    """For every fingerprint its hash and the windows that have it, each with its first line and the hash of all its lines."""
    starts, ends = windows(words, least_words)
    picks = fingerprints(hashes, words, starts, ends)
    data, found = hashes.tobytes(), {}
    for pick, start, end in zip(picks.tolist(), starts.tolist(), ends.tolist()):
        own = xxhash.xxh64_intdigest(data[8 * start : 8 * end]) - (1 << 63)
        found.setdefault(pick, []).append({"line": start, "hash": own})
    return [(int(hashes[pick]), inside) for pick, inside in found.items()]


def repeated_lines(own: np.ndarray, words: np.ndarray, first: np.ndarray, shift: int, least_words: int) -> np.ndarray:
    """Lines of ``own`` in runs that equal the lines ``shift`` further up in ``first`` and hold enough words."""
    same = np.zeros(len(own), bool)
    low, high = max(0, shift), min(len(own), len(first) + shift)
    if low < high:
        same[low:high] = own[low:high] == first[low - shift : high - shift]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], same.view(np.int8), [0]))))
    total = np.concatenate(([0], np.cumsum(words)))
    for begin, end in edges.reshape(-1, 2):
        same[begin:end] = total[end] - total[begin] >= least_words
    return np.flatnonzero(same)


def _lines(documents: DataFrame, least_words: int) -> DataFrame:
    """``(doc_id, version, hashes, words)`` of every text with at least ``least_words`` words."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, version, text in zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist(), batch["text"]):
                hashes, words = line_hashes(text.as_py())
                if words.sum() >= least_words:
                    rows.append((doc, version, hashes.tobytes(), words.tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            columns = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "version", "hashes", "words"])

    usable = documents.where("doc_id is not null and text is not null")
    usable = usable.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    return usable.mapInArrow(of, "doc_id long, version long, hashes binary, words binary")


def repeated_runs(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, version, lines)``: the lines, counted from 0, that repeat a run found earlier in the corpus.

    Places are ordered by ``doc_id`` and line; repeats inside one text count too.  Rows without id or text are left
    out.  Of rows that share an id but not the text, one is taken; ``version`` is the hash of its text.
    """
    work_root(documents.sparkSession)
    lines = _lines(documents, least_words)
    lines = lines.groupBy("doc_id").agg(F.min(F.struct("version", "hashes", "words")).alias("t")).select("doc_id", "t.*").checkpoint()

    inside = pa.list_(pa.struct([("line", pa.int32()), ("hash", pa.int64())]))

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch["doc_id"].to_pylist(), batch["hashes"].to_pylist(), batch["words"].to_pylist())
            rows = [(doc, *p) for doc, h, w in texts for p in places(np.frombuffer(h, np.int64), np.frombuffer(w, np.int32), least_words)]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), inside))], ["doc_id", "pick", "windows"])

    kind = "doc_id long, pick long, windows array<struct<line: int, hash: long>>"
    prints = lines.select("doc_id", "hashes", "words").mapInArrow(picked, kind)
    known = prints.groupBy("pick").count().where("count > 1").select("pick")
    found = spread_join(prints, known, "pick", F.struct("doc_id", "windows"), how="inner").select("doc_id", F.inline("windows")).checkpoint()
    first = found.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1").select("hash", "first")
    later = spread_join(found, first, "hash", F.col("doc_id"), how="inner").where(F.struct("doc_id", "line") > F.col("first"))
    # One row for each pair of documents and distance between their lines, however many windows agree.
    matches = later.select("doc_id", F.col("first.doc_id").alias("source"), (F.col("line") - F.col("first.line")).alias("shift")).distinct().checkpoint()
    sources = matches.select("source").distinct().join(lines.select(F.col("doc_id").alias("source"), F.col("hashes").alias("source_hashes")), "source")
    both = spread_join(matches, sources, "source", F.struct("doc_id", "shift"), how="inner").join(lines, "doc_id")

    @F.arrow_udf("array<int>")
    def extend(own: pa.Array, words: pa.Array, source: pa.Array, shift: pa.Array) -> pa.Array:
        rows = zip(own, words, source, shift.to_pylist())
        found = [repeated_lines(np.frombuffer(o.as_py(), np.int64), np.frombuffer(w.as_py(), np.int32), np.frombuffer(s.as_py(), np.int64), k, least_words) for o, w, s, k in rows]
        return pa.array([f.tolist() for f in found], pa.list_(pa.int32()))

    cut = both.select("doc_id", "version", F.explode(extend("hashes", "words", "source_hashes", "shift")).alias("line"))
    return cut.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def without_repeats(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents`` with later copies of repeated runs cut from ``text``, and ``n_cut``, the number of lines cut.

    The first place of every run stays, so no line disappears from the corpus.  Rows without id or text pass
    unchanged, and so do further rows of an id whose text differs.  A column ``n_cut`` is replaced.
    """
    runs = repeated_runs(documents, least_words).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("lines").alias("_cut"))
    rows = documents.drop("n_cut").select(F.struct("*").alias("_row"))  # so that no column can clash with the ones joined
    joined = rows.join(runs, (F.col("_row.doc_id") == F.col("_id")) & (F.xxhash64("_row.text") == F.col("_version")), "left")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, lines: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts.to_pylist(), map(set, lines.fill_null([]).to_pylist())):
            kept = None if text is None else [line for k, line in enumerate(text.split("\n")) if k not in gone]
            out.append(None if kept is None else "\n".join(kept))
        return pa.array(out, pa.string())

    shorter = cut(F.when(F.col("_cut").isNotNull(), F.col("_row.text")), F.col("_cut"))  # only texts that change go to Python
    text, n_cut = F.coalesce(shorter, "_row.text"), F.greatest(F.coalesce(F.size("_cut"), F.lit(0)), F.lit(0))
    done = joined.select("_row", text.alias("_text"), n_cut.alias("_n_cut"))
    columns = [F.col("_text").alias(c) if c == "text" else F.col("_row").getField(c).alias(c) for c in documents.columns if c != "n_cut"]
    return done.select(*columns, F.col("_n_cut").alias("n_cut"))
