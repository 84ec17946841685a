"""Phrase collocations against counts of every phrase, over small invented texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from weatherloom.llm import phrases


def brute_force(rows, longest, least, keep):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        wide = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = {(q[i : i + k], f[q]) for q in wide for k in range(2, len(q)) for i in range(len(q) - k + 1)}
        for p in wide:
            if (p, f[p]) not in inside:
                score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(found)[:keep], 1)]
    return sorted(out)


def texts(seed: int) -> list[tuple]:
    """Invented texts with set phrases, pieces that end anywhere, and all kinds of white space and breaks."""
    pick = np.random.default_rng(seed)
    words = "new york Times of the a über ünd \x00 b-c one | Zoé la x y the The".split(" ")
    gaps = [" "] * 14 + ["\t", "  ", ". ", ", ", "\n", "\r\n", "\x0b", "; ", "! "]
    rows = []
    for k in range(60):
        parts = [w + pick.choice(gaps) for w in pick.choice(words, pick.integers(0, 90))]
        for _ in range(pick.integers(0, 5)):
            parts.insert(int(pick.integers(0, len(parts) + 1)), "one two New york  times of day ")
        rows.append(("".join(parts), ["en", "fr", None][k % 3]))
    return rows + [(None, "en"), ("", None), (" \t", "de"), ("the the the the the the", "en"), rows[0], rows[0]]


@pytest.mark.parametrize("least, keep", [(3, 2000), (12, 7)])
def test_collocations_equal_brute_force(spark, least, keep):
    rows = texts(least)
    frame = spark.createDataFrame(rows, "text string, lang string").repartition(3).withColumns({"n": F.lit(1), "phrase": F.lit("x")})
    found = phrases.collocations(frame, least=least, keep=keep)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5, least, keep)


def test_scores_beyond_64_bits(spark):
    edges = spark.createDataFrame([("en", "", 0, 10**13), ("en", "a b", 2, 10**12), ("en", "b", 1, 10**12)], "lang string, phrase string, words int, n long")
    found = {(r.phrase, r.n) for r in phrases.phrase_counts(edges, 5, 100).collect()}
    assert found == {("", 10**13), ("a b", 10**12), ("a", 10**12), ("b", 10**12)}
    assert phrases.ranked(phrases.phrase_counts(edges, 5, 100), 10).collect()[0].score == 10**4


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
