"""Ranked search against scores computed document by document, over small invented rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from weatherloom.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items, keep=10):
    texts = [(i, Counter(terms(t))) for i, t in documents]
    texts = [(i, c, c.total()) for i, c in texts if c]
    n_all, length = len(texts), sum(n for *_, n in texts)
    df = Counter(t for _, c, _ in texts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c, n in texts:
            m = 25 + 75 * n * n_all // length
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            scored += [(-score, i)] * (score > 0 and i is not None)
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:keep], 1)]
    return sorted(out)


def corpus(n: int) -> list[tuple]:
    """Invented texts of common and rare words, some of them copies of each other."""
    pick = np.random.default_rng(5)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(words[min(299, int(k))] for k in pick.pareto(0.6, pick.integers(1, 60))) for _ in range(n)]
    return [(i, texts[i % (n - n // 5)]) for i in range(n)]


def test_best_documents_equal_brute_force(spark):
    odd = [(None, "w1 w290"), (9001, None), (9002, " .,\n"), (9003, "É-w1 Éw x W1"), (9004, "w7 " * 3000)]
    documents = corpus(1300) + odd
    items = [(i, documents[17 * i % 1300][1]) for i in range(70)] + [(70, "É, w1! w1 w290"), (71, None), (72, "unheard of"), (None, "w3 w4")]
    rows = spark.createDataFrame(documents, "doc_id long, text string").repartition(3).withColumns({"score": F.lit(1), "n": F.lit("x")})
    query = spark.createDataFrame([*items, items[0]], "item_id long, text string").withColumn("rank", F.lit(0))
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    found = sorted((tuple(r) for r in ranking.best_documents(rows, query).collect()), key=key)
    named = [r for r in found if r[0] is not None]
    assert named == brute_force(documents, items[:-1])
    assert [r[1:] for r in found if r[0] is None] == [r[1:] for r in brute_force(documents, [(0, "w3 w4")])]
    small_blocks = ranking.best_documents(rows, query, block_bytes=6000, keep=3).where("item_id is not null")
    assert sorted(map(tuple, small_blocks.collect())) == brute_force(documents, items[:-1], 3)


def test_long_texts_are_counted_piece_by_piece(monkeypatch):
    monkeypatch.setattr(ranking, "_PIECE", 7)
    text = "One twO, three--four " * 50 + "é" * 100
    assert ranking.term_counts(text.encode()) == Counter(t.encode() for t in terms(text))


def test_nothing_to_search(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.best_documents(documents.limit(0), items).count() == 0
    assert ranking.best_documents(documents, items.limit(0)).count() == 0
    assert ranking.best_documents(documents, items).columns == ["item_id", "rank", "doc_id", "score"]
