"""Ranked lexical search: the best documents for every item of a query set, by dual-tree search.

A document's coordinates are the impacts of its terms, an item's are the weights
of its terms, and a score is their product.  Documents and items each form a
hierarchy whose nodes hold the largest value of every coordinate below them.  The
product of two nodes is then an upper bound for every pair below them: where it
stays under the weakest of the scores that the node's items have kept so far, the
whole batch of pairs is left out, and the result is still exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.llm.joins import stored

_PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
_PIECE = 1 << 20
FAN = 8  # children of a node in either hierarchy
ITEMS, DOCUMENTS = FAN**2, FAN**3  # members of one hierarchy


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term occurs: runs of ASCII letters, digits and all other non-ASCII characters, A-Z lower-cased."""
    plain, counts, start = text.translate(_PLAIN), Counter(), 0
    while start < len(plain):
        end = plain.find(b" ", start + _PIECE)  # a long text is counted piece by piece
        end = len(plain) if end < 0 else end
        counts.update(plain[start:end].split())
        start = end
    return counts


def hierarchy(rows: np.ndarray) -> list[np.ndarray]:
    """Levels of a tree over ``rows``: each row of a level is the maximum of up to ``FAN`` rows of the level below."""
    levels = [rows]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN), axis=0))
    return levels


class ItemTree:
    """Up to ``ITEMS`` items with the weights of their terms, and the best documents found for each so far."""

    def __init__(self, items: list[int], terms: list[dict[int, int]], weight: np.ndarray, keep: int):
        """``terms`` has the occurrences of each term in each item, ``weight`` the weight of every term."""
        self.items, self.keep = items, keep
        self.columns = np.array(sorted({t for own in terms for t in own}), np.int64)
        rows = np.zeros((len(items), len(self.columns)), np.int64)
        for row, own in zip(rows, terms):
            at = np.searchsorted(self.columns, np.array(sorted(own), np.int64))
            row[at] = [own[t] for t in sorted(own)] * weight[self.columns[at]]
        # An impact is below 10**6: while all sums fit into 53 bits, floating-point products are exact, and faster.
        exact = int(rows.max(axis=0, initial=0).sum()) < (1 << 53) // 10**6
        self.levels = hierarchy(rows.astype(np.float64) if exact else rows)
        self.best: list[list[tuple[int, int]]] = [[] for _ in items]
        self.weakest = np.ones(len(items), np.int64)  # a score of 0 never counts

    def _offer(self, item: int, score: int, doc_id: int) -> None:
        best = self.best[item]
        (heappush if len(best) < self.keep else heappushpop)(best, (score, -doc_id))
        if len(best) == self.keep:
            self.weakest[item] = max(1, best[0][0])

    def _descend(self, documents: list[np.ndarray], ids: np.ndarray, height: int, place: int, nodes: np.ndarray) -> None:
        """Hold the children of a document node against those of the item ``nodes``, and go on where the bound allows."""
        below = height - 1
        child = np.arange(place * FAN, min((place + 1) * FAN, len(documents[below])))
        level = min(below, len(self.levels) - 1)
        if level < min(height, len(self.levels) - 1):
            nodes = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
            nodes = nodes[nodes < len(self.levels[level])]
        bound = self.levels[level][nodes] @ documents[below][child].T
        for c in np.argsort(-bound.max(axis=0), kind="stable"):
            weakest = self.weakest
            for _ in range(level):
                weakest = np.minimum.reduceat(weakest, np.arange(0, len(weakest), FAN))
            near = np.flatnonzero(bound[:, c] >= weakest[nodes])
            if below and len(near):
                self._descend(documents, ids, below, int(child[c]), nodes[near])
            elif len(near):
                for i in near:
                    self._offer(int(nodes[i]), int(bound[i, c]), int(ids[child[c]]))

    def search(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Hold documents against the items; ``row``, ``term`` and ``impact`` have one entry for each term of a document."""
        if not len(self.columns) or not len(term):
            return
        at = np.minimum(np.searchsorted(self.columns, term), len(self.columns) - 1)
        own = self.columns[at] == term
        row, at, impact = row[own], at[own], impact[own]
        for first in range(0, len(ids), DOCUMENTS):
            s = slice(*np.searchsorted(row, (first, first + DOCUMENTS)))
            part = ids[first : first + DOCUMENTS]
            rows = np.zeros((len(part), len(self.columns)), self.levels[0].dtype)
            rows[row[s] - first, at[s]] = impact[s]
            documents = hierarchy(rows)
            if len(documents) == 1:  # a single document: its node is its own parent
                documents.append(rows)
            self._descend(documents, part, len(documents) - 1, 0, np.arange(len(self.levels[min(len(documents), len(self.levels)) - 1])))

    def found(self) -> Iterator[tuple[int, int, int]]:
        """``(item, doc_id, score)`` of all documents kept."""
        for item, best in zip(self.items, self.best):
            yield from ((item, -doc, score) for score, doc in best)


def _vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)``: each document's length in terms, and how often it holds terms of the vocabulary."""
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            n, terms, counts = [], [], []
            for text in batch["text"]:
                found = term_counts(text.as_py())
                n.append(found.total())
                own = sorted((number[t], c) for t, c in found.items() if t in number)
                terms.append([t for t, _ in own])
                counts.append([c for _, c in own])
            lists = pa.list_(pa.int32())
            yield pa.record_batch([batch["doc_id"], pa.array(n, pa.int64()), pa.array(terms, lists), pa.array(counts, lists)], ["doc_id", "n", "terms", "counts"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    return texts.mapInArrow(of, "doc_id long, n long, terms array<int>, counts array<int>")


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the row of each."""
    return lists.flatten().to_numpy().astype(np.int64), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _searched(vectors: DataFrame, items: list[dict[int, int]], weight: np.ndarray, n_documents: int, n_terms: int, keep: int) -> DataFrame:
    """``(item, doc_id, score)``: the best documents of every partition for each item."""
    # Items with a heavy term in common stand together, so that their maxima stay close to each of them.
    order = sorted(range(len(items)), key=lambda i: (max(((weight[t], t) for t in items[i]), default=(0, -1)), i))
    shared = vectors.sparkSession.sparkContext.broadcast((items, order, weight))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, order, weight = shared.value
        groups = [order[i : i + ITEMS] for i in range(0, len(order), ITEMS)]
        trees = [ItemTree(own, [items[i] for i in own], weight, keep) for own in groups]
        for batch in batches:
            (term, row), (count, _) = _flat(batch["terms"]), _flat(batch["counts"])
            m = 25 + (75 * n_documents * batch["n"].to_numpy()) // n_terms
            impact = 10**9 * count // (1000 * count + 8 * m[row])
            heavy = np.lexsort((term, weight[term] * impact, row))
            last = np.cumsum(batch["terms"].value_lengths().to_numpy()) - 1
            near = np.lexsort((m, term[heavy][last]))  # documents with the same heaviest term stand together
            place = np.argsort(near)[row]
            sort = np.argsort(place, kind="stable")
            for tree in trees:
                tree.search(batch["doc_id"].to_numpy()[near], place[sort], term[sort], impact[sort])
        found = [x for tree in trees for x in tree.found()]
        kinds = ("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())
        yield pa.record_batch([pa.array([x[k] for x in found], kind) for k, (_, kind) in enumerate(kinds)], [name for name, _ in kinds])

    return vectors.where("size(terms) > 0 and doc_id is not null").mapInArrow(of, "item int, doc_id long, score long")


def _blocks(items: DataFrame, most_bytes: int) -> Iterator[tuple[list[int | None], list[Counter[bytes]]]]:
    """Ids and terms of the items, in blocks of at most ``most_bytes`` of text (or one longer item)."""
    ids, terms, size = [], [], 0
    for item in items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).distinct().toLocalIterator():
        text = item.text.encode()
        if ids and size + len(text) > most_bytes:
            yield ids, terms
            ids, terms, size = [], [], 0
        ids.append(item.item_id)
        terms.append(term_counts(text))
        size += len(text)
    if ids:
        yield ids, terms


def best_documents(documents: DataFrame, items: DataFrame, *, keep: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``keep`` documents with the highest score above 0 for each item.

    ``documents`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are ignored.
    Equal scores rank by ascending ``doc_id``.  The items are a query set: each block of at most ``block_bytes`` is
    broadcast and held against all documents.  Null and empty texts have no terms.  Documents without id count in
    the statistics but are never returned; repeated documents each take a place.  Repeated items count once; items
    that share an id but not the text are ranked apart.
    """
    spark = documents.sparkSession
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for ids, terms in _blocks(items, block_bytes):
        vocabulary = {t: i for i, t in enumerate(sorted({t for own in terms for t in own}))}
        vectors = stored(_vectors(documents, vocabulary))
        n_documents, n_terms = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not n_documents:
            return out
        weight = np.zeros(len(vocabulary), np.int64)
        for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weight[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))
        numbered = [{vocabulary[t]: c for t, c in own.items()} for own in terms]
        found = _searched(vectors, numbered, weight, n_documents, n_terms, keep)
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
        names = spark.createDataFrame(list(enumerate(ids)), "item int, item_id long")
        out = out.union(stored(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")))  # one row for each item of the block
    return out
