"""Quality classifier: logistic regression over hashed word n-grams.

Features of a text are its words, its word forms (``Thnd***`` is ``Aa*``; a word
that repeats the one before it is ``=``) and the pairs of neighbours of both,
hashed into a fixed number of buckets.  A feature's value is its share of the
text's features, so a score is the mean weight of what the text holds: one
sparse dot product, whatever the length.

Weights are learned with follow-the-regularised-leader updates on a bounded
sample of labelled texts.  The sample is dealt to a fixed number of learners
that run in parallel, and their weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.textbytes import mix, slices, span_hashes, text_bytes, word_spans


@dataclass(frozen=True)
class Training:
    """``sample``: most labelled texts that are used (those whose id hashes lowest).  ``learners``: parts of the sample.

    ``alpha``, ``beta``, ``l1``, ``l2`` are the learner's rates; ``scale`` multiplies the feature shares.
    """

    sample: int = 12_000
    learners: int = 6
    epochs: int = 6
    bits: int = 18
    scale: float = 8.0
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1e-4
    l2: float = 1e-4


_KIND = np.arange(256, dtype=np.uint8)
_KIND[ord("a") : ord("z") + 1] = ord("a")
_KIND[ord("A") : ord("Z") + 1] = ord("A")
_KIND[ord("0") : ord("9") + 1] = ord("0")
_KIND[128:] = ord("a")
_REPEATED, _SEED = np.uint64(0x3D), np.array([0, 0xA5A5A5A5, 0x5A5A5A5A, 0x77777777], np.uint64)


def features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every feature of every text, and where each text's features begin (one more at the end)."""
    data, at = text_bytes(texts)
    starts, ends, first = word_spans(data, at)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    words = span_hashes(data, starts, ends)
    kind = _KIND[data]
    change = np.ones(len(kind), bool)
    change[1:] = kind[1:] != kind[:-1]
    change[starts] = True
    place = np.concatenate(([0], np.cumsum(change)))
    forms = span_hashes(kind[change], place[starts], place[ends])
    heads = np.zeros(len(starts), bool)
    heads[first[:-1][first[:-1] < len(starts)]] = True
    forms[1:][(words[1:] == words[:-1]) & ~heads[1:]] = _REPEATED
    found = np.empty((len(starts), 4), np.uint64)
    for k, own in enumerate((words, forms)):
        before = np.where(heads, np.uint64(1), np.roll(own, 1))
        found[:, 2 * k] = mix(own ^ _SEED[2 * k])
        found[:, 2 * k + 1] = mix(own * np.uint64(3) + before + _SEED[2 * k + 1])
    return (found.ravel() >> np.uint64(64 - bits)).astype(np.int64), first * 4


def scores(texts: pa.Array, weights: np.ndarray, scale: float) -> np.ndarray:
    """Probability of good quality of each text; the last weight is the constant, which decides for texts without words."""
    out = np.full(len(texts), weights[-1])
    bits = (len(weights) - 1).bit_length() - 1
    for row, part in slices(texts):
        buckets, first = features(part, bits)
        total = np.concatenate(([0.0], np.cumsum(weights[buckets])))
        n = np.diff(first)
        out[row : row + len(part)] += scale * (total[first[1:]] - total[first[:-1]]) / np.maximum(n, 1)
    return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def learn(examples: list[tuple[np.ndarray, np.ndarray, int]], how: Training) -> np.ndarray:
    """Weights after ``how.epochs`` passes of follow-the-regularised-leader over (buckets, values, label) examples."""
    size = (1 << how.bits) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(i) -> np.ndarray:
        return np.where(np.abs(z[i]) <= how.l1, 0.0, -(z[i] - np.sign(z[i]) * how.l1) / ((how.beta + np.sqrt(n[i])) / how.alpha + how.l2))

    order = np.random.default_rng(7)
    for _ in range(how.epochs):
        for k in order.permutation(len(examples)):
            i, x, label = examples[k]
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / how.alpha * w
            n[i] += g * g
    return weights(slice(None))


def example(buckets: np.ndarray, how: Training) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct buckets and their values, with the constant last."""
    i, count = np.unique(buckets, return_counts=True)
    return np.append(i, 1 << how.bits), np.append(how.scale * count / max(1, len(buckets)), 1.0)


def fit(documents: DataFrame, labels: DataFrame, how: Training = Training(), *, label: str = "quality") -> np.ndarray:
    """Weights that tell label 1 from label 0, learned from the texts of at most ``how.sample`` labelled documents.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``label``.  Labels other than 0 and
    1, null ids and ids without a document are ignored; without any example every score is 0.5.  The result has
    ``2**bits + 1`` numbers, whatever the input's size.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    order = F.xxhash64("doc_id")
    chosen = usable.select("doc_id", F.col(label).cast("int").alias("_label")).orderBy(order, "_label").limit(how.sample)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most how.sample small rows
    dealt = texts.select(F.pmod(order, F.lit(how.learners)).cast("int").alias("learner"), F.col("_label").alias("label"), "text")

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                i, x = example(features(batch["text"].slice(row, 1), how.bits)[0], how)
                own = batch.slice(row, 1)
                yield pa.RecordBatch.from_arrays(
                    [own["learner"], own["label"], pa.array([i.astype(np.int32).tobytes()]), pa.array([x.tobytes()])],
                    ["learner", "label", "buckets", "shares"],
                )

    def weights(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["buckets", "shares", "label"], kind="stable")  # any order of arrival gives the same weights
        found = [(np.frombuffer(i, np.int32), np.frombuffer(x), y) for i, x, y in zip(rows["buckets"], rows["shares"], rows["label"])]
        return pd.DataFrame({"weights": [learn(found, how).tobytes()]})

    sparse = dealt.mapInArrow(examples, "learner int, label int, buckets binary, shares binary")
    learned = sparse.groupBy("learner").applyInPandas(weights, "weights binary").collect()  # one row for each learner
    return np.mean([np.frombuffer(r.weights) for r in learned], axis=0) if learned else np.zeros((1 << how.bits) + 1)


def with_score(documents: DataFrame, weights: np.ndarray, how: Training = Training(), *, column: str = "score") -> DataFrame:
    """``documents`` with the probability of good quality of each whole text in ``column``.

    Null and empty texts get the score of a text without words.  A column of that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(scores(texts, shared.value, how.scale))

    return documents.withColumn(column, score(F.coalesce(F.col("text"), F.lit(""))))
