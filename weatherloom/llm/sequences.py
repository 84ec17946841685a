"""Token-id shards in training order.

Texts become token ids and are packed into sequences of a fixed length.  A keyed
Feistel permutation gives every sequence its slot in the training order: it
permutes the smallest power of four that holds all slots, and a number that falls
outside is permuted again until it falls inside.  Slots are dealt in ranges to
shards, files of equally long records in slot order, so a reader finds any slot by
seeking and can stop and resume anywhere.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherloom.llm.textbytes import mix
from weatherloom.session import work_root

#: Splits a text into the pieces that byte-pair encoding works on; it belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The tokenizer cannot take much longer runs of white space in one go.
_RUN = re.compile(r"\s{600000}")
ROUNDS = 4
#: Zstandard level of stored sequences.
LEVEL = 9
#: While shards are written, Spark removes a query's shuffle files as soon as it ends, not only when the driver collects
#: garbage, and hands sequences to Python in batches of about 2 MB; its usual 10,000 rows are 20 MB, held several times over.
SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


@dataclass(frozen=True)
class Layout:
    """``length`` token ids of 16 bits a sequence, ``per_shard`` sequences a shard; ``end`` follows every text."""

    length: int = 1024
    per_shard: int = 16_384
    end: int = 50_256

    @property
    def record(self) -> np.dtype:
        """A shard is an array of these; ``line`` is the line break that the text writer puts after each record."""
        return np.dtype([("tokens", "<u2", (self.length,)), ("line", "u1")])


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The text's token ids; runs of white space beyond 600,000 characters are encoded in parts."""
    cuts = [0, *(m.end() for m in _RUN.finditer(text)), len(text)]
    return np.concatenate([np.array(encoding.encode_ordinary(text[a:b]), np.uint16) for a, b in zip(cuts, cuts[1:])])


def permute(index: np.ndarray, total: int, key: int) -> np.ndarray:
    """Slot of every index below ``total``: a permutation of ``range(total)`` that ``key`` decides."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key & 0xFFFFFFFFFFFFFFFF))
    out = np.asarray(index, np.uint64).copy()
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & low
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & low)
        out[outside] = (left << half) | right
        outside = out >= total
    return out.astype(np.int64)


def packed(documents: DataFrame, ranks: bytes, layout: Layout = Layout()) -> DataFrame:
    """``(part, local, doc_ids, n_tokens, tokens)``: the sequences packed from each partition, in its order.

    ``tokens`` are compressed one sequence at a time, so they stay small in storage and in shuffles; see :func:`unpacked`.
    Every text is followed by the end token and may go on in the next sequence; the last sequence of a partition is
    filled up with end tokens, which ``n_tokens`` leaves out.  ``doc_ids`` are the documents with a token in the
    sequence.  Null texts give no tokens, empty ones only the end token.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    names, kinds = ["part", "local", "doc_ids", "n_tokens", "tokens"], (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part = _encoding(shared.value), TaskContext.get().partitionId()
        codec = pa.Codec("zstd", LEVEL)
        waiting, ids, local = np.zeros(0, np.uint16), [], 0  # ids: documents in waiting, with where they end
        rows: list[tuple] = []

        def cut(tokens: np.ndarray, n: int) -> None:
            nonlocal ids, local
            inside = [doc for k, (doc, _) in enumerate(ids) if k == 0 or ids[k - 1][1] < n]
            rows.append((part, local, [d for d in inside if d is not None], n, codec.compress(tokens.tobytes(), asbytes=True)))
            ids, local = [(doc, end - n) for doc, end in ids if end > n], local + 1

        def table() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
            rows.clear()
            return batch

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if (text := text.as_py()) is None:
                    continue
                waiting = np.concatenate((waiting, token_ids(encoding, text), np.array([layout.end], np.uint16)))
                ids.append((doc, len(waiting)))
                whole = len(waiting) // layout.length * layout.length
                for start in range(0, whole, layout.length):
                    cut(waiting[start : start + layout.length], layout.length)
                waiting = waiting[whole:]
                if len(rows) >= 1_000:
                    yield table()
        if len(waiting):
            cut(np.append(waiting, np.full(layout.length - len(waiting), layout.end, np.uint16)), len(waiting))
        if rows:
            yield table()

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(pack, "part int, local long, doc_ids array<long>, n_tokens int, tokens binary")


def unpacked(tokens: str, layout: Layout = Layout()) -> Column:
    """The ``length`` token ids, two bytes each, of a column of compressed sequences."""
    size = layout.record["tokens"].itemsize

    @F.arrow_udf("binary")
    def unpack(sequences: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd")
        return pa.array([codec.decompress(s.as_buffer(), size, asbytes=True) for s in sequences], pa.binary())

    return unpack(tokens)


@contextmanager
def _settings(spark: SparkSession) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def write_shards(documents: DataFrame, ranks: bytes, folder: str, *, key: int, layout: Layout = Layout(), passes: int = 4) -> DataFrame:
    """Write ``documents(doc_id, text)`` as shards under ``folder`` and return where every sequence is.

    ``folder`` must be new and reachable by all executors.  It gets ``sequences``, the packed sequences in corpus
    order, and ``shards/shard=<n>/``, one file each.  The result has ``slot``, ``shard``, ``offset`` (the record's
    first byte in its shard), ``n_tokens`` and ``doc_ids``.  Executors may be lost at any point: sequences are
    stored before they are numbered, and each shard is written by one task from its range of slots.  The shards are
    written in ``passes`` ranges, so that only a part of the sequences lies in shuffle files at any time.
    """
    spark = documents.sparkSession
    work_root(spark)
    with _settings(spark):
        packed(documents, ranks, layout).write.option("compression", "zstd").parquet(f"{folder}/sequences")
    stored = spark.read.parquet(f"{folder}/sequences")
    sizes = stored.groupBy("part").agg(F.count("*").alias("n"))  # one row for each partition of the corpus
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("_first")).checkpoint()
    total = sizes.agg(F.sum("n")).first()[0] or 0

    @F.arrow_udf("bigint")
    def slot(index: pa.Array) -> pa.Array:
        return pa.array(permute(index.to_numpy(), total, key))

    # Spark would compute a deterministic column once for a filter on it and once more for the result, in two Python workers.
    once = slot.asNondeterministic()
    placed = stored.join(F.broadcast(offsets), "part").withColumn("slot", once(F.col("_first") + F.col("local")))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / layout.per_shard).cast("int"))
    shards = max(1, -(-total // layout.per_shard))
    step = -(-shards // passes)
    with _settings(spark):
        for first in range(0, shards, step):
            own = placed.where(F.col("shard").between(first, first + step - 1)).select("shard", "slot", "tokens")
            dealt = own.repartitionById(min(step, shards - first), F.col("shard") - first)
            ordered = dealt.withColumn("tokens", unpacked("tokens", layout)).sortWithinPartitions("shard", "slot")
            ordered.select("shard", F.col("tokens").cast("string")).write.mode("append").partitionBy("shard").text(f"{folder}/shards")
    offset = (F.col("slot") % layout.per_shard * layout.record.itemsize).alias("offset")
    return placed.select("slot", "shard", offset, "n_tokens", "doc_ids")
