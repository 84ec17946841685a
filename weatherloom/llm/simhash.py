"""SimHash near-duplicates: fingerprints of word shingles, linked through covering bit masks.

Every pair of fingerprints within the largest distance collides in at least one
table.  The 64 bits are dealt to the points of a projective plane, in which any
two points lie on a common line.  There is one table for each line; its mask
leaves out the bits of the line's points.  Two fingerprints that differ in one
or two bits differ only on some line, so its table gives both the same key.
With 21 points of 3 or 4 bits a mask leaves out 16 bits at most: a key never has
more than 65,536 different fingerprints, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.components import connected_components
from weatherloom.llm.joins import spread_join
from weatherloom.session import work_root

#: A difference set: the residues modulo 21 in which every non-zero difference occurs once.  Its shifts are the lines.
LINE = (0, 1, 4, 14, 16)
POINTS, BITS, SEED = 21, 64, 42


def covering_masks() -> list[int]:
    """One 64-bit mask for each table; for any two bits at least one mask leaves out both."""
    lines = [{(p + shift) % POINTS for p in LINE} for shift in range(POINTS)]
    return [sum(1 << bit for bit in range(BITS) if bit % POINTS not in line) for line in lines]


def _majority(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set where more than half of the hashes have them set."""
    ones = np.zeros((8, 8), np.int64)  # [bit of a byte, byte]
    lanes = np.uint64(0x0101010101010101)
    blocks = np.arange(0, len(hashes), 255)  # a sum of 255 lanes of 0 or 1 fits in a byte
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, blocks)
        ones[bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    up = 2 * ones > len(hashes)
    return sum(1 << (8 * byte + bit) for bit in range(8) for byte in range(8) if up[bit, byte])


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's SimHash over all its word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # on bytes, both treat ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)]
    hashes = [xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts, ends[min(shingle, len(words)) - 1 :])]
    return _majority(np.array(hashes, np.uint64))


def with_fingerprint(documents: DataFrame, shingle: int = 3, *, column: str = "fingerprint") -> DataFrame:
    """``documents`` with the fingerprint of each whole text, as a signed 64-bit integer, in ``column``."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return documents.withColumn(column, of(F.coalesce(F.col("text"), F.lit(""))))


def close_pairs(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """All pairs ``(a, b)`` of nodes whose fingerprints differ in 1 to ``distance`` bits, 2 at most.

    ``fingerprints(node, fingerprint)`` holds every fingerprint once.
    """
    if not 0 <= distance <= 2:
        raise ValueError("the masks cover distances of up to 2 bits")
    signed = np.array(covering_masks(), np.uint64).view(np.int64).tolist()
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])
    rows = fingerprints.select("node", "fingerprint", F.posexplode(keys).alias("table", "key"))
    a, b = rows.alias("a"), rows.alias("b")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance
    same = (F.col("a.table") == F.col("b.table")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node"))
    return a.join(b, same & near).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def _grouped(documents: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``(doc_id, version, fingerprint, first)`` for each row: the hash of its text, and the smallest ``(doc_id, version)`` of its group."""
    work_root(documents.sparkSession)
    versions = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    marked = with_fingerprint(versions, shingle).select("doc_id", "version", "fingerprint").checkpoint()
    nodes = marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min(F.struct("doc_id", "version")).alias("_own")).checkpoint()
    found = connected_components(close_pairs(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), distance))
    linked = nodes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.select("fingerprint", "_own", F.coalesce("component", "fingerprint").alias("component"))
    first = linked.groupBy("component").agg(F.min("_own").alias("first"))
    groups = spread_join(linked, first, "component", F.col("fingerprint")).select("fingerprint", "first")
    return spread_join(marked, groups, "fingerprint", F.struct("doc_id", "version")).select("doc_id", "version", "fingerprint", "first")


def near_duplicates(documents: DataFrame, *, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``documents(doc_id, text)``.

    Texts link when their fingerprints differ in at most ``distance`` bits; ``component_id`` is the smallest
    ``doc_id`` that links lead to, itself included.  Texts without words have fingerprint 0 and link like any other.
    A row without ``doc_id`` stays out of the links: its component is the one its fingerprint belongs to, or null.
    """
    return _grouped(documents, shingle, distance).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame, *, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``documents`` without near-duplicates: of each group the row with the smallest ``doc_id`` stays.

    Rows that share the id but not the text are judged apart.  Rows without ``doc_id`` all stay, since nothing names
    them.
    """
    found = _grouped(documents, shingle, distance).where("doc_id is not null").withColumn("_own", F.struct("doc_id", "version")).checkpoint()
    copies = found.where("_own <> first").select("_own").distinct()
    repeated = found.where("_own = first").groupBy("_own").count().where("count > 1").select("_own")
    keyed = documents.withColumn("_own", F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("version"))))
    single = keyed.join(copies.union(repeated), "_own", "left_anti")
    first = keyed.join(repeated, "_own", "left_semi").dropDuplicates(["_own"])
    return single.union(first).select(*documents.columns)
