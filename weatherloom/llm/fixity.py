"""Fixity audit of archive copies with hash trees.

An archive is a list of records at rising offsets, as in a WARC file.  Records are
hashed, then the records of each range of offsets in order, then ranges of ranges,
up to one root for each archive.  Two copies are compared from the roots down, and
only branches that differ are followed, so an audit of sound copies reads a few
hashes, and the differences of damaged ones are told to the record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.session import work_root

RANGE_BYTES, FAN_OUT = 1 << 18, 16


@dataclass(frozen=True)
class HashTree:
    """``records(archive, offset, digest)`` and ``levels[k](archive, node, digest)``, from the ranges up to the roots."""

    records: DataFrame
    levels: list[DataFrame]


def _joined(position: str) -> Column:
    """One digest of a group's digests in order; repeated rows count as often as they occur."""
    ordered = F.sort_array(F.collect_list(F.struct(position, "digest")))
    return F.sha2(F.array_join(F.transform(ordered, lambda r: F.concat_ws(":", r[position].cast("string"), r["digest"])), ","), 256)


def hash_tree(records: DataFrame, height: int, *, range_bytes: int = RANGE_BYTES) -> HashTree:
    """The tree of ``records(archive, offset, content)`` with ``height`` levels above the records.

    A null content has a digest of its own, unlike that of an empty one.  Records without archive or offset are left out.
    """
    work_root(records.sparkSession)
    digest = F.coalesce(F.sha2("content", 256), F.lit("null")).alias("digest")
    leaves = records.where("archive is not null and offset is not null").select("archive", F.col("offset").cast("long"), digest).checkpoint()
    levels = []
    below = leaves.withColumnRenamed("offset", "place")
    for level in range(height):
        node = F.floor(F.col("place") / (FAN_OUT if level else range_bytes)).alias("node")
        ranges = below.groupBy("archive", node).agg(_joined("place").alias("digest")).checkpoint()
        levels.append(ranges)
        below = ranges.withColumnRenamed("node", "place")
    return HashTree(leaves, levels)


def tree_height(*copies: DataFrame, range_bytes: int = RANGE_BYTES) -> int:
    """Levels that trees over these records need to end in one root for each archive."""
    last = max(c.agg(F.max("offset")).first()[0] or 0 for c in copies) // range_bytes
    height = 1
    while last:
        last, height = last // FAN_OUT, height + 1
    return height


def _differing(left: DataFrame, right: DataFrame, place: str) -> DataFrame:
    """Places whose digests differ or that one side lacks."""
    a = left.groupBy("archive", place).agg(F.sort_array(F.collect_list("digest")).alias("left_digest"))
    b = right.groupBy("archive", place).agg(F.sort_array(F.collect_list("digest")).alias("right_digest"))
    return a.join(b, ["archive", place], "full").where(~F.col("left_digest").eqNullSafe(F.col("right_digest")))


def compare(left: HashTree, right: HashTree, *, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(archive, offset, state)`` of every record in which the copies differ.

    ``state`` is ``altered``, ``missing`` (only ``left`` has the offset) or ``extra`` (only ``right`` has it).  An
    archive that one copy lacks is reported record by record.
    """
    suspects = _differing(left.levels[-1], right.levels[-1], "node").select("archive", "node").checkpoint()
    for level in range(len(left.levels) - 2, -2, -1):
        place, width = ("node", FAN_OUT) if level >= 0 else ("offset", range_bytes)
        sides = [t.levels[level] if level >= 0 else t.records for t in (left, right)]
        parent = suspects.withColumnRenamed("node", "_parent")
        own = [s.withColumn("_parent", F.floor(F.col(place) / width)).join(parent, ["archive", "_parent"], "left_semi") for s in sides]
        found = _differing(*own, place)
        if level >= 0:
            suspects = found.select("archive", "node").checkpoint()
    state = F.when(F.col("right_digest").isNull(), "missing").when(F.col("left_digest").isNull(), "extra").otherwise("altered")
    return found.select("archive", "offset", state.alias("state"))


def audit(left: DataFrame, right: DataFrame, *, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Hash both copies of ``(archive, offset, content)`` records and locate where they differ; see :func:`compare`."""
    height = tree_height(left, right, range_bytes=range_bytes)
    trees = [hash_tree(copy, height, range_bytes=range_bytes) for copy in (left, right)]
    return compare(*trees, range_bytes=range_bytes)
