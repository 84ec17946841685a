"""Joins whose left side may have keys that hold a large part of all rows, and stored steps of repeated joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.session import run_folder


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, by: Column, *, parts: int = 8, how: str = "left") -> DataFrame:
    """Join ``rows`` with ``lookup``, which has one row for each ``key``, so that a frequent key meets in no single task.

    Every lookup row is repeated ``parts`` times, and each left row picks one of the repeats by the hash of ``by``
    (a column that differs between the rows of a key).
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(parts)).cast("int"))
    repeated = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return salted.join(repeated, [key, "_salt"], how).drop("_salt")


def join_source(rows: DataFrame, by_source: DataFrame, by: Column) -> DataFrame:
    """``rows`` with the columns of ``by_source``, which has one row for each ``source``, null included."""
    key = F.struct(F.col("source").isNull(), F.coalesce("source", F.lit("")))
    lookup = by_source.withColumn("_source", key).drop("source")
    return spread_join(rows.withColumn("_source", key), lookup, "_source", by).drop("_source")


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read back.

    For results that are joined again and again: a checkpoint passes on the planner's size estimate, which multiplies
    with every join, while a stored table has its true size.
    """
    folder = run_folder(rows.sparkSession, "step")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
