"""Readers for the landed raw tables and the other stored inputs.

Landed rows are read with their declared schema, so a file with other types
fails instead of being coerced, and doubles are normalised on read
(NaN as null, -0.0 as 0.0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherloom.functions.cleaning import clean_doubles
from weatherloom.schemas import DATASETS
from weatherloom.session import read_small_splits


def table_path(root: str, name: str) -> str:
    """Path of a Parquet table ``name`` stored under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored Parquet table by name."""
    return spark.read.parquet(table_path(root, name))


def clean_raw(df: DataFrame, dataset: str) -> DataFrame:
    """Project a landed dataset to its data and file-order columns, cleaned."""
    ds = DATASETS[dataset]
    cols = [f.name for f in ds.raw_schema.fields]
    typed = df.select(*[df[c].cast(f.dataType).alias(c) for c, f in zip(cols, ds.raw_schema.fields)])
    return clean_doubles(typed)


def read_raw(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Read ``raw_<dataset>`` under ``root`` as cleaned rows with file order."""
    read_small_splits(spark)
    return clean_raw(read_table(spark, root, f"raw_{dataset}"), dataset)
