"""Landed rows are read in small splits, which a session may set otherwise."""

from __future__ import annotations

import os
from weatherloom.session import SPLIT, shuffle_small_parts
from weatherloom.sources.raw import read_raw

KEY = "spark.sql.files.maxPartitionBytes"


def test_landed_rows_are_read_in_small_splits(spark):
    before = spark.conf.get(KEY)
    try:
        for own, used in (("128MB", SPLIT), ("64MB", "64MB")):
            spark.conf.set(KEY, own)
            read_raw(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", "archive")
            assert spark.conf.get(KEY) == used
    finally:
        spark.conf.set(KEY, before)


def test_shuffles_are_read_in_small_parts(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    try:
        for own, used in (("64MB", SPLIT), ("32MB", "32MB")):
            spark.conf.set(key, own)
            shuffle_small_parts(spark)
            assert spark.conf.get(key) == used
    finally:
        spark.conf.set(key, before)
