"""City spellings that differ only by case, surrounding spaces or Unicode form.

Cities are exact-string keys everywhere else, so such variants become separate
dimension members and split a place's history.  This report lets data
stewards see them before deciding to merge.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherloom.session import python_workers_can_import


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Comparison key of a city name: Unicode NFC form, lower case, outer spaces removed."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower().strip(" "))


def name_variants(dim: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """``name_key, city, city_id, sources`` for every spelling whose key has more than one spelling.

    Only distinct names travel: each source is reduced to its distinct cities
    before the union, and the key is computed once per distinct name.
    """
    python_workers_can_import(dim.sparkSession)
    seen = [df.select("city").distinct().withColumn("source", F.lit(name)) for name, df in sources.items()]
    seen.append(dim.select("city").distinct().withColumn("source", F.lit("dimension")))
    names = reduce(DataFrame.unionByName, seen).groupBy("city").agg(
        F.array_join(F.array_sort(F.collect_set("source")), ",").alias("sources")
    )
    keyed = names.withColumn("name_key", name_key("city"))
    shared = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("_spellings")).where(F.col("_spellings") > 1)
    variants = keyed.join(shared.select("name_key"), on="name_key")
    ids = dim.select("city", "city_id")
    return variants.join(ids, on="city", how="left").select("name_key", "city", "city_id", "sources")
