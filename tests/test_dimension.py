"""City dimension: new members, dense ids after the maximum, fact keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from weatherloom.operators.dimension import attach_dimension_key, extend_dimension, new_dimension_members, number_in_order
from weatherloom.schemas import DIM_SCHEMA


def dim(spark, rows):
    return spark.createDataFrame(rows, DIM_SCHEMA)


def cities(spark, names):
    return spark.createDataFrame([(n,) for n in names], "city string")


def test_new_members_get_ids_after_the_maximum_in_code_point_order(spark):
    out = extend_dimension(dim(spark, [(1, "Bree"), (7, "Dale")]), cities(spark, ["Dale", "Esk", "Arn", "Esk"]))
    assert sorted(out.collect()) == [(1, "Bree"), (7, "Dale"), (8, "Arn"), (9, "Esk")]


def test_empty_dimension_starts_at_one(spark):
    out = extend_dimension(dim(spark, []), cities(spark, ["Esk", "Arn"]))
    assert sorted(out.collect()) == [(1, "Arn"), (2, "Esk")]


def test_exact_comparison_keeps_case_space_and_unicode_variants(spark):
    names = ["Anwén", "Anwén", "anwén", "Anwén "]  # composed, decomposed, lower case, trailing space
    new = new_dimension_members(cities(spark, names), dim(spark, [(3, "Anwén")]))
    assert sorted(r["city"] for r in new.collect()) == sorted(names[1:])
    out = extend_dimension(dim(spark, [(3, "Anwén")]), cities(spark, names))
    ids = {r["city"]: r["city_id"] for r in out.collect()}
    assert ids["Anwén"] == 3
    assert [ids[n] for n in sorted(names[1:], key=lambda s: s.encode("utf-8"))] == [4, 5, 6]


def test_extending_twice_adds_nothing(spark):
    once = extend_dimension(dim(spark, [(5, "Kesost")]), cities(spark, ["Orga", "Ostsa"]))
    twice = extend_dimension(once, cities(spark, ["Orga", "Ostsa"]))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_numbering_is_dense_across_many_partitions(spark):
    names = [f"city_{i:05d}" for i in range(2000)]
    df = spark.createDataFrame([(n,) for n in names], "city string").repartition(16)
    numbered = number_in_order(df, ["city"], "id", F.lit(100))
    got = sorted((r["city"], r["id"]) for r in numbered.collect())
    assert got == [(n, 101 + i) for i, n in enumerate(names)]


def test_fact_key_left_join_nulls_and_duplicates(spark):
    facts = spark.createDataFrame([("Bree", 1.0), ("Nowhere", 2.0), ("Twin", 3.0)], "city string, v double")
    d = dim(spark, [(1, "Bree"), (2, "Twin"), (3, "Twin")])
    out = sorted(attach_dimension_key(facts, d).collect(), key=lambda r: (r["v"], r["city_id"] or 0))
    assert [(r["v"], r["city_id"]) for r in out] == [(1.0, 1), (2.0, None), (3.0, 2), (3.0, 3)]
    assert attach_dimension_key(facts, d).columns == ["v", "city_id"]
