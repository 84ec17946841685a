"""City dimension: find new members, number them densely, attach ids to facts.

City names compare exactly (binary string equality): case, white space and
Unicode form all matter.  Spark orders strings by their UTF-8 bytes, which is
Unicode code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.session import work_root


def new_dimension_members(source: DataFrame, dim: DataFrame, key: str = "city") -> DataFrame:
    """Distinct ``key`` values of ``source`` that no dimension row holds."""
    return source.select(key).distinct().join(dim.select(key), on=key, how="left_anti")


def next_id(dim: DataFrame, id_col: str = "city_id") -> Column:
    """Scalar subquery: the dimension's greatest id, or 0 when it is empty."""
    return dim.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def number_in_order(df: DataFrame, order: list[Column | str], id_col: str, base: Column) -> DataFrame:
    """Give rows of ``df`` ids ``base + 1, base + 2, ...`` in ``order`` (a total order).

    Works at any size without a single-task window: rows are range-partitioned
    and sorted by ``order``, each partition numbers its rows locally, and a
    per-partition offset (one small row per partition, a proven size bound)
    shifts the local numbers.  ``base`` is a scalar such as :func:`next_id`.
    The locally numbered rows are checkpointed, so offsets and rows always come
    from the same partitioning, also when a task is retried.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = (
        ordered.withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    work_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), on="_pid")
    ids = (base + F.col("_offset") + F.col("_local") + 1).cast("long").alias(id_col)
    return numbered.select(ids, *[c for c in df.columns])


def extend_dimension(dim: DataFrame, source: DataFrame, key: str = "city", id_col: str = "city_id") -> DataFrame:
    """Dimension rows unchanged, plus new ``key`` values of ``source`` numbered after the maximum id.

    New members get ``max(id) + 1, + 2, ...`` in code-point order of ``key``
    (from 1 for an empty dimension).  Old ids never change and gaps are not
    refilled; extending by the result again adds nothing.
    """
    new = new_dimension_members(source, dim, key)
    added = number_in_order(new, [key], id_col, next_id(dim, id_col))
    return dim.select(id_col, key).unionByName(added.select(id_col, key))


def attach_dimension_key(fact: DataFrame, dim: DataFrame, key: str = "city", id_col: str = "city_id") -> DataFrame:
    """Replace ``key`` by the id of every dimension row with an equal key.

    A left join: a fact row without a match keeps a null id, and a name the
    dimension holds twice gives two rows.  The planner broadcasts the
    dimension when its measured size is under the broadcast threshold and
    otherwise shuffles, with skew splitting for hot names.
    """
    d = dim.select(F.col(key).alias("_dim_key"), F.col(id_col))
    joined = fact.join(d, fact[key] == d["_dim_key"], "left")
    return joined.select(*[c for c in fact.columns if c != key], id_col)
