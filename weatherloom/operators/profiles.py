"""Profiling operators: shapes, previews, summary statistics, histograms, densities.

Everything is a distributed aggregate.  Per-group work (histograms, density
curves) first reduces each group to ``(value, count)`` pairs, so a hot city
costs its number of distinct readings, not its number of rows, and no group is
ever gathered into one task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.operators.dedup import POS
from weatherloom.session import work_root

# Number of points of a density curve, from the group's minimum to its maximum.
KDE_GRID = 200
QUARTILES = [0.25, 0.5, 0.75]


def table_shape(histories: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """One row per history: its row count and number of data columns."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("history"), "rows", F.lit(ncols).cast("int").alias("columns")
        )
        for name, (df, ncols) in histories.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def preview_rows(history: DataFrame, columns: list[str], n: int = 5, order: str = POS) -> DataFrame:
    """The first ``n`` history rows by their place in file order, ranked from 1.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    ``n`` rows per partition, so only ``n x partitions`` rows meet in one task.
    """
    top = history.orderBy(order).limit(n)
    rank = F.row_number().over(Window.orderBy(order)).cast("int")
    return top.select(rank.alias("rank"), *columns)


def first_distinct_keys(history: DataFrame, key: str, n: int = 3, order: str = POS) -> DataFrame:
    """The ``n`` keys whose earliest-placed history row comes first, ranked from 1."""
    firsts = history.groupBy(key).agg(F.min(order).alias("_first"))
    top = firsts.orderBy("_first").limit(n)
    rank = F.row_number().over(Window.orderBy("_first")).cast("int")
    return top.select(rank.alias("rank"), key)


def measure_long(df: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Long form ``(key, measure, value)`` of the non-null values of ``measures``."""
    long = df.select(key, *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        [key], measures, "measure", "value"
    )
    return long.where(F.col("value").isNotNull())


def measure_availability(df: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Per key and measure: non-null count and status data, no_data or absent."""
    present = [m for m in measures if m in df.columns]
    counts = df.groupBy(key).agg(*[F.count(m).alias(m) for m in present], F.lit(0).alias("_none"))
    rows = [
        F.struct(
            F.lit(m).alias("measure"),
            (F.col(m) if m in present else F.col("_none")).cast("long").alias("n"),
            F.lit(m in present).alias("_exists"),
        )
        for m in measures
    ]
    long = counts.select(key, F.inline(F.array(*rows)))
    status = (
        F.when(~F.col("_exists"), F.lit("absent"))
        .when(F.col("n") > 0, F.lit("data"))
        .otherwise(F.lit("no_data"))
    )
    return long.select(key, "measure", "n", status.alias("status"))


def approx_quartiles(df: DataFrame, label: str, columns: list[str], accuracy: int) -> DataFrame:
    """Count and quartiles of each column, one row per column; quartiles are stored values within ``count / accuracy`` ranks."""
    found = df.agg(*[
        F.struct(F.count(c).alias("count"), F.percentile_approx(F.col(c).cast("double"), QUARTILES, accuracy).alias("q")).alias(c)
        for c in columns
    ])
    rows = [
        F.struct(
            F.lit(label).alias("history"),
            F.lit(c).alias("column_name"),
            F.col(f"{c}.count").alias("count"),
            *[F.col(f"{c}.q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(QUARTILES)],
        )
        for c in columns
    ]
    return found.select(F.inline(F.array(*rows)))


def describe_tables(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of the named columns of each table, one row per column.

    Rows are first reduced to distinct values with their counts.  These are
    sorted by range, and running counts over the ranges tell which value stands
    at a quartile's rank, so a column's distinct values never meet in one task.
    Quartiles interpolate linearly between neighbours at position
    ``(count - 1) * p``.  A column without values has count 0 and nulls.
    """
    keys = ["history", "column_name"]

    def values(label: str, df: DataFrame, columns: list[str]) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
        return df.select(F.lit(label).alias("history"), F.inline(F.array(*cells)))

    long = reduce(DataFrame.unionByName, [values(label, *table) for label, table in tables.items()])
    counts = value_counts(long.where("value is not null"), keys)
    ranges = counts.repartitionByRange(*keys, "value").withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranges.groupBy(*keys, "_range").agg(F.sum("cnt").alias("_size"), F.sum(F.col("cnt") * F.col("value")).alias("_sum"))
    column = Window.partitionBy(*keys)
    earlier = column.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys,
        "_range",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_size").over(column).alias("_n"),
        (F.sum("_sum").over(column) / F.sum("_size").over(column)).alias("_mean"),
    )
    up_to = F.sum("cnt").over(Window.partitionBy(*keys, "_range").orderBy("value"))
    ranked = ranges.withColumn("_up_to", up_to).join(offsets, [*keys, "_range"]).withColumn("_end", F.col("_offset") + F.col("_up_to"))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("cnt")), F.col("value")))

    def quartile(p: float) -> Column:
        position = (F.col("_n") - 1) * p
        part = F.max(position - F.floor(position))
        low, high = at(F.floor(position)), at(F.ceil(position))
        return F.when(low == high, low).otherwise((1 - part) * low + part * high).alias(f"q{int(p * 100)}")

    squares = F.sum(F.col("cnt") * F.pow(F.col("value") - F.col("_mean"), 2))
    found = ranked.groupBy(*keys).agg(
        F.max("_n").alias("_count"),
        F.max("_mean").alias("mean"),
        F.when(F.max("_n") > 1, F.sqrt(squares / (F.max("_n") - 1))).alias("std"),
        F.min("value").alias("min"),
        *[quartile(p) for p in QUARTILES],
        F.max("value").alias("max"),
    )
    names = F.array(*[F.struct(F.lit(t).alias("history"), F.lit(c).alias("column_name")) for t, (_, columns) in tables.items() for c in columns])
    described = long.sparkSession.range(1).select(F.inline(names)).join(found, keys, "left")
    return described.select(*keys, F.coalesce("_count", F.lit(0)).alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max")


def _log2_exact(n: Column) -> Column:
    """log2 of a positive count, exact for powers of two."""
    approx = F.log2(n.cast("double"))
    rounded = F.round(approx)
    return F.when(F.pow(F.lit(2.0), rounded) == n.cast("double"), rounded).otherwise(approx)


def value_counts(long: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys..., value, cnt)``: each group's distinct values with their counts, materialised.

    This is the only pass over the full rows; histogram, statistics and
    density all read it.  A checkpoint in the session's shared checkpoint
    folder cuts the lineage, so the branches never recompute the history.
    """
    counts = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cnt"))
    work_root(long.sparkSession)
    return counts.checkpoint(eager=True)


def group_stats(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: n, min, max, sample std, interpolated quartiles and the automatic bin count ``k``.

    ``counts`` comes from :func:`value_counts`.  The standard deviation is
    computed in two passes (mean, then squared deviations), and quartiles
    weight each value by its count.  Bin width follows NumPy's ``auto`` rule:
    the smaller of the Freedman-Diaconis width (floored at half the
    square-root width) and the Sturges width.  A constant group has one bin.
    """
    first = counts.groupBy(*keys).agg(
        F.sum("cnt").alias("n"),
        F.min("value").alias("lo_v"),
        F.max("value").alias("hi_v"),
        (F.sum(F.col("cnt") * F.col("value")) / F.sum("cnt")).alias("_mean"),
        F.percentile("value", [0.25, 0.75], F.col("cnt")).alias("_q"),
    )
    spread = counts.join(first.select(*keys, "_mean"), on=keys).groupBy(*keys).agg(
        F.sum(F.col("cnt") * F.pow(F.col("value") - F.col("_mean"), 2)).alias("_ss")
    )
    stats = first.join(spread, on=keys)
    s = F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - 1)))
    r = F.col("hi_v") - F.col("lo_v")
    n = F.col("n").cast("double")
    iqr = F.col("_q")[1] - F.col("_q")[0]
    fd = F.lit(2.0) * iqr * F.pow(n, F.lit(-1.0 / 3.0))
    sqrt_half = r / (F.lit(2.0) * F.sqrt(n))
    sturges = r / (_log2_exact(F.col("n")) + F.lit(1.0))
    width = F.least(F.greatest(fd, sqrt_half), sturges)
    k = F.when(r == 0, F.lit(1)).otherwise(F.ceil(r / width)).cast("int")
    return stats.select(*keys, "n", "lo_v", "hi_v", s.alias("s"), r.alias("r"), k.alias("k"))


def _edge(i: Column) -> Column:
    """Lower edge of bin ``i``: ``i * (r / k) + min``; the last upper edge is the maximum."""
    return F.when(i >= F.col("k"), F.col("hi_v")).otherwise(i * (F.col("r") / F.col("k")) + F.col("lo_v"))


def grouped_histogram(long: DataFrame, keys: list[str]) -> DataFrame:
    """Equal-width histogram per group of ``(keys..., value)`` rows; empty bins count 0.

    Bins are closed on the left, the last one also on the right.  A value's
    bin is first estimated arithmetically, then moved by one when it falls
    outside that bin's edges, so counts agree exactly with the edges shown.
    """
    reduced = value_counts(long, keys)
    stats = group_stats(reduced, keys)
    valued = reduced.join(stats, on=keys)
    guess = F.least(
        F.greatest(F.floor((F.col("value") - F.col("lo_v")) * (F.col("k") / F.col("r"))), F.lit(0)),
        F.col("k") - 1,
    ).cast("int")
    with_guess = valued.where(F.col("r") > 0).withColumn("b", guess)
    b = F.col("b")
    fixed = (
        F.when(F.col("value") < _edge(b), b - 1)
        .when((F.col("value") >= _edge(b + 1)) & (b < F.col("k") - 1), b + 1)
        .otherwise(b)
    )
    counted = with_guess.withColumn("bin", fixed).groupBy(*keys, "bin").agg(F.sum("cnt").alias("count"))
    varying = stats.where(F.col("r") > 0).select(*keys, "k", "r", "lo_v", "hi_v", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    bins = varying.join(counted, on=[*keys, "bin"], how="left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        _edge(F.col("bin")).alias("lo"),
        _edge(F.col("bin") + 1).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
    constant = stats.where(F.col("r") == 0).select(
        *keys,
        F.lit(0).alias("bin"),
        (F.col("lo_v") - 0.5).alias("lo"),
        (F.col("lo_v") + 0.5).alias("hi"),
        F.col("n").cast("long").alias("count"),
    )
    return bins.unionByName(constant)


def grouped_kde(long: DataFrame, keys: list[str], grid: int = KDE_GRID) -> DataFrame:
    """Gaussian density on ``grid`` points from min to max per group, with Scott's bandwidth.

    ``density`` integrates to one; ``scaled`` is the curve drawn over the
    histogram counts (``density * n * (max - min) / k``).  Groups with fewer
    than two values or no spread have no curve.  Each distinct value meets each
    grid point once, weighted by its count; the sum is combined map-side.
    """
    reduced = value_counts(long, keys)
    stats = group_stats(reduced, keys).where((F.col("n") >= 2) & (F.col("s") > 0))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    stats = stats.withColumn("h", h)
    step = F.col("r") / F.lit(float(grid - 1))
    x = F.when(F.col("i") == grid - 1, F.col("hi_v")).otherwise(F.col("i") * step + F.col("lo_v"))
    points = reduced.join(stats, on=keys).select(
        *keys, "value", "cnt", "n", "h", "r", "k", "lo_v", "hi_v",
        F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("i"),
    ).withColumn("x", x)
    z = (F.col("x") - F.col("value")) / F.col("h")
    summed = points.groupBy(*keys, "i", "x", "n", "h", "r", "k").agg(
        F.sum(F.col("cnt") * F.exp(F.lit(-0.5) * z * z)).alias("_w")
    )
    density = F.col("_w") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return summed.select(
        *keys,
        F.col("i").cast("int").alias("i"),
        "x",
        density.alias("density"),
        (density * F.col("n") * F.col("r") / F.col("k")).alias("scaled"),
    )


def _section(df: DataFrame, section: str, history: Column, subject: Column, item: Column, value: Column) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        history.cast("string").alias("history"),
        subject.cast("string").alias("subject"),
        item.cast("string").alias("item"),
        value.cast("double").alias("value"),
    )


STATISTICS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def profile_report(
    shapes: DataFrame,
    previews: dict[str, DataFrame],
    statistics: DataFrame,
    first_cities: DataFrame,
    series: DataFrame,
    availability: DataFrame,
    histogram: DataFrame,
    density: DataFrame,
) -> DataFrame:
    """Union the profile tables into ``section, history, subject, item, value`` rows."""
    lit = F.lit
    archive = lit("archive")
    stats_long = statistics.select(
        "history", "column_name", F.inline(F.array(*[F.struct(lit(s).alias("stat"), F.col(s).cast("double").alias("v")) for s in STATISTICS]))
    )
    parts = [
        _section(shapes, "shape", F.col("history"), lit(None), lit("rows"), F.col("rows")),
        _section(shapes, "shape", F.col("history"), lit(None), lit("columns"), F.col("columns")),
        *[
            _section(rows, "preview", lit(name), F.to_json(F.struct(*[c for c in rows.columns if c != "rank"])), lit("rank"), F.col("rank"))
            for name, rows in previews.items()
        ],
        _section(stats_long, "statistics", F.col("history"), F.col("column_name"), F.col("stat"), F.col("v")),
        _section(first_cities, "first_cities", archive, F.col("city"), lit("rank"), F.col("rank")),
        _section(series, "series", archive, F.col("city"), F.col("measure"), F.col("n")),
        _section(
            availability, "availability", archive, F.col("city"),
            F.concat_ws(":", F.col("measure"), F.col("status")), F.col("n"),
        ),
        _section(
            histogram, "histogram", archive, F.concat_ws(":", F.col("city"), F.col("measure")),
            F.format_string("%d:[%s,%s)", F.col("bin"), F.col("lo"), F.col("hi")), F.col("count"),
        ),
        _section(
            density, "density", archive, F.concat_ws(":", F.col("city"), F.col("measure")),
            F.format_string("%d:%s", F.col("i"), F.col("x")), F.col("density"),
        ),
    ]
    return reduce(DataFrame.unionByName, parts)
