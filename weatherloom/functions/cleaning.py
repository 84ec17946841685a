"""Column expressions that normalise landed values before any comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherloom.schemas import FILE_ORDER_COLUMNS


def clean_double(c: Column | str) -> Column:
    """NaN becomes null and -0.0 becomes 0.0; other values pass unchanged.

    Aggregates then skip former NaNs, and equal readings compare equal in
    grouping, joins and exported files alike.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).when(c == 0.0, F.lit(0.0)).otherwise(c)


def clean_doubles(df: DataFrame) -> DataFrame:
    """Apply :func:`clean_double` to every double column, keeping order."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}
    if not doubles:
        return df
    return df.select(*[clean_double(c).alias(c) if c in doubles else F.col(c) for c in df.columns])


def file_order(prefix: str = "") -> Column:
    """Struct ``(run_date, ingested_at, source_file, line)`` that sorts rows in file order.

    Struct comparison is lexicographic, so ``max`` of it is the last row in
    file order.  Copies of one landed line are equal in it.
    """
    return F.struct(*[F.col(prefix + c).alias(c) for c in FILE_ORDER_COLUMNS])
