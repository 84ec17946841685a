"""CSV tables read by header name with a declared schema.

Spark's CSV reader binds columns by position.  Files written by different
tools may order columns differently, so each file's header is read as data,
identified, and used to route that file's fields to the declared columns.
A header with a missing, unknown or repeated column is an error, never
shifted values.  Empty fields read as null; other text, including ``NA`` or
``None`` and leading or trailing spaces, is kept as written.  Quoted fields may
hold line breaks, so each file is read by one task; large tables come in many files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_text(t: T.DataType) -> bool:
    return isinstance(t, T.StringType)


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType, glob: str | None = None, file_order: bool = False) -> DataFrame:
    """Read CSV files with a header under ``path`` into ``schema``, binding each file by its header.

    A header line is recognised by holding more declared column names than
    the schema has text columns, which no data line can.  One extra field
    catches headers with more columns than declared.  ``glob`` keeps only
    files whose names match it (for folders shared by several datasets).
    ``file_order`` adds each row's ``source_file``, ``ingested_at`` (the file's
    modification time) and ``line``, numbered from 1 after the header.
    """
    names = [f.name for f in schema.fields]
    width = len(names) + 1
    raw_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    raw = (
        spark.read.schema(raw_schema)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .options(**({"pathGlobFilter": glob} if glob else {}))
        .csv(path)
        .withColumns({"_file": F.col("_metadata.file_path"), "_changed": F.col("_metadata.file_modification_time"), "_at": F.monotonically_increasing_id()})
    )
    fields = [F.col(f"_c{i}") for i in range(width)]
    known = F.array(*[F.lit(n) for n in names])
    hits = reduce(Column.__add__, [F.coalesce(F.array_contains(known, c), F.lit(False)).cast("int") for c in fields])
    threshold = sum(1 for f in schema.fields if _is_text(f.dataType)) + 1
    is_header = hits >= min(threshold, len(names))
    tagged = raw.withColumn("_is_header", is_header)

    headers = tagged.where("_is_header").select("_file", *[F.col(f"_c{i}").alias(f"_h{i}") for i in range(width)])
    per_file = headers.groupBy("_file").agg(
        F.count(F.lit(1)).alias("_n_headers"),
        *[F.first(f"_h{i}").alias(f"_h{i}") for i in range(width)],
    )
    header_set = F.array_compact(F.array(*[F.col(f"_h{i}") for i in range(width)]))
    valid = (
        (F.col("_n_headers") == 1)
        & (F.size(header_set) == len(names))
        & (F.size(F.array_distinct(header_set)) == len(names))
        & (F.size(F.array_except(header_set, known)) == 0)
    )
    bad = per_file.where(~valid).select("_file").limit(1).collect()
    if bad:
        raise ValueError(f"CSV header does not match the declared columns: {bad[0]['_file']}")
    data_files = tagged.where(~F.col("_is_header")).select("_file").distinct()
    headerless = data_files.join(per_file.select("_file"), on="_file", how="left_anti").limit(1).collect()
    if headerless:
        raise ValueError(f"CSV file without a header line: {headerless[0]['_file']}")

    rows = tagged.where(~F.col("_is_header")).join(per_file, on="_file")
    out = []
    for f in schema.fields:
        picked = None
        for i in range(width):
            branch_cond = F.col(f"_h{i}") == F.lit(f.name)
            picked = F.when(branch_cond, F.col(f"_c{i}")) if picked is None else picked.when(branch_cond, F.col(f"_c{i}"))
        out.append(picked.cast(f.dataType).alias(f.name))
    if file_order:
        line = F.row_number().over(Window.partitionBy("_file").orderBy("_at"))
        out += [F.col("_file").alias("source_file"), F.col("_changed").cast("timestamp_ntz").alias("ingested_at"), line.alias("line")]
    return rows.select(*out)
