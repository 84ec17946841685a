"""Versioned Parquet tables: every publish writes a new version.

Layout: ``<root>/<table>/v<version>_<attempt>/`` holding Parquet files and the
``_SUCCESS`` marker that Spark's committer writes last.  A reader takes the
highest version whose marker exists, so a write that is running or that
failed is never seen, and the version a write was computed from is never
touched.  Each attempt gets its own folder, so retrying a version never
deletes anything; attempts of one version hold equal rows.

A version may also be a change set, ``d<version>_<attempt>/``, which holds only
the rows that the version adds to the one before.  Its table is then read from
the newest complete version and the change sets after it (``parts``), and the
caller says how such rows fold into one table.

A folder with a ``_RETIRED`` marker is out of use.

All file-system calls go through Hadoop's ``FileSystem`` so the same code runs
on HDFS, object stores and local disks.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUCCESS, RETIRED = "_SUCCESS", "_RETIRED"
_VERSION_DIR = re.compile(r"^([vd])(\d{12})_([0-9a-z]+)$")

#: Size that compaction aims at for a file.
FILE_BYTES = 256 << 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


class TableStore:
    """Named, versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()  # folders that this object made

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _folders(self, name: str) -> list[tuple[int, str, str]]:
        """(version, ``v`` or ``d``, folder) of everything written whole and in use: one listing of the markers."""
        fs, pattern = _fs(self.spark, f"{self.table_dir(name)}/[vd]*_*/_[SR][UE][CT]*")
        markers: dict[str, set[str]] = {}
        for status in fs.globStatus(pattern) or []:
            markers.setdefault(status.getPath().getParent().getName(), set()).add(status.getPath().getName())
        found = [(m, folder) for folder, own in markers.items() if own == {SUCCESS} and (m := _VERSION_DIR.match(folder))]
        return sorted((int(m.group(2)), m.group(1), folder) for m, folder in found)

    def _complete(self, name: str) -> list[tuple[int, str]]:
        """(version, folder) of every version that holds all its rows."""
        return [(version, folder) for version, kind, folder in self._folders(name) if kind == "v"]

    def versions(self, name: str) -> list[int]:
        """Versions of ``name`` that can be read, ascending."""
        return sorted({v for v, _, _ in self._folders(name)})

    def parts(self, name: str, below: int | None = None) -> list[str]:
        """Folders that make up the latest version (below ``below``): a complete one, then the change sets after it."""
        folders = [f for f in self._folders(name) if below is None or f[0] < below]
        base = max(((v, folder) for v, kind, folder in folders if kind == "v"), default=(-1, None))
        changes = {v: folder for v, kind, folder in folders if kind == "d" and v > base[0]}
        return [f"{self.table_dir(name)}/{f}" for f in [base[1], *changes.values()] if f]

    def latest_version(self, name: str, below: int | None = None) -> int | None:
        """Highest complete version (optionally strictly below ``below``)."""
        vs = [v for v in self.versions(name) if below is None or v < below]
        return vs[-1] if vs else None

    def version_path(self, name: str, version: int | None = None) -> str | None:
        """Folder of a complete version (the latest by default), or None."""
        complete = self._complete(name)
        if version is not None:
            complete = [c for c in complete if c[0] == version]
        return f"{self.table_dir(name)}/{complete[-1][1]}" if complete else None

    def exists(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def read(self, name: str, version: int | None = None, schema: T.StructType | None = None) -> DataFrame:
        """Read a complete version (the latest by default); fails when there is none."""
        path = self.version_path(name, version)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no complete version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def load_or_empty(self, name: str, schema: T.StructType) -> tuple[DataFrame, bool]:
        """The latest version, or an empty frame with ``schema`` when the table is absent.

        Each table is looked up on its own: one missing table never empties
        another.
        """
        path = self.version_path(name)
        if path is None:
            return self.spark.createDataFrame([], schema), False
        return self.spark.read.schema(schema).parquet(path), True

    def publish(self, df: DataFrame, name: str, version: int | None = None, csv_export: bool = False, changes: bool = False) -> int:
        """Write ``df`` as a new version of ``name`` and return its number.

        ``version`` defaults to one above the highest existing version.  The
        optional CSV export (header, no index) is made from the written version
        and lands under ``<table>/csv/``.  With ``changes``, ``df``
        holds only what the version adds to the one before.
        """
        if version is None:
            current = self.latest_version(name)
            version = 1 if current is None else current + 1
        folder = f"{'d' if changes else 'v'}{version:012d}_{uuid.uuid4().hex[:12]}"
        self._written.add(f"{self.table_dir(name)}/{folder}")
        df.write.mode("errorifexists").parquet(f"{self.table_dir(name)}/{folder}")
        if csv_export:
            write_csv(self.spark.read.schema(df.schema).parquet(f"{self.table_dir(name)}/{folder}"), f"{self.table_dir(name)}/csv/{folder}")
        return version

    def compact(self, df: DataFrame, name: str, version: int) -> None:
        """Write all rows of ``version`` in one folder, in files of about ``FILE_BYTES``; earlier folders of it go out of use.

        The rows are computed in as many tasks as usual and then dealt over the files, so no task holds more for having few files.
        """
        before = [(v, kind, folder) for v, kind, folder in self._folders(name) if v == version]
        size = sum(_fs(self.spark, path)[0].getContentSummary(_fs(self.spark, path)[1]).getLength() for path in self.parts(name, below=version + 1))
        self.publish(df.repartition(max(1, -(-size // FILE_BYTES))), name, version=version)
        self._retire(name, before)

    def keep_latest(self, name: str, keep: int) -> list[str]:
        """Take all but the ``keep`` newest versions out of use; return the folders that are left to delete.

        Folders that this object wrote are deleted.  Others stay on disk, marked, for the owner of the storage to
        delete.  The oldest version kept must be complete (see ``compact``), so that it needs nothing older.  The
        newest versions go first: a version that can still be read always finds the ones it builds on.
        """
        folders, versions = self._folders(name), self.versions(name)
        oldest = versions[-keep] if len(versions) > keep else 0
        if oldest and not any(v == oldest and kind == "v" for v, kind, _ in folders):
            raise ValueError(f"version {oldest} of {name!r} builds on older ones; compact it first")
        return self._retire(name, [f for f in folders if f[0] < oldest])

    def _retire(self, name: str, folders: list[tuple[int, str, str]]) -> list[str]:
        left = []
        for _, _, folder in sorted(folders, reverse=True):
            path = f"{self.table_dir(name)}/{folder}"
            fs, marker = _fs(self.spark, f"{path}/{RETIRED}")
            fs.create(marker).close()
            if path in self._written:
                fs.delete(_fs(self.spark, path)[1], True)
                self._written.discard(path)
            else:
                left.append(path)
        return left


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header and no index column; nulls as empty fields, spaces kept."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )
