"""Stored tables that are replaced atomically, and CSV exports.

A stored table lives in a folder of versions.  Each write goes to a new version
folder; Spark's commit protocol writes the ``_SUCCESS`` marker only when every
file is in place, and readers take the newest version that has the marker.  A
reader therefore sees either the old or the new table, never a half-written one,
and a failed write leaves the previous version current.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autorisk.functions.text import NULL_TOKENS, parse_integer
from autorisk.session import remove_at_exit, work_path
from autorisk.sources.tables import table_state

#: Part of the path of stored results; raised when the same input gives other results than before.
FORMAT = "2"
#: The version that this run wrote last, by the root of its table.
_written: dict[str, str] = {}


def table_root(spark: SparkSession, data_dir: str, name: str, made_from: list[str] | None = None) -> str:
    """Where the table `name` of one data folder is stored, below the shared folder.

    With `made_from`, the input tables it is computed from, every state of these has a
    place of its own, so a result is never read after its input has changed.
    """
    folder = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    state = [table_state(spark, data_dir, made_from)] if made_from else []
    return work_path(spark, "datasets", FORMAT, folder, *state, name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest completed version of the table at ``root``, if any."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()), reverse=True)
    for name in names:
        candidate = f"{root.rstrip('/')}/{name}"
        if name.startswith("v-") and _exists(spark, f"{candidate}/_SUCCESS"):
            return candidate
    return None


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the new current version of the table at ``root``; returns its path.

    A version that this run wrote before is removed when the run ends.
    """
    path = f"{root.rstrip('/')}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    if root in _written:
        remove_at_exit(df.sparkSession, _written[root])
    _written[root] = path
    return path


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The current version of a stored table, or None when nothing was stored yet."""
    path = current_version(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


@contextmanager
def few_folders_a_task(spark: SparkSession) -> Iterator[None]:
    """Writes by partition folder keep up to 16 files of a task open, instead of sorting whole rows by folder first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, "0")
    spark.conf.set(name, "16")
    try:
        yield
    finally:
        spark.conf.set(name, before)


SLICE = "slice"


def slice_folders(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(slice, folder) of every addition to a table kept in slices, oldest first."""
    listed = read_current(spark, root)
    return [(row.slice, row.folder) for row in listed.collect()] if listed is not None else []


def read_slices(spark: SparkSession, root: str, schema: T.StructType, slices: list[int] | None = None) -> DataFrame:
    """Rows added to a table kept in slices: all of them, or only those of the given slices."""
    return read_folders(spark, [folder for number, folder in slice_folders(spark, root) if slices is None or number in set(slices)], schema)


def read_folders(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def add_to_slices(df: DataFrame, root: str, slices: list[int]) -> None:
    """Add the rows of ``df``, which has a column ``slice`` with the given values, to the table at ``root``.

    Nothing stored before is rewritten.  What is stored as a version is the short list of the
    slices' folders, so readers see all of an addition or nothing of it.
    """
    spark = df.sparkSession
    files = f"{root.rstrip('/')}/{SLICE}s/{uuid.uuid4().hex}"
    with few_folders_a_task(spark):
        df.write.mode("errorifexists").partitionBy(SLICE).parquet(files)
    added = [(number, f"{files}/{SLICE}={number}") for number in sorted(slices)]
    write_version(spark.createDataFrame(slice_folders(spark, root) + added, f"{SLICE} long, folder string").coalesce(1), root)


_MERGED_FILES = "_merged_files"


def write_merged_files(files: DataFrame, version: str) -> None:
    """Note inside a table's version which input files it holds; readers of the table skip the note."""
    files.write.mode("errorifexists").parquet(f"{version}/{_MERGED_FILES}")


def read_merged_files(spark: SparkSession, root: str) -> DataFrame | None:
    """The files noted for the current version; None if there is no version or no complete note."""
    note = f"{current_version(spark, root)}/{_MERGED_FILES}"
    return spark.read.parquet(note) if _exists(spark, f"{note}/_SUCCESS") else None


# Nulls are written as nothing and empty strings as a quoted "", so the two stay
# apart; on reading, only an unquoted empty field may become null, which is why
# the reader's null marker is a value no text field holds (a single NUL).
_READ_NULL_MARKER = "\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with a header; quotes, commas, tabs and line breaks survive."""
    (df.write.mode("overwrite").option("header", "true").option("quote", '"').option("escape", '"')
     .option("emptyValue", '""').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` back with its column types."""
    return (spark.read.schema(schema).option("header", "true").option("quote", '"').option("escape", '"')
            .option("multiLine", "true").option("mode", "FAILFAST").option("encoding", "UTF-8")
            .option("nullValue", _READ_NULL_MARKER).csv(path))


PREPARED_TYPES = {"CMPLID": "long", "YEARTXT": "int", "FAILDATE": "int", "INJURED": "double", "DEATHS": "double",
                  "MILES": "double", "OCCURENCES": "double", "AGE": "double", "COMPDESC_len": "int"}
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def scan_prepared_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a prepared-complaint CSV by its header, typed as the cleaning jobs expect it.

    The order of the columns and white space around their names do not matter.  Fields that
    are empty or, as they stand, a missing-value token become nulls, quoted or not, and so do
    numbers that cannot be read; whole numbers may have a fraction.  No inference pass runs.
    """
    raw = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
           .option("multiLine", "true").option("inferSchema", "false").option("nullValue", _READ_NULL_MARKER).csv(path))
    raw = raw.toDF(*[c.strip() for c in raw.columns])

    def typed(name: str) -> Column:
        text = F.when(~F.col(name).isin("", *NULL_TOKENS), F.col(name))
        kind = PREPARED_TYPES.get(name)
        if kind is None:
            return text.alias(name)
        if kind == "double":
            return F.when(text.rlike(DECIMAL), F.trim(text).try_cast("double")).alias(name)
        return parse_integer(F.trim(text), kind).alias(name)

    return raw.select(*[typed(c) for c in raw.columns])
