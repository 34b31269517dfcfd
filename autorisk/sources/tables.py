"""Reading the named input tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reads are lazy:
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autorisk.sources.raw import read_complaint_dump


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of the data folder."""
    if name == "complaint_dump":
        return read_complaint_dump(spark, table_path(data_dir, name))
    return spark.read.parquet(table_path(data_dir, name))


def table_files(spark: SparkSession, *paths: str) -> DataFrame:
    """path, length and modificationTime of every file of the tables, also inside partition folders.

    Spark lists the folders and looks at the files in parallel; no file is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return files.select("path", "length", "modificationTime")


def table_state(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A name for the present contents of the tables: it changes with any file that is added, replaced or removed."""
    file_hash = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    state = table_files(spark, *[table_path(data_dir, name) for name in names]).agg(F.count("*"), F.sum(file_hash)).first()
    return hashlib.sha1(repr((names, *state)).encode()).hexdigest()[:16]
