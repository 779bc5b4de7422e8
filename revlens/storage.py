"""Intermediate tables written once to the shared folder and read back."""

from __future__ import annotations

import atexit
import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, functions as F

from revlens.session import fresh_folder

# Folders written by this process, each with the settings that reach it after its session has stopped.
_written: dict[str, tuple[JavaObject, JavaObject]] = {}


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read again.

    The copy survives lost executors, cuts the plan, and hides how the rows were
    partitioned: a later join shuffles it like any table, so that adaptive
    execution can see its true size and split a hot key. The folder lasts as long as
    the Python process, since lazily evaluated results may still read it.
    """
    return _stored(df, purpose)[0]


@contextmanager
def stored_briefly(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``stored`` for the length of a ``with`` block, whose results must be written before it ends."""
    copy, folder = _stored(df, purpose)
    try:
        yield copy
    finally:
        _release(folder)


def _stored(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    context, folder = spark.sparkContext, fresh_folder(spark, purpose)
    path, settings = context._jvm.org.apache.hadoop.fs.Path(folder), context._jsc.hadoopConfiguration()
    _written[folder] = path, settings
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder), folder


def _release(folder: str) -> None:
    path, settings = _written.pop(folder)
    path.getFileSystem(settings).delete(path, True)


def release_stored() -> None:
    """Removes every folder that ``stored`` wrote in this process, also after its session has stopped."""
    for folder in list(_written):
        _release(folder)


atexit.register(release_stored)


def fingerprint(df: DataFrame) -> str:
    """A name for what ``df`` returns: the same in every process, until the query or the data that it reads changes.

    Stored data are told apart by the name, size and time of each file, so they are not read. Rows that
    come from no file are hashed.
    """
    spark, files = df.sparkSession, df.inputFiles()
    source = spark.read.format("binaryFile").load([unquote(f) for f in files]).select("path", "length", "modificationTime") if files else df
    row = F.xxhash64(*(F.col(f"`{name}`") for name in source.columns)).cast("decimal(38,0)")
    total = source.agg(F.count("*"), F.sum(row)).first()
    plan = df._jdf.queryExecution().optimizedPlan().canonicalized().toString()
    return hashlib.sha256(f"{plan} {tuple(total)}".encode()).hexdigest()[:16]
