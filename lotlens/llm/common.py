"""Helpers shared by the document operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.sources.store import shared_root
from lotlens.sources.versions import file_system

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``tables``."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared folder that all executors reach."""
    return f"{shared_root(spark)}/lotlens-llm/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for tables that only the block needs; it is deleted when the block ends."""
    folder = fresh_folder(spark, name)
    try:
        yield folder
    finally:
        fs, path = file_system(spark, folder)
        fs.delete(path, True)


def materialise(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder, or to ``folder``, and read it back.

    This cuts the lineage: a lost executor costs its running tasks, not earlier steps,
    and a result with choices in it (such as file names) is made once. Executors keep a
    query's shuffle files until the driver collects the garbage that refers to them; it does
    so here, so that the steps of a long job don't add up on their disks.
    """
    path = f"{folder}/{name}" if folder else fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def identity(id_col: str, text_col: str) -> Column:
    """What tells a document from others: its id and a hash of its text.

    Documents alike in both get the same results from every text operator, so a NULL or
    repeated id never mixes up two texts.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)
