"""Files landing in a folder, read as a stream with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotlens.sources.store import is_folder

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk instead of the JVM heap.

    The de-duplication state of a record stream holds every record id seen; RocksDB
    keeps that off-heap and checkpoints it incrementally. Must be set before a query
    first starts; an explicit setting of the session is left alone.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New files in ``folder``, or in the table of that name in it if ``file_glob`` names one.

    A table kept as a folder is read with all files that land in it, whatever their names.
    """
    reader = spark.readStream.schema(schema).format(file_format)
    if file_glob and is_folder(spark, f"{folder}/{file_glob}"):
        folder = f"{folder}/{file_glob}"
        reader = reader.option("recursiveFileLookup", True)
    elif file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "csv":
        reader = reader.options(header=True, multiLine=True, escape="\"")
    return reader.load(folder)
