"""Typed access to the five stored tables.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of part
files), or where the folder's current version says (see :mod:`lotlens.sources.versions`). Record tables are staged extracts in which one record may appear several times
as exact copies; :func:`distinct_records` keeps one row per record id.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.labels import CUSTOMERS
from lotlens.sources import schemas
from lotlens.sources.versions import Version, latest

TABLE_NAMES = (
    "lots",
    "production_records",
    "inspection_records",
    "shipping_records",
    "data_completeness",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_paths(spark: SparkSession, root: str, name: str, version: Version | None = None) -> list[str]:
    """Files or folders that make up a table, in ``version`` or else the current one."""
    version = version or latest(spark, root)
    return version.tables[name] if version and name in version.tables else [table_path(root, name)]


def read_table(spark: SparkSession, root: str, name: str, version: Version | None = None) -> DataFrame:
    """Scan one table with its declared schema; Parquet filters and pruning apply.

    A table folder may hold part files and, in subfolders, the batches appended to it.
    """
    reader = spark.read.schema(schemas.SCHEMAS[name]).option("recursiveFileLookup", True)
    return reader.parquet(*table_paths(spark, root, name, version))


@dataclass(frozen=True)
class Tables:
    """The five stored tables of one snapshot."""

    lots: DataFrame
    production: DataFrame
    inspection: DataFrame
    shipping: DataFrame
    completeness: DataFrame

    def with_(self, **changes: DataFrame) -> "Tables":
        return replace(self, **changes)

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "lots": self.lots,
            "production_records": self.production,
            "inspection_records": self.inspection,
            "shipping_records": self.shipping,
            "data_completeness": self.completeness,
        }


def read_tables(spark: SparkSession, root: str, version: Version | None = None) -> Tables:
    """The five tables of one version, by default the current one."""
    version = version or latest(spark, root)
    return Tables(
        lots=read_table(spark, root, "lots", version),
        production=read_table(spark, root, "production_records", version),
        inspection=read_table(spark, root, "inspection_records", version),
        shipping=read_table(spark, root, "shipping_records", version),
        completeness=read_table(spark, root, "data_completeness", version),
    )


def distinct_records(df: DataFrame, id_col: str, columns=()) -> DataFrame:
    """One row per record id, with the id and ``columns`` (all columns when empty).

    Rows sharing an id are exact copies, so a distinct over the record's id and any of
    its columns removes exactly the copies. It runs as a hash aggregation that drops
    copies map-side and shuffles on the row values, which spread evenly even when one
    lot holds a large share of the records. Selecting the needed columns first keeps
    wide text columns out of the shuffle.
    """
    if not columns:
        return df.distinct()
    keep = list(dict.fromkeys(c for c in columns if c != id_col))
    return df.select(id_col, *keep).distinct()


def customer_labels(shipping: DataFrame, key: tuple[str, ...] = ("shipping_id",)) -> list[str]:
    """Known customers: the outside ones, and the in-house account.

    The in-house account is the stored customer ending in " Internal" with the most
    shipments, the first in alphabetical order among equals; there may be none. ``key``
    tells shipments apart.
    """
    named = shipping.where(F.col("customer").endswith(" Internal")).groupBy("customer").agg(F.count_distinct(*key).alias("n"))
    first = named.orderBy(F.desc("n"), "customer").first()
    return [*CUSTOMERS, *([first["customer"]] if first else [])]


def runs(t: Tables, *columns: str) -> DataFrame:
    return distinct_records(t.production, "production_id", columns)


def inspections(t: Tables, *columns: str) -> DataFrame:
    return distinct_records(t.inspection, "inspection_id", columns)


def shipments(t: Tables, *columns: str) -> DataFrame:
    return distinct_records(t.shipping, "shipping_id", columns)
