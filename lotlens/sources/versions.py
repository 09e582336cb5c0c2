"""Which files make up each table of a folder, version by version.

A folder that jobs change holds ``_versions``, with one small file per version that names
the folders of every table and the batches applied so far. A version appears by one
rename, so a change to several tables is seen whole or not at all, and of two jobs that
started from the same version only one can add the next.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

FOLDER = "_versions"


class Conflict(Exception):
    """Another job added the next version first."""


@dataclass(frozen=True)
class Version:
    """``tables`` has each table's folders; ``batches`` the folder of each table that a batch wrote."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, dict[str, str]] = field(default_factory=dict)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def latest(spark: SparkSession, root: str) -> Version | None:
    """The current version of the tables under ``root``, None if it has none."""
    fs, folder = file_system(spark, f"{root.rstrip('/')}/{FOLDER}")
    if not fs.exists(folder):
        return None
    names = sorted(n for s in fs.listStatus(folder) if (n := s.getPath().getName()).startswith("v"))
    if not names:
        return None
    stream = fs.open(file_system(spark, f"{root.rstrip('/')}/{FOLDER}/{names[-1]}")[1])
    try:
        return Version(**json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def add_version(spark: SparkSession, root: str, version: Version) -> None:
    """Make ``version`` the current one; raises :class:`Conflict` if its number is taken."""
    jvm = spark.sparkContext._jvm
    folder = f"{root.rstrip('/')}/{FOLDER}"
    fs, attempt = file_system(spark, f"{folder}/_{uuid.uuid4().hex}")
    stream = fs.create(attempt, False)
    stream.write(json.dumps(asdict(version)).encode())
    stream.close()
    _, target = file_system(spark, f"{folder}/v{version.number:012d}.json")
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.NONE
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(attempt, target, options)
    except Exception as error:
        if fs.exists(target):
            raise Conflict(f"version {version.number} of {root} exists") from error
        raise
