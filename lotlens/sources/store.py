"""Where jobs publish the tables they produce.

Jobs never change their inputs and never delete anything. Each run of a job that
produces whole tables writes them into a fresh run folder, in the same
``<name>.parquet`` layout the readers use, so that folder can be read back as the next
snapshot. Appends are written once: a batch folder named after its input is written
with Spark's committer, and a rerun of the same batch (after a stop, complete or not)
finds the committed folder and leaves it as it is, so each row lands exactly once. A
run stopped before its commit leaves only the committer's hidden temporary files,
which readers skip.

Jobs that change stored tables commit a new version of the folder (:func:`apply_batch`):
all tables a batch writes become visible at once.

Unless a folder is given, jobs write under the session's ``spark.checkpoint.dir``, the
shared folder a cluster names for such output. A local session without one gets a
fresh temporary folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lotlens.sources.tables import TABLE_NAMES, Tables, read_tables, table_path
from lotlens.sources.versions import Conflict, Version, add_version, latest
from lotlens.sources.versions import file_system as _fs


# Version of the folder layout under the shared folder. Progress and batches written
# by a different layout are never read back, so a change of layout starts afresh.
LAYOUT = "layout-7"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set for local sessions if missing."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="lotlens-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def _source_key(source: str | None) -> str:
    return f"/{hashlib.sha1(source.encode()).hexdigest()[:12]}" if source else ""


def job_root(spark: SparkSession, job: str, out: str | None = None, source: str | None = None) -> str:
    """Stable folder of a job over one source: where its progress and batches live.

    The folder is the same every time the job runs over the same source folder, which
    is what lets a restarted job find its own progress and committed batches.
    """
    if out:
        return out.rstrip("/")
    return f"{shared_root(spark)}/lotlens/{LAYOUT}/{job}{_source_key(source)}"


def run_root(spark: SparkSession, job: str, out: str | None = None, source: str | None = None) -> str:
    """A fresh folder for the tables one run produces (``out`` itself when given)."""
    if out:
        return out.rstrip("/")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{job_root(spark, job, None, source)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` completed (its success marker exists)."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return "*" not in path and bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``, sorted (none if it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


# Record tables are stored sorted by lot within each file, so Parquet row-group
# statistics on lot_id let lookups of a few lots skip most of every file.
CLUSTER_BY = {
    "production_records": ["lot_id", "production_date"],
    "inspection_records": ["lot_id", "inspection_date"],
    "shipping_records": ["lot_id", "ship_date"],
    "data_completeness": ["lot_id"],
    "lots": ["lot_id"],
}


def write_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write table ``name`` under ``root`` (which must not hold it yet); return it read back."""
    path = table_path(root, name)
    keys = [c for c in CLUSTER_BY.get(name, []) if c in df.columns]
    (df.sortWithinPartitions(*keys) if keys else df).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless a committed write is already there; return the data.

    Each attempt writes a hidden folder of its own, which gets its name when complete. A
    stopped attempt leaves nothing that readers see.
    """
    if not committed(df.sparkSession, path):
        parent = path.rstrip("/").rpartition("/")[0]
        attempt = f"{parent}/_attempt-{uuid.uuid4().hex}"
        df.write.parquet(attempt)
        fs, source = _fs(df.sparkSession, attempt)
        if not fs.rename(source, _fs(df.sparkSession, path)[1]):
            raise OSError(f"cannot move {attempt} to {path}")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_key(df: DataFrame) -> str:
    """Identity of the files a DataFrame reads: their paths, sizes and modification times.

    A rerun over the same export files gets the same key (and so finds its committed
    batch); a re-exported file with new content gets a new one.
    """
    spark = df.sparkSession
    parts = []
    for path in sorted(df.inputFiles()):
        fs, p = _fs(spark, path)
        status = fs.getFileStatus(p)
        parts.append(f"{path}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


def batch_key(text: str) -> str:
    """A folder-safe batch name; one that is long or has odd characters also gets its hash."""
    safe = re.sub(r"[^A-Za-z0-9_.-]+", "_", text)
    return text if safe == text and len(text) <= 100 else f"{safe[:60]}-{hashlib.sha1(text.encode()).hexdigest()}"


def write_batch(df: DataFrame, root: str, name: str, batch: str) -> DataFrame:
    """Append one batch of rows to table ``name``, exactly once per batch name."""
    return write_once(df, f"{table_path(root, name)}/batch={batch_key(batch)}")


@dataclass
class Attempt:
    """One try at a batch: the tables it starts from, and what it writes to its own ``folder``."""

    tables: Tables
    folder: str
    added: dict[str, str] = field(default_factory=dict)
    replaced: dict[str, str] = field(default_factory=dict)

    @property
    def staging(self) -> str:
        """Where intermediate results go."""
        return f"{self.folder}/_staging"

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write rows to be added to table ``name``; return them read back."""
        self.added[name] = table_path(self.folder, name)
        return write_table(df, self.folder, name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write what table ``name`` will hold from now on; return it read back."""
        self.replaced[name] = table_path(self.folder, name)
        return write_table(df, self.folder, name)


def first_version(spark: SparkSession, source: str) -> Version:
    """The tables of ``source`` as the version that changes start from."""
    found = latest(spark, source)
    if found:
        return found
    qualified = lambda name: (lambda fs, p: fs.makeQualified(p).toString())(*_fs(spark, table_path(source, name)))
    return Version(tables={name: [qualified(name)] for name in TABLE_NAMES})


@contextmanager
def plain_unions(spark: SparkSession) -> Iterator[None]:
    """Unions don't count as partitioned by a key while the block runs.

    Stored rows and the rows of a batch are often joined with something and then put together.
    If adaptive execution turns one of these joins into a broadcast, such a union has other
    partitions than a later join was planned for, and Spark 4.1 fails.
    """
    name = "spark.sql.unionOutputPartitioning"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def apply_batch(spark: SparkSession, root: str, source: str, batch: str, job: Callable[[Attempt], object], result: str) -> DataFrame:
    """Apply a batch to the tables under ``root`` once; return what it wrote to table ``result``.

    ``job`` writes through the attempt it is given. What it wrote becomes visible together
    when it returns. A stopped or refused batch leaves nothing visible and can be run again;
    one that finished is found and not repeated. If another batch gets in between, the job
    runs anew on what that one left, so no id is given twice. Where ``root`` has no version
    yet, the tables of ``source`` are the first. Tables with names of their own, such as
    quarantines and reports, are kept with the others.
    """
    root, key = root.rstrip("/"), batch_key(batch)
    while True:
        version = latest(spark, root) or first_version(spark, source)
        if key in version.batches:
            return spark.read.parquet(version.batches[key][result])
        work = Attempt(read_tables(spark, root, version), f"{root}/batches/{key}/{version.number:012d}-{uuid.uuid4().hex}")
        with plain_unions(spark):
            job(work)
        tables = {**version.tables, **{name: [path] for name, path in work.replaced.items()}}
        tables |= {name: [*version.tables.get(name, []), path] for name, path in work.added.items()}
        written = {**work.added, **work.replaced}
        try:
            add_version(spark, root, Version(version.number + 1, tables, {**version.batches, key: written}))
        except Conflict:
            continue
        return spark.read.parquet(written[result])
