"""Reading the landed and stored tables, and writing job outputs.

Tables live as Parquet under a root folder (``<root>/<name>.parquet``) or in
the session catalog. Job outputs go to a run folder inside the shared folder
named by ``spark.checkpoint.dir``, so that every executor can read what
another wrote and a lost executor never loses committed output.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, all_columns: bool = False) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``.

    ``all_columns`` looks at every file for columns that later appends added;
    otherwise one file's columns stand for all.
    """
    return spark.read.option("mergeSchema", all_columns).parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (any Hadoop file system)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when ``<root>/<name>.parquet`` exists."""
    return path_exists(spark, table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). Where neither is set, a local session gets a fresh folder; a cluster
    raises an error, as its executors would each write to their own disk.
    """
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    current = spark.sparkContext.getCheckpointDir()
    if conf:
        if not current:
            spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="plazalytics-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to ``path``.

    ``overwrite`` replaces the table (schema included); ``append`` adds rows,
    matching columns by name. Failures raise: a report that silently fails to
    write is worse than a failed job.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported write mode: {mode}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table.

    Reading back what was written cuts the lineage: later steps start from
    the committed files instead of recomputing the whole plan.
    """
    write_table(df, path, mode)
    return df.sparkSession.read.parquet(path)


def complete_versions(spark: SparkSession, base: str, below: int | None = None) -> list[str]:
    """Paths of the complete versions ``<base>/v=<n>``, oldest first, of those under ``below`` if given.

    A version counts once its ``_SUCCESS`` marker exists, so a half-written
    version left by a failed job is never read.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and (below is None or int(name[2:]) < below) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(name)
    return [f"{base}/{name}" for name in sorted(versions)]


def latest_version(spark: SparkSession, base: str, below: int | None = None) -> str | None:
    """Path of the newest of the :func:`complete_versions`, or None when there is none."""
    return next(reversed(complete_versions(spark, base, below)), None)


def write_version(df: DataFrame, base: str, version: int | None = None) -> DataFrame:
    """Write ``df`` as a new version of the table at ``base`` and return it.

    Readers see the previous version until the new one is complete; the new
    content may be computed from the previous version without a rewrite in place.
    """
    spark = df.sparkSession
    if version is None:
        current = latest_version(spark, base)
        version = int(current.rsplit("v=", 1)[1]) + 1 if current else 0
    path = f"{base}/v={version:012d}"
    write_table(df, path, "overwrite")
    return spark.read.parquet(path)
