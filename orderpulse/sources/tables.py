"""Reading input tables and writing the library's stored tables.

Inputs are Parquet tables in a folder given by the caller.  Stored tables
(reports, the loaded event log, quarantine lists) live under a shared
storage root: by default the folder the cluster names in
``spark.checkpoint.dir``, so every executor can reach it and it survives
lost executors.

Reports are kept as versioned tables: every refresh appends a new
``version=N`` partition and readers take the highest committed version.
A refresh therefore never overwrites the files a running query reads, a
failed refresh leaves the previous version in place, and earlier versions
stay readable for time travel.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_COLUMNS = ["requestor_id", "order_id", "partner_id", "pin_code", "status", "event_ts"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """The typed status-event log as stored (``partner_id`` may be null or '')."""
    return read_table(spark, folder, "order_events")


def read_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed lines: ``file_name, line_no, line``."""
    return read_table(spark, folder, "event_lines")


def read_stored_delivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery report kept from an earlier refresh."""
    return read_table(spark, folder, "stored_delivery_stats")


def conform_events(events: DataFrame, *others: str) -> DataFrame:
    """The six event columns with a missing partner written as '', and any ``others``."""
    return events.select(
        "requestor_id",
        "order_id",
        F.coalesce(F.col("partner_id"), F.lit("")).alias("partner_id"),
        "pin_code",
        "status",
        "event_ts",
        *others,
    )


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, from the session's ``spark.checkpoint.dir``.

    A session that runs on one machine and names no folder gets a new temporary one.  On a
    cluster the setting is required, because executors can't share a machine's own folder.
    """
    context = spark.sparkContext
    conf_dir = context.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    if not context.getCheckpointDir():
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="orderpulse-"))
    # getCheckpointDir adds a per-application folder; keep tables beside it.
    return context.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def namespace_root(spark: SparkSession, source: str) -> str:
    """Storage folder for tables derived from one input folder.

    Tables refreshed from different inputs never mix: the folder name is
    the input's last path part plus a short hash of its full path.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
    base = source.rstrip("/").rsplit("/", 1)[-1] or "root"
    return f"{storage_root(spark)}/orderpulse/{base}-{tag}"


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Location of stored table ``name`` under ``root`` (default: the storage root)."""
    if root:
        return f"{root.rstrip('/')}/{name}"
    return f"{storage_root(spark)}/orderpulse/{name}"


def write_staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the storage root and read it back.

    For rows that several later steps must see alike, or that are read from a table about to be rewritten.
    """
    path = f"{storage_root(df.sparkSession)}/orderpulse/staged/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` with a committed partition folder under ``path``.

    A dynamic partition overwrite moves a partition folder into place only
    when its job commits, so a listed folder holds complete data.
    """
    if not _path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{column}="
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory()]
    return sorted(name[len(prefix):] for name in names if name.startswith(prefix))


def table_versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions of a versioned table, oldest first."""
    if not _path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(int(name.split("=", 1)[1]))
    return sorted(versions)


def claim_version(spark: SparkSession, path: str) -> int:
    """A version number above all committed ones that no other refresh has taken."""
    jvm = spark.sparkContext._jvm
    claims = jvm.org.apache.hadoop.fs.Path(f"{path}/_claims")
    fs = claims.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(claims)
    version = max(table_versions(spark, path), default=0) + 1
    while not fs.createNewFile(jvm.org.apache.hadoop.fs.Path(claims, str(version))):
        version += 1
    return version


def write_version(spark: SparkSession, df: DataFrame, path: str) -> int:
    """Store ``df`` as the next version of the table at ``path``; return its number.

    Each version is its own folder with a ``_SUCCESS`` marker written last,
    so readers never see a half-written report.
    """
    version = claim_version(spark, path)
    df.write.mode("overwrite").parquet(f"{path}/version={version}")
    return version


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Read one committed version of a versioned table (default: the latest)."""
    versions = table_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version under {path}")
    chosen = versions[-1] if version is None else version
    if chosen not in versions:
        raise FileNotFoundError(f"version {chosen} is not committed under {path}")
    return spark.read.parquet(f"{path}/version={chosen}")


def replace_table(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Store ``df`` as the new current version of table ``name`` and read it back."""
    path = table_path(spark, name, root)
    version = write_version(spark, df, path)
    return read_version(spark, path, version)
