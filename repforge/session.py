"""Session-level helpers: shared storage locations and file-system checks."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """A folder that the driver and every executor reach: the session's ``spark.checkpoint.dir``.

    Where none is set, a session on one machine gets a temporary folder, which
    becomes its checkpoint folder; on a cluster that raises an error, since
    executors there don't see each other's disks.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="repforge-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unique location for one run's output under the shared folder."""
    return f"{shared_dir(spark)}/repforge/{name}/{uuid.uuid4().hex}"


def fs_path(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def partition_layout(spark: SparkSession, path: str) -> list[str]:
    """Partition columns of the table at ``path``, read from its folder names; none for a plain table."""
    fs, p = fs_path(spark, path)
    columns: list[str] = []
    while True:
        folders = [st.getPath() for st in fs.listStatus(p) if st.isDirectory() and "=" in st.getPath().getName()]
        if not folders:
            return columns
        p = folders[0]
        columns.append(p.getName().split("=", 1)[0])


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists and holds anything but markers."""
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p)) and any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(p))


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back: later steps see fixed rows of known size."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
