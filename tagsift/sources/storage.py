"""Where jobs keep models, stream checkpoints and result tables.

Everything a job writes for later runs lives under the cluster's shared
checkpoint folder, which the session names in ``spark.checkpoint.dir`` (or
which was set with ``SparkContext.setCheckpointDir``).  A session that runs on one
machine gets a new temporary folder if it names none.  Jobs on a cluster never
fall back to a machine-local folder: that would lose state with the executor
that held it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session; raises when a cluster's session names none."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if re.match(r"local(\[|$)", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or call SparkContext.setCheckpointDir) "
        "to a location every executor can reach"
    )


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_dir(spark), *parts])


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute a DataFrame and keep it in the shared folder, cut off from its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate table below the shared folder and read it again.

    Unlike :func:`checkpointed`, this compresses, and joins know the table's real size.
    A join with a stored table can also be split where one key has many rows; one with
    an aggregation on the same key can't.
    """
    path = shared_path(df.sparkSession, "intermediate", uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def finished_run(spark: SparkSession, path: str, mark: str) -> str | None:
    """Among the folders in ``path``, the first one that holds the file ``mark``."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/{mark}")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted(status.getPath().toString() for status in fs.globStatus(pattern) or [])
    return f"{path}/{found[0].removesuffix(f'/{mark}').rsplit('/', 1)[1]}" if found else None


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and time of change of a table's files, in order."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(hadoop_path, True), []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return sorted(found)


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, on whatever file system the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hadoop_path, False).close()
