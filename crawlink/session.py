"""Session helpers: shared working folders, small state files and settings for large runs."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder for durable intermediate state, taken from ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system folder named by the session. Only a local-mode
    session without the setting gets a fresh temporary folder, since every task then runs on the
    machine that owns it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crawlink-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")


def ship_by_value(module: str) -> None:
    """Send the functions of ``module`` to Python workers whole, so that the workers need not have
    this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder."""
    return fresh_child(shared_dir(spark), name)


def fresh_child(folder: str, name: str) -> str:
    """A new, not yet existing path inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_written(spark: SparkSession, path: str) -> bool:
    """True if a write to the folder ``path`` has ended; one that was stopped leaves no success mark."""
    return path_exists(spark, f"{path}/_SUCCESS")


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder that this run wrote. ``target`` must not exist."""
    fs, written = _hadoop_path(spark, source)
    if not fs.rename(written, _hadoop_path(spark, target)[1]):
        raise FileExistsError(target)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder on the job's file system (empty when it is missing)."""
    fs, hpath = _hadoop_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file on the job's file system under a fresh temporary name, then
    rename it into place, so readers never see a partial file. ``path`` must not exist yet."""
    fs, target = _hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise FileExistsError(path)


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


# Bytes of input per shuffle partition and per file split that keep a task's working set well
# inside an executor's memory share (a few GB per core), with room for the link's fan-out.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Session settings for a run over ``input_bytes`` of line tables: shuffle partitions and file
    splits sized to ``partition_bytes`` each, adaptive execution with skew splitting and partition
    coalescing on. Apply them to the session builder before the first job."""
    partitions = max(1, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }
