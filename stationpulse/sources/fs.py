"""File-system helpers that go through Hadoop's FileSystem API, so they work on
any storage the cluster mounts (HDFS, object stores, local paths in tests)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries directly under ``path``; [] if absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(p)]


def has_data_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> bool:
    """True when any file ending with ``suffix`` lies under ``path`` (recursive)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        if it.next().getPath().getName().endswith(suffix):
            return True
    return False


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    source = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def delete(spark: SparkSession, path: str) -> None:
    """Delete a path this library created itself in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's intermediate tables and stream checkpoints.

    It lies under the shared folder the cluster names in ``spark.checkpoint.dir``
    (or the SparkContext checkpoint directory), so every executor sees it and
    it survives the loss of any one machine.
    """
    return f"{shared_dir(spark).rstrip('/')}/stationpulse/{name}-{uuid.uuid4().hex[:12]}"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``); a local session
    without one (tests, a laptop) gets a fresh temporary folder.
    """
    base = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach for job state and intermediate tables"
        )
    import tempfile

    local = tempfile.mkdtemp(prefix="stationpulse-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file this library wrote to its final name."""
    fs_, p = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    if not fs_.rename(p, jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not rename {src} to {dst}")
