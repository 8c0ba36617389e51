"""Folders on the cluster's shared file system: where jobs keep run state, staging and models.

Jobs never use a machine-local temporary folder. Their working space is the shared folder the
session names in ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory). File
checks go through Hadoop's FileSystem API so they work on any file system Spark can write to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder of this cluster, read from the session."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach."
        )
    return path.rstrip("/")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder name under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one piece (overwrites a file of the same name)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears complete or not at all; fails if the name is taken."""
    draft = f"{path}.{uuid.uuid4().hex[:12]}.draft"
    write_text(spark, draft, text)
    fs, p = _fs(spark, path)
    if fs.exists(p) or not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(draft), p):
        raise FileExistsError(path)


def list_files(spark: SparkSession, path: str, ending: str) -> list[str]:
    """Files with this ending in a folder and its direct subfolders, in order; none if it is missing.

    The names come back as one text: asking for them one by one is slow for tables of many files.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    entries = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(p))
    found = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(entries))
    objects = spark.sparkContext._gateway.new_array(jvm.Object, len(found))
    jvm.System.arraycopy(found, 0, objects, 0, len(found))
    names = jvm.org.apache.commons.lang3.StringUtils.join(objects, "\n")
    return sorted(f for f in names.split("\n") if f.endswith(ending))


def move_into(spark: SparkSession, path: str, folder: str, name: str) -> None:
    """Move a file to a folder under a new name. A file that is gone was moved before."""
    fs, p = _fs(spark, path)
    _, target = _fs(spark, folder)
    fs.mkdirs(target)
    moved = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target, name)
    if fs.exists(p) and not fs.rename(p, moved):
        raise OSError(f"could not move {path} to {moved}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by ``write_text``."""
    fs, p = _fs(spark, path)
    source = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created for a run (staging data of a finished run)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
