"""File-system helpers on the Hadoop FileSystem of the session.

Used only for metadata: listing the files of a folder and swapping a finished
output folder into place. Paths work on any Hadoop-compatible store the
session can reach.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Full paths of the regular files directly in ``folder`` ending in ``suffix``, sorted by name."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    found = [st.getPath() for st in fs.listStatus(path) if st.isFile()]
    names = sorted((p.getName(), p.toString()) for p in found if p.getName().endswith(suffix))
    return [full for _, full in names]


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the file ``path``, or of the largest file directly in the folder ``path``; 0 if there is none."""
    fs, hpath = _fs(spark, path)
    return max((st.getLen() for st in fs.globStatus(hpath) or [] if st.isFile()), default=0) or max(
        (st.getLen() for st in (fs.listStatus(hpath) if fs.exists(hpath) else []) if st.isFile()), default=0)


def list_dirs(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``folder`` starting with ``prefix``, sorted."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(path)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a finished folder into place (atomic on HDFS-like stores)."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def file_stem(path: str) -> str:
    """A file name without folder and extension."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[0] if "." in name else name


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a regular file."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_location(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """A streaming file source watches folders: a single file becomes its folder plus a name filter."""
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return folder, {"pathGlobFilter": name}
    return path, {}
