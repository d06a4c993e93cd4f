"""Small Hadoop FileSystem helpers for atomic commits (rename) and pointer files.

Spark writes a table as many files; to make a whole table or a whole batch
appear at once, jobs write into a staging folder and rename it into place,
which is atomic on HDFS and POSIX file systems.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file or of all files in a folder; 0 if there is neither."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move `src` to `dst` in one step; fails if `dst` exists."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(d):
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"rename {src} -> {dst} failed")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (a commit marker); fails if it already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
