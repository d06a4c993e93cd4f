"""Table sinks: full-refresh writes with reconciliation, and versioned publishing.

Every write goes into a new version folder and becomes visible only when a
commit marker is written, so readers always see a complete earlier version
while a write is running or after it failed. A full refresh does so for one
table and can check the number of rows; published layers do so for several.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storeshelf.sources import fs


class LoadMismatchError(RuntimeError):
    """Rows written differ in number from the rows that should have been written."""

    def __init__(self, table: str, expected: int, loaded: int):
        super().__init__(f"{table}: expected {expected} rows, loaded {loaded}")
        self.table, self.expected, self.loaded = table, expected, loaded


def load_reconciliation(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row comparing rows read with rows loaded: source_rows, loaded_rows, status.

    status is 'complete' when the counts agree and 'partial' otherwise. Both
    counts are one-row aggregates, so the comparison is a cross join of two rows.
    """
    from pyspark.sql import functions as F
    s = source.agg(F.count(F.lit(1)).alias("source_rows"))
    t = loaded.agg(F.count(F.lit(1)).alias("loaded_rows"))
    return s.crossJoin(t).withColumn(
        "status", F.when(F.col("source_rows") == F.col("loaded_rows"), "complete").otherwise("partial"))


def full_refresh(df: DataFrame, path: str, *, expected_rows: int | Callable[[], int] | None = None,
                 name: str | None = None) -> DataFrame:
    """Replace the table at `path` with `df` and return it as read back.

    The rows go to a new version folder, which becomes the table only when its marker is written. A
    write that fails, or is stopped, leaves the old table in place. With `expected_rows` (a number, or
    a function called after the write) the new version is counted before that, and a mismatch raises
    LoadMismatchError naming both counts.
    """

    def check(written: dict[str, DataFrame]) -> None:
        if expected_rows is not None:
            expected = expected_rows() if callable(expected_rows) else expected_rows
            if (loaded := written["rows"].count()) != expected:
                raise LoadMismatchError(name or path, expected, loaded)

    version = publish_version(df.sparkSession, path, {"rows": df}, check)
    return df.sparkSession.read.parquet(f"{version}/rows")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table that the last completed full refresh left at `path`."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no completed table at {path}")
    return spark.read.parquet(f"{version}/rows")


def publish_version(spark: SparkSession, root: str,
                    tables: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]],
                    check: Callable[[dict[str, DataFrame]], None] | None = None) -> str:
    """Write `tables` as a new version under `root`, then mark it published.

    A table can be a function of those written before it, so that it reads them instead of computing
    them again. `check` gets the written tables and may raise. Returns the version folder. Until the marker exists,
    readers keep using the previous version; a failure part-way leaves that version untouched.
    """
    existing = [int(v) for v in fs.list_dirs(spark, f"{root}/versions") if v.isdigit()]
    version = (max(existing) + 1) if existing else 1
    vdir = f"{root}/versions/{version:010d}"
    written: dict[str, DataFrame] = {}
    for name, df in tables.items():
        (df(written) if callable(df) else df).write.mode("errorifexists").parquet(f"{vdir}/{name}")
        written[name] = spark.read.parquet(f"{vdir}/{name}")
    if check:
        check(written)
    fs.write_text(spark, f"{vdir}/_PUBLISHED", str(int(time.time() * 1000)))
    return vdir


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest version folder under `root` that carries a commit marker."""
    for v in reversed(fs.list_dirs(spark, f"{root}/versions")):
        vdir = f"{root}/versions/{v}"
        if fs.exists(spark, f"{vdir}/_PUBLISHED"):
            return vdir
    return None
