"""Incremental ingest of snapshot files: each file loaded exactly once, all or nothing.

Layout under the table root:

    runs/<run id>/rows/    the raw rows appended by one run
    runs/<run id>/files/   the names of the files those rows came from
    _staging/<run id>/     a run being written (ignored by readers)

A run writes both parts into its staging folder and then renames the folder
into `runs/` in one step. The loaded-file record and the rows therefore appear
together or not at all: a run stopped before the rename leaves nothing behind
that readers see, and the next run loads those files again. Repeated rows
inside a file are kept; a file re-sent under another name is a new file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeshelf import schema
from storeshelf.sources import fs
from storeshelf.sources.listings import normalize_raw


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Names of the files committed by earlier runs."""
    runs = fs.list_dirs(spark, f"{root}/runs")
    if not runs:
        return spark.createDataFrame([], "file_name string")
    return spark.read.schema("file_name string").parquet(*[f"{root}/runs/{r}/files" for r in runs])


def read_raw_table(spark: SparkSession, root: str) -> DataFrame:
    """The raw table: the rows of every committed run."""
    runs = fs.list_dirs(spark, f"{root}/runs")
    if not runs:
        return spark.createDataFrame([], schema.RAW)
    return spark.read.schema(schema.RAW).parquet(*[f"{root}/runs/{r}/rows" for r in runs])


def ingest_new_files(spark: SparkSession, listings: DataFrame, root: str,
                     manifest: DataFrame | None = None, max_files: int | None = None,
                     stop_before_commit: bool = False) -> int:
    """Append the rows of files not loaded before; returns the number of files committed.

    Files are taken in arrival order (manifest received_at, unregistered files
    last, then by name). `max_files` bounds one run's work; `stop_before_commit`
    writes the run's folders and stops without committing, which is what a
    crash at that moment leaves behind.
    """
    names = listings.select(F.col("source_file").alias("file_name")).distinct()
    new = names.join(loaded_files(spark, root), "file_name", "left_anti")
    if manifest is not None:
        order = manifest.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
        new = new.join(order, "file_name", "left")
    else:
        new = new.withColumn("received_at", F.lit(None).cast("timestamp"))
    new = new.orderBy(F.col("received_at").asc_nulls_last(), "file_name")
    if max_files is not None:
        new = new.limit(max_files)
    run_id = uuid.uuid4().hex
    staging = f"{root}/_staging/{run_id}"
    # The run's work list is written first and read back, so the rows appended
    # are exactly those of the names recorded, whatever happens in between.
    new.select("file_name").write.mode("errorifexists").parquet(f"{staging}/files")
    chosen = spark.read.parquet(f"{staging}/files")
    n_files = chosen.count()
    if n_files == 0:
        return 0
    rows = normalize_raw(listings.join(chosen, listings["source_file"] == chosen["file_name"],
                                       "left_semi"))
    rows.write.mode("errorifexists").parquet(f"{staging}/rows")
    if stop_before_commit:
        return 0
    fs.rename(spark, staging, f"{root}/runs/{run_id}")
    return n_files
