"""Helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeshelf.session import work_dir

# A word is a run of anything but ASCII white space; bytes.split() cuts at the same six bytes.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\v\f\r"
ARROW = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
         "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()),
         "array<double>": pa.list_(pa.float64())}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage, survives lost executors, and gives the planner the table's real size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, make: Callable[[], Callable[[dict], dict]], schema: str) -> DataFrame:
    """Run a function from a dict of column lists to a dict of column lists over Arrow batches.

    `make` runs once per task, so that it can set up caches and codecs there. Spark bounds the
    batches by rows and bytes.
    """
    out = pa.schema([(name, ARROW[kind]) for name, kind in (c.split() for c in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = make()
        for batch in batches:
            yield pa.RecordBatch.from_pydict(fn(batch.to_pydict()), schema=out)

    return df.mapInArrow(run, schema)


def held_out(fold: int, folds: int = 5) -> "F.Column":
    """True for the documents whose crc32(doc_id as text) falls in the given fold."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold
