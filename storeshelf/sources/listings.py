"""Readers for the catalogue tables and the raw-listing ingest.

The raw listing table (R) is the stores' snapshot rows with lower-case column
names and every missing-value token or NaN turned into NULL. Nothing is
dropped or added: repeated rows stay, because later checks count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeshelf import schema
from storeshelf.functions.values import MISSING_TOKENS, null_if_missing_token, null_if_nan
from storeshelf.session import fit_shuffles
from storeshelf.sources import fs


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read_large(spark: SparkSession, data_dir: str, name: str, columns: T.StructType) -> DataFrame:
    """A table that grows with the catalogue; the session's shuffles are cut to its size."""
    path = table_path(data_dir, name)
    fit_shuffles(spark, fs.size(spark, path))
    return spark.read.schema(columns).parquet(path)


def read_listings(spark: SparkSession, data_dir: str, table: str = "listings") -> DataFrame:
    """Snapshot rows as delivered, read with the declared schema; also from another table of such rows."""
    return _read_large(spark, data_dir, table, schema.LISTINGS_SOURCE)


def read_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery manifest."""
    return spark.read.schema(schema.LISTING_FILES).parquet(table_path(data_dir, "listing_files"))


def read_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed as a static table."""
    return _read_large(spark, data_dir, "listing_changes", schema.LISTING_CHANGES)


def read_rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared data tests of the star schema."""
    return spark.read.schema(schema.RULE_CATALOG).parquet(table_path(data_dir, "rule_catalog"))


def normalize_raw(listings: DataFrame) -> DataFrame:
    """Snapshot rows -> raw listing rows (R).

    Column names are lower-cased and matched by name; strings equal to a
    missing-value token and NaN doubles become NULL. Everything else, including
    case, spaces and repeated rows, is kept as delivered.
    """
    by_lower = {c.lower(): c for c in listings.columns}
    cols = []
    for field in schema.RAW.fields:
        src = by_lower.get(field.name)
        c = F.col(f"`{src}`") if src is not None else F.lit(None)
        c = c.cast(field.dataType)
        if isinstance(field.dataType, T.StringType):
            c = null_if_missing_token(c)
        elif isinstance(field.dataType, T.DoubleType):
            c = null_if_nan(c)
        cols.append(c.alias(field.name))
    return listings.select(*cols)


def raw_listings_where_equal(spark: SparkSession, data_dir: str, column: str, value) -> DataFrame:
    """R rows whose `column` equals `value` exactly, with the test applied at the scan.

    In R a missing-value token has become NULL, which equals nothing, so for
    any other value the same test on the delivered column selects the same
    rows; applied there it reaches the Parquet reader as a pushed filter and
    skips row groups whose statistics exclude the value.
    """
    source = {f.name.lower(): f.name for f in schema.LISTINGS_SOURCE.fields}[column]
    listings = spark.read.schema(schema.LISTINGS_SOURCE).parquet(table_path(data_dir, "listings"))
    if isinstance(value, str) and value in MISSING_TOKENS:
        return normalize_raw(listings.where(F.lit(False)))
    return normalize_raw(listings.where(F.col(source) == F.lit(value)))


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """R straight from the snapshot table, without writing it."""
    return normalize_raw(read_listings(spark, data_dir))


def read_listing_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read stores' CSV snapshot files into raw listing rows (R).

    Each file's own header says which column a value belongs to, whatever the order and case of the
    names; other columns are left out, absent ones are NULL, and source_file is then the file's name.
    Quoted fields may hold doubled quotes, commas and line breaks, so one task reads a whole file, in a
    stream. The job fails on a row with more or fewer fields than the first file's header, on a file
    without a header, and on text in a number column that is no missing-value token.
    """
    def files():
        return (spark.read.option("escape", '"').option("multiLine", True)
                .option("maxCharsPerColumn", -1).option("mode", "FAILFAST"))

    width = len(files().csv(path).columns)
    fields = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    names = schema.RAW_COLUMNS
    text = files().schema(fields).csv(path).select("*", F.col("_metadata.file_path").alias("file"))
    by_name = text.mapInArrow(_columns_by_header(names), ", ".join(f"`{c}` string" for c in [*names, "file"]))
    return by_name.withColumn("source_file", F.coalesce("source_file", "file")).select(
        *[_typed(f.name, f.dataType) for f in schema.RAW.fields])


def _columns_by_header(names: list[str]):
    """A function over Arrow batches that takes each file's first row as the names of its columns."""

    def rename(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        file, places = None, {}
        for batch in batches:
            runs = pc.run_end_encode(batch.column(batch.num_columns - 1))
            start = 0
            for end, name in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
                rows, start = batch.slice(start, end - start), end
                if name != file:
                    file = name
                    header = [(c[0].as_py() or "").removeprefix("\ufeff").lower() for c in rows.columns[:-1]]
                    places = {n: header.index(n) for n in names if n in header}
                    if names[0] not in places or len(set(header)) < len(header):
                        raise ValueError(f"{file}: no header, or one with a repeated name: {header}")
                    rows = rows.slice(1)
                columns = [rows.column(places[n]) if n in places else pa.nulls(rows.num_rows, pa.string()) for n in names]
                yield pa.RecordBatch.from_arrays([*columns, rows.column(rows.num_columns - 1)], [*names, "file"])

    return rename


def _typed(name: str, kind: T.DataType) -> "F.Column":
    """A text column as `kind`; the job fails on text that stands for no such value."""
    value = null_if_missing_token(F.col(name))
    if isinstance(kind, T.StringType):
        return value.alias(name)
    whole = isinstance(kind, T.IntegerType)
    sound = value.rlike(r"^[+-]?\d+(\.0*)?$" if whole else r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^[+-]?Infinity$")
    number = value.cast("double").cast(kind) if whole else value.cast(kind)
    problem = F.concat(F.lit(f"{name} is no number: "), F.substring(value, 1, 100), F.lit(" in "), "file")
    return F.when(value.isNull(), F.lit(None)).when(sound, number).otherwise(
        F.raise_error(problem).cast(kind)).alias(name)
