"""Names in the session catalog for published relations.

A publish writes all tables of a new version first and commits it with one marker. Only then do the
names move: each table's entry gets the new location, a change of metadata that leaves no moment
without the table. If one entry cannot be moved, those moved before it go back to where they were. A
job killed between two entries leaves every name readable, and the next publish moves all of them.
With a metastore the names last beyond the application; without one they are shared by its sessions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storeshelf.sources import tables


def publish_relations(spark: SparkSession, root: str, database: str,
                      stored: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]],
                      views: dict[str, str]) -> str:
    """Store `stored` as a new version under `root`, then let `database` name these tables and the views.

    `views` holds the query of each view; in it `{database}` stands for the database. Returns the
    version's folder.
    """
    version = tables.publish_version(spark, root, stored)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    before = {name: location(spark, database, name) for name in stored}
    moved = []
    try:
        for name in stored:
            moved.append(name)
            place(spark, database, name, f"{version}/{name}")
        for name, query in views.items():
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {query.format(database=f'`{database}`')}")
    except Exception:
        for name in moved:
            if before[name]:
                place(spark, database, name, before[name])
            else:
                spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")  # the entry only; the files stay
        raise
    return version


def location(spark: SparkSession, database: str, name: str) -> str | None:
    """The folder that a name stands for, or None if there is no such table."""
    if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
        return None
    about = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{name}`")
    return about.where("col_name = 'Location'").first()["data_type"]


def place(spark: SparkSession, database: str, name: str, folder: str) -> None:
    """Let a name stand for the Parquet table in `folder`."""
    table = f"`{database}`.`{name}`"
    at = folder.replace("\\", "\\\\").replace("'", "\\'")
    new = spark.read.parquet(folder).schema
    if spark.catalog.tableExists(table):
        if [(f.name, f.dataType) for f in spark.table(table).schema] == [(f.name, f.dataType) for f in new]:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{at}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{at}'")
