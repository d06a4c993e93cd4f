"""Structured Streaming over the listing change feed.

Three streaming jobs read the feed (Parquet files landing in a folder):

  ingest    keeps each event_id once (earliest arrival) with keyed state in
            the streaming state store, sets malformed changes aside with a
            reason, and appends the rest to a change table. Each micro-batch
            is written to its own batch folder with overwrite, so a batch
            replayed after a failure replaces its own output.
  windows   per store and UTC day of event time, counts upserts, deletes and
            distinct products changed, and the mean new price, accepting
            changes up to 24 hours late. Append mode emits each window once,
            when the watermark has passed it.
  state     merges valid changes into a price-and-shelf state table keyed by
            (product, store), resolved by event time whatever the arrival
            order. A batch writes its own changes only; the base they apply
            to is replaced from time to time.

All three keep their progress in a checkpoint folder and resume from it.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeshelf import schema
from storeshelf.operators import changes
from storeshelf.sources import fs, tables

CHANGE_TABLE_SCHEMA = ("event_id bigint, event_time timestamp, arrival_time timestamp, op string, "
                       "item_identifier string, outlet_identifier string, item_mrp double, "
                       "item_visibility double, is_late boolean")
QUARANTINE_SCHEMA = ("event_id bigint, event_time timestamp, arrival_time timestamp, op string, "
                     "item_identifier string, outlet_identifier string, item_mrp double, "
                     "item_visibility double, reason string")


def read_feed(spark: SparkSession, source: str, files_per_batch: int | None = None,
              glob: str | None = None) -> DataFrame:
    """The change feed folder (sub-folders included) as a stream, with the declared schema.

    Files are taken in the order they landed; `files_per_batch` bounds a micro-batch.
    """
    reader = spark.readStream.schema(schema.LISTING_CHANGES).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


DEDUPED_SCHEMA = ("event_id bigint, event_time timestamp, arrival_time timestamp, op string, "
                  "item_identifier string, outlet_identifier string, item_mrp double, item_visibility double")


def deduplicated_feed(feed: DataFrame) -> DataFrame:
    """Per event_id, the earliest-arriving copy, as keyed streaming state (update mode).

    Each id is looked up in the state store of its own partition, so the cost
    of a micro-batch grows with the batch, not with the history of the feed.
    The state also records the first and the latest micro-batch time at which
    the id was seen; an id is new in a micro-batch exactly when the two are
    equal, which is how `ingest_batch` drops copies redelivered later. Batch
    times are recorded in the checkpoint, so a replayed batch sees the same ones.
    """
    return (feed.withColumn("seen_at", F.current_timestamp()).groupBy("event_id")
            .agg(F.min(F.struct("arrival_time", *changes.PAYLOAD)).alias("c"),
                 F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")))


def _new_in_batch(batch: DataFrame) -> DataFrame:
    return (batch.where(F.col("first_seen") == F.col("last_seen"))
            .select("event_id", "c.event_time", "c.arrival_time",
                    *[f"c.{c}" for c in changes.PAYLOAD[1:]]))


def ingest_batch(batch: DataFrame, batch_id: int, table_root: str) -> None:
    """Write one micro-batch of deduplicated changes: valid ones and quarantined ones.

    Each batch goes to its own folder. A batch replayed after a failure replaces
    what it left unfinished; finished folders keep their files, which a stream
    over the change table may have read.
    """
    batch = (_new_in_batch(batch) if "first_seen" in batch.columns else batch).persist()
    try:
        classified = changes.classify_changes(batch)
        valid = classified.where(F.col("reason").isNull()).drop("reason")
        bad = classified.where(F.col("reason").isNotNull()).drop("is_late")
        for rows, name in ((bad, "quarantine"), (valid, "changes")):
            folder = f"{table_root}/{name}/batch_id={batch_id}"
            if not fs.exists(batch.sparkSession, f"{folder}/_SUCCESS"):
                rows.write.mode("overwrite").parquet(folder)
    finally:
        batch.unpersist()


def start_ingest(spark: SparkSession, source: str, table_root: str, checkpoint: str, *,
                 files_per_batch: int | None = None, glob: str | None = None,
                 available_now: bool = True):
    """Start the ingest stream; returns the StreamingQuery."""
    stream = deduplicated_feed(read_feed(spark, source, files_per_batch, glob))
    writer = (stream.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, table_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_change_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The appended valid changes (one row per event_id)."""
    if not fs.exists(spark, f"{table_root}/changes"):
        return spark.createDataFrame([], CHANGE_TABLE_SCHEMA)
    return spark.read.parquet(f"{table_root}/changes").select(
        *[c.split(" ")[0] for c in CHANGE_TABLE_SCHEMA.split(", ")])


def read_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    """The changes set aside, with their reason."""
    if not fs.exists(spark, f"{table_root}/quarantine"):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.parquet(f"{table_root}/quarantine").select(
        *[c.split(" ")[0] for c in QUARANTINE_SCHEMA.split(", ")])


# ---- per-store daily windows ----------------------------------------------------------------

WINDOW_COLUMNS = ["outlet_identifier", "window_start", "upserts", "deletes", "items_changed",
                  "avg_new_mrp"]


def window_counts(on_time: DataFrame) -> DataFrame:
    """Two-level windowed aggregation: per (store, day, product), then per (store, day).

    Counting distinct products through a first grouping by product keeps the
    state per window small and exact, where a set of products per window
    would grow with the central store's catalogue.
    """
    per_item = (on_time.withWatermark("event_time", "24 hours")
                .groupBy("outlet_identifier", F.window("event_time", "1 day"), "item_identifier")
                .agg(F.count_if(F.col("op") == "upsert").alias("u"),
                     F.count_if(F.col("op") == "delete").alias("d"),
                     F.sum(F.when(F.col("op") == "upsert", F.col("item_mrp"))).alias("s"),
                     F.count(F.when(F.col("op") == "upsert", F.col("item_mrp"))).alias("c")))
    per_store = (per_item.groupBy("outlet_identifier", F.window(F.window_time("window"), "1 day"))
                 .agg(F.sum("u").alias("upserts"), F.sum("d").alias("deletes"),
                      F.count(F.lit(1)).alias("items_changed"), F.sum("s").alias("s"),
                      F.sum("c").alias("c")))
    return per_store.select("outlet_identifier", F.col("window.start").alias("window_start"),
                            F.col("upserts").cast("bigint"), F.col("deletes").cast("bigint"),
                            F.col("items_changed").cast("bigint"),
                            F.try_divide(F.col("s"), F.col("c")).alias("avg_new_mrp"))


def batch_window_counts(on_time: DataFrame) -> DataFrame:
    """The same figures computed over a static table (used to close the last windows)."""
    day = F.window("event_time", "1 day")["start"].alias("window_start")
    return (on_time.groupBy("outlet_identifier", day)
            .agg(F.count_if(F.col("op") == "upsert").cast("bigint").alias("upserts"),
                 F.count_if(F.col("op") == "delete").cast("bigint").alias("deletes"),
                 F.count_distinct("item_identifier").cast("bigint").alias("items_changed"),
                 F.avg(F.when(F.col("op") == "upsert", F.col("item_mrp"))).alias("avg_new_mrp")))


def start_windows(spark: SparkSession, table_root: str, out_path: str, checkpoint: str,
                  available_now: bool = True):
    """Stream the change table into daily per-store windows (append mode, file sink)."""
    stream = (spark.readStream.schema(CHANGE_TABLE_SCHEMA + ", batch_id int")
              .parquet(f"{table_root}/changes").where(~F.col("is_late")))
    writer = (window_counts(stream).writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def close_open_windows(spark: SparkSession, table_root: str, out_path: str) -> None:
    """At the end of a bounded feed, append the windows the watermark has not yet closed.

    A window still open when the feed ends would otherwise never be emitted.
    Its figures are computed from the change table; windows already emitted
    are excluded, so every window is written exactly once.
    """
    on_time = read_change_table(spark, table_root).where(~F.col("is_late"))
    emitted = (spark.read.parquet(out_path).select("outlet_identifier", "window_start")
               if fs.exists(spark, f"{out_path}/_spark_metadata") else None)
    rest = batch_window_counts(on_time)
    if emitted is not None:
        rest = rest.join(emitted, ["outlet_identifier", "window_start"], "left_anti")
    rest.select(*WINDOW_COLUMNS).write.mode("overwrite").parquet(f"{out_path}_closed")


def read_windows(spark: SparkSession, out_path: str) -> DataFrame:
    parts = []
    if fs.exists(spark, f"{out_path}/_spark_metadata"):
        parts.append(spark.read.parquet(out_path).select(*WINDOW_COLUMNS))
    if fs.exists(spark, f"{out_path}_closed"):
        parts.append(spark.read.parquet(f"{out_path}_closed").select(*WINDOW_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- keyed state merge -----------------------------------------------------------------------
#
# The state is a base that never changes and one table of changes per micro-batch, each complete once
# its marker is written. Reading applies the changes by event time, so the order of batches does not
# matter. Compaction writes a new base and the names of the batches in it as one version. A stop at
# any point leaves a complete earlier state, and the replayed batch finishes what was begun.

def init_state(fact: DataFrame, state_path: str) -> None:
    """Store the listing fact as the starting state."""
    base = changes.starting_state(fact).withColumn("deleted", F.lit(False))
    none = fact.sparkSession.createDataFrame([], "batch string")
    tables.publish_version(fact.sparkSession, state_path, {"base": base, "merged": none})


def merge_state_batch(batch: DataFrame, name: str, state_path: str, compact_after: int = 50) -> None:
    """Add one micro-batch of raw feed rows to the stored state, unless it is there already.

    Only the governing change of each changed pair is written, sorted by pair. When `compact_after`
    batches have gathered, they are merged into a new base.
    """
    spark, target = batch.sparkSession, f"{state_path}/changes/{name}"
    if tables.current_version(spark, target) is None:
        latest = changes.governing_changes(changes.valid_changes(batch))
        tables.full_refresh(latest.sortWithinPartitions("item_id", "outlet_id"), target)
    if len(_waiting(spark, state_path)) >= compact_after:
        compact_state(spark, state_path)


def _waiting(spark: SparkSession, state_path: str) -> list[str]:
    """Complete batches that the base does not hold yet."""
    merged = spark.read.parquet(f"{tables.current_version(spark, state_path)}/merged")
    done = {r.batch for r in merged.collect()}
    return [b for b in fs.list_dirs(spark, f"{state_path}/changes")
            if b not in done and tables.current_version(spark, f"{state_path}/changes/{b}")]


def stored_state(spark: SparkSession, state_path: str, changed_only: bool = False) -> DataFrame:
    """The state with deleted pairs as rows, or only the pairs that any change has touched."""
    base = spark.read.parquet(f"{tables.current_version(spark, state_path)}/base")
    if changed_only:  # a change outdates whatever a pair without one says
        base = base.where(F.col("last_event_id").isNotNull())
    waiting = _waiting(spark, state_path)
    if not waiting:
        return base
    files = [f"{tables.current_version(spark, f'{state_path}/changes/{b}')}/rows" for b in waiting]
    return changes.apply_changes(base, changes.latest_per_pair(spark.read.parquet(*files)), keep_tombstones=True)


def compact_state(spark: SparkSession, state_path: str) -> None:
    """Merge the waiting batches into a new base. Deleted pairs stay, so that late changes can't revive them."""
    waiting = _waiting(spark, state_path)
    merged = spark.read.parquet(f"{tables.current_version(spark, state_path)}/merged").union(
        spark.createDataFrame([(b,) for b in waiting], "batch string"))
    tables.publish_version(spark, state_path, {"base": stored_state(spark, state_path), "merged": merged})


def start_state(spark: SparkSession, source: str, state_path: str, checkpoint: str, *,
                files_per_batch: int | None = None, glob: str | None = None,
                available_now: bool = True, compact_after: int = 50):
    """Start the state-merge stream; `init_state` must have stored the starting state.

    Batches are named after the checkpoint too, as a new checkpoint numbers its batches from 0 again.
    """
    stream = f"{zlib.crc32(checkpoint.encode()):08x}"
    writer = (read_feed(spark, source, files_per_batch, glob).writeStream
              .foreachBatch(lambda df, bid: merge_state_batch(df, f"{stream}-{bid:010d}", state_path, compact_after))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Current listing state: live pairs only."""
    return stored_state(spark, state_path).where(~F.col("deleted")).drop("deleted")
