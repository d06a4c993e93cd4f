"""Near-duplicates by SimHash, found by meet-in-the-middle ball hashing.

Two fingerprints within `max_bits` bits have a common point half way. So every fingerprint emits all
variants within half the radius, and fingerprints that share a variant are compared. Over 64 bits
and a radius of 4 that would be 2,081 variants each. One of the two 32-bit halves holds at most half
of the differing bits, so the ball is laid around each half instead: 66 variants find every link too,
and the compared pairs are checked on all 64 bits.

Variants shared by more than `CROWDED` fingerprints (large families of near copies) are not compared
pair by pair. Their fingerprints emit the full 64-bit ball; whoever shares one of those variants is
within the radius for certain, so each is linked to the smallest one. No link is lost either way.

Null and empty texts have fingerprint 0 and link like any other. Rows with a repeated doc_id are
fingerprinted one by one; where a group keeps one document, rows of one doc_id with different texts are
different documents. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeshelf.llm.components import connected_components
from storeshelf.llm.text import map_batches, stored

CROWDED = 1000
# Row b holds the bits of byte b, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
LANES = 256 * np.arange(8)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of the word shingles (repeats count), as a signed integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42)
                       for s, e in zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())], dtype="<u8")
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + LANES).ravel(), minlength=2048)
    ones = (counts.reshape(8, 256) @ BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    def make():
        return lambda batch: {"doc_id": batch["doc_id"], "text_key": batch["text_key"],
                              "fp": [fingerprint(t, shingle) for t in batch["text"]]}
    return map_batches(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")), make,
                       "doc_id bigint, text_key bigint, fp bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, text_key, fp, group and component_id (smallest doc_id reachable by links), one row per input row.

    text_key is the text's hash; group is the smallest fingerprint of those linked.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    groups = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    named = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
    smallest = (named.where("component is not null").groupBy("component")
                .agg(F.min("first_id").alias("component_id")))
    # Only fingerprints of several documents or with links need a name; others stand alone.
    named = (named.where("n > 1 or component is not null").join(smallest, "component", "left")
             .select("fp", F.coalesce("component", "fp").alias("group"),
                     F.coalesce("component_id", "first_id").alias("component_id")))
    return prints.join(named, "fp", "left").select(
        "doc_id", "text_key", "fp", F.coalesce("group", "fp").alias("group"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def fingerprint_links(distinct: DataFrame, max_bits: int = 4, crowded: int = CROWDED) -> DataFrame:
    """Links `a`, `b` that connect whatever is connected by pairs within max_bits bits.

    Both joins on variants are sort-merge joins by hint: Spark takes exploded rows to be as few as the
    fingerprints they come from, and would gather all of them on the driver for a broadcast.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: half the radius is a whole number of bits")
    low, high = F.col("fp").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fp", 32)
    radius = (max_bits // 2 + 1) // 2
    variants = _spread(distinct.select("fp")).select("fp", F.explode(F.concat(
        _ball(low, 32, radius), F.transform(_ball(high, 32, radius), lambda v: v + F.lit(1 << 32)))).alias("variant"))
    counts = variants.groupBy("variant").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(variants.hint("merge").join(counts, "variant"), "variants")
    few = shared.where(F.col("n") <= crowded).groupBy("variant").agg(F.collect_list("fp").alias("fps"))
    checked = map_batches(few.select("fps"), lambda: lambda batch: _verify(batch["fps"], max_bits), "a bigint, b bigint")
    balls = (_spread(shared.where(F.col("n") > crowded).select("fp").distinct())
             .select("fp", F.explode(_ball(F.col("fp"), 64, max_bits // 2)).alias("variant")))
    certain = (balls.hint("merge").join(balls.groupBy("variant").agg(F.min("fp").alias("b"), F.count("*").alias("n"))
                          .where("n > 1"), "variant").select(F.col("fp").alias("a"), "b"))
    return checked.union(certain).where("a <> b").distinct()


def _spread(fps: DataFrame) -> DataFrame:
    """Deals fingerprints to all shuffle partitions: merged by their own small size, few tasks would make all variants.

    The key is a hash, as Spark leaves out a repartition by the column that rows were grouped by.
    """
    return fps.repartition(int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("fp"))


def _ball(value: Column, width: int, radius: int) -> Column:
    """Array of all values that differ from this one in at most `radius` of the lowest `width` bits."""
    ball = F.array(value)
    for _ in range(radius):
        ball = F.array_distinct(F.flatten(F.transform(ball, lambda v: F.concat(F.array(v), F.transform(
            F.sequence(F.lit(0), F.lit(width - 1)), lambda i: v.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), i)))))))
    return ball


def _verify(groups: list[list[int]], max_bits: int) -> dict:
    """Links of each group: every member is tied to the smallest one it is connected with."""
    a, b = [], []
    for group in groups:
        fps = np.array(group, dtype=np.int64)
        near = np.bitwise_count(fps[:, None].view(np.uint64) ^ fps[None, :].view(np.uint64)) <= max_bits
        names = np.arange(len(fps))
        while True:
            lower = np.where(near, names, len(fps)).min(axis=1)
            if (lower == names).all():
                break
            names = lower
        moved = names != np.arange(len(fps))
        a += fps[moved].tolist()
        b += fps[names[moved]].tolist()
    return {"a": a, "b": b}


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """docs without near-duplicates: of each group one row of its smallest doc_id stays.

    Rows without a doc_id stay as well, as nothing could be said about them by name.
    """
    row, groups = F.struct("doc_id", "text_key"), groups.where("doc_id is not null")
    first = groups.groupBy("group").agg(F.min(row).alias("first"), F.count("*").alias("n")).where("n > 1")
    members = groups.join(first, "group").withColumn("is_first", row == F.col("first"))
    members = members.groupBy("doc_id", "text_key", "is_first").agg(F.count("*").alias("rows"))
    gone = members.where(~F.col("is_first")).select("doc_id", "text_key")
    again = members.where("is_first AND rows > 1").select("doc_id", "text_key")

    def among(rows: DataFrame) -> Column:
        return (docs["doc_id"] == rows["doc_id"]) & (F.xxhash64(docs["text"]) == rows["text_key"])

    once = docs.join(listed := gone.union(again), among(listed), "left_anti")
    # A row that repeats: its doc_id and text are the same, so any of them will do.
    repeated = docs.join(again, among(again), "left_semi").withColumn("kept_text", F.xxhash64("text"))
    return once.unionByName(repeated.dropDuplicates(["doc_id", "kept_text"]).select(docs.columns))
