"""Draw documents so that their words and word pairs resemble a target collection.

Every run of up to `max_run` words is hashed to a bucket. A bucket's gain compares its frequency in the
target with that in the documents; a document's weight is the mean gain of its runs. Weights plus noise
of an extreme-value distribution give the scores, and the highest scores are drawn: a sample without
replacement in proportion to the exponential of the weights.

Buckets come from CRC-32 sums. A document is scanned once, word by word with one separator between,
and the running sums before and after every word are stored. The sum of any run follows from two of
them: the earlier one, shifted over the run's length in GF(2) arithmetic, cancels out of the later one.

Null and empty texts have no run and weigh nothing. Repeated rows count, and may be drawn, one by one;
ties go to the smaller doc_id. A row without a doc_id has no score and is never drawn. Without any
documents the result is empty; without a target all buckets are compared with an even one.
"""

from __future__ import annotations

import zlib
from array import array

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeshelf.llm.text import map_batches, stored

# ASCII letters are lowered, digits and all bytes of other characters stay, the rest separates words.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
TOGETHER = 256  # documents hashed at once
CRC_STEP = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], dtype=np.uint32)


class Shift:
    """What appending bytes does to a CRC-32 sum, as a linear map over GF(2)."""

    def __init__(self):
        units = np.uint32(1) << np.arange(32, dtype=np.uint32)
        self.doublings = [self.by_byte(CRC_STEP[units & 255] ^ (units >> 8))]

    @staticmethod
    def by_byte(images: np.ndarray) -> np.ndarray:
        """Images of all values of each of the four bytes, from those of the 32 bits."""
        bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
        return np.bitwise_xor.reduce(images.reshape(4, 1, 8) * bits.astype(np.uint32), axis=2)

    @staticmethod
    def apply(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return (table[0][sums & 255] ^ table[1][(sums >> 8) & 255] ^ table[2][(sums >> 16) & 255]
                ^ table[3][sums >> 24])

    def __call__(self, sums: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        """Each sum, carried over its number of bytes by the doublings that make up that number."""
        sums = sums.copy()
        for k in range(int(n_bytes.max(initial=0)).bit_length()):
            if k == len(self.doublings):
                units = np.uint32(1) << np.arange(32, dtype=np.uint32)
                last = self.doublings[-1]
                self.doublings.append(self.by_byte(self.apply(last, self.apply(last, units))))
            on = np.flatnonzero((n_bytes >> k) & 1)
            sums[on] = self.apply(self.doublings[k], sums[on])
        return sums


def running_sums(words: list[bytes], before: array, after: array) -> None:
    """Append the sums of the document up to the start and up to the end of every word."""
    crc = 0
    for word in words:
        crc = zlib.crc32(b" ", crc)
        before.append(crc)
        crc = zlib.crc32(word, crc)
        after.append(crc)


def hash_runs(docs: DataFrame, buckets: int = 10_000, max_run: int = 2) -> DataFrame:
    """doc_id, n_words, n_features and the packed buckets of all runs of words, one row per document."""
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def make():
        shift = Shift()

        def hashed(texts: list) -> tuple[list[int], list[bytes]]:
            """Number of words and packed buckets of each text."""
            before, after, sizes, ends = array("I"), array("I"), array("q"), [0]
            for text in texts:
                words = (text or b"").translate(LETTERS).split()
                running_sums(words, before, after)
                sizes.extend(map(len, words))
                ends.append(len(sizes))
            first, last = np.array(before, dtype=np.uint32), np.array(after, dtype=np.uint32)
            stop = np.cumsum(np.array(sizes, dtype=np.int64) + 1)
            start = stop - np.array(sizes, dtype=np.int64)
            runs = []
            for n in range(min(max_run, len(sizes))):  # runs across two documents are never read
                m = len(sizes) - n
                runs.append(((last[n:] ^ shift(first[:m], stop[n:] - start[:m])) % buckets).astype(kind))
            return ([b - a for a, b in zip(ends, ends[1:])],
                    [b"".join(r[a:b - n].tobytes() for n, r in enumerate(runs) if b - n > a)
                     for a, b in zip(ends, ends[1:])])

        def run(batch: dict) -> dict:
            n_words, runs = [], []
            for at in range(0, len(batch["text"]), TOGETHER):
                n, packed = hashed(batch["text"][at:at + TOGETHER])
                n_words += n
                runs += packed
            return {"doc_id": batch["doc_id"], "n_words": n_words,
                    "n_features": [len(r) // kind.itemsize for r in runs], "runs": runs}
        return run

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text")), make,
                       "doc_id bigint, n_words bigint, n_features bigint, runs binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """Occurrences of every bucket; the driver gets one row per bucket."""
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def make():
        def count(batch: dict) -> dict:
            n = np.bincount(np.frombuffer(b"".join(batch["runs"]), dtype=kind), minlength=buckets)
            return {"bucket": np.flatnonzero(n), "n": n[n > 0]}
        return count

    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in (map_batches(hashed.select("runs"), make, "bucket bigint, n bigint")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        counts[bucket] = n
    return counts


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000,
              max_run: int = 2, seed: int = 7) -> DataFrame:
    """doc_id, n_features, weight, score and rank (null if not drawn), one row per document.

    `percent` of the documents with at least `min_words` words are drawn. `target` has a column text.
    """
    hashed = stored(hash_runs(docs, buckets, max_run), "runs")
    wanted = bucket_counts(hash_runs(target.select(F.lit(0).alias("doc_id"), "text"), buckets, max_run), buckets)
    present = bucket_counts(hashed, buckets)
    gains = np.floor(1000 * np.log((wanted + 1.0) * (present.sum() + buckets)
                                   / ((present + 1.0) * (wanted.sum() + buckets)))).astype(np.int64)
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def make():
        def weigh(batch: dict) -> dict:
            weights = [int(gains[np.frombuffer(r, dtype=kind)].sum()) // max(1, n)
                       for r, n in zip(batch["runs"], batch["n_features"])]
            return {**{k: batch[k] for k in ("doc_id", "n_words", "n_features")}, "weight": weights}
        return weigh

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("bigint") + 0.5) / F.lit(2.0 ** 32))))
    scored = stored(map_batches(hashed, make, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
                    .withColumn("score", F.col("weight") + noise)
                    .withColumn("open", (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()), "scores")
    drawn = scored.where("open").count() * percent // 100
    return (numbered(scored, F.desc("open"), F.desc("score"), F.asc("doc_id"))
            .select("doc_id", "n_features", "weight", "score", F.when(F.col("number") <= drawn, F.col("number")).alias("rank")))


def numbered(rows: DataFrame, *order: "F.Column") -> DataFrame:
    """Number all rows from 1 in this order, in a column `number`: sorted ranges, each after those before it."""
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("part").agg(F.count("*").alias("size"))
    parts = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return (placed.join(parts, "part")
            .withColumn("number", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1)
            .drop("part", "place", "before"))
