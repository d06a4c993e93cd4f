"""Exact quantiles without gathering a column (or a group) into one task.

Spark's exact `percentile` merges a value->count map per group in a single
task, so its memory grows with the number of distinct values; for a
continuous column over a large table that is every row. Here the column is
first reduced to distinct (value, count) pairs, so a value repeated a billion
times is one row. The pairs are range-partitioned, so every partition holds a
contiguous slice of the sorted values. That layout is written to the shared
checkpoint folder once, so everything below sees the same slices. A running count
inside each slice plus the slices' totals (one row per slice and group) place every
value at its global rank. The rows at the
wanted ranks are then picked out with a join against a small table of target
ranks (a few rows per group, broadcast).

Quantiles interpolate linearly between neighbouring sorted values at position
p x (n - 1), the usual definition for exact quartiles and medians.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storeshelf.session import checkpoint_dir


def exact_quantiles(df: DataFrame, col: str, probs: list[float], by: list[str] | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Exact interpolated quantiles of `col` (per group of `by`).

    Returns one row per group and probability: by..., p, value (double), n
    (the non-NULL count of the group). Groups without non-NULL values are absent.
    """
    spark = df.sparkSession
    g = list(by or [])
    parts = partitions or spark.sparkContext.defaultParallelism
    v = F.col(col).cast("double")
    counts = (df.where(v.isNotNull()).groupBy(*[F.col(c) for c in g], v.alias("v"))
              .agg(F.count(F.lit(1)).alias("n")))
    checkpoint_dir(spark)
    ranged = counts.repartitionByRange(parts, *g, "v").withColumn("pid", F.spark_partition_id()).checkpoint()
    ranked = ranged.withColumn("cum", F.sum("n").over(Window.partitionBy("pid", *g).orderBy("v")))

    # Offsets of each partition's block within its group: one row per (partition, group).
    blocks = ranged.groupBy("pid", *g).agg(F.sum("n").alias("tot"))
    w = Window.partitionBy(*g).orderBy("pid") if g else Window.orderBy("pid")
    blocks = (blocks.withColumn("start", F.sum("tot").over(w) - F.col("tot"))
              .withColumn("total", F.sum("tot").over(w.rowsBetween(Window.unboundedPreceding,
                                                                    Window.unboundedFollowing))))
    totals = blocks.groupBy(*g).agg(F.max("total").alias("total"))

    # Target ranks: for position p*(n-1), the values at ranks floor+1 and floor+2 (1-based).
    ps = spark.createDataFrame([(float(p),) for p in probs], "p double")
    targets = (totals.crossJoin(F.broadcast(ps))
               .withColumn("pos", F.col("p") * (F.col("total") - 1))
               .withColumn("k0", F.floor("pos").cast("long") + 1)
               .withColumn("k1", F.least(F.col("k0") + 1, F.col("total")))
               .withColumn("frac", F.col("pos") - F.floor("pos")))
    wanted = targets.select(*g, "p", F.explode(F.array(
        F.struct(F.lit(0).alias("which"), F.col("k0").alias("k")),
        F.struct(F.lit(1).alias("which"), F.col("k1").alias("k")))).alias("t"), "frac", "total")
    wanted = wanted.select(*[F.col(c).alias(f"t_{c}") for c in g], "p", "t.which", "t.k", "frac", "total")

    offsets = blocks.select(F.col("pid").alias("b_pid"), *[F.col(c).alias(f"b_{c}") for c in g], "start")
    on = F.col("pid") == F.col("b_pid")
    for c in g:
        on = on & F.col(c).eqNullSafe(F.col(f"b_{c}"))
    placed = (ranked.join(F.broadcast(offsets), on)
              .withColumn("hi", F.col("start") + F.col("cum")).withColumn("lo", F.col("hi") - F.col("n")))
    cond = (F.col("lo") < F.col("k")) & (F.col("k") <= F.col("hi"))
    for c in g:
        cond = cond & F.col(c).eqNullSafe(F.col(f"t_{c}"))
    hits = placed.join(F.broadcast(wanted), cond).select(
        *[F.col(f"t_{c}").alias(c) for c in g], "p", "which", "v", "frac", "total")
    return (hits.groupBy(*g, "p")
            .agg(F.max(F.when(F.col("which") == 0, F.col("v"))).alias("v0"),
                 F.max(F.when(F.col("which") == 1, F.col("v"))).alias("v1"),
                 F.max("frac").alias("frac"), F.max("total").alias("n"))
            .select(*g, "p", (F.col("v0") + F.col("frac") * (F.col("v1") - F.col("v0"))).alias("value"),
                    F.col("n").cast("bigint")))
