"""Mix sources to target weights along a time-varying curriculum.

Each source has a weight schedule: its weight runs in a straight line from the start to the end of
the training run. The schedule's integral is the source's share of all words taken; a target stops
at `max_repeats` times the source's size, and the excess goes to the others by weight. A document
covers a stretch of its source's cumulative demand. Inverting that demand gives the moment of the
run at which the document is due: its position. Documents are range-sorted by position.

Sources are ranked by code point, null last, and take the schedules in turn. Sizes count words; null
and empty texts have none and are never taken. A source is cut into slices by a hash of doc_id
before running totals are formed, so a source with a third of all rows is no single task's work.
Repeated rows count one by one. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeshelf.llm.text import WORD, stored

# Weight at the start and at the end of the run. Over the run they average 3, 1 and 2.
CURRICULUM = ((4.0, 2.0), (0.5, 1.5), (2.0, 2.0))
SLICE_ROWS = 50_000


def mix_sources(docs: DataFrame, schedules: Sequence[tuple[float, float]] = CURRICULUM,
                share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, copies, taken, positions."""
    sized = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("bigint").alias("size")), "sizes")
    targets = source_targets(sized, schedules, share, max_repeats)
    order = F.xxhash64("doc_id")
    rows = (sized.join(targets, sized["source"].eqNullSafe(targets["name"]))
            .withColumn("slice", F.floor((order / F.lit(2.0 ** 64) + 0.5) * F.col("slices"))))
    totals = rows.groupBy("rank", "slice").agg(F.sum("size").alias("slice_size"))
    totals = totals.select("rank", "slice", (F.sum("slice_size").over(
        Window.partitionBy("rank").orderBy("slice")) - F.col("slice_size")).alias("before"))
    within = Window.partitionBy("rank", "slice").orderBy(order, "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.join(totals, ["rank", "slice"]).withColumn(
        "middle", F.col("before") + F.sum("size").over(within) - F.col("size") / 2.0)
    passes = F.floor(F.col("target") / F.col("source_size"))
    copies = F.when(F.col("size") == 0, 0).otherwise(
        passes + (F.col("middle") < F.col("target") - passes * F.col("source_size")).cast("int")).cast("int")
    return (rows.withColumn("copies", copies)
            .withColumn("positions", F.transform(
                F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(
                    F.array().cast("array<int>")),
                lambda k: _due((k * F.col("source_size") + F.col("middle")) / F.col("target"), F.col("slope"))))
            .select("doc_id", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"), "positions"))


def _due(part: "F.Column", slope: "F.Column") -> "F.Column":
    """The moment t (0 to 1) by which a source has met this part of its demand.

    A weight proportional to 1 + slope * (2t - 1) has the integral t + slope * (t*t - t).
    """
    part, flat = F.least(part, F.lit(1.0)), 1 - slope
    return 2 * part / (flat + F.sqrt(flat * flat + 4 * slope * part))


def source_targets(sized: DataFrame, schedules: Sequence[tuple[float, float]], share: float,
                   max_repeats: float) -> DataFrame:
    """One row per source: name, rank, source_size, target, slope, slices.

    A common level decides: a source gets weight * level, or its limit if that is less. The
    windows run over one row per source.
    """
    weights = F.array(*[F.lit((a + b) / 2) for a, b in schedules])
    slopes = F.array(*[F.lit((b - a) / (a + b)) for a, b in schedules])
    turn = (F.col("rank") - 1) % len(schedules) + 1
    limit = F.col("source_size") * F.lit(float(max_repeats))
    sources = (sized.groupBy(F.col("source").alias("name"))
               .agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / SLICE_ROWS).alias("slices"))
               .withColumn("rank", F.row_number().over(Window.orderBy(F.col("name").asc_nulls_last())))
               .withColumn("weight", F.element_at(weights, turn.cast("int")))
               .withColumn("slope", F.element_at(slopes, turn.cast("int")))
               .withColumn("full_at", limit / F.col("weight")))
    by_limit = Window.orderBy("full_at", "rank")
    everything = Window.partitionBy(F.lit(1))
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(rest))
    sources = sources.withColumn("level", level)
    # The first source, by limit, that its own level does not fill up sets the level for all.
    sources = sources.withColumn("level", F.min(F.when(
        F.col("level") <= F.col("full_at"), F.struct("full_at", "rank", "level"))).over(everything)["level"])
    target = F.least(limit, F.coalesce(F.col("weight") * F.col("level"), limit))
    return sources.select("name", "rank", "source_size", target.alias("target"), "slope", "slices")


def training_order(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents taken, once per copy, sorted by position.

    Rows that share a doc_id all take the earliest of their positions, so that reruns agree.
    """
    due = (mixed.where("copies > 0").groupBy("doc_id").agg(F.min("positions").alias("positions"))
           .select("doc_id", F.explode("positions").alias("due")))
    return (docs.join(due, docs["doc_id"] == due["doc_id"]).orderBy(due["due"], docs["doc_id"])
            .select([docs[c] for c in docs.columns]))
