"""Cleaning of raw listing rows: label normalisation and group-wise imputation.

Group statistics are computed with one aggregation per grouping column and
joined back to the rows on the group key. Nothing is computed with a window
over a group: with only a few product categories and store types, a window
would put each whole category into a single task, while an aggregate combines
partial results on every partition first. The statistics tables have one row
per group and are broadcast by hint: what Spark measures is the far larger
partial results, and a shuffled join would sort a whole category in one task.

Plain equality joins leave rows with a NULL group key without statistics,
which is the intended behaviour: such rows are not imputed from other groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeshelf.functions.labels import FAT_LABEL_MAP, map_values
from storeshelf.operators.quantiles import exact_quantiles

MISSING_SIZE_LABEL = "N/A"


def normalize_labels(df: DataFrame, col: str, mapping: dict[str, str] = FAT_LABEL_MAP) -> DataFrame:
    """Replace exact spellings in `col` by their canonical label; others pass through."""
    return df.withColumn(col, map_values(F.col(col), mapping))


def group_mode(df: DataFrame, col: str, by: str) -> DataFrame:
    """Most frequent non-NULL `col` per non-NULL `by`, counted over rows; ties to the smallest.

    Counting runs as a distributed aggregation over (group, value) pairs; the
    pick per group then runs over those counts.
    """
    counts = (df.where(F.col(by).isNotNull() & F.col(col).isNotNull())
              .groupBy(by, col).agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col(col).alias("value")))
    return counts.groupBy(by).agg(best["value"].alias(f"mode_{col}"))


def item_type_statistics(raw: DataFrame, *, approximate_median: bool = False,
                         distributed_median: bool = False) -> DataFrame:
    """Per item_type: row count, median weight and mean positive visibility.

    The exact median is taken from counted (category, weight) pairs, so a task
    that settles a category reads each of its distinct weights once. With
    `approximate_median` it is a quantile sketch's, with `distributed_median` the
    range-partitioned exact selection's, for columns with unbounded distinct values.
    """
    base = raw.where(F.col("item_type").isNotNull())
    others = [F.count(F.lit(1)).alias("rows"),
              F.avg(F.when(F.col("item_visibility") > 0, F.col("item_visibility")))
              .alias("mean_positive_visibility")]
    if distributed_median:
        medians = exact_quantiles(base, "item_weight", [0.5], by=["item_type"]).select(
            "item_type", F.col("value").alias("median_weight"))
        return (base.groupBy("item_type").agg(*others).join(medians, "item_type", "left")
                .select("item_type", "rows", "median_weight", "mean_positive_visibility"))
    if approximate_median:
        return base.groupBy("item_type").agg(
            others[0], F.percentile_approx("item_weight", 0.5, 10000).alias("median_weight"), others[1])
    positive = F.when(F.col("item_visibility") > 0, F.col("item_visibility"))
    counted = base.groupBy("item_type", "item_weight").agg(
        F.count(F.lit(1)).alias("n"), F.sum(positive).alias("visibility"), F.count(positive).alias("visible"))
    return counted.groupBy("item_type").agg(
        F.sum("n").alias("rows"), F.percentile("item_weight", 0.5, F.col("n")).alias("median_weight"),
        F.try_divide(F.sum("visibility"), F.sum("visible")).alias("mean_positive_visibility"))


def outlet_type_statistics(raw: DataFrame) -> DataFrame:
    """Per outlet_type: row count and modal outlet size ('N/A' when no size is known)."""
    rows = (raw.where(F.col("outlet_type").isNotNull())
            .groupBy("outlet_type").agg(F.count(F.lit(1)).alias("rows")))
    mode = group_mode(raw, "outlet_size", "outlet_type")
    return (rows.join(mode, "outlet_type", "left")
            .select("outlet_type", "rows",
                    F.coalesce(F.col("mode_outlet_size"), F.lit(MISSING_SIZE_LABEL))
                    .alias("modal_size")))


def imputation_statistics(raw: DataFrame) -> DataFrame:
    """The group statistics behind cleaning, as one table.

    kind 'item_type' rows carry median_weight and mean_positive_visibility;
    kind 'outlet_type' rows carry modal_size.
    """
    items = item_type_statistics(raw).select(
        F.lit("item_type").alias("kind"), F.col("item_type").alias("group_value"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("median_weight").cast("double").alias("median_weight"),
        F.col("mean_positive_visibility").cast("double").alias("mean_positive_visibility"),
        F.lit(None).cast("string").alias("modal_size"))
    outlets = outlet_type_statistics(raw).select(
        F.lit("outlet_type").alias("kind"), F.col("outlet_type").alias("group_value"),
        F.col("rows").cast("bigint").alias("rows"),
        F.lit(None).cast("double").alias("median_weight"),
        F.lit(None).cast("double").alias("mean_positive_visibility"),
        F.col("modal_size"))
    return items.unionByName(outlets)


def _visibility_fill(vis: Column, item_type: Column, pos_mean: Column) -> Column:
    # A zero (the "not recorded" sentinel) takes the group's mean positive value.
    # With no group (NULL item_type) there is no statistic, and every value
    # that is not above 0 becomes NULL.
    return (F.when(item_type.isNull() & ~(vis > 0), F.lit(None).cast("double"))
            .when(vis == 0, pos_mean)
            .otherwise(vis))


def clean_listings(raw: DataFrame, *, approximate_median: bool = False,
                   distributed_median: bool = False) -> DataFrame:
    """Raw listing rows (R) -> clean listing rows (C).

    Keeps every row and column. Changes four columns:
      - item_fat_content: 'LF' and 'low fat' -> 'Low Fat', 'reg' -> 'Regular';
      - item_weight: NULL -> exact median weight of the row's item_type;
      - outlet_size: NULL -> modal size of the row's outlet_type, else 'N/A';
      - item_visibility: 0 -> mean positive visibility of the row's item_type.
    Statistics count repeated rows, as they are in the raw table.
    """
    items = item_type_statistics(raw, approximate_median=approximate_median,
                                 distributed_median=distributed_median).select(
        F.col("item_type").alias("__it"), F.col("median_weight").alias("__median_weight"),
        F.col("mean_positive_visibility").alias("__pos_mean"))
    outlets = group_mode(raw, "outlet_size", "outlet_type").select(
        F.col("outlet_type").alias("__ot"), F.col("mode_outlet_size").alias("__modal_size"))

    joined = (raw.join(F.broadcast(items), raw["item_type"] == items["__it"], "left")
              .join(F.broadcast(outlets), raw["outlet_type"] == outlets["__ot"], "left"))
    out = []
    for c in raw.columns:
        col = F.col(c)
        if c == "item_fat_content":
            col = map_values(col, FAT_LABEL_MAP)
        elif c == "item_weight":
            col = F.coalesce(col, F.col("__median_weight").cast("double"))
        elif c == "outlet_size":
            col = F.coalesce(col, F.col("__modal_size"), F.lit(MISSING_SIZE_LABEL))
        elif c == "item_visibility":
            col = _visibility_fill(col, F.col("item_type"), F.col("__pos_mean"))
        out.append(col.alias(c))
    return joined.select(*out)
