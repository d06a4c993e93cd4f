"""Estimates for tables too large for exact distinct counts or quantiles.

Distinct counts use Spark's HyperLogLog++ aggregate (mergeable, fixed memory
per group); the relative standard deviation is set to 1%, so a 5% tolerance
is five standard deviations. Heavy products come from a single grouped count
whose map-side partial aggregation bounds what is shuffled by the number of
distinct products per partition; the threshold is then applied to exact
counts, which is within any stated error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeshelf.operators import reports

RSD = 0.01


def approx_executive_kpis(fact: DataFrame, products: DataFrame, rsd: float = RSD) -> DataFrame:
    """executive_kpis with sketched distinct counts; potential and shares stay exact."""
    exact = reports.executive_kpis(fact, products).select("total_potential", "pct_premium", "pct_budget")
    j = fact.join(products.select("product_key", "item_category"), "product_key")
    est = j.agg(F.approx_count_distinct("item_id", rsd).cast("bigint").alias("total_skus"),
                F.approx_count_distinct("outlet_id", rsd).cast("bigint").alias("total_outlets"),
                F.approx_count_distinct("item_category", rsd).cast("bigint").alias("total_categories"))
    return est.crossJoin(exact).select("total_skus", "total_outlets", "total_potential",
                                       "pct_premium", "pct_budget", "total_categories")


def catalog_breadth(raw: DataFrame, rsd: float = RSD) -> DataFrame:
    """Per store: exact row count and estimated distinct products.

    The sketch is merged across partitions, so the central store's tenth of
    all rows is summarised where it lies instead of being gathered.
    """
    return (raw.where(F.col("outlet_identifier").isNotNull())
            .groupBy("outlet_identifier")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.approx_count_distinct("item_identifier", rsd).cast("bigint").alias("est_items")))


def heavy_hitters(df: DataFrame, col: str, share: float = 0.005) -> DataFrame:
    """Values of `col` holding at least `share` of all rows, with their row counts."""
    total = df.agg(F.count(F.lit(1)).alias("__n"))
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("est_rows"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("est_rows") >= F.col("__n") * share)
            .select(col, F.col("est_rows").cast("bigint")))
