"""Attribute conflicts that the dimensions would otherwise settle silently.

A dimension keeps one row per key. When a key's rows disagree on an
attribute, the dimension picks one by its ordering rule; these reports list
such keys so the disagreement can be fixed at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attribute_conflicts(df: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Keys (non-NULL) with more than one distinct value (NULL counts) in any attribute.

    Distinct values are counted from (key, attribute, value) triples, grouped
    first, so a key with millions of rows is reduced on every partition before
    anything meets in one place.
    """
    attrs = sorted(attributes)
    base = df.where(F.col(key).isNotNull())
    triples = base.select(key, F.explode(F.array(*[
        F.struct(F.lit(a).alias("attr"), F.col(a).cast("string").alias("v"),
                 F.col(a).isNull().alias("is_null")) for a in attrs])).alias("t"))
    distinct = triples.select(key, "t.*").distinct()
    variants = distinct.groupBy(key, "attr").agg(F.count(F.lit(1)).alias("n"))
    per_key = variants.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(F.col("n") > 1, F.col("attr")))).alias("conflicting_columns"),
        F.max("n").alias("n_variants"))
    rows = base.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return (per_key.where(F.col("n_variants") > 1).join(rows, key)
            .select(key, F.col("n_rows").cast("bigint"), "conflicting_columns",
                    F.col("n_variants").cast("bigint")))


def outlet_attribute_conflicts(staged: DataFrame) -> DataFrame:
    return attribute_conflicts(staged, "outlet_id",
                               ["outlet_type", "outlet_size", "outlet_tier", "outlet_year_opened"])


def item_attribute_conflicts(staged: DataFrame) -> DataFrame:
    return attribute_conflicts(staged, "item_id", ["item_category", "fat_content", "item_weight_kg"])
