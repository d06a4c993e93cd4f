"""The star schema: staged rows, product and store dimensions, and the listing fact.

Deduplication ("one row per key, the first in a stated order") is written as
an aggregation that keeps the smallest ordering struct per key rather than a
ranked window. The aggregation combines rows on every partition before the
shuffle, so a product listed in every store, or the central store holding a
tenth of all rows, never lands in a single task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeshelf.functions.labels import outlet_type_rank, price_tier, surrogate_key
from storeshelf.functions.values import decimal_sql

DEFAULT_AS_OF_YEAR = 2025


def staging_columns(as_of_year: int | None = DEFAULT_AS_OF_YEAR) -> list[str]:
    """SQL expressions from clean rows to staged ones, for DataFrames and for the published view.

    Store age counts from `as_of_year`, or from the current year when None.
    """
    return [
        "item_identifier AS item_id",
        "outlet_identifier AS outlet_id",
        "item_type AS item_category",
        "item_fat_content AS fat_content",
        f"{decimal_sql('item_weight', 12, 3)} AS item_weight_kg",
        f"{decimal_sql('item_visibility', 9, 4)} AS item_shelf_fraction",
        f"{decimal_sql('item_mrp', 12, 2)} AS item_mrp",
        "outlet_type",
        "outlet_size",
        "outlet_location_type AS outlet_tier",
        "outlet_establishment_year AS outlet_year_opened",
        f"CAST({as_of_year or 'year(current_date())'} - outlet_establishment_year AS INT) AS outlet_age_years",
    ]


def stage_listings(clean: DataFrame, as_of_year: int | None = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Clean listing rows (C) -> staged rows (S): renamed, decimals fixed, store age added."""
    return clean.selectExpr(*staging_columns(as_of_year))


def first_per_key(df: DataFrame, keys: list[str], order: list[str],
                  payload: list[str] | None = None) -> DataFrame:
    """One row per `keys` value: the row that sorts first by `order` (ascending, NULLs last).

    NULL keys form a group of their own. Columns in `payload` that are not in
    `order` are taken from the same row when the ordering ties only on rows
    that are equal in them; callers put every column that can differ in `order`.
    """
    payload = [c for c in (payload or []) if c not in order and c not in keys]
    fields = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"__n{i}"))
        fields.append(F.col(c).alias(c))
    for c in payload:
        fields.append(F.col(c).alias(c))
    best = F.min(F.struct(*fields)).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in order + payload])


def dim_product(staged: DataFrame) -> DataFrame:
    """One row per item_id with surrogate key, category, fat content, weight, price and tier.

    The row is the product's first staged row by outlet_id, item_category,
    fat_content, item_weight_kg, item_mrp (NULLs last); the tier comes from
    that row's price.
    """
    first = first_per_key(staged, ["item_id"],
                          ["outlet_id", "item_category", "fat_content", "item_weight_kg", "item_mrp"])
    return first.select(
        surrogate_key(F.col("item_id")).alias("product_key"),
        "item_id", "item_category", "fat_content", "item_weight_kg", "item_mrp",
        price_tier(F.col("item_mrp")).alias("price_tier"))


def dim_outlet(staged: DataFrame) -> DataFrame:
    """One row per outlet_id with surrogate key, type, size, tier, opening year, age and rank."""
    first = first_per_key(staged, ["outlet_id"],
                          ["item_id", "outlet_type", "outlet_size", "outlet_tier",
                           "outlet_year_opened", "outlet_age_years"])
    return first.select(
        surrogate_key(F.col("outlet_id")).alias("outlet_key"),
        "outlet_id", "outlet_type", "outlet_size", "outlet_tier",
        "outlet_year_opened", "outlet_age_years",
        outlet_type_rank(F.col("outlet_type")).alias("outlet_type_rank"))


def revenue_potential(price: Column, share: Column) -> Column:
    """Price times shelf fraction, rounded to 4 places (halves away from zero)."""
    return F.round(price * share, 4).cast("decimal(18,4)")


def fact_listings(staged: DataFrame, products: DataFrame, outlets: DataFrame) -> DataFrame:
    """One row per (item_id, outlet_id) pair, both non-NULL, keyed to both dimensions.

    Price, shelf fraction and weight come from the pair's first staged row by
    those three columns; the price tier comes from the product dimension and
    is never recomputed from the pair's own price.
    """
    pairs = first_per_key(
        staged.where(F.col("item_id").isNotNull() & F.col("outlet_id").isNotNull()),
        ["item_id", "outlet_id"], ["item_mrp", "item_shelf_fraction", "item_weight_kg"])
    p = products.select("item_id", "product_key", "price_tier")
    o = outlets.select("outlet_id", "outlet_key", "outlet_type_rank")
    # One row per store; a shuffled join would sort all pairs of the central store in one task.
    return (pairs.join(p, "item_id").join(F.broadcast(o), "outlet_id")
            .select(surrogate_key(F.col("item_id"), F.col("outlet_id")).alias("fact_key"),
                    "product_key", "outlet_key", "item_id", "outlet_id", "price_tier",
                    "outlet_type_rank", "item_mrp", "item_shelf_fraction", "item_weight_kg",
                    revenue_potential(F.col("item_mrp"), F.col("item_shelf_fraction"))
                    .alias("weighted_revenue_potential")))


def star_schema(staged: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(dim_product, dim_outlet, fact_listings) from staged rows."""
    products = dim_product(staged)
    outlets = dim_outlet(staged)
    return products, outlets, fact_listings(staged, products, outlets)


def union_all(*relations: DataFrame) -> DataFrame:
    """Concatenate relations by column name, keeping repeats and NULLs."""
    out = relations[0]
    for r in relations[1:]:
        out = out.unionByName(r)
    return out


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose `col` equals `value` exactly; NULLs drop out."""
    return df.where(F.col(col) == F.lit(value))
