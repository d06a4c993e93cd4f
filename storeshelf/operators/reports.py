"""Merchandising reports over the star schema, and the reports derived from them.

"Potential" is the sum of weighted_revenue_potential rounded to whole units.
Averages are the exact decimal sum divided by the count of non-NULL values,
then rounded with halves away from zero; decimals become doubles only at the
end. Derived reports consume the rounded base reports, as the dashboard does,
so their totals can differ slightly from summing the fact directly.

All groupings are over a handful of labels, so Spark aggregates partially on
every partition and shuffles only a few rows per group. Joins to a dimension
are equi-joins on the surrogate key; the store dimension has one row per store
and is broadcast by hint, as a shuffled join would sort all rows of the central
store in one task. The product dimension is left to the planner (it grows with
the catalogue).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeshelf.functions.labels import PRICE_TIERS
from storeshelf.functions.values import exact_mean


def _potential(col: str = "weighted_revenue_potential") -> Column:
    return F.round(F.sum(col), 0).cast("double")


def _avg(col: str, places: int) -> Column:
    return F.round(exact_mean(F.col(col)), places).cast("double")


def _share(flag: Column) -> Column:
    num = F.count_if(flag).cast("decimal(20,0)") * 100
    return F.round(F.try_divide(num, F.count(F.lit(1)).cast("decimal(20,0)")), 1).cast("double")


def _tier_order(col: Column) -> Column:
    return F.when(col == "Budget", 0).when(col == "Mid-Range", 1).otherwise(2)


def _with_product(fact: DataFrame, products: DataFrame) -> DataFrame:
    return fact.join(products.select("product_key", "item_category"), "product_key")


def _with_outlet(fact: DataFrame, outlets: DataFrame) -> DataFrame:
    return fact.join(F.broadcast(outlets.select("outlet_key", "outlet_type", "outlet_tier", "outlet_size")),
                     "outlet_key")


def executive_kpis(fact: DataFrame, products: DataFrame) -> DataFrame:
    """One row: distinct items, stores and categories, total potential, premium and budget shares.

    Shares are percentages of fact rows (not of products), NULL when the fact is empty.
    """
    j = _with_product(fact, products)
    return j.agg(
        F.count_distinct("item_id").cast("bigint").alias("total_skus"),
        F.count_distinct("outlet_id").cast("bigint").alias("total_outlets"),
        _potential().alias("total_potential"),
        _share(F.col("price_tier") == "Premium").alias("pct_premium"),
        _share(F.col("price_tier") == "Budget").alias("pct_budget"),
        F.count_distinct("item_category").cast("bigint").alias("total_categories"))


def price_tier_breakdown(fact: DataFrame) -> DataFrame:
    """Per price tier: distinct items, potential and average price; Budget, Mid-Range, then others."""
    return (fact.groupBy("price_tier")
            .agg(F.count_distinct("item_id").cast("bigint").alias("skus"),
                 _potential().alias("revenue_potential"),
                 _avg("item_mrp", 2).alias("avg_mrp"))
            .orderBy(_tier_order(F.col("price_tier")), F.col("price_tier").asc_nulls_last()))


def shelf_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: average shelf share and price, distinct items and potential; by shelf share."""
    return (_with_product(fact, products).groupBy("item_category")
            .agg(_avg("item_shelf_fraction", 4).alias("avg_shelf"),
                 _avg("item_mrp", 2).alias("avg_mrp"),
                 F.count_distinct("item_id").cast("bigint").alias("skus"),
                 _potential().alias("total_potential"))
            .orderBy(F.col("avg_shelf").desc_nulls_last(), F.col("item_category").asc_nulls_last()))


def shelf_vs_price(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Average shelf share per category, exact price and tier: the points of a scatter view.

    Can approach the fact in size, so it is returned whole and never collected.
    """
    return (_with_product(fact, products)
            .groupBy("item_category", "item_mrp", "price_tier")
            .agg(_avg("item_shelf_fraction", 4).alias("avg_shelf"))
            .select("item_category", F.col("item_mrp").cast("double").alias("item_mrp"),
                    "avg_shelf", "price_tier"))


def outlet_profile(fact: DataFrame, outlets: DataFrame) -> DataFrame:
    """Per store profile (type, city tier, size): price, breadth, potential, shelf; by potential."""
    return (_with_outlet(fact, outlets)
            .groupBy("outlet_type", "outlet_tier", "outlet_size")
            .agg(_avg("item_mrp", 2).alias("avg_mrp"),
                 F.count_distinct("item_id").cast("bigint").alias("catalog_breadth"),
                 _potential().alias("total_potential"),
                 _avg("item_shelf_fraction", 4).alias("avg_shelf"))
            .orderBy(F.col("total_potential").desc_nulls_last(),
                     *[F.col(c).asc_nulls_last() for c in ("outlet_type", "outlet_tier", "outlet_size")]))


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Potential per category and price tier, largest first."""
    return (_with_product(fact, products).groupBy("item_category", "price_tier")
            .agg(_potential().alias("total_potential"))
            .orderBy(F.col("total_potential").desc_nulls_last(),
                     F.col("item_category").asc_nulls_last(), F.col("price_tier").asc_nulls_last()))


def tier_by_outlet(fact: DataFrame, outlets: DataFrame) -> DataFrame:
    """Potential per store city tier and price tier, ordered by both (NULLs last)."""
    return (_with_outlet(fact, outlets).groupBy("outlet_tier", "price_tier")
            .agg(_potential().alias("total_potential"))
            .orderBy(F.col("outlet_tier").asc_nulls_last(), F.col("price_tier").asc_nulls_last()))


# ---- reports derived from the base reports -------------------------------------------------

def potential_by_outlet_type(profile: DataFrame) -> DataFrame:
    """Potential per store type from the store-profile rows (already rounded), smallest first."""
    return (profile.where(F.col("outlet_type").isNotNull())
            .groupBy("outlet_type")
            .agg(F.sum(F.coalesce(F.col("total_potential"), F.lit(0.0))).alias("total_potential"))
            .orderBy(F.col("total_potential").asc(), F.col("outlet_type").asc()))


def tier_mix_pivot(tiers: DataFrame) -> DataFrame:
    """City tier x price tier matrix of potential, 0 in empty cells, one column per price tier."""
    return (tiers.where(F.col("outlet_tier").isNotNull())
            .groupBy("outlet_tier").pivot("price_tier", PRICE_TIERS)
            .agg(F.sum("total_potential"))
            .fillna(0.0, subset=PRICE_TIERS)
            .orderBy("outlet_tier"))


def category_totals(by_category: DataFrame) -> DataFrame:
    """Potential per non-NULL category from revenue_by_category rows (NULL counted as 0)."""
    return (by_category.where(F.col("item_category").isNotNull())
            .groupBy("item_category")
            .agg(F.sum(F.coalesce(F.col("total_potential"), F.lit(0.0))).alias("total_potential")))


def top_categories(by_category: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the most potential (ties to the smaller name), shown ascending."""
    top = (category_totals(by_category)
           .orderBy(F.col("total_potential").desc(), F.col("item_category").asc())
           .limit(k))
    return top.orderBy(F.col("total_potential").asc(), F.col("item_category").asc())


def top_category_tier_mix(by_category: DataFrame, top: DataFrame) -> DataFrame:
    """The revenue_by_category rows of the leading categories (top has at most k rows)."""
    return by_category.join(F.broadcast(top.select("item_category")), "item_category", "left_semi")


def category_efficiency(by_category: DataFrame, shelf: DataFrame) -> DataFrame:
    """Per category present in both inputs: potential, distinct items, shelf share, potential per item."""
    s = shelf.where(F.col("item_category").isNotNull()).select("item_category", "skus", "avg_shelf")
    return (category_totals(by_category).join(s, "item_category")
            .select("item_category", "total_potential", "skus", "avg_shelf",
                    F.try_divide(F.col("total_potential"), F.col("skus")).cast("double")
                    .alias("efficiency")))


def _one_row_if_any(agg: DataFrame) -> DataFrame:
    return agg.where(F.col("__n") > 0).drop("__n")


def top_tier_insight(breakdown: DataFrame) -> DataFrame:
    """The tier with the most potential (ties in Budget, Mid-Range, other order) and Budget's share of items."""
    key = F.struct(F.col("revenue_potential").isNull(), -F.col("revenue_potential"),
                   _tier_order(F.col("price_tier")), F.col("price_tier").isNull(), F.col("price_tier"))
    best = F.min_by(F.struct("price_tier", "revenue_potential"), key)
    budget = F.sum(F.when(F.col("price_tier") == "Budget", F.col("skus")))
    agg = breakdown.agg(
        best.alias("__best"), F.count(F.lit(1)).alias("__n"),
        F.coalesce(F.try_divide(budget * 100.0, F.sum("skus")), F.lit(0.0)).alias("budget_pct"))
    return _one_row_if_any(agg.select(F.col("__best.price_tier").alias("price_tier"),
                                      F.col("__best.revenue_potential").alias("revenue_potential"),
                                      "budget_pct", "__n"))


def best_outlet_profile(profile: DataFrame) -> DataFrame:
    """The store profile with the most potential (ties to the smallest labels, NULLs last)."""
    key = F.struct(F.col("total_potential").isNull(), -F.col("total_potential"),
                   *[x for c in ("outlet_type", "outlet_tier", "outlet_size")
                     for x in (F.col(c).isNull(), F.col(c))])
    best = F.min_by(F.struct("outlet_type", "outlet_tier", "total_potential", "catalog_breadth"), key)
    agg = profile.agg(best.alias("b"), F.count(F.lit(1)).alias("__n"))
    return _one_row_if_any(agg.select("b.outlet_type", "b.outlet_tier", "b.total_potential",
                                      "b.catalog_breadth", "__n"))


def shelf_extremes(shelf: DataFrame) -> DataFrame:
    """Categories with the highest and the lowest average shelf share (ties to the smaller name)."""
    s = shelf.where(F.col("avg_shelf").isNotNull())
    cat = F.col("item_category")
    return s.agg(
        F.min_by(cat, F.struct(-F.col("avg_shelf"), cat.isNull(), cat)).alias("top_shelf"),
        F.min_by(cat, F.struct(F.col("avg_shelf"), cat.isNull(), cat)).alias("low_shelf"))


def category_leaders(efficiency: DataFrame) -> DataFrame:
    """Top category by potential, its potential, and top category by potential per item."""
    cat = F.col("item_category")
    top_pot = F.min_by(F.struct(cat, F.col("total_potential")),
                       F.struct(F.col("total_potential").isNull(), -F.col("total_potential"), cat))
    top_eff = F.min_by(cat, F.struct(F.col("efficiency").isNull(), -F.col("efficiency"), cat))
    agg = efficiency.agg(top_pot.alias("p"), top_eff.alias("top_eff"), F.count(F.lit(1)).alias("__n"))
    return _one_row_if_any(agg.select(F.col("p.item_category").alias("top_cat"),
                                      F.col("p.total_potential").alias("top_pot"), "top_eff", "__n"))


BASE_REPORTS = ["executive_kpis", "price_tier_breakdown", "shelf_by_category", "shelf_vs_price",
                "outlet_profile", "revenue_by_category", "tier_by_outlet"]
DERIVED_REPORTS = ["potential_by_outlet_type", "tier_mix_pivot", "top_categories",
                   "top_category_tier_mix", "category_efficiency", "top_tier_insight",
                   "best_outlet_profile", "shelf_extremes", "category_leaders"]


def base_reports(fact: DataFrame, products: DataFrame, outlets: DataFrame) -> dict[str, DataFrame]:
    """The seven reports computed from the marts."""
    return {
        "executive_kpis": executive_kpis(fact, products),
        "price_tier_breakdown": price_tier_breakdown(fact),
        "shelf_by_category": shelf_by_category(fact, products),
        "shelf_vs_price": shelf_vs_price(fact, products),
        "outlet_profile": outlet_profile(fact, outlets),
        "revenue_by_category": revenue_by_category(fact, products),
        "tier_by_outlet": tier_by_outlet(fact, outlets),
    }


def derived_reports(base: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The nine reports computed from the (stored, rounded) base reports."""
    top = top_categories(base["revenue_by_category"])
    eff = category_efficiency(base["revenue_by_category"], base["shelf_by_category"])
    return {
        "potential_by_outlet_type": potential_by_outlet_type(base["outlet_profile"]),
        "tier_mix_pivot": tier_mix_pivot(base["tier_by_outlet"]),
        "top_categories": top,
        "top_category_tier_mix": top_category_tier_mix(base["revenue_by_category"], top),
        "category_efficiency": eff,
        "top_tier_insight": top_tier_insight(base["price_tier_breakdown"]),
        "best_outlet_profile": best_outlet_profile(base["outlet_profile"]),
        "shelf_extremes": shelf_extremes(base["shelf_by_category"]),
        "category_leaders": category_leaders(eff),
    }


def price_dispersion(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: the spread of its price across stores, and the stores at either end."""
    prices = fact.groupBy("item_id").agg(
        F.count("item_mrp").alias("n_stores"), F.min("item_mrp").alias("min_mrp"), F.max("item_mrp").alias("max_mrp"),
        F.stddev_samp(F.col("item_mrp").cast("double")).alias("stddev_mrp"))

    def stores(price: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("item_mrp") == F.col(price), F.col("outlet_id"))))

    ends = fact.join(prices, "item_id").groupBy("item_id").agg(
        stores("min_mrp").alias("stores_at_min"), stores("max_mrp").alias("stores_at_max"))
    return (prices.join(ends, "item_id")
            .join(products.select("item_id", F.col("item_mrp").alias("dim_mrp")), "item_id", "left")
            .select("item_id", "n_stores", "min_mrp", "max_mrp",
                    F.when(F.col("n_stores") >= 2, F.when(F.col("min_mrp") == F.col("max_mrp"), 0.0)
                           .otherwise(F.col("stddev_mrp"))).alias("stddev_mrp"),
                    "stores_at_min", "stores_at_max", "dim_mrp"))


def category_shelf_share_by_format(fact: DataFrame, products: DataFrame, outlets: DataFrame) -> DataFrame:
    """Per category and store type: mean shelf share, and the part of the type's and of all shelf space.

    The windows run over one row per category and store type.
    """
    shelf = F.col("item_shelf_fraction")
    rows = (fact.select("product_key", "outlet_key", "item_shelf_fraction")
            .join(products.select("product_key", "item_category"), "product_key")
            .join(F.broadcast(outlets.select("outlet_key", "outlet_type")), "outlet_key")
            .groupBy("item_category", "outlet_type").agg(F.sum(shelf).alias("space"), F.count(shelf).alias("n")))

    def share(of: Window) -> Column:
        return F.try_divide(F.col("space").cast("double"), F.sum("space").over(of).cast("double"))

    return rows.select("item_category", "outlet_type",
                       F.round(F.try_divide("space", F.col("n").cast("decimal(20,0)")), 4).cast("double").alias("avg_shelf"),
                       share(Window.partitionBy("outlet_type")).alias("share_of_format"),
                       share(Window.partitionBy(F.lit(1))).alias("share_of_total"))


def planogram_misalignment(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Budget products with more shelf space in a store than its premium ones of the category have on average.

    NULL is a category of its own. Sums and counts are compared, not rounded means.
    """
    rows = fact.join(products.select("product_key", "item_category"), "product_key").where("item_shelf_fraction IS NOT NULL")
    premium = (rows.where("price_tier = 'Premium'")
               .groupBy(F.col("outlet_id").alias("store"), F.col("item_category").alias("category"))
               .agg(F.sum("item_shelf_fraction").alias("shelf"), F.count("*").alias("n")))
    budget = rows.where("price_tier = 'Budget'")
    return (budget.join(premium, (F.col("outlet_id") == F.col("store"))
                        & F.col("item_category").eqNullSafe(F.col("category")))
            .where(F.col("item_shelf_fraction") * F.col("n") > F.col("shelf"))
            .select("outlet_id", "item_id", "item_category", "item_mrp", "item_shelf_fraction",
                    (F.col("shelf").cast("double") / F.col("n")).alias("premium_avg_shelf")))
