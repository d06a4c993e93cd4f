"""How revenue potential is spread over products and shelves, and how far it can be trusted.

Rankings inside a store or over the whole catalogue are running totals over rows that are sorted across
tasks, so the central store, with a tenth of all rows, is ranked by many tasks and not by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeshelf.operators.models import revenue_potential
from storeshelf.session import checkpoint_dir, shuffle_partitions


def running_totals(df: DataFrame, by: list[str], order: list[Column], amounts: list[str]) -> DataFrame:
    """Add `running_<amount>`: the sum over the group's rows up to this one in the given order.

    The order must tell a group's rows apart. Rows are cut into sorted slices, stored once so that all
    steps see the same slices; each slice is summed by itself and starts where the slices before it end.
    """
    checkpoint_dir(df.sparkSession)
    parts = shuffle_partitions(df.sparkSession)
    slices = df.repartitionByRange(parts, *by, *order).withColumn("slice", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("slice", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.groupBy("slice", *by).agg(*[F.sum(a).alias(a) for a in amounts]).select(
        F.col("slice").alias("start_slice"), *[F.col(b).alias(f"start_{b}") for b in by],
        *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"before_{a}") for a in amounts])
    same = F.col("slice") == F.col("start_slice")
    for b in by:
        same &= F.col(b).eqNullSafe(F.col(f"start_{b}"))
    summed = slices.select("*", *[F.sum(a).over(within).alias(f"within_{a}") for a in amounts])
    return summed.join(starts, same).select(
        *df.columns, *[(F.col(f"within_{a}") + F.col(f"before_{a}")).alias(f"running_{a}") for a in amounts])


def sales_agreement(staged: DataFrame) -> DataFrame:
    """Per store, the rank correlation of revenue potential and reported sales; NULL if either never varies.

    `staged` also has item_outlet_sales. Equal values share their mean rank. Ranks are doubled, which
    makes them whole numbers, and all sums are exact.
    """
    rows = (staged.select("outlet_id", revenue_potential(F.col("item_mrp"), F.col("item_shelf_fraction")).alias("potential"),
                          F.col("item_outlet_sales").alias("sales"))
            .dropna().groupBy("outlet_id", "potential", "sales").agg(F.count("*").alias("n")))
    for value in ("potential", "sales"):
        values = rows.groupBy("outlet_id", value).agg(F.sum("n").alias("equal"))
        ranks = running_totals(values, ["outlet_id"], [F.col(value)], ["equal"]).select(
            "outlet_id", value, (2 * F.col("running_equal") - F.col("equal") + 1).cast("decimal(38,0)").alias(f"{value}_rank"))
        rows = rows.join(ranks, ["outlet_id", value])
    p, s, n = F.col("potential_rank"), F.col("sales_rank"), F.col("n")
    sums = rows.groupBy("outlet_id").agg(F.sum(n).alias("n_rows"), F.sum(p * s * n).alias("ps"),
                                         F.sum(p * p * n).alias("pp"), F.sum(s * s * n).alias("ss"))
    total = F.col("n_rows").cast("decimal(38,0)")
    mean_part = total * (total + 1) * (total + 1)

    def spread(products: str) -> Column:
        return (F.col(products) - mean_part).cast("double")

    both = F.sqrt(spread("pp")) * F.sqrt(spread("ss"))
    return sums.select("outlet_id", "n_rows", F.when(both > 0, F.round(spread("ps") / both, 6)).alias("rank_correlation"))


def product_concentration(fact: DataFrame) -> DataFrame:
    """Every product's potential over all stores, its rank, and the share of the total down to this rank.

    Products without potential above 0 have no rank. Equal totals share rank and share.
    """
    products = fact.groupBy("item_id").agg(F.sum("weighted_revenue_potential").alias("total_potential"))
    totals = products.where("total_potential > 0").groupBy("total_potential").agg(
        F.count("*").alias("products"), F.sum("total_potential").alias("potential"))
    ranked = running_totals(totals, [], [F.desc("total_potential")], ["products", "potential"])
    everything = totals.agg(F.sum("potential").cast("double").alias("everything"))
    ranks = ranked.crossJoin(F.broadcast(everything)).select(  # one row
        "total_potential", (F.col("running_products") - F.col("products") + 1).alias("potential_rank"),
        (F.col("running_potential").cast("double") / F.col("everything")).alias("cumulative_share"))
    return products.join(ranks, "total_potential", "left").select(
        "item_id", "total_potential", "potential_rank", "cumulative_share")


def planogram_reallocation(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Deal each store's shelf shares within a category anew: the dearest product gets the largest share.

    Of equally dear products the one with more space comes first, then the smaller item_id. Sorting both
    prices and shares and pairing them place by place gives the largest sum of price times share.
    """
    group = ["outlet_id", "item_category"]
    rows = (fact.where("item_mrp IS NOT NULL AND item_shelf_fraction >= 0")
            .join(products.select("product_key", "item_category"), "product_key")
            .select(*group, "item_id", "item_mrp", "item_shelf_fraction", F.lit(1).alias("place")))
    share = F.desc("item_shelf_fraction")
    takers = running_totals(rows, group, [F.desc("item_mrp"), share, F.col("item_id")], ["place"])
    shares = running_totals(rows, group, [share, F.col("item_id")], ["place"]).select(
        F.col("outlet_id").alias("store"), F.col("item_category").alias("category"),
        F.col("running_place").alias("share_place"), F.col("item_shelf_fraction").alias("proposed_fraction"))
    gain = F.col("item_mrp") * (F.col("proposed_fraction") - F.col("item_shelf_fraction"))
    return takers.join(shares, (F.col("outlet_id") == F.col("store")) & F.col("item_category").eqNullSafe(F.col("category"))
                       & (F.col("running_place") == F.col("share_place"))).select(
        "outlet_id", "item_id", "item_category", "item_mrp", "item_shelf_fraction", "proposed_fraction",
        F.round(gain, 4).cast("decimal(18,4)").alias("potential_gain"))


def change_breakdown(before: DataFrame, after: DataFrame, products: DataFrame) -> DataFrame:
    """Per category, what moved revenue potential from one state of the listing fact to another.

    Price changes are valued at the old shelf share and shelf changes at the new price, so the four
    effects add up to the whole difference. Listings without price or share count for nothing.
    """
    def side(fact: DataFrame, name: str) -> DataFrame:
        return fact.where("item_mrp IS NOT NULL AND item_shelf_fraction IS NOT NULL").select(
            "item_id", "outlet_id", F.col("item_mrp").alias(f"{name}_price"), F.col("item_shelf_fraction").alias(f"{name}_share"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,6)")

    price, share, new_price, new_share = map(F.col, ("old_price", "old_share", "new_price", "new_share"))
    return (side(before, "old").join(side(after, "new"), ["item_id", "outlet_id"], "full_outer")
            .join(products.select("item_id", "item_category"), "item_id").groupBy("item_category")
            .agg(total(price * share).alias("start_potential"),
                 total(F.when(price.isNull(), new_price * new_share)).alias("listed"),
                 total(F.when(new_price.isNull(), -price * share)).alias("delisted"),
                 total((new_price - price) * share).alias("price_effect"),
                 total(new_price * (new_share - share)).alias("shelf_effect"),
                 total(new_price * new_share).alias("end_potential")))
