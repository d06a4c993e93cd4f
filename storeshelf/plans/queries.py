"""Read-only queries over a folder of catalogue tables.

Each function takes a SparkSession and the folder holding the catalogue
tables (listings, listing_files, listing_changes, rule_catalog) and returns a
lazy DataFrame; nothing is collected. Jobs that also write tables live in
`storeshelf.plans.refresh`, `storeshelf.sources` and `storeshelf.streaming`.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeshelf import schema
from storeshelf.functions.labels import FAT_LABELS, OUTLET_TIERS, OUTLET_TYPES
from storeshelf.operators import (cleaning, conflicts, models, potential,
                                  quality, reports)
from storeshelf.plans.marts import layers
from storeshelf.sources import listings as src

AS_OF_YEAR = 2025
AS_OF_TIME = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


# ---- cleaning and modelling ---------------------------------------------------------------

def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.raw_listings(spark, data_dir)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers(spark, data_dir, AS_OF_YEAR).clean


def imputation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.imputation_statistics(src.raw_listings(spark, data_dir))


def staged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers(spark, data_dir, AS_OF_YEAR).staged


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers(spark, data_dir, AS_OF_YEAR).dim_product


def dim_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers(spark, data_dir, AS_OF_YEAR).dim_outlet


def fact_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers(spark, data_dir, AS_OF_YEAR).fact


def union_all_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price observations from snapshot rows and from change-feed upserts, repeats kept."""
    raw = src.raw_listings(spark, data_dir)
    snap = raw.select(F.lit("snapshot").alias("origin"), "item_identifier", "outlet_identifier",
                      "item_mrp", "item_visibility", F.lit(None).cast("timestamp").alias("observed_at"))
    ch = (src.read_listing_changes(spark, data_dir).where(F.col("op") == "upsert")
          .select(F.lit("change").alias("origin"), "item_identifier", "outlet_identifier",
                  "item_mrp", "item_visibility", F.col("event_time").alias("observed_at")))
    return models.union_all(snap, ch)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """R rows of one store type; the equality is pushed to the Parquet scan."""
    return models.filter_equals(src.raw_listings_where_equal(spark, data_dir, "outlet_type", "Supermarket Type1"),
                                "outlet_type", "Supermarket Type1")


def outlet_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicts.outlet_attribute_conflicts(layers(spark, data_dir, AS_OF_YEAR).staged)


def item_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicts.item_attribute_conflicts(layers(spark, data_dir, AS_OF_YEAR).staged)


# ---- reports ------------------------------------------------------------------------------

def _marts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(dim_product, dim_outlet, fact) of the current snapshot; repeated reports read published marts."""
    L = layers(spark, data_dir, AS_OF_YEAR)
    return L.dim_product, L.dim_outlet, L.fact


def _base(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    products, outlets, fact = _marts(spark, data_dir)
    return reports.base_reports(fact, products, outlets)


def executive_kpis(spark, data_dir):
    return _base(spark, data_dir)["executive_kpis"]


def price_tier_breakdown(spark, data_dir):
    return reports.price_tier_breakdown(layers(spark, data_dir, AS_OF_YEAR).fact)


def shelf_by_category(spark, data_dir):
    return _base(spark, data_dir)["shelf_by_category"]


def shelf_vs_price(spark, data_dir):
    return _base(spark, data_dir)["shelf_vs_price"]


def outlet_profile(spark, data_dir):
    return _base(spark, data_dir)["outlet_profile"]


def revenue_by_category(spark, data_dir):
    return _base(spark, data_dir)["revenue_by_category"]


def tier_by_outlet(spark, data_dir):
    return _base(spark, data_dir)["tier_by_outlet"]


def _derived(spark, data_dir, name):
    """A derived report; it reads two or three base reports over the same kept marts."""
    return reports.derived_reports(_base(spark, data_dir))[name]


def potential_by_outlet_type(spark, data_dir):
    return _derived(spark, data_dir, "potential_by_outlet_type")


def tier_mix_pivot(spark, data_dir):
    return _derived(spark, data_dir, "tier_mix_pivot")


def top_categories(spark, data_dir):
    return _derived(spark, data_dir, "top_categories")


def top_category_tier_mix(spark, data_dir):
    return _derived(spark, data_dir, "top_category_tier_mix")


def category_efficiency(spark, data_dir):
    return _derived(spark, data_dir, "category_efficiency")


def top_tier_insight(spark, data_dir):
    return _derived(spark, data_dir, "top_tier_insight")


def best_outlet_profile(spark, data_dir):
    return _derived(spark, data_dir, "best_outlet_profile")


def shelf_extremes(spark, data_dir):
    return _derived(spark, data_dir, "shelf_extremes")


def category_leaders(spark, data_dir):
    return _derived(spark, data_dir, "category_leaders")


# ---- data quality -------------------------------------------------------------------------

def check_not_null(spark, data_dir):
    raw = src.raw_listings(spark, data_dir)
    return quality.not_null_counts(raw, "raw_listings", raw.columns)


def check_unique(spark, data_dir):
    files = quality.check_unique(src.read_listing_files(spark, data_dir), "listing_files", "file_name")
    ev = quality.check_unique(src.read_listing_changes(spark, data_dir), "listing_changes", "event_id")
    return files.unionByName(ev)


def check_accepted_values(spark, data_dir):
    staged = layers(spark, data_dir, AS_OF_YEAR).staged
    return quality.accepted_values_counts(staged, "stg_sales", [
        ("fat_content", FAT_LABELS), ("outlet_type", OUTLET_TYPES), ("outlet_tier", OUTLET_TIERS)])


def check_relationships(spark, data_dir):
    lst = src.read_listings(spark, data_dir)
    ch = src.read_listing_changes(spark, data_dir)
    files = src.read_listing_files(spark, data_dir)
    return (quality.check_relationships(ch, "listing_changes", "item_identifier", lst, "Item_Identifier")
            .unionByName(quality.check_relationships(ch, "listing_changes", "outlet_identifier",
                                                     lst, "Outlet_Identifier"))
            .unionByName(quality.check_relationships(lst, "listings", "source_file", files, "file_name")))


def check_unique_grain(spark, data_dir):
    return quality.check_unique_grain(layers(spark, data_dir, AS_OF_YEAR).staged, "stg_sales",
                                      ["item_id", "outlet_id"])


def check_exact_domain(spark, data_dir):
    clean = layers(spark, data_dir, AS_OF_YEAR).clean
    return (quality.check_exact_domain(clean, "clean_sales", "item_fat_content", FAT_LABELS)
            .unionByName(quality.check_exact_domain(clean, "clean_sales", "outlet_type", OUTLET_TYPES)))


def check_forbidden_value(spark, data_dir):
    L = layers(spark, data_dir, AS_OF_YEAR)
    return (quality.check_forbidden_value(L.raw, "raw_listings", "item_visibility", 0)
            .unionByName(quality.check_forbidden_value(L.clean, "clean_sales", "item_visibility", 0)))


def check_row_count(spark, data_dir):
    L = layers(spark, data_dir, AS_OF_YEAR)
    return quality.check_row_count(src.read_listings(spark, data_dir), L.raw, L.clean)


def clean_quality_gate(spark, data_dir):
    L = layers(spark, data_dir, AS_OF_YEAR)
    return quality.clean_quality_gate(L.raw, L.clean)


def model_test_suite(spark, data_dir):
    """The declared tests over the four relations, each computed once and kept for the rules.

    Many rules read the same relation, so the staged rows and the marts are kept
    for the run (spilling to disk if needed) instead of being recomputed per rule.
    """
    staged = layers(spark, data_dir, AS_OF_YEAR).staged.persist(StorageLevel.MEMORY_AND_DISK)
    products, outlets, fact = (df.persist(StorageLevel.MEMORY_AND_DISK) for df in _marts(spark, data_dir))
    relations = {"stg_sales": staged, "dim_product": products, "dim_outlet": outlets, "fact_sales": fact}
    return quality.model_test_suite(relations, src.read_rule_catalog(spark, data_dir))


# ---- prices, shelves and delays across stores -----------------------------------------------

def price_dispersion(spark, data_dir):
    products, _, fact = _marts(spark, data_dir)
    return reports.price_dispersion(fact, products)


def category_shelf_share_by_format(spark, data_dir):
    products, outlets, fact = _marts(spark, data_dir)
    return reports.category_shelf_share_by_format(fact, products, outlets)


# ---- profiling ----------------------------------------------------------------------------

def _data(spark, data_dir):
    return src.raw_listings(spark, data_dir).select(*schema.DATA_COLUMNS)


# ---- deliveries and the change feed ------------------------------------------------------


def planogram_misalignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget products that get more shelf space than the store's premium products of their category."""
    L = layers(spark, data_dir, AS_OF_YEAR)
    return reports.planogram_misalignment(L.fact, L.dim_product)


def potential_sales_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, how well revenue potential ranks its products compared with reported sales."""
    clean = layers(spark, data_dir, AS_OF_YEAR).clean
    return potential.sales_agreement(clean.selectExpr(*models.staging_columns(AS_OF_YEAR), "item_outlet_sales"))


def product_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """All products by revenue potential, with the running share of the total."""
    return potential.product_concentration(layers(spark, data_dir, AS_OF_YEAR).fact)


def planogram_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best use of each store's present shelf shares within every category."""
    L = layers(spark, data_dir, AS_OF_YEAR)
    return potential.planogram_reallocation(L.fact, L.dim_product)


def gate_failure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows that make the quality gate fail."""
    return quality.gate_failure_rows(layers(spark, data_dir, AS_OF_YEAR).clean)
