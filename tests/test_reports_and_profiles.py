"""Queries whose result is checked by brute force or against another query's result."""

import os
from collections import Counter

import pytest
from compare import diff, duckdb_rows
from conftest import data_root
from pyspark.sql import functions as F
from storeshelf.plans import jobs, queries
from storeshelf.plans.marts import layers
from storeshelf.sources import tables


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_model_test_suite_brute_force(spark, small):
    got = {r.rule_id: r.failures for r in queries.model_test_suite(spark, small).collect()}
    L = layers(spark, small)
    tables = {"stg_sales": L.staged, "dim_product": L.dim_product, "dim_outlet": L.dim_outlet,
              "fact_sales": L.fact}
    pd_tables = {k: v.toPandas() for k, v in tables.items()}
    rules = queries.src.read_rule_catalog(spark, small).collect()
    assert len(got) == len(rules) == 52
    for r in rules:
        col = pd_tables[r.model_name][r.column_name]
        if r.test_name == "not_null":
            want = int(col.isna().sum())
        elif r.test_name == "unique":
            counts = Counter(v for v in col if v is not None)
            want = sum(1 for n in counts.values() if n > 1)
        elif r.test_name == "accepted_values":
            want = len({str(v) for v in col if v is not None} - set(r.accepted_values))
        else:
            parent = set(pd_tables[r.parent_model][r.parent_column].dropna())
            want = sum(1 for v in col if v is not None and v not in parent)
        assert got[r.rule_id] == want, (r.rule_id, r.model_name, r.column_name, r.test_name)


def test_nightly_refresh_stops_at_the_gate(spark, small):
    rows = jobs.nightly_refresh(spark, small).collect()
    gate = queries.clean_quality_gate(spark, small).collect()
    assert len(rows) == 5 and all(r.rule_id is None for r in rows)
    assert Counter((r.rule, r.column_name, r.failures) for r in rows) == \
        Counter((r.rule, r.column_name, r.failures) for r in gate)


def test_tier_mix_pivot_matches_tier_by_outlet(spark, small):
    cells = {(r.outlet_tier, r.price_tier): r.total_potential
             for r in queries.tier_by_outlet(spark, small).collect() if r.outlet_tier is not None}
    for r in queries.tier_mix_pivot(spark, small).collect():
        for tier in ("Budget", "Mid-Range", "Premium"):
            assert r[tier] == cells.get((r.outlet_tier, tier), 0.0)


def test_conflicts_brute_force(spark, odd):
    staged = queries.staged_listings(spark, odd).toPandas()
    got = {r.outlet_id: (r.n_rows, r.conflicting_columns, r.n_variants)
           for r in queries.outlet_attribute_conflicts(spark, odd).collect()}
    cols = ["outlet_size", "outlet_tier", "outlet_type", "outlet_year_opened"]
    want = {}
    for oid, grp in staged[staged.outlet_id.notna()].groupby("outlet_id"):
        nun = {c: grp[c].nunique(dropna=False) for c in cols}
        bad = [c for c in cols if nun[c] > 1]
        if bad:
            want[oid] = (len(grp), bad, max(nun[c] for c in bad))
    assert got == want



def test_nightly_refresh_matches_reference_when_the_gate_passes(spark, tmp):
    from storeshelf.plans.reference_sql import NIGHTLY_REFRESH
    # Made-up catalogue rows that pass every post-cleaning check.
    rows = [("A1", 1.0, "Low Fat", 0.1, "Dairy", 50.0, "S1", 2000, "Small", "Tier 1", "Grocery Store", None, "f"),
            ("A2", 2.0, "reg", 0.2, "Dairy", 150.0, "S2", 2001, "High", "Tier 2", "Supermarket Type1", 1.0, "f"),
            ("A2", 2.0, "reg", 0.2, "Dairy", 150.0, "S3", 2001, None, "Tier 3", "Supermarket Type2", 1.0, "g")]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in queries.schema.LISTINGS_SOURCE.fields)
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{tmp}/listings.parquet")
    queries.src.read_rule_catalog(spark, os.path.join(data_root(), "sf0.001")).coalesce(1) \
        .write.parquet(f"{tmp}/rule_catalog.parquet")
    got = jobs.nightly_refresh(spark, tmp).collect()
    want = duckdb_rows(NIGHTLY_REFRESH, tmp, tables=("listings", "rule_catalog"))
    assert len(got) == 57
    assert not diff(got, want)


def test_last_day_of_the_trend_equals_the_merged_fact(spark, small):
    trend = jobs.daily_potential_trend(spark, small).collect()
    last = {r.price_tier: (r.listings, r.total_potential) for r in trend if r.day == max(t.day for t in trend)}
    total = F.round(F.sum("weighted_revenue_potential"), 0).cast("double")
    fact = jobs.fact_incremental_merge(spark, small)
    assert last == {r[0]: (r[1], r[2]) for r in fact.groupBy("price_tier").agg(F.count("*"), total).collect()}


def test_planogram_misalignment(spark, odd):
    fact, products = layers(spark, odd).fact, layers(spark, odd).dim_product
    category = {r.product_key: r.item_category for r in products.collect()}
    rows = [r for r in fact.collect() if r.item_shelf_fraction is not None]
    premium = {}
    for r in rows:
        if r.price_tier == "Premium":
            premium.setdefault((r.outlet_id, category[r.product_key]), []).append(r.item_shelf_fraction)
    means = {k: sum(v) / len(v) for k, v in premium.items()}
    want = {(r.outlet_id, r.item_id): float(means[k]) for r in rows if r.price_tier == "Budget"
            and (k := (r.outlet_id, category[r.product_key])) in means and r.item_shelf_fraction > means[k]}
    got = queries.planogram_misalignment(spark, odd).collect()
    assert {(r.outlet_id, r.item_id): r.premium_avg_shelf for r in got} == pytest.approx(want) and len(got) == len(want)
