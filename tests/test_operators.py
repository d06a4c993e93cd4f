"""Operators on small rows built by each test, including odd rows."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeshelf import schema
from storeshelf.functions.labels import FAT_LABELS, price_tier, surrogate_key
from storeshelf.functions.values import to_decimal
from storeshelf.operators import (approx, cleaning, conflicts, models,
                                  quality, reports)
from storeshelf.session import SLICE_BYTES, TASK_BYTES, fit_shuffles, shuffle_partitions

RAW_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.RAW.fields)


def raw_rows(spark, rows):
    full = [tuple(r) + (None,) * (13 - len(r)) for r in rows]
    return spark.createDataFrame(full, RAW_DDL)


def test_to_decimal_rounds_like_a_database(spark):
    df = spark.createDataFrame([(12.857499999999998,), (0.00004999999999999999,), (None,),
                                (-2.5,), (1e30,)], "x double")
    got = [r[0] for r in df.select(to_decimal(F.col("x"), 12, 3)).collect()]
    assert got == [Decimal("12.858"), Decimal("0.000"), None, Decimal("-2.500"), None]


def test_price_tier_edges(spark):
    df = spark.createDataFrame([(Decimal("69.99"),), (Decimal("70.00"),), (Decimal("139.99"),),
                                (Decimal("140.00"),), (None,)], "p decimal(12,2)")
    assert [r[0] for r in df.select(price_tier(F.col("p"))).collect()] == \
        ["Budget", "Mid-Range", "Mid-Range", "Premium", "Premium"]


def test_surrogate_key_null_part(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key(F.col("x"), F.col("y"))).collect()]
    import hashlib
    assert keys[0] == hashlib.md5(b"a|b").hexdigest()
    assert keys[1] is None


def test_cleaning_edge_cases(spark):
    raw = raw_rows(spark, [
        # a category with no weights stays NULL
        ("A", None, "LOW FAT", 0.1, "Empty", 10.0, "S1", 2000, "Small", "Tier 1", "Grocery Store"),
        # a category whose shelf shares are all zero: they become NULL
        ("B", 1.0, "Low Fat", 0.0, "Zeros", 10.0, "S1", 2000, "Small", "Tier 1", "Grocery Store"),
        # negative and NULL shares are left alone when there is a category
        ("C", 2.0, "reg", -0.5, "Mixed", 10.0, "S1", 2000, "Small", "Tier 1", "Grocery Store"),
        ("C", 4.0, "reg", None, "Mixed", 10.0, "S1", 2000, "Small", "Tier 1", "Grocery Store"),
        ("C", None, "reg", 0.3, "Mixed", 10.0, "S1", 2000, "Small", "Tier 1", "Grocery Store"),
        # a NULL category: weight not imputed, non-positive share becomes NULL
        ("D", None, "Regular", -0.1, None, 10.0, "S2", 2000, None, "Tier 1", "Hypermarket"),
        # unknown store type without any size: 'N/A'
        ("E", 3.0, "Regular", 0.2, "Mixed", 10.0, "S3", 2000, None, "Tier 1", None),
    ])
    got = {(r.item_identifier, r.item_weight): r for r in cleaning.clean_listings(raw).collect()}
    a = [r for k, r in got.items() if k[0] == "A"][0]
    assert a.item_weight is None and a.item_fat_content == "LOW FAT"
    b = [r for k, r in got.items() if k[0] == "B"][0]
    assert b.item_visibility is None
    c = sorted([r for k, r in got.items() if k[0] == "C"], key=lambda r: (r.item_weight or 0))
    assert [r.item_visibility for r in c] == [-0.5, 0.3, None]
    assert {r.item_weight for r in c} == {2.0, 3.0, 4.0}     # median of 2 and 4 is 3
    assert all(r.item_fat_content == "Regular" for r in c)
    d = [r for k, r in got.items() if k[0] == "D"][0]
    assert d.item_weight is None and d.item_visibility is None and d.outlet_size == "N/A"
    e = [r for k, r in got.items() if k[0] == "E"][0]
    assert e.outlet_size == "N/A"


def test_cleaning_keeps_rows_and_is_partition_independent(spark):
    raw = raw_rows(spark, [("X", None, "LF", 0.0, "T", 1.0, "S", 2000, None, "Tier 1", "Grocery Store")] * 5
                   + [("Y", 2.0, "LF", 0.2, "T", 1.0, "S", 2000, "High", "Tier 1", "Grocery Store")] * 3)
    a = sorted(map(tuple, cleaning.clean_listings(raw).collect()), key=str)
    b = sorted(map(tuple, cleaning.clean_listings(raw.repartition(7)).collect()), key=str)
    assert a == b and len(a) == 8


def test_first_per_key_nulls_last(spark):
    df = spark.createDataFrame([("k", None, 1), ("k", "b", 2), ("k", "a", 3), (None, "z", 4)],
                               "k string, o string, v int")
    got = {r.k: (r.o, r.v) for r in models.first_per_key(df, ["k"], ["o", "v"]).collect()}
    assert got == {"k": ("a", 3), None: ("z", 4)}


def test_quality_checks_fail_and_pass(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", None)], "c string, n int")
    assert quality.check_not_null(df, "t", "c").collect()[0].failures == 1
    assert quality.check_unique(df, "t", "c").collect()[0].failures == 1
    assert quality.check_accepted_values(df, "t", "c", ["a"]).collect()[0].failures == 1
    assert quality.check_accepted_values(df, "t", "n", [1, 2, 3]).collect()[0].passed
    parent = spark.createDataFrame([("a",)], "p string")
    rel = quality.check_relationships(df, "t", "c", parent, "p").collect()[0]
    assert rel.failures == 1                      # 'b'; NULL passes; repeats of 'a' match
    dom = quality.check_exact_domain(df, "t", "c", ["a", "z"]).collect()[0]
    assert dom.unexpected == ["NULL", "b"] and dom.absent == ["z"] and dom.failures == 3
    only_low = spark.createDataFrame([("Low Fat",)], "c string")
    assert not quality.check_exact_domain(only_low, "t", "c", FAT_LABELS).collect()[0].passed
    grain = quality.check_unique_grain(df, "t", ["c"]).collect()[0]
    assert (grain.failures, grain.duplicate_rows) == (1, 1)


def test_gate_raises_naming_every_failure(spark):
    raw = raw_rows(spark, [("A", None, "LOW FAT", 0.0, "Empty", 10.0, "S1", 2000, None, "Tier 1", "X")])
    clean = cleaning.clean_listings(raw)
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce_gate(quality.clean_quality_gate(raw, clean))
    msg = str(err.value)
    assert "exact_domain(item_fat_content)" in msg and "not_null(item_weight)" in msg
    assert "forbidden_value" not in msg          # a zero with no positive mean becomes NULL


def test_attribute_conflicts(spark):
    df = spark.createDataFrame([("o1", "A", None), ("o1", "A", "x"), ("o2", "B", "y"), ("o2", "B", "y"),
                                (None, "C", "z"), (None, "D", "z")], "k string, a string, b string")
    got = [tuple(r) for r in conflicts.attribute_conflicts(df, "k", ["b", "a"]).collect()]
    assert got == [("o1", 2, ["b"], 2)]


def _changes(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                 for f in schema.LISTING_CHANGES.fields))


def test_estimates_within_bounds(spark):
    rows = [("hot", f"s{i % 3}") for i in range(300)] + [(f"p{i}", "s0") for i in range(700)]
    df = spark.createDataFrame(rows, "item_identifier string, outlet_identifier string")
    heavy = {r.item_identifier: r.est_rows for r in approx.heavy_hitters(df, "item_identifier").collect()}
    assert heavy == {"hot": 300}
    br = {r.outlet_identifier: (r.rows, r.est_items) for r in approx.catalog_breadth(df).collect()}
    assert br["s0"][0] == 800 and abs(br["s0"][1] - 701) <= 0.05 * 701


def test_core_plans_have_no_python_udfs(spark):
    raw = raw_rows(spark, [("A", 1.0, "LF", 0.1, "T", 10.0, "S", 2000, "Small", "Tier 1", "Grocery Store")])
    staged = models.stage_listings(cleaning.clean_listings(raw))
    _, _, fact = models.star_schema(staged)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_distributed_median_equals_exact_median(spark):
    rows = [("A", float(w), "LF", 0.1, "T1", 1.0, "S", 2000, "Small", "Tier 1", "Grocery Store")
            for w in (1, 2, 2, 9)]
    rows += [("B", None, "LF", 0.1, "T1", 1.0, "S", 2000, "Small", "Tier 1", "Grocery Store"),
             ("C", 4.0, "LF", 0.1, "T2", 1.0, "S", 2000, "Small", "Tier 1", "Grocery Store"),
             ("D", None, "LF", 0.1, None, 1.0, "S", 2000, "Small", "Tier 1", "Grocery Store")]
    raw = raw_rows(spark, rows)
    a = sorted(map(tuple, cleaning.item_type_statistics(raw).collect()), key=str)
    b = sorted(map(tuple, cleaning.item_type_statistics(raw, distributed_median=True).collect()), key=str)
    assert a == b and dict((r[0], r[2]) for r in a)["T1"] == 2.0


def test_null_product_and_unknown_store_type(spark):
    raw = raw_rows(spark, [
        (None, 1.0, "Low Fat", 0.1, "T", 50.0, "S1", 2000, "Small", "Tier 1", "Hypermarket"),
        ("A", 1.0, "Regular", 0.1, "T", 50.0, "S1", 2000, "Small", "Tier 1", "Hypermarket"),
    ])
    staged = models.stage_listings(cleaning.clean_listings(raw))
    products, outlets, fact = models.star_schema(staged)
    keys = {r.item_id: r.product_key for r in products.collect()}
    assert None in keys and keys[None] is None
    assert [r.item_id for r in fact.collect()] == ["A"]
    assert [r.outlet_type_rank for r in outlets.collect()] == [0]
    rank_check = quality.check_accepted_values(fact, "fact_sales", "outlet_type_rank", [1, 2, 3, 4]).collect()[0]
    assert not rank_check.passed


def test_empty_fact_gives_null_shares(spark):
    from storeshelf.operators import reports
    raw = raw_rows(spark, [])
    staged = models.stage_listings(cleaning.clean_listings(raw))
    products, _, fact = models.star_schema(staged)
    k = reports.executive_kpis(fact, products).collect()[0]
    assert (k.total_skus, k.total_potential, k.pct_premium, k.pct_budget) == (0, None, None, None)
    assert reports.top_tier_insight(reports.price_tier_breakdown(fact)).count() == 0


def test_forbidden_value_and_row_count_pass_and_fail(spark):
    zero = spark.createDataFrame([(0.0,), (-0.0,), (None,), (-1.0,), (0.5,)], "v double")
    assert quality.check_forbidden_value(zero, "t", "v", 0).collect()[0].failures == 2
    assert quality.check_forbidden_value(zero.where("v <> 0"), "t", "v", 0).collect()[0].passed
    a = spark.createDataFrame([(1,), (1,)], "x int")
    assert quality.check_row_count(a, a, a).collect()[0].passed
    bad = quality.check_row_count(a, a, a.limit(1)).collect()[0]
    assert (bad.failures, bad.passed) == (1, False)
    only_low = spark.createDataFrame([("Low Fat",)], "c string")
    assert quality.check_accepted_values(only_low, "t", "c", FAT_LABELS).collect()[0].passed


def test_small_tables_are_broadcast_whatever_spark_expects(spark):
    """Shuffled joins would sort a whole category, store type or store in one task."""
    raw = raw_rows(spark, [("FDA1",)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean = cleaning.clean_listings(raw)
        staged = models.stage_listings(raw)
        marts = [df.localCheckpoint() for df in (models.dim_product(staged), models.dim_outlet(staged))]
        fact = models.fact_listings(staged, *marts)
        plans = [df._jdf.queryExecution().sparkPlan().toString() for df in (clean, fact)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [(p.count("BroadcastHashJoin"), p.count("SortMergeJoin")) for p in plans] == [(2, 0), (1, 1)]


def test_shuffles_grow_with_the_table(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    fit_shuffles(session, 8 * SLICE_BYTES)
    assert shuffle_partitions(session) == 8
    fit_shuffles(session, 900 * SLICE_BYTES)
    fit_shuffles(session, 30 * SLICE_BYTES)
    assert shuffle_partitions(session) == 900
    rows = session.range(1000).groupBy(F.col("id") % 7).count()
    assert ", 900), ENSURE_REQUIREMENTS" in rows._jdf.queryExecution().executedPlan().toString()


def test_a_task_gets_a_bounded_share_of_a_table(spark, tmp):
    """However large the table, and with a single core to deal it to."""
    files, shuffles = TASK_BYTES
    session = spark.newSession()
    session.conf.set(shuffles, "1m")
    fit_shuffles(session, 0)
    assert (session.conf.get(files), session.conf.get(shuffles)) == (str(16 << 20), "1m")
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    noise = session.range(0, 6_000_000, 1, 4).select(F.xxhash64("id").alias("a"))
    noise.write.parquet(f"{tmp}/rows.parquet")
    fit_shuffles(session, 48 << 20)
    rows = session.read.parquet(f"{tmp}/rows.parquet")
    assert rows.rdd.getNumPartitions() >= 3
    assert rows.repartition("a").rdd.getNumPartitions() >= 6


def test_reports_by_store_broadcast_the_stores(spark):
    """A shuffled join would sort all rows of the central store in one task."""
    staged = models.stage_listings(raw_rows(spark, [("FDA1",)]))
    products, outlets, fact = (df.localCheckpoint() for df in models.star_schema(staged))
    session_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = [reports.outlet_profile(fact, outlets), reports.tier_by_outlet(fact, outlets),
                 reports.category_shelf_share_by_format(fact, products, outlets)]
        plans = [df._jdf.queryExecution().sparkPlan().toString() for df in found]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", session_threshold)
    assert [(p.count("BroadcastHashJoin"), p.count("SortMergeJoin")) for p in plans] == [(1, 0), (1, 0), (1, 1)]
