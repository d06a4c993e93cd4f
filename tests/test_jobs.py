"""Jobs that write, stream or train: reruns, stops and restarts, and checks against brute force.

The catalogue rows and change events built here are made up for the tests.
"""

import datetime as dt
import os
from collections import Counter

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from storeshelf import schema
from storeshelf.operators import learning
from storeshelf.plans import jobs
from storeshelf.sources import incremental, tables
from storeshelf.sources.listings import normalize_raw, read_listings
from storeshelf.streaming import change_feed

SOURCE_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.LISTINGS_SOURCE.fields)
CHANGE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.LISTING_CHANGES.fields)


def listing(item, outlet, file, weight=1.0, size="Small", mrp=10.0, fat="Low Fat"):
    return (item, weight, fat, 0.1, "Dairy", mrp, outlet, 2000, size, "Tier 1",
            "Grocery Store", None, file)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_incremental_ingest_survives_a_stop(spark, tmp):
    rows = ([listing("a", "s1", "f1")] * 2 + [listing("b", "s1", "f2"), listing("c", "s2", "f3"),
            listing("d", "s2", "f4"), listing("a", "s1", "f1-resent"), listing("a", "s1", "f1-resent")])
    src = spark.createDataFrame(rows, SOURCE_DDL)
    root = f"{tmp}/inc"
    # A run stopped before its commit leaves nothing that readers see.
    assert incremental.ingest_new_files(spark, src, root, max_files=2, stop_before_commit=True) == 0
    assert incremental.read_raw_table(spark, root).count() == 0
    assert incremental.ingest_new_files(spark, src, root, max_files=2) == 2
    assert incremental.ingest_new_files(spark, src, root) == 3
    assert incremental.ingest_new_files(spark, src, root) == 0      # a rerun with nothing new
    assert bag(incremental.read_raw_table(spark, root)) == bag(normalize_raw(src))


def _write_feed(spark, folder, name, rows):
    spark.createDataFrame(rows, CHANGE_DDL).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


T = dt.datetime
FEED = [
    [(1, T(2026, 1, 1, 10), T(2026, 1, 1, 10, 1), "upsert", "i", "s", 10.0, 0.1),
     (2, T(2026, 1, 1, 11), T(2026, 1, 1, 11, 1), "upsert", "j", "s", 20.0, 0.2),
     (2, T(2026, 1, 1, 11), T(2026, 1, 1, 11, 1), "upsert", "j", "s", 20.0, 0.2),
     (3, T(2026, 1, 1, 12), T(2026, 1, 1, 12, 1), "update", "j", "s", 1.0, 0.1)],
    [(1, T(2026, 1, 1, 10), T(2026, 1, 2, 9), "upsert", "i", "s", 10.0, 0.1),       # redelivered
     (4, T(2026, 1, 3, 10), T(2026, 1, 3, 10, 1), "delete", "i", "s", None, None),
     (5, T(2026, 1, 1, 9), T(2026, 1, 3, 11), "upsert", "j", "s", 30.0, 0.3)],       # late, older
    [(6, T(2026, 1, 2, 8), T(2026, 1, 5, 1), "upsert", "i", "s", 99.0, 0.9),         # older than delete
     (3, T(2026, 1, 1, 12), T(2026, 1, 5, 2), "update", "j", "s", 1.0, 0.1),
     (7, T(2026, 1, 4, 8), T(2026, 1, 4, 9), "upsert", "k", "t", 5.0, 0.5)],
]


FACT = "item_id string, outlet_id string, item_mrp decimal(12,2), item_shelf_fraction decimal(9,4)"


def test_window_stream_matches_batch(spark, tmp):
    feed, root = f"{tmp}/feed", f"{tmp}/out"
    for i, part in enumerate(FEED):
        _write_feed(spark, feed, f"part-{i}", part)
    change_feed.start_ingest(spark, feed, f"{root}/tables", f"{root}/ckpt", files_per_batch=1).awaitTermination()
    out = f"{root}/windows"
    change_feed.start_windows(spark, f"{root}/tables", out, f"{root}/ckpt_w").awaitTermination()
    change_feed.close_open_windows(spark, f"{root}/tables", out)
    got = bag(change_feed.read_windows(spark, out))
    on_time = change_feed.read_change_table(spark, f"{root}/tables").where(~F.col("is_late"))
    assert got == bag(change_feed.batch_window_counts(on_time).select(*change_feed.WINDOW_COLUMNS))


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def test_segmentation_is_stable(spark, small_dir):
    from storeshelf.plans.marts import layers
    fact = layers(spark, small_dir).fact
    seg = learning.outlet_segmentation(fact)
    pts = {r.outlet_id: [r[c] for c in learning.SEGMENT_FEATURES]
           for r in learning.store_features(fact).collect()}
    members = {}
    for r in seg.collect():
        members.setdefault(r.cluster, []).append(r.outlet_id)
    centres = {c: [sum(pts[o][i] for o in ids) / len(ids) for i in range(4)] for c, ids in members.items()}
    assert len(members) == min(6, len({tuple(p) for p in pts.values()}))
    for r in seg.collect():
        d = {c: sum((a - b) ** 2 for a, b in zip(pts[r.outlet_id], v)) ** 0.5 for c, v in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-6
        assert r.distance == pytest.approx(d[r.cluster], abs=1e-6)


def test_models_beat_their_baselines(spark, small_dir):
    report = jobs.sales_model_training(spark, small_dir).collect()[0]
    assert report.n_train > 0 and report.n_test > 0 and report.rmse < report.baseline_rmse
    sizes = jobs.outlet_size_model(spark, small_dir).collect()
    assert all(r.predicted_size in ("Small", "Medium", "High") for r in sizes)
    if sizes:
        assert sizes[0].holdout_accuracy >= sizes[0].baseline_accuracy - 0.05


def test_scoring_covers_every_unlabelled_row(spark, small_dir):
    scored = jobs.sales_forecast_scoring(spark, small_dir)
    raw = read_listings(spark, small_dir)
    unlabelled = raw.where(F.col("Item_Outlet_Sales").isNull() | F.isnan("Item_Outlet_Sales")).count()
    rows = scored.collect()
    assert len(rows) == unlabelled and all(r.predicted_sales >= 0 for r in rows)


def test_approx_bounds_against_exact(spark, small_dir):
    from storeshelf.sources.listings import raw_listings
    raw = raw_listings(spark, small_dir)
    exact = {r.outlet_identifier: r.n for r in raw.groupBy("outlet_identifier")
             .agg(F.count_distinct("item_identifier").alias("n")).collect()}
    for r in jobs.approx_catalog_breadth(spark, small_dir).collect():
        assert abs(r.est_items - exact[r.outlet_identifier]) <= 0.05 * exact[r.outlet_identifier]
    # Approximate medians: each is a weight of its group, within 1% of the group size of the middle rank.
    from storeshelf.operators import cleaning
    stats = cleaning.item_type_statistics(raw, approximate_median=True).collect()
    weights = {}
    for r in raw.where(F.col("item_weight").isNotNull()).select("item_type", "item_weight").collect():
        weights.setdefault(r.item_type, []).append(r.item_weight)
    for r in stats:
        ws = sorted(weights.get(r.item_type, []))
        if not ws:
            assert r.median_weight is None
            continue
        n = len(ws)
        lo = sum(1 for w in ws if w < r.median_weight) + 1
        hi = sum(1 for w in ws if w <= r.median_weight)
        mid = (n + 1) / 2
        assert r.median_weight in ws
        # An even-sized group has no value at rank (n+1)/2; half a rank is the best possible.
        tol = max(0.01 * n, 0.5)
        assert lo - tol <= mid <= hi + tol
