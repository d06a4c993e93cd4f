"""Each query against its DuckDB reference SQL, as multisets of rows."""

import os

import pytest
from compare import diff, duckdb_rows
from conftest import data_root

from storeshelf.plans import jobs, queries
from storeshelf.plans.reference_sql import REFERENCE_SQL

# Query name -> library function of (spark, data_dir).
QUERY_FUNCTIONS = {
    "listing_cleaning": jobs.listing_cleaning,
    "staged_listings": queries.staged_listings,
    "dim_product": jobs.dim_product,
    "dim_outlet": jobs.dim_outlet,
    "fact_listings": jobs.fact_listings,
    "imputation_statistics": queries.imputation_statistics,
    "executive_kpis": queries.executive_kpis,
    "price_tier_breakdown": queries.price_tier_breakdown,
    "shelf_by_category": queries.shelf_by_category,
    "shelf_vs_price": queries.shelf_vs_price,
    "outlet_profile": queries.outlet_profile,
    "revenue_by_category": queries.revenue_by_category,
    "tier_by_outlet": queries.tier_by_outlet,
    "potential_by_outlet_type": queries.potential_by_outlet_type,
    "top_categories": queries.top_categories,
    "top_category_tier_mix": queries.top_category_tier_mix,
    "category_efficiency": queries.category_efficiency,
    "top_tier_insight": queries.top_tier_insight,
    "best_outlet_profile": queries.best_outlet_profile,
    "shelf_extremes": queries.shelf_extremes,
    "category_leaders": queries.category_leaders,
    "check_not_null": queries.check_not_null,
    "check_unique": queries.check_unique,
    "check_accepted_values": queries.check_accepted_values,
    "check_relationships": queries.check_relationships,
    "check_unique_grain": queries.check_unique_grain,
    "check_exact_domain": queries.check_exact_domain,
    "check_forbidden_value": queries.check_forbidden_value,
    "check_row_count": queries.check_row_count,
    "clean_quality_gate": queries.clean_quality_gate,
    "filter_equals": queries.filter_equals,
    "union_all_relations": queries.union_all_relations,
    "tier_mix_pivot": queries.tier_mix_pivot,
    "raw_listing_ingest": jobs.raw_listing_ingest,
    "incremental_listing_ingest": jobs.incremental_listing_ingest,
    "database_bulk_load": jobs.database_bulk_load,
    "database_scan": jobs.database_scan,
    "publish_layers": jobs.publish_layers,
    "dashboard_refresh": jobs.dashboard_refresh,
    "nightly_refresh": jobs.nightly_refresh,
    "outlet_attribute_conflicts": queries.outlet_attribute_conflicts,
    "item_attribute_conflicts": queries.item_attribute_conflicts,
    "model_test_suite": queries.model_test_suite,
    "change_stream_ingest": jobs.change_stream_ingest,
    "change_quarantine": jobs.change_quarantine,
    "listing_state_upsert": jobs.listing_state_upsert,
    "outlet_change_windows": jobs.outlet_change_windows,
    "fact_incremental_merge": jobs.fact_incremental_merge,
    "potential_sales_agreement": queries.potential_sales_agreement,
    "product_concentration": queries.product_concentration,
    "planogram_reallocation": queries.planogram_reallocation,
    "gate_failure_rows": queries.gate_failure_rows,
    "potential_change_breakdown": jobs.potential_change_breakdown,
}


def test_every_reference_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERY_FUNCTIONS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = QUERY_FUNCTIONS[name](spark, data_dir).collect()
    want = duckdb_rows(REFERENCE_SQL[name], data_dir)
    msg = diff(got, want)
    assert not msg, msg
