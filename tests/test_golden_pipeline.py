"""The whole chain on a small hand-built catalogue with worked-out answers.

The rows below exercise every imputation (median weight, modal size with a
tie, mean positive shelf share), a price exactly on the 70 and 140 cuts, a
product priced differently in two stores, an exact duplicate row, and a
store type with no known size.
"""

import os
from decimal import Decimal

import pytest

from storeshelf.operators import cleaning, models, reports
from storeshelf.sources.listings import read_listing_csv

GOLDEN_CSV = """Item_Identifier,Item_Weight,Item_Fat_Content,Item_Visibility,Item_Type,Item_MRP,Outlet_Identifier,Outlet_Establishment_Year,Outlet_Size,Outlet_Location_Type,Outlet_Type
I1,10.0,LF,0.10,Dairy,69.99,O1,1999,Small,Tier 1,Grocery Store
I1,,low fat,0,Dairy,70.00,O2,2004,,Tier 2,Supermarket Type1
I2,12.5,reg,0.05,Dairy,70.00,O3,1987,High,Tier 3,Supermarket Type1
I2,12.5,Regular,0.03,Dairy,71.00,O4,2002,Small,Tier 2,Supermarket Type1
I3,5.0,Low Fat,0.02,Snacks,140.00,O5,2009,,Tier 3,Supermarket Type2
I4,8.0,Regular,0.04,Snacks,139.99,O1,1999,Small,Tier 1,Grocery Store
I4,8.0,Regular,0.04,Snacks,139.99,O1,1999,Small,Tier 1,Grocery Store
I5,NaN,Low Fat,0,Snacks,200.00,O6,1985,N/A,Tier 3,Supermarket Type3
"""


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("golden")
    path = os.path.join(str(d), "snapshot-1.csv")
    with open(path, "w") as f:
        f.write(GOLDEN_CSV)
    raw = read_listing_csv(spark, path)
    clean = cleaning.clean_listings(raw)
    staged = models.stage_listings(clean, 2025)
    products, outlets, fact = models.star_schema(staged)
    return raw, clean, staged, products, outlets, fact


def test_csv_ingest_nulls_tokens(golden):
    raw = golden[0]
    rows = {(r.item_identifier, r.outlet_identifier): r for r in raw.collect()}
    assert raw.count() == 8
    assert rows[("I5", "O6")].item_weight is None          # NaN
    assert rows[("I5", "O6")].outlet_size is None          # 'N/A' token
    assert rows[("I1", "O2")].item_weight is None          # blank
    assert raw.columns[0] == "item_identifier" and raw.columns[-1] == "source_file"
    assert rows[("I1", "O1")].source_file.endswith("snapshot-1.csv")


def test_fact_rows(golden):
    fact = golden[5]
    got = {(r.item_id, r.outlet_id): (r.item_weight_kg, r.item_shelf_fraction, r.price_tier,
                                      r.weighted_revenue_potential) for r in fact.collect()}
    D = Decimal
    assert got == {
        ("I1", "O1"): (D("10.000"), D("0.1000"), "Budget", D("6.9990")),
        ("I1", "O2"): (D("12.500"), D("0.0600"), "Budget", D("4.2000")),
        ("I2", "O3"): (D("12.500"), D("0.0500"), "Mid-Range", D("3.5000")),
        ("I2", "O4"): (D("12.500"), D("0.0300"), "Mid-Range", D("2.1300")),
        ("I3", "O5"): (D("5.000"), D("0.0200"), "Premium", D("2.8000")),
        ("I4", "O1"): (D("8.000"), D("0.0400"), "Mid-Range", D("5.5996")),
        ("I5", "O6"): (D("8.000"), D("0.0333"), "Premium", D("6.6600")),
    }


def test_outlet_sizes(golden):
    outlets = {r.outlet_id: r.outlet_size for r in golden[4].collect()}
    assert outlets["O2"] == "High"      # tie between High and Small goes to the smaller
    assert outlets["O5"] == "N/A"       # no size known for the store type
    assert outlets["O6"] == "N/A"       # its size was the token 'N/A', and no other Type3 store


def test_reports(golden):
    _, _, _, products, outlets, fact = golden
    k = reports.executive_kpis(fact, products).collect()[0]
    assert (k.total_skus, k.total_outlets, k.total_potential, k.pct_premium, k.pct_budget,
            k.total_categories) == (5, 6, 32.0, 28.6, 28.6, 2)
    tiers = [tuple(r) for r in reports.price_tier_breakdown(fact).collect()]
    assert tiers == [("Budget", 1, 11.0, 70.0), ("Mid-Range", 2, 11.0, 93.66), ("Premium", 2, 9.0, 170.0)]
    base = reports.base_reports(fact, products, outlets)
    derived = reports.derived_reports(base)
    eff = {r.item_category: (r.total_potential, r.efficiency) for r in derived["category_efficiency"].collect()}
    assert eff == {"Dairy": (17.0, 8.5), "Snacks": (15.0, 5.0)}
    top = derived["top_tier_insight"].collect()[0]
    assert (top.price_tier, top.revenue_potential, top.budget_pct) == ("Budget", 11.0, 20.0)
