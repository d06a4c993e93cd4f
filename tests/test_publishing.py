"""Tables that replace each other, and the names under which other sessions find them.

The catalogue rows are made up for the tests.
"""

import os

import pytest
from conftest import data_root
from pyspark.sql import functions as F
from test_jobs import SOURCE_DDL, bag, listing

from storeshelf.operators import quality
from storeshelf.plans import jobs
from storeshelf.plans.marts import layers_from_raw
from storeshelf.sources import catalog, tables
from storeshelf.sources.listings import normalize_raw, read_listing_csv, read_listings, read_rule_catalog

NAMES = ["stg_sales", "dim_product", "dim_outlet", "fact_sales"]


def clean_rows(spark, items, outlets=("s1",)):
    return normalize_raw(spark.createDataFrame([listing(i, o, "f") for i in items for o in outlets], SOURCE_DDL))


def published(spark, database):
    other = spark.newSession()
    return {n: bag(other.table(f"{database}.{n}")) for n in NAMES}


def broken(clean, column="item_mrp"):
    return clean.withColumn(column, F.raise_error(F.lit("disk gone")).cast(clean.schema[column].dataType))


def test_tables_with_new_columns_take_over_their_names(spark, tmp):
    for df in (spark.range(2), spark.range(3).withColumn("b", F.lit("x"))):
        catalog.publish_relations(spark, tmp, "columns", {"t": df}, {"v": "SELECT count(*) AS n FROM {database}.t"})
        assert bag(spark.newSession().table("columns.t")) == bag(df)
    assert spark.newSession().table("columns.v").first().n == 3


def test_failed_refresh_keeps_the_old_table(spark, tmp):
    old = clean_rows(spark, "ab")
    tables.full_refresh(old, f"{tmp}/t", expected_rows=2)
    with pytest.raises(Exception, match="disk gone"):
        tables.full_refresh(broken(old), f"{tmp}/t")
    with pytest.raises(tables.LoadMismatchError, match="expected 3 rows, loaded 1"):
        tables.full_refresh(old.limit(1), f"{tmp}/t", expected_rows=3)
    assert bag(tables.read_current(spark, f"{tmp}/t")) == bag(old)
    tables.full_refresh(tables.read_current(spark, f"{tmp}/t").limit(1), f"{tmp}/t")  # a table can replace itself
    assert tables.read_current(spark, f"{tmp}/t").count() == 1


def csv_file(path, text):
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(text)
    return str(path)


@pytest.mark.parametrize("row, problem", [("A,1,2", ""), ("A", ""), ("A,1.5kg", "item_mrp is no number: 1.5kg"),
                                          ("A,12d", "item_mrp is no number: 12d")])
def test_malformed_csv_rows_fail_the_job(spark, tmp_path, row, problem):
    path = csv_file(tmp_path / "bad.csv", f"Item_Identifier,Item_MRP\nB,2\n{row}\n")
    with pytest.raises(Exception, match=problem):
        read_listing_csv(spark, path).collect()


def test_csv_without_header_fails_the_job(spark, tmp_path):
    with pytest.raises(Exception, match="no header"):
        read_listing_csv(spark, csv_file(tmp_path / "bad.csv", "A,2\nB,3\n")).collect()


def test_published_relations_pass_the_same_tests_as_fresh_ones(spark):
    data = os.path.join(data_root(), "sf0.001")
    fresh = layers_from_raw(normalize_raw(read_listings(spark, data, "listings_audited")))
    want = quality.model_test_suite({"stg_sales": fresh.staged, "dim_product": fresh.dim_product,
                                     "dim_outlet": fresh.dim_outlet, "fact_sales": fresh.fact},
                                    read_rule_catalog(spark, data))
    assert bag(jobs.model_test_suite_published(spark, data)) == bag(want)
