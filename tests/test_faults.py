"""Inputs that once gave wrong answers or hid a failure. All rows are made up for the tests."""

import statistics

import pytest

from storeshelf.operators import  quality
from storeshelf.operators.quantiles import exact_quantiles
from storeshelf.sources.listings import read_listing_csv


def test_csv_with_quotes_and_line_breaks(spark, tmp):
    with open(f"{tmp}/f.csv", "w") as f:
        f.write('Item_Identifier,Item_Type,Item_MRP\nA,"Snacks ""big"", x",1.5\nB,"two\nlines",2.5\n')
    rows = sorted((r.item_identifier, r.item_type, r.item_mrp) for r in read_listing_csv(spark, f"{tmp}/f.csv").collect())
    assert rows == [("A", 'Snacks "big", x', 1.5), ("B", "two\nlines", 2.5)]


def test_unknown_rule_is_an_error(spark):
    rules = [quality.Rule(1, "t", "a", "not_nul", None, None, None)]
    with pytest.raises(ValueError, match="not_nul"):
        quality.run_rules({"t": spark.range(1).withColumnRenamed("id", "a")}, rules)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_quartiles_do_not_depend_on_a_reused_shuffle(spark, reuse):
    values = [((i * 7919) % 1009) / 7 for i in range(800)]
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = exact_quantiles(spark.createDataFrame([(v,) for v in values], "x double"), "x", [0.25, 0.5, 0.75])
        assert [r.value for r in got.orderBy("p").collect()] == pytest.approx(
            statistics.quantiles(values, n=4, method="inclusive"))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
