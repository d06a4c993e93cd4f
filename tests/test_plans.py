"""Physical-plan properties that matter at scale."""

import os
import re

import pytest
from conftest import data_root

from storeshelf.plans import queries


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small):
    plan = executed(queries.price_tier_breakdown(spark, small))
    schemas = set(re.findall(r"ReadSchema: struct<([^>]*)>", plan))
    assert schemas and all("Item_Outlet_Sales" not in s and "source_file" not in s for s in schemas)
