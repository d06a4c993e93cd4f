"""Retail label rules: fat-content spellings, price tiers, store formats, surrogate keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fat-content spellings that cleaning maps to the canonical label (exact match).
FAT_LABEL_MAP = {"LF": "Low Fat", "low fat": "Low Fat", "reg": "Regular"}

FAT_LABELS = ["Low Fat", "Regular"]
OUTLET_TYPES = ["Grocery Store", "Supermarket Type1", "Supermarket Type2", "Supermarket Type3"]
OUTLET_TIERS = ["Tier 1", "Tier 2", "Tier 3"]
PRICE_TIERS = ["Budget", "Mid-Range", "Premium"]

# Price bands: below 70 is Budget, below 140 Mid-Range, everything else Premium.
PRICE_TIER_CUTS = [(70, "Budget"), (140, "Mid-Range")]
PRICE_TIER_DEFAULT = "Premium"

# Store format rank: small formats first; any other label ranks 0.
OUTLET_TYPE_RANKS = [
    ("Grocery Store", 1),
    ("Supermarket Type1", 2),
    ("Supermarket Type2", 3),
    ("Supermarket Type3", 4),
]


def map_values(col: Column, mapping: dict[str, str]) -> Column:
    """Replace values found in `mapping` (exact match); others pass through."""
    expr = None
    for src, dst in mapping.items():
        expr = (F.when(col == src, F.lit(dst)) if expr is None
                else expr.when(col == src, F.lit(dst)))
    return col if expr is None else expr.otherwise(col)


def price_tier(price: Column, cuts=PRICE_TIER_CUTS, default: str = PRICE_TIER_DEFAULT) -> Column:
    """Band a price: the first cut it is below, else `default` (NULL included)."""
    expr = reduce(lambda acc, cut: acc.when(price < cut[0], F.lit(cut[1])),
                  cuts[1:], F.when(price < cuts[0][0], F.lit(cuts[0][1])))
    return expr.otherwise(F.lit(default))


def outlet_type_rank(outlet_type: Column, ranks=OUTLET_TYPE_RANKS) -> Column:
    """Format rank of a store type by exact match; anything else (NULL too) is 0."""
    expr = reduce(lambda acc, r: acc.when(outlet_type == r[0], F.lit(r[1])),
                  ranks[1:], F.when(outlet_type == ranks[0][0], F.lit(ranks[0][1])))
    return expr.otherwise(F.lit(0)).cast("int")


def surrogate_key(*cols: Column, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the natural key; parts joined by `sep`; NULL if any part is NULL."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(c.cast("string"))
    return F.md5(F.concat(*parts))
