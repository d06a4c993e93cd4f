"""Lazy chains from the catalogue tables to each modelling layer.

Each function takes the folder holding the catalogue tables and returns a
DataFrame whose plan starts at the Parquet scans, so Catalyst prunes columns
and pushes filters all the way down. Nothing here writes; the jobs in
`storeshelf.plans.refresh` decide what is stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storeshelf.operators import cleaning, models
from storeshelf.sources import listings


@dataclass
class Layers:
    """Every modelling layer of one catalogue snapshot."""

    raw: DataFrame
    clean: DataFrame
    staged: DataFrame
    dim_product: DataFrame
    dim_outlet: DataFrame
    fact: DataFrame


def layers_from_raw(raw: DataFrame, as_of_year: int = models.DEFAULT_AS_OF_YEAR,
                    approximate_median: bool = False) -> Layers:
    clean = cleaning.clean_listings(raw, approximate_median=approximate_median)
    staged = models.stage_listings(clean, as_of_year)
    products, outlets, fact = models.star_schema(staged)
    return Layers(raw, clean, staged, products, outlets, fact)


def layers(spark: SparkSession, data_dir: str, as_of_year: int = models.DEFAULT_AS_OF_YEAR) -> Layers:
    """All layers, lazily, from the snapshot table in `data_dir`."""
    return layers_from_raw(listings.raw_listings(spark, data_dir), as_of_year)
