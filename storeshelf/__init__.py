"""storeshelf: retail catalogue analytics on Spark.

Loads product-by-store catalogue snapshots, cleans them with label normalisation
and group-wise imputation, models them as a star schema, checks declarative
data-quality rules, profiles the raw data and serves merchandising reports.
Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one plan per job.
"""

__version__ = "0.1.0"
