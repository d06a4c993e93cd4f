"""Value handling: missing-value tokens, NaN, exact rounding to decimals.

Store files are typed by hand, so a missing value arrives as NULL, a NaN double,
or one of a handful of text tokens. Everything downstream relies on these being
turned into a real NULL exactly once, at ingest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in store files. Matching is exact:
# case-sensitive and untrimmed.
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "n/a", "#N/A", "<NA>"]


def null_if_missing_token(col: Column) -> Column:
    """NULL when the string equals one of MISSING_TOKENS exactly, else the value."""
    return F.when(col.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(col)


def null_if_nan(col: Column) -> Column:
    """NULL for a NaN double, else the value."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def to_decimal(col: Column, precision: int, scale: int) -> Column:
    """Double to DECIMAL(precision, scale) the way a SQL database stores it.

    The double is first rounded to 15 significant digits (the digits a double
    reliably carries), then to `scale` places with halves away from zero, so
    12.857499999999998 becomes 12.858 at scale 3 rather than 12.857.
    Values too large for the target type become NULL instead of failing the job.
    """
    digits15 = F.format_string("%.15g", col).try_cast("decimal(38,18)")
    return F.round(digits15, scale).try_cast(f"decimal({precision},{scale})")


def decimal_sql(column: str, precision: int, scale: int) -> str:
    """`to_decimal` of a column as SQL text."""
    digits15 = f"try_cast(format_string('%.15g', {column}) AS DECIMAL(38,18))"
    return f"try_cast(round({digits15}, {scale}) AS DECIMAL({precision},{scale}))"


def exact_mean(col: Column) -> Column:
    """Mean of the non-NULL values as exact sum / count (no intermediate rounding)."""
    return F.try_divide(F.sum(col), F.count(col))
