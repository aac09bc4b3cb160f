"""Column expressions shared by the operators. All are built-in Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named levels of the pricing code: 0, 1, 2 and 4 have names, other codes
# pass through as their decimal digits.
PRICING_LEVELS = {0: "strat0", 1: "strat1", 2: "strat2", 4: "strat4"}

# A plain decimal number: optional minus sign, digits, optional point and digits.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

# Exact money arithmetic: sums run in decimal so that partitioning and
# summation order cannot change a total.
MONEY = "decimal(38,10)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_pricing(code: Column | str) -> Column:
    """Pricing code to its level name; unknown codes become text, null stays null."""
    code = col(code)
    mapping = F.create_map(*[x for k, v in PRICING_LEVELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, code), code.cast("string"))


def trimmed(text: Column | str) -> Column:
    """Text without white space of any kind at either end."""
    return F.regexp_replace(col(text), r"^\s+|\s+$", "")


def is_plain_decimal(text: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number (no commas, no NA)."""
    return F.coalesce(trimmed(text).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def exact_sum(c: Column | str) -> Column:
    """Sum in decimal, returned as double; 0 when there is nothing to sum."""
    return F.coalesce(F.sum(col(c).cast(MONEY)), F.lit(0).cast(MONEY)).cast("double")


def sample_std_or_zero(c: Column | str) -> Column:
    """Sample standard deviation, 0 when there are fewer than two values."""
    return F.coalesce(F.stddev_samp(col(c)), F.lit(0.0))


def nan_to_null(c: Column | str) -> Column:
    """Floating NaN becomes SQL NULL, so that it counts as missing everywhere."""
    c = col(c)
    return F.when(~F.isnan(c), c)
