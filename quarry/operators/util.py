"""Small plan helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def side_by_side(*one_row: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates into one row.

    Each input is a global aggregate (exactly one row), so joining them on a
    constant key yields exactly one row.
    """
    keyed = [df.withColumn("_one", F.lit(1)) for df in one_row]
    return reduce(lambda a, b: a.join(b, "_one"), keyed).drop("_one")


def named(name: str) -> Column:
    """A column by its exact name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def pct(part, whole):
    """100 * part / whole as a double, null when whole is 0."""
    return F.try_divide(F.lit(100.0) * part, whole).cast("double")


def round_half_up(c, digits: int = 2):
    """Round half away from zero on the value's decimal digits (12.345 gives 12.35).

    Rounding the binary double directly would turn 35.255 into 35.25; going
    through a decimal first rounds the number as it is written.
    """
    return F.round(c.cast("decimal(38,12)"), digits).cast("double")
