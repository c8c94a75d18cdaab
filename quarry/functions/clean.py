"""Cleaning and typing expressions for user records.

Each function maps one text column to one typed column, so a whole record is
cleaned by a single ``select`` that never drops a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import DECIMAL_RE, INTEGER_RE, ISO_DATE_RE, ISO_DATETIME_RE, strip_ws

# Flag texts read as true after trimming and lower-casing; anything else is false.
TRUE_TOKENS = ["1", "true", "t", "yes", "y", "active"]

# Date forms tried in order, as (shape guard, Spark pattern) pairs; the first
# form that yields a valid date wins and any time of day is dropped.
DATE_FORMS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
    (r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{4}$", "MMM d yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
]


def clean_key(c: Column) -> Column:
    """Key text without surrounding white space; empty becomes null; 42.0 stays 42.0."""
    t = strip_ws(c)
    return F.when(t != "", t)


def parse_whole_number(c: Column) -> Column:
    """Trimmed decimal text truncated toward zero; null when unreadable."""
    t = strip_ws(c)
    d = F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))
    return F.when(~F.isnan(d), d.try_cast("int"))


def clean_age(c: Column, default: int = 0) -> Column:
    """Whole-number age; null, NaN or unreadable text gives the default."""
    return F.coalesce(parse_whole_number(c), F.lit(default))


def parse_date(c: Column) -> Column:
    """The first configured date form that gives a valid date, else null."""
    t = strip_ws(c)
    # Month names are matched in any case by capitalising the text first.
    named = F.initcap(F.lower(t))
    tries = []
    for guard, pattern in DATE_FORMS:
        source = named if "MMM" in pattern else t
        parsed = F.try_to_timestamp(source, F.lit(pattern))
        tries.append(F.when(t.rlike(guard), F.to_date(parsed)))
    return F.coalesce(*tries)


def clean_flag(c: Column) -> Column:
    """True when the trimmed, lower-cased text is a true token; false otherwise, null included."""
    return F.coalesce(F.lower(strip_ws(c)).isin(TRUE_TOKENS), F.lit(False))


def repair_integer(c: Column) -> Column:
    """Evolution repair to integer: readable decimal text truncated, otherwise 0."""
    return clean_age(c, 0)


def repair_boolean(c: Column) -> Column:
    """Evolution repair to boolean: exactly true, false, 1 or 0; anything else null."""
    return (
        F.when(c.isin("true", "1"), F.lit(True))
        .when(c.isin("false", "0"), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def detect_value_type(t: Column) -> dict[str, Column]:
    """Boolean tests of one trimmed value against each inferred logical type."""
    return {
        "integer": t.rlike(INTEGER_RE),
        "float": t.rlike(DECIMAL_RE),
        "boolean": F.lower(t).isin("true", "false"),
        "date": t.rlike(ISO_DATE_RE) & F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).isNotNull(),
        "datetime": t.rlike(ISO_DATETIME_RE)
        & F.try_to_timestamp(F.regexp_replace(t, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(),
    }


TYPE_ORDER = ["integer", "float", "boolean", "date", "datetime"]


def parses_as(t: Column, logical_type: Column) -> Column:
    """Whether a trimmed value parses as a contract logical type (any text for string)."""
    tests = detect_value_type(t)
    return (
        F.when(logical_type == "integer", tests["integer"])
        .when(logical_type == "float", tests["float"])
        .when(logical_type == "boolean", tests["boolean"])
        .when(logical_type == "date", tests["date"])
        .when(logical_type == "datetime", tests["datetime"])
        .otherwise(F.lit(True))
    )
