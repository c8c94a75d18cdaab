"""Text-level column expressions: CSV field splitting, null tokens and number shapes.

Everything here builds JVM-side ``Column`` expressions, so parsing runs inside
whole-stage code generation instead of a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that the CSV reader treats as missing (the pandas default NA set),
# compared exactly: case matters and no trimming happens.
NULL_TOKENS = [
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# One CSV field and the separator after it. A field is either quoted (doubled
# quotes inside) or runs to the next comma; possessive quantifiers keep the
# match linear in the line length, so long lines cannot exhaust the stack.
CSV_FIELD_RE = r'("(?:[^"]++|"")*+"|(?:[^,"][^,]*+)?)(,|$)'

INTEGER_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOOLEAN_RE = r"^(?i)(true|false)$"
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
BLANK_RE = r"^\s*$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, carriage returns, new lines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def collapse_ws(c: Column) -> Column:
    """Collapse each run of white space to one space and trim the ends."""
    return strip_ws(F.regexp_replace(c, r"\s+", " "))


def normalise_line(line: Column, line_no: Column) -> Column:
    """Drop a byte order mark at the start of a file and a trailing carriage return."""
    no_bom = F.when(line_no == 1, F.regexp_replace(line, "^\ufeff", "")).otherwise(line)
    return F.regexp_replace(no_bom, "\r$", "")


def is_blank(c: Column) -> Column:
    """Whether a line holds only white space."""
    return c.rlike(BLANK_RE)


def quote_count(c: Column) -> Column:
    """Number of double-quote characters in a text."""
    return F.length(c) - F.length(F.regexp_replace(c, '"', ""))


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and turn a doubled quote into one."""
    n = F.length(field)
    quoted = field.startswith('"') & field.endswith('"') & (n >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), n - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def _raw_fields(line: Column) -> Column:
    """The fields of one CSV line as written (quotes kept).

    Lines without quotes are split on commas directly. Otherwise the field
    pattern is matched repeatedly; the scan ends with an empty match at the end
    of the line, which is a real (empty) last field only when the line ends
    with a separator.
    """
    fields = F.regexp_extract_all(line, F.lit(CSV_FIELD_RE), 1)
    seps = F.regexp_extract_all(line, F.lit(CSV_FIELD_RE), 2)
    n = F.size(fields)
    ends_open = (n >= 2) & (F.element_at(seps, n - 1) == "")
    tokenised = F.when(ends_open, F.slice(fields, 1, n - 1)).otherwise(fields)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(tokenised)


def split_csv(line: Column) -> Column:
    """Split one CSV line into its unquoted fields (white space kept)."""
    return F.transform(_raw_fields(line), unquote)


def raw_field_count(line: Column) -> Column:
    """Number of CSV fields in a line."""
    return F.size(_raw_fields(line))


def null_if_token(value: Column) -> Column:
    """Map the empty field and the reader's null tokens to null."""
    return F.when((value == "") | value.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def field_at(fields: Column, header: Column, name: str) -> Column:
    """The value under a header name, null when the header lacks it or the row is short."""
    idx = F.array_position(header, F.lit(name)).cast("int")
    return F.when(idx > 0, null_if_token(F.try_element_at(fields, idx)))


def as_decimal(c: Column) -> Column:
    """Trimmed text read as a double when it is a decimal number, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))


def suffix_of(path: Column) -> Column:
    """Text after the last dot of a path, null when the name has no dot."""
    name = F.substring_index(path, "/", -1)
    return F.when(name.contains("."), F.substring_index(name, ".", -1))
