"""Parsing comma-separated records held in a string column, JVM-side.

Records use ``,`` between fields, ``"`` to quote a field and ``""`` for a
quote inside a quoted field.  An unquoted empty field is NULL and a quoted
empty field (``""``) is the empty string.  Splitting is one
``regexp_extract_all`` per line, so it runs inside the executors without a
Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcube.layout import SOURCE_COLUMNS, TEXT_LIMITS

# One field: a quoted run (with "" escapes) up to a comma or the line end, or
# else a run without commas, in which a stray quote is ordinary text.  It
# starts at the line start or after a comma, which keeps empty fields
# countable.  No part gives characters back, so long fields need no deep stack.
CSV_FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'

# A whole number, blanks allowed around it.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# A plain decimal number (no exponent, no NaN), blanks allowed around it.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def csv_tokens(line: Column) -> Column:
    """Array of the raw field tokens of ``line`` (quoted tokens keep their quotes)."""
    return F.regexp_extract_all(line, F.lit(CSV_FIELD_PATTERN), 1)


def unquote(token: Column) -> Column:
    """Field value of a raw token: NULL if unquoted empty, quotes removed otherwise."""
    quoted = token.startswith('"')
    inner = F.regexp_replace(token.substr(F.lit(2), F.length(token) - F.lit(2)), '""', '"')
    return (
        F.when(token.isNull() | (token == ""), F.lit(None).cast("string"))
        .when(quoted, inner)
        .otherwise(token)
    )


def field_values(tokens: Column) -> Column:
    """Array of unquoted field values of a token array."""
    return F.transform(tokens, unquote)


def record_values(line: Column) -> Column:
    """Array of the unquoted field values of ``line``; only lines with quotes need the full pattern."""
    plain = F.transform(F.split(line, ","), lambda v: F.nullif(v, F.lit("")))
    return F.when(line.contains('"'), field_values(csv_tokens(line))).otherwise(plain)


def field_value(values: Column, position: int) -> Column:
    """Value of the 0-based field ``position`` of a value array (NULL if the record is shorter)."""
    return F.get(values, position)


def typed_value(value: Column, sql_type: str) -> Column:
    """Convert a field value to its declared type; NULL where it does not convert.

    Integers must be whole numbers in range; decimals must be plain numbers
    and fit the precision after rounding half away from zero to the scale.
    """
    if sql_type == "string":
        return value
    pattern = INTEGER_PATTERN if sql_type in ("int", "bigint") else DECIMAL_PATTERN
    return F.when(value.rlike(pattern), value.try_cast(sql_type))


def field_is_bad(name: str, value: Column, sql_type: str) -> Column:
    """True when a non-NULL field value cannot be stored in its column."""
    if sql_type == "string":
        limit = TEXT_LIMITS.get(name)
        if limit is None:
            return F.lit(False)
        return F.coalesce(F.length(value) > F.lit(limit), F.lit(False))
    return value.isNotNull() & typed_value(value, sql_type).isNull()


def typed_record(values: Column) -> list[Column]:
    """The 25 typed source columns of a record's value array, named as in the layout."""
    return [
        typed_value(field_value(values, i), t).alias(name)
        for i, (name, t) in enumerate(SOURCE_COLUMNS)
    ]


def coerce_types(df, types: dict[str, str]):
    """Convert text columns of ``df`` to ``types`` (layout type names) with the strict rules above."""
    return df.select(*[
        typed_value(F.col(c), types[c]).alias(c) if c in types else F.col(c) for c in df.columns
    ])
