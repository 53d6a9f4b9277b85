"""Expressions for parsing and validating CSV text stored in a column.

Spark's CSV reader expects one schema for all files and silently repairs malformed quoting. Downloads vary
in schema and must be rejected when malformed, so they are parsed with regular expressions instead. All
quantifiers are possessive, so matching runs in linear time without growing the stack.

CSV dialect: fields are comma-delimited; double-quoted fields may contain commas, line breaks and doubled
quotes; records end in LF or CRLF; empty lines are skipped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = '(?:"[^"]*+")++'
_FIELD_PATTERN = rf'(?>{_QUOTED_FIELD_PATTERN}|[^",\r\n]*+)'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|{_QUOTED_FIELD_PATTERN})++'
_BYTE_ORDER_MARK = "\ufeff"


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def has_no_record(text: Column) -> Column:
    return text.isNull() | text.rlike(r"\A(?:\r?\n)*+\z")


def has_odd_quotes(line: Column) -> Column:
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def is_well_formed(text: Column, max_fields: Column) -> Column:
    """Check that all quoting is valid and no record has more than ``max_fields`` fields."""
    pattern = F.format_string(
        rf"\A(?:{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,%d}}+(?:\r?\n|\z))*+\z",
        max_fields - 1,
    )
    return F.regexp_like(text, pattern)


def extract_first_record(text: Column) -> Column:
    return F.regexp_extract(text, _RECORD_PATTERN, 0)


def records(text: Column) -> Column:
    """Split well-formed CSV text into records, including the header, without line terminators."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes so callers only ``unquote`` the fields they use."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ",", -1)
    )


def unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
