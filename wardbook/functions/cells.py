"""Rules for cleaning raw text cells and parsing them into nulls, identifiers, numbers, codes and flags."""

import math
import re
from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null in any column. Matched exactly, before trimming.
MISSING_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Sentinel strings that publishers use for withheld numeric values.
PLACEHOLDER_TOKENS = ("", "Not Available", "Not Applicable", "N/A", "Too Few to Report")

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ID_WIDTH = 6

_NUMBER_PATTERN = (
    r"(?U)\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_TRAILING_PARENTHESES_PATTERN = r"\(([^()]*+)\)\z"
_NON_ALPHANUMERIC_PATTERN = "[^A-Za-z0-9]+"

# Fast-path patterns: nearly all values are already clean, and checking is several times cheaper than cleaning.
_CLEAN_NUMBER_PATTERN = r"\A-?[0-9]++\.?+[0-9]*+\z"
_CLEAN_SLUG_PATTERN = r"\A[A-Z0-9]++(?:_[A-Z0-9]++)*+\z"


def cell_rule(rule: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate a rule to accept either a Column or a column name.

    Building an expression takes dozens of JVM calls, so expressions built from column names are cached.
    """

    @lru_cache(maxsize=1024)
    def apply_by_name(name: str, **kwargs) -> Column:
        return rule(F.col(name), **kwargs)

    @wraps(rule)
    def wrapper(cell: Column | str, **kwargs) -> Column:
        return (
            apply_by_name(cell, **kwargs)
            if isinstance(cell, str)
            else rule(cell, **kwargs)
        )

    return wrapper


@cell_rule
def present(cell: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~cell.isin(*MISSING_TOKENS), cell)


@cell_rule
def strip(cell: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. By default, ``trim`` removes only spaces."""
    return F.btrim(cell, F.lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


@cell_rule
def tidy(cell: Column) -> Column:
    """Trim whitespace, returning null if the result is empty or the string ``nan``."""
    return F.nullif(empty_to_null(strip(cell)), F.lit("nan"))


@cell_rule
def squeeze(cell: Column) -> Column:
    """Collapse each run of Unicode whitespace into a single space."""
    return F.regexp_replace(cell, r"(?U)\s+", " ")


@cell_rule
def padded_id(cell: Column, *, width: int = ID_WIDTH) -> Column:
    """Trim an identifier and left-pad it with zeros to ``width`` without truncating. Return null if blank."""
    trimmed = strip(cell)
    padded = F.when(F.length(trimmed) >= width, trimmed).when(
        trimmed != "", F.lpad(trimmed, width, "0")
    )
    return F.when(cell.rlike(rf"\A\w{{{width},}}+\z"), cell).otherwise(padded)


@cell_rule
def in_final_parentheses(cell: Column) -> Column:
    """Extract ``ID`` from a value like ``NAME (EAST) (ID)``, or an empty string if there is no such suffix."""
    return F.regexp_extract(strip(cell), _TRAILING_PARENTHESES_PATTERN, 1)


@cell_rule
def before_final_parentheses(cell: Column) -> Column:
    """Extract ``NAME (EAST)`` from a value like ``NAME (EAST) (ID)``."""
    return strip(F.regexp_replace(strip(cell), _TRAILING_PARENTHESES_PATTERN, ""))


@cell_rule
def number(cell: Column) -> Column:
    """Parse the value as a finite double, returning null if it is invalid.

    A plain cast would also accept ``1d``, ``0x1p3``, ``NaN`` and ``inf``, so the format is validated first.
    """
    parsed = (
        F.when(cell.rlike(_CLEAN_NUMBER_PATTERN), cell)
        .when(cell.rlike(_NUMBER_PATTERN), strip(cell))
        .try_cast("double")
    )
    return F.nullif(F.nullif(parsed, F.lit(math.inf)), F.lit(-math.inf))


@cell_rule
def slug(text: Column) -> Column:
    """Uppercase the ASCII alphanumeric tokens and join them with ``_``. Return null if there are none."""
    slugified = F.upper(
        F.btrim(F.regexp_replace(text, _NON_ALPHANUMERIC_PATTERN, "_"), F.lit("_"))
    )
    return F.when(text.rlike(_CLEAN_SLUG_PATTERN), text).when(
        text.rlike("[A-Za-z0-9]"), slugified
    )


def slugify_name(name: str) -> str:
    """Apply the ``slug`` normalization to a driver-side string, such as a column header."""
    return "_".join(filter(None, re.split(_NON_ALPHANUMERIC_PATTERN, name))).upper()


@cell_rule
def letters_and_digits(text: Column) -> Column:
    """Return only the ASCII letters and digits, uppercased, or null if there are none."""
    return empty_to_null(F.upper(F.regexp_replace(text, _NON_ALPHANUMERIC_PATTERN, "")))


@cell_rule
def phone_digits(text: Column) -> Column:
    """Normalize a phone number to ten digits. Return null for other lengths and placeholders such as all zeros."""
    digits = F.regexp_replace(text, "[^0-9]+", "")
    return empty_to_null(F.regexp_extract(digits, r"\A(?!(.)\1{9})[0-9]{10}\z", 0))


@cell_rule
def calendar_date(cell: Column) -> Column:
    """Parse a date in MM/DD/YYYY or YYYY-MM-DD format, returning null for anything else."""
    iso_date = F.regexp_replace(
        strip(cell), r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2"
    )
    return F.regexp_extract(
        iso_date, r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z", 0
    ).try_cast("date")


@cell_rule
def yes_no(cell: Column) -> Column:
    """Map exactly ``Yes`` to 1, exactly ``No`` to 0 and anything else to null."""
    return F.when(cell == "Yes", 1).when(cell == "No", 0)
