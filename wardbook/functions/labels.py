"""Canonical labels for categorical values that are spelled inconsistently in the sources."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.cells import cell_rule, squeeze, tidy

# Maps known ownership variants to canonical labels. Unmapped values pass through.
OWNERSHIP_LABELS = {
    "Government-Hospital District or Authority": "Government - Hospital District or Authority",
    "Government-Local": "Government - Local",
    "Government-State": "Government - State",
    "Government-Federal": "Government - Federal",
    "Government Federal": "Government - Federal",
    "Voluntary non-profit - Private": "Voluntary Non-Profit - Private",
    "Voluntary non-profit-Private": "Voluntary Non-Profit - Private",
    "Voluntary non-profit - Church": "Voluntary Non-Profit - Church",
    "Voluntary non-profit-Church": "Voluntary Non-Profit - Church",
    "Voluntary non-profit - Other": "Voluntary Non-Profit - Other",
    "Voluntary non-profit-Other": "Voluntary Non-Profit - Other",
}


def look_up(key: Column, mapping: Mapping) -> Column:
    """Look up each key in a small, static mapping, returning null for missing keys."""
    if not mapping:
        return F.lit(None)
    map_col = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return F.try_element_at(map_col, key)


def normalize_label(cell: Column, labels: Mapping[str, str]) -> Column:
    """Normalize whitespace, then map the value to its canonical label, if any. Matching is case-sensitive."""
    cleaned = tidy(squeeze(cell))
    return F.coalesce(look_up(cleaned, labels), cleaned)


@cell_rule
def ownership_label(cell: Column) -> Column:
    return normalize_label(cell, OWNERSHIP_LABELS)
