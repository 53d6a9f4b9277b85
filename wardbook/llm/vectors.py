"""Column expressions for embeddings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Return true if the vector is non-empty and has no null, NaN or infinite components, and false otherwise."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & all_finite, F.lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it to a long. Return null if the vector fails ``is_finite``."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(scale * x.cast("double"))),
    )
