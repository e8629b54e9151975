"""Column expressions for arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, size


def or_empty(array: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array, F.array())


def slice_after(
    array: Column | str, index: Column, length: int | None = None
) -> Column:
    """Return the elements after the zero-based ``index``, limited to ``length`` if given."""
    return F.slice(array, index + 2, size(array) if length is None else length)
