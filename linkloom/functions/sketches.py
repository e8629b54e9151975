"""Column expressions for HyperLogLog and Count-Min sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    hll_sketch_estimate,
    hll_union,
    lit,
    pmod,
    xxhash64,
)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count of a HyperLogLog sketch, independent of insertion order.

    A sketch that has never been merged uses a running estimate that depends on insertion order.
    A union with itself forces the estimate to be computed from the registers alone.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def count_min_cells(key: Column | str, depth: int, width: int) -> Column:
    """Return the flattened cell indices of ``key``, one per row of a Count-Min sketch."""
    return array(
        *(
            pmod(xxhash64(lit(row), key), lit(width)) + row * width
            for row in range(depth)
        )
    )
