"""Approximate aggregates that use small, mergeable sketches to avoid shuffling all values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, percentile_approx, xxhash64

from vitalpanel.functions.columns import ColumnOrName

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def distinct_sketch(value: ColumnOrName) -> Column:
    """Build a HyperLogLog sketch of a non-null column.

    The values are hashed first, because the sketch would otherwise skip empty strings.
    """
    return hll_sketch_agg(xxhash64(value), _HLL_LG_CONFIG_K)


def approx_quantiles(value: ColumnOrName, quantiles: Iterable[float]) -> Column:
    """Return an array of approximate quantiles, each an actual value from the column."""
    return percentile_approx(value, list(quantiles), _QUANTILE_ACCURACY)
