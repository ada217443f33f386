"""Context manager for scoped DataFrame caching."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions, and unpersist it on exit.

    Lineage is preserved, so lost partitions are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
