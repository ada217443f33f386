"""Pandas UDF support for the few operations that native Spark functions cannot express."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def self_contained_pandas_udf(
    func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create a pandas UDF with its module pickled by value, so executors don't need the package."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return pandas_udf(func, return_type)
