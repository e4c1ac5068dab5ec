"""Sum numpy arrays over all partitions without gathering them in one place."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame


def summed(parts: DataFrame, length: int) -> np.ndarray:
    """Element-wise sum of the double arrays in ``parts.values`` (bytes), added up as a tree.

    The tree is as deep as keeps the arrays that reach the driver to a few dozen."""
    arrays = parts.select("values").rdd.map(lambda r: np.frombuffer(r[0]))
    depth = max(2, math.ceil(math.log(max(arrays.getNumPartitions(), 1), 32)))
    return arrays.treeAggregate(np.zeros(length), np.add, np.add, depth)
