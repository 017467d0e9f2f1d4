"""Joins against small dimension-like sides (settings, registries).

A broadcast is used only after the small side's row count has been measured and found
under a bound; otherwise the join is left to a shuffle join, where adaptive execution
still converts it to a broadcast when the measured size allows and splits skewed
partitions of the large side.

Use this for small sides read from their own tables. A small side derived from the large
input (a summary of the same log) is left to adaptive execution, which measures it when
its stage completes; counting it up front would compute the large input twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every task.
MAX_BROADCAST_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | Column, how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its size is proven small.

    Counting the small side costs one job over it; the bound keeps the broadcast's memory
    fixed however large ``big`` grows.
    """
    n = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on=on if isinstance(on, Column) else list(on), how=how)
