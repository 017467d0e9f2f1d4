"""Documents in ascending order of their ids, in parts that tasks can work on apart."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_PARTS = 4096
PART_ROWS = 2000
NO_ID = -(1 << 63)


class IdParts:
    """Splits the range of ``doc_id`` into parts of about ``part_rows`` rows; a very large
    table has 4,096 longer parts. Null ids come first."""

    def __init__(self, docs: DataFrame, part_rows: int = PART_ROWS):
        shares = [i / MOST_PARTS for i in range(1, MOST_PARTS)]
        ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
        rows, first, points = docs.agg(
            F.count(F.lit(1)), F.min(ids),
            F.percentile_approx(ids, shares, 10 * MOST_PARTS)).first()
        count = min(MOST_PARTS, rows // part_rows + 1)
        points = [points[i * MOST_PARTS // count - 1] for i in range(1, count)] if rows else []
        self.first_id = first
        self.starts = sorted({p for p in points if p != first})

    def part(self, doc_id: str = "doc_id") -> Column:
        """The number of the part that holds an id."""
        starts = np.array(self.starts, np.int64)

        @F.pandas_udf("int")
        def find(ids: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(starts, ids.to_numpy(), side="right").astype(np.int32))

        return find(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)))
