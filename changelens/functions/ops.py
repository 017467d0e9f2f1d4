"""Operation codes of change envelopes and their normalised names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Envelope operation codes and the record type each one becomes. The connector calls an
# insert "create"; the normalised record calls it "insert".
OP_TYPES = {
    "c": "insert",
    "u": "update",
    "d": "delete",
    "r": "read",
    "t": "truncate",
}

OP_CODES = tuple(OP_TYPES)

INSERT, UPDATE, DELETE, READ, TRUNCATE = "c", "u", "d", "r", "t"


def op_type(op: Column | str) -> Column:
    """Map an operation code to its record type; unknown codes give null."""
    c = F.col(op) if isinstance(op, str) else op
    expr = None
    for code, name in OP_TYPES.items():
        expr = F.when(c == code, F.lit(name)) if expr is None else expr.when(c == code, F.lit(name))
    return expr


def op_count(op: Column | str, code: str) -> Column:
    """Aggregate: number of rows whose operation code is ``code``."""
    c = F.col(op) if isinstance(op, str) else op
    return F.count_if(c == F.lit(code))
