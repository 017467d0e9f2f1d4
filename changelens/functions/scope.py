"""Capture scope: which database, schemas and tables a capture job reads.

A capture setting names one database, a list of schema patterns and a list of
``schema.table`` patterns. Patterns are regular expressions matched against the whole
name (anchored at both ends) without regard to case, the way the connector applies them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


def anchored(pattern: str) -> str:
    """Case-insensitive regex that must match the whole text."""
    return f"(?i)^(?:{pattern})$"


def matches_any(value: Column, patterns: list[str]) -> Column:
    """True when ``value`` fully matches one of ``patterns``."""
    if not patterns:
        return F.lit(False)
    return value.rlike(anchored("|".join(f"(?:{p})" for p in patterns)))


@dataclass(frozen=True)
class CaptureScope:
    """One capture setting: a database, schema patterns and table patterns.

    ``tables=None`` captures every table of the matched schemas.
    """

    database: str | None = None
    schemas: list[str] = field(default_factory=lambda: ["public"])
    tables: list[str] | None = field(default_factory=lambda: ["public.*"])

    def predicate(self, database: Column | str = "database", schema: Column | str = "schema_name",
                  table: Column | str = "table") -> Column:
        db = F.col(database) if isinstance(database, str) else database
        sc = F.col(schema) if isinstance(schema, str) else schema
        tb = F.col(table) if isinstance(table, str) else table
        cond = matches_any(sc, self.schemas)
        if self.tables is not None:
            cond = cond & matches_any(F.concat_ws(".", sc, tb), self.tables)
        if self.database is not None:
            cond = (db == F.lit(self.database)) & cond
        return cond


# The default capture scope of the report and burst jobs: schema public, every table in it.
PUBLIC_SCOPE = CaptureScope(database=None, schemas=["public"], tables=["public.*"])


def apply_scope(changes, scope: CaptureScope | None):
    """Keep the changes inside ``scope`` (all of them when ``scope`` is None)."""
    return changes if scope is None else changes.where(scope.predicate())


def regex_full_match(value: Column, pattern_list: Column) -> Column:
    """Row-wise scope test where the comma-separated patterns come from a column.

    Each trimmed entry is used as an anchored, case-insensitive regex; the value matches
    when any entry matches. Evaluated in the JVM with higher-order functions.
    """
    entries = F.filter(F.transform(F.split(pattern_list, ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", "")),
                       lambda p: F.length(p) > 0)
    return F.exists(entries, lambda p: F.regexp_like(value, F.concat(F.lit("(?i)^(?:"), p, F.lit(")$"))))
