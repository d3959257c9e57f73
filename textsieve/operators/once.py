"""Evaluate expensive columns exactly once per row.

Catalyst pushes a filter below the projection that defines the columns it
tests, substituting their definitions into the predicate.  For a long chain
of regular expressions over a whole document that means the chain runs once
in the filter and again in the projection, and chained stages multiply the
count.  Producing the columns through a one-row generator (``inline`` of a
one-element array of structs) stops that: a filter on generated columns is
not pushed below the generator, so the chain is evaluated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row even when later
    filters test them.  Existing columns of the same names are replaced."""
    keep = [c for c in df.columns if c not in columns]
    made = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(made)))
