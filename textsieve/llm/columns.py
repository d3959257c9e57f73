"""Keep an operator's working columns apart from those of its input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def numbered(docs: DataFrame) -> tuple[DataFrame, Callable[[str], str]]:
    """``docs`` with its columns named by number, and a function that gives a
    column's new name."""
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names.__getitem__
