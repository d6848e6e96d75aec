"""Plan-shaping helpers.

Catalyst pushes filters below projections by substituting the projected
expressions into the filter.  For a costly chain of derived columns (a split,
then regular expressions on each piece, then a timestamp built from the parsed
number) that substitution makes every row evaluate the chain once per
reference.  :func:`compute_once` puts derived columns behind a ``Generate``
(``inline`` of a one-element array): filters on them stay above it, each row
computes them exactly once, and the plan stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row."""
    fields = [expr.alias(name) for name, expr in columns.items()]
    keep = [F.col(c) for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))
