"""Lookups in constant tables, without a join."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(values: list, kind: str) -> Column:
    """A literal array. The optimizer parses its text once, however long it is."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def values_before(ascending: Column, size: int, x: Column, equal: bool = True) -> Column:
    """How many of the ``size`` values of an ascending array lie before ``x``, by binary search.

    With ``equal``, values equal to ``x`` count too. A NULL ``x`` gives 0.
    """
    steps = [1 << n for n in reversed(range(size.bit_length()))]
    if not steps:
        return F.lit(0)

    def forward(at: Column, step: Column) -> Column:
        value = F.get(ascending, at + step - 1)
        return F.when(value <= x if equal else value < x, at + step).otherwise(at)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), forward)
