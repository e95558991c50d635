"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then` of `value`, which is computed once however often `then` uses it.

    A plain expression is computed again wherever it stands, and for every element if that is within a lambda.
    """
    return F.element_at(F.transform(F.array(value), then), 1)
