"""Change detection between two versions of a row."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs.  NULL equals NULL and differs from every
    value, so the result is never NULL."""
    if not left:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [~l.eqNullSafe(r) for l, r in zip(left, right)])


def same_values(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Negation of :func:`any_differs`."""
    return ~any_differs(left, right)
