"""Array reshaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flatten_scale(c: str | Column, divisor: float = 255.0) -> Column:
    """Flatten a grid (array of rows) into one vector and divide every value
    by ``divisor``, mapping 0..255 pixels to 0..1."""
    c = F.col(c) if isinstance(c, str) else c
    return F.transform(F.flatten(c), lambda x: x.cast("double") / F.lit(divisor))
