"""Validation rules: each rule is a (failure condition, message) pair and the
result is the array of messages whose condition holds, in rule order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def failed_rules(rules: Sequence[tuple[Column, str]]) -> Column:
    """``array<string>`` of the messages of every failing rule, in order.

    A condition that evaluates to null counts as passing, so conditions
    should spell out their null handling.
    """
    return F.array_compact(
        F.array(*[F.when(cond, F.lit(msg)) for cond, msg in rules])
    )
