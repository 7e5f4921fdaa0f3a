"""Exact row numbers inside groups that may be huge or skewed.

``row_number().over(partitionBy(key))`` sends a whole group to one task. Here
each group is cut into buckets that are monotone in the sort order; bucket
sizes are counted (a small table of groups x buckets), turned into starting
offsets, and rows are numbered inside their bucket. The result equals a plain
row number, but a group holding a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_row_number(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    out: str = "rn",
) -> DataFrame:
    """Add ``out`` = 1-based row number within ``keys`` in ``order``.

    ``bucket`` must be non-decreasing along ``order`` inside each group, and
    ``order`` must be a total order within the group (end it with a unique key).
    """
    keys = list(keys)
    b = "_rank_bucket"
    with_bucket = df.withColumn(b, bucket)
    counts = with_bucket.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, b, F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset")
    )
    inner = Window.partitionBy(*keys, b).orderBy(*order)
    return (
        with_bucket.join(offsets, [*keys, b])
        .withColumn(out, (F.row_number().over(inner) + F.col("_offset")).cast("long"))
        .drop(b, "_offset")
    )


def bucketed_last_value(
    df: DataFrame, keys: Sequence[str], bucket: Column, order: Column, value: str, out: str
) -> DataFrame:
    """Add ``out`` = the last ``value`` that is not null within ``keys``, up to
    and including the row in ``order``; null where there is none yet.

    ``bucket`` must be non-decreasing along ``order``. Each bucket hands its
    last value on to those after it, so that no task orders a whole group.
    """
    keys = list(keys)
    b = "_value_bucket"
    with_bucket = df.withColumn(b, bucket)
    ends = with_bucket.where(F.col(value).isNotNull()).groupBy(*keys, b).agg(F.max_by(value, order).alias("_end"))
    everywhere = with_bucket.select(*keys, b).distinct().join(ends, [*keys, b], "left")
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = everywhere.select(*keys, b, F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    inner = Window.partitionBy(*keys, b).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        with_bucket.join(carried, [*keys, b])
        .withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(inner), "_carried"))
        .drop(b, "_carried")
    )


def bucketed_totals_before(df: DataFrame, bucket: Column, order: str, values: Sequence[str]) -> DataFrame:
    """Replace every column of ``values`` by its sum over all rows with a
    smaller ``order``, 0 where there is none.

    ``bucket`` must be non-decreasing in ``order``. Buckets are summed first,
    so that no task orders the whole table.
    """
    b = "_total_bucket"
    with_bucket = df.withColumn(b, bucket)
    sums = with_bucket.groupBy(b).agg(*[F.sum(v).alias(v) for v in values])
    before = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(b, *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_start_{v}") for v in values])
    inner = Window.partitionBy(b).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    totals = {v: F.coalesce(F.sum(v).over(inner), F.lit(0)) + F.col(f"_start_{v}") for v in values}
    return with_bucket.join(starts, b).withColumns(totals).drop(b, *[f"_start_{v}" for v in values])


def value_bucket(value: Column, bounds: Column) -> Column:
    """Bucket of ``value`` against an ascending ``bounds`` array: the number of
    bounds strictly below it. Monotone in ``value``."""
    return F.size(F.filter(bounds, lambda x: x < value))


def range_bucket(df: DataFrame, col: str, buckets: int) -> Column:
    """A bucket id from 0 that is monotone in the numeric or timestamp column
    ``col`` (nulls first, as -1).

    About ``buckets`` buckets hold like numbers of rows, however the values are
    spread: they end at approximate quantiles. A value's bucket is found by
    halving, in a few steps.
    """
    is_ts = df.schema[col].dataType.typeName() == "timestamp"
    key = (F.unix_micros(col) if is_ts else F.col(col)).cast("double")
    shares = [i / buckets for i in range(1, buckets)]
    ends = sorted(set(df.select(key.alias("key")).approxQuantile("key", shares, 0.25 / buckets)))
    if not ends:
        return F.when(key.isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("long")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(ends).bit_length()))))
    below = F.aggregate(
        steps, F.lit(0), lambda at, step: at + F.when(F.get(F.array(*map(F.lit, ends)), at + step - 1) < key, step).otherwise(0)
    )
    return F.when(key.isNull(), F.lit(-1)).otherwise(below).cast("long")
