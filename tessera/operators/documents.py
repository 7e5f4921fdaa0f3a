"""Queries over nested document collections: array membership, unwinding,
grouped counts, top-k and lookups between collections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numeric_value(c: str | Column) -> Column:
    """The integer a text field holds when it is a plain digit string, else null.
    Text such as '2014e' never converts, and no conversion ever throws."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("long"))


def array_any(col: str, values: Sequence[str]) -> Column:
    """The array holds at least one of ``values``; null or empty arrays never do."""
    return F.coalesce(F.arrays_overlap(F.col(col), F.array(*[F.lit(v) for v in values])), F.lit(False))


def array_all(col: str, values: Sequence[str]) -> Column:
    """The array holds every one of ``values``."""
    cond = F.lit(True)
    for v in values:
        cond = cond & F.coalesce(F.array_contains(F.col(col), F.lit(v)), F.lit(False))
    return cond


def array_has(col: str, value: str) -> Column:
    return F.coalesce(F.array_contains(F.col(col), F.lit(value)), F.lit(False))


def array_any_none(col: str, any_of: Sequence[str], none_of: Sequence[str]) -> Column:
    """Holds one of ``any_of`` and none of ``none_of``; a missing array holds nothing."""
    return array_any(col, any_of) & ~array_any(col, none_of)


def unwind(df: DataFrame, col: str, as_: str | None = None) -> DataFrame:
    """One row per array element; null and empty arrays give no row."""
    return df.withColumn(as_ or col, F.explode(col))


def filter_documents(df: DataFrame, cond: Column, fields: Sequence[str]) -> DataFrame:
    return df.where(cond).select(*fields)


def global_average(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Mean over non-null values; one row, null when there are none."""
    return df.agg(F.avg(col).alias(alias))


def filtered_extremes(df: DataFrame, cond: Column, col: str) -> DataFrame:
    return df.where(cond).agg(F.min(col).alias(f"min_{col}"), F.max(col).alias(f"max_{col}"))


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "total") -> DataFrame:
    """Rows per key combination; null keys form groups of their own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def yearly_totals(movies: DataFrame, min_runtime: int) -> DataFrame:
    """For runtime above ``min_runtime``: movies and summed comment counts per
    raw year; a group with no counts sums to 0."""
    return (
        movies.where(F.col("runtime") > min_runtime)
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("total_movies"),
            F.coalesce(F.sum("num_mflix_comments"), F.lit(0)).cast("long").alias("total_comments"),
        )
    )


def nested_having(movies: DataFrame, min_nominations: int, min_total: int) -> DataFrame:
    """Years with at least ``min_total`` movies nominated ``min_nominations`` times or more."""
    return (
        movies.where(F.col("awards.nominations") >= min_nominations)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("total"))
        .where(F.col("total") >= min_total)
    )


def unwind_collect(movies: DataFrame, performer: str) -> DataFrame:
    """For one performer's movies, per genre: genre entries and distinct titles.
    A null genre is a group like any other."""
    rows = unwind(movies.where(array_has("cast", performer)).select("title", "genres"), "genres", "genre")
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("total"), F.sort_array(F.collect_set("title")).alias("titles")
    )


def rare_pairs(movies: DataFrame, below: int) -> DataFrame:
    """(genre, country) pairs with fewer than ``below`` entries and their
    distinct titles. Counting comes first; titles are gathered only for the
    surviving pairs, so every gathered array is shorter than ``below``. A null
    genre or country pairs up like any other value."""
    rows = (
        movies.select("title", F.explode("genres").alias("genre"), "countries")
        .select("title", "genre", F.explode("countries").alias("country"))
    )
    counts = rows.groupBy("genre", "country").agg(F.count(F.lit(1)).alias("total")).where(
        F.col("total") < below
    ).select(F.col("genre").alias("rare_genre"), F.col("country").alias("rare_country"), "total")
    same = F.col("genre").eqNullSafe(F.col("rare_genre")) & F.col("country").eqNullSafe(F.col("rare_country"))
    return rows.join(counts, same).groupBy("genre", "country", "total").agg(
        F.sort_array(F.collect_set("title")).alias("titles")
    )


def most_frequent_element(movies: DataFrame, col: str, alias: str, k: int = 1) -> DataFrame:
    """The ``k`` most frequent array elements, ties broken by the smaller value."""
    return (
        movies.select(F.explode(col).alias(alias))
        .where(F.col(alias).isNotNull())
        .groupBy(alias)
        .agg(F.count(F.lit(1)).alias("appearances"))
        .orderBy(F.col("appearances").desc(), F.col(alias).asc())
        .limit(k)
    )


def top_k_ranked(df: DataFrame, order: Sequence[Column], k: int, fields: Sequence[str]) -> DataFrame:
    """First ``k`` rows in ``order`` with ``rank`` 1..k (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *fields)


def lookup_nested(left: DataFrame, right: DataFrame, local: str, foreign: str, as_: str,
                  fields: Sequence[str], order_field: str) -> DataFrame:
    """Attach to every left row the array of right rows whose ``foreign``
    equals its ``local``, sorted by ``order_field``; empty when none match.

    Right rows are grouped by key first, then joined once per left row, so
    the join is a plain equi-join on unique keys.
    """
    ordered = [order_field] + [f for f in fields if f != order_field]
    grouped = (
        right.where(F.col(foreign).isNotNull())
        .groupBy(F.col(foreign).alias("_key"))
        .agg(F.sort_array(F.collect_list(F.struct(*ordered))).alias("_matches"))
    )
    field_types = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in right.select(*fields).schema.fields)
    joined = left.join(grouped, left[local] == grouped["_key"], "left")
    return joined.withColumn(
        as_, F.coalesce(F.transform("_matches", lambda m: F.struct(*[m[f].alias(f) for f in fields])),
                        F.array().cast(f"array<struct<{field_types}>>"))
    ).drop("_key", "_matches")


def orphans(children: DataFrame, parents: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose key is null or matches no parent."""
    return children.join(parents.select(F.col(pk).alias("_pk")), F.col(fk) == F.col("_pk"), "left_anti")
