"""Feature tables: usable rows, min-max scaling, profiling, seeded folds and
rebalancing.

A feature table has an id column, numeric feature columns and a class
column. Statistics that size with the feature count (minimum, maximum, class
means) are computed with one aggregate and applied as literals; nothing that
sizes with the rows leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_bucket, seeded_hash
from tessera.operators.ranking import bucketed_row_number, value_bucket

HEALTHY, BANKRUPT = 1, 2
# Class names of the two company statuses.
CLASS_NAMES = {HEALTHY: "Healthy", BANKRUPT: "Bankrupt"}
HASH_BITS = 16


def present(c: str | Column) -> Column:
    """Not null and not NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def usable_rows(df: DataFrame, features: Sequence[str], status: str = "status") -> DataFrame:
    """Rows with a known class (1 or 2) and every feature present; adds
    ``label`` = 1 for the positive (bankrupt) class, else 0."""
    cond = F.col(status).isin(HEALTHY, BANKRUPT)
    for f in features:
        cond = cond & present(f)
    return df.where(cond).withColumn("label", (F.col(status) == BANKRUPT).cast("int"))


def decode_labels(c: str | Column) -> Column:
    """1 -> Healthy, 2 -> Bankrupt, anything else -> null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == HEALTHY, CLASS_NAMES[HEALTHY]).when(c == BANKRUPT, CLASS_NAMES[BANKRUPT])


def feature_ranges(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of each feature (one aggregate, 2 x features values)."""
    row = df.agg(*[F.min(f).alias(f"min_{f}") for f in features],
                 *[F.max(f).alias(f"max_{f}") for f in features]).first()
    return {f: (row[f"min_{f}"], row[f"max_{f}"]) for f in features}


def minmax_expr(f: str, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min); a constant feature maps to 0."""
    if lo is None or hi is None or hi == lo:
        return F.when(F.col(f).isNotNull(), F.lit(0.0))
    return (F.col(f) - F.lit(lo)) / F.lit(hi - lo)


def minmax_scale(df: DataFrame, features: Sequence[str], fit_on: DataFrame | None = None,
                 out: str = "features") -> DataFrame:
    """Add ``out`` = array of scaled features, fitted on ``fit_on`` (default ``df``)."""
    ranges = feature_ranges(fit_on if fit_on is not None else df, features)
    return df.withColumn(out, F.array(*[minmax_expr(f, *ranges[f]).cast("double") for f in features]))


def range_report(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: raw min and max, then min and max after scaling."""
    ranges = feature_ranges(df, features)
    scaled = df.select(*[minmax_expr(f, *ranges[f]).alias(f) for f in features])
    s = feature_ranges(scaled, features)
    rows = [(f, ranges[f][0], ranges[f][1], s[f][0], s[f][1]) for f in features]
    return df.sparkSession.createDataFrame(
        rows, "feature string, min double, max double, scaled_min double, scaled_max double"
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN for floating columns) per column, and
    whether the table has any: one aggregate, then an unpivot."""
    def missing(f):
        c = F.col(f.name)
        cond = c.isNull()
        if f.dataType.typeName() in ("double", "float"):
            cond = cond | F.isnan(c)
        return F.count_if(cond).alias(f.name)

    counts = df.agg(*[missing(f) for f in df.schema.fields])
    names = [f.name for f in df.schema.fields]
    long = counts.unpivot([], names, "column_name", "missing")
    # One row per column: a window over the whole (column-sized) table.
    any_missing = F.max(F.col("missing") > 0).over(Window.partitionBy())
    return long.select("column_name", F.col("missing").cast("long"), any_missing.alias("any_missing_in_table"))


def class_counts_by_year(df: DataFrame, year: str = "year", status: str = "status") -> DataFrame:
    """Healthy and bankrupt counts per year, zero-filled; other statuses left out."""
    decoded = df.select(year, decode_labels(status).alias("cls")).where(F.col("cls").isNotNull())
    pivot = decoded.groupBy(year).pivot("cls", [CLASS_NAMES[HEALTHY], CLASS_NAMES[BANKRUPT]]).count()
    return pivot.select(
        year,
        F.coalesce(F.col(CLASS_NAMES[HEALTHY]), F.lit(0)).cast("long").alias("healthy"),
        F.coalesce(F.col(CLASS_NAMES[BANKRUPT]), F.lit(0)).cast("long").alias("bankrupt"),
    )


def long_values(df: DataFrame, features: Sequence[str], key: str, status: str = "status") -> DataFrame:
    """(class, feature, key, value) for every present value of a known class."""
    decoded = df.select(key, decode_labels(status).alias("class"), *features).where(F.col("class").isNotNull())
    long = decoded.unpivot([key, "class"], list(features), "feature", "value")
    return long.where(present("value"))


def approx_quartiles(df: DataFrame, features: Sequence[str], key: str, accuracy: int = 10000) -> DataFrame:
    """Per class and feature: exact n and approximate q1, median, q3 (ranks
    within n / ``accuracy``), from mergeable sketches."""
    long = long_values(df, features, key)
    q = long.groupBy("class", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select("class", "feature", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3"))


def values_at_ranks(values: DataFrame, groups: Sequence[str], bounds: DataFrame, wanted: DataFrame) -> DataFrame:
    """The values at the 1-based ranks ``wanted(groups, rank)`` of every group.

    ``bounds`` cuts each group into value ranges. All values are only counted by
    range; those of the few ranges that hold a wanted rank are then counted one
    by one. No step sorts or shuffles the whole table.
    """
    groups = list(groups)
    cells = [*groups, "range"]
    ranged = values.join(F.broadcast(bounds), groups).select(*groups, value_bucket(F.col("value"), F.col("bounds")).alias("range"), "value")

    def reaching(counts: DataFrame, keys: list[str], order: str) -> DataFrame:
        """Each row with the number of values before it and up to it."""
        upto = F.sum("count").over(Window.partitionBy(*keys).orderBy(order))
        return counts.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("count")).drop("count")

    inside = (F.col("rank") > F.col("before")) & (F.col("rank") <= F.col("upto"))
    held = reaching(ranged.groupBy(*cells).count(), groups, "range").join(wanted, groups).where(inside).select(
        *cells, "rank", (F.col("rank") - F.col("before")).alias("inner"))
    near = ranged.join(F.broadcast(held.select(cells).distinct()), cells, "left_semi").groupBy(*cells, "value").count()
    found = reaching(near, cells, "value").join(held.withColumnRenamed("rank", "wanted").withColumnRenamed("inner", "rank"), cells)
    return found.where(inside).select(*groups, F.col("wanted").alias("rank"), "value")


def class_feature_stats(df: DataFrame, features: Sequence[str], key: str, buckets: int = 64) -> DataFrame:
    """Per class and feature: n, min, max, mean, exact linearly interpolated
    quartiles and median, and the 1.5 IQR box-plot whiskers.

    The exact order statistics are searched in value ranges that end at
    approximate quantiles.
    """
    long = long_values(df, features, key)
    grp = ["class", "feature"]
    cuts = [i / buckets for i in range(1, buckets)]
    stats = long.groupBy(*grp).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.percentile_approx("value", cuts, 10 * buckets).alias("bounds"),
    )
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    pos = {k: F.lit(p) * (F.col("n") - 1) for k, p in probs.items()}
    ranks = F.array(*[end(pos[k]) + 1 for k in probs for end in (F.floor, F.ceil)])
    wanted = stats.select(*grp, F.explode(F.array_distinct(ranks)).alias("rank"))
    picked = values_at_ranks(long, grp, stats.select(*grp, "bounds"), wanted).groupBy(*grp).agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))
    s = stats.join(picked, grp)

    def interp(k):
        lo = F.floor(pos[k]) + 1
        hi = F.ceil(pos[k]) + 1
        frac = pos[k] - F.floor(pos[k])
        a, b = F.col("at")[lo.cast("long")], F.col("at")[hi.cast("long")]
        return a + (b - a) * frac

    s = s.select(*grp, "n", "min", "max", "mean", *[interp(k).alias(k) for k in probs])
    fences = s.select(*grp, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo_fence"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi_fence"))
    whiskers = long.join(fences, grp).groupBy(*grp).agg(
        F.min(F.when(F.col("value") >= F.col("lo_fence"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("hi_fence"), F.col("value"))).alias("whisker_high"),
    )
    return s.join(whiskers, grp).select(*grp, "n", "min", "max", "mean", "q1", "median", "q3",
                                        "whisker_low", "whisker_high")


def stratified_folds(df: DataFrame, key: str, k: int = 4, seed: int = 42, label: str = "label") -> DataFrame:
    """Add ``fold`` in 0..k-1: within each label, rows in seeded hash order
    are dealt round-robin, so fold f gets floor(c / k) rows plus one when
    f < c mod k. The rank inside each (possibly huge) label is exact and
    computed over hash buckets."""
    h = seeded_hash(seed, key)
    ranked = bucketed_row_number(df.withColumn("_h", h), [label], hash_bucket(F.col("_h"), HASH_BITS),
                                 [F.col("_h"), F.col(key)], "_rank")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank")


def rebalanced_training(folds: DataFrame, key: str, k: int = 4, ratio: int = 3, seed: int = 42,
                        label: str = "label") -> DataFrame:
    """For each test fold f, the training rows (other folds) with healthy
    rows cut to exactly ``ratio`` per bankrupt row when there are more,
    chosen by a seeded order. Returns ``fold, key, label`` (fold = test fold)."""
    folds_col = F.array(*[F.lit(i) for i in range(k)])
    train = folds.select(key, label, F.explode(F.filter(folds_col, lambda f: f != F.col("fold"))).alias("fold"))
    counts = train.groupBy("fold").agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    quota = counts.select("fold", F.when(F.col("neg") > ratio * F.col("pos"), ratio * F.col("pos")).alias("quota"))
    negs = train.where(F.col(label) == 0).withColumn("_h", seeded_hash(seed + 1, key))
    ranked = bucketed_row_number(negs, ["fold"], hash_bucket(F.col("_h"), HASH_BITS),
                                 [F.col("_h"), F.col(key)], "_rank")
    kept_negs = ranked.join(quota, "fold").where(F.col("quota").isNull() | (F.col("_rank") <= F.col("quota")))
    return kept_negs.select("fold", key, label).unionByName(
        train.where(F.col(label) == 1).select("fold", key, label))


def fold_class_counts(folds: DataFrame, balanced: DataFrame, label: str = "label") -> DataFrame:
    """Class sizes per fold for 'train', 'train_balanced' and 'test'."""
    test = folds.groupBy("fold", label).agg(F.count(F.lit(1)).alias("count"))
    totals = folds.groupBy(label).agg(F.count(F.lit(1)).alias("total"))
    train = test.join(totals, label).select("fold", label, (F.col("total") - F.col("count")).alias("count"))
    bal = balanced.groupBy("fold", label).agg(F.count(F.lit(1)).alias("count"))
    return (
        train.withColumn("set", F.lit("train"))
        .unionByName(bal.withColumn("set", F.lit("train_balanced")))
        .unionByName(test.withColumn("set", F.lit("test")))
        .select(F.col("fold").cast("int"), "set", F.col(label).cast("int").alias("label"), F.col("count").cast("long"))
    )


def feature_table(df: DataFrame, features: Sequence[str], label: str, key: str | None = None,
                  as_vector: bool = False) -> DataFrame:
    """Pick the feature columns (as ``features: array<double>``, or an MLlib
    vector) and the class column of any table."""
    from pyspark.ml.functions import array_to_vector

    arr = F.array(*[F.col(f).cast("double") for f in features])
    cols = ([key] if key else []) + [(array_to_vector(arr) if as_vector else arr).alias("features"), F.col(label).alias("label")]
    return df.select(*cols)


def stack_results(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate per-run result tables by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
