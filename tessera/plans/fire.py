"""Fire-truck schedules.

A plan has, per truck, ``water_cap``, ``service_time``, ``start_fill`` and
``start_service`` (minutes). Filling takes ``water_cap div rate`` minutes;
service must not start before filling ends; starts lie in 0..horizon; at
most ``hydrants`` trucks fill at once; services must not overlap. Intervals
are half-open, so a resource is free again at a task's end time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILL_RATE = 50
HORIZON = 1000
HYDRANTS = 3
ARRAYS = ["water_cap", "service_time", "start_fill", "start_service"]


def well_formed() -> Column:
    n = F.size("water_cap")
    cond = F.lit(True)
    for a in ARRAYS:
        cond = cond & (F.size(a) == n) & F.forall(a, lambda x: x.isNotNull())
    return F.coalesce(cond, F.lit(False))


def with_trucks(plans: DataFrame, rate: int = FILL_RATE) -> DataFrame:
    """Add ``trucks``: array of per-truck structs with fill and service intervals."""
    zipped = F.arrays_zip(*[F.col(a) for a in ARRAYS])
    trucks = F.transform(
        zipped,
        lambda x, i: F.struct(
            (i + 1).alias("truck"),
            x["start_fill"].alias("start_fill"),
            (x["water_cap"] / F.lit(rate)).cast("int").alias("fill_time"),
            (x["start_fill"] + (x["water_cap"] / F.lit(rate)).cast("int")).alias("end_fill"),
            x["start_service"].alias("start_service"),
            (x["start_service"] + x["service_time"]).alias("end_service"),
        ),
    )
    return plans.withColumn("well_formed", well_formed()).withColumn(
        "trucks", F.when(F.col("well_formed"), trucks)
    )


def task_intervals(plans: DataFrame, rate: int = FILL_RATE) -> DataFrame:
    """One row per (well-formed plan, truck)."""
    t = with_trucks(plans, rate).where("well_formed")
    return t.select("plan_id", "instance_id", F.explode("trucks").alias("t")).select(
        "plan_id", "instance_id", "t.truck", "t.start_fill", "t.fill_time", "t.end_fill",
        "t.start_service", "t.end_service",
    )


def _violations(horizon: int) -> Column:
    """Array of (truck, kind) for every broken precedence or start-range rule."""
    def kinds(t):
        return F.array(
            F.when(t["start_service"] < t["end_fill"], F.lit("service_before_fill_end")),
            F.when((t["start_fill"] < 0) | (t["start_fill"] > horizon), F.lit("fill_start_out_of_range")),
            F.when((t["start_service"] < 0) | (t["start_service"] > horizon), F.lit("service_start_out_of_range")),
        )

    per_truck = F.transform("trucks", lambda t: F.transform(
        F.array_compact(kinds(t)), lambda k: F.struct(t["truck"].alias("truck"), k.alias("kind"))))
    return F.flatten(per_truck)


def _overlaps() -> Column:
    """Array of (truck1, truck2), truck1 < truck2, whose non-empty services overlap."""
    def pairs(a):
        later = F.filter("trucks", lambda b: (b["truck"] > a["truck"])
                         & (a["start_service"] < a["end_service"]) & (b["start_service"] < b["end_service"])
                         & (a["start_service"] < b["end_service"]) & (b["start_service"] < a["end_service"]))
        return F.transform(later, lambda b: F.struct(a["truck"].alias("truck1"), b["truck"].alias("truck2")))

    return F.flatten(F.transform("trucks", pairs))


def _peak_fill() -> Column:
    """Most non-empty fills containing one instant; the maximum is reached at
    some fill's start, so it is the largest count over fill starts."""
    fills = F.filter("trucks", lambda t: t["start_fill"] < t["end_fill"])
    counts = F.transform(fills, lambda a: F.size(F.filter(
        fills, lambda b: (b["start_fill"] <= a["start_fill"]) & (a["start_fill"] < b["end_fill"]))))
    return F.coalesce(F.array_max(counts), F.lit(0))


def precedence_violations(plans: DataFrame, horizon: int = HORIZON) -> DataFrame:
    t = with_trucks(plans).where("well_formed")
    return t.select("plan_id", F.explode(_violations(horizon)).alias("v")).select(
        "plan_id", "v.truck", "v.kind"
    )


def service_overlaps(plans: DataFrame) -> DataFrame:
    t = with_trucks(plans).where("well_formed")
    return t.select("plan_id", F.explode(_overlaps()).alias("o")).select("plan_id", "o.truck1", "o.truck2")


def peak_concurrency(plans: DataFrame, limit: int = HYDRANTS) -> DataFrame:
    t = with_trucks(plans).where("well_formed").withColumn("peak", _peak_fill())
    return t.select("plan_id", F.col("peak").cast("int").alias("peak"), (F.col("peak") > limit).alias("exceeds"))


def _spans() -> tuple[Column, Column]:
    makespan = F.array_max(F.transform("trucks", lambda t: t["end_service"]))
    first = F.array_min(F.transform("trucks", lambda t: t["start_service"]))
    return makespan, makespan - first


def schedule_spans(plans: DataFrame, horizon: int = HORIZON) -> DataFrame:
    makespan, total = _spans()
    t = with_trucks(plans).where("well_formed").select("plan_id", makespan.alias("makespan"), total.alias("total_service"))
    return t.withColumn("within_limits", F.col("makespan").between(0, horizon) & F.col("total_service").between(0, horizon))


def audit(plans: DataFrame, horizon: int = HORIZON, limit: int = HYDRANTS) -> DataFrame:
    """Every plan checked against all rules in one pass over its row."""
    makespan, total = _spans()
    t = with_trucks(plans)
    ok = F.col("well_formed")
    t = t.select(
        "plan_id", "instance_id", "well_formed",
        F.when(ok, F.size(_violations(horizon))).cast("long").alias("violations"),
        F.when(ok, F.size(_overlaps())).cast("long").alias("overlaps"),
        F.when(ok, _peak_fill()).cast("int").alias("peak"),
        F.when(ok, makespan).alias("makespan"),
        F.when(ok, total).alias("total_service"),
    )
    feasible = (
        ok & (F.col("violations") == 0) & (F.col("overlaps") == 0) & (F.col("peak") <= limit)
        & F.col("makespan").between(0, horizon) & F.col("total_service").between(0, horizon)
    )
    return t.withColumn("feasible", F.coalesce(feasible, F.lit(False)))
