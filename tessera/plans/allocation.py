"""Server placement plans.

An instance has ``capacity`` and ``deployment_cost`` per server, ``demand``
per client and ``unit_cost[client][server]``. A plan's ``assignment`` gives
the 1-based server of each client, by client position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_instance(plans: DataFrame, instances: DataFrame) -> DataFrame:
    """Plans joined to their instance (left join: unknown instances stay, with null arrays)."""
    return plans.join(instances, "instance_id", "left")


def well_formed() -> Column:
    """Instance exists, one assignment per client, all in 1..servers."""
    a = F.col("assignment")
    n_servers = F.size("capacity")
    return F.coalesce(
        F.col("capacity").isNotNull()
        & (F.size(a) == F.size("demand"))
        & F.forall(a, lambda x: x.isNotNull() & (x >= 1) & (x <= n_servers)),
        F.lit(False),
    )


def server_loads_array() -> Column:
    """Demand placed on each server, as an array indexed by server position."""
    pairs = F.arrays_zip(F.col("assignment").alias("s"), F.col("demand").alias("d"))
    return F.transform(
        F.sequence(F.lit(1), F.size("capacity")),
        lambda s: F.aggregate(pairs, F.lit(0).cast("long"),
                              lambda acc, x: acc + F.when(x["s"] == s, x["d"]).otherwise(0)),
    )


def server_loads(plans: DataFrame, instances: DataFrame) -> DataFrame:
    """One row per (well-formed plan, server): load, capacity, used, over capacity."""
    p = with_instance(plans, instances).where(well_formed()).withColumn("loads", server_loads_array())
    rows = p.select("plan_id", "instance_id", F.posexplode(F.arrays_zip("loads", "capacity")).alias("pos", "x"))
    return rows.select(
        "plan_id", "instance_id", (F.col("pos") + 1).cast("int").alias("server"),
        F.col("x.loads").cast("long").alias("load"), F.col("x.capacity").alias("capacity"),
        (F.col("x.loads") > 0).alias("used"), (F.col("x.loads") > F.col("x.capacity")).alias("over_capacity"),
    )


def allocation_cost(plans: DataFrame, instances: DataFrame) -> DataFrame:
    """Network, deployment and total cost and feasibility of every plan.

    network = sum of demand[c] * unit_cost[c][assignment[c]]; deployment =
    deployment cost of every server with load > 0; feasible = well formed and
    no server above capacity. Malformed plans get null costs.
    """
    p = with_instance(plans, instances).withColumn("well_formed", well_formed())
    ok = F.col("well_formed")
    clients = F.arrays_zip(F.col("assignment").alias("s"), F.col("demand").alias("d"), F.col("unit_cost").alias("u"))
    network = F.aggregate(clients, F.lit(0).cast("long"),
                          lambda acc, x: acc + x["d"].cast("long") * F.element_at(x["u"], x["s"]).cast("long"))
    servers = F.arrays_zip(F.col("loads").alias("l"), F.col("capacity").alias("c"), F.col("deployment_cost").alias("k"))
    deployment = F.aggregate(servers, F.lit(0).cast("long"),
                             lambda acc, x: acc + F.when(x["l"] > 0, x["k"].cast("long")).otherwise(0))
    p = p.withColumn("loads", F.when(ok, server_loads_array()))
    return p.select(
        "plan_id", "instance_id", "well_formed",
        F.when(ok, network).alias("network_cost"),
        F.when(ok, deployment).alias("deployment_cost"),
        F.when(ok, network + deployment).alias("total_cost"),
        (ok & F.coalesce(F.forall(servers, lambda x: x["l"] <= x["c"]), F.lit(False))).alias("feasible"),
    )


def best_feasible_plan(scored: DataFrame, objective: str) -> DataFrame:
    """Per instance, the feasible plan with the least ``objective``, ties to
    the smaller plan id. One aggregate with partial aggregation."""
    best = scored.where("feasible").groupBy("instance_id").agg(
        F.min(F.struct(F.col(objective), F.col("plan_id"))).alias("b")
    )
    return best.select("instance_id", F.col("b.plan_id").alias("plan_id"), F.col(f"b.{objective}").alias(objective))
