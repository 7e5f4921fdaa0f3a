"""Jobs over submitted plans: server placements (``alloc_plans`` with
``alloc_instances``) and fire-truck schedules (``fire_plans``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import allocation as A
from tessera.plans import fire as FT
from tessera.plans import planning as P
from tessera.runtime import scratch_dir
from tessera.sources.tables import read_table


def _alloc(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "alloc_plans"), read_table(spark, data_dir, "alloc_instances")


_ALLOC_CTE = """
WITH p AS (SELECT p.plan_id, p.instance_id, p.assignment, i.capacity, i.deployment_cost, i.demand, i.unit_cost
           FROM alloc_plans p LEFT JOIN alloc_instances i ON i.instance_id = p.instance_id),
wf AS (SELECT *, coalesce(capacity IS NOT NULL AND len(assignment) = len(demand)
                 AND len(list_filter(assignment, lambda x: x IS NULL OR x < 1 OR x > len(capacity))) = 0, false)
              AS well_formed FROM p),
cl AS (SELECT plan_id, unit_cost, unnest(assignment) AS s, unnest(demand) AS d,
              generate_subscripts(assignment, 1) AS c FROM wf WHERE well_formed),
sv AS (SELECT plan_id, instance_id, unnest(capacity) AS cap, unnest(deployment_cost) AS k,
              generate_subscripts(capacity, 1) AS s FROM wf WHERE well_formed),
ld AS (SELECT sv.plan_id, sv.instance_id, sv.s, sv.cap, sv.k, coalesce(sum(cl.d), 0) AS load
       FROM sv LEFT JOIN cl ON cl.plan_id = sv.plan_id AND cl.s = sv.s
       GROUP BY sv.plan_id, sv.instance_id, sv.s, sv.cap, sv.k),
cost AS (SELECT w.plan_id, w.instance_id, w.well_formed,
                (SELECT sum(d * unit_cost[c][s]) FROM cl WHERE cl.plan_id = w.plan_id) AS network,
                (SELECT coalesce(sum(k) FILTER (WHERE load > 0), 0) FROM ld WHERE ld.plan_id = w.plan_id) AS deploy,
                (SELECT bool_and(load <= cap) FROM ld WHERE ld.plan_id = w.plan_id) AS fits
         FROM wf w),
scored AS (SELECT plan_id, instance_id, well_formed,
                  CASE WHEN well_formed THEN coalesce(network, 0) END::BIGINT AS network_cost,
                  CASE WHEN well_formed THEN deploy END::BIGINT AS deployment_cost,
                  CASE WHEN well_formed THEN coalesce(network, 0) + deploy END::BIGINT AS total_cost,
                  well_formed AND coalesce(fits, true) AS feasible FROM cost)
"""


def server_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand on every server of every well-formed placement plan."""
    return A.server_loads(*_alloc(spark, data_dir))


SERVER_LOADS_SQL = _ALLOC_CTE + """
SELECT plan_id, instance_id, s::INTEGER AS server, load::BIGINT AS load, cap AS capacity,
       load > 0 AS used, load > cap AS over_capacity FROM ld
"""


def allocation_cost(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cost and feasibility of every placement plan; the scored table is written."""
    out = out_dir or scratch_dir(spark, "allocation_cost")
    A.allocation_cost(*_alloc(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/scored_plans")
    return spark.read.parquet(f"{out}/scored_plans")


ALLOCATION_COST_SQL = _ALLOC_CTE + "SELECT * FROM scored"


def best_allocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest feasible submitted plan per instance."""
    return A.best_feasible_plan(A.allocation_cost(*_alloc(spark, data_dir)), "total_cost")


BEST_ALLOCATION_PLAN_SQL = _ALLOC_CTE + """
SELECT instance_id, arg_min(plan_id, (total_cost, plan_id)) AS plan_id, min(total_cost) AS total_cost
FROM scored WHERE feasible GROUP BY instance_id
"""


def _fire(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_plans")


_FIRE_CTE = """
WITH wf AS (SELECT *, coalesce(len(water_cap) = len(service_time) AND len(water_cap) = len(start_fill)
                 AND len(water_cap) = len(start_service)
                 AND len(list_filter(water_cap, lambda x: x IS NULL)) = 0
                 AND len(list_filter(service_time, lambda x: x IS NULL)) = 0
                 AND len(list_filter(start_fill, lambda x: x IS NULL)) = 0
                 AND len(list_filter(start_service, lambda x: x IS NULL)) = 0, false) AS well_formed
            FROM fire_plans),
t AS (SELECT plan_id, instance_id, generate_subscripts(water_cap, 1) AS truck, unnest(start_fill) AS sf,
             unnest(water_cap) // 50 AS ft, unnest(start_service) AS ss, unnest(service_time) AS st
      FROM wf WHERE well_formed),
ti AS (SELECT plan_id, instance_id, truck::INTEGER AS truck, sf::INTEGER AS start_fill, ft::INTEGER AS fill_time,
              (sf + ft)::INTEGER AS end_fill, ss::INTEGER AS start_service, (ss + st)::INTEGER AS end_service FROM t),
pv AS (SELECT plan_id, truck, 'service_before_fill_end' AS kind FROM ti WHERE start_service < end_fill
       UNION ALL SELECT plan_id, truck, 'fill_start_out_of_range' FROM ti WHERE start_fill < 0 OR start_fill > 1000
       UNION ALL SELECT plan_id, truck, 'service_start_out_of_range' FROM ti
                 WHERE start_service < 0 OR start_service > 1000),
so AS (SELECT a.plan_id, a.truck AS truck1, b.truck AS truck2 FROM ti a JOIN ti b
       ON a.plan_id = b.plan_id AND a.truck < b.truck
       WHERE a.start_service < a.end_service AND b.start_service < b.end_service
         AND a.start_service < b.end_service AND b.start_service < a.end_service),
pk AS (SELECT w.plan_id, coalesce((SELECT max(n) FROM (
          SELECT count(*) AS n FROM ti a JOIN ti b ON a.plan_id = b.plan_id
          WHERE a.plan_id = w.plan_id AND a.start_fill < a.end_fill AND b.start_fill < b.end_fill
            AND b.start_fill <= a.start_fill AND a.start_fill < b.end_fill GROUP BY a.truck)), 0)::INTEGER AS peak
       FROM wf w WHERE well_formed),
sp AS (SELECT plan_id, max(end_service)::INTEGER AS makespan,
              (max(end_service) - min(start_service))::INTEGER AS total_service FROM ti GROUP BY plan_id),
au AS (SELECT w.plan_id, w.instance_id, w.well_formed,
              CASE WHEN w.well_formed THEN (SELECT count(*) FROM pv WHERE pv.plan_id = w.plan_id) END::BIGINT AS violations,
              CASE WHEN w.well_formed THEN (SELECT count(*) FROM so WHERE so.plan_id = w.plan_id) END::BIGINT AS "overlaps",
              pk.peak, sp.makespan, sp.total_service
       FROM wf w LEFT JOIN pk ON pk.plan_id = w.plan_id LEFT JOIN sp ON sp.plan_id = w.plan_id),
aud AS (SELECT *, coalesce(well_formed AND violations = 0 AND "overlaps" = 0 AND peak <= 3
                  AND makespan BETWEEN 0 AND 1000 AND total_service BETWEEN 0 AND 1000, false) AS feasible FROM au)
"""


def fire_task_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill time and the ends of filling and service for every truck."""
    return FT.task_intervals(_fire(spark, data_dir))


FIRE_TASK_INTERVALS_SQL = _FIRE_CTE + "SELECT * FROM ti"


def precedence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trucks serving before filling ends or starting outside 0..1000."""
    return FT.precedence_violations(_fire(spark, data_dir))


PRECEDENCE_VIOLATIONS_SQL = _FIRE_CTE + "SELECT * FROM pv"


def service_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truck pairs in one plan whose services overlap."""
    return FT.service_overlaps(_fire(spark, data_dir))


SERVICE_OVERLAPS_SQL = _FIRE_CTE + "SELECT * FROM so"


def peak_fill_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most trucks filling at once per plan, against the three hydrants."""
    return FT.peak_concurrency(_fire(spark, data_dir))


PEAK_FILL_CONCURRENCY_SQL = _FIRE_CTE + "SELECT plan_id, peak, peak > 3 AS exceeds FROM pk"


def schedule_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makespan and service span of each plan, against the 1000-minute horizon."""
    return FT.schedule_spans(_fire(spark, data_dir))


SCHEDULE_SPANS_SQL = _FIRE_CTE + """
SELECT plan_id, makespan, total_service,
       makespan BETWEEN 0 AND 1000 AND total_service BETWEEN 0 AND 1000 AS within_limits FROM sp
"""


def fire_schedule_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every fire-truck plan checked against all rules; the audit table is written."""
    out = out_dir or scratch_dir(spark, "fire_audit")
    FT.audit(_fire(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/audited_plans")
    return spark.read.parquet(f"{out}/audited_plans")


FIRE_SCHEDULE_AUDIT_SQL = _FIRE_CTE + "SELECT * FROM aud"


def best_fire_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feasible plan with the shortest makespan per instance."""
    return A.best_feasible_plan(FT.audit(_fire(spark, data_dir)), "makespan")


BEST_FIRE_PLAN_SQL = _FIRE_CTE + """
SELECT instance_id, arg_min(plan_id, (makespan, plan_id)) AS plan_id, min(makespan) AS makespan
FROM aud WHERE feasible GROUP BY instance_id
"""


def server_allocation_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """A feasible plan close to the least cost for every server-location instance."""
    return P.allocation_plans(read_table(spark, data_dir, "alloc_instances"))


def fire_truck_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feasible schedule that ends first for every fire-truck instance."""
    return P.fire_schedules(_fire(spark, data_dir))
