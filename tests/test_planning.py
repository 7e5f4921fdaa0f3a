"""Made plans against trying every plan."""

from itertools import permutations, product

import numpy as np

from tessera.plans import allocation, fire
from tessera.plans.planning import Allocation, allocation_plans, fire_schedule, fire_schedules


def test_allocation_is_near_the_cheapest(spark):
    rng = np.random.default_rng(7)
    rows = []
    for number in range(30):
        demand, servers = rng.integers(1, 9, 7), int(rng.integers(2, 5))
        capacity = np.full(servers, -(-demand.sum() * 5 // (4 * servers)))
        rows.append((number, capacity.tolist(), rng.integers(0, 60, servers).tolist(), demand.tolist(), rng.integers(1, 20, (7, servers)).tolist()))
    odd = [(50, [9], [1], [10], [[1]]), (51, [9, None], [1, 1], [1], [[1, 1]]), (52, [9], [1], [-1], [[1]]), (53, [9], [1], [3], [[2, 3]]), (54, None, None, None, None)]
    schema = "instance_id long, capacity array<int>, deployment_cost array<int>, demand array<int>, unit_cost array<array<int>>"
    instances = spark.createDataFrame([*rows, *odd], schema)
    made = allocation_plans(instances)
    costs = allocation.allocation_cost(made.withColumnRenamed("instance_id", "plan_id").selectExpr("plan_id", "plan_id AS instance_id", "assignment", "total_cost AS stated").drop("stated"), instances)
    checked = {r.plan_id: r for r in costs.collect()}
    stated = {r.instance_id: r.total_cost for r in made.collect()}
    for number, *row in rows:
        instance = Allocation(*row)
        plans = (np.array(p) for p in product(range(len(row[0])), repeat=7))
        least = min((instance.cost(p) for p in plans if (instance.loads(p) <= instance.capacity).all()), default=None)
        assert (number in stated) == (least is not None)
        if least is not None:
            assert checked[number].feasible and checked[number].total_cost == stated[number] <= 1.1 * least
    assert set(stated) <= {r[0] for r in rows}


def earliest_end(fill, service):
    """The earliest end over all orders of filling and of service."""
    ends = []
    for order in permutations(range(len(fill))):
        free, ready = [0, 0, 0], {}
        for truck in order:
            free.sort()
            free[0] += fill[truck]
            ready[truck] = free[0]
        for served in permutations(range(len(fill))):
            time = 0
            for truck in served:
                time = max(time, ready[truck]) + service[truck]
            ends.append(time)
    return min(ends)


def test_fire_schedules_end_as_early_as_possible(spark):
    rng = np.random.default_rng(8)
    rows = [(n, n, (50 * rng.integers(0, 30, 5)).tolist(), rng.integers(0, 25, 5).tolist()) for n in range(25)]
    for _, _, water, service in rows:
        assert fire_schedule([w // 50 for w in water], service)[2] == earliest_end([w // 50 for w in water], service)
    odd = [(90, 90, [], []), (91, 91, [50, None], [1, 1]), (92, 92, [50], [1, 2]), (93, 93, [50], [1001]), (5, 999, [50], [1])]
    plans = spark.createDataFrame([*rows, *odd], "instance_id long, plan_id long, water_cap array<int>, service_time array<int>")
    made = fire_schedules(plans)
    assert made.count() == 25
    audited = fire.audit(made.join(plans.where("plan_id < 90"), "instance_id"))
    assert audited.where("feasible").count() == 25
