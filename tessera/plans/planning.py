"""Plans made for whole tables of planning instances, one task per group of rows.

Every instance is small and stands alone, so Spark spreads the instances over
the cluster and a short NumPy search solves each of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans.fire import FILL_RATE, HORIZON, HYDRANTS

TRIALS = 120


class Allocation:
    """One server-location instance: clients by servers.

    A plan is an array with the server of each client. While it is improved it may
    overload servers, at a price per unit that no saving outweighs.
    """

    def __init__(self, capacity, deployment, demand, unit_cost):
        self.capacity, self.deployment, self.demand = (np.array(x, np.int64) for x in (capacity, deployment, demand))
        self.service = self.demand[:, None] * np.array([list(costs) for costs in unit_cost], np.int64).reshape(len(self.demand), len(self.capacity))
        self.price = int(self.service.max(initial=0) + self.deployment.max(initial=0) + 1)
        self.clients = np.arange(len(self.demand))

    def over(self, load: np.ndarray, capacity: np.ndarray) -> np.ndarray:
        return self.price * np.maximum(0, load - capacity)

    def loads(self, plan: np.ndarray) -> np.ndarray:
        return np.bincount(plan, self.demand, len(self.capacity)).astype(np.int64)

    def cost(self, plan: np.ndarray) -> int:
        load = self.loads(plan)
        return int(self.service[self.clients, plan].sum() + self.deployment[load > 0].sum() + self.over(load, self.capacity).sum())

    def improve(self, plan: np.ndarray, barred: int = -1) -> np.ndarray:
        """Move one client or swap two, whatever saves most, until nothing does."""
        plan, size = plan.copy(), self.demand
        while True:
            load = self.loads(plan)
            own, now = load[plan], self.service[self.clients, plan]
            left = self.over(own - size, self.capacity[plan]) - self.over(own, self.capacity[plan]) - now
            left -= np.where(own == size, self.deployment[plan], 0)
            joined = self.over(load + size[:, None], self.capacity) - self.over(load, self.capacity)
            moves = left[:, None] + joined + self.service + np.where(load == 0, self.deployment, 0)
            moves[self.clients, plan] = 0
            if barred >= 0:
                moves[:, barred] = self.price**2
            there = self.service[:, plan]  # what each client would cost at each other client's server
            changed = own[:, None] - size[:, None] + size
            shifted = self.over(changed, self.capacity[plan][:, None]) - self.over(own, self.capacity[plan])[:, None]
            swaps = there + there.T - now[:, None] - now + shifted + shifted.T
            swaps[plan[:, None] == plan] = 0
            if min(moves.min(initial=0), swaps.min(initial=0)) >= 0:
                return plan
            if moves.min() <= swaps.min():
                client, server = np.unravel_index(moves.argmin(), moves.shape)
                plan[client] = server
            else:
                one, other = np.unravel_index(swaps.argmin(), swaps.shape)
                plan[one], plan[other] = plan[other], plan[one]

    def solve(self, trials: int = TRIALS) -> tuple[list[int], int] | None:
        """The cheapest plan found and its cost; None if every one found overloads a server.

        Each trial closes one server of the best plan or opens another one, and
        improves what results.
        """
        if not len(self.demand):
            return [], 0
        if not len(self.capacity):
            return None
        rng = np.random.default_rng(len(self.demand))
        best = self.improve(self.service.argmin(axis=1))
        cost = self.cost(best)
        for _ in range(trials):
            server, plan = int(rng.integers(len(self.capacity))), best.copy()
            if (plan == server).any() and len(self.capacity) > 1:
                others = np.delete(np.arange(len(self.capacity)), server)
                plan[plan == server] = rng.choice(others, int((plan == server).sum()))
                plan = self.improve(self.improve(plan, barred=server))
            else:
                nearer = np.flatnonzero(self.service[:, server] < self.service[self.clients, plan])
                plan[rng.permutation(nearer)[: max(1, len(nearer) // 2)]] = server
                plan = self.improve(plan)
            if self.cost(plan) < cost:
                best, cost = plan, self.cost(plan)
        return ((best + 1).tolist(), cost) if (self.loads(best) <= self.capacity).all() else None


def fire_schedule(fill: list[int], service: list[int], hydrants: int = HYDRANTS) -> tuple[list[int], list[int], int]:
    """Starts of filling and of service with the earliest possible end, and that end.

    Trucks take the hydrant that is free first, in some order, and are served as
    soon as they are full, one after another. Orders are tried depth first; one is
    given up when even with a hydrant for each waiting truck it can't end earlier.
    """
    trucks = range(len(fill))

    def served(ready: dict[int, int]) -> tuple[dict[int, int], int]:
        time, starts = 0, {}
        for truck in sorted(ready, key=lambda t: (ready[t], t)):
            starts[truck] = max(time, ready[truck])
            time = starts[truck] + service[truck]
        return starts, max(time, *ready.values())

    best: tuple[int, dict, dict] = (1 << 60, {}, {})
    least = served({t: fill[t] for t in trucks})[1]

    def search(free: list[int], begun: dict[int, int]) -> None:
        nonlocal best
        waiting = [t for t in trucks if t not in begun]
        ready = {t: begun.get(t, free[0]) + fill[t] for t in trucks}
        starts, end = served(ready)
        if end >= best[0] or best[0] == least:
            return
        if not waiting:
            best = end, begun, starts
            return
        tried = set()
        for truck in sorted(waiting, key=lambda t: (fill[t] - service[t], t)):
            if (fill[truck], service[truck]) not in tried:
                tried.add((fill[truck], service[truck]))
                search(sorted([*free[1:], free[0] + fill[truck]]), {**begun, truck: free[0]})

    search([0] * hydrants, {})
    end, begun, starts = best
    return [begun[t] for t in trucks], [starts[t] for t in trucks], end


def solved(rows: DataFrame, solve: Callable[..., tuple | None], schema: str) -> DataFrame:
    """``instance_id`` and the values that ``solve`` returns for the other columns; rows without a solution go."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [(row[0], found) for row in batch.itertuples(index=False) if (found := solve(*row[1:])) is not None]
            yield pd.DataFrame([(id, *found) for id, found in made], columns=names)

    names = [part.split()[0] for part in f"instance_id bigint, {schema}".split(", ")]
    return rows.mapInPandas(run, f"instance_id bigint, {schema}")


def allocation_plans(instances: DataFrame) -> DataFrame:
    """A cheap feasible plan for every well-formed server-location instance.

    Returns ``instance_id``, ``assignment`` (the 1-based server of each client)
    and ``total_cost``. Instances with missing, negative or too few values, and
    those without a feasible plan, give no row.
    """
    fine = lambda values, size: (F.size(values) == size) & F.forall(values, lambda x: F.coalesce(x >= 0, F.lit(False)))
    servers = F.size("capacity")
    well_formed = (
        fine("capacity", servers) & fine("deployment_cost", servers) & fine("demand", F.size("unit_cost"))
        & F.forall("unit_cost", lambda costs: F.coalesce(fine(costs, servers), F.lit(False)))
    )
    rows = instances.where(well_formed).select("instance_id", "capacity", "deployment_cost", "demand", "unit_cost")
    spread = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism * 4, "instance_id")
    return solved(spread, lambda *row: Allocation(*row).solve(), "assignment array<int>, total_cost bigint")


def fire_schedules(plans: DataFrame) -> DataFrame:
    """The schedule with the earliest end for every fire-truck instance.

    The trucks of an instance are those of its plan with the smallest id. Returns
    ``instance_id``, ``start_fill``, ``start_service`` and ``makespan``. Instances
    with missing or negative values, and those that can't end within the horizon,
    give no row.
    """
    first = plans.groupBy("instance_id").agg(F.min_by(F.struct("water_cap", "service_time"), "plan_id").alias("trucks"))
    fine = lambda values: F.forall(values, lambda x: F.coalesce(x >= 0, F.lit(False)))
    trucks = first.select("instance_id", "trucks.*").where((F.size("water_cap") > 0) & (F.size("water_cap") == F.size("service_time")))

    def solve(water, service):
        found = fire_schedule([int(w) // FILL_RATE for w in water], [int(s) for s in service])
        return found if found[2] <= HORIZON else None

    return solved(trucks.where(fine("water_cap") & fine("service_time")), solve, "start_fill array<int>, start_service array<int>, makespan int")
