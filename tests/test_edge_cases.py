"""Small hand-written frames for the semantic edge cases."""

import datetime as dt
from tessera.operators import documents as D
from tessera.plans import fire as FT


def test_array_predicates_on_missing_arrays(spark):
    df = spark.createDataFrame(
        [(1, ["A", None]), (2, None), (3, []), (4, ["B", "A"])], "id int, cast array<string>")
    inc_not = [r.id for r in df.where(D.array_any_none("cast", ["A"], ["B"])).collect()]
    assert inc_not == [1]
    none_of_b = [r.id for r in df.where(~D.array_any("cast", ["B"])).collect()]
    assert none_of_b == [1, 2, 3]


def test_touching_services_do_not_overlap_and_empty_fills_count_nowhere(spark):
    plans = spark.createDataFrame(
        [(1, 1, [100, 100, 100, 0], [10, 10, 5, 5], [0, 0, 0, 0], [1, 12, 12, 22])],
        "plan_id long, instance_id long, water_cap array<int>, service_time array<int>, "
        "start_fill array<int>, start_service array<int>")
    overlaps = [(r.truck1, r.truck2) for r in FT.service_overlaps(plans).collect()]
    assert overlaps == [(2, 3)]
    assert FT.peak_concurrency(plans).first().peak == 3
    kinds = {(r.truck, r.kind) for r in FT.precedence_violations(plans).collect()}
    assert kinds == {(1, "service_before_fill_end")}


def _replay(cmds):
    known, store, out = {}, {}, {}
    for seq, op, url, code in cmds:
        if op == "I" and url is not None and code is not None:
            if url not in known:
                known[url] = code
                store[code] = url
        elif op == "Q":
            out[seq] = store.get(code) if code is not None else None
    return out


def test_feature_table_and_stacking(spark):
    from tessera.operators.ml.prepare import feature_table, stack_results

    df = spark.createDataFrame([(1, 0.5, 2, 1), (2, None, 3, 2)], "id long, a double, b int, status int")
    ft = feature_table(df, ["a", "b"], "status", key="id").orderBy("id").collect()
    assert [(r.id, r.features, r.label) for r in ft] == [(1, [0.5, 2.0], 1), (2, [None, 3.0], 2)]
    vec = feature_table(df, ["a", "b"], "status", as_vector=True).where("label = 1").first().features
    assert list(vec) == [0.5, 2.0]
    runs = stack_results([spark.createDataFrame([(1, 0.9)], "run int, auc double"),
                          spark.createDataFrame([(0.8, 2)], "auc double, run int")])
    assert sorted(tuple(r) for r in runs.collect()) == [(1, 0.9), (2, 0.8)]
