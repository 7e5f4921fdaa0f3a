"""Log-replay jobs against a literal, one-command-at-a-time replay in Python."""

import pyarrow.parquet as pq
import pytest


def _replay_links(data_dir):
    log = sorted(pq.read_table(f"{data_dir}/link_requests.parquet").to_pylist(), key=lambda r: r["seq"])
    known = {}
    store = {}
    statuses, resolved, created_by = {}, {}, {}
    for r in log:
        if r["op"] == "I" and r["long_url"] is not None and r["code"] is not None:
            if r["long_url"] in known:
                statuses[r["seq"]] = (r["long_url"], "exists", known[r["long_url"]])
            else:
                known[r["long_url"]] = r["code"]
                store[r["code"]] = {"long_url": r["long_url"], "user": r["user"], "created_seq": r["seq"], "n": 0}
                created_by[r["user"]] = created_by.get(r["user"], 0) + 1
                statuses[r["seq"]] = (r["long_url"], "created", r["code"])
        elif r["op"] == "Q":
            link = store.get(r["code"]) if r["code"] is not None else None
            if link is not None:
                link["n"] += 1
            resolved[r["seq"]] = (r["code"], link["long_url"] if link else None, link is not None)
    final = {c: (v["long_url"], v["user"], v["created_seq"], v["n"]) for c, v in store.items()}
    return statuses, resolved, created_by, final


def _blank(s):
    return s is None or s.strip() == ""


def _car_ok(c):
    return not (
        c is None or _blank(c["brand"]) or _blank(c["model"]) or _blank(c["fuel"])
        or c["engine"] is None or c["engine"] < 500 or c["seats"] is None or c["seats"] < 1
        or c["price"] is None or c["price"] < 1 or c["amount"] is None or not 1 <= c["amount"] <= 20000
    )


def _party_ok(r):
    import re

    if r["afm"] is None or not 100000000 <= r["afm"] <= 999999999:
        return False
    if r["op"] == "register_client":
        return not (_blank(r["first_name"]) or _blank(r["last_name"]) or _blank(r["email"])
                    or re.fullmatch(r"[^@\s]+@[^@\s]+", r["email"]) is None)
    return not (_blank(r["name"]) or _blank(r["owner"]))


FIELDS = ["brand", "model", "fuel", "engine", "seats", "price", "info", "amount"]


def _replay_dealer(data_dir):
    cars = {r["id"]: dict(r, sold=0) for r in pq.read_table(f"{data_dir}/cars.parquet").to_pylist()}
    log = sorted(pq.read_table(f"{data_dir}/app_requests.parquet").to_pylist(), key=lambda r: r["seq"])
    held = {c["dealership_afm"]: 2 for c in cars.values()}
    parties, added = {}, {}
    for r in log:
        op = r["op"]
        if op in ("register_client", "register_dealer"):
            if not _party_ok(r):
                parties[r["seq"]] = "invalid"
            elif r["afm"] in held:
                parties[r["seq"]] = "exists"
            else:
                held[r["afm"]] = 1 if op == "register_client" else 2
                parties[r["seq"]] = "registered"
        elif op == "add_car":
            known = r["afm"] in held and held[r["afm"]] == 2
            if known and _car_ok(r["car"]):
                added[r["seq"]] = tuple(r["car"][f] for f in FIELDS) + (r["afm"],)
        elif op == "update_car":
            c = cars.get(r["car_id"])
            if c is not None and c["dealership_afm"] == r["afm"]:
                for f in FIELDS:
                    c[f] = None if r["car"] is None else r["car"][f]
        elif op == "purchase":
            c = cars.get(r["car_id"])
            if c is not None and c["amount"] is not None and c["amount"] > 0:
                c["amount"] -= 1
                c["sold"] += 1
    final = {i: tuple(c[k] for k in ["brand", "model", "fuel", "engine", "seats", "price", "info",
                                       "amount", "dealership_afm", "sold"]) for i, c in cars.items()}
    return parties, added, final


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_dealer_jobs_equal_sequential_replay(spark, data_root, dataset):
    from tessera.jobs import dealer

    data_dir = f"{data_root}/{dataset}"
    parties, added, final = _replay_dealer(data_dir)
    got = {r["seq"]: r["status"] for r in dealer.register_parties(spark, data_dir).collect()}
    assert got == parties
    rows = dealer.append_cars(spark, data_dir).collect()
    assert {r["seq"]: tuple(r[f] for f in FIELDS) + (r["dealership_afm"],) for r in rows} == added
    ids = [r["id"] for r in rows]
    existing = {r["id"] for r in pq.read_table(f"{data_dir}/cars.parquet").to_pylist()}
    assert len(set(ids)) == len(ids) and not set(ids) & existing
    got = {r["id"]: tuple(r[1:]) for r in dealer.dealer_app_replay(spark, data_dir).collect()}
    assert got == final
