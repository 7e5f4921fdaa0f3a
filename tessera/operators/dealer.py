"""Car dealer service: catalogue search, entry rules, registrations, and the
request log (purchases, test-drive reservations, owner updates, new cars)
applied in ``seq`` order as set-based jobs.

Requests are rows ``seq, op, afm, ..., car_id, date, timeslot, car``; the
catalogue is ``id, brand, model, fuel, engine, seats, price, info, amount,
dealership_afm``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import parse_iso_day, slot_label
from tessera.functions.rules import failed_rules
from tessera.functions.text import WHITESPACE_CLASS, is_blank
from tessera.operators.ranking import bucketed_last_value, bucketed_row_number, range_bucket

CAR_FIELDS = ["brand", "model", "fuel", "engine", "seats", "price", "info", "amount"]
CAR_COLUMNS = ["id", *CAR_FIELDS, "dealership_afm"]
SLOTS = 16
RANK_BUCKETS = 512


def car_rules(prefix: str = "") -> list[tuple[Column, str]]:
    """Entry rules for a car, as (failure condition, failing field)."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    return [
        (is_blank(c("brand")), "brand"),
        (is_blank(c("model")), "model"),
        (is_blank(c("fuel")), "fuel"),
        (c("engine").isNull() | (c("engine") < 500), "engine"),
        (c("seats").isNull() | (c("seats") < 1), "seats"),
        (c("price").isNull() | (c("price") < 1), "price"),
        (c("amount").isNull() | (c("amount") < 1) | (c("amount") > 20000), "amount"),
    ]


def validate_cars(cars: DataFrame, prefix: str = "") -> DataFrame:
    """Add ``errors`` (failing fields in rule order) and ``valid``."""
    return cars.withColumn("errors", failed_rules(car_rules(prefix))).withColumn(
        "valid", F.size("errors") == 0
    )


EMAIL_PATTERN = f"^[^@{WHITESPACE_CLASS}]+@[^@{WHITESPACE_CLASS}]+\\z"
CLIENT, DEALER = "register_client", "register_dealer"


def registrations(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("op").isin(CLIENT, DEALER))


def validate_parties(requests: DataFrame) -> DataFrame:
    """Registration requests with ``errors`` and ``valid``: a nine-digit tax
    number; first and last name and a well-formed email for clients; name
    and owner for dealerships."""
    client = F.col("op") == CLIENT
    dealer = F.col("op") == DEALER
    afm = F.col("afm")
    email_bad = is_blank("email") | ~F.coalesce(F.col("email").rlike(EMAIL_PATTERN), F.lit(False))
    rules = [
        (afm.isNull() | (afm < 100000000) | (afm > 999999999), "afm"),
        (client & is_blank("first_name"), "first_name"),
        (client & is_blank("last_name"), "last_name"),
        (client & email_bad, "email"),
        (dealer & is_blank("name"), "name"),
        (dealer & is_blank("owner"), "owner"),
    ]
    return registrations(requests).withColumn("errors", failed_rules(rules)).withColumn(
        "valid", F.size("errors") == 0
    )


def register_parties(requests: DataFrame, cars: DataFrame) -> DataFrame:
    """Status of every registration: 'invalid', 'exists' (tax number held by a
    dealership of the catalogue or registered earlier in either role) or
    'registered'. The first valid request per tax number wins; found with one
    aggregate, not a window, so a popular tax number does not skew a task."""
    checked = validate_parties(requests).select("seq", "afm", "op", "valid")
    held = cars.select(F.col("dealership_afm").alias("afm")).distinct().withColumn("held", F.lit(True))
    first = checked.where("valid").groupBy("afm").agg(F.min("seq").alias("first_seq"))
    return (
        checked.join(held, "afm", "left").join(first, "afm", "left")
        .select(
            "seq", "afm",
            F.when(F.col("op") == CLIENT, 1).otherwise(2).alias("role"),
            F.when(~F.col("valid"), "invalid")
            .when(F.col("held").isNotNull() | (F.col("seq") != F.col("first_seq")), "exists")
            .otherwise("registered").alias("status"),
        )
    )


def dealer_inventory(cars: DataFrame, dealers: list[int]) -> DataFrame:
    """Cars owned by the listed dealerships (a literal list, pushed into the scan)."""
    return cars.where(F.col("dealership_afm").isin(list(dealers)))


def optional_search(cars: DataFrame, criteria: Mapping[str, object]) -> DataFrame:
    """Cars matching every supplied criterion. Keys: ``brand, model, fuel,
    seats`` (equality) and ``price_min, price_max, engine_min, engine_max``
    (inclusive bounds). Null or empty-string criteria are left out of the
    plan entirely, so the remaining predicates push down to the scan."""
    cond = F.lit(True)
    for key, value in criteria.items():
        if value is None or value == "":
            continue
        if key in ("brand", "model", "fuel", "seats"):
            cond = cond & (F.col(key) == F.lit(value))
        elif key.endswith("_min"):
            cond = cond & (F.col(key[:-4]) >= F.lit(value))
        elif key.endswith("_max"):
            cond = cond & (F.col(key[:-4]) <= F.lit(value))
        else:
            raise ValueError(f"unknown criterion {key}")
    return cars.where(F.coalesce(cond, F.lit(False)))


def _rank_in_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Exact 1-based rank by ``seq`` inside ``keys``, spread over seq buckets."""
    return bucketed_row_number(df, keys, range_bucket(df, "seq", RANK_BUCKETS), [F.col("seq")], "rank")


def apply_purchases(cars: DataFrame, requests: DataFrame) -> DataFrame:
    """Status of every purchase with stock taken in request order:
    'unknown_car', 'ok' while earlier accepted purchases are fewer than the
    stock, else 'sold_out'. Without restocking, the n-th purchase of a car
    succeeds exactly when n <= stock."""
    purchases = requests.where(F.col("op") == "purchase").select("seq", "car_id")
    stock = cars.select(F.col("id").alias("car_id"), "amount", F.lit(True).alias("known"))
    known = purchases.join(stock, "car_id", "left")
    ranked = _rank_in_groups(known.where(F.col("known").isNotNull()), ["car_id"])
    unknown = known.where(F.col("known").isNull()).select("seq", "car_id", F.lit("unknown_car").alias("status"))
    ok = (F.col("amount") > 0) & (F.col("rank") <= F.col("amount"))
    decided = ranked.select(
        "seq", "car_id", F.when(F.coalesce(ok, F.lit(False)), "ok").otherwise("sold_out").alias("status")
    )
    return decided.unionByName(unknown)


def remaining_stock(cars: DataFrame, purchase_status: DataFrame) -> DataFrame:
    """Stock left on every car after the accepted purchases."""
    sold = purchase_status.where(F.col("status") == "ok").groupBy("car_id").agg(
        F.count(F.lit(1)).alias("sold")
    )
    return cars.select("id", "amount").join(sold, F.col("id") == F.col("car_id"), "left").select(
        "id", "amount", F.coalesce("sold", F.lit(0)).cast("long").alias("sold"),
        (F.col("amount") - F.coalesce("sold", F.lit(0))).cast("int").alias("remaining"),
    )


def apply_reservations(cars: DataFrame, requests: DataFrame) -> DataFrame:
    """Status of every reservation, first applicable of: 'unknown_car',
    'invalid_date', 'invalid_slot', 'taken', 'ok'. The first valid request
    per (car, day, slot) wins; found with a min aggregate."""
    res = requests.where(F.col("op") == "reserve").select("seq", "car_id", "date", "timeslot")
    ids = cars.select(F.col("id").alias("car_id"), F.lit(True).alias("known"))
    checked = res.join(ids, "car_id", "left").withColumn("parsed", parse_iso_day("date"))
    slot = F.col("timeslot")
    checked = checked.withColumn(
        "check",
        F.when(F.col("known").isNull(), "unknown_car")
        .when(F.col("parsed").isNull(), "invalid_date")
        .when(slot.isNull() | (slot < 0) | (slot >= SLOTS), "invalid_slot"),
    )
    first = checked.where(F.col("check").isNull()).groupBy("car_id", "parsed", "timeslot").agg(
        F.min("seq").alias("first_seq")
    )
    out = checked.join(first, ["car_id", "parsed", "timeslot"], "left")
    status = F.coalesce(F.col("check"), F.when(F.col("seq") == F.col("first_seq"), "ok").otherwise("taken"))
    out = out.withColumn("status", status)
    is_ok = F.col("status") == "ok"
    return out.select(
        "seq", "car_id", F.when(is_ok, F.col("parsed")).alias("day"), "timeslot", "status",
        F.when(is_ok, slot_label("timeslot")).alias("slot_label"),
    )


def free_slots(cars: DataFrame, requests: DataFrame, reservations: DataFrame) -> DataFrame:
    """For every (known car, parsable day) asked about: slots 0..15 not booked.
    Each pair gathers at most 16 booked slots."""
    res = requests.where(F.col("op") == "reserve").select(
        "car_id", parse_iso_day("date").alias("day")
    ).where(F.col("day").isNotNull())
    pairs = res.join(cars.select(F.col("id").alias("car_id")), "car_id", "left_semi").distinct()
    booked = reservations.where(F.col("status") == "ok").groupBy("car_id", "day").agg(
        F.collect_set("timeslot").alias("booked")
    )
    all_slots = F.sequence(F.lit(0), F.lit(SLOTS - 1))
    return pairs.join(booked, ["car_id", "day"], "left").select(
        "car_id", "day",
        F.array_sort(F.array_except(all_slots, F.coalesce("booked", F.array().cast("array<int>")))).alias("free"),
    )


def update_status(cars: DataFrame, requests: DataFrame) -> DataFrame:
    """'updated' when the car exists and belongs to the requesting dealership, else 'not_found'."""
    updates = requests.where(F.col("op") == "update_car").select("seq", "afm", "car_id", "car")
    owners = cars.select(F.col("id").alias("car_id"), F.col("dealership_afm").alias("afm"), F.lit(True).alias("owns"))
    return updates.join(owners, ["car_id", "afm"], "left").select(
        "seq", "car_id", "afm", "car",
        F.when(F.col("owns").isNotNull(), "updated").otherwise("not_found").alias("status"),
    )


def apply_owner_updates(cars: DataFrame, requests: DataFrame) -> DataFrame:
    """Final values of cars changed by their owner: the latest successful
    update replaces all eight fields, nulls included."""
    ok = update_status(cars, requests).where(F.col("status") == "updated")
    last = ok.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("updates"),
        F.max("seq").alias("last_seq"),
        F.max_by(F.struct(F.col("car").alias("car")), "seq").alias("last"),
    )
    return cars.select("id", "dealership_afm").join(last, F.col("id") == F.col("car_id")).select(
        "id", *[F.col("last.car")[f].alias(f) for f in CAR_FIELDS], "dealership_afm", "updates", "last_seq"
    )


def append_cars(cars: DataFrame, requests: DataFrame, parties: DataFrame) -> DataFrame:
    """Accepted add requests as new catalogue rows with fresh ids.

    A dealership is known if it owns catalogue cars or was registered by an
    earlier request. New ids are the largest catalogue id plus the request's
    ``seq``: distinct, and above every existing id.
    """
    adds = validate_cars(
        requests.where(F.col("op") == "add_car").select("seq", "afm", *[F.col("car")[f].alias(f) for f in CAR_FIELDS])
    )
    owners = cars.select(F.col("dealership_afm").alias("afm")).distinct().withColumn("owner", F.lit(True))
    registered = parties.where((F.col("status") == "registered") & (F.col("role") == 2)).select(
        "afm", F.col("seq").alias("registered_seq")
    )
    max_id = cars.agg(F.max("id")).first()[0] or 0
    known = adds.join(owners, "afm", "left").join(registered, "afm", "left").where(
        F.col("valid") & (F.col("owner").isNotNull() | (F.col("registered_seq") < F.col("seq")))
    )
    return known.select(
        "seq", (F.lit(max_id) + F.col("seq")).alias("id"), *CAR_FIELDS, F.col("afm").alias("dealership_afm")
    )


def replay_catalogue(cars: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply purchases and owner updates in order; returns (final cars with
    ``sold``, purchase statuses).

    Each car's log is cut into segments at its successful updates; a segment
    starts with the stock the update set (or the catalogue stock). The n-th
    purchase of a segment succeeds exactly when n <= that stock, so ranks
    within segments decide every purchase without a sequential scan. Updates
    and purchases share one log, in which every purchase takes the last update
    before it; a busy car's log is spread over buckets of ``seq``.
    """
    ups = update_status(cars, requests).where(F.col("status") == "updated").select("car_id", "seq", "car")
    purchases = requests.where(F.col("op") == "purchase").select("seq", "car_id")
    stock = cars.select(F.col("id").alias("car_id"), F.col("amount").alias("first_stock"), F.lit(True).alias("known"))
    asked = purchases.join(stock, "car_id", "left")
    log = asked.where("known").select("car_id", "seq", "first_stock", F.lit(None).alias("update")).unionByName(
        ups.select("car_id", "seq", F.lit(None).cast("int").alias("first_stock"),
                   F.struct(F.col("seq").alias("seq"), F.col("car.amount").alias("amount")).alias("update")))
    # A purchase goes before an update of the same seq.
    order = F.struct("seq", F.col("update").isNotNull())
    placed = bucketed_last_value(
        log, ["car_id"], range_bucket(requests, "seq", RANK_BUCKETS), order, "update", "latest"
    ).where(F.col("update").isNull()).select(
        "seq", "car_id", F.coalesce("latest.seq", F.lit(-1)).alias("seg_key"),
        F.when(F.col("latest").isNull(), F.col("first_stock")).otherwise(F.col("latest.amount")).alias("stock"),
    )
    ranked = _rank_in_groups(placed, ["car_id", "seg_key"])
    ok = F.coalesce((F.col("stock") > 0) & (F.col("rank") <= F.col("stock")), F.lit(False))
    decided = ranked.select("seq", "car_id", "seg_key", F.when(ok, "ok").otherwise("sold_out").alias("status"))
    status = decided.select("seq", "car_id", "status").unionByName(
        asked.where("known IS NULL").select("seq", "car_id", F.lit("unknown_car").alias("status"))
    )
    sold_per_seg = decided.where(F.col("status") == "ok").groupBy("car_id", "seg_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    total_sold = sold_per_seg.groupBy("car_id").agg(F.sum("n").alias("sold"))
    last = ups.groupBy("car_id").agg(F.max_by(F.struct("seq", "car"), "seq").alias("last"))
    base = F.struct(*[F.col(f) for f in CAR_FIELDS])
    final = (
        cars.select(F.col("id").alias("car_id"), "dealership_afm", base.alias("base"))
        .join(last, "car_id", "left")
        .withColumn("seg_key", F.coalesce("last.seq", F.lit(-1)))
        .join(sold_per_seg, ["car_id", "seg_key"], "left").join(total_sold, "car_id", "left")
        .withColumns({f: F.when(F.col("last").isNull(), F.col("base")[f]).otherwise(F.col("last.car")[f]) for f in CAR_FIELDS})
        .withColumns({
            "id": F.col("car_id"),
            "amount": (F.col("amount") - F.coalesce("n", F.lit(0))).cast("int"),
            "sold": F.coalesce("sold", F.lit(0)).cast("long"),
        })
        .select(*CAR_COLUMNS, "sold")
    )
    return final, status
