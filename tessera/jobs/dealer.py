"""Jobs over the car catalogue (``cars``) and the dealer service request log
(``app_requests``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import dealer as D
from tessera.runtime import scratch_dir
from tessera.sources.tables import read_table


def _cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cars")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_requests")


_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NWS = r"[^@\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g') = '')"


def _errors(rules: list[tuple[str, str]]) -> str:
    return "list_filter([" + ", ".join(f"CASE WHEN {c} THEN '{m}' END" for c, m in rules) + "], lambda x: x IS NOT NULL)"


def _car_rules_sql(p: str = "") -> list[tuple[str, str]]:
    return [
        (_blank(f"{p}brand"), "brand"), (_blank(f"{p}model"), "model"), (_blank(f"{p}fuel"), "fuel"),
        (f"({p}engine IS NULL OR {p}engine < 500)", "engine"),
        (f"({p}seats IS NULL OR {p}seats < 1)", "seats"),
        (f"({p}price IS NULL OR {p}price < 1)", "price"),
        (f"({p}amount IS NULL OR {p}amount < 1 OR {p}amount > 20000)", "amount"),
    ]


def validate_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failing fields of every catalogue car; invalid cars go to a quarantine table."""
    checked = D.validate_cars(_cars(spark, data_dir))
    out = out_dir or scratch_dir(spark, "catalogue_quarantine")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked.select("id", "errors", "valid")


VALIDATE_CATALOGUE_SQL = f"""
SELECT id, errors, len(errors) = 0 AS valid FROM (SELECT id, {_errors(_car_rules_sql())} AS errors FROM cars)
"""


def validate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing fields of every registration request."""
    return D.validate_parties(_requests(spark, data_dir)).select("seq", "op", "afm", "errors", "valid")


_PARTY_RULES_SQL = [
    ("(afm IS NULL OR afm < 100000000 OR afm > 999999999)", "afm"),
    (f"(op = 'register_client' AND {_blank('first_name')})", "first_name"),
    (f"(op = 'register_client' AND {_blank('last_name')})", "last_name"),
    (f"(op = 'register_client' AND ({_blank('email')} OR NOT regexp_full_match(email, '{_NWS}+@{_NWS}+')))", "email"),
    (f"(op = 'register_dealer' AND {_blank('name')})", "name"),
    (f"(op = 'register_dealer' AND {_blank('owner')})", "owner"),
]

_PARTIES_CTE = f"""
WITH reg AS (
  SELECT seq, op, afm, errors, len(errors) = 0 AS valid FROM (
    SELECT seq, op, afm, {_errors(_PARTY_RULES_SQL)} AS errors FROM app_requests
    WHERE op IN ('register_client', 'register_dealer'))),
parties AS (
  SELECT r.seq, r.afm, CASE WHEN r.op = 'register_client' THEN 1 ELSE 2 END AS role,
         CASE WHEN NOT r.valid THEN 'invalid'
              WHEN r.afm IN (SELECT dealership_afm FROM cars) THEN 'exists'
              WHEN EXISTS (SELECT 1 FROM reg e WHERE e.valid AND e.afm = r.afm AND e.seq < r.seq) THEN 'exists'
              ELSE 'registered' END AS status
  FROM reg r)
"""

VALIDATE_REGISTRATIONS_SQL = _PARTIES_CTE + "SELECT * FROM reg"


def register_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision on every registration request."""
    return D.register_parties(_requests(spark, data_dir), _cars(spark, data_dir))


REGISTER_PARTIES_SQL = _PARTIES_CTE + "SELECT seq, afm, role::INTEGER AS role, status FROM parties"

DEALERS = [100000001]


def dealer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue cars of dealership 100000001."""
    return D.dealer_inventory(_cars(spark, data_dir), DEALERS)


DEALER_INVENTORY_SQL = "SELECT * FROM cars WHERE dealership_afm IN (100000001)"

SEARCH = {
    "brand": None, "model": None, "fuel": "Petrol", "seats": 5,
    "price_min": 16000, "price_max": 18000, "engine_min": 1000, "engine_max": None,
}


def search_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Petrol five-seaters priced 16,000 to 18,000 with at least 1,000 cc."""
    return D.optional_search(_cars(spark, data_dir), SEARCH)


SEARCH_CARS_SQL = """
SELECT * FROM cars WHERE fuel = 'Petrol' AND seats = 5 AND price BETWEEN 16000 AND 18000 AND engine >= 1000
"""


def apply_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every purchase request."""
    return D.apply_purchases(_cars(spark, data_dir), _requests(spark, data_dir))


_PURCHASES_CTE = """
WITH p AS (SELECT r.seq, r.car_id, c.id AS known, c.amount,
                  row_number() OVER (PARTITION BY r.car_id ORDER BY r.seq) AS n
           FROM app_requests r LEFT JOIN cars c ON c.id = r.car_id WHERE r.op = 'purchase'),
ps AS (SELECT seq, car_id, CASE WHEN known IS NULL THEN 'unknown_car'
                                WHEN amount > 0 AND n <= amount THEN 'ok' ELSE 'sold_out' END AS status FROM p)
"""

APPLY_PURCHASES_SQL = _PURCHASES_CTE + "SELECT * FROM ps"


def remaining_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock left on every car after the purchases."""
    cars, reqs = _cars(spark, data_dir), _requests(spark, data_dir)
    return D.remaining_stock(cars, D.apply_purchases(cars, reqs))


REMAINING_STOCK_SQL = _PURCHASES_CTE + """
SELECT c.id, c.amount, coalesce(s.sold, 0)::BIGINT AS sold, (c.amount - coalesce(s.sold, 0))::INTEGER AS remaining
FROM cars c LEFT JOIN (SELECT car_id, count(*) AS sold FROM ps WHERE status = 'ok' GROUP BY car_id) s
ON s.car_id = c.id
"""


def apply_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every test-drive reservation."""
    return D.apply_reservations(_cars(spark, data_dir), _requests(spark, data_dir))


_RESERVATIONS_CTE = """
WITH r AS (
  SELECT q.seq, q.car_id, q.timeslot, c.id AS known,
         CASE WHEN regexp_full_match(q.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(try_strptime(q.date, '%Y-%m-%d') AS DATE) END AS parsed
  FROM app_requests q LEFT JOIN cars c ON c.id = q.car_id WHERE q.op = 'reserve'),
chk AS (SELECT *, CASE WHEN known IS NULL THEN 'unknown_car' WHEN parsed IS NULL THEN 'invalid_date'
                       WHEN timeslot IS NULL OR timeslot < 0 OR timeslot > 15 THEN 'invalid_slot' END AS chk FROM r),
st AS (SELECT *, coalesce(chk, CASE WHEN seq = min(seq) FILTER (WHERE chk IS NULL)
                                    OVER (PARTITION BY car_id, parsed, timeslot) THEN 'ok' ELSE 'taken' END) AS status
       FROM chk),
res AS (SELECT seq, car_id, CASE WHEN status = 'ok' THEN parsed END AS day, timeslot, status,
               CASE WHEN status = 'ok' THEN
                 lpad(((540 + 30 * timeslot) // 60)::VARCHAR, 2, '0') || ':' || lpad(((540 + 30 * timeslot) % 60)::VARCHAR, 2, '0')
                 || ' - ' ||
                 lpad(((570 + 30 * timeslot) // 60)::VARCHAR, 2, '0') || ':' || lpad(((570 + 30 * timeslot) % 60)::VARCHAR, 2, '0')
               END AS slot_label FROM st)
"""

APPLY_RESERVATIONS_SQL = _RESERVATIONS_CTE + "SELECT * FROM res"


def free_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbooked slots for each car and day that reservations asked about."""
    cars, reqs = _cars(spark, data_dir), _requests(spark, data_dir)
    return D.free_slots(cars, reqs, D.apply_reservations(cars, reqs))


FREE_SLOTS_SQL = _RESERVATIONS_CTE + """
SELECT p.car_id, p.parsed AS day,
       list_sort(list_filter(range(0, 16)::INTEGER[], lambda s: NOT list_contains(coalesce(b.booked, []), s))) AS free
FROM (SELECT DISTINCT car_id, parsed FROM r WHERE known IS NOT NULL AND parsed IS NOT NULL) p
LEFT JOIN (SELECT car_id, day, list(timeslot) AS booked FROM res WHERE status = 'ok' GROUP BY car_id, day) b
ON b.car_id = p.car_id AND b.day = p.parsed
"""


def apply_owner_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final values of cars changed by their owners; writes the status of every update."""
    cars, reqs = _cars(spark, data_dir), _requests(spark, data_dir)
    out = out_dir or scratch_dir(spark, "owner_updates")
    D.update_status(cars, reqs).select("seq", "car_id", "status").write.mode("overwrite").parquet(f"{out}/status")
    return D.apply_owner_updates(cars, reqs)


APPLY_OWNER_UPDATES_SQL = """
WITH ok AS (SELECT r.seq, r.car_id, r.car FROM app_requests r JOIN cars c
            ON c.id = r.car_id AND c.dealership_afm = r.afm WHERE r.op = 'update_car'),
last AS (SELECT car_id, count(*) AS updates, max(seq) AS last_seq, arg_max({'c': car}, seq) AS l
         FROM ok GROUP BY car_id)
SELECT c.id, l.l.c.brand AS brand, l.l.c.model AS model, l.l.c.fuel AS fuel, l.l.c.engine AS engine,
       l.l.c.seats AS seats, l.l.c.price AS price, l.l.c.info AS info, l.l.c.amount AS amount,
       c.dealership_afm, l.updates::BIGINT AS updates, l.last_seq
FROM cars c JOIN last l ON l.car_id = c.id
"""


def append_cars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted new cars with fresh ids; the catalogue with them appended is written."""
    cars, reqs = _cars(spark, data_dir), _requests(spark, data_dir)
    new = D.append_cars(cars, reqs, D.register_parties(reqs, cars))
    out = out_dir or scratch_dir(spark, "catalogue")
    cars.unionByName(new.drop("seq")).write.mode("overwrite").parquet(f"{out}/cars")
    return new


def dealer_app_replay(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the whole request log: write the status of every request, the
    accepted registrations, the catalogue with accepted new cars and the
    accepted reservations; return every catalogue car's final state and sales."""
    cars, reqs = _cars(spark, data_dir), _requests(spark, data_dir)
    out = out_dir or scratch_dir(spark, "dealer_app")
    parties = D.register_parties(reqs, cars)
    new_cars = D.append_cars(cars, reqs, parties)
    reservations = D.apply_reservations(cars, reqs)
    final, purchases = D.replay_catalogue(cars, reqs)
    final.write.mode("overwrite").parquet(f"{out}/final_cars")
    final = spark.read.parquet(f"{out}/final_cars")
    updates = D.update_status(cars, reqs)
    adds = reqs.where(F.col("op") == "add_car").select("seq").join(
        new_cars.select("seq", F.lit("added").alias("status")), "seq", "left"
    ).select("seq", F.coalesce("status", F.lit("rejected")).alias("status"))
    statuses = (
        parties.select("seq", "status")
        .unionByName(adds)
        .unionByName(updates.select("seq", "status"))
        .unionByName(purchases.select("seq", "status"))
        .unionByName(reservations.select("seq", "status"))
    )
    statuses.join(reqs.select("seq", "op"), "seq").write.mode("overwrite").parquet(f"{out}/status")
    parties.where(F.col("status") == "registered").write.mode("overwrite").parquet(f"{out}/parties")
    final.drop("sold").unionByName(new_cars.drop("seq")).write.mode("overwrite").parquet(f"{out}/catalogue")
    reservations.where(F.col("status") == "ok").write.mode("overwrite").parquet(f"{out}/reservations")
    return final
