"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps jobs independent of file metadata and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _B, _TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RECEIPTS = _struct(
    ("invoice_no", _S), ("customer_id", _S), ("gender", _S), ("age", _I),
    ("category", _S), ("quantity", _I), ("price", _D), ("payment_method", _S),
    ("invoice_date", _S), ("shopping_mall", _S), ("received_at", _TS),
)

AWARDS = _struct(("wins", _I), ("nominations", _I), ("text", _S))

RECEIPT_EDITS = _struct(
    ("seq", _L), ("row_no", _L), *[(f.name, f.dataType) for f in RECEIPTS.fields if f.name != "received_at"],
)

MOVIES = _struct(
    ("_id", _S), ("title", _S), ("year", _S), ("released", _TS), ("rated", _S),
    ("runtime", _I), ("num_mflix_comments", _I), ("genres", T.ArrayType(_S)),
    ("cast", T.ArrayType(_S)), ("countries", T.ArrayType(_S)),
    ("directors", T.ArrayType(_S)), ("awards", AWARDS), ("plot", _S),
)

MOVIE_COMMENTS = _struct(
    ("_id", _S), ("name", _S), ("email", _S), ("movie_id", _S), ("text", _S), ("date", _TS),
)

QA_NODES = _struct(
    ("node_id", _L), ("label", _S), ("display_name", _S), ("title", _S),
    ("view_count", _L), ("name", _S), ("score", _I), ("created_at", _TS),
)

QA_EDGES = _struct(("edge_id", _L), ("src", _L), ("dst", _L), ("rel", _S))

LINK_REQUESTS = _struct(
    ("seq", _L), ("ts", _TS), ("op", _S), ("user", _S), ("long_url", _S), ("code", _S),
)

CAR_FIELDS = _struct(
    ("brand", _S), ("model", _S), ("fuel", _S), ("engine", _I), ("seats", _I),
    ("price", _D), ("info", _S), ("amount", _I),
)

CARS = _struct(("id", _L), *[(f.name, f.dataType) for f in CAR_FIELDS.fields], ("dealership_afm", _L))

APP_REQUESTS = _struct(
    ("seq", _L), ("ts", _TS), ("op", _S), ("afm", _L), ("first_name", _S),
    ("last_name", _S), ("email", _S), ("name", _S), ("owner", _S), ("car_id", _L),
    ("date", _S), ("timeslot", _I), ("car", CAR_FIELDS),
)

COMPANY_FEATURES = [
    "current_ratio", "debt_ratio", "return_on_assets", "return_on_equity",
    "asset_turnover", "net_margin", "log_total_assets", "interest_cover",
]

COMPANIES = _struct(
    ("company_id", _L), *[(f, _D) for f in COMPANY_FEATURES], ("sector", _S),
    ("employees", _I), ("audited", _B), ("status", _I), ("year", _I),
)

_IA = T.ArrayType(_I)

ALLOC_INSTANCES = _struct(
    ("instance_id", _L), ("capacity", _IA), ("deployment_cost", _IA),
    ("demand", _IA), ("unit_cost", T.ArrayType(_IA)),
)

ALLOC_PLANS = _struct(("plan_id", _L), ("instance_id", _L), ("assignment", _IA), ("submitted_at", _TS))

FIRE_PLANS = _struct(
    ("plan_id", _L), ("instance_id", _L), ("water_cap", _IA), ("service_time", _IA),
    ("start_fill", _IA), ("start_service", _IA),
)

EMBEDDINGS = _struct(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I))

IMAGES = _struct(("image_id", _L), ("split", _S), ("label", _I), ("pixels", T.ArrayType(_IA)))

GEO_LINES = _struct(("line_id", _L), ("layer", _S), ("line", _S))

SCHEMAS: dict[str, T.StructType] = {
    "receipts": RECEIPTS,
    "receipt_edits": RECEIPT_EDITS,
    "movies": MOVIES,
    "movie_comments": MOVIE_COMMENTS,
    "qa_nodes": QA_NODES,
    "qa_edges": QA_EDGES,
    "link_requests": LINK_REQUESTS,
    "cars": CARS,
    "app_requests": APP_REQUESTS,
    "companies": COMPANIES,
    "alloc_instances": ALLOC_INSTANCES,
    "alloc_plans": ALLOC_PLANS,
    "fire_plans": FIRE_PLANS,
    "embeddings": EMBEDDINGS,
    "images": IMAGES,
    "geo_lines": GEO_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
