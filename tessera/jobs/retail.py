"""Batch retail jobs over the ``receipts`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import retail
from tessera.runtime import cut_lineage, scratch_dir
from tessera.sources.csv import csv_export_clean, csv_scan_text, csv_sink
from tessera.sources.tables import RECEIPTS, read_table

RECEIPT_COLUMNS = [f.name for f in RECEIPTS.fields]

# DuckDB: round() on doubles rounds half away from zero, as Spark's does.
_CLEAN_CTE = """
clean AS (
  SELECT invoice_no, customer_id, gender, age, category, quantity,
         round(price * 0.1) AS price,
         replace(payment_method, ' ', '_') AS payment_method, invoice_date,
         upper(replace(shopping_mall, ' ', '_')) AS shopping_mall, received_at
  FROM receipts)
"""


def receipt_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of receipt rows, nothing filtered."""
    return retail.row_count(read_table(spark, data_dir, "receipts"))


RECEIPT_ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM receipts"


def clean_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every receipt with cleaned payment method and mall and a whole-euro price."""
    return retail.clean_sales(read_table(spark, data_dir, "receipts")).select(*RECEIPT_COLUMNS)


CLEAN_RECEIPTS_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM clean"


def transactions_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per quantity value."""
    return retail.count_by_quantity(read_table(spark, data_dir, "receipts"))


TRANSACTIONS_BY_QUANTITY_SQL = (
    'SELECT quantity, count(*)::BIGINT AS "count" FROM receipts GROUP BY quantity'
)


def invoice_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euro total of every receipt row."""
    return retail.line_totals(retail.clean_sales(read_table(spark, data_dir, "receipts")))


INVOICE_LINE_TOTALS_SQL = f"WITH {_CLEAN_CTE} SELECT invoice_no, price * quantity AS total FROM clean"


def mall_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned mall: euro revenue, units and sales rows."""
    return retail.mall_statistics(retail.clean_sales(read_table(spark, data_dir, "receipts")))


MALL_STATISTICS_SQL = f"""
WITH {_CLEAN_CTE}
SELECT shopping_mall, round(sum(price * quantity)) AS total_money_spent_EUR,
       sum(quantity)::BIGINT AS sold_products_amount, count(*)::BIGINT AS total_transactions
FROM clean WHERE shopping_mall IS NOT NULL GROUP BY shopping_mall
"""


def retail_batch_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole batch job: clean, convert, write the per-quantity counts,
    the invoice totals and the mall statistics as CSV, and return the mall
    statistics sorted by mall.

    The cleaned receipts are one lazy projection over the scan; each output
    is its own plan, so no input-sized data is cached.
    """
    out = out_dir or scratch_dir(spark, "retail_batch_report")
    clean = retail.clean_sales(read_table(spark, data_dir, "receipts"))
    csv_sink(retail.count_by_quantity(clean), f"{out}/transactions_by_quantity")
    csv_sink(retail.line_totals(clean), f"{out}/invoice_totals")
    stats = retail.sorted_by_mall(cut_lineage(retail.mall_statistics(clean)))
    csv_sink(stats, f"{out}/mall_statistics")
    return stats


RETAIL_BATCH_REPORT_SQL = MALL_STATISTICS_SQL + " ORDER BY shopping_mall"


def validate_receipts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every receipt against the ten entry rules; write accepted rows to
    a clean table, rejected rows with their errors to a quarantine table, and
    accepted rows as trimmed UTF-8 CSV lines."""
    out = out_dir or scratch_dir(spark, "validate_receipts")
    checked = retail.validate_sales(read_table(spark, data_dir, "receipts"))
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.where("accepted").drop("errors", "accepted").write.mode("overwrite").parquet(f"{out}/clean")
    checked.where(~F.col("accepted")).drop("accepted").write.mode("overwrite").parquet(f"{out}/quarantine")
    csv_export_clean(checked.where("accepted").drop("errors", "accepted"), f"{out}/export")
    return checked


_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g') = '')"


_SALES_RULES_SQL = [
    (_blank_sql("invoice_no"), "Invoice No is required"),
    (_blank_sql("customer_id"), "Customer ID is required"),
    ("(gender IS NULL OR gender = '')", "Gender must be selected"),
    ("(age IS NULL OR age < 1 OR age > 120)", "Age must be a positive number"),
    (_blank_sql("category"), "Category is required"),
    ("(quantity IS NULL OR quantity <= 0)", "Quantity must be a positive number"),
    ("(price IS NULL OR price <= 0)", "Price must be a positive number."),
    ("(payment_method IS NULL OR payment_method = '')", "Payment Method must be selected"),
    (_blank_sql("invoice_date"), "Invoice Date is required"),
    (_blank_sql("shopping_mall"), "Shopping Mall is required"),
]

_ERRORS_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN {cond} THEN '{msg}' END" for cond, msg in _SALES_RULES_SQL
) + "], lambda x: x IS NOT NULL)"

VALIDATE_RECEIPTS_SQL = f"""
SELECT *, len(errors) = 0 AS accepted FROM (
  SELECT *, {_ERRORS_SQL} AS errors FROM receipts)
"""

# Held rows are those received before this instant; later rows are new.
APPEND_CUTOFF = "2023-07-01 00:00:00"


def append_valid_receipts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held receipts plus the newly received ones that pass the entry rules."""
    rows = read_table(spark, data_dir, "receipts")
    cutoff = F.make_timestamp(F.lit(2023), F.lit(7), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    held = rows.where(F.col("received_at") < cutoff)
    new = rows.where(F.col("received_at") >= cutoff)
    folder = out_dir or scratch_dir(spark, "append_valid_receipts")
    retail.append_sales(held, new).write.mode("overwrite").parquet(f"{folder}/receipts_appended")
    return spark.read.parquet(f"{folder}/receipts_appended")


APPEND_VALID_RECEIPTS_SQL = f"""
SELECT * FROM receipts WHERE received_at < TIMESTAMPTZ '{APPEND_CUTOFF}+00'
UNION ALL
SELECT * EXCLUDE (errors) FROM (
  SELECT *, {_ERRORS_SQL} AS errors FROM receipts
  WHERE received_at >= TIMESTAMPTZ '{APPEND_CUTOFF}+00') WHERE len(errors) = 0
"""


def current_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice as it was last delivered, resent and corrected rows settled."""
    return retail.latest_per_invoice(read_table(spark, data_dir, "receipts"))


CURRENT_INVOICES_SQL = """
SELECT * FROM receipts QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY
  received_at DESC NULLS LAST, customer_id DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST,
  category DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST, payment_method DESC NULLS LAST,
  invoice_date DESC NULLS LAST, shopping_mall DESC NULLS LAST) = 1
"""


def arrival_order() -> list:
    """Receipts by arrival, then invoice number, then the other columns."""
    others = [c for c in RECEIPT_COLUMNS if c not in ("received_at", "invoice_no")]
    return [F.col(c).asc_nulls_first() for c in ["received_at", "invoice_no", *others]]


def apply_receipt_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """All receipts, numbered from 1 in order of arrival, with the last valid
    correction of each position put in its place."""
    rows = retail.number_rows(read_table(spark, data_dir, "receipts"), arrival_order(), "received_at")
    edited = retail.apply_row_edits(rows, read_table(spark, data_dir, "receipt_edits"))
    return edited.select("row_no", *RECEIPT_COLUMNS, "edited")


_ARRIVAL_SQL = ", ".join(f"{c} NULLS FIRST" for c in ["received_at", "invoice_no"] + [
    c for c in RECEIPT_COLUMNS if c not in ("received_at", "invoice_no")])

APPLY_RECEIPT_EDITS_SQL = f"""
WITH held AS (SELECT row_number() OVER (ORDER BY {_ARRIVAL_SQL}) AS row_no, * FROM receipts),
valid AS (SELECT * EXCLUDE (errors) FROM (SELECT *, {_ERRORS_SQL} AS errors FROM receipt_edits) WHERE len(errors) = 0),
last AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY seq DESC) = 1)
SELECT h.row_no, {", ".join(f"CASE WHEN l.seq IS NULL THEN h.{c} ELSE l.{c} END AS {c}" for c in retail.SALES_COLUMNS)},
       h.received_at, l.seq IS NOT NULL AS edited
FROM held h LEFT JOIN last l ON l.row_no = h.row_no
"""

PAGE, PAGE_SIZE = 3, 20


def receipts_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 3 of the receipts, 20 rows, ordered by arrival then invoice."""
    rows = read_table(spark, data_dir, "receipts")
    return retail.paginate(rows, arrival_order(), PAGE, PAGE_SIZE)


RECEIPTS_PAGE_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM receipts),
page AS (
  SELECT * FROM receipts
  ORDER BY received_at NULLS FIRST, invoice_no NULLS FIRST, customer_id NULLS FIRST,
           gender NULLS FIRST, age NULLS FIRST, category NULLS FIRST, quantity NULLS FIRST,
           price NULLS FIRST, payment_method NULLS FIRST, invoice_date NULLS FIRST,
           shopping_mall NULLS FIRST
  LIMIT {PAGE_SIZE} OFFSET {(PAGE - 1) * PAGE_SIZE})
SELECT (row_number() OVER (ORDER BY received_at NULLS FIRST, invoice_no NULLS FIRST,
         customer_id NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, category NULLS FIRST,
         quantity NULLS FIRST, price NULLS FIRST, payment_method NULLS FIRST,
         invoice_date NULLS FIRST, shopping_mall NULLS FIRST))::INTEGER AS row_in_page,
       page.*, ceil(n.n / {PAGE_SIZE})::BIGINT AS page_count, {PAGE} > 1 AS has_prev,
       {PAGE} < ceil(n.n / {PAGE_SIZE}) AS has_next
FROM page, n
"""


def typed_receipts(text: DataFrame) -> DataFrame:
    """Receipts read as text, each column with its declared type; text that is
    no number becomes null."""
    types = {f.name: f.dataType.simpleString() for f in RECEIPTS.fields}
    return text.select(*[F.col(c) if types[c] == "string" else F.col(c).try_cast(types[c]).alias(c) for c in text.columns])


def import_receipt_files(spark: SparkSession, path: str, files: str = "*.csv", out_dir: str | None = None) -> DataFrame:
    """Load every delivered CSV file (named like ``files``) under ``path`` into one typed sales table.

    Header lines, blank lines and lines with a single cell are left out,
    repeated records stay, and an empty cell is null.
    """
    out = out_dir or scratch_dir(spark, "import_receipt_files")
    typed_receipts(csv_scan_text(spark, path, retail.SALES_COLUMNS, files)).write.mode("overwrite").parquet(f"{out}/sales")
    return spark.read.parquet(f"{out}/sales")


def validate_receipt_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Validate receipt CSV files read as text: lines holding a single cell
    are skipped, numbers are read with ``try_cast`` (text that is not a
    number fails its rule), then the ten entry rules apply as in
    ``validate_receipts`` and the same tables are written."""
    typed = typed_receipts(csv_scan_text(spark, path, RECEIPT_COLUMNS))
    out = out_dir or scratch_dir(spark, "validate_receipt_files")
    checked = retail.validate_sales(typed)
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.where("accepted").drop("errors", "accepted").write.mode("overwrite").parquet(f"{out}/clean")
    checked.where(~F.col("accepted")).drop("accepted").write.mode("overwrite").parquet(f"{out}/quarantine")
    csv_export_clean(checked.where("accepted").drop("errors", "accepted"), f"{out}/export")
    return checked
