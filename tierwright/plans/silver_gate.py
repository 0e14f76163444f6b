"""Gate between silver and gold: keys, references, histories and business rules of all silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.operators.known_ids import id_bitmaps, unknown_ids
from tierwright.operators.quality import duplicate_keys
from tierwright.operators.scd import coverage_faults, scd2_current
from tierwright.plans import customers, orders, products
from tierwright.plans.gates import require_types
from tierwright.session import new_run_dir
from tierwright.sources.files import persisted, release, stage
from tierwright.sources.tables import read_table

_VALIDITY = {"effective_date": "date", "end_date": "date", "is_current": "boolean"}
#: Columns that each silver table must have, with their types.
COLUMNS = {
    "silver.orders": {"order_id": "bigint", "customer_id": "bigint", "order_date": "date", "order_amount": "decimal(10,2)",
                      "status": "string", **_VALIDITY, "created_at": "timestamp", "updated_at": "timestamp"},
    "silver.customers": {"customer_id": "bigint", "name": "string", "address": "string", "email": "string",
                         "country": "string", "segment": "string", **_VALIDITY},
    "silver.products": {"product_id": "bigint", "current_price": "decimal(10,2)", "previous_price": "decimal(10,2)",
                        "price_changed_date": "date"},
    "silver.order_items": {"order_id": "bigint", "line_no": "int", "product_id": "bigint", "quantity": "int",
                           "unit_price": "decimal(10,2)"},
}
KEYS = {"silver.orders": ["order_id", "effective_date"], "silver.customers": ["customer_id", "effective_date"],
        "silver.products": ["product_id"], "silver.order_items": ["order_id", "line_no"]}


def _rows(counts: DataFrame) -> int:
    return counts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]


def _lines_without_parent(lines: DataFrame, known_orders: DataFrame, known_products: DataFrame) -> int:
    """Lines whose order or product is unknown, each counted once."""
    no_order = persisted(unknown_ids(lines, "order_id", known_orders), "unknown-orders")
    no_product = unknown_ids(lines, "product_id", known_products)
    lost = no_order.select(F.col("order_id").alias("_order"))
    neither = unknown_ids(lines.join(lost, F.col("order_id").eqNullSafe(F.col("_order")), "left_semi"), "product_id", known_products)
    return _rows(no_order) + _rows(no_product) - _rows(neither)


def judge_silver(tables: dict[str, DataFrame]) -> list[tuple[str, str, int]]:
    """(table, check, failed rows) of the silver tables, which must all be given."""
    for name, columns in COLUMNS.items():
        require_types(tables[name], columns)
    current = {name: scd2_current(tables[name]) for name in ("silver.orders", "silver.customers")}
    lines = tables["silver.order_items"]

    def known(rows: DataFrame, key: str) -> DataFrame:
        return persisted(id_bitmaps(rows, key), "known-ids")
    found = []
    for name, table in tables.items():
        found += [(name, "populated", int(table.isEmpty())), (name, "unique", duplicate_keys(table, KEYS[name]).first()[0])]
    no_customer = unknown_ids(current["silver.orders"], "customer_id", known(current["silver.customers"], "customer_id"))
    found += [("silver.orders", "references", _rows(no_customer)),
              ("silver.order_items", "references", _lines_without_parent(
                  lines, known(current["silver.orders"], "order_id"), known(tables["silver.products"], "product_id")))]
    for name in current:
        key = KEYS[name][0]
        overlaps = coverage_faults(tables[name], key).where("kind = 'overlap'")
        # distinct keeps a NULL key, which countDistinct would not count
        found.append((name, "history", overlaps.select(key).distinct().count()))
    return found + [("silver.orders", "values", current["silver.orders"].where("order_amount <= 0").count()),
                    ("silver.order_items", "values", lines.where("quantity <= 0 or unit_price <= 0").count())]


def publish_sound(spark: SparkSession, candidates: dict[str, DataFrame], base: str) -> DataFrame:
    """Store the candidates unseen, check what is stored, and release the tables that pass all their checks.

    A table that fails keeps its previous version readable, and each failed check is added to the alerts.
    """
    staged = {name: stage(df, f"{base}/{name.replace('.', '/')}") for name, df in candidates.items()}
    results = judge_silver({name: spark.read.parquet(path) for name, path in staged.items()})
    failed = {name for name, _, n in results if n}
    for name, version in staged.items():
        if name not in failed:
            release(spark, f"{base}/{name.replace('.', '/')}", version)
    report = spark.createDataFrame([(name, check, n, n == 0, name not in failed) for name, check, n in results],
                                   "table_name string, check string, failed_rows bigint, passed boolean, publish boolean")
    report.where("not passed").withColumn("severity", F.lit("critical")).write.mode("append").parquet(f"{base}/audit/silver_alerts")
    return report


def silver_publish_gate(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build all silver tables and let only those that pass their checks go on to gold."""
    return publish_sound(spark, {
        "silver.orders": orders.silver_orders(spark, source_dir),
        "silver.customers": customers.customer_master_scd2_sync(spark, source_dir),
        "silver.products": products.product_price_scd3(spark, source_dir),
        "silver.order_items": read_table(spark, source_dir, "order_lines"),
    }, target or new_run_dir(spark, "silver-publish"))


def _gate_sql() -> str:
    """DuckDB statement of the report, with references looked up row by row."""
    parts = []

    def add(table: str, check: str, count: str) -> None:
        parts.append(f"SELECT '{table}' AS t, '{check}' AS c, ({count}) AS n")
    names = {name: name.replace("silver.", "s_") for name in KEYS}
    for name, view in names.items():
        add(name, "populated", f"SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM {view}")
        add(name, "unique", f"SELECT (SELECT count(*) FROM {view}) - count(*) FROM (SELECT DISTINCT {', '.join(KEYS[name])} FROM {view})")
    add("silver.orders", "references", "SELECT count(*) FROM s_orders o WHERE is_current AND NOT EXISTS "
        "(SELECT 1 FROM s_customers c WHERE c.is_current AND c.customer_id = o.customer_id)")
    add("silver.order_items", "references", "SELECT count(*) FROM s_order_items i WHERE NOT EXISTS "
        "(SELECT 1 FROM s_orders o WHERE o.is_current AND o.order_id = i.order_id) OR NOT EXISTS "
        "(SELECT 1 FROM s_products p WHERE p.product_id = i.product_id)")
    for name in ("silver.orders", "silver.customers"):
        key, view = KEYS[name][0], names[name]
        add(name, "history", f"SELECT count(DISTINCT a.{key}) FROM {view} a JOIN {view} b ON "
            f"a.{key} = b.{key} AND a.effective_date < b.effective_date "
            "AND coalesce(a.end_date, DATE '9999-01-01') >= b.effective_date AND coalesce(b.end_date, DATE '9999-01-01') >= b.effective_date")
    add("silver.orders", "values", "SELECT count(*) FROM s_orders WHERE is_current AND order_amount <= 0")
    add("silver.order_items", "values", "SELECT count(*) FROM s_order_items WHERE quantity <= 0 OR unit_price <= 0")
    return f"""
WITH s_orders AS MATERIALIZED ({orders.SILVER_ORDERS_SQL}), s_customers AS MATERIALIZED ({customers.SILVER_CUSTOMERS_SQL}),
s_products AS MATERIALIZED ({products.PRODUCT_PRICE_SCD3_SQL}), s_order_items AS (SELECT * FROM order_lines),
r AS ({' UNION ALL '.join(parts)})
SELECT t, c, n, n = 0, max(n) OVER (PARTITION BY t) = 0 FROM r
"""


SILVER_PUBLISH_GATE_SQL = _gate_sql()
