"""Gold tables: facts, dimensions and stored aggregates, and their refreshes.

Aggregations run partially before the shuffle, so a customer that holds a
large share of the orders is summed map-side. Joins to per-customer tables
are equi-joins on the key; adaptive execution broadcasts a side only when its
measured size is below the broadcast threshold and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwright.functions.columns import ORDER_STATUSES, cents, month_start

FACT_COLUMNS = ("order_id", "customer_id", "order_date", "month_year", "order_amount",
                "discount_amount", "net_amount", "status")
MONTHLY_COLUMNS = ("month_year", "customer_id", "total_orders", "total_amount", "avg_order_size")


def customer_rates(discounts: DataFrame, key: str = "customer_id",
                   rate: str = "discount_pct", updated: str = "updated_at") -> DataFrame:
    """One usable discount rate per customer: the rate of its latest row
    (ties: the greater rate); NULL or outside [0, 1] means 0."""
    latest = (discounts.groupBy(key)
              .agg(F.max(F.struct(F.col(updated), F.col(rate))).alias("_l")))
    r = F.col("_l").getField(rate)
    usable = F.when(r.isNotNull() & (r >= 0) & (r <= 1), r).otherwise(F.lit(0))
    return latest.select(key, usable.cast("decimal(5,4)").alias(rate))


def fact_orders(current_orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Gold order fact: ``month_year``, discount rounded half up to cents and
    net = amount - discount, so the two add up. No rate means 0; a NULL
    amount gives NULL discount and net."""
    j = current_orders.join(rates, "customer_id", "left")
    pct = F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(5,4)"))
    discount = cents(F.col("order_amount") * pct)
    return (j.withColumn("discount_amount", discount)
             .select("order_id", "customer_id", "order_date",
                     month_start("order_date").alias("month_year"),
                     "order_amount", "discount_amount",
                     (F.col("order_amount") - F.col("discount_amount")).cast("decimal(10,2)")
                     .alias("net_amount"),
                     "status"))


def refresh_facts(facts: DataFrame, changed_current: DataFrame, rates: DataFrame) -> DataFrame:
    """Upsert the fact rows of changed current orders by ``order_id``."""
    fresh = fact_orders(changed_current, rates)
    kept = facts.join(fresh.select("order_id"), "order_id", "left_anti")
    return kept.unionByName(fresh)


def _amount_aggs() -> list[Column]:
    total = F.sum("order_amount")
    return [F.count(F.lit(1)).alias("total_orders"),
            total.cast("decimal(15,2)").alias("total_amount"),
            F.count("order_amount").alias("_n")]


def monthly_sales(current_orders: DataFrame) -> DataFrame:
    """Per order month and customer: order count (NULL amounts included), sum
    of amounts (NULL when none) and average per non-NULL amount, half up to cents."""
    g = (current_orders.withColumn("month_year", month_start("order_date"))
                       .groupBy("month_year", "customer_id").agg(*_amount_aggs()))
    avg = cents(F.try_divide(F.col("total_amount").cast("decimal(20,2)"),
                             F.col("_n").cast("decimal(20,0)")))
    return g.select("month_year", "customer_id", "total_orders", "total_amount",
                    F.when(F.col("_n") > 0, avg).alias("avg_order_size"))


def refresh_monthly_sales(stored: DataFrame, current_orders: DataFrame,
                          touched: DataFrame) -> DataFrame:
    """Replace the (month_year, customer_id) groups listed in ``touched`` with
    their recomputed rows; groups left without orders disappear and the
    other stored groups are kept as they are."""
    groups = touched.select("month_year", "customer_id").distinct()
    scope = (current_orders.withColumn("month_year", month_start("order_date"))
                           .join(groups, ["month_year", "customer_id"], "left_semi")
                           .drop("month_year"))
    fresh = monthly_sales(scope)
    kept = stored.join(groups, ["month_year", "customer_id"], "left_anti")
    return kept.unionByName(fresh.select(*MONTHLY_COLUMNS))


def customer_totals(current_orders: DataFrame) -> DataFrame:
    """Total non-NULL amount and order count per customer."""
    return (current_orders.groupBy("customer_id")
            .agg(F.sum("order_amount").cast("decimal(15,2)").alias("total_amount"),
                 F.count(F.lit(1)).alias("order_count")))


def country_totals(current_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Two-level rollup: totals per customer, looked up to a normalised
    country (trimmed, upper case; NULL when unknown), then summed per country."""
    per_customer = customer_totals(current_orders)
    country = customers.select("customer_id",
                               F.upper(F.trim(F.col("country"))).alias("country"))
    return (per_customer.join(country, "customer_id", "left")
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("order_count").alias("order_count"),
                 F.sum("total_amount").cast("decimal(15,2)").alias("total_amount")))


def dim_customers(current_customers: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Customer dimension with lifetime value (0 without amounts) and last order date."""
    per = (current_orders.groupBy("customer_id")
           .agg(F.sum("order_amount").alias("_ltv"), F.max("order_date").alias("last_order_date")))
    return (current_customers.join(per, "customer_id", "left")
            .select("customer_id", F.col("name").alias("customer_name"), "country", "segment",
                    F.coalesce(F.col("_ltv"), F.lit(0)).cast("decimal(15,2)").alias("lifetime_value"),
                    "last_order_date"))


def status_pivot(current_orders: DataFrame, statuses: Sequence[str] = ORDER_STATUSES,
                 other: str = "other") -> DataFrame:
    """One row per order month with a count per exact status and one for the rest."""
    st = F.when(F.col("status").isin(*statuses), F.col("status")).otherwise(F.lit(other))
    out = (current_orders.withColumn("month_year", month_start("order_date"))
           .withColumn("_status", st)
           .groupBy("month_year").pivot("_status", list(statuses) + [other])
           .agg(F.count(F.lit(1))))
    return out.select("month_year", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s)
                                      for s in list(statuses) + [other]])


def lookup(df: DataFrame, dim: DataFrame, on: str | Sequence[str],
           defaults: dict[str, object] | None = None) -> DataFrame:
    """Left equi-join to reference data with default values for misses and NULLs.

    ``dim`` must hold one row per key so no fact row is repeated.
    """
    out = df.join(dim, on=on, how="left")
    for c, v in (defaults or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out
