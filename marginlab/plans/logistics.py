"""Haulage, delivery and warehouse cost per sales line.

Standard cost is marketing cases times the per-case rate of the rate card;
the period's ledger pool is then spread by each line's share of the period's
standard cost, and the difference to standard is the under/over recovery.
Period totals are one row per period, so they are broadcast back to the
lines; nothing here is keyed by period alone on the line side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginlab.config import DEFAULT_CONFIG, PnlConfig
from marginlab.functions.columns import dbl, period_year
from marginlab.plans.ledger import GL_CTE, HAULAGE_POOL_CTE, ledger_haulage_pool_frame, pool_of
from marginlab.plans.sales import SALES_LINES_CTE, narrow_lines, sales_line_base
from marginlab.sources.tables import Tables, derived, in_range, tables

RATE = DecimalType(20, 4)
RATE_KEYS = ["fisc_year", "del_loc_code", "pack", "quantity", "pack_size"]


def rate_card(src: Tables, kind: str) -> DataFrame:
    """One rate per card key: repeated rows once, the largest of distinct rates, NULL is no rate.

    Only the card's pack size is upper-cased; leading blanks are kept, so such
    rows never match a product.
    """
    return F.broadcast(
        src.freight_rates.where((F.col("rate_kind") == kind) & F.col("cost_pc").isNotNull())
        .withColumn("pack_size", F.upper("pack_size"))
        .groupBy(*RATE_KEYS).agg(F.max("cost_pc").alias("card_rate")))


def lines_with_rate(lines: DataFrame, card: DataFrame) -> DataFrame:
    keyed = lines.withColumn("_year", period_year())
    cond = ((keyed._year == card.fisc_year) & (keyed.plant == card.del_loc_code) & (keyed.package == card.pack)
            & (keyed.quantity == card.quantity) & (keyed.pack_size == card.pack_size))
    joined = keyed.join(card, cond, "left")
    return joined.select(*[keyed[c] for c in lines.columns],
                         F.coalesce(card.card_rate, F.lit(0)).cast(RATE).alias("rate")).drop("_year")


def standard_cost() -> F.Column:
    return dbl("mktg_vol_pc") * dbl("rate")


def standard_and_pool(lines: DataFrame, pool: DataFrame) -> DataFrame:
    """One row per period: the standard cost of all its lines and its pool."""
    totals = lines.groupBy("fisc_per").agg(F.sum(standard_cost()).alias("_std_sum"))
    return totals.join(pool.select("fisc_per", dbl("pool").alias("_pool")), "fisc_per", "full")


def place_by_standard(lines: DataFrame, per_period: DataFrame, out: str = "total") -> DataFrame:
    """Add each line's standard cost ``std`` and its share ``out`` of the period's pool."""
    total = F.when(F.coalesce(F.col("_std_sum"), F.lit(0.0)) == 0.0, F.lit(0.0)).otherwise(
        F.coalesce(F.col("_pool"), F.lit(0.0)) * F.col("std") / F.col("_std_sum"))
    return lines.withColumn("std", standard_cost()).join(F.broadcast(per_period), "fisc_per", "left").withColumn(out, total)


def pools_without_standard(per_period: DataFrame) -> DataFrame:
    """Periods whose non-zero pool finds no standard cost."""
    return per_period.where((F.coalesce(F.col("_std_sum"), F.lit(0.0)) == 0.0) & F.col("_pool").isNotNull() & (F.col("_pool") != 0.0))


def allocate_by_standard(lines: DataFrame, pool: DataFrame, out: str = "total") -> DataFrame:
    """Spread per-period ``pool`` over lines by their share of standard cost.

    Returns the line rows (record_id set) and, for a period whose non-zero
    pool finds no standard cost, one row with record_id NULL carrying the pool.
    """
    per_period = standard_and_pool(lines, pool)
    placed = place_by_standard(lines, per_period, out).withColumn("under_over", F.col(out) - F.col("std"))
    missed = pools_without_standard(per_period).select(
        F.lit(None).cast("bigint").alias("record_id"), "fisc_per", F.lit(0).cast(RATE).alias("rate"), F.lit(0.0).alias("std"),
        F.col("_pool").alias(out), F.lit(0.0).alias("under_over"))
    return placed, missed


def logistics_pool(src: Tables, kind: str, start=None, end=None) -> DataFrame:
    if kind == "haulage":
        return ledger_haulage_pool_frame(src, start, end)
    return pool_of(src, {"delivery": "transport_opex", "warehouse": "warehouse"}[kind], start, end)


@derived
def logistics_periods(src: Tables, kind: str, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Standard cost and pool of one kind per period."""
    return standard_and_pool(lines_with_rate(narrow_lines(src, start, end, cfg), rate_card(src, kind)), logistics_pool(src, kind, start, end))


def with_logistics(lines: DataFrame, src: Tables, kind: str, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add each line's share of one kind's pool as ``<kind>_total``; rate card and periods are small, so lines stay where they are."""
    placed = place_by_standard(lines_with_rate(lines, rate_card(src, kind)), logistics_periods(src, kind, start, end, cfg), f"{kind}_total")
    return placed.drop("rate", "std", "_std_sum", "_pool")


def logistics_allocation(src: Tables, kind: str, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    lines = lines_with_rate(narrow_lines(src, start, end, cfg), rate_card(src, kind))
    placed, missed = allocate_by_standard(lines, logistics_pool(src, kind, start, end))
    cols = ["record_id", "fisc_per", "rate", "std", "total", "under_over"]
    return placed.select(*cols).unionByName(missed.select(*cols))


@derived
def allocate_haulage_frame(src: Tables, start=None, end=None) -> DataFrame:
    return logistics_allocation(src, "haulage", start, end)


def allocate_haulage(spark, source, start=None, end=None) -> DataFrame:
    """Haulage per sales line: standard, share of the period's haulage pool, difference."""
    return allocate_haulage_frame(tables(spark, source), start, end)


def allocate_delivery(spark, source, start=None, end=None) -> DataFrame:
    """Delivery per sales line from the delivery card and the transport pool."""
    return logistics_allocation(tables(spark, source), "delivery", start, end)


def allocate_warehouse(spark, source, start=None, end=None) -> DataFrame:
    """Warehouse cost per sales line from the warehouse card and pool."""
    return logistics_allocation(tables(spark, source), "warehouse", start, end)


def reconcile_allocation(spark, source, start=None, end=None) -> DataFrame:
    """Each period's haulage pool against what was allocated, and the difference."""
    src = tables(spark, source)
    pool = ledger_haulage_pool_frame(src, start, end).select("fisc_per", dbl("pool").alias("source"))
    allocated = allocate_haulage_frame(src, start, end).groupBy("fisc_per").agg(F.sum("total").alias("allocated"))
    both = pool.join(allocated, "fisc_per", "full")
    return both.select("fisc_per", F.coalesce("source", F.lit(0.0)).alias("source"),
                       F.coalesce("allocated", F.lit(0.0)).alias("allocated")).withColumn(
        "difference", F.col("allocated") - F.col("source"))


def per_customer_haulage(spark, source, start=None, end=None) -> DataFrame:
    """Haulage cost each customer bears in each period (unallocated amounts under a NULL customer)."""
    src = tables(spark, source)
    alloc = allocate_haulage_frame(src, start, end)
    lines = sales_line_base(src, start, end).select("record_id", "customer")
    return (alloc.join(lines, "record_id", "left")
            .groupBy("fisc_per", "customer")
            .agg(F.sum("std").alias("std"), F.sum("total").alias("total"), F.sum("under_over").alias("under_over")))


def _logistics_sql(kind: str, pool_sql: str, ctes: str) -> str:
    return f"""
with {ctes},
card as (
  select fisc_year, del_loc_code, pack, quantity, upper(pack_size) as pack_size, max(cost_pc) as card_rate
  from freight_rates where rate_kind = '{kind}' and cost_pc is not null group by all
),
pool as ({pool_sql}),
r as (
  select l.record_id, l.fisc_per, cast(coalesce(c.card_rate, 0) as decimal(20,4)) as rate, l.mktg_vol_pc
  from lines l left join card c
    on c.fisc_year = cast(substr(l.fisc_per, 1, 4) as int) and c.del_loc_code = l.plant and c.pack = l.package
   and c.quantity = l.quantity and c.pack_size = l.pack_size
),
s as (select *, cast(mktg_vol_pc as double) * cast(rate as double) as std from r),
t as (select fisc_per, sum(std) as std_sum from s group by fisc_per),
pp as (select coalesce(t.fisc_per, pool.fisc_per) as fisc_per, t.std_sum, cast(pool.pool as double) as pool
       from t full join pool on t.fisc_per = pool.fisc_per)
select s.record_id, s.fisc_per, s.rate, s.std,
       case when coalesce(pp.std_sum, 0) = 0 then 0.0 else coalesce(pp.pool, 0) * s.std / pp.std_sum end as total,
       (case when coalesce(pp.std_sum, 0) = 0 then 0.0 else coalesce(pp.pool, 0) * s.std / pp.std_sum end) - s.std
         as under_over
from s join pp using (fisc_per)
union all
select null, fisc_per, cast(0 as decimal(20,4)), 0.0, pool, 0.0 from pp
where coalesce(std_sum, 0) = 0 and pool is not null and pool <> 0
"""


ALLOCATE_HAULAGE_SQL = _logistics_sql("haulage", "select fisc_per, pool from haul_pool",
                                      SALES_LINES_CTE + "," + HAULAGE_POOL_CTE)
ALLOCATE_DELIVERY_SQL = _logistics_sql(
    "delivery", "select fisc_per, pool from pools where pnlcomponent = 'transport_opex'",
    SALES_LINES_CTE + "," + GL_CTE)
ALLOCATE_WAREHOUSE_SQL = _logistics_sql(
    "warehouse", "select fisc_per, pool from pools where pnlcomponent = 'warehouse'",
    SALES_LINES_CTE + "," + GL_CTE)
RECONCILE_ALLOCATION_SQL = f"""
with alloc as ({ALLOCATE_HAULAGE_SQL}),
a as (select fisc_per, sum(total) as allocated from alloc group by fisc_per),
p as (with {HAULAGE_POOL_CTE} select fisc_per, cast(pool as double) as source from haul_pool)
select coalesce(p.fisc_per, a.fisc_per) as fisc_per, coalesce(p.source, 0.0) as source,
       coalesce(a.allocated, 0.0) as allocated, coalesce(a.allocated, 0.0) - coalesce(p.source, 0.0) as difference
from p full join a on p.fisc_per = a.fisc_per
"""
