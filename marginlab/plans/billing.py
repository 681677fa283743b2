"""Billing conditions: price adjustment, on-invoice discounts, rebates, current memos.

Only posted (status ``C``), unreversed and uncancelled billing items count.
Conditions are attached to items by (bill_docnum, bill_itemnum).  Both sides
are hash-partitioned by that key once: the exchange serves the removal of
repeated condition rows and the join, so the largest billing table is shuffled
a single time before each grain's aggregate.

Before the item-grain cutover the billing grain has no sales item number; the
era is chosen per row, so a range that straddles the cutover keeps both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginlab.config import DEFAULT_CONFIG, PnlConfig
from marginlab.functions.columns import dbl, sum_when
from marginlab.sources.tables import Tables, derived, in_range, tables

ITEM_KEY = ["bill_docnum", "bill_itemnum"]
GRAIN = ["fisc_per", "outlet", "bill_docnum", "sales_docnum", "sales_itemnum", "material", "plant", "profit_center"]
MONEY = DecimalType(30, 2)


@derived
def posted_items(src: Tables, start=None, end=None) -> DataFrame:
    items = src.billing_items.where(
        (F.col("posting_status") == "C") & F.col("reverse").isNull() & F.col("canceled").isNull()
        & in_range("fisc_per", start, end))
    return (items.select("bill_docnum", "bill_itemnum", "fisc_per", "outlet", "plant", "sales_docnum",
                         "sales_itemnum").repartition(*ITEM_KEY).dropDuplicates(ITEM_KEY))


def posted_conditions(src: Tables, condition_types, start=None, end=None,
                      cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Kept conditions of posted items, one row per distinct condition, with the era grain."""
    conds = (src.billing_conditions
             .where(F.col("condition_type").isin(*condition_types) & F.col("condition_val").isNotNull())
             .repartition(*ITEM_KEY).distinct())
    items = posted_items(src, start, end)
    joined = conds.join(items, ITEM_KEY, "inner")
    return joined.withColumn("sales_itemnum", F.when(F.col("fisc_per") >= cfg.item_grain_from,
                                                     F.col("sales_itemnum")))


@derived
def billing_price_adjustment_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    conds = posted_conditions(src, [cfg.price_adjustment_condition], start, end, cfg)
    return conds.groupBy(*GRAIN).agg(F.sum("condition_val").cast(MONEY).alias("ylp2"))


def billing_price_adjustment(spark, source, start=None, end=None) -> DataFrame:
    """Price-adjustment conditions summed at the billing grain of each era."""
    return billing_price_adjustment_frame(tables(spark, source), start, end)


@derived
def discounts_on_invoice_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    types = [*cfg.fixed_vat_conditions, *cfg.fixed_plain_conditions, cfg.variable_condition, cfg.pickup_condition]
    conds = posted_conditions(src, types, start, end, cfg)
    ct = F.col("condition_type")
    vat = F.lit(cfg.vat)
    return conds.groupBy(*GRAIN).agg(
        (dbl(sum_when(ct.isin(*cfg.fixed_vat_conditions), "condition_val")) / vat
         + dbl(sum_when(ct.isin(*cfg.fixed_plain_conditions), "condition_val"))).alias("fixed_disc"),
        (dbl(sum_when(ct == cfg.variable_condition, "condition_val")) / vat).alias("variable_disc"),
        (dbl(sum_when(ct == cfg.pickup_condition, "condition_val")) / vat).alias("pickup_disc"))


def discounts_on_invoice(spark, source, start=None, end=None) -> DataFrame:
    """Fixed, variable and pickup on-invoice discounts net of VAT per billing grain."""
    return discounts_on_invoice_frame(tables(spark, source), start, end)


def service_memo_types(src: Tables, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """The service pseudo-products in ascending material order as memo types 1..4."""
    services = src.products.where(F.col("product_group") == cfg.service_group).select("material")
    # products is a fixed table of a few hundred rows; this window sees four.
    ranked = services.withColumn("memo_type", F.row_number().over(Window.orderBy("material")))
    return F.broadcast(ranked)


MEMO_TYPES = ("memo_fixed", "memo_variable", "memo_pickup", "memo_promo")


@derived
def memos_current_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    conds = posted_conditions(src, [cfg.memo_condition], start, end, cfg).where(
        F.col("fisc_per") >= cfg.current_memos_from)
    conds = conds.join(service_memo_types(src, cfg), "material", "inner")
    sums = [(-sum_when(F.col("memo_type") == i + 1, "condition_val")).cast(MONEY).alias(name)
            for i, name in enumerate(MEMO_TYPES)]
    out = conds.groupBy("fisc_per", "outlet").agg(*sums)
    return out.withColumn("memo_total", sum(F.col(n) for n in MEMO_TYPES).cast(MONEY))


def memos_current(spark, source, start=None, end=None) -> DataFrame:
    """Memo amounts booked as billing conditions on the service pseudo-products, negated."""
    return memos_current_frame(tables(spark, source), start, end)


@derived
def rebates_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    codes = [*cfg.variable_rebate_codes, *cfg.dmi_rebate_codes]
    conds = posted_conditions(src, codes, start, end, cfg)
    ct = F.col("condition_type")
    out = conds.groupBy("fisc_per", "bill_docnum", "material").agg(
        sum_when(ct.isin(*cfg.variable_rebate_codes), "condition_val").cast(MONEY).alias("rebates_variable"),
        sum_when(ct.isin(*cfg.dmi_rebate_codes), "condition_val").cast(MONEY).alias("rebates_dmi"))
    return out.withColumn("rebates_total", (F.col("rebates_variable") + F.col("rebates_dmi")).cast(MONEY))


def rebates(spark, source, start=None, end=None) -> DataFrame:
    """Rebate conditions per period, billing document and product: variable and DMI."""
    return rebates_frame(tables(spark, source), start, end)


BILLING_CTE = """
items as (
  select distinct bill_docnum, bill_itemnum, fisc_per, outlet, plant, sales_docnum, sales_itemnum
  from billing_items where posting_status = 'C' and reverse is null and canceled is null
),
conds as (
  select c.bill_docnum, c.bill_itemnum, c.condition_type, c.material, c.profit_center, c.condition_val,
         i.fisc_per, i.outlet, i.plant, i.sales_docnum,
         case when i.fisc_per >= '2024004' then i.sales_itemnum end as sales_itemnum
  from (select distinct * from billing_conditions where condition_val is not null) c
  join items i using (bill_docnum, bill_itemnum)
)"""

BILLING_PRICE_ADJUSTMENT_SQL = f"""
with {BILLING_CTE}
select fisc_per, outlet, bill_docnum, sales_docnum, sales_itemnum, material, plant, profit_center,
       cast(sum(condition_val) as decimal(30,2)) as ylp2
from conds where condition_type = 'YLP2' group by all
"""

DISCOUNTS_ON_INVOICE_SQL = f"""
with {BILLING_CTE}
select fisc_per, outlet, bill_docnum, sales_docnum, sales_itemnum, material, plant, profit_center,
  cast(coalesce(sum(case when condition_type in ('YIC2', 'YIC4', 'YPA2') then condition_val end), 0) as double) / 1.12
  + cast(coalesce(sum(case when condition_type = 'YDIF' then condition_val end), 0) as double) as fixed_disc,
  cast(coalesce(sum(case when condition_type = 'ZA01' then condition_val end), 0) as double) / 1.12 as variable_disc,
  cast(coalesce(sum(case when condition_type = 'YLP9' then condition_val end), 0) as double) / 1.12 as pickup_disc
from conds where condition_type in ('YIC2', 'YIC4', 'YPA2', 'YDIF', 'ZA01', 'YLP9')
group by fisc_per, outlet, bill_docnum, sales_docnum, sales_itemnum, material, plant, profit_center
"""

MEMOS_CURRENT_SQL = f"""
with {BILLING_CTE},
svc as (select material, row_number() over (order by material) as t from products where product_group = 'SERVICE'),
m as (
  select c.fisc_per, c.outlet,
    cast(-coalesce(sum(case when s.t = 1 then c.condition_val end), 0) as decimal(30,2)) as memo_fixed,
    cast(-coalesce(sum(case when s.t = 2 then c.condition_val end), 0) as decimal(30,2)) as memo_variable,
    cast(-coalesce(sum(case when s.t = 3 then c.condition_val end), 0) as decimal(30,2)) as memo_pickup,
    cast(-coalesce(sum(case when s.t = 4 then c.condition_val end), 0) as decimal(30,2)) as memo_promo
  from conds c join svc s using (material)
  where c.condition_type = 'YADJ' and c.fisc_per >= '2024012'
  group by all
)
select *, cast(memo_fixed + memo_variable + memo_pickup + memo_promo as decimal(30,2)) as memo_total from m
"""

REBATES_SQL = f"""
with {BILLING_CTE},
r as (
  select fisc_per, bill_docnum, material,
    cast(coalesce(sum(case when condition_type in ({", ".join(repr(c) for c in DEFAULT_CONFIG.variable_rebate_codes)})
         then condition_val end), 0) as decimal(30,2)) as rebates_variable,
    cast(coalesce(sum(case when condition_type in ({", ".join(repr(c) for c in DEFAULT_CONFIG.dmi_rebate_codes)})
         then condition_val end), 0) as decimal(30,2)) as rebates_dmi
  from conds
  where condition_type in ({", ".join(repr(c) for c in DEFAULT_CONFIG.variable_rebate_codes + DEFAULT_CONFIG.dmi_rebate_codes)})
  group by all
)
select *, cast(rebates_variable + rebates_dmi as decimal(30,2)) as rebates_total from r
"""
