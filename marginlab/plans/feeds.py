"""Uploaded side files: discounts, memos, adjustments, budgets, variances, rates.

All uploads share one table with a ``feed`` column.  A line uploaded twice
(the same values in a later file) counts once: lines are compared on every
column except ``source_file`` and ``loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginlab.config import DEFAULT_CONFIG, PnlConfig
from marginlab.functions.columns import sum_when, trim_white
from marginlab.operators.shares import with_share
from marginlab.plans.ledger import code_map_of
from marginlab.sources.tables import Tables, derived, in_range, tables

FEED_AMOUNT = DecimalType(38, 6)


@derived
def feed_lines(src: Tables, feed: str, start=None, end=None) -> DataFrame:
    """One feed's lines in the period range, repeated uploads counted once."""
    df = src.side_feeds.where((F.col("feed") == feed) & in_range("fisc_per", start, end))
    return df.drop("source_file", "loaded_at").distinct()


@derived
def variance_pools_frame(src: Tables, start=None, end=None) -> DataFrame:
    lines = feed_lines(src, "cost_variance", start, end).where(F.col("amount").isNotNull())
    return (lines.groupBy("fisc_per", "kind", "component")
            .agg(F.sum("amount").cast(FEED_AMOUNT).alias("pool")))


def variance_pools(spark, source, start=None, end=None) -> DataFrame:
    """Period totals of cost variances by kind and component."""
    return variance_pools_frame(tables(spark, source), start, end)


def _negated_kinds(kinds, amount="amount"):
    return [(-sum_when(F.col("kind") == kind, amount)).cast(FEED_AMOUNT).alias(name) for name, kind in kinds]


@derived
def discounts_off_invoice_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    kinds = [k for _, k in cfg.off_invoice_kinds]
    lines = (feed_lines(src, "off_invoice", start, end).where(F.col("kind").isin(*kinds))
             .withColumn("customer", trim_white("customer")))
    return lines.groupBy("fisc_per", "customer", "material").agg(*_negated_kinds(cfg.off_invoice_kinds))


def discounts_off_invoice(spark, source, start=None, end=None) -> DataFrame:
    """Eight off-invoice discount types per period, customer and product, negated."""
    return discounts_off_invoice_frame(tables(spark, source), start, end)


@derived
def memos_historic_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    lines = feed_lines(src, "cr_dr_memo", start, end).withColumn("customer", trim_white("customer"))
    return lines.groupBy("fisc_per", "customer", "material").agg(
        *_negated_kinds(cfg.memo_kinds),
        (-F.coalesce(F.sum("amount"), F.lit(0))).cast(FEED_AMOUNT).alias("memo_total"))


def memos_historic(spark, source, start=None, end=None) -> DataFrame:
    """Uploaded credit and debit memos: four types and the total, negated."""
    return memos_historic_frame(tables(spark, source), start, end)


def manual_adjustments_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    lines = feed_lines(src, "revenue_adj", start, end).drop("trade_grp")
    pcs = code_map_of(src, "profit_center", ["trade_grp"], prefix="pc_")
    lines = lines.join(pcs, lines.profit_center == pcs.code, "left").withColumnRenamed("pc_trade_grp", "trade_grp")
    return lines.groupBy("fisc_per", "trade_grp").agg(
        (-F.coalesce(F.sum("amount"), F.lit(0))).cast(FEED_AMOUNT).alias("revenue_adj"),
        *_negated_kinds(cfg.adjustment_kinds, "amount2"))


def manual_adjustments(spark, source, start=None, end=None) -> DataFrame:
    """Manual revenue and discount adjustments per period and trade group, negated."""
    return manual_adjustments_frame(tables(spark, source), start, end)


def ipp_price_adjustments_frame(src: Tables, start=None, end=None) -> DataFrame:
    lines = feed_lines(src, "ipp", start, end).withColumn("customer", trim_white("customer"))
    return lines.groupBy("fisc_per", "customer", "material").agg(
        (-F.coalesce(F.sum("amount"), F.lit(0))).cast(FEED_AMOUNT).alias("ipp_discount"),
        F.countDistinct("bill_docnum").alias("n_docs"))


def ipp_price_adjustments(spark, source, start=None, end=None) -> DataFrame:
    """Uploaded invoice price-protection adjustments per period, customer and product, negated."""
    return ipp_price_adjustments_frame(tables(spark, source), start, end)


def budget_lines(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Budget volume lines with planners' group descriptions mapped to sales-group codes."""
    lines = feed_lines(src, "budget_volume", start, end).withColumn("_desc", trim_white("sales_grp_desc"))
    groups = (src.code_map.where(F.col("code_kind") == "sales_group")
              .select(F.lower(trim_white("sales_grp_desc")).alias("_key"), F.col("code").alias("_code"))
              .groupBy("_key").agg(F.min("_code").alias("_code")))
    lines = lines.join(F.broadcast(groups), F.lower(lines._desc) == groups._key, "left")
    code = F.when(F.col("_desc") == cfg.not_assigned, F.lit(cfg.not_assigned)).otherwise(
        F.coalesce(F.col("_code"), F.col("_desc")))
    return lines.withColumn("sales_grp", code).drop("_desc", "_key", "_code")


@derived
def mix_budget_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    keys = ["fisc_per", "bus_type_ext", "trade_grp", "sales_grp"]
    budget = (budget_lines(src, start, end, cfg).groupBy(*keys)
              .agg(F.sum("amount").cast(FEED_AMOUNT).alias("budget_uc")))
    budget = with_share(budget, "budget_uc", ["fisc_per"], "share_period")
    budget = with_share(budget, "budget_uc", ["fisc_per", "bus_type_ext"], "share_bus_type")
    budget = with_share(budget, "budget_uc", ["fisc_per", "bus_type_ext", "trade_grp"], "share_trade_grp")
    return budget.select(*keys, "budget_uc", "share_period", "share_bus_type", "share_trade_grp")


def mix_budget(spark, source, start=None, end=None) -> DataFrame:
    """Budget volume shares of each sales group within period, business type and trade group."""
    return mix_budget_frame(tables(spark, source), start, end)


def brand_adjustments(src: Tables, start=None, end=None) -> DataFrame:
    """Brand adjustment amount per period and major brand."""
    return (feed_lines(src, "brand_adj", start, end).groupBy("fisc_per", "major_brand")
            .agg(F.sum("amount").alias("brand_adj_amount")))


FEED_CTE = """
feed_once as (select distinct * exclude (source_file, loaded_at) from side_feeds)"""

VARIANCE_POOLS_SQL = f"""
with {FEED_CTE}
select fisc_per, kind, component, cast(sum(amount) as decimal(38,6)) as pool
from feed_once where feed = 'cost_variance' and amount is not null group by all
"""


def _neg_kind_sql(kinds, amount="amount"):
    return ", ".join(f"cast(-coalesce(sum(case when kind = '{k}' then {amount} end), 0) as decimal(38,6)) as {n}"
                     for n, k in kinds)


DISCOUNTS_OFF_INVOICE_SQL = f"""
with {FEED_CTE}
select fisc_per, regexp_replace(customer, '^\\s+|\\s+$', '', 'g') as customer, material,
       {_neg_kind_sql(DEFAULT_CONFIG.off_invoice_kinds)}
from feed_once where feed = 'off_invoice'
  and kind in ({", ".join(repr(k) for _, k in DEFAULT_CONFIG.off_invoice_kinds)})
group by 1, 2, 3
"""

MEMOS_HISTORIC_SQL = f"""
with {FEED_CTE}
select fisc_per, regexp_replace(customer, '^\\s+|\\s+$', '', 'g') as customer, material,
       {_neg_kind_sql(DEFAULT_CONFIG.memo_kinds)},
       cast(-coalesce(sum(amount), 0) as decimal(38,6)) as memo_total
from feed_once where feed = 'cr_dr_memo' group by 1, 2, 3
"""

MANUAL_ADJUSTMENTS_SQL = f"""
with {FEED_CTE}, pc as (select code, trade_grp from code_map where code_kind = 'profit_center')
select f.fisc_per, pc.trade_grp, cast(-coalesce(sum(f.amount), 0) as decimal(38,6)) as revenue_adj,
       {_neg_kind_sql(DEFAULT_CONFIG.adjustment_kinds, "amount2")}
from feed_once f left join pc on pc.code = f.profit_center
where f.feed = 'revenue_adj' group by 1, 2
"""

IPP_PRICE_ADJUSTMENTS_SQL = f"""
with {FEED_CTE}
select fisc_per, regexp_replace(customer, '^\\s+|\\s+$', '', 'g') as customer, material,
       cast(-coalesce(sum(amount), 0) as decimal(38,6)) as ipp_discount, count(distinct bill_docnum) as n_docs
from feed_once where feed = 'ipp' group by 1, 2, 3
"""

MIX_BUDGET_SQL = f"""
with {FEED_CTE},
g as (select lower(regexp_replace(sales_grp_desc, '^\\s+|\\s+$', '', 'g')) as k, min(code) as code
      from code_map where code_kind = 'sales_group' group by 1),
b as (
  select f.fisc_per, f.bus_type_ext, f.trade_grp,
         case when regexp_replace(f.sales_grp_desc, '^\\s+|\\s+$', '', 'g') = 'xx' then 'xx'
              else coalesce(g.code, regexp_replace(f.sales_grp_desc, '^\\s+|\\s+$', '', 'g')) end as sales_grp,
         f.amount
  from feed_once f left join g on g.k = lower(regexp_replace(f.sales_grp_desc, '^\\s+|\\s+$', '', 'g'))
  where f.feed = 'budget_volume'
),
a as (select fisc_per, bus_type_ext, trade_grp, sales_grp, cast(sum(amount) as decimal(38,6)) as budget_uc
      from b group by all)
select *,
  cast(budget_uc as double) / nullif(cast(sum(budget_uc) over (partition by fisc_per) as double), 0) as share_period,
  cast(budget_uc as double) / nullif(cast(sum(budget_uc) over (partition by fisc_per, bus_type_ext) as double), 0)
    as share_bus_type,
  cast(budget_uc as double) / nullif(cast(sum(budget_uc) over (partition by fisc_per, bus_type_ext, trade_grp)
    as double), 0) as share_trade_grp
from a
"""
