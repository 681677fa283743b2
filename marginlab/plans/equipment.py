"""Cold-drink equipment cost: pools, unit counts, unit rates and their receivers.

Each period's flagged ledger cost of a class (Vending, Not Vending) is divided
by that period's distinct units of the class.  Units in trade charge their
customer, idle vending units a common bucket, other idle units their sales
group; idle units without a sales group are spread over sales groups by
budget share, which makes their unit counts fractional.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlab.config import DEFAULT_CONFIG, PnlConfig
from marginlab.functions.columns import dbl
from marginlab.plans.coverage import ledger_takers
from marginlab.plans.feeds import mix_budget_frame
from marginlab.plans.ledger import AMOUNT, GL_CTE, code_map_of
from marginlab.sources.tables import Tables, derived, in_range, tables

COUNT_KEYS = ["fisc_per", "object_type_group", "status_group_1", "ship_to", "cost_center"]


@derived
def equipment_cost_pools_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = ledger_takers(src, start, end, cfg).where("is_equipment")
    return rows.groupBy("fisc_per", "cdo_class").agg(F.sum("balance").cast(AMOUNT).alias("cost"))


def equipment_cost_pools(spark, source, start=None, end=None) -> DataFrame:
    """Monthly equipment cost from flagged ledger balances, by equipment class."""
    return equipment_cost_pools_frame(tables(spark, source), start, end)


@derived
def equipment_counts_frame(src: Tables, start=None, end=None) -> DataFrame:
    hist = src.equipment_history.where(in_range("fisc_per", start, end))
    counts = hist.groupBy(*COUNT_KEYS).agg(F.count_distinct("equipment").alias("units"))
    cc = code_map_of(src, "cost_center", ["sales_grp"], prefix="cc_")
    out = counts.join(cc, counts.cost_center == cc.code, "left").drop("code")
    return out.select(*COUNT_KEYS, F.col("cc_sales_grp").alias("sales_grp"), "units")


def equipment_counts(spark, source, start=None, end=None) -> DataFrame:
    """Distinct equipment units per period, class, status, customer and cost centre."""
    return equipment_counts_frame(tables(spark, source), start, end)


@derived
def equipment_unit_rate_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    pools = equipment_cost_pools_frame(src, start, end, cfg)
    hist = src.equipment_history.where(in_range("fisc_per", start, end))
    periods = pools.select("fisc_per").unionByName(hist.select("fisc_per")).distinct()
    grid = periods.withColumn("cdo_class", F.explode(F.array(F.lit(cfg.vending), F.lit(cfg.not_vending))))
    units = (hist.where(F.col("object_type_group").isin(cfg.vending, cfg.not_vending))
             .groupBy("fisc_per", F.col("object_type_group").alias("cdo_class"))
             .agg(F.count_distinct("equipment").alias("units")))
    out = grid.join(pools, ["fisc_per", "cdo_class"], "left").join(units, ["fisc_per", "cdo_class"], "left")
    out = out.select("fisc_per", "cdo_class", F.coalesce("cost", F.lit(0)).cast(AMOUNT).alias("cost"),
                     F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))
    return out.withColumn("rate", F.try_divide(dbl("cost"), F.nullif(dbl("units"), F.lit(0.0))))


def equipment_unit_rate(spark, source, start=None, end=None) -> DataFrame:
    """Monthly equipment cost per unit for each class, each period with its own rate."""
    return equipment_unit_rate_frame(tables(spark, source), start, end)


def receivers(counts: DataFrame, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    in_trade = F.col("status_group_1") == cfg.in_trade
    vending = F.col("object_type_group") == cfg.vending
    kind = F.when(in_trade, F.lit("customer")).when(vending, F.lit(cfg.idle_vending_receiver)).otherwise(
        F.lit("sales_group"))
    who = F.when(in_trade, F.col("ship_to")).when(vending, F.lit(cfg.idle_vending_receiver)).otherwise(
        F.coalesce(F.col("sales_grp"), F.lit(cfg.not_assigned)))
    return counts.withColumn("receiver_kind", kind).withColumn("receiver", who)


@derived
def equipment_direct_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    counts = equipment_counts_frame(src, start, end).where(
        F.col("object_type_group").isin(cfg.vending, cfg.not_vending)
        & F.col("status_group_1").isin(cfg.in_trade, cfg.not_in_trade))
    keys = ["fisc_per", "receiver_kind", "receiver", "object_type_group", "status_group_1"]
    grouped = receivers(counts, cfg).groupBy(*keys).agg(F.sum("units").cast("bigint").alias("units"))
    rate = equipment_unit_rate_frame(src, start, end, cfg).select(
        "fisc_per", F.col("cdo_class").alias("object_type_group"), "rate")
    out = grouped.join(F.broadcast(rate), ["fisc_per", "object_type_group"], "left")
    return out.select(*keys, "units", (dbl("units") * F.col("rate")).alias("cost"))


def equipment_direct(spark, source, start=None, end=None) -> DataFrame:
    """Equipment cost charged directly to customers, the idle-vending bucket or sales groups."""
    return equipment_direct_frame(tables(spark, source), start, end)


@derived
def equipment_by_budget_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Idle units without a sales group, spread over sales groups by the period's budget share."""
    direct = equipment_direct_frame(src, start, end, cfg)
    unassigned = direct.where((F.col("receiver_kind") == "sales_group") & (F.col("receiver") == cfg.not_assigned))
    budget = (mix_budget_frame(src, start, end, cfg).where(F.col("sales_grp") != cfg.not_assigned)
              .groupBy("fisc_per", "sales_grp").agg(F.sum("budget_uc").alias("_b")))
    budget = budget.join(budget.groupBy("fisc_per").agg(F.sum("_b").alias("_t")), "fisc_per").select(
        "fisc_per", "sales_grp", F.try_divide(dbl("_b"), F.nullif(dbl("_t"), F.lit(0.0))).alias("share"))
    spread = unassigned.join(F.broadcast(budget), "fisc_per", "inner").where(F.col("share").isNotNull())
    return spread.select("fisc_per", F.lit("sales_group").alias("receiver_kind"), F.col("sales_grp").alias("receiver"),
                         "object_type_group", "status_group_1", (dbl("units") * F.col("share")).alias("units"),
                         (F.col("cost") * F.col("share")).alias("cost"), F.lit("budget").alias("basis"))


def equipment_by_budget(spark, source, start=None, end=None) -> DataFrame:
    """Unassigned idle equipment cost spread over sales groups by budget share (fractional units)."""
    return equipment_by_budget_frame(tables(spark, source), start, end)


@derived
def equipment_monthly_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Direct and budget-spread equipment cost per receiver, class and status.

    Unassigned idle rows of a period with a budget are replaced by their
    budget spread; without a budget they stay with the 'xx' receiver.
    """
    direct = equipment_direct_frame(src, start, end, cfg).withColumn("units", dbl("units")).withColumn(
        "basis", F.lit("direct"))
    spread = equipment_by_budget_frame(src, start, end, cfg)
    spread_periods = spread.select("fisc_per").distinct().withColumn("_spread", F.lit(True))
    direct = direct.join(F.broadcast(spread_periods), "fisc_per", "left")
    moved = (F.col("receiver_kind") == "sales_group") & (F.col("receiver") == cfg.not_assigned) & F.coalesce(
        F.col("_spread"), F.lit(False))
    kept = direct.where(~moved).drop("_spread")
    keys = ["fisc_per", "receiver_kind", "receiver", "object_type_group", "status_group_1"]
    return (kept.unionByName(spread).groupBy(*keys)
            .agg(F.sum("units").alias("units"), F.sum("cost").alias("cost")))


def equipment_monthly(spark, source, start=None, end=None) -> DataFrame:
    """The monthly equipment cost table per receiver, class and trade status."""
    return equipment_monthly_frame(tables(spark, source, materialize=True), start, end)


@derived
def equipment_pnl_rows_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Long P&L rows of equipment cost per period and receiver: no product, zero volume."""
    monthly = equipment_monthly_frame(src, start, end, cfg)
    grouped = monthly.groupBy("fisc_per", "receiver_kind", "receiver").agg(F.sum("cost").alias("amount_lc"))
    return grouped.select(
        "fisc_per",
        F.when(F.col("receiver_kind") == "customer", F.col("receiver")).alias("customer"),
        F.when(F.col("receiver_kind") != "customer", F.col("receiver")).alias("sales_grp"),
        F.lit(None).cast("string").alias("material"),
        F.lit("cold_drink_operations").alias("measure"),
        F.lit(0.0).alias("volume"), "amount_lc", F.lit(cfg.local_currency).alias("currency"))


def equipment_pnl_rows(spark, source, start=None, end=None) -> DataFrame:
    """Equipment cost as long P&L rows per period and customer, for appending to the line fact."""
    return equipment_pnl_rows_frame(tables(spark, source, materialize=True), start, end)


EQUIPMENT_CTE = f"""{GL_CTE},
eq_rows as (
  select m.*, a.acc_cdo, a.pnl_level1_class, c.cc_cdo, c.cdo_class, p.unit
  from merged m left join acc a using (gl_account) left join ccm c using (cost_center)
  left join pcm p using (profit_center)
),
eq_pools as (
  select fisc_per,
         case when cost_center is not null then nullif(cdo_class, '')
              when unit = 'VENDING' then 'Vending' else 'Not Vending' end as cdo_class,
         cast(sum(balance) as decimal(38,5)) as cost
  from eq_rows
  where acc_cdo = 'yes' or (acc_cdo is null and pnl_level1_class = 'OPEX' and cc_cdo = 'yes')
  group by all
),
eq_counts as (
  select h.fisc_per, h.object_type_group, h.status_group_1, h.ship_to, h.cost_center, c.sales_grp,
         count(distinct h.equipment) as units
  from equipment_history h
  left join (select code, sales_grp from code_map where code_kind = 'cost_center') c on c.code = h.cost_center
  group by all
),
eq_rate as (
  select k.fisc_per, k.cdo_class, cast(coalesce(e.cost, 0) as decimal(38,5)) as cost,
         cast(coalesce(u.units, 0) as bigint) as units,
         cast(coalesce(e.cost, 0) as double) / nullif(cast(coalesce(u.units, 0) as double), 0) as rate
  from (select fisc_per, unnest(['Vending', 'Not Vending']) as cdo_class
        from (select fisc_per from eq_pools union select fisc_per from equipment_history)) k
  left join eq_pools e on e.fisc_per = k.fisc_per and e.cdo_class = k.cdo_class
  left join (select fisc_per, object_type_group, count(distinct equipment) as units from equipment_history
             group by all) u on u.fisc_per = k.fisc_per and u.object_type_group = k.cdo_class
),
eq_direct as (
  select d.fisc_per, d.receiver_kind, d.receiver, d.object_type_group, d.status_group_1,
         cast(sum(d.units) as bigint) as units
  from (select *,
          case when status_group_1 = 'In Trade' then 'customer' when object_type_group = 'Vending' then 'OD'
               else 'sales_group' end as receiver_kind,
          case when status_group_1 = 'In Trade' then ship_to when object_type_group = 'Vending' then 'OD'
               else coalesce(sales_grp, 'xx') end as receiver
        from eq_counts
        where object_type_group in ('Vending', 'Not Vending') and status_group_1 in ('In Trade', 'Not In Trade')) d
  group by all
)"""

EQUIPMENT_COST_POOLS_SQL = f"with {EQUIPMENT_CTE} select * from eq_pools"
EQUIPMENT_COUNTS_SQL = f"with {EQUIPMENT_CTE} select * from eq_counts"
EQUIPMENT_UNIT_RATE_SQL = f"with {EQUIPMENT_CTE} select * from eq_rate"
EQUIPMENT_DIRECT_SQL = f"""
with {EQUIPMENT_CTE}
select d.*, cast(d.units as double) * r.rate as cost
from eq_direct d left join eq_rate r on r.fisc_per = d.fisc_per and r.cdo_class = d.object_type_group
"""
