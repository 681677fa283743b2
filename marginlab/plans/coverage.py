"""Which pool takes which ledger balance.

Every pool that the allocations spread is a choice of merged ledger rows.  The
choices are made here, in one pass over the balances with broadcast code maps, so
that the pools and the report on their coverage cannot disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlab.config import DEFAULT_CONFIG, PnlConfig
from marginlab.plans.calendar import resolve_range
from marginlab.plans.ledger import AMOUNT, GL_CTE, code_map_of, merged_balances, with_account_map
from marginlab.sources.tables import Tables, derived, tables


def _holds(condition) -> F.Column:
    return F.coalesce(condition, F.lit(False))


@derived
def ledger_takers(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merged ledger rows with a flag for each pool that does not simply follow the account's component.

    ``takes_selling``: selling accounts outside equipment; ``takes_transport``:
    transport expense that belongs to haulage; ``is_equipment`` with its
    ``cdo_class``; ``takes_overhead`` with its ``overhead_pool``: operating
    expenses of an overhead centre that nothing else takes.
    """
    rows = with_account_map(merged_balances(src, start, end, cfg), src)
    cc = code_map_of(src, "cost_center", ["cdo_tagging", "cdo_class"], prefix="cc_")
    pc = code_map_of(src, "profit_center", ["unit"], prefix="pc_")
    overhead = F.broadcast(src.overhead_centres.select(F.col("cost_center").alias("code"), "overhead_pool"))  # a fixed table
    rows = rows.join(cc, rows.cost_center == cc.code, "left").drop("code")
    rows = rows.join(pc, rows.profit_center == pc.code, "left").drop("code")
    rows = rows.join(overhead, rows.cost_center == overhead.code, "left").drop("code")
    component, tagged = F.col("acc_pnlcomponent"), F.col("acc_cdo_tagging") == "yes"
    centre_tagged = F.col("cc_cdo_tagging") == "yes"
    expense = F.col("acc_pnl_level1_class") == "OPEX"
    own_class = F.when(F.col("cost_center").isNotNull(), F.nullif(F.col("cc_cdo_class"), F.lit(""))).otherwise(
        F.when(F.col("pc_unit") == "VENDING", F.lit(cfg.vending)).otherwise(F.lit(cfg.not_vending)))
    rows = rows.withColumns({
        "takes_selling": _holds(component == "selling") & ~_holds(tagged) & ~_holds(centre_tagged),
        "takes_transport": _holds((component == "transport_opex") & (F.col("func_area") == cfg.transport_area)
                                  & (F.col("pc_unit") == cfg.transport_unit)),
        "is_equipment": _holds(tagged) | _holds(F.col("acc_cdo_tagging").isNull() & expense & centre_tagged),
        "cdo_class": own_class,
    })
    return rows.withColumn("takes_overhead", F.col("overhead_pool").isNotNull() & _holds(expense) & component.isNull() & ~F.col("is_equipment"))


def ledger_coverage(spark, source, start=None, end=None, as_of=None) -> DataFrame:
    """Ledger balances per period and the set of pools that take them; ``none`` and sets of several need a look.

    A blank ``start`` or ``end`` means the month that holds ``as_of``; without one the range is open.
    """
    src = tables(spark, source)
    start, end = resolve_range(spark, start, end, as_of)
    component = F.col("acc_pnlcomponent")
    takers = F.array_sort(F.array_distinct(F.array_compact(F.array(
        F.when((component != "selling") | F.col("takes_selling"), component), F.when(F.col("takes_transport"), F.lit("haulage")),
        F.when(F.col("is_equipment") & F.col("cdo_class").isNotNull(), F.lit("equipment")), F.when(F.col("takes_overhead"), F.lit("overhead"))))))
    rows = ledger_takers(src, start, end).withColumn("takers", takers)
    return rows.groupBy("fisc_per", F.when(F.size("takers") == 0, "none").otherwise(F.array_join("takers", "+")).alias("destination")).agg(
        F.max(F.size("takers")).alias("n_takers"), F.count(F.lit(1)).alias("n_rows"), F.sum("balance").cast(AMOUNT).alias("balance"))


LEDGER_COVERAGE_SQL = f"""
with {GL_CTE},
t as (
  select m.fisc_per, m.balance, a.pnlcomponent,
         coalesce(a.acc_cdo = 'yes', false) or coalesce(a.acc_cdo is null and a.pnl_level1_class = 'OPEX' and c.cc_cdo = 'yes', false) as eq,
         case when m.cost_center is not null then nullif(c.cdo_class, '') else 'x' end is not null as classed,
         coalesce(a.acc_cdo = 'yes', false) or coalesce(c.cc_cdo = 'yes', false) as tagged,
         coalesce(a.pnlcomponent = 'transport_opex' and m.func_area = 'B23' and p.unit = 'TU', false) as transport,
         o.overhead_pool is not null and coalesce(a.pnl_level1_class = 'OPEX', false) and a.pnlcomponent is null as over
  from merged m left join acc a using (gl_account) left join ccm c using (cost_center) left join pcm p using (profit_center)
  left join overhead_centres o using (cost_center)
),
k as (
  select fisc_per, balance, list_sort(list_distinct(list_filter([
           case when pnlcomponent <> 'selling' or not tagged then pnlcomponent end, case when transport then 'haulage' end,
           case when eq and classed then 'equipment' end, case when over and not eq then 'overhead' end], lambda x: x is not null))) as takers
  from t
)
select fisc_per, case when len(takers) = 0 then 'none' else array_to_string(takers, '+') end as destination,
       cast(max(len(takers)) as int) as n_takers, count(*) as n_rows, cast(sum(balance) as decimal(38,5)) as balance
from k group by 1, 2
"""
