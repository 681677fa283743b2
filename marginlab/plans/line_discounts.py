"""Billing amounts on the sales lines they belong to, and checks between billing and the sales ledger.

Billing items and sales lines meet by (period, billing document, product),
from the item-grain cutover also by sales item.  Amounts are summed to that
key before they meet the lines, so the large tables are joined once and no line
is multiplied.  A NULL in the key matches nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginlab.config import DEFAULT_CONFIG, PnlConfig
from marginlab.functions.columns import dbl, sum_when
from marginlab.operators.shares import join_on_scope
from marginlab.plans.billing import BILLING_CTE, ITEM_KEY, memos_current_frame, posted_conditions
from marginlab.plans.line_measures import gross_revenue_columns, with_price_key
from marginlab.plans.sales import SALES_LINES_CTE, lines_with_factors, sales_line_base
from marginlab.plans.standard_cost import STD_COST_CTE
from marginlab.sources.tables import Tables, in_range, tables

BILL_KEY = ["fisc_per", "material", "_bill", "_sales_item"]
BILLED = ["fixed_disc", "variable_disc", "pickup_disc", "rebates_variable", "rebates_dmi"]
MEMOS = ["memo_fixed", "memo_variable", "memo_pickup", "memo_promo"]
COLUMNS = ["record_id", "fisc_per", "customer", "material", "fixed_disc", "variable_disc", "pickup_disc", "promo_disc", "rebates_variable",
           "rebates_dmi", *MEMOS]


def with_bill_key(df: DataFrame, document: str, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the columns of ``BILL_KEY``; before the item-grain cutover every item has the same number."""
    return df.withColumns({"_bill": F.col(document), "_sales_item": F.when(F.col("fisc_per") < cfg.item_grain_from, F.lit(-1)).otherwise(
        F.col("sales_itemnum"))})


def billed_amounts(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """On-invoice discounts net of VAT and rebates per billing key and outlet."""
    types = [*cfg.fixed_vat_conditions, *cfg.fixed_plain_conditions, cfg.variable_condition, cfg.pickup_condition,
             *cfg.variable_rebate_codes, *cfg.dmi_rebate_codes]
    kind = F.col("condition_type")

    def total(*codes: str) -> F.Column:
        return dbl(sum_when(kind.isin(*codes), "condition_val"))

    return with_bill_key(posted_conditions(src, types, start, end, cfg), "bill_docnum", cfg).groupBy(*BILL_KEY, "outlet").agg(
        (total(*cfg.fixed_vat_conditions) / cfg.vat + total(*cfg.fixed_plain_conditions)).alias("fixed_disc"),
        (total(cfg.variable_condition) / cfg.vat).alias("variable_disc"), (total(cfg.pickup_condition) / cfg.vat).alias("pickup_disc"),
        total(*cfg.variable_rebate_codes).alias("rebates_variable"), total(*cfg.dmi_rebate_codes).alias("rebates_dmi"))


def _share(weight: str, count: str) -> F.Column:
    return F.when(F.col(weight) == 0, F.lit(1.0) / dbl(count)).otherwise(dbl("mktg_vol_pc") / dbl(weight))


def with_line_discounts(lines: DataFrame, src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Sales lines with every discount, rebate and memo, and the amounts that find no line, as rows of their customer."""
    billed = billed_amounts(src, start, end, cfg)
    lines = with_bill_key(lines, "ref_docnum", cfg)
    keys = lines.groupBy(*BILL_KEY).agg(F.sum("mktg_vol_pc").alias("_volume"), F.count(F.lit(1)).alias("_lines"))
    per_key = billed.groupBy(*BILL_KEY).agg(*[F.sum(x).alias(x) for x in BILLED]).join(keys, BILL_KEY)
    out = lines.join(per_key, BILL_KEY, "left").withColumns(
        {x: F.coalesce(F.col(x) * _share("_volume", "_lines"), F.lit(0.0)) for x in BILLED}).drop("_volume", "_lines")
    customers = lines.groupBy("fisc_per", "customer").agg(F.sum("mktg_vol_pc").alias("_volume"), F.count(F.lit(1)).alias("_lines"))
    memos = memos_current_frame(src, start, end, cfg).select("fisc_per", F.col("outlet").alias("customer"), *[dbl(x).alias(x) for x in MEMOS])
    out = out.join(memos.join(customers, ["fisc_per", "customer"]), ["fisc_per", "customer"], "left").withColumns(
        {x: F.coalesce(F.col(x) * _share("_volume", "_lines"), F.lit(0.0)) for x in MEMOS}).drop("_volume", "_lines", "_bill", "_sales_item")
    out = out.withColumn("promo_disc", dbl("trade_promo"))
    no_line = billed.join(keys, BILL_KEY, "left_anti").groupBy("fisc_per", F.col("outlet").alias("customer"), "material").agg(
        *[F.sum(x).alias(x) for x in BILLED])
    rest = no_line.unionByName(memos.join(customers, ["fisc_per", "customer"], "left_anti"), allowMissingColumns=True)
    rest = rest.withColumns({x: F.coalesce(F.col(x), F.lit(0.0)) for x in BILLED + MEMOS})
    return out, rest.withColumns({"record_id": F.lit(None).cast("bigint"), "promo_disc": F.lit(0.0)}).select(*COLUMNS)


def line_discounts(spark, source, start=None, end=None) -> DataFrame:
    """Billing discounts, rebates and current memos per sales line; amounts without a line stay as rows of their customer."""
    src = tables(spark, source)
    lines = sales_line_base(src, start, end).select("record_id", "fisc_per", "customer", "material", "ref_docnum", "sales_itemnum", "mktg_vol_pc",
                                                    "trade_promo")
    placed, rest = with_line_discounts(lines, src, start, end)
    return placed.select(*COLUMNS).unionByName(rest)


def concentrate_cost_check(spark, source, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Concentrate cost booked on each line against the cost computed from net revenue and the incidence rate."""
    src = tables(spark, source)
    lines = lines_with_factors(src, start, end, cfg).select(
        "record_id", "fisc_per", "customer", "material", "ref_docnum", "sales_itemnum", "mktg_vol_pc", "fin_vol_pc", "net_share", "excise_amount",
        "trade_promo", "cogs_concentrate_booked", "excise_tax_pc", "incidence_rate_pc", "concentrate_pc", "management_fee_pc")
    out, _ = with_line_discounts(gross_revenue_columns(with_price_key(lines, cfg), src, start, end, cfg), src, start, end, cfg)
    key_accounts = src.outlets.where(F.col("sales_grp_desc").contains("NKA")).select(F.col("customer_no").cast("string").alias("_key_account"))
    out = out.join(key_accounts, F.col("customer") == F.col("_key_account"), "left")
    invoiced = reduce(lambda a, b: a + b, map(F.col, ("fixed_disc", "variable_disc", "pickup_disc", "promo_disc")))
    later = [F.col("memo_fixed"), F.col("memo_variable") + F.col("rebates_variable"), F.col("memo_pickup"), F.col("memo_promo")]
    gross = F.col("gross_revenue") - F.col("excise_std")
    own = F.when(F.col("_key_account").isNotNull(), reduce(lambda a, b: a - b, later, invoiced)).otherwise(0.0)
    base = F.when(F.col("fisc_per") >= cfg.incidence_from, reduce(lambda a, b: a - F.abs(b), [invoiced, *later], gross)).otherwise(
        gross * cfg.incidence_base_factor - own)
    per_case = (dbl("concentrate_pc") + dbl("management_fee_pc")) * dbl("fin_vol_pc")
    computed = F.when(F.col("incidence_rate_pc") == 0, per_case).otherwise(F.col("nsr_base") * dbl("incidence_rate_pc"))
    return out.withColumn("nsr_base", base).select("record_id", "fisc_per", "nsr_base", computed.alias("computed"), F.coalesce(
        dbl("cogs_concentrate_booked"), F.lit(0.0)).alias("booked")).withColumn("difference", F.col("booked") - F.col("computed"))


def billing_ledger_match(spark, source, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Billed items that never reached the sales ledger, and ledger lines without a valid billing item, with their amounts."""
    src, money = tables(spark, source), DecimalType(30, 2)
    items = src.billing_items.where(F.col("sales_docnum").isNotNull() & in_range("fisc_per", start, end)).dropDuplicates(ITEM_KEY)
    valid = (F.col("posting_status") == "C") & F.col("reverse").isNull() & F.col("canceled").isNull()
    items = with_bill_key(items.select(*ITEM_KEY, "fisc_per", "material", "outlet", "sales_itemnum", valid.alias("valid")), "bill_docnum", cfg)
    lines = src.copa_lines.where(F.col("ref_docnum").isNotNull() & in_range("fisc_per", start, end)).select(
        "record_id", "fisc_per", "customer", "material", "ref_docnum", "sales_itemnum", "revenue").dropDuplicates(["record_id"])
    lines = with_bill_key(lines, "ref_docnum", cfg)
    billed = items.groupBy(*BILL_KEY).agg(F.max("valid").alias("any_valid"))
    loose = lines.join(billed, BILL_KEY, "left").where(~F.coalesce("any_valid", F.lit(False)))
    loose = loose.select(F.when(F.col("any_valid").isNull(), "not billed").otherwise("not valid").alias("status"), "fisc_per", "customer",
                         F.col("ref_docnum").alias("bill_docnum"), "material", F.col("revenue").cast(money).alias("amount"))
    missing = items.where("valid").join(lines.select(*BILL_KEY).distinct(), BILL_KEY, "left_anti")
    prices = src.billing_conditions.where(F.col("condition_type") == "YPR0").distinct().groupBy(*ITEM_KEY).agg(F.sum("condition_val").alias("amount"))
    missing = missing.join(prices, ITEM_KEY, "left").select(F.lit("not in ledger").alias("status"), "fisc_per", F.col("outlet").alias("customer"),
                                                           "bill_docnum", "material", F.col("amount").cast(money).alias("amount"))
    return loose.unionByName(missing).groupBy("status", "fisc_per", "customer", "bill_docnum", "material").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).cast(money).alias("amount"))


def _codes(codes) -> str:
    return ", ".join(map(repr, codes))


LINE_DISCOUNTS_CTE = f"""{SALES_LINES_CTE}, {BILLING_CTE},
ln as (select *, case when fisc_per < '2024004' then -1 else sales_itemnum end as it from lines),
bd as (
  select fisc_per, material, bill_docnum, case when fisc_per < '2024004' then -1 else sales_itemnum end as it, outlet,
    cast(coalesce(sum(condition_val) filter (condition_type in ('YIC2', 'YIC4', 'YPA2')), 0) as double) / 1.12
      + cast(coalesce(sum(condition_val) filter (condition_type = 'YDIF'), 0) as double) as b1,
    cast(coalesce(sum(condition_val) filter (condition_type = 'ZA01'), 0) as double) / 1.12 as b2,
    cast(coalesce(sum(condition_val) filter (condition_type = 'YLP9'), 0) as double) / 1.12 as b3,
    cast(coalesce(sum(condition_val) filter (condition_type in ({_codes(DEFAULT_CONFIG.variable_rebate_codes)})), 0) as double) as b4,
    cast(coalesce(sum(condition_val) filter (condition_type in ({_codes(DEFAULT_CONFIG.dmi_rebate_codes)})), 0) as double) as b5
  from conds where condition_type in ('YIC2', 'YIC4', 'YPA2', 'YDIF', 'ZA01', 'YLP9',
    {_codes(DEFAULT_CONFIG.variable_rebate_codes + DEFAULT_CONFIG.dmi_rebate_codes)})
  group by all
),
svc as (select material, row_number() over (order by material) as t from products where product_group = 'SERVICE'),
mm as (
  select c.fisc_per, c.outlet, {", ".join(f"cast(-coalesce(sum(condition_val) filter (s.t = {i}), 0) as double) as m{i}" for i in range(1, 5))}
  from conds c join svc s using (material) where condition_type = 'YADJ' and fisc_per >= '2024012' group by all
),
w as (
  select *, case when sum(mktg_vol_pc) over k = 0 then 1.0 / count(*) over k else cast(mktg_vol_pc as double) / cast(sum(mktg_vol_pc) over k as double) end as kw,
    case when sum(mktg_vol_pc) over c = 0 then 1.0 / count(*) over c else cast(mktg_vol_pc as double) / cast(sum(mktg_vol_pc) over c as double) end as cw
  from ln window k as (partition by fisc_per, material, ref_docnum, it), c as (partition by fisc_per, customer)
),
bk as (select fisc_per, material, bill_docnum as ref_docnum, it, sum(b1) as b1, sum(b2) as b2, sum(b3) as b3, sum(b4) as b4, sum(b5) as b5 from bd group by all),
ld as (
  select w.record_id, w.fisc_per, w.customer, w.material, coalesce(b1 * kw, 0.0) as fixed_disc, coalesce(b2 * kw, 0.0) as variable_disc,
    coalesce(b3 * kw, 0.0) as pickup_disc, cast(w.trade_promo as double) as promo_disc, coalesce(b4 * kw, 0.0) as rebates_variable,
    coalesce(b5 * kw, 0.0) as rebates_dmi, coalesce(m1 * cw, 0.0) as memo_fixed, coalesce(m2 * cw, 0.0) as memo_variable,
    coalesce(m3 * cw, 0.0) as memo_pickup, coalesce(m4 * cw, 0.0) as memo_promo
  from w left join bk using (fisc_per, material, ref_docnum, it) left join mm on mm.fisc_per = w.fisc_per and mm.outlet = w.customer
)"""

LINE_DISCOUNTS_SQL = f"""
with {LINE_DISCOUNTS_CTE}
select * from ld
union all
select null, fisc_per, outlet, material, sum(b1), sum(b2), sum(b3), 0, sum(b4), sum(b5), 0, 0, 0, 0 from bd
where not exists (select 1 from ln where ln.fisc_per = bd.fisc_per and ln.material = bd.material and ln.ref_docnum = bd.bill_docnum and ln.it = bd.it)
group by 1, 2, 3, 4
union all
select null, fisc_per, outlet, null, 0, 0, 0, 0, 0, 0, m1, m2, m3, m4 from mm
where not exists (select 1 from ln where ln.fisc_per = mm.fisc_per and ln.customer = mm.outlet)
"""

CONCENTRATE_COST_CHECK_SQL = f"""
with {LINE_DISCOUNTS_CTE}, {STD_COST_CTE},
gross as (
  select l.record_id, l.customer, l.fin_vol_pc, cast(l.net_share as double) + cast(l.excise_amount as double)
           - cast(l.fin_vol_pc as double) * cast(coalesce(sc.excise_tax_pc, 0) as double) as g,
         cast(coalesce(sc.incidence_rate_pc, 0) as double) as rate,
         cast(coalesce(sc.concentrate_pc, 0) + coalesce(sc.management_fee_pc, 0) as double) as pc
  from lines l left join sc using (fisc_per, material)
),
parts as (
  select ld.record_id, ld.fisc_per, g.g, g.rate, g.pc, g.fin_vol_pc, fixed_disc + variable_disc + pickup_disc + promo_disc as o, memo_fixed as f,
         memo_variable + rebates_variable as v, memo_pickup as p, memo_promo as m, coalesce(x.sales_grp_desc like '%NKA%', false) as nka
  from ld join gross g using (record_id) left join outlets x on cast(x.customer_no as varchar) = ld.customer
),
based as (
  select *, case when fisc_per >= '2024001' then g - abs(o) - abs(f) - abs(v) - abs(p) - abs(m)
                 else g * (1 - 0.093) - case when nka then o - f - v - p - m else 0 end end as nsr_base
  from parts
),
done as (select *, case when rate = 0 then pc * cast(fin_vol_pc as double) else nsr_base * rate end as computed from based)
select record_id, fisc_per, nsr_base, computed, cast(coalesce(c.cogs_concentrate_booked, 0) as double) as booked,
       cast(coalesce(c.cogs_concentrate_booked, 0) as double) - computed as difference
from done join copa_once c using (record_id, fisc_per)
"""

BILLING_LEDGER_MATCH_SQL = """
with i as (
  select distinct on (bill_docnum, bill_itemnum) *, case when fisc_per < '2024004' then -1 else sales_itemnum end as it,
         posting_status = 'C' and reverse is null and canceled is null as valid
  from billing_items where sales_docnum is not null
),
l as (select distinct on (record_id) *, case when fisc_per < '2024004' then -1 else sales_itemnum end as it from copa_lines where ref_docnum is not null),
k as (select fisc_per, material, bill_docnum as ref_docnum, it, max(valid) as valid from i group by all),
p as (select bill_docnum, bill_itemnum, sum(condition_val) as amount
      from (select distinct * from billing_conditions where condition_type = 'YPR0') group by all),
r as (
  select case when k.valid is null then 'not billed' else 'not valid' end as status, fisc_per, customer, ref_docnum as bill_docnum, material, revenue as amount
  from l left join k using (fisc_per, material, ref_docnum, it) where not coalesce(k.valid, false)
  union all
  select 'not in ledger', fisc_per, outlet, bill_docnum, material, p.amount from i left join p using (bill_docnum, bill_itemnum)
  where valid and not exists (select 1 from l where l.fisc_per = i.fisc_per and l.material = i.material and l.ref_docnum = i.bill_docnum and l.it = i.it)
)
select status, fisc_per, customer, bill_docnum, material, count(*) as n, cast(coalesce(sum(amount), 0) as decimal(30,2)) as amount from r group by all
"""
