"""Volume mixes: the shares that allocation drivers are made of.

Every mix is an aggregate to its grain followed by shares of scope totals.
The aggregates are small relative to the lines (periods x customers x
products), and each scope total is joined back to them; period-level totals
are bounded by the calendar and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginlab.config import DEFAULT_CONFIG, PnlConfig
from marginlab.functions.columns import period_number, period_year, ratio
from marginlab.operators.cascade import CP_KEYS
from marginlab.operators.shares import join_on_scope, with_share
from marginlab.plans.sales import (RECORD_COLUMNS, SALES_LINES_CTE, is_sales_line, lines_with_factors, marketing_volume, narrow_lines,
                                   sales_records)
from marginlab.plans.standard_cost import STD_COST_CTE, standard_cost_rates
from marginlab.sources.tables import Tables, derived, in_range, tables

PC_SUM = DecimalType(30, 3)
UC = DecimalType(38, 6)


@derived
def mix_material_frame(src: Tables, start=None, end=None) -> DataFrame:
    lines = narrow_lines(src, start, end).where(F.col("material").isNotNull())
    agg = lines.groupBy("fisc_per", "material").agg(F.sum("mktg_vol_pc").cast(PC_SUM).alias("mktg_pc"),
                                                    F.sum("fin_vol_pc").cast(PC_SUM).alias("fin_pc"))
    agg = with_share(agg, "mktg_pc", ["fisc_per"], "mktg_share", small=True, null_safe=False)
    return with_share(agg, "fin_pc", ["fisc_per"], "fin_share", small=True, null_safe=False)


def mix_material(spark, source, start=None, end=None) -> DataFrame:
    """Each product's share of the period's marketing and financial physical volume."""
    return mix_material_frame(tables(spark, source), start, end)


@derived(store=False)
def finished_goods_records(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG,
                           with_customer: bool = True) -> DataFrame:
    """Finished-goods sales records in the range, once each, with unit-case factors."""
    copa = sales_records(src, start, end).select("record_id", "fisc_per", "customer", "material", "sales_doc_type", "physical_case_qty")
    products = F.broadcast(src.products.where(
        (F.col("material_type") == cfg.finished_goods_type) & (F.col("product_group") != cfg.export_group))
        .select("material", "product_group", "major_brand"))
    recs = copa.join(products, "material", "inner")
    if with_customer:
        recs = recs.where(F.col("customer").isNotNull())
    rates = standard_cost_rates(src, start, end).select("fisc_per", "material", "conv_full_case",
                                                        "conv_to_unit_case")
    recs = recs.join(F.broadcast(rates), ["fisc_per", "material"], "left")
    return recs


def unit_cases(pc_col: str = "physical_case_qty") -> F.Column:
    """Physical cases x full-case factor x unit-case factor, rounded to 6 decimals per step."""
    fpc = (F.col(pc_col) * F.coalesce(F.col("conv_full_case"), F.lit(0))).cast(UC)
    return (fpc * F.coalesce(F.col("conv_to_unit_case"), F.lit(0))).cast(UC)


def marketing_unit_cases(cfg: PnlConfig = DEFAULT_CONFIG) -> F.Column:
    return F.when(F.col("product_group") == cfg.co2_group, F.lit(0).cast(UC)).otherwise(unit_cases())


def custmat_volumes(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    recs = finished_goods_records(src, start, end, cfg)
    recs = recs.withColumn("_uc", marketing_unit_cases(cfg))
    fin = F.when(F.col("sales_doc_type").isin(*cfg.free_goods_doc_types), F.lit(0).cast(UC)).otherwise(F.col("_uc"))
    return recs.withColumn("_fin_uc", fin)


@derived
def vol_mix_custmat_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    recs = custmat_volumes(src, start, end, cfg)
    agg = recs.groupBy("fisc_per", "customer", "material").agg(
        F.sum("_uc").cast(UC).alias("mktg_uc"), F.sum("_fin_uc").cast(UC).alias("fin_uc"))
    for kind in ("mktg", "fin"):
        agg = with_share(agg, f"{kind}_uc", ["fisc_per"], f"{kind}_share_period", small=True, null_safe=False)
        agg = with_share(agg, f"{kind}_uc", ["fisc_per", "customer"], f"{kind}_share_customer", null_safe=False)
        agg = with_share(agg, f"{kind}_uc", ["fisc_per", "material"], f"{kind}_share_material", null_safe=False)
    return agg.select("fisc_per", "customer", "material", "mktg_uc", "fin_uc", "mktg_share_period",
                      "mktg_share_customer", "mktg_share_material", "fin_share_period", "fin_share_customer",
                      "fin_share_material")


HIERARCHY = ["bus_type_ext", "trade_grp", "sales_grp"]


def outlet_hierarchy(src: Tables) -> DataFrame:
    return src.outlets.select(F.col("customer_no").cast("string").alias("customer"), *HIERARCHY)


@derived
def received_records(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every sales record once, with what its customer and product have in the period, and the customer's sales hierarchy.

    Copies of a record have its customer and product too, so records are dealt and
    sorted by these only once: for removing copies and for the totals.  A total
    spans one customer's records of one product in one period, so no window is large.
    """
    products = F.broadcast(src.products.select("material", "product_group", F.col("material_type").alias("_product_type")))
    rates = standard_cost_rates(src, start, end).select("fisc_per", "material", "conv_full_case", "conv_to_unit_case")
    records = src.copa_lines.where(in_range("fisc_per", start, end)).select(*RECORD_COLUMNS).repartition(*CP_KEYS).dropDuplicates([*CP_KEYS, "record_id"])
    records = records.join(products, "material", "left").join(F.broadcast(rates), ["fisc_per", "material"], "left")
    is_good = F.coalesce((F.col("_product_type") == cfg.finished_goods_type) & (F.col("product_group") != cfg.export_group)
                         & F.col("customer").isNotNull(), F.lit(False))
    records = records.select(*RECORD_COLUMNS, is_sales_line(cfg).alias("is_line"), is_good.alias("_good"),
                             F.when(is_sales_line(cfg), marketing_volume(cfg)).alias("mktg_vol_pc"), F.when(is_good, marketing_unit_cases(cfg)).alias("_uc"))
    scope = Window.partitionBy(*CP_KEYS)
    first = F.min(F.when(F.col("is_line") | F.col("_good"), F.col("record_id"))).over(scope)
    records = records.select(*RECORD_COLUMNS, "is_line", "mktg_vol_pc", F.sum("mktg_vol_pc").over(scope).alias("line_volume"),
                             F.count_if("is_line").over(scope).alias("n_lines"), F.sum("_uc").over(scope).cast(UC).alias("mktg_uc"),
                             F.coalesce(F.col("record_id") == first, F.lit(False)).alias("is_first"))
    return records.join(outlet_hierarchy(src), "customer", "left").withColumns({h: F.coalesce(F.col(h), F.lit(cfg.not_assigned)) for h in HIERARCHY})


def customer_products(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per period, customer and product: its sales lines and their volume, the unit cases of its finished goods, and its sales hierarchy."""
    return received_records(src, start, end, cfg).where("is_first").select(*CP_KEYS, "line_volume", "n_lines", "mktg_uc", *HIERARCHY)


@derived
def vol_mix_salesgrp_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    recs = custmat_volumes(src, start, end, cfg)
    agg = recs.groupBy("fisc_per", "customer", "material").agg(
        F.sum("_uc").cast(UC).alias("mktg_uc"), F.sum("_fin_uc").cast(UC).alias("fin_uc"))
    agg = agg.join(outlet_hierarchy(src), "customer", "left").withColumns(
        {h: F.coalesce(F.col(h), F.lit(cfg.not_assigned)) for h in HIERARCHY})
    grp = ["fisc_per", *HIERARCHY]
    agg = with_share(agg, "fin_uc", ["fisc_per"], "fin_share_period", small=True, null_safe=False)
    agg = with_share(agg, "fin_uc", grp, "fin_share_sales_grp", null_safe=False)
    agg = with_share(agg, "mktg_uc", ["fisc_per"], "mktg_share_period", small=True, null_safe=False)
    agg = with_share(agg, "mktg_uc", grp, "mktg_share_sales_grp", null_safe=False)
    agg = with_share(agg, "mktg_uc", ["fisc_per", "bus_type_ext", "trade_grp"], "mktg_share_trade_grp",
                     null_safe=False)
    agg = with_share(agg, "mktg_uc", ["fisc_per", "bus_type_ext"], "mktg_share_bus_type", null_safe=False)
    return agg.select("fisc_per", *HIERARCHY, "customer", "material", "mktg_uc", "fin_uc", "fin_share_period",
                      "fin_share_sales_grp", "mktg_share_period", "mktg_share_sales_grp", "mktg_share_trade_grp",
                      "mktg_share_bus_type")


def year_start(period: str | None) -> str | None:
    return None if period is None else period[:4] + "001"


@derived
def vol_mix_brand_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each product's share of its brand's year-to-date unit cases.

    Monthly sums per product are small (periods x products); the running
    year-to-date sum is a window over that aggregate partitioned by product
    and year, never over sales lines.
    """
    recs = finished_goods_records(src, year_start(start), end, cfg, with_customer=False)
    monthly = recs.groupBy("fisc_per", "material", "major_brand").agg(F.sum("physical_case_qty").alias("pc"))
    ytd_window = (Window.partitionBy("material", period_year()).orderBy(period_number())
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    monthly = monthly.withColumn("ytd_pc", F.sum("pc").over(ytd_window).cast(UC)).where(
        in_range("fisc_per", start, end))
    rates = standard_cost_rates(src, start, end).select("fisc_per", "material", "conv_full_case",
                                                        "conv_to_unit_case")
    out = monthly.join(F.broadcast(rates), ["fisc_per", "material"], "left").withColumn("ytd_uc", unit_cases("ytd_pc"))
    brand = out.groupBy("fisc_per", "major_brand").agg(F.sum("ytd_uc").cast(UC).alias("brand_ytd_uc"))
    out = join_on_scope(out, brand, ["fisc_per", "major_brand"])
    return out.select("fisc_per", "material", "major_brand", "ytd_pc", "ytd_uc", "brand_ytd_uc",
                      ratio("ytd_uc", "brand_ytd_uc").alias("brand_share"))


def mix_full_case_frame(src: Tables, start=None, end=None) -> DataFrame:
    lines = lines_with_factors(src, start, end).where(F.col("customer").isNotNull() & F.col("material").isNotNull())
    lines = lines.withColumn("_fpc", (F.col("fin_vol_pc") * F.col("conv_full_case")).cast(UC))
    agg = lines.groupBy("fisc_per", "sales_group", "customer", "material").agg(F.sum("_fpc").cast(UC).alias("fin_fpc"))
    agg = with_share(agg, "fin_fpc", ["fisc_per", "sales_group"], "share_sales_grp")
    agg = with_share(agg, "fin_fpc", ["fisc_per"], "share_period", small=True, null_safe=False)
    return agg.select("fisc_per", "sales_group", "customer", "material", "fin_fpc", "share_sales_grp", "share_period")


def mix_full_case(spark, source, start=None, end=None) -> DataFrame:
    """Customer-product shares of each period and sales group on a full-case basis."""
    return mix_full_case_frame(tables(spark, source), start, end)


FINISHED_GOODS_CTE = f"""{STD_COST_CTE},
fg_once as (
  select * from (select *, row_number() over (partition by record_id order by loaded_at) as rn_ from copa_lines)
  where rn_ = 1
),
fg as (
  select c.record_id, c.fisc_per, c.customer, c.material, c.sales_doc_type, c.physical_case_qty,
         p.product_group, p.major_brand,
         coalesce(sc.conv_full_case, 0) as cf, coalesce(sc.conv_to_unit_case, 0) as cu
  from fg_once c
  join products p on p.material = c.material and p.material_type = 'ZFER' and p.product_group <> 'EXPORT'
  left join sc on sc.fisc_per = c.fisc_per and sc.material = c.material
),
fg_uc as (
  select *,
    case when product_group = 'CO2' then cast(0 as decimal(38,6))
         else cast(cast(physical_case_qty * cf as decimal(38,6)) * cu as decimal(38,6)) end as uc
  from fg where customer is not null
),
cm as (
  select fisc_per, customer, material, cast(sum(uc) as decimal(38,6)) as mktg_uc,
         cast(sum(case when sales_doc_type in ('YDME', 'ZMKT') then 0 else uc end) as decimal(38,6)) as fin_uc
  from fg_uc group by all
)"""


def _share_sql(value: str, scope: str, name: str) -> str:
    return (f"cast({value} as double) / nullif(cast(sum({value}) over (partition by {scope}) as double), 0) "
            f"as {name}")


MIX_MATERIAL_SQL = f"""
with {SALES_LINES_CTE},
a as (select fisc_per, material, cast(sum(mktg_vol_pc) as decimal(30,3)) as mktg_pc,
             cast(sum(fin_vol_pc) as decimal(30,3)) as fin_pc
      from lines where material is not null group by all)
select *, {_share_sql("mktg_pc", "fisc_per", "mktg_share")}, {_share_sql("fin_pc", "fisc_per", "fin_share")}
from a
"""

VOL_MIX_CUSTMAT_SQL = f"""
with {FINISHED_GOODS_CTE}
select fisc_per, customer, material, mktg_uc, fin_uc,
  {_share_sql("mktg_uc", "fisc_per", "mktg_share_period")},
  {_share_sql("mktg_uc", "fisc_per, customer", "mktg_share_customer")},
  {_share_sql("mktg_uc", "fisc_per, material", "mktg_share_material")},
  {_share_sql("fin_uc", "fisc_per", "fin_share_period")},
  {_share_sql("fin_uc", "fisc_per, customer", "fin_share_customer")},
  {_share_sql("fin_uc", "fisc_per, material", "fin_share_material")}
from cm
"""

SALESGRP_CTE = f"""{FINISHED_GOODS_CTE},
sg as (
  select cm.fisc_per, coalesce(o.bus_type_ext, 'xx') as bus_type_ext, coalesce(o.trade_grp, 'xx') as trade_grp,
         coalesce(o.sales_grp, 'xx') as sales_grp, cm.customer, cm.material, cm.mktg_uc, cm.fin_uc
  from cm left join outlets o on cast(o.customer_no as varchar) = cm.customer
),
sgm as (
  select *,
  {_share_sql("fin_uc", "fisc_per", "fin_share_period")},
  {_share_sql("fin_uc", "fisc_per, bus_type_ext, trade_grp, sales_grp", "fin_share_sales_grp")},
  {_share_sql("mktg_uc", "fisc_per", "mktg_share_period")},
  {_share_sql("mktg_uc", "fisc_per, bus_type_ext, trade_grp, sales_grp", "mktg_share_sales_grp")},
  {_share_sql("mktg_uc", "fisc_per, bus_type_ext, trade_grp", "mktg_share_trade_grp")},
  {_share_sql("mktg_uc", "fisc_per, bus_type_ext", "mktg_share_bus_type")}
  from sg
)"""

VOL_MIX_SALESGRP_SQL = f"with {SALESGRP_CTE} select * from sgm"

BRAND_YTD_CTE = f"""{FINISHED_GOODS_CTE},
bm as (select fisc_per, material, major_brand, sum(physical_case_qty) as pc from fg group by all),
by_ytd as (
  select *, cast(sum(pc) over (partition by material, substr(fisc_per, 1, 4) order by fisc_per
                              rows between unbounded preceding and current row) as decimal(38,6)) as ytd_pc
  from bm
),
bu as (
  select y.fisc_per, y.material, y.major_brand, y.ytd_pc,
         cast(cast(y.ytd_pc * coalesce(sc.conv_full_case, 0) as decimal(38,6)) * coalesce(sc.conv_to_unit_case, 0)
              as decimal(38,6)) as ytd_uc
  from by_ytd y left join sc using (fisc_per, material)
),
brand_ytd as (
  select *, cast(sum(ytd_uc) over (partition by fisc_per, major_brand) as decimal(38,6)) as brand_ytd_uc from bu
)"""

VOL_MIX_BRAND_YTD_SQL = f"""
with {BRAND_YTD_CTE}
select fisc_per, material, major_brand, ytd_pc, ytd_uc, brand_ytd_uc,
       cast(ytd_uc as double) / nullif(cast(brand_ytd_uc as double), 0) as brand_share
from brand_ytd
"""

MIX_FULL_CASE_SQL = f"""
with {SALES_LINES_CTE}, {STD_COST_CTE},
f as (
  select l.fisc_per, l.sales_group, l.customer, l.material,
         cast(sum(cast(l.fin_vol_pc * coalesce(sc.conv_full_case, 0) as decimal(38,6))) as decimal(38,6)) as fin_fpc
  from lines l left join sc using (fisc_per, material)
  where l.customer is not null and l.material is not null group by all
)
select *, {_share_sql("fin_fpc", "fisc_per, sales_group", "share_sales_grp")},
       {_share_sql("fin_fpc", "fisc_per", "share_period")}
from f
"""
