"""Product cost by component, with variance pools spread by share of standard cost.

Components are rows, not columns: the product-period volumes are joined to
their rates once and unpivoted to (period, product, component, rate), so one
aggregate by (period, component) gives every component's standard-cost total
and one join attaches every variance pool.  That keeps the plan small (a
wide layout needs hundreds of projections and window sums) and the
per-(period, component) totals are bounded by the calendar and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginlab.config import (ABSORPTION_COMPONENTS, DEFAULT_CONFIG, MATERIAL_COMPONENTS,
                              REVALUATION_ONLY_COMPONENTS, STANDARD_ONLY_COMPONENTS, PnlConfig)
from marginlab.functions.columns import dbl, ratio
from marginlab.operators.shares import with_share
from marginlab.plans.feeds import FEED_CTE, brand_adjustments, variance_pools_frame
from marginlab.plans.mixes import BRAND_YTD_CTE, mix_material_frame, vol_mix_brand_frame
from marginlab.plans.sales import SALES_LINES_CTE
from marginlab.plans.standard_cost import standard_cost_rates
from marginlab.sources.tables import Tables, derived, tables

STD = DecimalType(38, 6)


@derived
def product_volumes(src: Tables, start=None, end=None) -> DataFrame:
    """Financial physical cases per (period, product) with all standard rates (0 without a version)."""
    mix = mix_material_frame(src, start, end).select("fisc_per", "material", "fin_pc")
    rates = standard_cost_rates(src, start, end).drop("valid_from")
    out = mix.join(F.broadcast(rates), ["fisc_per", "material"], "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast(rates.schema[c].dataType)
                            for c in rates.columns if c not in ("fisc_per", "material")})


def component_rows(volumes: DataFrame, components) -> DataFrame:
    """Unpivot the chosen component rates into (fisc_per, material, fin_pc, component, rate) rows."""
    return volumes.unpivot(["fisc_per", "material", "fin_pc"], [f"{c}_pc" for c in components],
                           "component", "rate").withColumn("component", F.regexp_replace("component", "_pc$", ""))


def with_standard_and_mix(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("std", (F.col("fin_pc") * F.col("rate")).cast(STD))
    return with_share(rows, "std", ["fisc_per", "component"], "mix", small=True, null_safe=False)


@derived
def pools_by_kind(src: Tables, start=None, end=None, kinds=("uv", "ppv", "srmv", "abs", "tolling")) -> DataFrame:
    """Variance pools per (period, component), one column per kind (NULL when absent)."""
    pools = variance_pools_frame(src, start, end)
    return F.broadcast(pools.groupBy("fisc_per", "component").pivot("kind", list(kinds)).agg(F.first("pool")))


def spread_pool(kind: str) -> F.Column:
    """Pool of ``kind`` times the component mix; a missing pool or NULL mix gives 0."""
    return F.coalesce(dbl(kind) * F.col("mix"), F.lit(0.0))


@derived
def cogs_material_variances_frame(src: Tables, start=None, end=None) -> DataFrame:
    rows = with_standard_and_mix(component_rows(product_volumes(src, start, end), MATERIAL_COMPONENTS))
    rows = rows.join(pools_by_kind(src, start, end), ["fisc_per", "component"], "left")
    only_srmv = F.col("component").isin(*REVALUATION_ONLY_COMPONENTS)
    rows = rows.withColumns({
        "uv": F.when(only_srmv, F.lit(0.0)).otherwise(spread_pool("uv")),
        "ppv": F.when(only_srmv, F.lit(0.0)).otherwise(spread_pool("ppv")),
        "srmv": spread_pool("srmv"),
    })
    rows = rows.withColumn("cogs", dbl("std") + F.col("uv") + F.col("ppv") + F.col("srmv"))
    rows = rows.withColumn("cogs_rate", ratio("cogs", "fin_pc"))
    return rows.select("fisc_per", "material", "component", "std", "mix", "uv", "ppv", "srmv", "cogs", "cogs_rate")


def cogs_material_variances(spark, source, start=None, end=None) -> DataFrame:
    """Ingredient and packaging standard cost with usage, price and revaluation variances spread."""
    return cogs_material_variances_frame(tables(spark, source), start, end)


@derived
def cogs_concentrate_variance_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    vols = product_volumes(src, start, end)
    rows = (vols.select("fisc_per", "material", "fin_pc",
                        (F.col("fin_pc") * F.col("concentrate_pc")).cast(STD).alias("std"),
                        (F.col("fin_pc") * F.col("support_rate_pc")).cast(STD).alias("support"))
            .withColumn("component", F.lit("concentrate")))
    rows = with_share(rows, "std", ["fisc_per"], "mix", small=True, null_safe=False)
    rows = with_share(rows, "support", ["fisc_per"], "support_mix", small=True, null_safe=False)
    rows = rows.join(pools_by_kind(src, start, end, ("uv", "ppv", "srmv")), ["fisc_per", "component"], "left")
    ppv_driver = F.when(F.col("fisc_per") >= cfg.incidence_from, F.col("support_mix")).otherwise(F.col("mix"))
    brand = vol_mix_brand_frame(src, start, end, cfg).select("fisc_per", "material", "major_brand", "brand_share")
    adj = brand_adjustments(src, start, end)
    shares = brand.join(F.broadcast(adj), ["fisc_per", "major_brand"], "left").select(
        "fisc_per", "material", F.coalesce(dbl("brand_adj_amount") * F.col("brand_share"), F.lit(0.0)).alias("brand_adj"))
    rows = rows.join(F.broadcast(shares), ["fisc_per", "material"], "left")
    rows = rows.withColumns({
        "uv": spread_pool("uv"),
        "ppv": F.coalesce(dbl("ppv") * ppv_driver, F.lit(0.0)),
        "srmv": spread_pool("srmv"),
        "brand_adj": F.coalesce(F.col("brand_adj"), F.lit(0.0)),
    })
    rows = rows.withColumn("cogs", dbl("std") + F.col("uv") + F.col("ppv") + F.col("srmv") + F.col("brand_adj"))
    return rows.select("fisc_per", "material", "std", "uv", "ppv", "srmv", "brand_adj", "cogs")


def cogs_concentrate_variance(spark, source, start=None, end=None) -> DataFrame:
    """Concentrate variances per product and period, with the price-variance driver cutover and brand adjustments."""
    return cogs_concentrate_variance_frame(tables(spark, source), start, end)


@derived
def cogs_absorption_frame(src: Tables, start=None, end=None) -> DataFrame:
    comps = [c for c, _ in ABSORPTION_COMPONENTS]
    rows = with_standard_and_mix(component_rows(product_volumes(src, start, end), comps))
    rows = rows.join(pools_by_kind(src, start, end, ("abs", "tolling")), ["fisc_per", "component"], "left")
    kind_of = F.create_map(*[F.lit(x) for pair in ABSORPTION_COMPONENTS for x in pair])
    pool = F.when(kind_of[F.col("component")] == "abs", F.col("abs")).otherwise(F.col("tolling"))
    rows = rows.withColumn("absorbed", F.coalesce(dbl(pool) * F.col("mix"), F.lit(0.0)))
    rows = rows.withColumn("cogs", dbl("std") + F.col("absorbed"))
    return rows.select("fisc_per", "material", "component", "std", "mix", "absorbed", "cogs")


def cogs_absorption(spark, source, start=None, end=None) -> DataFrame:
    """Excise, filling overhead and tolling components with absorption and tolling pools spread."""
    return cogs_absorption_frame(tables(spark, source), start, end)


def cogs_standard_only_frame(src: Tables, start=None, end=None) -> DataFrame:
    rows = with_standard_and_mix(component_rows(product_volumes(src, start, end), STANDARD_ONLY_COMPONENTS))
    return rows.select("fisc_per", "material", "component", "std", "mix")


def cogs_standard_only(spark, source, start=None, end=None) -> DataFrame:
    """Components carried at standard only, with their cost shares."""
    return cogs_standard_only_frame(tables(spark, source), start, end)


@derived
def cogs_material_totals_frame(src: Tables, start=None, end=None) -> DataFrame:
    vols = product_volumes(src, start, end)
    base = vols.select("fisc_per", "material", "fin_pc", (dbl("fin_pc") * dbl(
        F.col("total_cogs_pc") - F.col("management_fee_pc") - F.col("concentrate_pc") - F.col("haulage_pc")))
        .alias("std_total"))
    mat = (cogs_material_variances_frame(src, start, end).groupBy("fisc_per", "material")
           .agg(F.sum(F.col("uv") + F.col("ppv") + F.col("srmv")).alias("_mv")))
    conc = cogs_concentrate_variance_frame(src, start, end).select(
        "fisc_per", "material", (F.col("uv") + F.col("ppv") + F.col("srmv") + F.col("brand_adj")).alias("_cv"))
    absn = cogs_absorption_frame(src, start, end).groupBy("fisc_per", "material").agg(
        F.sum("absorbed").alias("absorption"))
    out = (base.join(mat, ["fisc_per", "material"], "left").join(conc, ["fisc_per", "material"], "left")
           .join(absn, ["fisc_per", "material"], "left"))
    out = out.withColumns({
        "variances": F.coalesce("_mv", F.lit(0.0)) + F.coalesce("_cv", F.lit(0.0)),
        "absorption": F.coalesce("absorption", F.lit(0.0)),
    })
    out = out.withColumn("over_under", F.col("variances") + F.col("absorption"))
    out = out.withColumn("total_cogs", F.col("std_total") + F.col("over_under"))
    out = out.withColumn("cogs_rate", ratio("total_cogs", "fin_pc"))
    return out.select("fisc_per", "material", "fin_pc", "std_total", "variances", "absorption", "over_under",
                      "total_cogs", "cogs_rate")


def _union_components(components) -> str:
    return " union all ".join(
        f"select fisc_per, material, fin_pc, '{c}' as component, {c}_pc as rate from pv" for c in components)


PRODUCT_COST_CTE = f"""{SALES_LINES_CTE}, {BRAND_YTD_CTE}, {FEED_CTE},
mm as (select fisc_per, material, cast(sum(fin_vol_pc) as decimal(30,3)) as fin_pc
       from lines where material is not null group by all),
pv as (select mm.*, sc.* exclude (fisc_per, material) from mm left join sc using (fisc_per, material)),
vp as (select fisc_per, kind, component, cast(sum(amount) as decimal(38,6)) as pool
       from feed_once where feed = 'cost_variance' and amount is not null group by all),
vpk as (select fisc_per, component,
          max(case when kind = 'uv' then pool end) as uv, max(case when kind = 'ppv' then pool end) as ppv,
          max(case when kind = 'srmv' then pool end) as srmv, max(case when kind = 'abs' then pool end) as abs_,
          max(case when kind = 'tolling' then pool end) as tolling
        from vp group by all),
mat_rows as (
  select r.*, cast(r.fin_pc * coalesce(r.rate, 0) as decimal(38,6)) as std
  from ({_union_components(MATERIAL_COMPONENTS)}) r
),
mat_mix as (
  select *, cast(std as double) / nullif(cast(sum(std) over (partition by fisc_per, component) as double), 0) as mix
  from mat_rows
),
mat_var as (
  select m.fisc_per, m.material, m.component, m.std, m.mix,
    case when m.component = 'imp_mother_sku_upl' then 0.0 else coalesce(cast(p.uv as double) * m.mix, 0.0) end as uv,
    case when m.component = 'imp_mother_sku_upl' then 0.0 else coalesce(cast(p.ppv as double) * m.mix, 0.0) end as ppv,
    coalesce(cast(p.srmv as double) * m.mix, 0.0) as srmv, m.fin_pc
  from mat_mix m left join vpk p using (fisc_per, component)
),
conc_rows as (
  select fisc_per, material, fin_pc, cast(fin_pc * coalesce(concentrate_pc, 0) as decimal(38,6)) as std,
         cast(fin_pc * coalesce(support_rate_pc, 0) as decimal(38,6)) as support
  from pv
),
conc_mix as (
  select *, cast(std as double) / nullif(cast(sum(std) over (partition by fisc_per) as double), 0) as mix,
         cast(support as double) / nullif(cast(sum(support) over (partition by fisc_per) as double), 0) as smix
  from conc_rows
),
badj as (select fisc_per, major_brand, sum(amount) as amt from feed_once where feed = 'brand_adj' group by all),
bshare as (
  select b.fisc_per, b.material,
         coalesce(cast(a.amt as double) * (cast(b.ytd_uc as double) / nullif(cast(b.brand_ytd_uc as double), 0)), 0.0)
           as brand_adj
  from brand_ytd b left join badj a on a.fisc_per = b.fisc_per and a.major_brand = b.major_brand
),
conc_var as (
  select c.fisc_per, c.material, c.std,
         coalesce(cast(p.uv as double) * c.mix, 0.0) as uv,
         coalesce(cast(p.ppv as double) * (case when c.fisc_per >= '2024001' then c.smix else c.mix end), 0.0) as ppv,
         coalesce(cast(p.srmv as double) * c.mix, 0.0) as srmv,
         coalesce(s.brand_adj, 0.0) as brand_adj
  from conc_mix c left join (select * from vpk where component = 'concentrate') p using (fisc_per)
  left join bshare s using (fisc_per, material)
),
abs_rows as (
  select r.*, cast(r.fin_pc * coalesce(r.rate, 0) as decimal(38,6)) as std
  from ({_union_components([c for c, _ in ABSORPTION_COMPONENTS])}) r
),
abs_mix as (
  select *, cast(std as double) / nullif(cast(sum(std) over (partition by fisc_per, component) as double), 0) as mix
  from abs_rows
),
abs_var as (
  select a.fisc_per, a.material, a.component, a.std, a.mix,
    coalesce(cast(case when a.component = 'tolling_fee_toller' then p.tolling else p.abs_ end as double) * a.mix, 0.0)
      as absorbed
  from abs_mix a left join vpk p using (fisc_per, component)
),
std_rows as (
  select r.*, cast(r.fin_pc * coalesce(r.rate, 0) as decimal(38,6)) as std
  from ({_union_components(STANDARD_ONLY_COMPONENTS)}) r
),
totals as (
  select pv.fisc_per, pv.material, pv.fin_pc,
    cast(pv.fin_pc as double) * cast(coalesce(total_cogs_pc, 0) - coalesce(management_fee_pc, 0)
      - coalesce(concentrate_pc, 0) - coalesce(haulage_pc, 0) as double) as std_total,
    coalesce(mv.v, 0.0) + coalesce(cv.uv + cv.ppv + cv.srmv + cv.brand_adj, 0.0) as variances,
    coalesce(av.a, 0.0) as absorption
  from pv
  left join (select fisc_per, material, sum(uv + ppv + srmv) as v from mat_var group by all) mv using (fisc_per, material)
  left join conc_var cv using (fisc_per, material)
  left join (select fisc_per, material, sum(absorbed) as a from abs_var group by all) av using (fisc_per, material)
)"""

COGS_MATERIAL_VARIANCES_SQL = f"""
with {PRODUCT_COST_CTE}
select fisc_per, material, component, std, mix, uv, ppv, srmv, cast(std as double) + uv + ppv + srmv as cogs,
       (cast(std as double) + uv + ppv + srmv) / nullif(cast(fin_pc as double), 0) as cogs_rate
from mat_var
"""

COGS_CONCENTRATE_VARIANCE_SQL = f"""
with {PRODUCT_COST_CTE}
select fisc_per, material, std, uv, ppv, srmv, brand_adj, cast(std as double) + uv + ppv + srmv + brand_adj as cogs
from conc_var
"""

COGS_ABSORPTION_SQL = f"""
with {PRODUCT_COST_CTE}
select fisc_per, material, component, std, mix, absorbed, cast(std as double) + absorbed as cogs from abs_var
"""

COGS_STANDARD_ONLY_SQL = f"""
with {PRODUCT_COST_CTE}
select fisc_per, material, component, std,
       cast(std as double) / nullif(cast(sum(std) over (partition by fisc_per, component) as double), 0) as mix
from std_rows
"""

COGS_MATERIAL_TOTALS_SQL = f"""
with {PRODUCT_COST_CTE}
select fisc_per, material, fin_pc, std_total, variances, absorption, variances + absorption as over_under,
       std_total + variances + absorption as total_cogs,
       (std_total + variances + absorption) / nullif(cast(fin_pc as double), 0) as cogs_rate
from totals
"""
