"""The sales-line population and its volume measures.

A sales line is one record of the sales ledger (``copa_lines``) in the period
range, counted once, without empties or export products.  Marketing volume is
everything shipped (CO2 counts zero), free goods are the free document types,
and financial volume is marketing less free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginlab.config import DEFAULT_CONFIG, PnlConfig
from marginlab.functions.columns import dbl, zero_if_null
from marginlab.operators.shares import join_on_scope
from marginlab.plans.standard_cost import STD_COST_CTE, standard_cost_rates
from marginlab.sources.tables import Tables, derived, in_range, tables

LINE_COLUMNS = ["record_id", "fisc_per", "customer", "material", "sales_doc_type", "plant", "mktg_vol_pc",
                "free_vol_pc", "fin_vol_pc", "revenue", "net_share", "excise_amount", "trade_promo"]

PRODUCT_COLUMNS = ["material", "product_group", "major_brand", "package", "pack_size", "quantity"]


def products_dim(src: Tables) -> DataFrame:
    """Products, a fixed-size dimension (a few hundred rows): safe to broadcast."""
    return F.broadcast(src.products.select(*PRODUCT_COLUMNS))


def is_sales_line(cfg: PnlConfig = DEFAULT_CONFIG) -> F.Column:
    """Whether a sales record, with its product's group, is a sales line."""
    return ((F.col("material_type").isNull() | (F.col("material_type") != cfg.empties_type))
            & (F.col("product_group").isNull() | (F.col("product_group") != cfg.export_group)))


def marketing_volume(cfg: PnlConfig = DEFAULT_CONFIG) -> F.Column:
    return F.when(F.col("product_group") == cfg.co2_group, F.lit(0)).otherwise(F.col("physical_case_qty")).cast(DecimalType(20, 3))


def as_sales_lines(records: DataFrame, src: Tables, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """The sales lines among sales records, with their product's attributes and their volumes."""
    pc = DecimalType(20, 3)
    free = F.when(F.col("sales_doc_type").isin(*cfg.free_goods_doc_types), F.col("mktg_vol_pc")).otherwise(
        F.lit(0)).cast(pc)
    return (records.join(products_dim(src), "material", "left").where(is_sales_line(cfg))
            .withColumn("mktg_vol_pc", marketing_volume(cfg))
            .withColumn("free_vol_pc", free)
            .withColumn("fin_vol_pc", (F.col("mktg_vol_pc") - F.col("free_vol_pc")).cast(pc)))


@derived(store=False)
def sales_line_base(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sales lines with the attributes later stages need (product, billing keys, surcharges).

    Records are dealt by their id before copies are removed, so wide rows are
    shuffled and sorted once, and later joins by id find them in place.
    """
    copa = src.copa_lines.where(in_range("fisc_per", start, end)).repartition("record_id").dropDuplicates(["record_id"])
    money = DecimalType(20, 2)
    return as_sales_lines(copa, src, cfg).withColumns(
        {c: zero_if_null(c).cast(money) for c in ("revenue", "net_share", "excise_amount", "trade_promo", "other_surcharge", "fuel_surcharge")})


#: What volumes, mixes and allocations need to know of a sales record.
RECORD_COLUMNS = ["record_id", "fisc_per", "customer", "material", "material_type", "plant", "sales_doc_type", "ref_docnum", "sales_itemnum",
                  "physical_case_qty"]


@derived
def records_once(src: Tables, start=None, end=None) -> DataFrame:
    """The few columns of every sales record, once each, that many stages read."""
    records = src.copa_lines.where(in_range("fisc_per", start, end)).select(*RECORD_COLUMNS)
    return records.repartition("record_id").dropDuplicates(["record_id"])


def sales_records(src: Tables, start=None, end=None) -> DataFrame:
    """As :func:`records_once`, from the records that an allocation has stored, if there are any."""
    from marginlab.plans.mixes import received_records
    found = received_records.stored(src, start, end)
    return records_once(src, start, end) if found is None else found.select(*RECORD_COLUMNS)


def narrow_lines(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sales lines with their keys and volumes only."""
    return as_sales_lines(sales_records(src, start, end), src, cfg)


def sales_lines(spark, source, start=None, end=None) -> DataFrame:
    """One row per sales record in the range with its volumes and revenue measures."""
    return sales_line_base(tables(spark, source), start, end).select(*LINE_COLUMNS)


def line_mix_frame(lines: DataFrame) -> DataFrame:
    """Each line's share of its (period, customer, product) volume; ``1/n`` on a zero total.

    The scope totals are a grouped aggregate joined back null-safely; the join
    side holding a hot customer is split by adaptive skew handling.
    """
    scope = ["fisc_per", "customer", "material"]
    totals = lines.groupBy(*scope).agg(F.sum("mktg_vol_pc").alias("_total"), F.count(F.lit(1)).alias("n_lines"))
    out = join_on_scope(lines, totals, scope)
    return out.withColumn(
        "line_mix",
        F.when(F.col("_total") == 0, F.lit(1.0) / dbl("n_lines")).otherwise(dbl("mktg_vol_pc") / dbl("_total")),
    ).drop("_total")


def mix_line(spark, source, start=None, end=None) -> DataFrame:
    """Each sales line's share of its period, customer and product volume."""
    lines = sales_line_base(tables(spark, source), start, end)
    return line_mix_frame(lines).select("record_id", "fisc_per", "customer", "material", "n_lines", "line_mix")


def line_mixes(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Key, customer-product, volume and line mix of every sales line."""
    return line_mix_frame(narrow_lines(src, start, end, cfg).select("record_id", "fisc_per", "customer", "material", "mktg_vol_pc"))


def with_standard_cost(lines: DataFrame, src: Tables, start=None, end=None) -> DataFrame:
    """Add the standard cost of each line's product and period (all rates 0 without a version)."""
    rates = standard_cost_rates(src, start, end)
    rate_cols = [c for c in rates.columns if c not in ("fisc_per", "material", "valid_from")]
    # One row per sold (period, product): bounded by periods x products.
    joined = lines.join(F.broadcast(rates.drop("valid_from")), ["fisc_per", "material"], "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast(rates.schema[c].dataType)
                               for c in rate_cols})


@derived(store=False)
def lines_with_factors(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sales lines joined to their standard cost."""
    return with_standard_cost(sales_line_base(src, start, end, cfg), src, start, end)


def volume_frame(lines: DataFrame) -> DataFrame:
    """Marketing, free and financial volume in physical, full and unit cases."""
    out = lines
    wide = DecimalType(38, 6)
    for kind in ("mktg", "free", "fin"):
        out = out.withColumn(f"{kind}_pc", F.col(f"{kind}_vol_pc"))
        out = out.withColumn(f"{kind}_fpc", (F.col(f"{kind}_pc") * F.col("conv_full_case")).cast(wide))
        out = out.withColumn(f"{kind}_uc", (F.col(f"{kind}_fpc") * F.col("conv_to_unit_case")).cast(wide))
    return out


def volume_measures(spark, source, start=None, end=None) -> DataFrame:
    """Volumes of each sales line in physical, full and unit cases."""
    lines = lines_with_factors(tables(spark, source), start, end)
    return volume_frame(lines).select("record_id", "mktg_pc", "free_pc", "fin_pc", "mktg_fpc", "free_fpc",
                                      "fin_fpc", "mktg_uc", "free_uc", "fin_uc")


SALES_LINES_CTE = """
copa_once as (
  select * from (select *, row_number() over (partition by record_id order by loaded_at) as rn_ from copa_lines) where rn_ = 1
), sl as (
  select c.record_id, c.fisc_per, c.fisc_year, c.customer, c.material, c.sales_doc_type, c.plant, c.sales_group,
         c.ref_docnum, c.sales_itemnum,
         p.product_group, p.major_brand, p.package, p.pack_size, p.quantity,
         cast(case when p.product_group = 'CO2' then 0 else c.physical_case_qty end as decimal(20,3)) as mktg_vol_pc,
         cast(case when c.sales_doc_type in ('YDME', 'ZMKT')
                   then (case when p.product_group = 'CO2' then 0 else c.physical_case_qty end) else 0 end
              as decimal(20,3)) as free_vol_pc,
         cast(coalesce(c.revenue, 0) as decimal(20,2)) as revenue,
         cast(coalesce(c.net_share, 0) as decimal(20,2)) as net_share,
         cast(coalesce(c.excise_amount, 0) as decimal(20,2)) as excise_amount,
         cast(coalesce(c.trade_promo, 0) as decimal(20,2)) as trade_promo,
         cast(coalesce(c.other_surcharge, 0) as decimal(20,2)) as other_surcharge,
         cast(coalesce(c.fuel_surcharge, 0) as decimal(20,2)) as fuel_surcharge
  from copa_once c left join products p on p.material = c.material
  where (c.material_type is null or c.material_type <> 'ZEMP')
    and (p.product_group is null or p.product_group <> 'EXPORT')
), lines as (
  select *, cast(mktg_vol_pc - free_vol_pc as decimal(20,3)) as fin_vol_pc from sl
)"""

SALES_LINES_SQL = f"""
with {SALES_LINES_CTE}
select record_id, fisc_per, customer, material, sales_doc_type, plant, mktg_vol_pc, free_vol_pc, fin_vol_pc,
       revenue, net_share, excise_amount, trade_promo
from lines
"""

MIX_LINE_SQL = f"""
with {SALES_LINES_CTE}, m as (
  select *, count(*) over (partition by fisc_per, customer, material) as n_lines,
         sum(mktg_vol_pc) over (partition by fisc_per, customer, material) as tot
  from lines
)
select record_id, fisc_per, customer, material, n_lines,
       case when tot = 0 then 1.0 / n_lines else cast(mktg_vol_pc as double) / cast(tot as double) end as line_mix
from m
"""

VOLUME_MEASURES_SQL = f"""
with {SALES_LINES_CTE}, {STD_COST_CTE},
v as (select l.*, coalesce(sc.conv_full_case, 0) as cf, coalesce(sc.conv_to_unit_case, 0) as cu
      from lines l left join sc using (fisc_per, material))
select record_id, mktg_vol_pc as mktg_pc, free_vol_pc as free_pc, fin_vol_pc as fin_pc,
       cast(mktg_vol_pc * cf as decimal(38,6)) as mktg_fpc, cast(free_vol_pc * cf as decimal(38,6)) as free_fpc,
       cast(fin_vol_pc * cf as decimal(38,6)) as fin_fpc,
       cast(cast(mktg_vol_pc * cf as decimal(38,6)) * cu as decimal(38,6)) as mktg_uc,
       cast(cast(free_vol_pc * cf as decimal(38,6)) * cu as decimal(38,6)) as free_uc,
       cast(cast(fin_vol_pc * cf as decimal(38,6)) * cu as decimal(38,6)) as fin_uc
from v
"""
