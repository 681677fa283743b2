"""Line-level P&L measures: revenue waterfall, discounts, cost of goods, margins.

Document-level amounts (price adjustments, on-invoice discounts, rebates)
are spread over the sales lines sharing their billing key in proportion to
marketing volume, instead of being copied onto each line.  Customer-product
amounts (uploaded discounts and memos) go to lines by line share.  Signs:
revenue is positive; discounts and costs are stored as booked (discount
feeds arrive negated) and the formulas below state where they subtract.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlab.config import DEFAULT_CONFIG, PnlConfig
from marginlab.functions.columns import dbl
from marginlab.operators.cascade import CP_KEYS
from marginlab.operators.shares import join_on_scope
from marginlab.plans.allocation import curve_shares, lines_with_shares, marketing_shares, selling_shares, support_amount_shares
from marginlab.plans.billing import (BILLING_CTE, billing_price_adjustment_frame, discounts_on_invoice_frame, memos_current_frame,
                                     rebates_frame)
from marginlab.plans.feeds import discounts_off_invoice_frame, memos_historic_frame
from marginlab.plans.ledger import AMOUNT, GL_CTE, ledger_component_totals_frame
from marginlab.plans.logistics import with_logistics
from marginlab.plans.mixes import customer_products
from marginlab.plans.product_cost import cogs_concentrate_variance_frame, cogs_material_totals_frame, product_volumes
from marginlab.plans.sales import SALES_LINES_CTE, lines_with_factors, narrow_lines, volume_frame, with_standard_cost
from marginlab.plans.standard_cost import STD_COST_CTE
from marginlab.sources.tables import Tables, derived, tables

PRICE_KEY = ["_doc", "_mat", "_item"]


def with_price_key(lines: DataFrame, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Billing key of a line: (ref_docnum, material), plus sales_itemnum from the item-grain cutover."""
    return lines.withColumns({
        "_doc": F.col("ref_docnum"), "_mat": F.col("material"),
        "_item": F.when(F.col("fisc_per") >= cfg.item_grain_from, F.col("sales_itemnum")),
    })


def with_amounts(lines: DataFrame, amounts: DataFrame) -> DataFrame:
    """Add each line's ``amounts``, a frame of record_id and doubles; lines without any get 0.

    Wide lines meet all their amounts by record_id, so they are shuffled once.
    """
    measures = [c for c in amounts.columns if c != "record_id"]
    return lines.join(amounts, "record_id", "left").withColumns({m: F.coalesce(F.col(m), F.lit(0.0)) for m in measures})


def billing_lines(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Billing key and volume of every sales line."""
    return with_price_key(narrow_lines(src, start, end, cfg), cfg).select("record_id", *PRICE_KEY, "mktg_vol_pc")


def spread_over_documents(lines: DataFrame, *parts) -> DataFrame:
    """Per record_id, the line's part of all amounts booked for its billing document, by its share of the key's volume.

    ``parts`` are (amounts, keys, measures), keys being those of :data:`PRICE_KEY` or the
    first two.  Lines and amounts of a document's product meet in one shuffle, whatever
    the number of parts.  Lines without any amount are left out.
    """
    rows, placed = lines.where(F.col("_doc").isNotNull()).withColumn("_line", F.lit(1)), []  # billed amounts have a document
    for amounts, keys, measures in parts:
        rows = rows.unionByName(amounts.select(*keys, *measures), allowMissingColumns=True)
    rows = rows.repartition(*PRICE_KEY[:2])
    for number, (_, keys, measures) in enumerate(parts):
        scope, volume, n = Window.partitionBy(*keys), f"_volume{number}", f"_n{number}"  # a product's lines on one document
        rows = rows.withColumns({volume: F.sum("mktg_vol_pc").over(scope), n: F.count("_line").over(scope)} | {
            f"_all_{m}": F.sum(m).over(scope) for m in measures})
        share = F.when(F.col(volume) == 0, F.lit(1.0) / dbl(n)).otherwise(dbl("mktg_vol_pc") / dbl(volume))
        placed += [(dbl(f"_all_{m}") * share).alias(m) for m in measures]
    rows = rows.where(F.col("_line").isNotNull()).select("record_id", *placed)
    return rows.where(F.coalesce(*[c for c in rows.columns if c != "record_id"]).isNotNull())


def price_columns(lines: DataFrame, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Base price and gross revenue of lines that carry their price adjustment ``ylp2``."""
    vat = F.lit(cfg.vat)
    out = lines.withColumn("base_price_adj", F.col("ylp2") / vat)
    out = out.withColumn("base_price_excl_excise", dbl("net_share") - F.col("base_price_adj"))
    out = out.withColumn("excise_from_copa", dbl("excise_amount"))
    out = out.withColumn("excise_std", dbl("fin_vol_pc") * dbl("excise_tax_pc"))
    out = out.withColumn("base_price", F.col("base_price_excl_excise") + F.col("excise_from_copa"))
    out = out.withColumn("gross_revenue", F.col("base_price") + F.col("base_price_adj"))
    return out.withColumn("gross_wholesale_price", F.col("gross_revenue") * vat)


def by_price_key(amounts: DataFrame, *measures: str) -> DataFrame:
    return amounts.select(F.col("bill_docnum").alias("_doc"), F.col("material").alias("_mat"), F.col("sales_itemnum").alias("_item"), *measures)


def gross_revenue_columns(lines: DataFrame, src: Tables, start=None, end=None,
                          cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    bpa = by_price_key(billing_price_adjustment_frame.plan(src, start, end, cfg), "ylp2")
    return price_columns(with_amounts(lines, spread_over_documents(billing_lines(src, start, end, cfg), (bpa, PRICE_KEY, ["ylp2"]))), cfg)


GROSS_REVENUE_COLUMNS = ["record_id", "base_price_adj", "base_price_excl_excise", "excise_from_copa", "excise_std",
                         "base_price", "gross_revenue", "gross_wholesale_price"]


def gross_revenue(spark, source, start=None, end=None) -> DataFrame:
    """Per sales line: VAT-net price adjustment, base price, booked and standard excise, gross revenue."""
    src = tables(spark, source, materialize=True)
    lines = lines_with_factors(src, start, end)
    return gross_revenue_columns(lines, src, start, end).select(*GROSS_REVENUE_COLUMNS)


def other_revenue_frame(src: Tables, start=None, end=None) -> DataFrame:
    lines = lines_with_factors(src, start, end)
    cust = (F.col("other_surcharge") + F.col("fuel_surcharge")).cast(AMOUNT)
    line_rows = lines.select("record_id", "fisc_per", cust.alias("other_rev"), cust.alias("other_rev_cust"),
                             F.lit(0).cast(AMOUNT).alias("other_rev_non_cust"))
    ledger = ledger_component_totals_frame(src, start, end).groupBy("fisc_per").agg(
        (-F.sum("misc_revenue")).cast(AMOUNT).alias("other_rev"))
    ledger_rows = ledger.select(F.lit(None).cast("bigint").alias("record_id"), "fisc_per", "other_rev",
                                F.lit(0).cast(AMOUNT).alias("other_rev_cust"),
                                F.col("other_rev").alias("other_rev_non_cust"))
    return line_rows.unionByName(ledger_rows)


def other_revenue(spark, source, start=None, end=None) -> DataFrame:
    """Customer other revenue per line from surcharges, and non-customer other revenue per period."""
    return other_revenue_frame(tables(spark, source, materialize=True), start, end)


def line_cogs_columns(lines: DataFrame, src: Tables, start=None, end=None) -> DataFrame:
    totals = cogs_material_totals_frame(src, start, end).select(
        "fisc_per", "material", F.try_divide(F.col("over_under"), F.nullif(dbl("fin_pc"), F.lit(0.0)))
        .alias("_ou_rate"))
    # Product-period rates are bounded by periods x products.
    out = with_logistics(lines, src, "haulage", start, end).join(F.broadcast(totals), ["fisc_per", "material"], "left")
    out = out.withColumns({
        "commodities_std": dbl("fin_vol_pc") * dbl("commodities_cogs_pc"),
        "conversion_std": dbl("fin_vol_pc") * dbl("conversion_cost_pc"),
        "excise_std": dbl("fin_vol_pc") * dbl("excise_tax_pc"),
        "under_over": F.coalesce(dbl("fin_vol_pc") * F.col("_ou_rate"), F.lit(0.0)),
        "haulage_total": F.coalesce("haulage_total", F.lit(0.0)),
    }).drop("_ou_rate")
    return out.withColumn("cogs_excl_concentrate", F.col("commodities_std") + F.col("conversion_std")
                          + F.col("excise_std") + F.col("under_over") + F.col("haulage_total"))


def line_cogs(spark, source, start=None, end=None) -> DataFrame:
    """Per sales line: commodity, conversion and excise cost at standard, recovered variances and haulage."""
    src = tables(spark, source, materialize=True)
    lines = with_standard_cost(narrow_lines(src, start, end), src, start, end)  # stored already for the period totals
    return line_cogs_columns(lines, src, start, end).select(
        "record_id", "commodities_std", "conversion_std", "excise_std", "under_over", "haulage_total",
        "cogs_excl_concentrate")


MEMO_KINDS = ("fixed", "variable", "pickup", "promo", "total")


def product_amounts(src: Tables, shares: dict[str, DataFrame], start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Record_id and the line's part of all that is booked or allocated per customer and product.

    Lines know their customer-product's volume, so only what is booked is joined to them.
    """
    dfr, memos = [n for n, _ in cfg.off_invoice_kinds], [f"memo_{kind}" for kind in MEMO_KINDS]
    products = customer_products(src, start, end, cfg).where("n_lines > 0")
    # Current memos are per customer: spread by the line's share of the customer's period volume.
    customers = products.groupBy("fisc_per", "customer").agg(F.sum("line_volume").alias("_ct"), F.sum("n_lines").alias("_cn"))
    current = memos_current_frame(src, start, end, cfg).select("fisc_per", F.col("outlet").alias("customer"), *[dbl(m).alias(f"c_{m}") for m in memos])
    booked = discounts_off_invoice_frame(src, start, end, cfg).select(*CP_KEYS, *[dbl(n).alias(n) for n in dfr]).unionByName(
        memos_historic_frame(src, start, end, cfg).select(*CP_KEYS, *[dbl(m).alias(f"h_{m}") for m in memos]), allowMissingColumns=True)
    historic = [f"h_{m}" for m in memos]
    lines = lines_with_shares(src, shares, start, end, cfg).select("record_id", *CP_KEYS, "mktg_vol_pc", "line_mix", *shares)
    placed = join_on_scope(lines, booked.groupBy(*CP_KEYS).agg(*[F.sum(x).alias(x) for x in dfr + historic]), CP_KEYS).withColumns(
        {x: F.coalesce(F.col(x) * F.col("line_mix"), F.lit(0.0)) for x in dfr + historic})
    placed = join_on_scope(placed, join_on_scope(customers, current, ["fisc_per", "customer"], how="inner"), ["fisc_per", "customer"])
    customer_share = F.when(F.col("_ct") == 0, F.lit(1.0) / dbl("_cn")).otherwise(dbl("mktg_vol_pc") / dbl("_ct"))
    return placed.select("record_id", *dfr, *[(F.col(name) + 0.0).alias(name) for name in shares], *[(F.col(f"h_{m}") + F.coalesce(F.col(f"c_{m}") * customer_share, F.lit(0.0))).alias(m)
                                                       for m in memos])


def with_booked_amounts(lines: DataFrame, src: Tables, shares: dict[str, DataFrame], start=None, end=None,
                        cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add price adjustments, discounts, rebates, memos and allocated ``shares`` to each line."""
    on_invoice = ["fixed_disc", "variable_disc", "pickup_disc"]
    invoiced = by_price_key(billing_price_adjustment_frame.plan(src, start, end, cfg), "ylp2").unionByName(
        by_price_key(discounts_on_invoice_frame(src, start, end, cfg), *on_invoice), allowMissingColumns=True)
    rebates = rebates_frame(src, start, end, cfg).select(
        F.col("bill_docnum").alias("_doc"), F.col("material").alias("_mat"), "rebates_variable", "rebates_dmi")
    products = product_amounts(src, shares, start, end, cfg)  # first, since its records serve the others
    billed = spread_over_documents(billing_lines(src, start, end, cfg), (invoiced, PRICE_KEY, ["ylp2", *on_invoice]),
                                   (rebates, PRICE_KEY[:2], ["rebates_variable", "rebates_dmi"]))
    return with_amounts(with_amounts(lines, billed), products)


def discount_columns(out: DataFrame, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """On-invoice discounts and off-invoice deductions of lines that carry their booked amounts."""
    out = out.withColumnsRenamed({"fixed_disc": "fixed_disc_oninv", "variable_disc": "variable_disc_oninv",
                                  "pickup_disc": "pickup_disc_oninv"})
    out = out.withColumn("total_disc_oninv", F.col("fixed_disc_oninv") + F.col("variable_disc_oninv")
                         + F.col("pickup_disc_oninv") + dbl("trade_promo"))
    out = out.withColumns({
        "dfr_fixed": F.col("dfr_fixed") + F.col("memo_fixed"),
        "dfr_variable": F.col("dfr_variable") + F.col("memo_variable") - F.col("rebates_variable"),
        "dfr_pickup": F.col("dfr_pickup") + F.col("memo_pickup"),
        "dfr_promo": F.col("dfr_promo") + F.col("memo_promo"),
        "dfr_dmi": F.col("dfr_dmi") - F.col("rebates_dmi"),
        "dfr_cr_dr_memos": F.col("memo_total"),
        "dfr_ctm": F.lit(0.0),
        "dfr_sales_curve": F.lit(0.0),
    })
    return out.withColumn("total_disc_offinv", reduce(lambda a, b: a + b, [F.col(n) for n, _ in cfg.off_invoice_kinds]))


def revenue_columns(out: DataFrame, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Net revenue and the concentrate incidence cost on lines that carry gross revenue and discounts.

    Discount measures arrive as negative amounts (deductions), so net sales
    revenue adds them; the ``abs`` in the incidence base removes each
    deduction whatever its booked sign.
    """
    out = out.withColumn("total_discounts", -F.col("total_disc_oninv") + F.col("total_disc_offinv"))
    out = out.withColumn("nsr_after_curve", F.col("gross_revenue") + F.col("total_discounts"))
    out = out.withColumn("nsr_before_curve", F.col("nsr_after_curve"))
    out = out.withColumn("revenue_after_curve", F.col("nsr_after_curve") + F.col("other_rev"))
    out = out.withColumn("revenue_before_curve", F.col("revenue_after_curve"))
    dfr4 = [F.col(c) for c in ("dfr_fixed", "dfr_variable", "dfr_pickup", "dfr_promo")]
    nka = F.when((F.col("fisc_per") < cfg.incidence_from) & F.coalesce(F.col("is_nka"), F.lit(False)),
                 F.col("total_disc_oninv") - reduce(lambda a, b: a + b, dfr4)).otherwise(F.lit(0.0))
    out = out.withColumn("nka_discount", nka)
    before = (F.col("gross_revenue") - F.col("excise_std")) * F.lit(cfg.incidence_base_factor) - F.col("nka_discount")
    after = (F.col("gross_revenue") - F.col("excise_std") - F.abs(F.col("total_disc_oninv"))
             - reduce(lambda a, b: a + b, [F.abs(c) for c in dfr4]))
    out = out.withColumn("nsr_base_incidence",
                         F.when(F.col("fisc_per") < cfg.incidence_from, before).otherwise(after))
    incidence = F.when(dbl("incidence_rate_pc") == 0.0,
                       (dbl("concentrate_pc") + dbl("management_fee_pc")) * dbl("fin_vol_pc")).otherwise(
        F.col("nsr_base_incidence") * dbl("incidence_rate_pc"))
    return out.withColumn("cogs_incidence", incidence)


def nka_flags(src: Tables) -> DataFrame:
    """Sales groups whose description marks them as key-account groups."""
    groups = src.code_map.where(F.col("code_kind") == "sales_group").select(
        F.col("code").alias("sales_group"), F.col("sales_grp_desc").contains("NKA").alias("is_nka"))
    return F.broadcast(groups)


def line_revenue_frame(src: Tables, shares: dict[str, DataFrame], start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every sales line with its revenue, discounts and concentrate cost, and its part of the allocations in ``shares``."""
    lines = lines_with_factors(src, start, end, cfg).join(nka_flags(src), "sales_group", "left")
    out = discount_columns(price_columns(with_booked_amounts(lines, src, shares, start, end, cfg), cfg), cfg)
    out = volume_frame(out)
    out = out.withColumn("other_rev_cust", dbl("other_surcharge") + dbl("fuel_surcharge")).withColumn(
        "other_rev_non_cust", F.lit(0.0)).withColumn("other_rev", F.col("other_rev_cust"))
    out = revenue_columns(out, cfg)
    conc_var = cogs_concentrate_variance_frame(src, start, end, cfg)
    conc_rate = conc_var.select("fisc_per", "material", (dbl("cogs") - dbl("std")).alias("_cvar"))
    conc_rate = conc_rate.join(product_volumes(src, start, end).select("fisc_per", "material", "fin_pc"), ["fisc_per", "material"]).select(
        "fisc_per", "material", F.try_divide(F.col("_cvar"), F.nullif(dbl("fin_pc"), F.lit(0.0))).alias("_cvar_rate"))
    out = out.join(F.broadcast(conc_rate), ["fisc_per", "material"], "left")
    return out.withColumn("cogs_concentrate", F.col("cogs_incidence")
                          + F.coalesce(F.col("_cvar_rate") * dbl("fin_vol_pc"), F.lit(0.0))).drop("_cvar_rate")


def overhead_shares(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The allocations of marketing, selling and support expense, by the measure that holds them."""
    return {"tme": marketing_shares(src, start, end, cfg), "tme_curve": curve_shares(src, start, end, cfg),
            "selling_expenses": selling_shares(src, start, end, cfg), "support_services": support_amount_shares(src, start, end, cfg)}


@derived(store=False)
def line_pnl_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """The wide P&L of every sales line (record_id set)."""
    out = line_revenue_frame(src, overhead_shares(src, start, end, cfg), start, end, cfg)
    out = line_cogs_columns(out, src, start, end)
    out = out.withColumn("total_cogs", F.col("cogs_concentrate") + F.col("cogs_excl_concentrate"))
    for kind in ("delivery", "warehouse"):
        out = with_logistics(out, src, kind, start, end, cfg).withColumn(f"{kind}_total", F.coalesce(f"{kind}_total", F.lit(0.0)) + 0.0)
    return margin_columns(out).withColumn("row_source", F.lit("line"))


def margin_columns(out: DataFrame) -> DataFrame:
    """Delivered margin and operating profit; costs are positive and subtract."""
    out = out.withColumn("total_logistics", F.col("delivery_total") + F.col("warehouse_total"))
    out = out.withColumn("fdm_after_curve", F.col("revenue_after_curve") - F.col("total_cogs")
                         - F.col("total_logistics"))
    out = out.withColumn("fdm_before_curve", F.col("revenue_before_curve") - F.col("total_cogs")
                         - F.col("total_logistics"))
    out = out.withColumn("cold_drink_operations", F.coalesce(F.col("cold_drink_operations"), F.lit(0.0))
                         if "cold_drink_operations" in out.columns else F.lit(0.0))
    out = out.withColumn("operating_profit", F.col("fdm_after_curve")
                         - (F.col("tme") + F.col("selling_expenses") + F.col("cold_drink_operations")))
    return out.withColumn("operating_profit_full", F.col("operating_profit") - F.col("tme_curve")
                          - F.col("support_services"))


MEASURES = {
    "volume": ["mktg_pc", "free_pc", "fin_pc", "mktg_fpc", "free_fpc", "fin_fpc", "mktg_uc", "free_uc", "fin_uc"],
    "revenue": ["base_price_adj", "base_price_excl_excise", "excise_from_copa", "base_price", "gross_revenue",
                "gross_wholesale_price"],
    "discounts": ["fixed_disc_oninv", "variable_disc_oninv", "pickup_disc_oninv", "total_disc_oninv", "dfr_fixed",
                  "dfr_variable", "dfr_pickup", "dfr_promo", "dfr_delivery_penalty", "dfr_fallout", "dfr_dmi",
                  "dfr_dmi_fallout", "dfr_ctm", "dfr_sales_curve", "dfr_cr_dr_memos", "rebates_variable", "rebates_dmi", "total_disc_offinv",
                  "total_discounts"],
    "other_revenue": ["other_rev_cust", "other_rev_non_cust", "other_rev"],
    "net_revenue": ["nsr_after_curve", "nsr_before_curve", "revenue_after_curve", "revenue_before_curve",
                    "nka_discount", "nsr_base_incidence"],
    "cogs": ["cogs_incidence", "cogs_concentrate", "commodities_std", "conversion_std", "excise_std", "under_over",
             "haulage_total", "cogs_excl_concentrate", "total_cogs"],
    "logistics": ["delivery_total", "warehouse_total", "total_logistics"],
    "margin": ["fdm_before_curve", "fdm_after_curve"],
    "overheads": ["tme", "tme_curve", "selling_expenses", "cold_drink_operations", "support_services"],
    "profit": ["operating_profit", "operating_profit_full"],
}
ALL_MEASURES = [m for group in MEASURES.values() for m in group]
VOLUME_MEASURES = set(MEASURES["volume"])
FACT_KEYS = ["record_id", "fisc_per", "customer", "material", "sales_group", "plant", "row_source"]
#: What else describes a line: its place in the sales organisation, its document and its product.
FACT_ATTRIBUTES = ["business_type", "business_type_extn", "cust_trade_channel", "cust_sub_channel", "sales_office", "sales_district", "sales_org",
                   "dist_channel", "division", "price_grp", "cust_acc_assign_grp", "mat_acc_assign_grp", "profit_center", "comp_code", "rec_type",
                   "sales_doc_type", "billing_type", "cost_element", "currency", "product_group", "major_brand", "package", "pack_size"]


def line_fact_columns(df: DataFrame) -> DataFrame:
    return df.select(*FACT_KEYS, *FACT_ATTRIBUTES, *[dbl(m).alias(m) for m in ALL_MEASURES])


def incidence_cost(spark, source, start=None, end=None) -> DataFrame:
    """Concentrate cost per line from an era-dependent revenue base, or per case when the rate is zero."""
    return line_revenue_frame(tables(spark, source, materialize=True), {}, start, end).select(
        "record_id", "fisc_per", "gross_revenue", "excise_std", "total_disc_oninv", "nka_discount", "nsr_base_incidence", "cogs_incidence",
        "cogs_concentrate")


GROSS_REVENUE_SQL = f"""
with {SALES_LINES_CTE}, {STD_COST_CTE}, {BILLING_CTE},
bpa as (select bill_docnum, material, sales_itemnum, sum(condition_val) as ylp2
        from conds where condition_type = 'YLP2' group by all),
l as (select lines.*, case when lines.fisc_per >= '2024004' then lines.sales_itemnum end as item,
             coalesce(sc.excise_tax_pc, 0) as ex
      from lines left join sc using (fisc_per, material)),
kt as (select ref_docnum, material, item, sum(mktg_vol_pc) as kt, count(*) as kn from l group by all),
w as (select kt.*, b.ylp2 from kt join bpa b
        on b.bill_docnum = kt.ref_docnum and b.material = kt.material and b.sales_itemnum is not distinct from kt.item),
x as (
  select l.*, coalesce(cast(w.ylp2 as double) * case when w.kt = 0 then 1.0 / w.kn
                                                     else cast(l.mktg_vol_pc as double) / cast(w.kt as double) end,
                       0.0) as y
  from l left join w
    on w.ref_docnum = l.ref_docnum and w.material = l.material and w.item is not distinct from l.item
)
select record_id, y / 1.12 as base_price_adj, cast(net_share as double) - y / 1.12 as base_price_excl_excise,
       cast(excise_amount as double) as excise_from_copa, cast(fin_vol_pc as double) * cast(ex as double) as excise_std,
       (cast(net_share as double) - y / 1.12) + cast(excise_amount as double) as base_price,
       ((cast(net_share as double) - y / 1.12) + cast(excise_amount as double)) + y / 1.12 as gross_revenue,
       (((cast(net_share as double) - y / 1.12) + cast(excise_amount as double)) + y / 1.12) * 1.12
         as gross_wholesale_price
from x
"""

OTHER_REVENUE_SQL = f"""
with {SALES_LINES_CTE}, {GL_CTE},
ct as (select l.fisc_per, l.profit_center, sum(case when a.pnlcomponent = 'misc_revenue' then l.balance end) as misc
       from leading_lines l join acc a using (gl_account)
       where a.pnlcomponent in ('misc_revenue', 'unused_discount') group by all)
select record_id, fisc_per, cast(other_surcharge + fuel_surcharge as decimal(38,5)) as other_rev,
       cast(other_surcharge + fuel_surcharge as decimal(38,5)) as other_rev_cust,
       cast(0 as decimal(38,5)) as other_rev_non_cust
from lines
union all
select null, fisc_per, cast(-sum(coalesce(misc, 0)) as decimal(38,5)), cast(0 as decimal(38,5)),
       cast(-sum(coalesce(misc, 0)) as decimal(38,5))
from ct group by fisc_per
"""
