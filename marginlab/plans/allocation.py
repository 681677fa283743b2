"""Allocation of period and hierarchy pools down to sales lines.

Every allocation is a cascade (see :mod:`marginlab.operators.cascade`):
pools go to customer-product receivers by a volume share, and the
customer-product amounts go to sales lines by each line's share of its
(period, customer, product) volume.  Amounts that find no receiver are kept as
unallocated rows, so each allocation ties to its pools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlab.config import DEFAULT_CONFIG, PnlConfig
from marginlab.functions.columns import dbl, sum_when
from marginlab.operators.cascade import CP_KEYS, label_is_assigned, tier_rates
from marginlab.operators.shares import join_on_scope
from marginlab.plans.coverage import ledger_takers
from marginlab.plans.feeds import FEED_CTE, _neg_kind_sql, discounts_off_invoice_frame, feed_lines, mix_budget_frame
from marginlab.plans.ledger import AMOUNT, code_map_of, merged_balances, with_account_map
from marginlab.plans.mixes import HIERARCHY, customer_products, received_records
from marginlab.plans.sales import SALES_LINES_CTE, line_mixes, narrow_lines
from marginlab.sources.tables import Tables, derived, in_range, tables


def allocate_to_lines_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    disc = discounts_off_invoice_frame(src, start, end, cfg)
    amount = sum(dbl(name) for name, _ in cfg.off_invoice_kinds)
    disc = disc.select(*CP_KEYS, amount.alias("a"))
    lines = line_mixes(src, start, end).select("record_id", *CP_KEYS, "line_mix")
    placed = join_on_scope(lines, disc, CP_KEYS, how="left")
    placed = placed.select("record_id", *CP_KEYS, F.coalesce(F.col("a") * F.col("line_mix"), F.lit(0.0))
                           .alias("allocated"), F.lit(0.0).alias("unallocated"))
    names = [f"_k{i}" for i in range(len(CP_KEYS))]
    keys = lines.select(*CP_KEYS).distinct()
    for k, n in zip(CP_KEYS, names):
        keys = keys.withColumnRenamed(k, n)
    cond = None
    for k, n in zip(CP_KEYS, names):
        c = disc[k].eqNullSafe(keys[n])
        cond = c if cond is None else cond & c
    missed = disc.join(keys, cond, "left_anti").select(
        F.lit(None).cast("bigint").alias("record_id"), *CP_KEYS, F.lit(0.0).alias("allocated"),
        F.col("a").alias("unallocated"))
    return placed.unionByName(missed)


def allocate_to_lines(spark, source, start=None, end=None) -> DataFrame:
    """Off-invoice discounts spread onto sales lines by line share; unplaced amounts kept."""
    return allocate_to_lines_frame(tables(spark, source, materialize=True), start, end)


def allocate_historic_nsr_frame(src: Tables, start=None, end=None) -> DataFrame:
    nsr = (feed_lines(src, "historic_nsr", start, end).groupBy("fisc_per", "sales_grp", "material")
           .agg(F.sum("amount").alias("nsr")))
    groups = src.outlets.select(F.col("customer_no").cast("string").alias("customer"), "sales_grp")
    lines = narrow_lines(src, start, end).select("record_id", "fisc_per", "customer", "material",
                                                 "mktg_vol_pc").join(groups, "customer", "inner")
    key = ["fisc_per", "sales_grp", "material"]
    totals = lines.groupBy(*key).agg(F.sum("mktg_vol_pc").alias("_t"), F.count(F.lit(1)).alias("_n"))
    recv = lines.join(totals, key, "inner")
    weight = F.when(F.col("_t") == 0, F.lit(1.0) / dbl("_n")).otherwise(dbl("mktg_vol_pc") / dbl("_t"))
    placed = recv.join(nsr, key, "inner").select(
        "record_id", *key, (dbl("nsr") * weight).alias("hist_nsr"), F.lit(0.0).alias("unallocated"))
    missed = nsr.join(totals.select(*key), key, "left_anti").select(
        F.lit(None).cast("bigint").alias("record_id"), *key, F.lit(0.0).alias("hist_nsr"),
        dbl("nsr").alias("unallocated"))
    return placed.unionByName(missed)


def allocate_historic_nsr(spark, source, start=None, end=None) -> DataFrame:
    """Historic net revenue by sales group and product spread onto that group's lines of the product."""
    return allocate_historic_nsr_frame(tables(spark, source, materialize=True), start, end)


def component_balances(src: Tables, component: str, start=None, end=None,
                       cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    merged = with_account_map(merged_balances(src, start, end, cfg), src)
    return merged.where(F.col("acc_pnlcomponent") == component)


@derived
def marketing_pools(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG,
                    component: str = "marketing") -> DataFrame:
    """Pools per (period, business type); NULL, unmapped and 'xx' business types are 'xx' (unassigned)."""
    rows = component_balances(src, component, start, end, cfg)
    pcs = code_map_of(src, "profit_center", ["bus_type_ext"], prefix="pc_")
    rows = rows.join(pcs, rows.profit_center == pcs.code, "left")
    bus = F.when(label_is_assigned("pc_bus_type_ext", cfg.not_assigned), F.col("pc_bus_type_ext")).otherwise(
        F.lit(cfg.not_assigned))
    return (rows.withColumn("bus_type_ext", bus).groupBy("fisc_per", "bus_type_ext")
            .agg(F.sum("balance").cast(AMOUNT).alias("pool")))


@derived
def sales_groups(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unit cases per period and sales hierarchy: all that the tiers of an allocation need to know of its receivers."""
    return customer_products(src, start, end, cfg).groupBy("fisc_per", *HIERARCHY).agg(F.sum("mktg_uc").alias("mktg_uc"))


def tier_shares(src: Tables, pools: DataFrame, tiers, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """An allocation in a few rows: ``rate`` per unit case of each period and hierarchy, and ``missed`` pools under their label."""
    groups, missed = tier_rates(pools, sales_groups(src, start, end, cfg), tiers)
    return groups.select("fisc_per", *HIERARCHY, "rate").unionByName(
        missed.select("fisc_per", "label", F.col("amount").alias("missed")), allowMissingColumns=True)


def bus_type_shares(src: Tables, pools: DataFrame, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Spread (period, business type) pools over their business type, 'xx' pools over the whole period."""
    pool_rows = pools.select("fisc_per", "bus_type_ext", F.col("bus_type_ext").alias("label"),
                             F.col("pool").alias("amount"))
    return tier_shares(src, pool_rows, [
        (label_is_assigned("bus_type_ext", cfg.not_assigned), ["fisc_per", "bus_type_ext"]),
        (F.lit(True), ["fisc_per"]),
    ], start, end, cfg)


def with_shares(products: DataFrame, shares: dict[str, DataFrame]) -> DataFrame:
    """Add what each customer-product receives, one column for each named allocation (see :func:`tier_shares`)."""
    for name, rows in shares.items():
        # One row per period and sales hierarchy.
        rates = rows.where(F.col("rate").isNotNull()).select("fisc_per", *HIERARCHY, F.col("rate").alias(f"_{name}"))
        products = products.join(F.broadcast(rates), ["fisc_per", *HIERARCHY], "left").withColumn(
            name, F.coalesce(F.col(f"_{name}") * dbl("mktg_uc"), F.lit(0.0)) + 0.0).drop(f"_{name}")  # no negative zeros
    return products


def missed_amounts(products: DataFrame, shares: DataFrame, name: str, keys) -> DataFrame:
    """Per ``keys``, what found no receiver, or a customer-product without sales lines."""
    no_line = products.where((F.col("n_lines") == 0) & (F.col(name) != 0)).withColumns({"label": F.col("bus_type_ext"), "missed": F.col(name)})
    missed = shares.where(F.col("missed").isNotNull())
    return missed.select("fisc_per", "label", "missed").unionByName(no_line.select("fisc_per", "label", "missed")).groupBy(*keys).agg(
        F.sum("missed").alias("amount"))


def lines_with_shares(src: Tables, shares: dict[str, DataFrame], start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each sales line with its part of the named allocations, by ``line_mix``, its share of its customer-product's volume, equal if there is none.

    Lines carry their customer-product's totals, and rates are few, so no line moves.
    """
    lines = received_records(src, start, end, cfg).where("is_line")
    mix = F.when(F.col("line_volume") == 0, F.lit(1.0) / dbl("n_lines")).otherwise(dbl("mktg_vol_pc") / dbl("line_volume"))
    return with_shares(lines, shares).withColumn("line_mix", mix).withColumns(
        {name: F.coalesce(F.col(name) * F.col("line_mix"), F.lit(0.0)) for name in shares})


def allocate_by_bus_type(src: Tables, shares: DataFrame, out: str, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    products = with_shares(customer_products(src, start, end, cfg), {out: shares})
    placed = lines_with_shares(src, {out: shares}, start, end, cfg)
    unplaced = missed_amounts(products, shares, out, ["fisc_per", "label"]).select(
        F.lit(None).cast("bigint").alias("record_id"), "fisc_per", F.col("label").alias("bus_type_ext"), F.lit(0.0).alias(out),
        F.col("amount").alias("unallocated"))
    return placed.select("record_id", "fisc_per", "bus_type_ext", out, F.lit(0.0).alias("unallocated")).unionByName(unplaced)


@derived
def marketing_shares(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    return bus_type_shares(src, marketing_pools(src, start, end, cfg), start, end, cfg)


def allocate_marketing(spark, source, start=None, end=None) -> DataFrame:
    """Marketing expense per sales line via business-type pools, customer-product shares and line shares."""
    src = tables(spark, source, materialize=True)
    return allocate_by_bus_type(src, marketing_shares(src, start, end), "tme", start, end)


def phasing_pools(src: Tables, start=None, end=None) -> DataFrame:
    """Phasing adjustments of marketing expense per period; an entry that repeats counts once."""
    entries = src.once("phasing_entries").where(in_range("fisc_per", start, end) & F.col("amount").isNotNull())
    return entries.groupBy("fisc_per").agg(F.sum("amount").cast(AMOUNT).alias("curve"))


def curve_pools_by_bus_type(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """The period's phasing adjustments split over business types by their share of the marketing pools."""
    curve = phasing_pools(src, start, end)
    mkt = marketing_pools(src, start, end, cfg)
    mkt = mkt.join(mkt.groupBy("fisc_per").agg(F.sum("pool").alias("_t")), "fisc_per")
    split = mkt.join(curve, "fisc_per", "inner").select(
        "fisc_per", "bus_type_ext",
        (dbl("curve") * F.try_divide(dbl("pool"), F.nullif(dbl("_t"), F.lit(0.0)))).alias("pool"))
    # A period whose marketing total is zero keeps its whole curve pool unassigned.
    no_split = curve.join(mkt.where(F.col("_t") != 0).select("fisc_per").distinct(), "fisc_per", "left_anti")
    return split.where(F.col("pool").isNotNull()).unionByName(
        no_split.select("fisc_per", F.lit(cfg.not_assigned).alias("bus_type_ext"), dbl("curve").alias("pool")))


@derived
def curve_shares(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    return bus_type_shares(src, curve_pools_by_bus_type(src, start, end, cfg), start, end, cfg)


def allocate_marketing_curve(spark, source, start=None, end=None) -> DataFrame:
    """Marketing curve pool split over business types by marketing cost, then to customers, products and lines."""
    src = tables(spark, source, materialize=True)
    return allocate_by_bus_type(src, curve_shares(src, start, end), "tme_curve", start, end)


@derived
def selling_expense_pools_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = ledger_takers(src, start, end, cfg).where("takes_selling")
    cc = code_map_of(src, "cost_center", HIERARCHY, prefix="cc_")
    pc = code_map_of(src, "profit_center", HIERARCHY, prefix="pc_")
    rows = rows.join(cc, rows.cost_center == cc.code, "left").drop("code")
    rows = rows.join(pc, rows.profit_center == pc.code, "left").drop("code")
    from_cc = F.col("cost_center").isNotNull()
    rows = rows.withColumns({
        h: F.coalesce(F.when(from_cc, F.col(f"cc_{h}")).otherwise(F.col(f"pc_{h}")), F.lit(cfg.not_assigned))
        for h in HIERARCHY})
    return (rows.groupBy("fisc_per", *HIERARCHY).agg(F.sum("balance").cast(AMOUNT).alias("pool")))


def selling_expense_pools(spark, source, start=None, end=None) -> DataFrame:
    """Selling expense pools per period and hierarchy (cost centre first, else profit centre)."""
    return selling_expense_pools_frame(tables(spark, source, materialize=True), start, end)


@derived
def selling_shares(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    pools = selling_expense_pools_frame(src, start, end, cfg).withColumn("label", F.concat_ws(
        "|", "bus_type_ext", "trade_grp", "sales_grp")).withColumnRenamed("pool", "amount")
    tiers = [(label_is_assigned(level, cfg.not_assigned), ["fisc_per", level]) for level in reversed(HIERARCHY)]
    return tier_shares(src, pools, [*tiers, (F.lit(True), ["fisc_per"])], start, end, cfg)


def allocate_selling_tiers(spark, source, start=None, end=None) -> DataFrame:
    """Selling pools spread at their most specific assigned hierarchy level, then onto lines."""
    src = tables(spark, source, materialize=True)
    shares = selling_shares(src, start, end)
    products = with_shares(customer_products(src, start, end), {"selling": shares})
    placed = lines_with_shares(src, {"selling": shares}, start, end)
    no_line = missed_amounts(products, shares.where("rate is not null"), "selling", ["fisc_per"])
    unplaced = shares.where("missed is not null").select("fisc_per", F.col("missed").alias("amount")).unionByName(no_line).select(
        F.lit(None).cast("bigint").alias("record_id"), "fisc_per", F.lit(0.0).alias("selling"), F.col("amount").alias("unallocated"))
    return placed.select("record_id", "fisc_per", "selling", F.lit(0.0).alias("unallocated")).unionByName(unplaced)


OVERHEAD_POOLS = {"technology": "Technology", "people": "People", "finance": "Finance", "legal": "Legal",
                  "regulatory_affairs": "Corporate & Regulatory Affairs", "general_management": "General Management",
                  "strategic_planning": "Strategic Planning", "special_admin": "Special Admin", "other_subs": "Other Subs"}


@derived
def support_pools(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Overhead per period, one column for each of the nine pools, from operating expenses that no other pool takes."""
    rows = ledger_takers(src, start, end, cfg).where("takes_overhead")
    return rows.groupBy("fisc_per").agg(*[dbl(sum_when(F.col("overhead_pool") == pool, "balance")).alias(name)
                                          for name, pool in OVERHEAD_POOLS.items()])


@derived
def support_shares(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Parts of a period's overhead: to sales groups by budget share, then to customer-products by actual share.

    All nine pools take the same way, so these parts serve every pool.
    """
    budget = mix_budget_frame(src, start, end, cfg).where("share_period is not null").groupBy("fisc_per", "sales_grp").agg(
        F.sum("share_period").alias("amount"))
    # Without a budget, the period's sales groups share by volume alone.
    no_budget = support_pools(src, start, end, cfg).join(budget.select("fisc_per").distinct(), "fisc_per", "left_anti").select(
        "fisc_per", F.lit(cfg.not_assigned).alias("sales_grp"), F.lit(1.0).alias("amount"))
    parts = budget.unionByName(no_budget).withColumn("label", F.col("sales_grp"))
    return tier_shares(src, parts, [(label_is_assigned("sales_grp", cfg.not_assigned), ["fisc_per", "sales_grp"]), (F.lit(True), ["fisc_per"])],
                       start, end, cfg)


def whole_overhead() -> F.Column:
    """All pools of a period together."""
    return sum(F.coalesce(F.col(name), F.lit(0.0)) for name in OVERHEAD_POOLS)


@derived
def support_amount_shares(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """The parts of :func:`support_shares` times the period's whole overhead."""
    whole = support_pools(src, start, end, cfg).select("fisc_per", whole_overhead().alias("_whole"))
    rows = support_shares(src, start, end, cfg).join(F.broadcast(whole), "fisc_per", "left")  # a row a period
    return rows.withColumns({x: F.col(x) * F.coalesce("_whole", F.lit(0.0)) for x in ("rate", "missed")}).drop("_whole")


def allocate_support_services(spark, source, start=None, end=None) -> DataFrame:
    """Nine overhead pools to sales groups by budget share, then customers and products, then lines."""
    src = tables(spark, source, materialize=True)
    shares = support_shares(src, start, end)
    products = with_shares(customer_products(src, start, end), {"amount": shares})
    missed = missed_amounts(products, shares, "amount", ["fisc_per"]).withColumn("record_id", F.lit(None).cast("bigint"))
    rows = lines_with_shares(src, {"amount": shares}, start, end).select("record_id", "fisc_per", "amount").unionByName(missed)
    joined = rows.join(F.broadcast(support_pools(src, start, end)), "fisc_per", "left")  # one row per period
    whole = whole_overhead() * F.col("amount")
    own = F.col("record_id").isNotNull()
    return joined.select(
        "record_id", "fisc_per", *[F.when(own, F.coalesce(F.col(name) * F.col("amount"), F.lit(0.0))).otherwise(0.0).alias(name) for name in OVERHEAD_POOLS],
        F.when(own, whole).otherwise(0.0).alias("support_services"), F.when(own, 0.0).otherwise(whole).alias("unallocated"))


ALLOCATE_TO_LINES_SQL = f"""
with {SALES_LINES_CTE}, {FEED_CTE},
d as (
  select fisc_per, regexp_replace(customer, '^\\s+|\\s+$', '', 'g') as customer, material,
         {_neg_kind_sql(DEFAULT_CONFIG.off_invoice_kinds)}
  from feed_once where feed = 'off_invoice'
    and kind in ({", ".join(repr(k) for _, k in DEFAULT_CONFIG.off_invoice_kinds)})
  group by 1, 2, 3
),
da as (select fisc_per, customer, material,
              {" + ".join(f"cast({n} as double)" for n, _ in DEFAULT_CONFIG.off_invoice_kinds)} as a from d),
m as (
  select record_id, fisc_per, customer, material,
         case when sum(mktg_vol_pc) over (partition by fisc_per, customer, material) = 0
              then 1.0 / count(*) over (partition by fisc_per, customer, material)
              else cast(mktg_vol_pc as double)
                   / cast(sum(mktg_vol_pc) over (partition by fisc_per, customer, material) as double) end as line_mix
  from lines
)
select m.record_id, m.fisc_per, m.customer, m.material, coalesce(da.a * m.line_mix, 0.0) as allocated,
       0.0 as unallocated
from m left join da on da.fisc_per = m.fisc_per and da.customer is not distinct from m.customer
                    and da.material is not distinct from m.material
union all
select null, da.fisc_per, da.customer, da.material, 0.0, da.a from da
where not exists (select 1 from m where m.fisc_per = da.fisc_per and m.customer is not distinct from da.customer
                                    and m.material is not distinct from da.material)
"""
