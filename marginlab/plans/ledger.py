"""General-ledger balances, their classification and the period pools.

Two ledgers feed the P&L: the local ledger (``L1``, posted documents) and the
leading ledger (``0L``, without local-only, ``LV`` or deleted documents).
Both are summed per period, account, cost centre, profit centre and
functional area; their union, with rows repeated in both counted once, is the
merged balance every pool is taken from.

Lines and headers are both repartitioned once by the document key
(acc_docnum, fisc_year, comp_code).  That one exchange serves the removal of
repeated rows (its key contains the document key) and the header join, so the
large line table is shuffled once before the grouped sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginlab.config import DEFAULT_CONFIG, PnlConfig
from marginlab.functions.columns import sum_when
from marginlab.operators.shares import first_match
from marginlab.sources.tables import COPY_KEYS, Tables, derived, in_range, tables

BALANCE_KEYS = ["fisc_per", "gl_account", "cost_center", "profit_center", "func_area"]
DOC_KEY = ["acc_docnum", "fisc_year", "comp_code"]
AMOUNT = DecimalType(38, 5)


def code_map_of(src: Tables, kind: str, columns, prefix: str | None = None) -> DataFrame:
    """Rows of one code kind from the (fixed-size) code map, keyed by ``code``."""
    df = src.code_map.where(F.col("code_kind") == kind).select(F.col("code"), *columns)
    if prefix:
        df = df.select("code", *[F.col(c).alias(f"{prefix}{c}") for c in columns])
    return F.broadcast(df)


@derived
def ledger_postings(src: Tables, ledger: str, start=None, end=None,
                    cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Line-level postings of one ledger ('local' or 'leading') with header period."""
    lines = src.gl_lines.where(
        (F.col("comp_code") == cfg.company)
        & F.col("gl_account").between(cfg.pnl_account_low, cfg.pnl_account_high))
    headers = src.gl_headers.where((F.col("comp_code") == cfg.company) & in_range("fisc_per", start, end))
    if ledger == "local":
        lines = lines.where(F.col("ledger") == cfg.local_ledger)
        headers = headers.where(F.col("doc_status") == "L")
    else:
        lines = lines.where(F.col("ledger") == cfg.leading_ledger)
        headers = headers.where(F.col("ledger_grp").isNull() & (F.col("doc_type") != "LV")
                                & (F.col("doc_status").isNull() | ~F.col("doc_status").isin("L", "D")))
    lines = lines.repartition(*DOC_KEY).dropDuplicates(list(COPY_KEYS["gl_lines"]))
    headers = (headers.select(*DOC_KEY, "fisc_per").repartition(*DOC_KEY)
               .dropDuplicates(list(COPY_KEYS["gl_headers"])))
    return lines.join(headers, DOC_KEY, "inner")


def grouped_balances(postings: DataFrame) -> DataFrame:
    return (postings.groupBy(*BALANCE_KEYS)
            .agg(F.sum("debit_amount").cast(AMOUNT).alias("debit"),
                 F.sum("credit_amount").cast(AMOUNT).alias("credit"),
                 F.sum("balance").cast(AMOUNT).alias("balance")))


def ledger_local_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    return grouped_balances(ledger_postings(src, "local", start, end, cfg))


def ledger_leading_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    return grouped_balances(ledger_postings(src, "leading", start, end, cfg))


def ledger_local(spark, source, start=None, end=None, company: str = "4100") -> DataFrame:
    """Monthly debit, credit and balance of the local ledger."""
    cfg = PnlConfig(company=company)
    return ledger_local_frame(tables(spark, source), start, end, cfg)


def ledger_leading(spark, source, start=None, end=None, company: str = "4100") -> DataFrame:
    """Monthly debit, credit and balance of the leading ledger."""
    cfg = PnlConfig(company=company)
    return ledger_leading_frame(tables(spark, source), start, end, cfg)


@derived
def merged_balances(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG,
                    keep_repeats: bool = False) -> DataFrame:
    """Both ledgers' grouped rows; a row identical in both counts once unless ``keep_repeats``."""
    both = ledger_local_frame(src, start, end, cfg).unionByName(ledger_leading_frame(src, start, end, cfg))
    return both if keep_repeats else both.distinct()


def with_account_map(balances: DataFrame, src: Tables) -> DataFrame:
    accounts = code_map_of(src, "gl_account", ["class_per_bi", "pnl_level1_class", "level3_opexpnl_class",
                                               "cdo_tagging", "pnlcomponent"], prefix="acc_")
    return balances.join(accounts, balances.gl_account == accounts.code, "left").drop("code")


@derived
def ledger_pools_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    merged = with_account_map(merged_balances(src, start, end, cfg), src)
    return (merged.where(F.col("acc_pnlcomponent").isNotNull())
            .groupBy("fisc_per", F.col("acc_pnlcomponent").alias("pnlcomponent"))
            .agg(F.sum("balance").cast(AMOUNT).alias("pool"), F.count(F.lit(1)).alias("n_rows")))


def ledger_pools(spark, source, start=None, end=None) -> DataFrame:
    """Period totals of merged ledger balances by the account's P&L component."""
    return ledger_pools_frame(tables(spark, source), start, end)


def pool_of(src: Tables, component: str, start=None, end=None) -> DataFrame:
    """One component's pool per period (fisc_per, pool)."""
    return (ledger_pools_frame(src, start, end).where(F.col("pnlcomponent") == component)
            .select("fisc_per", "pool"))


def functional_area_frame(df: DataFrame, src: Tables, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``unit`` of the profit centre and ``derived_area``."""
    units = code_map_of(src, "profit_center", ["unit"], prefix="pc_")
    out = df.join(units, df.profit_center == units.code, "left").drop("code").withColumnRenamed("pc_unit", "unit")
    derived = first_match([(F.col("func_area").isNotNull(), F.col("func_area"))]
                          + [(F.col("unit") == u, a) for u, a in cfg.unit_to_area], None)
    return out.withColumn("derived_area", derived)


def ledger_functional_area(spark, source) -> DataFrame:
    """Functional area of each (profit centre, posted area) pair: posted, else from the unit."""
    src = tables(spark, source)
    pairs = src.gl_lines.select("profit_center", "func_area").distinct()
    return functional_area_frame(pairs, src).select("profit_center", "func_area", "unit", "derived_area")


def leading_lines_by_component(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    postings = ledger_postings(src, "leading", start, end, cfg)
    accounts = code_map_of(src, "gl_account", ["pnlcomponent"])
    return postings.join(accounts, postings.gl_account == accounts.code, "left").drop("code")


@derived
def ledger_component_totals_frame(src: Tables, start=None, end=None,
                                  cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    lines = leading_lines_by_component(src, start, end, cfg).where(
        F.col("pnlcomponent").isin("misc_revenue", "unused_discount"))
    return (lines.groupBy("fisc_per", "profit_center")
            .agg(sum_when(F.col("pnlcomponent") == "misc_revenue", "balance").cast(AMOUNT).alias("misc_revenue"),
                 sum_when(F.col("pnlcomponent") == "unused_discount", "balance").cast(AMOUNT)
                 .alias("unused_discount")))


def ledger_component_totals(spark, source, start=None, end=None) -> DataFrame:
    """Miscellaneous revenue and unused discounts per period and profit centre."""
    return ledger_component_totals_frame(tables(spark, source), start, end)


@derived
def ledger_haulage_pool_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    lines = leading_lines_by_component(src, start, end, cfg)
    units = code_map_of(src, "profit_center", ["unit"], prefix="pc_")
    lines = lines.join(units, lines.profit_center == units.code, "left").drop("code")
    is_haulage = F.col("pnlcomponent") == "haulage"
    is_transport = ((F.col("pnlcomponent") == "transport_opex") & (F.col("func_area") == cfg.transport_area)
                    & (F.col("pc_unit") == cfg.transport_unit))
    parts = (lines.where(is_haulage | is_transport).groupBy("fisc_per")
             .agg(sum_when(is_haulage, "balance").cast(AMOUNT).alias("haulage_part"),
                  sum_when(is_transport, "balance").cast(AMOUNT).alias("transport_part"),
                  F.count_if(is_haulage).alias("_nh"), F.count_if(is_transport).alias("_nt")))
    return (parts.where((F.col("_nh") > 0) & (F.col("_nt") > 0))
            .select("fisc_per", "haulage_part", "transport_part",
                    (F.col("haulage_part") + F.col("transport_part")).cast(AMOUNT).alias("pool")))


def ledger_haulage_pool(spark, source, start=None, end=None) -> DataFrame:
    """Monthly haulage pool: haulage accounts plus transport operating expense."""
    return ledger_haulage_pool_frame(tables(spark, source), start, end)


# Headings of the statement hierarchy that are not operating expenses; their
# upper-cased name is the function.
NON_OPEX_HEADINGS = ("NET INTEREST", "ALL OTHER", "COGS", "GROSS REVENUES", "INCOME TAXES",
                     "REVENUE DEDUCTIONS", "DIRECT MARKETING EXPENSES", "HO ALLOCATED COST")
# Hierarchy headings that pass through as statement items, case as written.
PASS_THROUGH_ITEMS = ("Net Interest", "All Other", "COGS", "Gross Revenues", "Income Taxes",
                      "Revenue Deductions", "Direct Marketing Expenses")


def classify_balances(balances: DataFrame, src: Tables, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Operating unit, statement hierarchy, function, statement item and equipment flag.

    Every rule list is one CASE expression (first match wins); the four maps
    are fixed-size lookups broadcast to the balances.
    """
    acc = code_map_of(src, "gl_account", ["class_per_bi", "pnl_level1_class", "level3_opexpnl_class",
                                          "cdo_tagging", "pnlcomponent"], prefix="acc_")
    cc = code_map_of(src, "cost_center", ["functional_reporting", "cdo_class", "cdo_tagging"], prefix="cc_")
    pc = code_map_of(src, "profit_center", ["new_pl", "unit"], prefix="pc_")
    fa = code_map_of(src, "func_area", ["class_per_bi", "function_name"], prefix="fa_")
    df = functional_area_frame(balances, src, cfg).withColumnRenamed("unit", "_unit")
    df = df.join(acc, df.gl_account == acc.code, "left").drop("code")
    df = df.join(cc, df.cost_center == cc.code, "left").drop("code")
    df = df.join(pc, df.profit_center == pc.code, "left").drop("code")
    df = df.join(fa, df.derived_area == fa.code, "left").drop("code").drop("_unit")
    unit = F.coalesce(F.col("pc_new_pl"), F.lit("OTHER"))
    acc_class = F.col("acc_class_per_bi")
    hierarchy = first_match([
        (acc_class == "FA", F.col("fa_class_per_bi")),
        (acc_class.isNotNull(), F.regexp_replace(acc_class, " +$", "")),
    ], "UNASSIGNED")
    df = df.withColumn("operating_unit", unit).withColumn("fs_hierarchy_1", hierarchy)
    upper_h = F.upper(F.col("fs_hierarchy_1"))
    ou = F.col("operating_unit")
    function = first_match([
        (upper_h.isin(*NON_OPEX_HEADINGS), upper_h),
        ((F.col("acc_level3_opexpnl_class") == "Freight Tpd") & (ou == "CU"), "TRANSPORT"),
        (F.col("cost_center").isNotNull(), F.col("cc_functional_reporting")),
        (F.col("fa_function_name").isNotNull(), F.col("fa_function_name")),
        (ou == "TU", "TRANSPORT"),
        (ou.isin("MU", "LU", "HO"), "WHSE & DISTRIBUTION"),
        (ou.isin("CU", "RSM"), "COMMERCIAL"),
    ], "OTHER")
    df = df.withColumn("function", function)
    fn = F.col("function")
    item = first_match([
        (fn == "TRANSPORT", "Transport"),
        (fn.isin("WHSE & DISTRIBUTION", "WAREHOUSE", "MANUFACTURING"),
         "Logistic Operating Expenses (Whse & Distribution)"),
        (fn.isin("COMMERCIAL", "Modern Trade"), "Commercial Operating Expenses (Commercial)"),
        (F.col("fs_hierarchy_1").isin(*PASS_THROUGH_ITEMS), F.col("fs_hierarchy_1")),
        (F.col("fs_hierarchy_1").contains("HO"), "COGS"),
    ], "Support Services (General & Administrative)")
    cdo = F.when((F.col("acc_cdo_tagging") == "yes")
                 | (F.col("acc_cdo_tagging").isNull() & (F.col("acc_pnl_level1_class") == "OPEX")
                    & (F.col("cc_cdo_tagging") == "yes")), "yes").otherwise("no")
    return df.withColumn("fs_items", item).withColumn("cdo", cdo)


CLASSIFIED_COLUMNS = ["fisc_per", "gl_account", "cost_center", "profit_center", "func_area", "derived_area",
                      "operating_unit", "fs_hierarchy_1", "function", "fs_items", "cdo", "pnlcomponent",
                      "debit", "credit", "balance"]


@derived
def gl_balances_frame(src: Tables, start=None, end=None, cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merged, classified balances re-summed at the classified grain (the gl_balances table)."""
    classified = classify_balances(merged_balances(src, start, end, cfg), src, cfg)
    keys = [c for c in CLASSIFIED_COLUMNS if c not in ("debit", "credit", "balance", "pnlcomponent")]
    return (classified.withColumnRenamed("acc_pnlcomponent", "pnlcomponent")
            .groupBy(*keys, "pnlcomponent")
            .agg(F.sum("debit").cast(AMOUNT).alias("debit"), F.sum("credit").cast(AMOUNT).alias("credit"),
                 F.sum("balance").cast(AMOUNT).alias("balance")))


def ledger_classify(spark, source, start=None, end=None) -> DataFrame:
    """Classified merged balances: unit, hierarchy, function, statement item, equipment flag."""
    return gl_balances_frame(tables(spark, source), start, end).select(*CLASSIFIED_COLUMNS)


GL_CTE = """
gll as (select distinct * from gl_lines where comp_code = '4100' and gl_account between '300000000' and '899999999'),
glh as (select distinct acc_docnum, fisc_year, comp_code, fisc_per, doc_type, doc_status, ledger_grp
        from gl_headers where comp_code = '4100'),
local_rows as (
  select h.fisc_per, l.gl_account, l.cost_center, l.profit_center, l.func_area,
         cast(sum(l.debit_amount) as decimal(38,5)) as debit, cast(sum(l.credit_amount) as decimal(38,5)) as credit,
         cast(sum(l.balance) as decimal(38,5)) as balance
  from gll l join glh h using (acc_docnum, fisc_year, comp_code)
  where l.ledger = 'L1' and h.doc_status = 'L'
  group by all
),
leading_lines as (
  select h.fisc_per, l.*
  from gll l join glh h using (acc_docnum, fisc_year, comp_code)
  where l.ledger = '0L' and h.ledger_grp is null and h.doc_type <> 'LV'
    and (h.doc_status is null or h.doc_status not in ('L', 'D'))
),
leading_rows as (
  select fisc_per, gl_account, cost_center, profit_center, func_area,
         cast(sum(debit_amount) as decimal(38,5)) as debit, cast(sum(credit_amount) as decimal(38,5)) as credit,
         cast(sum(balance) as decimal(38,5)) as balance
  from leading_lines group by all
),
merged as (select * from local_rows union select * from leading_rows),
acc as (select code as gl_account, pnlcomponent, cdo_tagging as acc_cdo, pnl_level1_class
        from code_map where code_kind = 'gl_account'),
pcm as (select code as profit_center, unit, bus_type_ext as pc_bus, trade_grp as pc_trade, sales_grp as pc_sales
        from code_map where code_kind = 'profit_center'),
ccm as (select code as cost_center, cdo_tagging as cc_cdo, cdo_class, bus_type_ext as cc_bus, trade_grp as cc_trade,
               sales_grp as cc_sales
        from code_map where code_kind = 'cost_center'),
pools as (
  select m.fisc_per, a.pnlcomponent, cast(sum(m.balance) as decimal(38,5)) as pool, count(*) as n_rows
  from merged m join acc a using (gl_account) where a.pnlcomponent is not null group by all
)"""

LEDGER_LOCAL_SQL = f"with {GL_CTE} select * from local_rows"
LEDGER_LEADING_SQL = f"with {GL_CTE} select * from leading_rows"
LEDGER_POOLS_SQL = f"with {GL_CTE} select * from pools"

LEDGER_FUNCTIONAL_AREA_SQL = """
with pairs as (select distinct profit_center, func_area from gl_lines),
u as (select code, unit from code_map where code_kind = 'profit_center')
select p.profit_center, p.func_area, u.unit,
       case when p.func_area is not null then p.func_area
            when u.unit = 'MU' then 'B30' when u.unit in ('LU', 'CU', 'HO') then 'B24'
            when u.unit = 'TU' then 'B23' end as derived_area
from pairs p left join u on u.code = p.profit_center
"""

LEDGER_COMPONENT_TOTALS_SQL = f"""
with {GL_CTE}
select l.fisc_per, l.profit_center,
       cast(coalesce(sum(case when a.pnlcomponent = 'misc_revenue' then l.balance end), 0) as decimal(38,5)) as misc_revenue,
       cast(coalesce(sum(case when a.pnlcomponent = 'unused_discount' then l.balance end), 0) as decimal(38,5))
         as unused_discount
from leading_lines l join acc a using (gl_account)
where a.pnlcomponent in ('misc_revenue', 'unused_discount')
group by all
"""

HAULAGE_POOL_CTE = f"""{GL_CTE},
hp_lines as (
  select l.fisc_per, l.balance,
         a.pnlcomponent = 'haulage' as is_h,
         coalesce(a.pnlcomponent = 'transport_opex' and l.func_area = 'B23' and p.unit = 'TU', false) as is_t
  from leading_lines l left join acc a using (gl_account) left join pcm p using (profit_center)
),
haul_pool as (
  select fisc_per,
         cast(coalesce(sum(case when is_h then balance end), 0) as decimal(38,5)) as haulage_part,
         cast(coalesce(sum(case when is_t then balance end), 0) as decimal(38,5)) as transport_part,
         cast(coalesce(sum(case when is_h then balance end), 0) + coalesce(sum(case when is_t then balance end), 0)
              as decimal(38,5)) as pool
  from hp_lines where is_h or is_t group by fisc_per
  having count(*) filter (where is_h) > 0 and count(*) filter (where is_t) > 0
)"""

LEDGER_HAULAGE_POOL_SQL = f"with {HAULAGE_POOL_CTE} select * from haul_pool"
