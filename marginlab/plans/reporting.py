"""Reporting: year-to-date grids, loss-making customers, currency conversion, load checks.

Year-to-date series are computed on per (customer, period) aggregates, never
on lines: the dense period grid is generated per customer with
``sequence``/``explode`` (no cross join) and the running sum is a window over
one customer's periods of one year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginlab.config import DEFAULT_CONFIG, PnlConfig
from marginlab.functions.columns import clean_invisible, dbl, period_first_day, period_number, period_year, sum_decimals, trim_white
from marginlab.plans.calendar import resolve_range
from marginlab.plans.ledger import GL_CTE, ledger_pools_frame
from marginlab.plans.sales import SALES_LINES_CTE, sales_line_base
from marginlab.sources.sinks import create_view, store_in_catalog
from marginlab.sources.tables import Tables, derived, in_range, tables


def resolve_periods(src: Tables, start=None, end=None, as_of=None) -> tuple[str, str]:
    """Fill a missing range bound with the first or last period of the sales ledger, a blank one with the period of ``as_of``.

    One scalar aggregate; the bounds are parameters of the later plan.
    """
    start, end = resolve_range(src.spark, start, end, as_of)
    if start is not None and end is not None:
        return start, end
    row = src.copa_lines.agg(F.min("fisc_per").alias("lo"), F.max("fisc_per").alias("hi")).first()
    return start or row["lo"], end or row["hi"]


def year_start(period: str) -> str:
    return period[:4] + "001"


def _period_of(date_col) -> F.Column:
    return F.concat(F.year(date_col).cast("string"), F.lit("0"), F.lpad(F.month(date_col).cast("string"), 2, "0"))


def dense_ytd(monthly: DataFrame, key: str, measures: dict, start: str, end: str) -> DataFrame:
    """Year-to-date sums of monthly measures on a dense grid from each key's first period to ``end``.

    ``monthly`` has one row per (key, fisc_per); ``measures`` maps an output
    name to (monthly column, decimal type).  Returns rows with fisc_per in
    [start, end] from the key's first period on, with the period's own value
    (0 when it has no rows) and the running year-to-date value.
    """
    first = monthly.groupBy(key).agg(F.min("fisc_per").alias("_first"))
    grid = first.select(key, F.explode(F.sequence(period_first_day("_first"),
                                                  F.to_date(F.lit(end[:4] + "-" + end[5:7] + "-01")),
                                                  F.expr("interval 1 month"))).alias("_d"))
    grid = grid.select(key, _period_of("_d").alias("fisc_per"))
    out = grid.join(monthly, [key, "fisc_per"], "left")
    w = (Window.partitionBy(key, period_year()).orderBy(period_number())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name, (col, dtype) in measures.items():
        out = out.withColumn(f"_{col}", F.coalesce(F.col(col), F.lit(0)))
        out = out.withColumn(name, F.sum(f"_{col}").over(w).cast(dtype))
    return out.where(in_range("fisc_per", start, end))


def customer_ytd_sales_frame(src: Tables, start=None, end=None) -> DataFrame:
    start, end = resolve_periods(src, start, end)
    lines = sales_line_base(src, year_start(start), end).where(F.col("customer").isNotNull())
    monthly = lines.groupBy("customer", "fisc_per").agg(F.sum("net_share").alias("net_share"),
                                                        F.sum("fin_vol_pc").alias("fin_pc"))
    out = dense_ytd(monthly, "customer", {"ytd_net_share": ("net_share", DecimalType(30, 2)),
                                          "ytd_fin_pc": ("fin_pc", DecimalType(30, 3))}, start, end)
    return out.select("customer", "fisc_per",
                      F.coalesce("net_share", F.lit(0)).cast(DecimalType(30, 2)).alias("period_net_share"),
                      "ytd_net_share", "ytd_fin_pc")


def customer_ytd_sales(spark, source, start=None, end=None) -> DataFrame:
    """Year-to-date net revenue and financial volume per customer for every period of the range."""
    return customer_ytd_sales_frame(tables(spark, source), start, end)


CUSTOMER_SALES_VIEW_SQL = """
SELECT y.customer, y.fisc_per, y.period_net_share, y.ytd_net_share, y.ytd_fin_pc, o.customer_name, o.city, o.sales_grp, o.account_status
FROM {sales} y LEFT JOIN {outlets} o ON CAST(o.customer_no AS STRING) = y.customer
"""


def customer_sales_view(spark, source, start=None, end=None, view: str = "marginlab_customer_sales", out_dir=None) -> DataFrame:
    """Publish a lasting view of customers' year-to-date sales with their outlet's attributes; returns it as another session reads it."""
    src = tables(spark, source)
    stored = {"sales": f"{view}_ytd", "outlets": f"{view}_outlets"}
    store_in_catalog(spark, customer_ytd_sales_frame(src, start, end), stored["sales"], out_dir)
    store_in_catalog(spark, src.outlets, stored["outlets"], out_dir)
    create_view(spark, view, CUSTOMER_SALES_VIEW_SQL.format(**stored))
    return spark.newSession().table(view)


def decimal_totals(spark, source, table: str = "copa_lines", keys=("fisc_per",), prefix: str = "sum") -> DataFrame:
    """Sums of every decimal column of a table per group, in one decimal type; a new column needs no change here."""
    return sum_decimals(tables(spark, source).table(table), list(keys), prefix)


YTD_MEASURES = {"ytd_revenue": "revenue", "ytd_gross_profit": "gross_profit", "ytd_fdm": "fdm",
                "ytd_operating_profit": "operating_profit"}


@derived
def customer_ytd_frame(src: Tables, start=None, end=None) -> DataFrame:
    """Year-to-date revenue, gross profit (revenue less COGS), delivered margin and operating profit."""
    from marginlab.plans.fact import mixed_grain_fact_frame
    # Without bounds the fact is that of the whole table, which other reports share.
    whole = start is None and end is None
    start, end = resolve_periods(src, start, end)
    fact = mixed_grain_fact_frame.plan(src, *((None, None) if whole else (year_start(start), end)))
    fact = fact.where(in_range("fisc_per", year_start(start), end) & F.col("customer").isNotNull())
    monthly = fact.groupBy("customer", "fisc_per").agg(
        F.sum("revenue_after_curve").alias("revenue"),
        F.sum(F.col("revenue_after_curve") - F.col("total_cogs")).alias("gross_profit"),
        F.sum("fdm_after_curve").alias("fdm"), F.sum("operating_profit").alias("operating_profit"))
    out = dense_ytd(monthly, "customer", {k: (v, "double") for k, v in YTD_MEASURES.items()}, start, end)
    return out.select("customer", "fisc_per", *YTD_MEASURES)


def customer_ytd(spark, source, start=None, end=None) -> DataFrame:
    """Year-to-date revenue, gross profit, delivered margin and operating profit per customer and period."""
    return customer_ytd_frame(tables(spark, source, materialize=True), start, end)


def negative_customers_frame(src: Tables, start=None, end=None) -> DataFrame:
    ytd = customer_ytd_frame(src, start, end)
    flags = {f"neg_{k[4:]}": F.when(F.col(k) < 0, F.lit("X")) for k in YTD_MEASURES}
    out = ytd.withColumns(flags)
    return out.where(F.greatest(*[F.col(c).isNotNull() for c in flags]))


def negative_customers(spark, source, start=None, end=None) -> DataFrame:
    """Customer-periods with a negative year-to-date revenue, gross profit, margin or operating profit."""
    return negative_customers_frame(tables(spark, source, materialize=True), start, end)


PRODUCT_ATTRIBUTES = ["major_brand", "product_group", "package", "pack_size"]


def negative_performance_view(spark, source, start=None, end=None, view: str = "negative_customer_performance"):
    """Publish the long P&L of flagged customer-periods with outlet and product attributes as a view."""
    from marginlab.plans.fact import mixed_grain_fact_frame, to_long
    src = tables(spark, source, materialize=True)
    fact = mixed_grain_fact_frame(src, start, end)  # stored, since the flags are read from it too
    outlets = src.outlets.select(F.col("customer_no").cast("string").alias("customer"), "customer_name", "bus_type_ext", "trade_grp",
                                 "sales_grp", "channel", "city", "account_status")
    products = src.products.select("material", "material_desc", *[F.col(c).alias(f"_{c}") for c in PRODUCT_ATTRIBUTES])
    # All attributes join the flagged rows of the fact, before each becomes one row per measure.
    flagged = negative_customers_frame(src, start, end).select("customer", "fisc_per").join(outlets, "customer", "left")
    rows = fact.drop(*PRODUCT_ATTRIBUTES).join(flagged, ["customer", "fisc_per"]).join(F.broadcast(products), "material", "left")
    rows = rows.withColumnsRenamed({f"_{c}": c for c in PRODUCT_ATTRIBUTES}).withColumns(
        {"fisc_year": period_year(), "period_number": period_number(), "period_start": period_first_day()})
    out = to_long(rows, src, [*outlets.columns[1:], "material_desc", *PRODUCT_ATTRIBUTES, "fisc_year", "period_number", "period_start"])
    out.createOrReplaceTempView(view)
    return spark.table(view)


@derived
def fx_rates(src: Tables, target: str, rate_type: str = "M", cfg: PnlConfig = DEFAULT_CONFIG) -> DataFrame:
    """One rate per valid date: uploads counted once, the line loaded last wins."""
    lines = src.side_feeds.where((F.col("feed") == "fx_rate") & (F.col("currency") == cfg.local_currency)
                                 & (F.col("to_currency") == target) & (F.col("kind") == rate_type))
    return lines.groupBy("valid_date").agg(F.max_by("amount", F.struct("loaded_at", "source_file")).alias("rate"))


def convert_currency_frame(src: Tables, start=None, end=None, target: str = "USD", rate_type: str = "M") -> DataFrame:
    pools = ledger_pools_frame(src, start, end).withColumn("_day", period_first_day())
    rates = fx_rates(src, target, rate_type)
    out = pools.join(F.broadcast(rates), pools._day == rates.valid_date, "left")
    return out.select("fisc_per", "pnlcomponent", F.col("pool").alias("amount_lc"),
                      F.col("rate").cast(DecimalType(25, 6)).alias("rate"),
                      (dbl("pool") * dbl("rate")).alias("amount_gc"))


def convert_currency(spark, source, start=None, end=None, target: str = "USD", rate_type: str = "M") -> DataFrame:
    """Period ledger pools in a group currency at the rate valid on the period's first day."""
    return convert_currency_frame(tables(spark, source), start, end, target, rate_type)


DEFAULT_LAST_RUN = "2025-01-01 00:00:00"


def periods_to_rerun(spark, source, last_run: str = DEFAULT_LAST_RUN) -> DataFrame:
    """Periods whose sales or ledger rows were loaded after ``last_run``."""
    src = tables(spark, source)
    after = F.to_timestamp_ntz(F.lit(last_run))
    sales = (src.copa_lines.where(F.col("loaded_at") > after).groupBy("fisc_per")
             .agg(F.count_distinct("record_id").alias("late_sales")))
    ledger = (src.gl_headers.where(F.col("entered_at") > after).groupBy("fisc_per")
              .agg(F.count_distinct("acc_docnum", "fisc_year", "comp_code").alias("late_ledger")))
    both = sales.join(ledger, "fisc_per", "full")
    return both.select("fisc_per", F.coalesce("late_sales", F.lit(0)).alias("late_sales"),
                       F.coalesce("late_ledger", F.lit(0)).alias("late_ledger"))


def approx_active_outlets(spark, source, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per period and sales group (HyperLogLog++, mergeable)."""
    src = tables(spark, source)
    rows = src.copa_lines.where(F.col("customer").isNotNull())
    return rows.groupBy("fisc_per", "sales_group").agg(
        F.approx_count_distinct("customer", rsd).cast("double").alias("est_customers"))


def clean_invisible_text(spark, source) -> DataFrame:
    """Product descriptions without zero-width spaces and surrounding spaces."""
    src = tables(spark, source)
    return src.products.select("material", clean_invisible("material_desc").alias("clean_desc"))


SCAN_COLUMNS = ["feed", "fisc_per", "kind", "customer", "material", "amount", "source_file", "loaded_at"]


def scan_by_source_file(spark, source, file_name: str | None = None) -> DataFrame:
    """Rows uploaded from one named file, exactly as stored; by default the first file by name."""
    src = tables(spark, source)
    feeds = src.side_feeds
    if file_name is None:
        first = feeds.agg(F.min("source_file").alias("name"))
        return feeds.join(F.broadcast(first), feeds.source_file == first.name, "left_semi").select(*SCAN_COLUMNS)
    return feeds.where(F.col("source_file") == file_name).select(*SCAN_COLUMNS)


VALID_FEEDS = ("off_invoice", "cr_dr_memo", "ipp", "revenue_adj", "budget_volume", "cost_variance", "brand_adj",
               "historic_nsr", "fx_rate")


def side_feed_checks(df: DataFrame) -> DataFrame:
    """Add ``failed_rule``: the first validation rule a line breaks, NULL for a valid line."""
    period_ok = F.col("fisc_per").rlike(r"^[0-9]{4}(0(0[1-9]|1[0-6]))$")
    rule = (F.when(~F.coalesce(F.col("feed").isin(*VALID_FEEDS), F.lit(False)), F.lit("unknown feed"))
            .when(F.col("amount").isNull(), F.lit("amount missing"))
            .when((F.col("feed") == "fx_rate") & F.col("fisc_per").isNotNull(), F.lit("rate line with a period"))
            .when((F.col("feed") != "fx_rate") & ~F.coalesce(period_ok, F.lit(False)), F.lit("bad period")))
    return df.withColumn("failed_rule", rule)


def side_feed_clean(src: Tables) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with the failed rule)."""
    checked = side_feed_checks(src.side_feeds.withColumns({
        "customer": trim_white("customer"), "sales_grp_desc": trim_white("sales_grp_desc")}))
    bad = checked.where(F.col("failed_rule").isNotNull())
    good = checked.where(F.col("failed_rule").isNull()).drop("failed_rule")
    keys = [c for c in good.columns if c not in ("source_file", "loaded_at")]
    latest = good.groupBy(*keys).agg(F.max(F.struct("loaded_at", "source_file")).alias("_l"))
    clean = latest.select(*keys, "_l.source_file", "_l.loaded_at")
    return clean.select(*src.side_feeds.columns), bad


def side_feed_load(spark, source, out_dir: str | None = None) -> DataFrame:
    """Validate uploads, drop repeats and re-uploads, publish clean rows by feed and a quarantine.

    A rerun overwrites both tables, so it never appends twice.
    """
    from marginlab.plans.jobs import output_folder
    src = tables(spark, source)
    clean, bad = side_feed_clean(src)
    folder = output_folder(spark, out_dir, "side_feeds")
    clean.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("feed").parquet(f"{folder}/side_feeds_clean")
    bad.write.mode("overwrite").parquet(f"{folder}/side_feeds_quarantine")
    stored = spark.read.schema(clean.schema).parquet(f"{folder}/side_feeds_clean")
    return stored.select(*src.side_feeds.columns)


def scan_csv(spark, path: str) -> DataFrame:
    """Read a headed CSV upload with every column as text (no type inference)."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


CUSTOMER_YTD_SALES_SQL = f"""
with {SALES_LINES_CTE},
m as (select customer, fisc_per, sum(net_share) as ns, sum(fin_vol_pc) as fp from lines
      where customer is not null group by all),
bounds as (select min(fisc_per) as lo, max(fisc_per) as hi from copa_lines),
f as (select customer, min(fisc_per) as first_per from m group by customer),
g as (
  select f.customer,
         strftime(d, '%Y') || '0' || strftime(d, '%m') as fisc_per
  from f, bounds,
       unnest(generate_series(make_date(cast(substr(first_per, 1, 4) as int), cast(substr(first_per, 5, 3) as int), 1),
                              make_date(cast(substr(hi, 1, 4) as int), cast(substr(hi, 5, 3) as int), 1),
                              interval 1 month)) t(d)
)
select g.customer, g.fisc_per, cast(coalesce(m.ns, 0) as decimal(30,2)) as period_net_share,
       cast(sum(coalesce(m.ns, 0)) over (partition by g.customer, substr(g.fisc_per, 1, 4) order by g.fisc_per
            rows between unbounded preceding and current row) as decimal(30,2)) as ytd_net_share,
       cast(sum(coalesce(m.fp, 0)) over (partition by g.customer, substr(g.fisc_per, 1, 4) order by g.fisc_per
            rows between unbounded preceding and current row) as decimal(30,3)) as ytd_fin_pc
from g left join m using (customer, fisc_per)
"""

CONVERT_CURRENCY_SQL = f"""
with {GL_CTE},
r as (select valid_date, arg_max(amount, (loaded_at, source_file)) as rate from side_feeds
      where feed = 'fx_rate' and currency = 'MYR' and to_currency = 'USD' and kind = 'M' group by valid_date)
select p.fisc_per, p.pnlcomponent, p.pool as amount_lc, cast(r.rate as decimal(25,6)) as rate,
       cast(p.pool as double) * cast(r.rate as double) as amount_gc
from pools p left join r
  on r.valid_date = case when cast(substr(p.fisc_per, 5, 3) as int) between 1 and 12
                         then make_date(cast(substr(p.fisc_per, 1, 4) as int), cast(substr(p.fisc_per, 5, 3) as int), 1)
                    end
"""

PERIODS_TO_RERUN_SQL = f"""
with s as (select fisc_per, count(distinct record_id) as late_sales from copa_lines
           where loaded_at > timestamp '{DEFAULT_LAST_RUN}' group by fisc_per),
l as (select fisc_per, count(distinct (acc_docnum, fisc_year, comp_code)) as late_ledger from gl_headers
      where entered_at > timestamp '{DEFAULT_LAST_RUN}' group by fisc_per)
select coalesce(s.fisc_per, l.fisc_per) as fisc_per, coalesce(s.late_sales, 0) as late_sales,
       coalesce(l.late_ledger, 0) as late_ledger
from s full join l on s.fisc_per = l.fisc_per
"""

CLEAN_INVISIBLE_TEXT_SQL = """
select material, trim(replace(material_desc, chr(8203), ''), ' ') as clean_desc from products
"""

SCAN_BY_SOURCE_FILE_SQL = """
select feed, fisc_per, kind, customer, material, amount, source_file, loaded_at from side_feeds
where source_file = (select min(source_file) from side_feeds)
"""

SIDE_FEED_LOAD_SQL = """
with t as (
  select * replace (regexp_replace(customer, '^\\s+|\\s+$', '', 'g') as customer,
                    regexp_replace(sales_grp_desc, '^\\s+|\\s+$', '', 'g') as sales_grp_desc)
  from side_feeds
), v as (
  select * from t
  where feed in ('off_invoice', 'cr_dr_memo', 'ipp', 'revenue_adj', 'budget_volume', 'cost_variance', 'brand_adj',
                 'historic_nsr', 'fx_rate')
    and amount is not null
    and ((feed = 'fx_rate' and fisc_per is null)
         or (feed <> 'fx_rate' and regexp_full_match(fisc_per, '[0-9]{4}0(0[1-9]|1[0-6])')))
), r as (
  select *, row_number() over (partition by feed, fisc_per, kind, customer, material, profit_center, bus_type_ext,
      trade_grp, sales_grp_desc, sales_office, sales_grp, major_brand, component, gl_account, bill_docnum, currency,
      to_currency, valid_date, amount, amount2 order by loaded_at desc, source_file desc) as rn
  from v
)
select * exclude (rn) from r where rn = 1
"""

CUSTOMER_SALES_WITH_OUTLETS_SQL = f"""
with y as ({CUSTOMER_YTD_SALES_SQL})
select y.*, o.customer_name, o.city, o.sales_grp, o.account_status from y left join outlets o on cast(o.customer_no as varchar) = y.customer
"""

DECIMAL_TOTALS_SQL = "select fisc_per, " + ", ".join(
    f"cast(coalesce(sum({x}), 0) as decimal(38,18)) as sum_{x}" for x in (
        "physical_case_qty", "unit_case_qty", "revenue", "net_share", "excise_amount", "trade_promo", "rebates_incl", "accruals_incl",
        "other_surcharge", "fuel_surcharge", "cogs_concentrate_booked")) + " from copa_lines group by fisc_per"
