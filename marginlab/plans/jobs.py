"""Jobs: compute a stage for a period range and store it.

Each job writes into ``out_dir`` (by default a fresh folder below the shared
folder named by ``spark.checkpoint.dir``) and returns the stored table read
back.  Range jobs replace exactly the periods of their range; key-checked
jobs refuse to write when their key repeats.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marginlab.plans.mixes import vol_mix_brand_frame, vol_mix_custmat_frame, vol_mix_salesgrp_frame
from marginlab.plans.sales import SALES_LINES_CTE
from marginlab.session import fresh_folder
from marginlab.sources.sinks import DuplicateKeyError, refuse_repeats, repeated_keys, replace_period_range, stage, without_sorting
from marginlab.sources.tables import tables


def output_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or fresh_folder(spark, label)


def store_range(spark: SparkSession, frame: DataFrame, table: str, start, end, out_dir: str | None,
                keys=None) -> DataFrame:
    """Replace the range's periods of ``table`` with ``frame``; with ``keys``, store it and check its key first."""
    path = os.path.join(output_folder(spark, out_dir, table), table)
    if not keys:
        return replace_period_range(spark, frame, path, start, end)
    staged = stage(spark, frame, table)
    refuse_repeats(spark, repeated_keys(staged, keys), keys)
    return replace_period_range(spark, staged, path, start, end, staged=True)


def vol_mix_custmat_job(spark, source, start=None, end=None, out_dir=None) -> DataFrame:
    """Customer-by-product volume shares, key-checked, replacing the range in ``vol_mix_custmat``."""
    frame = vol_mix_custmat_frame(tables(spark, source), start, end)
    out = store_range(spark, frame, "vol_mix_custmat", start, end, out_dir,
                      keys=["fisc_per", "customer", "material"])
    return out.select(*frame.columns)


def vol_mix_salesgrp_job(spark, source, start=None, end=None, out_dir=None) -> DataFrame:
    """Sales-hierarchy volume shares, replacing the range in ``vol_mix_salesgrpcustmat``."""
    frame = vol_mix_salesgrp_frame(tables(spark, source), start, end)
    out = store_range(spark, frame, "vol_mix_salesgrpcustmat", start, end, out_dir)
    return out.select(*frame.columns)


def vol_mix_brand_ytd_job(spark, source, start=None, end=None, out_dir=None) -> DataFrame:
    """Brand year-to-date shares into ``vol_mix_brandmat``, range replaced; new columns join the schema.

    Older periods written before a column existed read back with NULL in it.
    """
    frame = vol_mix_brand_frame(tables(spark, source), start, end)
    path = os.path.join(output_folder(spark, out_dir, "vol_mix_brandmat"), "vol_mix_brandmat")
    return replace_period_range(spark, frame, path, start, end).select(*frame.columns)


def gl_balances_job(spark, source, start=None, end=None, out_dir=None) -> DataFrame:
    """Classified balances of both ledgers, replacing the range's periods in ``gl_balances``."""
    from marginlab.plans.ledger import gl_balances_frame
    frame = gl_balances_frame(tables(spark, source), start, end)
    return store_range(spark, frame, "gl_balances", start, end, out_dir).select(*frame.columns)


def product_cost_frame(src, start=None, end=None) -> DataFrame:
    """Every component of every product-period in one long table, with the product totals."""
    from pyspark.sql import functions as F

    from marginlab.plans.product_cost import (cogs_absorption_frame, cogs_concentrate_variance_frame,
                                              cogs_material_totals_frame, cogs_material_variances_frame,
                                              cogs_standard_only_frame, product_volumes)
    cols = ["fisc_per", "material", "component", "std", "mix", "uv", "ppv", "srmv", "brand_adj", "absorbed", "cogs"]
    parts = [
        cogs_material_variances_frame(src, start, end),
        cogs_concentrate_variance_frame(src, start, end).withColumn("component", F.lit("concentrate")),
        cogs_absorption_frame(src, start, end),
        cogs_standard_only_frame(src, start, end).withColumn("cogs", F.col("std").cast("double")),
    ]
    rows = None
    for part in parts:
        part = part.select(*[F.col(c) if c in part.columns else F.lit(None).cast("double").alias(c) for c in cols])
        rows = part if rows is None else rows.unionByName(part)
    totals = cogs_material_totals_frame(src, start, end).select(
        "fisc_per", "material", F.lit("total").alias("component"), F.col("std_total").alias("std"),
        F.lit(None).cast("double").alias("mix"), F.lit(None).cast("double").alias("uv"),
        F.lit(None).cast("double").alias("ppv"), F.lit(None).cast("double").alias("srmv"),
        F.lit(None).cast("double").alias("brand_adj"), F.col("absorption").alias("absorbed"),
        F.col("total_cogs").alias("cogs"))
    volumes = product_volumes(src, start, end).select("fisc_per", "material", F.col("fin_pc").cast("double").alias("_cases"))
    per_case = {f"{name}_per_case": F.try_divide(name, F.nullif("_cases", F.lit(0.0))) for name in ("std", "cogs")}
    rows = rows.withColumn("std", F.col("std").cast("double")).unionByName(totals)
    return rows.join(volumes, ["fisc_per", "material"], "left").withColumns(per_case).drop("_cases")


def cogs_material_totals(spark, source, start=None, end=None, out_dir=None) -> DataFrame:
    """Product cost totals per period, key-checked, replacing the range's periods in ``vol_mix_mat``."""
    from marginlab.plans.product_cost import cogs_material_totals_frame
    frame = cogs_material_totals_frame(tables(spark, source), start, end)
    return store_range(spark, frame, "vol_mix_mat", start, end, out_dir, keys=["fisc_per", "material"]).select(*frame.columns)


def product_cost_job(spark, source, start=None, end=None, out_dir=None) -> DataFrame:
    """Per period, product and component: standard, variances, total cost, in all and per case; key-checked into ``product_cost``."""
    src = tables(spark, source, materialize=True)
    frame = product_cost_frame(src, start, end)
    return store_range(spark, frame, "product_cost", start, end, out_dir,
                       keys=["fisc_per", "material", "component"]).select(*frame.columns)


def equipment_cost_job(spark, source, start=None, end=None, out_dir=None) -> DataFrame:
    """Monthly equipment cost per receiver into ``cdo_monthly`` and its long P&L rows, range replaced."""
    from marginlab.plans.equipment import equipment_monthly_frame, equipment_pnl_rows_frame
    src = tables(spark, source, materialize=True)
    folder = output_folder(spark, out_dir, "equipment")
    monthly = equipment_monthly_frame(src, start, end)
    out = store_range(spark, monthly, "cdo_monthly", start, end, folder)
    store_range(spark, equipment_pnl_rows_frame(src, start, end), "cdo_pnl_rows", start, end, folder)
    return out.select(*monthly.columns)


def line_pnl_fact_job(spark, source, start=None, end=None, out_dir=None) -> DataFrame:
    """The wide mixed-grain line P&L, replacing the range's periods in ``fact_copa_items``."""
    from marginlab.plans.fact import mixed_grain_fact_frame
    src = tables(spark, source, materialize=True)
    frame = mixed_grain_fact_frame(src, start, end)
    return store_range(spark, frame, "fact_copa_items", start, end, out_dir).select(*frame.columns)


def pnl_long_job(spark, source, start=None, end=None, out_dir=None) -> DataFrame:
    """The long P&L (one row per fact row and measure) stored per period in ``fact_profitability``.

    The range's periods are replaced rather than appended to, so a rerun never doubles rows.
    """
    from marginlab.plans.fact import pnl_long_frame
    src = tables(spark, source, materialize=True)
    frame = pnl_long_frame(src, start, end)
    with without_sorting(spark):  # there are many narrow rows and few periods
        return store_range(spark, frame, "fact_profitability", start, end, out_dir).select(*frame.columns)


def negative_customer_job(spark, source, start=None, end=None, out_dir=None) -> DataFrame:
    """Flagged customer-periods into ``customer_performance`` (overwritten) and the reporting view."""
    from marginlab.plans.reporting import negative_customers_frame, negative_performance_view
    from marginlab.plans.fact import mixed_grain_fact_frame
    src = tables(spark, source, materialize=True)
    folder = output_folder(spark, out_dir, "customer_performance")
    mixed_grain_fact_frame(src, start, end)  # stored once for the flags and the view
    frame = negative_customers_frame(src, start, end)
    frame.write.mode("overwrite").parquet(f"{folder}/customer_performance")
    negative_performance_view(spark, src, start, end)
    return spark.read.schema(frame.schema).parquet(f"{folder}/customer_performance")


DEFAULT_T1 = "2024-06-30 23:59:59"
DEFAULT_T2 = "2030-01-01 00:00:00"


def replace_period_range_run(spark, source, start="2024001", end="2024012", t1: str = DEFAULT_T1,
                             t2: str = DEFAULT_T2, out_dir=None) -> DataFrame:
    """Store control totals of rows loaded by ``t1``; then replace [start, end] with those loaded by ``t2``.

    Shows the range replacement on a stored, period-partitioned table: periods
    outside the range keep the first write, range periods hold exactly the
    second computation, and range periods without new rows end up empty.
    """
    from pyspark.sql import functions as F

    from marginlab.plans.checks import control_totals_frame, with_copa
    from marginlab.sources.sinks import write_partitioned
    src = tables(spark, source)
    path = os.path.join(output_folder(spark, out_dir, "control_totals"), "control_totals")
    first = control_totals_frame(with_copa(src, src.copa_lines.where(F.col("loaded_at") <= F.lit(t1)
                                                                      .cast("timestamp_ntz"))))
    write_partitioned(stage(spark, first, "control_totals"), path, mode="overwrite")
    second = control_totals_frame(with_copa(src, src.copa_lines.where(F.col("loaded_at") <= F.lit(t2)
                                                                       .cast("timestamp_ntz"))), start, end)
    return replace_period_range(spark, second, path, start, end).select(*first.columns)


def guarded_write_run(spark, source, start=None, end=None, out_dir=None) -> DataFrame:
    """Write product mixes into an empty table, then try a batch with repeated keys; it is refused."""
    from pyspark.sql import functions as F

    from marginlab.plans.mixes import mix_material_frame
    from marginlab.sources.sinks import guarded_write
    from marginlab.sources.tables import in_range
    src = tables(spark, source)
    path = os.path.join(output_folder(spark, out_dir, "guarded"), "mix_material")
    keys = ["fisc_per", "material"]
    first = mix_material_frame(src, start, end).select("fisc_per", "material", "mktg_pc")
    stored = guarded_write(spark, first, path, keys)
    second = src.copa_lines.where(in_range("fisc_per", start, end)).select(
        "fisc_per", "material", F.col("physical_case_qty").cast("decimal(30,3)").alias("mktg_pc"))
    try:
        stored = guarded_write(spark, second, path, keys)
    except DuplicateKeyError:
        pass
    return stored.select("fisc_per", "material", "mktg_pc")


def append_merge_schema_run(spark, source, start=None, end=None, out_dir=None) -> DataFrame:
    """Append one period's mixes, then another period's with an extra column; read back merged by name."""
    from marginlab.plans.mixes import mix_material_frame
    from marginlab.plans.reporting import resolve_periods
    from marginlab.sources.sinks import append_merge_schema
    src = tables(spark, source)
    start, end = resolve_periods(src, start, end)
    path = os.path.join(output_folder(spark, out_dir, "merge_schema"), "mix_material")
    mix = mix_material_frame(src, start, end)
    append_merge_schema(spark, mix.where(mix.fisc_per == start).select("fisc_per", "material", "mktg_pc"), path)
    out = append_merge_schema(spark, mix.where(mix.fisc_per == end).select("fin_pc", "material", "fisc_per",
                                                                           "mktg_pc"), path)
    return out.select("fisc_per", "material", "mktg_pc", "fin_pc")


OUTPUT_TABLES = {
    "gl_balances": ([("fisc_per", "string", "fiscal period YYYY0MM"), ("gl_account", "string", "account"),
                     ("cost_center", "string", None), ("profit_center", "string", None),
                     ("func_area", "string", "posted functional area"), ("derived_area", "string", None),
                     ("operating_unit", "string", None), ("fs_hierarchy_1", "string", None),
                     ("function", "string", None), ("fs_items", "string", "statement item"),
                     ("cdo", "string", "equipment cost flag"), ("pnlcomponent", "string", None),
                     ("debit", "decimal(38,5)", None), ("credit", "decimal(38,5)", None),
                     ("balance", "decimal(38,5)", "debit - credit")],
                    ["fisc_per", "gl_account"]),
    "vol_mix_custmat": ([("customer", "string", None), ("material", "string", None),
                         ("mktg_uc", "decimal(38,6)", "marketing unit cases"),
                         ("fin_uc", "decimal(38,6)", "financial unit cases"),
                         ("mktg_share_period", "double", None), ("fin_share_period", "double", None),
                         ("fisc_per", "string", None)], ["fisc_per", "customer", "material"]),
    "vol_mix_brandmat": ([("material", "string", None), ("major_brand", "string", None),
                          ("ytd_uc", "decimal(38,6)", None), ("brand_share", "double", None),
                          ("fisc_per", "string", None)], ["fisc_per", "material"]),
    "cdo_monthly": ([("receiver_kind", "string", "customer, OD or sales_group"), ("receiver", "string", None),
                     ("object_type_group", "string", "Vending or Not Vending"), ("status_group_1", "string", None),
                     ("units", "double", "units, fractional after budget spread"), ("cost", "double", None),
                     ("fisc_per", "string", None)], ["fisc_per", "receiver"]),
}


def create_clustered_tables(spark, source, start=None, end=None, out_dir=None) -> DataFrame:
    """Create the declared output tables (typed, commented, clustered by key) if absent and fill the range; rows per table and period."""
    from pyspark.sql import functions as F

    from marginlab.plans.equipment import equipment_monthly_frame
    from marginlab.plans.ledger import gl_balances_frame
    from marginlab.sources.sinks import create_clustered_table
    src, folder = tables(spark, source), output_folder(spark, out_dir, "tables")
    frames = {"gl_balances": gl_balances_frame, "vol_mix_custmat": vol_mix_custmat_frame, "vol_mix_brandmat": vol_mix_brand_frame,
              "cdo_monthly": equipment_monthly_frame}
    counts = None
    for name, (columns, keys) in OUTPUT_TABLES.items():
        table = f"marginlab_{name}"
        create_clustered_table(spark, table, columns, os.path.join(folder, name), partition_col="fisc_per",
                               cluster_keys=keys, comment=f"{name} output")
        rows = frames[name](src, start, end).select(*spark.table(table).columns)
        rows.repartition("fisc_per", *keys[1:]).sortWithinPartitions(*keys).write.option("partitionOverwriteMode", "dynamic").insertInto(table, overwrite=True)
        stored = spark.table(table).groupBy(F.lit(name).alias("table_name"), "fisc_per").agg(F.count(F.lit(1)).alias("n_rows"))
        counts = stored if counts is None else counts.unionByName(stored)
    return counts


STAGES = ("gl_balances_job", "vol_mix_custmat_job", "vol_mix_salesgrp_job", "vol_mix_brand_ytd_job",
          "product_cost_job", "equipment_cost_job", "line_pnl_fact_job", "pnl_long_job", "negative_customer_job")


def month_end_close_run(spark, source, start=None, end=None, out_dir=None, stop_after: str | None = None,
                        again: bool = False) -> DataFrame:
    """Run every stage for a range in dependency order; a rerun resumes after the last finished stage.

    Each stage replaces its range's periods (so rerunning a stage that
    stopped half way neither duplicates nor loses rows) and then records a
    marker table for this range; a restart skips the range's stages whose marker
    exists, unless ``again`` asks for a new run, as after late data.  Returns the
    stage log of all ranges.  ``stop_after`` ends the run after the named stage, as a stop
    would.
    """
    from marginlab.sources.sinks import table_exists
    folder = output_folder(spark, out_dir, "month_end")
    # One set of tables for all stages: a stage written once is read by every later stage.
    src = tables(spark, source, materialize=True)
    functions = globals()
    for name in STAGES:
        marker = os.path.join(folder, "_stages", f"{start or 'first'}-{end or 'last'}-{name}")
        if again or not table_exists(spark, marker):
            functions[name](spark, src, start, end, out_dir=folder)
            spark.createDataFrame([(name, start or "", end or "")], "stage string, start string, end string") \
                .write.mode("overwrite").parquet(marker)
        if name == stop_after:
            break
    return spark.read.parquet(os.path.join(folder, "_stages", "*"))


REPLACE_PERIOD_RANGE_SQL = f"""
with first as (
  select 'raw' as stage, fisc_per, count(*) as n_rows,
         cast(coalesce(sum(physical_case_qty), 0) as decimal(30,3)) as physical_cases,
         cast(coalesce(sum(revenue), 0) as decimal(30,2)) as revenue
  from copa_lines where loaded_at <= timestamp '{DEFAULT_T1}' group by fisc_per
  union all
  select 'lines', fisc_per, count(*), cast(coalesce(sum(mktg_vol_pc), 0) as decimal(30,3)),
         cast(coalesce(sum(revenue), 0) as decimal(30,2))
  from (with {SALES_LINES_CTE.replace("from copa_lines)", f"from copa_lines where loaded_at <= timestamp '{DEFAULT_T1}')")}
        select * from lines) group by fisc_per
), second as (
  select 'raw' as stage, fisc_per, count(*) as n_rows,
         cast(coalesce(sum(physical_case_qty), 0) as decimal(30,3)) as physical_cases,
         cast(coalesce(sum(revenue), 0) as decimal(30,2)) as revenue
  from copa_lines where loaded_at <= timestamp '{DEFAULT_T2}' group by fisc_per
  union all
  select 'lines', fisc_per, count(*), cast(coalesce(sum(mktg_vol_pc), 0) as decimal(30,3)),
         cast(coalesce(sum(revenue), 0) as decimal(30,2))
  from (with {SALES_LINES_CTE} select * from lines) group by fisc_per
)
select * from first where fisc_per not between '2024001' and '2024012'
union all
select * from second where fisc_per between '2024001' and '2024012'
"""

GUARDED_WRITE_SQL = f"""
with {SALES_LINES_CTE}
select fisc_per, material, cast(sum(mktg_vol_pc) as decimal(30,3)) as mktg_pc
from lines where material is not null group by all
"""

APPEND_MERGE_SCHEMA_SQL = f"""
with {SALES_LINES_CTE},
m as (select fisc_per, material, cast(sum(mktg_vol_pc) as decimal(30,3)) as mktg_pc,
             cast(sum(fin_vol_pc) as decimal(30,3)) as fin_pc
      from lines where material is not null group by all),
b as (select min(fisc_per) as lo, max(fisc_per) as hi from copa_lines)
select fisc_per, material, mktg_pc, null::decimal(30,3) as fin_pc from m, b where fisc_per = lo
union all
select fisc_per, material, mktg_pc, fin_pc from m, b where fisc_per = hi
"""
