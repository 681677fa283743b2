"""Data checks: repeated keys, NULL counts and control totals.

Each is a single aggregate pass, so a check over a whole table costs one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginlab.plans.sales import SALES_LINES_CTE, sales_line_base
from marginlab.sources.tables import Tables, in_range, tables


def duplicate_keys_frame(df: DataFrame, keys) -> DataFrame:
    """Keys on more than one row: number of rows and of distinct whole rows among them."""
    whole = F.struct(*[F.col(c) for c in df.columns])
    grouped = df.withColumn("_row", whole).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("_row").alias("n_distinct"))
    return grouped.where(F.col("n_rows") > 1)


def duplicate_keys(spark, source, table: str = "copa_lines", keys=("record_id",)) -> DataFrame:
    """Key values occurring more than once in a table, with row and distinct-row counts."""
    return duplicate_keys_frame(tables(spark, source).table(table), list(keys))


def null_audit_frame(df: DataFrame) -> DataFrame:
    """NULL count of every column in one pass, as one row per column."""
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n_{i}") for i, c in enumerate(df.columns)])
    stack = ", ".join(f"'{c}', n_{i}" for i, c in enumerate(df.columns))
    return counts.selectExpr(f"stack({len(df.columns)}, {stack}) as (column_name, n_null)", "_n as n_rows")


def null_audit(spark, source, table: str = "copa_lines") -> DataFrame:
    """NULLs per column of a table, all rows including repeats."""
    return null_audit_frame(tables(spark, source).table(table))


def control_totals_frame(src: Tables, start=None, end=None, copa: DataFrame | None = None) -> DataFrame:
    raw_rows = copa if copa is not None else src.copa_lines
    raw = (raw_rows.where(in_range("fisc_per", start, end)).groupBy("fisc_per")
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.coalesce(F.sum("physical_case_qty"), F.lit(0)).cast(DecimalType(30, 3)).alias("physical_cases"),
                F.coalesce(F.sum("revenue"), F.lit(0)).cast(DecimalType(30, 2)).alias("revenue"))
           .withColumn("stage", F.lit("raw")))
    lines_src = src if copa is None else _OverrideCopa(src, copa)
    lines = (sales_line_base(lines_src, start, end).groupBy("fisc_per")
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.coalesce(F.sum("mktg_vol_pc"), F.lit(0)).cast(DecimalType(30, 3)).alias("physical_cases"),
                  F.coalesce(F.sum("revenue"), F.lit(0)).cast(DecimalType(30, 2)).alias("revenue"))
             .withColumn("stage", F.lit("lines")))
    cols = ["stage", "fisc_per", "n_rows", "physical_cases", "revenue"]
    return raw.select(*cols).unionByName(lines.select(*cols))


class _OverrideCopa(Tables):
    """The same tables, with the sales ledger replaced by a given frame."""

    def __init__(self, base: Tables, copa: DataFrame):
        self.spark = base.spark
        self.materialize = False
        self._derived = {}
        self.paths = base.paths
        self.folder = base.folder
        self._frames = dict(base._frames)
        self._frames["copa_lines"] = copa


def with_copa(src: Tables, copa: DataFrame) -> Tables:
    return _OverrideCopa(src, copa)


def control_totals(spark, source, start=None, end=None) -> DataFrame:
    """Per-period row counts, volume and revenue of the raw ledger and of the sales lines."""
    return control_totals_frame(tables(spark, source), start, end)


DUPLICATE_KEYS_SQL = """
select record_id, count(*) as n_rows, count(distinct c) as n_distinct
from (select record_id, c from copa_lines c) group by record_id having count(*) > 1
"""

CONTROL_TOTALS_SQL = f"""
with {SALES_LINES_CTE}
select 'raw' as stage, fisc_per, count(*) as n_rows,
       cast(coalesce(sum(physical_case_qty), 0) as decimal(30,3)) as physical_cases,
       cast(coalesce(sum(revenue), 0) as decimal(30,2)) as revenue
from copa_lines group by fisc_per
union all
select 'lines', fisc_per, count(*), cast(coalesce(sum(mktg_vol_pc), 0) as decimal(30,3)),
       cast(coalesce(sum(revenue), 0) as decimal(30,2))
from lines group by fisc_per
"""
