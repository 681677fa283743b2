"""Standard cost per product and period, chosen as of the period's last day.

Cost versions are a type-2 table: a version holds from ``valid_from`` to
``valid_to`` (open when NULL), and two versions can both hold on the day one
ends and the next starts.  The as-of join first reduces the sales lines to
their distinct (period, product) pairs, joins those to the versions of the
same product and year, keeps versions holding on the period end and takes the
latest start with ``max_by`` -- an aggregate with map-side combine rather
than a ``row_number`` window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlab.config import COST_COMPONENTS
from marginlab.functions.columns import period_last_day, period_year
from marginlab.sources.tables import Tables, derived, in_range, tables

RATE_COLUMNS = (
    ["conv_full_case", "conv_to_unit_case"]
    + [f"{c}_pc" for c in COST_COMPONENTS]
    + ["total_cogs_pc", "incidence_rate_pc", "support_rate_pc", "commodities_cogs_pc", "conversion_cost_pc"]
)

REPORTED_COLUMNS = ["fisc_per", "material", "valid_from", "conv_full_case", "conv_to_unit_case",
                    "concentrate_pc", "management_fee_pc", "haulage_pc", "excise_tax_pc", "total_cogs_pc",
                    "incidence_rate_pc", "support_rate_pc", "commodities_cogs_pc", "conversion_cost_pc"]


@derived
def standard_cost_rates(src: Tables, start=None, end=None) -> DataFrame:
    """All rates of the version valid at each sold (period, product)'s period end."""
    pairs = (src.copa_lines.where(in_range("fisc_per", start, end) & F.col("material").isNotNull())
             .select("fisc_per", "material").distinct()
             .withColumn("_year", period_year())
             .withColumn("_at", period_last_day()))
    versions = src.cost_versions.select("material", "fisc_year", "valid_from", "valid_to", *RATE_COLUMNS)
    # cost_versions is a fixed-size table (products x years x versions).
    joined = pairs.join(F.broadcast(versions),
                        (pairs.material == versions.material) & (pairs._year == versions.fisc_year), "inner")
    holds = (F.to_date(versions.valid_from) <= pairs._at) & (
        versions.valid_to.isNull() | (F.to_date(versions.valid_to) >= pairs._at))
    chosen = (joined.where(holds)
              .groupBy(pairs.fisc_per, pairs.material)
              .agg(F.max_by(F.struct(versions.valid_from.alias("valid_from"),
                                     *[versions[c].alias(c) for c in RATE_COLUMNS]),
                            versions.valid_from).alias("v")))
    return chosen.select("fisc_per", "material", "v.valid_from",
                         *[F.coalesce(F.col(f"v.{c}"), F.lit(0)).cast(versions.schema[c].dataType).alias(c)
                           for c in RATE_COLUMNS])


def standard_cost_as_of(spark, source, start=None, end=None) -> DataFrame:
    """The standard cost version of each sold product and period, missing rates as zero."""
    return standard_cost_rates(tables(spark, source), start, end).select(*REPORTED_COLUMNS)


_RATE_SELECT = ",\n".join(f"         coalesce({c}, 0) as {c}" for c in RATE_COLUMNS)

STD_COST_CTE = f"""
sc_pairs as (
  select distinct fisc_per, material,
         cast(substr(fisc_per, 1, 4) as int) as yr,
         last_day(make_date(cast(substr(fisc_per, 1, 4) as int), cast(substr(fisc_per, 5, 3) as int), 1)) as at_day
  from copa_lines where material is not null
), sc_cand as (
  select p.fisc_per, p.material, v.* exclude (material), row_number() over (
           partition by p.fisc_per, p.material order by v.valid_from desc) as rn
  from sc_pairs p join cost_versions v on v.material = p.material and v.fisc_year = p.yr
  where cast(v.valid_from as date) <= p.at_day
    and (v.valid_to is null or cast(v.valid_to as date) >= p.at_day)
), sc as (
  select fisc_per, material, valid_from,
{_RATE_SELECT}
  from sc_cand where rn = 1
)"""

STANDARD_COST_AS_OF_SQL = f"with {STD_COST_CTE} select {', '.join(REPORTED_COLUMNS)} from sc"
