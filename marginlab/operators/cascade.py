"""Cascaded allocation: pools -> customer-product receivers -> sales lines.

A pool row carries its scope keys, a ``label`` (what it is reported under
when it cannot be placed) and an ``amount``.  Tiers say, per pool, which
receivers share it.  A pool becomes a rate per unit of the receivers' weight, so
every receiver stays one row, whatever the number of pools it takes part in, and
sales lines meet it once.  Whatever reaches no receiver, or a receiver without
sales lines, comes back as unallocated, so placed + unallocated equals the pools.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlab.functions.columns import dbl

CP_KEYS = ["fisc_per", "customer", "material"]


def tier_rates(pools: DataFrame, receivers: DataFrame, tiers, weight: str = "mktg_uc") -> tuple[DataFrame, DataFrame]:
    """What a receiver gets from all pools per unit of its ``weight``, tier by tier.

    ``tiers`` is a list of (condition on the pool row, scope keys); the first
    tier whose condition holds takes the pool, and all receivers with the
    pool's scope keys share it.  Receivers may be summed to their scope keys
    first.  Returns (receivers with ``rate``, missed pools with fisc_per, label
    and amount); a pool is missed if its receivers are absent or weigh 0.
    """
    out, missed = receivers.withColumn("rate", F.lit(0.0)), []
    taken = F.lit(False)
    for number, (cond, scope) in enumerate(tiers):
        mine = pools.where(cond & ~taken).select(*scope, "label", dbl("amount").alias("_pool"))
        taken = taken | cond
        totals = receivers.groupBy(*scope).agg(dbl(F.sum(weight)).alias("_weight"))
        met = mine.join(totals, scope, "left").withColumn("_reached", F.coalesce(F.col("_weight") != 0.0, F.lit(False)))
        missed.append(met.where(~F.col("_reached")).select("fisc_per", "label", F.col("_pool").alias("amount")))
        rates = met.where("_reached").groupBy(*scope).agg((F.sum("_pool") / F.max("_weight")).alias(f"_rate{number}"))
        out = out.join(rates, scope, "left").withColumn(
            "rate", F.col("rate") + F.coalesce(F.col(f"_rate{number}"), F.lit(0.0))).drop(f"_rate{number}")
    return out, reduce(DataFrame.unionByName, missed)


def spread_tiers(pools: DataFrame, receivers: DataFrame, tiers, weight: str = "mktg_uc") -> tuple[DataFrame, DataFrame]:
    """Spread pools over receivers in proportion to ``weight``: (receivers with ``amount``, missed pools); see :func:`tier_rates`."""
    out, missed = tier_rates(pools, receivers, tiers, weight)
    return out.withColumn("amount", F.coalesce(F.col("rate") * dbl(weight), F.lit(0.0))).drop("rate"), missed


def anti_join_null_safe(df: DataFrame, keys: DataFrame, scope) -> DataFrame:
    names = [f"_k{i}" for i in range(len(scope))]
    right = keys
    for k, n in zip(scope, names):
        right = right.withColumnRenamed(k, n)
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(right[n]) for k, n in zip(scope, names)])
    return df.join(right, cond, "left_anti")


def label_is_assigned(col: str, not_assigned: str = "xx") -> Column:
    return F.col(col).isNotNull() & (F.col(col) != not_assigned)
