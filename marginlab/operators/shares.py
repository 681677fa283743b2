"""Shares and allocation: ``allocated = pool x driver / sum(driver) over scope``.

Scope totals are computed with ``groupBy`` (partial aggregation on the map
side, so a hot key costs one row per map task) and joined back, instead of a
window over the scope.  A window sends every row of a scope to one task and
adaptive execution cannot split it; a join can be split by the adaptive skew
handling, and when the totals are small adaptive execution turns it into a
broadcast join on measured size.  ``small=True`` is only used for scopes whose
size is bounded by the calendar (a period, a period and a component), where a
broadcast hint is safe at any data volume.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlab.functions.columns import dbl


def _key_names(scope):
    return [f"_scope_{i}" for i in range(len(scope))]


def join_on_scope(df: DataFrame, other: DataFrame, scope, how: str = "left",
                  small: bool = False, null_safe: bool = True) -> DataFrame:
    """Join ``other`` (carrying the scope columns) onto ``df`` by the scope.

    With ``null_safe`` a NULL key matches a NULL key, so a group formed by
    ``groupBy`` over a NULL value finds its rows again.
    """
    if not null_safe:
        right = F.broadcast(other) if small else other
        return df.join(right, on=list(scope), how=how)
    names = _key_names(scope)
    right = other
    for key, name in zip(scope, names):
        right = right.withColumnRenamed(key, name)
    if small:
        right = F.broadcast(right)
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(right[n]) for k, n in zip(scope, names)])
    return df.join(right, on=cond, how=how).drop(*names)


def with_share(df: DataFrame, value: str, scope, name: str, small: bool = False,
               equal_split: bool = False, count_name: str | None = None,
               null_safe: bool = True) -> DataFrame:
    """Add ``name`` = value / total of value over ``scope`` (double).

    The share is NULL when the total is 0, or ``1/n`` with ``equal_split``.
    """
    total, n = f"_total_{name}", f"_n_{name}"
    totals = df.groupBy(*scope).agg(F.sum(value).alias(total), F.count(F.lit(1)).alias(n))
    out = join_on_scope(df, totals, scope, small=small, null_safe=null_safe)
    plain = F.try_divide(dbl(value), F.nullif(dbl(total), F.lit(0.0)))
    if equal_split:
        share = F.when(dbl(total) == 0.0, F.lit(1.0) / dbl(n)).otherwise(plain)
    else:
        share = plain
    out = out.withColumn(name, share)
    if count_name:
        out = out.withColumnRenamed(n, count_name)
    else:
        out = out.drop(n)
    return out.drop(total)


def shares(df: DataFrame, value: str, scopes: dict, small=(), null_safe: bool = True) -> DataFrame:
    """Several shares of one value, one per named scope."""
    for name, scope in scopes.items():
        df = with_share(df, value, scope, name, small=name in small, null_safe=null_safe)
    return df


def spread(pool: DataFrame, receivers: DataFrame, scope, amount: str, weight: str,
           out: str, small: bool = False) -> tuple[DataFrame, DataFrame]:
    """Spread each pool row over the receivers of its scope by ``weight``.

    ``weight`` is a share that sums to one within the scope.  Returns the
    receivers with ``out`` = amount x weight (0 where the weight is NULL), and
    the pool rows that reached no weight, which the caller reports as
    unallocated so that allocated + unallocated always equals the pool.
    """
    placed = join_on_scope(receivers, pool.select(*scope, amount), scope, how="inner", small=small)
    placed = placed.withColumn(out, F.coalesce(dbl(amount) * F.col(weight), F.lit(0.0))).drop(amount)
    reached = (receivers.where(F.col(weight).isNotNull() & (F.col(weight) != 0.0))
               .select(*scope).distinct())
    names = _key_names(scope)
    right = reached
    for key, n in zip(scope, names):
        right = right.withColumnRenamed(key, n)
    cond = reduce(lambda a, b: a & b, [pool[k].eqNullSafe(right[n]) for k, n in zip(scope, names)])
    missed = pool.join(right, on=cond, how="left_anti")
    return placed, missed


def first_match(rules, default=None) -> Column:
    """Ordered (condition, value) rules as one CASE expression; first match wins."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if expr is None:
        return F.lit(default)
    d = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(d)
