"""Input tables: where they live and how repeated rows are removed.

A :class:`Tables` object maps table names to Parquet locations below one
folder (or to explicit paths) and hands out DataFrames.  Reads are lazy, so a
filter or a column selection made later still reaches the Parquet scan.

The raw extracts repeat some rows.  Each ``*_once`` accessor removes repeats by
the table's key with ``dropDuplicates`` (one hash shuffle on the key, no sort),
which is cheaper than a whole-row ``distinct`` when the repeats are copies.
"""

from __future__ import annotations

import functools
import inspect
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "copa_lines", "billing_items", "billing_conditions", "gl_headers", "gl_lines", "outlets",
    "products", "cost_versions", "freight_rates", "code_map", "side_feeds", "equipment_history",
    "overhead_centres", "phasing_entries",
)

# Columns that identify a row of each table whose repeats are exact copies.
COPY_KEYS = {
    "copa_lines": ("record_id",),
    "billing_items": ("bill_docnum", "bill_itemnum"),
    "gl_headers": ("acc_docnum", "fisc_year", "comp_code"),
    "gl_lines": ("acc_docnum", "fisc_year", "comp_code", "line_item"),
    "cost_versions": ("material", "fisc_year", "valid_from"),
    "equipment_history": ("equipment", "fisc_per"),
    "phasing_entries": ("entry_id",),
}


class Tables:
    """Named input tables of one data set."""

    def __init__(self, spark: SparkSession, location: str | Mapping[str, str], materialize: bool = False):
        self.spark = spark
        self.materialize = materialize
        self._derived: dict = {}
        if isinstance(location, str):
            self.paths = {name: os.path.join(location, f"{name}.parquet") for name in TABLE_NAMES}
            self.folder = location
        else:
            self.paths = dict(location)
            self.folder = None
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.paths[name])
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)

    def once(self, name: str) -> DataFrame:
        """The table with repeated copies removed by its key."""
        df = self.table(name)
        keys = COPY_KEYS.get(name)
        return df.dropDuplicates(list(keys)) if keys else df.distinct()


def tables(spark: SparkSession, source, materialize: bool = False) -> Tables:
    """Accept a folder, a name-to-path mapping or an existing :class:`Tables`.

    With ``materialize`` every derived stage (see :func:`derived`) is written
    once below the shared folder and read back, so a composite job computes
    each stage once and plans over short lineages.
    """
    if isinstance(source, Tables):
        if materialize and not source.materialize:
            source.materialize = True
            source._derived.clear()
        return source
    return Tables(spark, source, materialize)


def derived(fn=None, *, store: bool = True):
    """Compute a stage once per :class:`Tables` and argument values.

    The first argument of ``fn`` is the :class:`Tables`; later calls with the
    same values, given or by default, return the same DataFrame, so shared stages
    (sales lines, standard cost, mixes) appear once in a plan.  When the tables are
    set to materialize, the stage is written below the shared folder and read back,
    unless ``store`` is false: wide stages that one caller reads a few columns of
    are cheaper as a plan.  ``stage.plan(...)`` gives such a plan of any stage, or
    the stored rows if there are some already; ``stage.stored(...)`` gives stored rows or None.
    """
    if fn is None:
        return functools.partial(derived, store=store)
    signature = inspect.signature(fn)

    def key_of(*args, **kwargs):
        given = signature.bind(*args, **kwargs)
        given.apply_defaults()
        return fn.__module__, fn.__qualname__, tuple(given.arguments.items())[1:]

    def plan(src, *args, **kwargs):
        found = src._derived.get(key_of(src, *args, **kwargs))
        return fn(src, *args, **kwargs) if found is None else found

    @functools.wraps(fn)
    def wrapper(src, *args, **kwargs):
        key = key_of(src, *args, **kwargs)
        found = src._derived.get(key)
        if found is None:
            found = fn(src, *args, **kwargs)
            if store and src.materialize:
                from marginlab.sources.sinks import stage
                found = stage(src.spark, found, fn.__name__)
            src._derived[key] = found
        return found
    wrapper.plan = plan
    wrapper.stored = lambda src, *args, **kwargs: src._derived.get(key_of(src, *args, **kwargs)) if src.materialize else None
    return wrapper


def in_range(column: str, start: str | None, end: str | None):
    """Inclusive text range on a period column; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return cond


def scan_period_range(src: Tables, name: str, start: str | None, end: str | None,
                      column: str = "fisc_per") -> DataFrame:
    """Read a table restricted to an inclusive period range (pushed into the scan)."""
    return src.table(name).where(in_range(column, start, end))
