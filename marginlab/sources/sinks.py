"""Writing results: partitioned appends, period-range replacement, guarded and schema-merging writes.

Tables are Parquet folders partitioned by fiscal period.  Replacing a range
never removes anything before the new rows are fully computed: they are first
written to a fresh staging folder below the shared folder, then a dynamic
partition overwrite swaps in each period with new rows, and range periods that
have none are overwritten with nothing.  Parquet has no multi-partition
commit: a stop during the swap leaves some periods old and some new, and
rerunning the same replacement completes it.
"""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marginlab.session import fresh_folder
from marginlab.sources.tables import in_range


class DuplicateKeyError(ValueError):
    """A batch was refused because a key repeats."""


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored table; with ``schema`` the period partition column stays text.

    Without a schema, Spark infers partition values such as ``2024001`` as
    integers, and files written before a column existed read it as NULL.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("mergeSchema", "true")
    return reader.parquet(path)


#: Small buffers, so that a task can write to the files of many periods at a time.
_OPEN_FILES = {"parquet.block.size": str(32 << 20), "parquet.dictionary.page.size": str(256 << 10)}


@contextmanager
def setting(spark: SparkSession, name: str, value):
    """Give a session setting another value in this block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def without_sorting(spark: SparkSession, periods: int = 64):
    """In this block, partitioned writes keep the files of up to ``periods`` periods open instead of sorting all rows by period first."""
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", periods)


def write_partitioned(df: DataFrame, path: str, period_col: str = "fisc_per", mode: str = "append") -> None:
    """Append (or overwrite) rows partitioned by period."""
    df.write.options(**_OPEN_FILES).mode(mode).partitionBy(period_col).parquet(path)


def stage(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared folder and read it back.

    This materializes a stage output (cutting lineage) so that later actions
    do not recompute it and a failure later leaves the computed rows intact.
    """
    folder = fresh_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def _ddl(df: DataFrame, period_col: str) -> str:
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != period_col]
    return ", ".join(cols + [f"`{period_col}` string"])


def replace_period_range(spark: SparkSession, df: DataFrame, path: str, start=None, end=None,
                         period_col: str = "fisc_per", staged: bool = False) -> DataFrame:
    """Replace the periods [start, end] of the table at ``path`` with ``df``'s rows of that range.

    Periods outside the range are kept; range periods without new rows end up
    empty.  ``staged`` says that ``df`` is already materialized (read from
    stored files), so it is not staged a second time.  Returns the table read back.
    """
    new = df.where(in_range(period_col, start, end))
    cols = [c for c in new.columns if c != period_col] + [period_col]
    if not table_exists(spark, path):  # nothing to keep: a write that stops commits no rows
        write_partitioned(new.select(*cols), path, period_col, mode="append")
        return read_table(spark, path, new.select(*cols).schema)
    staged = new.select(*cols) if staged else stage(spark, new.select(*cols), "replace")
    periods = staged.select(period_col).distinct()
    stored = read_table(spark, path, staged.schema).where(in_range(period_col, start, end)).select(period_col).distinct()
    emptied = sorted(row[0] for row in stored.join(periods, period_col, "left_anti").collect())
    # The mode is set on the write itself, so periods outside the range survive under any session setting.
    staged.write.options(**_OPEN_FILES).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(period_col).parquet(path)
    if emptied:
        _empty_periods(spark, staged, path, period_col, emptied)
    return read_table(spark, path, staged.schema)


def _empty_periods(spark: SparkSession, rows: DataFrame, path: str, period_col: str, periods: list[str]) -> None:
    """Leave no rows in these periods of a stored table."""
    name = f"marginlab_replace_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} ({_ddl(rows, period_col)}) USING parquet PARTITIONED BY ({period_col}) LOCATION '{path}'")
    rows.createOrReplaceTempView(f"{name}_rows")
    body = ", ".join(f"`{c}`" for c in rows.columns if c != period_col)
    try:
        for period in periods:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({period_col} = '{period}') SELECT {body} FROM {name}_rows WHERE false")
    finally:
        spark.catalog.dropTempView(f"{name}_rows")
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def repeated_keys(df: DataFrame, keys) -> DataFrame:
    """Key values occurring on more than one row, with their count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def refuse_repeats(spark: SparkSession, clashes: DataFrame, keys) -> None:
    """Raise :class:`DuplicateKeyError` if there are repeated keys, naming the table that lists all of them."""
    rejected = stage(spark, clashes.select(*keys).distinct(), "rejected-keys")
    if count := rejected.count():
        first = ", ".join(str(tuple(row)) for row in rejected.take(3))
        raise DuplicateKeyError(f"refused: {count} values of key {tuple(keys)} repeat, such as {first}; "
                                f"all are listed in {os.path.dirname(rejected.inputFiles()[0])}")


def guarded_write(spark: SparkSession, df: DataFrame, path: str, keys, period_col: str | None = "fisc_per") -> DataFrame:
    """Append ``df`` only if its key is unique within it and new to the table; else raise.

    The check runs before anything is written, so a refused batch leaves the
    table unchanged.  A null in a key equals another null.
    """
    staged = stage(spark, df, "guarded")
    clashes = repeated_keys(staged, keys).select(*keys)
    if table_exists(spark, path):
        clashes = clashes.union(staged.select(*keys).intersect(read_table(spark, path, staged.schema).select(*keys)))
    refuse_repeats(spark, clashes, keys)
    if period_col:
        write_partitioned(staged, path, period_col)
    else:
        staged.write.mode("append").parquet(path)
    return read_table(spark, path, staged.schema)


def append_merge_schema(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Append rows that may bring new columns; read back with the merged schema (matched by name)."""
    df.write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def create_clustered_table(spark: SparkSession, name: str, columns, path: str, partition_col: str | None = None,
                           cluster_keys=(), comment: str | None = None) -> None:
    """Create a typed, commented Parquet table if it does not exist.

    ``columns`` is a list of (name, type, comment).  Parquet has no clustering;
    the keys are recorded as a table property and writers sort by them.
    """
    cols = ", ".join(f"`{c}` {t}" + (f" COMMENT '{d}'" if d else "") for c, t, d in columns)
    parts = f" PARTITIONED BY ({partition_col})" if partition_col else ""
    props = f" TBLPROPERTIES ('cluster_keys' = '{','.join(cluster_keys)}')" if cluster_keys else ""
    text = f" COMMENT '{comment}'" if comment else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts} LOCATION '{path}'{text}{props}")


def store_in_catalog(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None) -> None:
    """Store ``df`` as the catalog table ``name``, replacing what it held; views over the table show the new rows."""
    folder = os.path.join(out_dir, f"{name}-{uuid.uuid4().hex[:12]}") if out_dir else fresh_folder(spark, name)
    df.write.mode("overwrite").option("path", folder).saveAsTable(name)


def create_view(spark: SparkSession, name: str, sql: str) -> None:
    """Publish a query over catalog tables as a catalog view, which other sessions can read; an earlier one is replaced."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
