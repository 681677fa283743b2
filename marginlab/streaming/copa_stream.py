"""Sales-ledger extracts as a stream: a clean, once-per-record sales table and live period totals.

Extract files land in a folder and are read with Structured Streaming in
arrival order, a limited number per micro-batch.  Each micro-batch (``foreachBatch``)
keeps the records not already stored -- an anti-join against the clean table,
restricted to the batch's own periods so that only those partitions are
read -- and writes them into partitions ``fisc_per=.../batch_id=...``.

Restarts are safe without unbounded streaming state: progress is in the
checkpoint folder, and a batch that is run again after a stop overwrites
exactly its own ``batch_id`` partitions (dynamic partition overwrite) and
treats as already seen only records of earlier batches.

Each micro-batch also stores the sums of the records it added, so the totals
per period are current while the stream runs, and late records cost no second
look at their period.  These sums lie in ``batch_id`` partitions as well, so a
batch that is run again replaces its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

KEPT_COLUMNS = ["record_id", "fisc_per", "customer", "material", "sales_doc_type", "physical_case_qty", "revenue",
                "loaded_at"]

#: The sums each micro-batch stores.
SUMS = StructType([StructField("fisc_per", StringType()), StructField("n_records", LongType()),
                   StructField("physical_cases", DecimalType(30, 3)), StructField("revenue", DecimalType(30, 2)),
                   StructField("batch_id", LongType())])


def _stored(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def batch_writer(out_dir: str, schema):
    """What each micro-batch does: store records not seen before, then their sums per period."""
    path, schema = os.path.join(out_dir, "copa_clean"), _clean_schema(schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["record_id"])
        stored = _stored(spark, path, schema)
        if stored is not None:
            periods = [r[0] for r in batch.select("fisc_per").distinct().collect()]
            seen = stored.where(F.col("fisc_per").isin(periods) & (F.col("batch_id") < batch_id)).select("record_id")
            fresh = fresh.join(seen, "record_id", "left_anti")
        (fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("fisc_per", "batch_id").parquet(path))
        added = spark.read.schema(schema).parquet(path).where(F.col("batch_id") == batch_id)
        (period_volume(added).withColumn("batch_id", F.lit(batch_id).cast("long")).coalesce(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(os.path.join(out_dir, "period_sums")))
    return write


def copa_stream_run(spark: SparkSession, landing_dir: str, out_dir: str, schema,
                    max_files_per_trigger: int = 16, stop_after_batches: int | None = None) -> None:
    """Process the extracts that have landed (``availableNow``), resuming from the checkpoint.

    ``stop_after_batches`` ends the query early, as a stop would; a later call
    carries on from the checkpoint.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_dir))
    query = (stream.writeStream.foreachBatch(batch_writer(out_dir, schema))
             .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
             .trigger(availableNow=True).start())
    if stop_after_batches is None:
        query.awaitTermination()
        return
    while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < stop_after_batches):
        query.awaitTermination(1)
    query.stop()


def _clean_schema(schema):
    fields = [f for f in schema.fields if f.name != "fisc_per"]
    return StructType(fields + [StructField("fisc_per", schema["fisc_per"].dataType),
                                StructField("batch_id", LongType())])


def clean_sales(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The clean sales table: one row per record, columns as read."""
    stored = spark.read.schema(_clean_schema(schema)).parquet(os.path.join(out_dir, "copa_clean"))
    return stored.drop("batch_id")


def copa_stream_load(spark: SparkSession, landing_dir: str, out_dir: str, schema) -> DataFrame:
    """Stream the landed extracts into the clean sales table and return it."""
    copa_stream_run(spark, landing_dir, out_dir, schema)
    return clean_sales(spark, out_dir, schema).select(*KEPT_COLUMNS)


def period_volume(clean: DataFrame) -> DataFrame:
    """Per period: records, physical cases and revenue of rows of the clean table, which has each record once."""
    return clean.groupBy("fisc_per").agg(
        F.count("record_id").alias("n_records"),
        F.coalesce(F.sum("physical_case_qty"), F.lit(0)).cast(DecimalType(30, 3)).alias("physical_cases"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(DecimalType(30, 2)).alias("revenue"))


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records, physical cases and revenue per period of all micro-batches stored so far."""
    sums = spark.read.schema(SUMS).parquet(os.path.join(out_dir, "period_sums"))
    return sums.groupBy("fisc_per").agg(*(F.sum(name).cast(SUMS[name].dataType).alias(name)
                                          for name in ("n_records", "physical_cases", "revenue")))


def stream_period_volume(spark: SparkSession, landing_dir: str, out_dir: str, schema) -> DataFrame:
    """Keep per-period counts and sums current as extracts stream in (late records included)."""
    copa_stream_run(spark, landing_dir, out_dir, schema)
    return current_totals(spark, out_dir)


STREAM_PERIOD_VOLUME_SQL = """
select fisc_per, count(distinct record_id) as n_records,
       cast(coalesce(sum(physical_case_qty), 0) as decimal(30,3)) as physical_cases,
       cast(coalesce(sum(revenue), 0) as decimal(30,2)) as revenue
from (select distinct on (record_id) * from copa_lines) group by fisc_per
"""

COPA_STREAM_LOAD_SQL = """
select record_id, fisc_per, customer, material, sales_doc_type, physical_case_qty, revenue, loaded_at
from (select distinct on (record_id) * from copa_lines)
"""
