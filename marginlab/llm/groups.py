"""Pairwise work within groups of any size: large groups are cut into cells that one task can hold."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_within_groups(rows: DataFrame, member: str, find: Callable, cap: int = 10_000, order: str | None = None,
                       sizes: DataFrame | None = None) -> DataFrame:
    """Links between members of the same ``bucket`` of ``rows``, as long columns (a, b).

    ``find(batch, first)`` gets an Arrow batch with whole groups, rows
    [first[i], first[i + 1]) each, and returns two arrays of linked row
    numbers.  It only has to keep members connected that a link connects.

    A bucket of more than ``cap`` rows is dealt into parts by a hash of its
    members, and every two parts meet in a cell of their own.  So all pairs are
    compared, and no task needs more than twice ``cap`` rows of one bucket.
    ``sizes`` may give the same buckets without the columns that make ``rows``
    costly to compute, so that counting them does not compute these.
    """
    large = (rows if sizes is None else sizes).groupBy("bucket").count().where(F.col("count") > cap)
    large = large.select("bucket", F.ceil(F.col("count") / cap).cast("int").alias("parts"))
    if large.isEmpty():
        cells = rows.withColumn("cell", F.lit(0))
    else:
        own = F.pmod(F.xxhash64(member), F.col("parts")).cast("int")
        meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                            lambda other: F.greatest(own, other) * F.col("parts") + F.least(own, other))
        cells = rows.join(large, "bucket", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        cells = cells.withColumn("cell", F.explode(meets)).drop("parts")
    dealt = cells.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell", order or member)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, first in _whole_groups(batches):
            a, b = find(batch, first)
            ids = batch.column(batch.schema.get_field_index(member)).to_numpy(zero_copy_only=False)
            yield pa.record_batch([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return dealt.mapInArrow(link, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Join sorted batches into larger ones that end where a (bucket, cell) ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= rows:
            whole = pa.concat_batches(held)
            first = _firsts(whole)
            held = [whole.slice(first[-2])]
            if first[-2]:
                yield whole.slice(0, first[-2]), first[:-1]
    if held and (whole := pa.concat_batches(held)).num_rows:
        yield whole, _firsts(whole)


def _firsts(batch: pa.RecordBatch) -> np.ndarray:
    bucket, cell = (batch.column(batch.schema.get_field_index(x)).to_numpy(zero_copy_only=False) for x in ("bucket", "cell"))
    new = np.flatnonzero((bucket[1:] != bucket[:-1]) | (cell[1:] != cell[:-1])) + 1
    return np.concatenate([[0], new, [batch.num_rows]])
