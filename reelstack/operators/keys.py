"""Dense surrogate keys and order statistics without a single-partition window.

A global ``row_number()`` with no partition runs in one task.  Here rows are
range-partitioned on the ordering columns, numbered within each partition in
sorted order, and offset by the row counts of the earlier partitions.  The
offsets table has one row per partition (bounded by the partition count), so it
is broadcast.  The partition assignment is pinned with a reliable checkpoint
before it is used twice, so a recomputed task cannot renumber rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstack.session import checkpoint_root


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def dense_sequence(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Number the rows 1..n following `order` (ties in an open order), fully distributed.

    A random tiebreak after the ordering columns lets rows that share one hot
    ordering value spread over several range partitions; the checkpoint pins it.
    """
    checkpoint_root(df.sparkSession)
    n = _partitions(df, partitions)
    salted = df.withColumn("_salt", F.rand(17))
    full = [*order, F.col("_salt")]
    tagged = (
        salted.repartitionByRange(n, *full)
        .sortWithinPartitions(*full)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # Within a partition, monotonically_increasing_id is (partition << 33) + row index.
    index = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + index + 1)
        .drop("_part", "_pos", "_offset", "_salt")
    )


def ranked_distinct(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """1-based rank over rows that are already distinct on the ordering columns."""
    return dense_sequence(df, order, name)


def weighted_positions(values: DataFrame, value: str, weight: str, partitions: int | None = None) -> DataFrame:
    """For distinct `value`s with a count `weight`: the first and last 1-based position
    each value occupies in the sorted multiset (``first_pos``, ``last_pos``)."""
    checkpoint_root(values.sparkSession)
    n = _partitions(values, partitions)
    tagged = (
        values.repartitionByRange(n, F.col(value))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = tagged.groupBy("_part").agg(F.sum(weight).alias("_w"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn("last_pos", F.col("_offset") + F.sum(weight).over(within))
        .withColumn("first_pos", F.col("last_pos") - F.col(weight) + 1)
        .drop("_part", "_offset")
    )


def exact_median_units(df: DataFrame, value: str) -> DataFrame:
    """One row, ``median2``: twice the exact median of an integer-valued column.

    The two middle values are found from per-value counts and distributed running
    positions, so no task ever holds more than its share of distinct values.
    Null when the column has no values.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    positioned = weighted_positions(counts, value, "_c")
    total = counts.agg(F.sum("_c")).scalar()
    lo_rank = F.floor((total + 1) / 2)
    hi_rank = F.floor(total / 2) + 1
    pick = positioned.where(
        ((F.col("first_pos") <= lo_rank) & (F.col("last_pos") >= lo_rank))
        | ((F.col("first_pos") <= hi_rank) & (F.col("last_pos") >= hi_rank))
    ).select(
        F.when((F.col("first_pos") <= lo_rank) & (F.col("last_pos") >= lo_rank), F.col(value)).alias("_lo"),
        F.when((F.col("first_pos") <= hi_rank) & (F.col("last_pos") >= hi_rank), F.col(value)).alias("_hi"),
    )
    return pick.agg((F.max("_lo") + F.max("_hi")).alias("median2"))


def descending_rank(df: DataFrame, value: str, name: str) -> DataFrame:
    """``rank()`` by `value` descending, nulls last: 1 + the number of rows with a greater
    value (nulls count as smallest).  Computed from per-value counts with distributed
    running positions, never in a single task."""
    key = F.struct(F.col(value).isNull().alias("n"), F.coalesce(-F.col(value), F.lit(0)).alias("v"))
    counts = df.groupBy(key.alias("_rank_key")).agg(F.count(F.lit(1)).alias("_c"))
    positions = weighted_positions(counts, "_rank_key", "_c").select(
        "_rank_key", F.col("first_pos").cast("int").alias(name))
    return df.withColumn("_rank_key", key).join(positions, "_rank_key").drop("_rank_key")


def running_count(df: DataFrame, order: list[str], counted: Column, name: str, partitions: int | None = None) -> DataFrame:
    """Number of earlier rows, following `order`, for which `counted` holds; ties in `order` must not occur.

    Rows are counted within ranges, and each range adds what the ranges before it hold.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.repartitionByRange(_partitions(df, partitions), *order)
              .withColumn("_part", F.spark_partition_id()).withColumn("_hit", counted).checkpoint(eager=True))
    totals = tagged.groupBy("_part").agg(F.count_if("_hit").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    earlier = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.count_if("_hit").over(earlier)).drop("_part", "_hit", "_offset"))
