"""Bounded, repeatable samples of labelled rows for fitting small classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hash_sample(rows: DataFrame, id: str, label: str, per_label: int) -> DataFrame:
    """At most `per_label` rows of each non-null label: those whose id has the smallest hash.

    Only ids and labels are read.  Each label's count tells below which hash about twice `per_label` rows lie, and the others
    are dropped where they are, so what is ranked does not grow with the table.  Should repeated ids leave too few, all
    rows are ranked.  Repeated rows count as separate rows; null ids are left out.
    """
    found = rows.where(F.col(label).isNotNull() & F.col(id).isNotNull()).select(id, label, F.xxhash64(id).alias("_hash"))
    bounds = []
    for value, n in found.groupBy(label).count().collect():
        share = min(1.0, (2 * per_label + 100) / n)
        bounds.append((value, min(n, per_label), min(int(share * 2 ** 64) - 2 ** 63, 2 ** 63 - 1)))
    if bounds:
        bounds = rows.sparkSession.createDataFrame(bounds, f"_label {found.schema[label].dataType.simpleString()}, _least long, _bound long")
        near = found.join(F.broadcast(bounds), (F.col(label) == F.col("_label")) & (F.col("_hash") <= F.col("_bound")))
        enough = near.groupBy("_label", "_least").count().where("count >= _least").count() == bounds.count()
        found = near.select(*found.columns) if enough else found
    order = Window.partitionBy(label).orderBy("_hash", id)
    return found.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label).select(id, label)


def id_remainder(id: str, modulus: int):
    """CRC-32 of the id written as text, modulo `modulus`: splits rows for fitting and testing."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % modulus
