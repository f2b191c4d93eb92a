"""Joining a large table to a smaller one on a key where one value may hold a large
share of the large table's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstack.session import checkpoint_root


def salted_join(big: DataFrame, small: DataFrame, key: str, salt_from: Sequence[str], share: float = 0.01,
                salts: int = 64) -> DataFrame:
    """Inner equi-join of `big` and `small` on `key` that spreads hot keys over `salts` tasks.

    Hot keys are those holding more than `share` of `big`'s rows, found exactly from
    per-key counts (combined map-side, read from only the key column); at most
    1/`share` keys can qualify, so the hot set is broadcast.  A hot key's rows in `big` get a salt from a hash of
    `salt_from`; its rows in `small` are repeated once per salt.  Other keys join
    with salt 0 as usual.  Every matching pair is produced exactly once.
    """
    checkpoint_root(big.sparkSession)
    # One row per key, written once so the total and the hot filter read it without
    # scanning the large table again.
    counts = (big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
              .checkpoint(eager=True))
    total = counts.agg(F.sum("_n")).scalar()
    hot = counts.where(F.col("_n") > total * F.lit(share)).select(key, F.lit(True).alias("_hot"))
    hot = F.broadcast(hot)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(salts))
    left = (big.join(hot, key, "left")
            .withColumn("_salt", F.when(F.col("_hot"), salt).otherwise(F.lit(0).cast("long"))).drop("_hot"))
    right = (small.join(hot, key, "left")
             .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"),
                                                                              F.lit(salts - 1).cast("long")))
                                            .otherwise(F.array(F.lit(0).cast("long")))))
             .drop("_hot"))
    return left.join(right, [key, "_salt"]).drop("_salt")
