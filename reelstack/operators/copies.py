"""Re-expanding counted rows into copies without building one huge array in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 100_000


def expand_copies(df: DataFrame, count: str, index: str, chunk: int = CHUNK) -> DataFrame:
    """Repeat each row `count` times, numbering the copies 1..count in `index`.

    Copies are made in chunks of at most `chunk`; the chunk rows are spread over
    the cluster before they are expanded, so a row counted a billion times is
    expanded by many tasks, each holding one bounded array.
    """
    n = F.col(count).cast("long")
    chunks = df.where(n > 0).withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("__chunk")))
    size = F.least(F.lit(chunk).cast("long"), n - F.col("__chunk") * chunk)
    return (spread.withColumn("__j", F.explode(F.sequence(F.lit(1).cast("long"), size)))
            .withColumn(index, F.col("__chunk") * chunk + F.col("__j"))
            .drop("__chunk", "__j"))
