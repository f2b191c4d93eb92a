"""Tables that keep every version of a row with its period of validity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstack.functions import ts_literal
from reelstack.operators.upsert import one_row_per_key

TITLE_RATINGS_HISTORY_SCHEMA = ("tconst string, averagerating decimal(38,1), numvotes bigint, valid_from timestamp_ntz, "
                                "valid_to timestamp_ntz, is_current boolean")


class LateDeliveryError(ValueError):
    """A delivery is older than what the history has taken in already."""


def deliver(history: DataFrame, delivery: DataFrame, key: str, values: Sequence[str], at) -> DataFrame:
    """`history` after a full delivery that holds each `key` once.

    A version ends when the delivery changes its `values` or no longer lists its key; null equals null.  Unchanged rows keep
    their version, so a repeated delivery changes nothing.  If another delivery of the same moment went before, the
    later one corrects its versions in place.  Rows with a null key are left out.
    """
    now = ts_literal(at)
    if not history.where(F.col("valid_from") > now).isEmpty():
        raise LateDeliveryError(f"the history holds versions that began after {at}")
    current = history.where("is_current")
    listed = delivery.where(F.col(key).isNotNull()).select(key, F.struct(*values).alias("_new"))
    met = current.select(key, F.struct(*values).alias("_old"), "valid_from").join(listed, key, "full_outer")
    same = F.col("_old").eqNullSafe(F.col("_new"))

    def version(row, start, end):
        return F.struct(*[row[v].alias(v) for v in values], start.alias("valid_from"), end.alias("valid_to"),
                        end.isNull().alias("is_current"))

    open_end = F.lit(None).cast("timestamp_ntz")
    kept = F.when(same, version(F.col("_old"), F.col("valid_from"), open_end)) \
        .when(F.col("_old").isNotNull() & (F.col("valid_from") < now), version(F.col("_old"), F.col("valid_from"), now))
    begun = F.when(~same & F.col("_new").isNotNull(), version(F.col("_new"), now, open_end))
    versions = met.select(key, F.explode(F.array_compact(F.array(kept, begun))).alias("_v")).select(key, "_v.*")
    return history.where("not is_current").unionByName(versions)


def deliver_title_ratings(history: DataFrame, title_ratings: DataFrame, at) -> DataFrame:
    """A ratings dump taken into the history; of a title's repeated rows, the one with most votes, then the best rating, counts."""
    values = ["averagerating", "numvotes"]
    one = one_row_per_key(title_ratings.select("tconst", *values), ["tconst"], [F.col("numvotes"), F.col("averagerating")])
    return deliver(history, one, "tconst", values, at)


TITLE_RATINGS_HISTORY_SQL = """
WITH a AS (SELECT * FROM title_ratings QUALIFY row_number() OVER (PARTITION BY tconst
                ORDER BY numvotes DESC NULLS LAST, averagerating DESC NULLS LAST) = 1),
     b AS (SELECT * FROM title_ratings_next)
SELECT a.tconst, a.averagerating, a.numvotes, TIMESTAMP '2025-06-30 00:00:00' AS valid_from,
       CASE WHEN b.tconst IS NULL OR a.averagerating IS DISTINCT FROM b.averagerating OR a.numvotes IS DISTINCT FROM b.numvotes
            THEN TIMESTAMP '2025-07-01 00:00:00' END AS valid_to,
       b.tconst IS NOT NULL AND a.averagerating IS NOT DISTINCT FROM b.averagerating
           AND a.numvotes IS NOT DISTINCT FROM b.numvotes AS is_current
FROM a LEFT JOIN b ON a.tconst = b.tconst
UNION ALL
SELECT b.tconst, b.averagerating, b.numvotes, TIMESTAMP '2025-07-01 00:00:00', NULL, true
FROM b LEFT JOIN a ON a.tconst = b.tconst
WHERE a.tconst IS NULL OR a.averagerating IS DISTINCT FROM b.averagerating OR a.numvotes IS DISTINCT FROM b.numvotes
"""
