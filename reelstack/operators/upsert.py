"""Upsert (merge) of a source into a keyed target, as a DataFrame transformation.

Plain Parquet has no MERGE, so the merge is a full outer join on the key with
presence flags.  Matched rows take the update expressions, source-only rows are
inserted, target-only rows pass through unchanged; nothing is deleted.  Null
keys never match (the join uses ordinary equality), so a null-key source row is
inserted and a null-key target row is kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstack.functions import ts_literal


class DuplicateKeyError(ValueError):
    """The merge source holds more than one row for a key."""


def old(name: str) -> Column:
    """The target's value of a column, for update expressions."""
    return F.col(f"__t_{name}")


def new(name: str) -> Column:
    """The source's value of a column, for update expressions."""
    return F.col(f"__s_{name}")


def one_row_per_key(source: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                    pick: str = "max") -> DataFrame:
    """Keep one row per key: the greatest (or, with ``pick='min'``, the smallest) by
    `order_by`, then by the remaining columns.  Struct ordering puts nulls lowest.

    A grouped max over a struct: partial aggregation runs map-side, so a key with
    many rows never gathers them in one task.
    """
    others = [c for c in source.columns if c not in keys]
    ranked = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_by)],
                      *[F.col(c).alias(c) for c in others])
    agg = F.max if pick == "max" else F.min
    best = source.groupBy(*keys).agg(agg(ranked).alias("__best"))
    return best.select(*keys, *[F.col("__best")[c].alias(c) for c in others]).select(*source.columns)


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise DuplicateKeyError when a non-null key occurs more than once."""
    present = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        present = present & F.col(k).isNotNull()
    dup = source.where(present).groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source has repeated key {dict((k, dup[0][k]) for k in keys)}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], *,
           update: Sequence[str] | Mapping[str, Column] | None = None,
           insert: Mapping[str, Column] | None = None,
           now=None, stamp: str | None = "last_updated",
           order_by: Sequence[Column] | None = None,
           unique: bool = False,
           flags: bool = False) -> DataFrame:
    """Merge `source` into `target` on `keys` and return the new target.

    update: columns overwritten on a match (from the source, nulls included), or
        a mapping of column -> expression over `old(...)` / `new(...)`.  Columns not
        named keep the target's value.  Default: every non-key source column.
    insert: expressions for source-only rows (default: the source values).
    stamp: column set to `now` on matched and inserted rows.
    order_by: survivor rule for repeated source keys; without it a repeated key
        raises DuplicateKeyError, unless `unique` says the source is already one
        row per key.
    flags: keep a ``__action`` column (INSERT, UPDATE or KEEP) for auditing.
    """
    if order_by is not None:
        source = one_row_per_key(source, keys, order_by)
    elif not unique:
        assert_unique_keys(source, keys)
    cols = target.columns
    value_cols = [c for c in cols if c not in keys and c != stamp]
    if update is None:
        update = [c for c in value_cols if c in source.columns]
    if not isinstance(update, Mapping):
        update = {c: new(c) for c in update}
    insert = dict(insert or {})

    # Rows with a null key never match; they bypass the join so that they cannot pile
    # up in the single partition that null keys hash to.
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    t = target.where(has_key).select(*[F.col(c).alias(f"__t_{c}") for c in cols], F.lit(True).alias("__in_t"))
    s = source.where(has_key).select(*[F.col(c).alias(f"__s_{c}") for c in source.columns],
                                     F.lit(True).alias("__in_s"))
    cond = [t[f"__t_{k}"] == s[f"__s_{k}"] for k in keys]
    keyless_t = target.where(~has_key).select(*[F.col(c).alias(f"__t_{c}") for c in cols],
                                               F.lit(True).alias("__in_t"),
                                               *[F.lit(None).cast(source.schema[c].dataType).alias(f"__s_{c}")
                                                 for c in source.columns], F.lit(None).cast("boolean").alias("__in_s"))
    keyless_s = source.where(~has_key).select(*[F.lit(None).cast(target.schema[c].dataType).alias(f"__t_{c}")
                                                 for c in cols], F.lit(None).cast("boolean").alias("__in_t"),
                                               *[F.col(c).alias(f"__s_{c}") for c in source.columns],
                                               F.lit(True).alias("__in_s"))
    j = t.join(s, cond, "full_outer")
    j = j.unionByName(keyless_t).unionByName(keyless_s)
    in_t, in_s = F.col("__in_t").isNotNull(), F.col("__in_s").isNotNull()
    now_col = ts_literal(now) if now is not None else F.current_timestamp().cast("timestamp_ntz")

    out = []
    for c in cols:
        if c in keys:
            expr = F.when(in_t, old(c)).otherwise(new(c))
        elif c == stamp:
            expr = F.when(in_s, now_col).otherwise(old(c))
        else:
            matched = update.get(c, old(c))
            inserted = insert.get(c, new(c) if c in source.columns else F.lit(None))
            expr = F.when(in_t & in_s, matched).when(in_s, inserted).otherwise(old(c))
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    if flags:
        out.append(F.when(in_t & in_s, "UPDATE").when(in_s, "INSERT").otherwise("KEEP").alias("__action"))
    return j.select(*out)
