"""What the columns of a table hold, to look over a new delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstack.session import checkpoint_root

#: Standard error of the estimated numbers of distinct values.
ERROR = 0.01
#: Columns with fewer distinct values than this, by the estimate, are counted exactly.
FEW = 100


def profile_table(table: DataFrame, name: str) -> DataFrame:
    """One row for each column: all rows, nulls, distinct values, and the smallest and greatest value as text.

    One pass measures all columns.  A second one reads only the columns with few distinct values and counts those exactly, so
    neither pass shuffles more than a row a task.  Text compares by code point, numbers by value.  An empty table gives its
    rows too, with counts of 0 and null values.
    """
    checkpoint_root(table.sparkSession)
    columns = {f"c{i}": F.col(f"`{c}`") for i, c in enumerate(table.columns)}
    measured = table.agg(F.count(F.lit(1)).alias("n"), *[
        F.struct(F.count(c).alias("filled"), F.approx_count_distinct(c, ERROR).alias("distinct"), F.min(c).cast("string").alias("min"),
                 F.max(c).cast("string").alias("max")).alias(key) for key, c in columns.items()]).checkpoint()
    estimates = measured.select(*[F.col(key)["distinct"].alias(key) for key in columns]).first().asDict()
    few = [key for key, n in estimates.items() if n < FEW]
    exact = table.agg(*[F.size(F.collect_set(columns[key])).alias(key) for key in few]).first().asDict() if few else {}
    rows = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col("n").alias("row_count"),
                     (F.col("n") - F.col(key)["filled"]).alias("null_count"),
                     F.lit((estimates | exact)[key]).cast("long").alias("distinct_count"),
                     F.col(key)["min"].alias("min_value"), F.col(key)["max"].alias("max_value"))
            for key, c in zip(columns, table.columns)]
    return measured.select(F.inline(F.array(*rows)))
