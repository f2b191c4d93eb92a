"""Reading delimited landing files into declared columns, with per-row error flags.

Files are read with an all-text schema of the declared width (short lines are
padded with nulls, long lines cut), the null tokens (empty, ``NULL``, ``\\N``)
become null, and each declared non-text column is converted strictly: a non-null
field that does not convert exactly marks the row bad, naming the first such
column.  Each row also carries its file and its exact 1-based record ordinal
within that file.  Line-oriented files are split across tasks; CSV that may hold
quoted line breaks is parsed file by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructType

NULL_TOKENS = ("", "NULL", "\\N")

# CSV that may hold quoted line breaks: each file is parsed whole.
CSV = {"sep": ",", "quote": '"', "escape": '"', "multiLine": "true"}
# Line-oriented CSV (no quoted line breaks): files split across tasks.
CSV_LINES = {"sep": ",", "quote": '"', "escape": '"', "multiLine": "false"}
# Tab-separated, no quoting: a record is one line, so files split (gzip files cannot).
TSV = {"sep": "\t", "quote": "", "multiLine": "false", "nullValue": "\\N"}
FORMATS = {"csv": CSV, "csv_lines": CSV_LINES, "tsv": TSV}


def _schema(schema) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def text_schema(schema) -> StructType:
    """The declared columns, all as text."""
    return StructType([f.__class__(f.name, StringType(), True) for f in _schema(schema).fields])


def configure_reader(reader, fmt: dict, glob: str | None = None):
    """Apply the delimited-file options (header, policy, separators) to a batch or stream reader."""
    reader = (reader.option("header", "true").option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    for k, v in fmt.items():
        reader = reader.option(k, v)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader


def with_file_columns(raw: DataFrame, schema) -> DataFrame:
    """Null tokens cleared; ``_file`` and ``_size`` from the file metadata."""
    return raw.select(
        *[F.when(F.col(f.name).isin(*NULL_TOKENS), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
          for f in text_schema(schema).fields],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def read_positioned(spark: SparkSession, path: str, schema, fmt: dict, glob: str | None = None) -> DataFrame:
    """Rows of every file under `path` as text fields bound by position, plus ``_file``,
    ``_size``, ``_block`` (the split's start) and ``_pos`` (the row's position in read order)."""
    reader = configure_reader(spark.read.schema(text_schema(schema)).option("recursiveFileLookup", "true"),
                              fmt, glob)
    return with_positions(with_file_columns(reader.csv(path), schema))


def with_positions(rows: DataFrame) -> DataFrame:
    """Add ``_pos``; it must be taken directly on the scan, where rows are in file order."""
    return rows.withColumn("_pos", F.monotonically_increasing_id())


def read_text_fields(spark: SparkSession, path: str, schema, fmt: dict, glob: str | None = None) -> DataFrame:
    """Rows of every file under `path` as text fields bound by position, plus ``_file``,
    ``_size`` and ``_record`` (1-based ordinal among the file's data records)."""
    return number_records(read_positioned(spark, path, schema, fmt, glob))


def with_records(rows: DataFrame) -> DataFrame:
    """Add ``_record`` to rows straight from a scan (see `number_records`)."""
    return number_records(with_positions(rows))


def number_records(positioned: DataFrame) -> DataFrame:
    """Add ``_record``, the 1-based ordinal of each row within its file.

    A file split (``_block``) is read by one task in order, so a row's place in
    its split is its position minus the split's first position; the rows of the
    file's earlier splits are added from a per-split count table.  That table has
    one row per split (the scan's task count), so it is broadcast.
    """
    cleaned = positioned
    splits = cleaned.groupBy("_file", "_block").agg(F.min("_pos").alias("_first"),
                                                    F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_block", "_first",
                           F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return (cleaned.join(F.broadcast(splits), ["_file", "_block"])
            .withColumn("_record", F.col("_pos") - F.col("_first") + F.col("_before") + 1)
            .drop("_pos", "_first", "_before", "_block"))


def _converted(field) -> tuple[Column, Column]:
    """(typed value, is-bad flag) for one declared field held as text."""
    c = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return c, F.lit(False)
    typed = c.try_cast(field.dataType)
    bad = c.isNotNull() & typed.isNull()
    if isinstance(field.dataType, DecimalType):
        # Reject values the declared scale would round (e.g. 3.25 into decimal(2,1)).
        exact = F.trim(c).try_cast("decimal(38,18)")
        bad = bad | (c.isNotNull() & typed.isNotNull() & (exact != typed.cast("decimal(38,18)")))
    return typed, bad


def typed_rows(text_rows: DataFrame, schema) -> DataFrame:
    """Declared columns converted, plus ``_bad_column``: the first column that failed, or null."""
    declared = _schema(schema)
    values, first_bad = [], F.lit(None).cast("string")
    for field in reversed(declared.fields):
        typed, bad = _converted(field)
        values.insert(0, typed.alias(field.name))
        first_bad = F.when(bad, F.lit(field.name)).otherwise(first_bad)
    return text_rows.select(*values, "_file", "_size", "_record", first_bad.alias("_bad_column"))


def read_delimited(spark: SparkSession, path: str, schema, kind: str = "csv", glob: str | None = None) -> DataFrame:
    """Typed rows with error flags of CSV (``kind='csv'``, files parsed whole), line-oriented
    CSV (``'csv_lines'``, files split) or tab-separated (``'tsv'``) files."""
    return typed_rows(read_text_fields(spark, path, schema, FORMATS[kind], glob), schema)
