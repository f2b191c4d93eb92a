"""Finding benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of ten words.  A window is a set of word shingles, each
at its offset, and a document contains the window only if it has all of them.  So it is
enough to look up the window's rarest shingle; where that occurs, the window must fit into
the document at that place, and then all its other shingles are checked.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstack.llm.staging import staged, unused

#: Words are runs of digits, letters a-z and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
SHINGLE = 3
#: Benchmark shingles are sent to all machines up to this many; beyond it Spark shuffles.
BROADCAST_SHINGLES = 2_000_000


def words(text: str) -> Column:
    """The words of a column after lower-casing A-Z; none for null."""
    lower = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _shingles(n: int) -> Column:
    """Structs (pos, gram) of the `n`-word shingles of column `words`; `size(words) >= n` must hold."""
    return F.transform(F.sequence(F.lit(0), F.size("words") - n), lambda i: F.struct(
        i.alias("pos"), F.array_join(F.slice("words", i + 1, n), " ").alias("gram")))


def _all_shingles(lengths: list[int]) -> Column:
    none = F.array().cast("array<struct<pos:int,gram:string>>")
    found = [F.when(F.size("words") >= n, _shingles(n)).otherwise(none) for n in lengths]
    return F.concat(*found) if found else none


def item_windows(items: DataFrame, id: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """(item, passage, n): every run of `window` words of each item, and short items whole."""
    split = items.select(F.col(id).alias("item"), words(text).alias("words")).where(F.size("words") > 0)
    n = F.least(F.size("words"), F.lit(window))
    return (split.withColumn("n", n)
            .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("n"))))
            .select("item", F.array_join(F.slice("words", F.col("at") + 1, F.col("n")), " ").alias("passage"), "n")
            .distinct())


def contamination(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """(id, n_words, n_hit, items) of every row of `docs`.

    n_hit counts the document's words inside any occurrence of a window of an item, items lists
    the ids (as text, sorted) of the items with such windows.  A null text has no words.  Items
    without words match nothing; an item without an id marks words but is not listed.  Rows
    with null or repeated ids each get a result of their own.

    The documents are read once.  Each contributes a row with its number of words (an empty
    shingle, which no text has) and one for each place of a shingle that some item also has.
    """
    windows = staged(item_windows(items, item_id, item_text, window), "windows")
    parts = windows.select("passage", "n").distinct().withColumn("words", F.split("passage", " "))
    size = F.least(F.col("n"), F.lit(SHINGLE))
    parts = staged(parts.select("passage", "n", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("n") - size), lambda i: F.struct(
            i.alias("offset"), F.array_join(F.slice("words", i + 1, size), " ").alias("gram")))).alias("part"))
        .select("passage", "n", "part.offset", "part.gram"), "shingles")
    lengths = sorted(r[0] for r in parts.select(F.least("n", F.lit(SHINGLE))).distinct().collect())

    wanted = parts.select("gram").union(items.sparkSession.range(1).select(F.lit("").alias("gram"))).distinct()
    if parts.count() <= BROADCAST_SHINGLES:
        wanted = F.broadcast(wanted)
    total = F.array(F.struct(F.size("words").alias("pos"), F.lit("").alias("gram")))
    places = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), words(text).alias("words"))
              .select("row", "id", F.explode(F.concat(total, _all_shingles(lengths))).alias("place"))
              .select("row", "id", "place.pos", "place.gram").join(wanted, "gram"))
    places = staged(places, "places")

    counted = places.where("gram = ''").select("row", "id", F.col("pos").alias("n_words"))
    found = places.where("gram != ''").select("row", "pos", "gram")
    passages = staged(_occurrences(found, parts, counted), "occurrences")
    listed = (passages.select("row", "passage").distinct().join(windows, "passage")
              .groupBy("row").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items")))
    return (counted.join(_covered(passages), "row", "left").join(listed, "row", "left")
            .select(F.col("id").alias(id), F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _occurrences(found: DataFrame, parts: DataFrame, counted: DataFrame) -> DataFrame:
    """(row, start, n, passage) of every place where a document holds a whole window."""
    often = found.groupBy("gram").agg(F.count("*").alias("times"))
    rarest = (parts.join(often, "gram", "left").groupBy("passage", "n")
              .agg(F.count("*").alias("shingles"),
                   F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "gram", "offset")).alias("rare")))
    rarest = staged(rarest.where("rare.times > 0").select("passage", "n", "shingles", "rare.gram", "rare.offset"), "rarest")
    fits = (found.join(rarest, "gram").withColumn("start", F.col("pos") - F.col("offset")).where("start >= 0")
            .join(counted.select("row", "n_words"), "row").where(F.col("start") + F.col("n") <= F.col("n_words"))
            .select("row", "start", "n", "passage", "shingles"))
    expected = fits.join(parts.select("passage", "offset", "gram"), "passage").withColumn(
        "pos", F.col("start") + F.col("offset"))
    return (expected.join(found, ["row", "pos", "gram"]).groupBy("row", "start", "n", "passage", "shingles")
            .agg(F.count("*").alias("present")).where("present = shingles").select("row", "start", "n", "passage"))


def _covered(passages: DataFrame) -> DataFrame:
    """(row, n_hit): words inside at least one occurrence."""
    runs = passages.groupBy("row", "start").agg(F.max(F.col("start") + F.col("n")).alias("end"))
    earlier = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    return (runs.withColumn("fresh", F.greatest(F.col("end") - begin, F.lit(0)))
            .groupBy("row").agg(F.sum("fresh").alias("n_hit")))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """`docs` without the rows whose text holds a window of an item.

    Whether it does depends on the text alone, so rows are matched by digests of their texts.
    """
    digest = F.concat_ws(" ", F.xxhash64(text), F.crc32(F.col(text).cast("binary")), F.length(text))
    marked = docs.select(digest.alias("digest"), text)
    found = contamination(marked, items, "digest", text, item_id, item_text).where("n_hit > 0")
    name = unused(docs, "_digest")
    bad = staged(found.select(F.col("digest").alias(name)).distinct(), "contaminated")
    return docs.withColumn(name, digest).join(bad, name, "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted item ids, joined by
    commas) and contaminated.
    """
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
