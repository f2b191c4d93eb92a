"""Change-driven merges as streams.

Inserted rows of a source table arrive through a file-source stream (a fresh
checkpoint first delivers every existing row).  Each micro-batch is folded into
the keyed target with `foreachBatch` and committed as the target's next version,
together with the stream's own id and the batch number.  A batch that is delivered
again is found there and left out, so nothing is counted twice, whoever else has
written to the table meanwhile.  Empty batches write nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstack.storage import TableStore


def fold_batch(store: TableStore, name: str, schema: str, fold: Callable[[DataFrame, DataFrame], DataFrame],
               batch: DataFrame, writer: str, batch_id: int) -> None:
    """Commit ``fold(target, batch)`` as the target's next version unless the batch is in it already."""
    store.update(name, schema, lambda target: fold(target, batch), writer, batch_id)


def stream_upsert(stream: DataFrame, store: TableStore, name: str, schema: str,
                  fold: Callable[[DataFrame, DataFrame], DataFrame], checkpoint: str,
                  available_now: bool = True, wait: bool = True,
                  commit: Callable[[Callable[[DataFrame], DataFrame], str, int], object] | None = None):
    """Fold each batch of `stream` into table `name` with ``fold(target, batch)``.

    ``commit(change, writer, batch_id)`` replaces the store's own update, for callers that also log it.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        # The id that Spark gave this stream when its checkpoint was new.
        writer = json.loads(store.spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        if commit:
            commit(lambda target: fold(target, batch), writer, batch_id)
        else:
            fold_batch(store, name, schema, fold, batch, writer, batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def inserted_rows(spark: SparkSession, path: str, schema: str, glob: str | None = None,
                  recursive: bool = False) -> DataFrame:
    """A stream of the rows appended to a Parquet table (file or folder) at `path`."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)
