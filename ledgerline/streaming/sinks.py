"""Streaming sinks: append-only Parquet tables and versioned upsert tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from ledgerline.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_to_table(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
                 once: bool = True, partition_by: list[str] | None = None):
    """Append a stream to the Parquet table at ``path`` (exactly once per micro-batch).

    ``once`` processes everything available and stops (a scheduled run);
    otherwise the query keeps running and is returned.  Read the table with
    ``read_sink`` (committed files only).
    """
    writer = (stream.writeStream.format("parquet").outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start(path)
    if once:
        query.awaitTermination()
    return query


def run_to_versions(stream: DataFrame, store: VersionedTable, checkpoint: str, merge_batch,
                    output_mode: str = "append", once: bool = True, state_store: str | None = None):
    """Feed each micro-batch to ``merge_batch(current_or_None, batch_df, epoch)`` and commit.

    ``merge_batch`` returns the new table, or ``(table, info)`` to record
    extra facts with the version.  The result becomes a new version
    recording the micro-batch's epoch; an epoch already recorded (a replay
    after a restart) is skipped, so no row is applied twice and none is lost.
    ``state_store`` names the state store that the stream needs, if it isn't the session's.
    """
    def apply(batch_df: DataFrame, epoch: int) -> None:
        last = store.last_epoch()
        if last is not None and epoch <= last:
            log.info("%s: epoch %d already committed, skipped", store.root, epoch)
            return
        latest = store.latest()
        current = None if latest is None else store.read()
        result = merge_batch(current, batch_df, epoch)
        table, info = result if isinstance(result, tuple) else (result, {})
        store.commit(table, epochs=[epoch], info=info,
                     expected=-1 if latest is None else latest.number)

    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    if once:
        writer = writer.trigger(availableNow=True)
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    if state_store:
        conf.set(STATE_STORE, state_store)
    try:
        query = writer.start()                   # takes over the session's settings as they are now
    finally:
        if state_store:
            conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)
    if once:
        query.awaitTermination()
    return query


def read_sink(stream: DataFrame, path: str) -> DataFrame:
    """The committed rows of a stream's Parquet sink, with the stream's schema.

    The schema is given so that a sink with no committed file yet reads as
    an empty table.
    """
    return stream.sparkSession.read.schema(stream.schema).parquet(path)
