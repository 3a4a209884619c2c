"""The live-count stream: play topic in, up-to-date window counts out.

``read_event_stream`` -> ``decode_events`` -> event time from ``sent_at`` ->
one minute of allowed lateness -> counts per sliding five-minute window and
track -> update mode -> per micro-batch upsert into the store.  Offsets and
window state live in the checkpoint, so a restart resumes without losing or
double counting plays.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from earshot.streaming.events import decode_events, read_event_stream
from earshot.streaming.store import Compaction, run_number
from earshot.streaming.windows import (
    ALLOWED_LATENESS,
    WINDOW_SIZE,
    WINDOW_SLIDE,
    batch_leaders,
    sliding_track_counts,
    with_event_time,
    with_lateness,
)

log = logging.getLogger(__name__)

TRIGGER_EVERY = "10 seconds"
# Rows per written file of a micro-batch: small batches become one file
# instead of one per state partition.
ROWS_PER_FILE = 1_000_000
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def live_counts(
    records: DataFrame,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    delay: str = ALLOWED_LATENESS,
    time_col: str = "sent_at",
) -> DataFrame:
    """Window counts of a record stream (or table), event time from ``time_col``."""
    events = with_lateness(with_event_time(decode_events(records), time_col), delay)
    return sliding_track_counts(events, size, slide)


def store_sink(store: Compaction, run: int = 0, leaders: int = 3):
    """The ``foreachBatch`` function: upsert the changed rows, log the leaders, start a merge of old batches.

    The batch is persisted so the count, the upsert and the leader report
    read it once; an empty batch writes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = batch.count()
            if rows == 0:
                return
            files = max(1, -(-rows // ROWS_PER_FILE))
            if store.upsert(batch.coalesce(files), batch_id, run):
                for row in batch_leaders(batch, leaders).collect():
                    log.info(
                        "batch %d [%s -> %s] %s - %s: %d",
                        batch_id,
                        row["window_start"][11:16],
                        row["window_end"][11:16],
                        row["artist_name"],
                        row["track_name"],
                        row["plays"],
                    )
                store.start()
        finally:
            batch.unpersist()

    return write


def start_live_counts(
    records: DataFrame,
    store: str,
    checkpoint: str,
    trigger_every: str | None = TRIGGER_EVERY,
    available_now: bool = False,
    compaction: Compaction | None = None,
    **window_args,
) -> StreamingQuery:
    """Start the stream that keeps ``store`` up to date, and small by ``compaction`` beside it.

    ``available_now`` processes what the source holds and stops; otherwise a
    micro-batch runs every ``trigger_every``.  Window state is kept in RocksDB on the executors'
    disks, with its changes saved to the checkpoint, so that it may outgrow their memory.  A
    checkpoint keeps the kind of state that it started with.
    """
    spark = records.sparkSession
    counts = live_counts(records, **window_args)
    sink = store_sink(compaction or Compaction(spark, store), run_number(spark, store, checkpoint))
    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_every:
        writer = writer.trigger(processingTime=trigger_every)
    # A stream copies the session's settings when it starts.
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_until_caught_up(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    glob: str | None = None,
    starting: str = "earliest",
    options: dict | None = None,
    compaction: Compaction | None = None,
    **window_args,
) -> None:
    """Process everything the file topic holds now, then stop."""
    records = read_event_stream(spark, source, starting, checkpoint=checkpoint, glob=glob, options=options)
    compaction = compaction or Compaction(spark, store)
    query = start_live_counts(records, store, checkpoint, available_now=True, compaction=compaction, **window_args)
    try:
        query.awaitTermination()
    finally:
        compaction.wait()

