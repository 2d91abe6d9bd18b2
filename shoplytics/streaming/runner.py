"""Starting stream queries with a checkpoint and a trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoplytics.sinks.tables import batch_folder

# Trigger of the production jobs: one micro-batch every five seconds.
REALTIME_TRIGGER = {"processingTime": "5 seconds"}
# Trigger for replays and backfills: process what is there, then stop.
REPLAY_TRIGGER = {"availableNow": True}


def start_batches(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, str, str], Callable[[], None] | None],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handle_batch(batch, name, folder)``; the checkpoint keeps
    the source's progress, so a restart resumes after the last committed batch.

    ``name`` stays the same when a batch is run again and is never given to another batch,
    not even of another checkpoint.  ``folder`` keeps what the batch stages until it is done.

    The batch is cached.  Work that no longer reads it can be returned as a function: it runs
    after the cache is released, so that its sorts and joins have that memory.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The id of the query, which its checkpoint keeps over restarts.
        name = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                with batch_folder(spark, f"{checkpoint}/staging/{name}") as folder:
                    rest = handle_batch(batch, name, folder)
                    if rest:
                        batch.unpersist()
                        rest()
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or REPLAY_TRIGGER)).start()


def run_until_done(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def paths(base: str) -> dict[str, str]:
    """Standard layout of a stream job's folders under ``base``."""
    return {name: f"{base}/{name}" for name in ("checkpoint", "table", "rejects")}
